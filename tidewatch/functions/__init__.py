"""Column-level building blocks shared by the operators."""

from tidewatch.functions.formatting import format_time, round_half_up
from tidewatch.functions.geo import epoch_seconds, grid_bin, haversine, time_bin
from tidewatch.functions.parsing import parse_double, parse_timestamp
from tidewatch.functions.text import name_has_any, normalize_kind, vessel_label

__all__ = [
    "epoch_seconds",
    "format_time",
    "grid_bin",
    "haversine",
    "name_has_any",
    "normalize_kind",
    "parse_double",
    "parse_timestamp",
    "round_half_up",
    "time_bin",
    "vessel_label",
]
