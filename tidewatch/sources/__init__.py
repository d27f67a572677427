"""Readers and writers: the raw archive, the feed, and stored stage tables."""

from tidewatch.sources.archive import (
    read_report_archive,
    read_table,
    require_columns,
    scan_raw_csv,
)
from tidewatch.sources.stages import (
    read_encounters,
    read_pings,
    read_ranked,
    scan_result_csv,
    sink_encounters,
    sink_pings,
    sink_ranked,
    sink_single_csv,
    storage_root,
)

__all__ = [
    "read_encounters",
    "read_pings",
    "read_ranked",
    "read_report_archive",
    "read_table",
    "require_columns",
    "scan_raw_csv",
    "scan_result_csv",
    "sink_encounters",
    "sink_pings",
    "sink_ranked",
    "sink_single_csv",
    "storage_root",
]
