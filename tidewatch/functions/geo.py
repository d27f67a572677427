"""Geometry and binning as native Column expressions (no Python UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_M


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance on a sphere of ``radius`` (metres by default).

    ``2R asin(sqrt(sin^2(dphi/2) + cos phi1 cos phi2 sin^2(dlambda/2)))``.  The inner term
    is clamped to 1 so rounding near antipodes cannot give NaN; NULL inputs give NULL.
    """
    lat1, lon1, lat2, lon2 = (_c(v) for v in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2) - F.radians(lat1)
    dlon = F.radians(lon2) - F.radians(lon1)
    s_lat = F.sin(dlat / 2)
    s_lon = F.sin(dlon / 2)
    a = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lon * s_lon
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, as BIGINT."""
    return F.unix_timestamp(_c(ts))


def time_bin(ts, seconds: int) -> Column:
    """Epoch-aligned bucket number: ``floor(epoch / seconds)``."""
    return F.floor(epoch_seconds(ts) / F.lit(seconds)).cast("bigint")


def grid_bin(deg, cell_degrees: float) -> Column:
    """Grid cell index of a coordinate: ``floor(deg / cell)``."""
    return F.floor(_c(deg) / F.lit(float(cell_degrees))).cast("bigint")


def lat_reach_degrees(max_m: float, radius: float = EARTH_RADIUS_M) -> float:
    """Largest latitude gap (degrees) two points ``max_m`` apart can have."""
    return math.degrees(max_m / radius)


def lon_reach_degrees(lat, max_m: float, radius: float = EARTH_RADIUS_M) -> Column:
    """Largest longitude gap (degrees) to any point within ``max_m`` of ``lat``.

    Uses the most poleward latitude the search circle reaches; NULL when that reaches a
    pole, meaning every longitude is in reach.
    """
    reach = lat_reach_degrees(max_m, radius)
    top = F.abs(_c(lat)) + F.lit(reach)
    s = math.sin(max_m / (2 * radius))
    ratio = F.lit(s) / F.cos(F.radians(top))
    return F.when(top >= 90, F.lit(None).cast("double")).otherwise(
        F.when(ratio >= 1, F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)) * 2)
    )


def wrapped_lon_gap(lon1, lon2) -> Column:
    """Absolute longitude difference in degrees, taking the short way round."""
    d = F.abs(_c(lon1) - _c(lon2))
    return F.least(d, F.lit(360.0) - d)
