"""Vessels on collision course: pairs that will meet if both hold course and speed.

Vessels that will meet in ten minutes may be 40 km apart now, so a grid over their positions finds
nothing.  The grid here covers the paths that they will sweep: each vessel is put into the cells it
passes in each coming minute, and two vessels are compared if they pass a cell in the same minute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_M
from tidewatch.functions.geo import epoch_seconds

METRES_PER_SECOND = 1852 / 3600
MINUTE = 60


@dataclass(frozen=True)
class CourseConfig:
    """When a warning is due, and the grid for the paths."""

    ahead_s: int = 600
    max_meters: float = 100.0
    #: Rows that arrived later than this don't count for their minute.
    prompt_s: int = 60
    #: No row has a higher speed; it bounds how far a path can reach.
    max_sog: float = 60.0
    lat_cell: float = 0.01
    lon_cell: float = 0.02


def latest_per_minute(pings: DataFrame, cfg: CourseConfig = CourseConfig()) -> DataFrame:
    """Each vessel's latest prompt row with a course, per clock minute.

    Rows of one second are told apart by the least latitude, longitude, sog, cog and heading.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("timestamp")
    used = pings.where((delay <= cfg.prompt_s * 1_000_000) & (F.col("cog") >= 0) & (F.col("cog") < 360))
    place = ["latitude", "longitude", "sog", "cog", "heading"]
    latest = F.min(F.struct((-epoch_seconds("timestamp")).alias("t"), *place)).alias("row")
    rows = used.groupBy("mmsi", F.date_trunc("minute", "timestamp").alias("minute_start")).agg(latest)
    speed, course = F.col("row.sog") * METRES_PER_SECOND, F.radians("row.cog")
    return rows.select(
        "mmsi",
        "minute_start",
        (-F.col("row.t")).alias("t"),
        F.col("row.latitude").alias("lat"),
        F.col("row.longitude").alias("lon"),
        (speed * F.sin(course)).alias("east"),
        (speed * F.cos(course)).alias("north"),
    )


def _at(seconds: Column, tag: str = "") -> tuple[Column, Column]:
    """Latitude and longitude so many seconds after a vessel's row."""
    lat, lon, east, north = (F.col(c + tag) for c in ("lat", "lon", "east", "north"))
    return (
        lat + F.degrees(north * seconds / EARTH_RADIUS_M),
        lon + F.degrees(east * seconds / (EARTH_RADIUS_M * F.cos(F.radians(lat)))),
    )


def _swept_cells(rows: DataFrame, cfg: CourseConfig, pad_m: Column | float) -> DataFrame:
    """Rows copied to the cells that they pass, or pass within ``pad_m``, in each coming minute."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit((cfg.ahead_s + MINUTE - 1) // MINUTE))).alias("ahead")
    rows = rows.select("*", ahead)
    start = epoch_seconds("minute_start") + F.col("ahead") * MINUTE - F.col("t")
    pad = F.degrees(F.lit(pad_m) / EARTH_RADIUS_M)
    pads = (pad, pad / F.cos(F.radians("lat")))
    for name, size, pad, a, b in zip(("lat_cell", "lon_cell"), (cfg.lat_cell, cfg.lon_cell), pads, _at(start), _at(start + MINUTE)):
        cells = F.sequence(F.floor((F.least(a, b) - pad) / size), F.floor((F.greatest(a, b) + pad) / size))
        rows = rows.withColumn(name, F.explode(cells))
    return rows


def collision_courses(latest: DataFrame, cfg: CourseConfig = CourseConfig()) -> DataFrame:
    """One row per pair and minute that will pass within ``max_meters`` in the next ``ahead_s``.

    ``latest`` comes from ``latest_per_minute``.  Positions lie in a plane at the pair's mean
    latitude, which suits all but polar waters.  Equal velocities give no row.
    """
    # The grid moves each vessel in a plane at its own latitude.  Two that meet are at most two of
    # the longest paths apart, which bounds how far both planes can differ.
    path = cfg.max_sog * METRES_PER_SECOND * (cfg.ahead_s + 2 * MINUTE)
    apart = (path + cfg.max_meters) / EARTH_RADIUS_M
    pad = cfg.max_meters + 2.2 * path * apart * F.tan(F.radians(F.abs("lat")) + 2 * apart)
    first = _swept_cells(latest, cfg, 0.0)
    second = _swept_cells(latest, cfg, pad)
    keys = ["minute_start", "ahead", "lat_cell", "lon_cell"]
    first, second = (
        rows.select(*keys, *[F.col(c).alias(f"{c}_{n}") for c in latest.columns if c != "minute_start"])
        for n, rows in ((1, first), (2, second))
    )
    pairs = first.join(second, keys).where(F.col("mmsi_1") < F.col("mmsi_2"))

    warned = F.greatest("t_1", "t_2")
    scale = F.cos(F.radians((F.col("lat_1") + F.col("lat_2")) / 2))
    moved = {n: (F.col(f"east_{n}") * (warned - F.col(f"t_{n}")), F.col(f"north_{n}") * (warned - F.col(f"t_{n}"))) for n in (1, 2)}
    pairs = pairs.withColumns(
        {
            "warned": warned,
            "x": F.radians(F.col("lon_2") - F.col("lon_1")) * EARTH_RADIUS_M * scale + moved[2][0] - moved[1][0],
            "y": F.radians(F.col("lat_2") - F.col("lat_1")) * EARTH_RADIUS_M + moved[2][1] - moved[1][1],
            "vx": F.col("east_2") - F.col("east_1"),
            "vy": F.col("north_2") - F.col("north_1"),
        }
    )
    x, y, vx, vy = (F.col(c) for c in ("x", "y", "vx", "vy"))
    square = vx * vx + vy * vy
    pairs = pairs.withColumn("seconds", F.when(square > 0, -(x * vx + y * vy) / square))
    seconds = F.col("seconds")
    pairs = pairs.where((seconds > 0) & (seconds <= cfg.ahead_s))
    pairs = pairs.withColumn("nearest", F.hypot(x + vx * seconds, y + vy * seconds)).where(F.col("nearest") <= cfg.max_meters)
    # Both may share several cells; the one where vessel 1 is at the closest moment counts.
    then = F.col("warned") + seconds
    lat, lon = _at(then - F.col("t_1"), "_1")
    pairs = pairs.where(
        (F.col("ahead") == F.floor((then - epoch_seconds("minute_start")) / MINUTE))
        & (F.col("lat_cell") == F.floor(lat / cfg.lat_cell))
        & (F.col("lon_cell") == F.floor(lon / cfg.lon_cell))
    )
    return pairs.select(
        "mmsi_1",
        "mmsi_2",
        "minute_start",
        F.timestamp_seconds("warned").alias("warned_at"),
        F.round(F.hypot(x, y), 2).alias("distance_m"),
        F.round("nearest", 2).alias("predicted_distance_m"),
        F.round(seconds, 1).alias("seconds_to_closest"),
    )
