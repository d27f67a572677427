"""Space-time proximity join: every pair of pings of two vessels within T seconds and D metres.

A bare distance predicate would make Spark plan a nested-loop join.  Instead the join is
an equi-join on a space-time cell: a time bin and a cube of space.  A ping lies in its own
cell and is copied to the next higher one, in each of the four directions, if a partner can
lie there.  Each qualifying pair then meets in the cell that is the higher of both pings' own
cells in every direction, and in no other that counts, so no ``distinct`` is needed.  Time in
the key bounds every join group to one cube and one time bin, which keeps harbour hot spots
from turning into quadratic groups.  AQE splits any group that is still skewed.

Both sides of the join are dealt in the same way, so Spark computes and shuffles the pings
once.  As cubes of space know neither poles nor the antimeridian, the answer is complete
anywhere on the sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import EARTH_RADIUS_M, ProximityConfig
from tidewatch.functions.geo import epoch_seconds, haversine, lat_reach_degrees

# Slack (degrees) added to the latitude gap, for the rounding; about 0.1 mm.
_BOX_SLACK_DEG = 1e-9
# Slack (metres) added to the reach so rounding never loses a pair.
_SLACK_M = 1e-3
# Bits of a cell's number in time and in each direction of space.  Numbers that differ only in
# higher bits share a key; such cells are too far apart to have a pair in common.
_TIME_BITS, _SPACE_BITS = 20, 14
# The directions (as bits) in which a ping is copied, for each set of directions it can reach.
_COPIES = [[part for part in range(16) if part & ~reached == 0] for reached in range(16)]

_PING_FIELDS = ["mmsi", "vessel_name", "timestamp", "latitude", "longitude", "sog"]


def _in_cells(pings: DataFrame, cfg: ProximityConfig) -> DataFrame:
    """Pings with the ``cell`` of each copy and ``up``, the directions in which it isn't their own."""
    reach = float(cfg.max_meters) + _SLACK_M
    width = max(math.radians(cfg.grid_degrees) * EARTH_RADIUS_M, reach)
    seconds = max(cfg.bin_seconds, int(cfg.max_seconds))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = {
        "_t": epoch_seconds("timestamp"),
        "_x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M,
        "_y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
        "_z": F.sin(lat) * EARTH_RADIUS_M,
    }
    sizes = {"_t": (seconds, int(cfg.max_seconds))} | {c: (width, reach) for c in ("_x", "_y", "_z")}
    d = pings.select(*_PING_FIELDS, *[v.alias(c) for c, v in places.items()])
    reached, own = F.lit(0), []
    for bit, (c, (size, far)) in enumerate(sizes.items()):
        cell = F.floor(F.col(c) / size)
        own.append(cell.alias(c))
        reached = reached + F.when(F.floor((F.col(c) + far) / size) > cell, 1 << bit).otherwise(0)
    copies = F.array(*[F.array(*[F.lit(part) for part in parts]) for parts in _COPIES])
    d = d.select(*_PING_FIELDS, *own, F.explode(copies[reached]).alias("up"))
    key = F.lit(0).cast("bigint")
    for bit, c in enumerate(sizes):
        bits = _SPACE_BITS if bit else _TIME_BITS
        number = F.col(c) + F.shiftright("up", bit).bitwiseAND(F.lit(1))
        key = F.shiftleft(key, bits).bitwiseOR(number.bitwiseAND(F.lit((1 << bits) - 1)))
    return d.select(*_PING_FIELDS, "up", key.alias("cell"))


def proximity_pairs(
    pings: DataFrame,
    cfg: ProximityConfig = ProximityConfig(),
    partner: DataFrame | None = None,
) -> DataFrame:
    """Pairs of pings (side 1 has the smaller mmsi) within ``max_seconds`` and ``max_meters``.

    ``partner`` optionally supplies side 2; by default it is ``pings`` itself.  With
    ``day_scoped`` both pings must share a calendar date.  Output columns: the encounter
    columns without ``date``.
    """

    def side(df: DataFrame, n: int) -> DataFrame:
        cells = _in_cells(df, cfg)
        return cells.select(*[F.col(c).alias(f"{c}_{n}") for c in cells.columns])

    t_1, t_2 = epoch_seconds("timestamp_1"), epoch_seconds("timestamp_2")
    near = (
        (F.col("cell_1") == F.col("cell_2"))
        & (F.col("up_1").bitwiseAND(F.col("up_2")) == 0)
        & (F.abs(t_1 - t_2) <= cfg.max_seconds)
        & (F.abs(F.col("latitude_1") - F.col("latitude_2")) <= lat_reach_degrees(cfg.max_meters) + _BOX_SLACK_DEG)
        & (F.col("mmsi_1") < F.col("mmsi_2"))
    )
    if cfg.day_scoped:
        near = near & (F.datediff("timestamp_1", "timestamp_2") == 0)
    joined = side(pings, 1).join(side(pings if partner is None else partner, 2), near)
    dist = haversine("latitude_1", "longitude_1", "latitude_2", "longitude_2")
    joined = joined.withColumn("distance_m", dist).where(F.col("distance_m") <= cfg.max_meters)
    return joined.select(
        *[f"{c}_{n}" for n in ("1", "2") for c in _PING_FIELDS],
        F.abs(t_1 - t_2).cast("bigint").alias("time_diff_seconds"),
        "distance_m",
        F.timestamp_seconds(F.floor((t_1 + t_2) / 2)).alias("collision_timestamp"),
        ((F.col("latitude_1") + F.col("latitude_2")) / 2).alias("collision_latitude"),
        ((F.col("longitude_1") + F.col("longitude_2")) / 2).alias("collision_longitude"),
    )


def encounters(clean: DataFrame, cfg: ProximityConfig = ProximityConfig()) -> DataFrame:
    """Close encounters between cleaned tracks, in the 18 encounter columns.

    ``date`` is the pings' shared date when day-scoped, else the collision time's date.
    """
    pairs = proximity_pairs(clean, cfg)
    if cfg.day_scoped:
        pairs = pairs.withColumn("date", F.to_date("timestamp_1"))
    else:
        pairs = pairs.withColumn("date", F.to_date("collision_timestamp"))
    return pairs.select(*schemas.ENCOUNTER_COLUMNS)


def encounter_slice(
    clean: DataFrame,
    start: str,
    end: str,
    cfg: ProximityConfig = ProximityConfig(),
) -> DataFrame:
    """Encounters whose ``timestamp_1`` lies in ``[start, end)``.

    Side A is restricted to the slice, side B to the slice widened by ``max_seconds`` on
    both ends, so pings just outside still act as partners; the slices of any partition
    of time union to the full result exactly once.  Jump filtering must have been done on
    whole days before (``clean`` is the cleaned track table).
    """
    s = F.to_timestamp(F.lit(start))
    e = F.to_timestamp(F.lit(end))
    side_a = clean.where((F.col("timestamp") >= s) & (F.col("timestamp") < e))
    pad = F.expr(f"INTERVAL {int(cfg.max_seconds)} SECONDS")
    side_b = clean.where((F.col("timestamp") >= s - pad) & (F.col("timestamp") < e + pad))
    pairs = proximity_pairs(side_a, cfg, partner=side_b)
    if cfg.day_scoped:
        pairs = pairs.withColumn("date", F.to_date("timestamp_1"))
    else:
        pairs = pairs.withColumn("date", F.to_date("collision_timestamp"))
    return pairs.select(*schemas.ENCOUNTER_COLUMNS)


def search_box_degrees(cfg: ProximityConfig, latitude: float) -> tuple[float, float]:
    """Latitude and longitude reach (degrees) of the search box at ``latitude``."""
    lat_r = lat_reach_degrees(cfg.max_meters)
    top = abs(latitude) + lat_r
    if top >= 90:
        return lat_r, 180.0
    s = math.sin(cfg.max_meters / (2 * 6_371_000.0)) / math.cos(math.radians(top))
    return lat_r, 180.0 if s >= 1 else 2 * math.degrees(math.asin(s))
