"""How close two vessels came, with both positions taken at the same moment.

Vessels report at different times, so the pings of an encounter can be half a minute apart.  Here a
vessel moves in a straight line from each ping to the next.  Both tracks are joined by minute: an
episode meets only the stretches that both vessels covered in that minute, however many vessels
share an id and however long the episode lasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import epoch_seconds, haversine
from tidewatch.operators.tracks import previous_row

MINUTE = 60


def _minutes(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.floor(first / MINUTE), F.floor(last / MINUTE)))


def track_stretches(tracks: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Where each vessel is in the seconds after its previous ping, up to and with this one.

    ``(mmsi, first, last, start, from_*, to_*)``: whole seconds ``first`` to ``last`` and the
    positions at ``start`` and ``last``.  After a gap above ``max_gap_s`` a ping stands alone.
    ``tracks`` has one ping per vessel and second.
    """
    place = ["timestamp", "latitude", "longitude"]
    steps = previous_row(tracks.select("mmsi", *place), ["mmsi"], ["timestamp"], place)
    last, before = epoch_seconds("timestamp"), epoch_seconds("prev_timestamp")
    moved = F.coalesce(last - before <= max_gap_s, F.lit(False))
    return steps.select(
        "mmsi",
        F.when(moved, before + 1).otherwise(last).alias("first"),
        last.alias("last"),
        F.when(moved, before).otherwise(last).alias("start"),
        F.when(moved, F.col("prev_latitude")).otherwise(F.col("latitude")).alias("from_latitude"),
        F.when(moved, F.col("prev_longitude")).otherwise(F.col("longitude")).alias("from_longitude"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
    )


def _at(second: Column, vessel: int, axis: str) -> Column:
    """A vessel's latitude or longitude at a second of its stretch."""
    start, last, a, b = (F.col(f"{c}_{vessel}") for c in ("start", "last", f"from_{axis}", f"to_{axis}"))
    return F.when(second == last, b).otherwise(a + (b - a) * ((second - start) / (last - start)))


def interpolated_closest_approach(
    episodes: DataFrame, tracks: DataFrame, max_gap_s: int = 300, margin_s: int = 90
) -> DataFrame:
    """The least distance of both vessels at any whole second in and around each episode.

    Looks from ``margin_s`` before the episode to ``margin_s`` after it.  Distances are compared
    rounded to centimetres; the earliest second counts.  An episode in which the two never have a
    position at the same time keeps its row, with NULLs.
    """
    key = ["mmsi_1", "mmsi_2", "episode_start", "episode_end"]
    begin, end = epoch_seconds("episode_start") - margin_s, epoch_seconds("episode_end") + margin_s
    met = episodes.select(*key, begin.alias("begin"), end.alias("end"), _minutes(begin, end).alias("minute"))
    stretches = track_stretches(tracks, max_gap_s)
    stretches = stretches.withColumn("minute", _minutes(F.col("first"), F.col("last")))
    for vessel in (1, 2):
        own = stretches.select(*[F.col(c).alias(f"{c}_{vessel}") for c in stretches.columns if c != "mmsi"], F.col("mmsi").alias("mmsi"))
        meets = (F.col(f"mmsi_{vessel}") == F.col("mmsi")) & (F.col("minute") == F.col(f"minute_{vessel}"))
        if vessel == 2:
            meets &= (F.col("first_1") <= F.col("last_2")) & (F.col("first_2") <= F.col("last_1"))
        met = met.join(own, meets, "left").drop("mmsi", f"minute_{vessel}")
    minute = F.col("minute") * MINUTE
    first = F.greatest("begin", minute, "first_1", "first_2")
    last = F.least("end", minute + MINUTE - 1, "last_1", "last_2")

    def together(second: Column) -> Column:
        places = {f"{axis}_{v}": _at(second, v, axis) for v in (1, 2) for axis in ("latitude", "longitude")}
        apart = haversine(places["latitude_1"], places["longitude_1"], places["latitude_2"], places["longitude_2"])
        return F.struct(F.round(apart, 2).alias("distance"), second.alias("second"), *[p.alias(n) for n, p in places.items()])

    both = F.col("first_1").isNotNull() & F.col("first_2").isNotNull() & (first <= last)
    closest = F.when(both, F.array_min(F.transform(F.sequence(first, last), together)))
    found = met.withColumn("closest", closest).groupBy(*key).agg(F.min("closest").alias("closest"))
    return found.select(
        *key,
        F.timestamp_seconds(F.col("closest.second")).alias("closest_timestamp"),
        F.col("closest.distance").alias("closest_distance_m"),
        *[F.col(f"closest.{axis}_{v}").alias(f"{axis}_{v}") for v in (1, 2) for axis in ("latitude", "longitude")],
    )
