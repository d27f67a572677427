"""Per-vessel track operators: previous ping, segment kinematics and GPS-jump filtering.

A track is one vessel's pings in time order.  A plain window over ``mmsi`` (or
``mmsi, date``) would put a whole track in one task, and a default transmitter id shared
by many craft can hold a large share of all rows.  ``previous_row`` therefore windows
over fixed time chunks of each track and stitches the chunk edges with a small
aggregate of each chunk's last row, so no task ever holds more than one chunk of one
vessel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import EARTH_RADIUS_M, TrackConfig
from tidewatch.functions.geo import epoch_seconds, haversine, time_bin


def previous_row(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    carry_cols: list[str],
    time_col: str = "timestamp",
    chunk_seconds: int = 3600,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each carry column: the preceding row of the same partition.

    Rows are ordered by ``order_cols``, whose first column must be ``time_col``.  The
    order must be total within a partition.  The first row of a partition gets NULLs.
    """
    if order_cols[0] != time_col:
        raise ValueError("order_cols must start with the time column")
    chunk = "_chunk"
    fields = list(dict.fromkeys(order_cols + carry_cols))
    d = df.withColumn(chunk, time_bin(time_col, chunk_seconds))
    w = Window.partitionBy(*partition_cols, chunk).orderBy(*order_cols)
    d = d.withColumn("_lag", F.lag(F.struct(*fields)).over(w))
    # Last row of every non-empty chunk, handed to the next non-empty chunk.
    last = d.groupBy(*partition_cols, chunk).agg(F.max(F.struct(*fields)).alias("_last"))
    wc = Window.partitionBy(*partition_cols).orderBy(chunk)
    edge = last.withColumn("_edge", F.lag("_last").over(wc)).drop("_last")
    d = d.join(edge, on=[*partition_cols, chunk], how="left")
    prev = F.coalesce(F.col("_lag"), F.col("_edge"))
    d = d.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in carry_cols],
    )
    return d


def carry_forward(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    value_col: str,
    out_col: str,
    time_col: str = "timestamp",
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Add ``out_col``: the latest non-NULL ``value_col`` at or before each row, in order.

    Like ``previous_row`` it windows over time chunks of each partition and carries the
    last value of earlier chunks in through a small per-chunk aggregate, so a long or
    hot partition is spread over many tasks.
    """
    chunk = "_cf_chunk"
    d = df.withColumn(chunk, time_bin(time_col, chunk_seconds))
    w = (
        Window.partitionBy(*partition_cols, chunk)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_cf_in", F.last(value_col, ignorenulls=True).over(w))
    marked = F.when(F.col(value_col).isNotNull(), F.struct(*order_cols, F.col(value_col).alias("_v")))
    last = d.groupBy(*partition_cols, chunk).agg(F.max(marked).alias("_cf_last"))
    wc = (
        Window.partitionBy(*partition_cols)
        .orderBy(chunk)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    edge = last.withColumn("_cf_edge", F.last(F.col("_cf_last._v"), ignorenulls=True).over(wc)).drop(
        "_cf_last"
    )
    d = d.join(edge, on=[*partition_cols, chunk], how="left")
    return d.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_cf_in"), F.col("_cf_edge")).alias(out_col),
    )


def segment_kinematics(pings: DataFrame, cfg: TrackConfig = TrackConfig()) -> DataFrame:
    """Each ping's step from the vessel's previous ping (that day by default).

    Adds ``prev_timestamp``, ``prev_latitude``, ``prev_longitude``, ``time_gap_seconds``,
    ``segment_distance_m`` and ``implied_speed_knots``, the latter NULL unless the gap
    is positive.  Pings in one second are ordered by latitude, then longitude.
    """
    d = pings.withColumn("date", F.to_date("timestamp"))
    parts = ["mmsi", "date"] if cfg.day_scoped else ["mmsi"]
    d = previous_row(
        d,
        parts,
        ["timestamp", "latitude", "longitude"],
        ["timestamp", "latitude", "longitude"],
        chunk_seconds=cfg.chunk_seconds,
    )
    return _with_steps(d)


def _with_steps(d: DataFrame) -> DataFrame:
    """Time gap, distance and implied speed from the ``prev_`` columns."""
    gap = epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")
    dist = haversine("prev_latitude", "prev_longitude", "latitude", "longitude")
    d = d.withColumn("time_gap_seconds", gap.cast("bigint")).withColumn("segment_distance_m", dist)
    speed = (F.col("segment_distance_m") / 1000) / (F.col("time_gap_seconds") / 3600) / 1.852
    return d.withColumn(
        "implied_speed_knots", F.when(F.col("time_gap_seconds") > 0, speed)
    )


def is_plausible_step(cfg: TrackConfig = TrackConfig()):
    """Kept-step rule of the single-pass jump filter, over segment kinematics columns."""
    gap = F.col("time_gap_seconds")
    return F.col("prev_timestamp").isNull() | (
        (gap > 0)
        & ((gap > cfg.max_gap_seconds) | (F.col("implied_speed_knots") <= cfg.max_jump_knots))
    )


def clean_tracks(pings: DataFrame, cfg: TrackConfig = TrackConfig()) -> DataFrame:
    """Drop repeats, GPS jumps and further pings of the same second (single pass).

    Each ping is judged against the preceding one whether or not that one is kept, so
    (mmsi, timestamp) is unique in the result.  Of repeated pings the one that ``dedup_pings``
    keeps comes first.  A ping after a gap of more than ``max_gap_seconds`` is always kept, so a
    chunk of a track needs no more than the pings that long before it: they are copied into it,
    and the pings are read and shuffled once.
    """
    reach = int(cfg.max_gap_seconds)
    width = max(int(cfg.chunk_seconds), 6 * reach)
    at = epoch_seconds("timestamp")
    own, last = F.floor(at / width), F.floor((at + reach) / width)
    d = pings.select(*schemas.PING_COLUMNS).withColumn("_ahead", F.explode(F.when(last > own, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    d = d.withColumn("_chunk", own + F.col("_ahead"))
    parts = ["mmsi", "_chunk"] + ([F.to_date("timestamp")] if cfg.day_scoped else [])
    w = Window.partitionBy(*parts).orderBy("timestamp", "latitude", "longitude", "sog", "vessel_name")
    d = d.withColumns({f"prev_{c}": F.lag(c).over(w) for c in ("timestamp", "latitude", "longitude")})
    kept = _with_steps(d.where("_ahead = 0")).where(F.coalesce(is_plausible_step(cfg), F.lit(False)))
    return kept.select(*schemas.PING_COLUMNS)


def daily_time_extent(clean: DataFrame, bin_seconds: int = 30) -> DataFrame:
    """First and last ``bin_seconds`` time bin and the ping count of each day."""
    b = time_bin("timestamp", bin_seconds)
    return (
        clean.withColumn("_b", b)
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(
            F.min("_b").alias("min_time_bin"),
            F.max("_b").alias("max_time_bin"),
            F.count(F.lit(1)).alias("ping_count"),
        )
    )


def _last_kept(max_gap_s: int, max_knots: float):
    """The sequential jump filter over pings sorted by vessel, day and time.

    A ping after a kept one is kept when that step is plausible, so only stretches that begin
    with an implausible step are walked ping by ping.  The last kept ping is carried from batch
    to batch; no track is held whole.
    """

    def plausible(gap, lat1, lon1, lat2, lon2):
        p1, p2 = np.radians(lat1), np.radians(lat2)
        s1, s2 = np.sin((p2 - p1) / 2), np.sin((np.radians(lon2) - np.radians(lon1)) / 2)
        a = np.minimum(s1 * s1 + np.cos(p1) * np.cos(p2) * s2 * s2, 1.0)
        metres = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(a))
        return (gap > 0) & ((gap > max_gap_s) | ((metres / 1000) / (np.maximum(gap, 1) / 3600) / 1.852 <= max_knots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        track, last = None, None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            t = batch.column("timestamp").cast(pa.int64()).to_numpy() // 1_000_000
            lat, lon = batch.column("latitude").to_numpy(), batch.column("longitude").to_numpy()
            vessel, day = batch.column("mmsi"), batch.column("date")
            same = pc.and_(pc.equal(vessel[1:], vessel[:-1]), pc.equal(day[1:], day[:-1]))
            first = np.concatenate(([(vessel[0], day[0]) != track], ~same.to_numpy(zero_copy_only=False)))
            calm = first.copy()
            calm[1:] |= plausible(t[1:] - t[:-1], lat[:-1], lon[:-1], lat[1:], lon[1:])
            kept = np.ones(n, dtype=bool)
            at = 0
            for jump in np.flatnonzero(~calm).tolist():
                if jump < at:
                    continue
                if jump:
                    last = (t[jump - 1], lat[jump - 1], lon[jump - 1])
                at = jump
                while at < n and not first[at] and not plausible(t[at] - last[0], last[1], last[2], lat[at], lon[at]):
                    kept[at] = False
                    at += 1
                at += 1
            if kept.any():
                end = np.flatnonzero(kept)[-1]
                last = (t[end], lat[end], lon[end])
            track = (vessel[n - 1], day[n - 1])
            yield batch.select(schemas.PING_COLUMNS).filter(pa.array(kept))

    return run


def iterative_jump_filter(dedup: DataFrame, cfg: TrackConfig = TrackConfig()) -> DataFrame:
    """Drop GPS jumps by comparing each ping with the last ping kept (per vessel and day).

    One pass over the pings, dealt to tasks by vessel and day and sorted there by time.
    """
    tracks = dedup.withColumn("date", F.to_date("timestamp")).repartition("mmsi", "date")
    order = ["mmsi", "date", "timestamp", "latitude", "longitude"]
    schema = dedup.select(*schemas.PING_COLUMNS).schema
    return tracks.sortWithinPartitions(*order).mapInArrow(_last_kept(cfg.max_gap_seconds, cfg.max_jump_knots), schema)
