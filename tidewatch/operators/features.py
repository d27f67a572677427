"""Per-candidate evidence: close duration, raw density, and each vessel's track around it.

Three different inputs feed these on purpose: duration reads the thinned candidates
(before the cap), density reads all encounters within the ranking limits, and the track
measures read the preprocessed pings without de-duplication or jump filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import RankConfig
from tidewatch.functions.geo import epoch_seconds, haversine
from tidewatch.operators.candidates import ranking_encounters
from tidewatch.operators.intervals import band_join

KEY = schemas.CANDIDATE_KEY


def _keyed(cands: DataFrame) -> DataFrame:
    return cands.select(*KEY, epoch_seconds("collision_timestamp").alias("_ct"))


def close_duration(cands: DataFrame, thinned: DataFrame, half_width_s: int = 600) -> DataFrame:
    """Thinned encounters of the same pair within ``half_width_s`` of each candidate.

    ``close_event_count`` (at least 1: a candidate counts itself) and
    ``close_duration_seconds``, the latest minus the earliest of their times.
    """
    e = thinned.select(
        F.col("pair_id").alias("_p1"),
        F.col("pair_id_2").alias("_p2"),
        epoch_seconds("collision_timestamp").alias("_et"),
    )
    j = band_join(_keyed(cands), e, [("pair_id", "_p1"), ("pair_id_2", "_p2")], "_ct", "_et", half_width_s)
    return j.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("close_event_count"),
        (F.max("_et") - F.min("_et")).cast("bigint").alias("close_duration_seconds"),
    )


def close_density(
    cands: DataFrame, enc: DataFrame, cfg: RankConfig = RankConfig()
) -> DataFrame:
    """All encounters of the pair within ``density_half_width_s`` of each candidate.

    Encounters are first reduced to one row per pair and collision second (count, nearest,
    farthest), so dense pairs that report every second shrink before the band join.
    """
    raw = ranking_encounters(enc, cfg)
    per_second = raw.groupBy(
        F.col("pair_id").alias("_p1"),
        F.col("pair_id_2").alias("_p2"),
        epoch_seconds("collision_timestamp").alias("_et"),
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("distance_m").alias("_dmin"),
        F.max("distance_m").alias("_dmax"),
    )
    j = band_join(
        _keyed(cands),
        per_second,
        [("pair_id", "_p1"), ("pair_id_2", "_p2")],
        "_ct",
        "_et",
        cfg.density_half_width_s,
    )
    return j.groupBy(*KEY).agg(
        F.sum("_n").cast("bigint").alias("raw_close_event_count"),
        F.min("_dmin").alias("raw_min_distance_m"),
        F.max("_dmax").alias("raw_max_distance_m"),
    )


def candidate_vessels(cands: DataFrame) -> DataFrame:
    """Two rows per candidate, one per vessel (1 is mmsi_1, 2 is mmsi_2), in one pass."""
    v = F.explode(
        F.array(
            F.struct(F.lit(1).alias("vessel"), F.col("mmsi_1").alias("mmsi")),
            F.struct(F.lit(2).alias("vessel"), F.col("mmsi_2").alias("mmsi")),
        )
    ).alias("_v")
    return cands.select(*KEY, v).select(*KEY, "_v.vessel", "_v.mmsi")


def candidate_track_windows(
    cands: DataFrame, pings: DataFrame, half_width_s: int = 1200
) -> DataFrame:
    """Each candidate vessel's pings within ``half_width_s`` of the candidate, inclusive.

    An interval join keyed on (mmsi, time bucket), so one vessel's month of pings only
    meets the candidates near each ping.  Repeated pings stay, and a ping belongs to
    every candidate whose window holds it.
    """
    cv = candidate_vessels(cands).withColumn("_ct", epoch_seconds("collision_timestamp"))
    p = pings.select(
        F.col("mmsi").alias("_pm"),
        F.col("timestamp").alias("_pts"),
        F.col("latitude").alias("_plat"),
        F.col("longitude").alias("_plon"),
        F.col("sog").alias("_psog"),
        epoch_seconds("timestamp").alias("_pt"),
    )
    j = band_join(cv, p, [("mmsi", "_pm")], "_ct", "_pt", half_width_s)
    return j.select(
        *KEY,
        F.col("vessel").cast("int").alias("vessel"),
        "mmsi",
        F.col("_pts").alias("timestamp"),
        F.col("_plat").alias("latitude"),
        F.col("_plon").alias("longitude"),
        F.col("_psog").alias("sog"),
        (F.col("_pt") - F.col("_ct")).cast("bigint").alias("offset_seconds"),
    )


def _before(window_s: int):
    off = F.col("offset_seconds")
    return (off >= -window_s) & (off < 0)


def _after(window_s: int):
    off = F.col("offset_seconds")
    return (off > 0) & (off <= window_s)


def _speed_exprs(avg_before, avg_after, ratio_min_before: float):
    drop = avg_before - avg_after
    ratio = F.when(avg_before > ratio_min_before, avg_after / avg_before)
    return drop, ratio


def track_window_stats(windows: DataFrame, cfg: RankConfig = RankConfig()) -> DataFrame:
    """Movement extent and before/after speed per candidate and vessel, in one aggregation."""
    w = cfg.speed_window_s
    g = windows.groupBy(*KEY, "vessel", "mmsi").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("sog").alias("avg_sog"),
        F.min("latitude").alias("_lat0"),
        F.min("longitude").alias("_lon0"),
        F.max("latitude").alias("_lat1"),
        F.max("longitude").alias("_lon1"),
        F.avg(F.when(_before(w), F.col("sog"))).alias("avg_sog_before_10m"),
        F.avg(F.when(_after(w), F.col("sog"))).alias("avg_sog_after_10m"),
        F.count(F.when(_before(w), F.lit(1))).alias("points_before_10m"),
        F.count(F.when(_after(w), F.lit(1))).alias("points_after_10m"),
    )
    drop, ratio = _speed_exprs(
        F.col("avg_sog_before_10m"), F.col("avg_sog_after_10m"), cfg.ratio_min_before_sog
    )
    return g.select(
        *KEY,
        "vessel",
        "mmsi",
        "points",
        "avg_sog",
        haversine("_lat0", "_lon0", "_lat1", "_lon1").alias("movement_m"),
        "avg_sog_before_10m",
        "avg_sog_after_10m",
        drop.alias("sog_drop_10m"),
        ratio.alias("sog_after_before_ratio"),
        "points_before_10m",
        "points_after_10m",
    )


def speed_behaviour(windows: DataFrame, cfg: RankConfig = RankConfig()) -> DataFrame:
    s = track_window_stats(windows, cfg)
    return s.select(
        *KEY,
        "vessel",
        "mmsi",
        "avg_sog_before_10m",
        "avg_sog_after_10m",
        "sog_drop_10m",
        "sog_after_before_ratio",
        "points_before_10m",
        "points_after_10m",
    )


def movement_extent(windows: DataFrame, cfg: RankConfig = RankConfig()) -> DataFrame:
    s = track_window_stats(windows, cfg)
    return s.select(*KEY, "vessel", "mmsi", "points", "avg_sog", "movement_m")


def wide_track_features(windows: DataFrame, cfg: RankConfig = RankConfig()) -> DataFrame:
    """Both vessels' movement and speed columns on one row per candidate.

    Conditional aggregates over the window rows, so the pivot costs no extra join; only
    candidates with rows for both vessels are returned.
    """
    w = cfg.speed_window_s
    aggs = []
    for n in (1, 2):
        mine = F.col("vessel") == n

        def on(c, mine=mine):
            return F.when(mine, c)

        aggs += [
            F.count(on(F.lit(1))).alias(f"vessel_{n}_points"),
            F.avg(on(F.col("sog"))).alias(f"vessel_{n}_avg_sog"),
            F.min(on(F.col("latitude"))).alias(f"_lat0_{n}"),
            F.min(on(F.col("longitude"))).alias(f"_lon0_{n}"),
            F.max(on(F.col("latitude"))).alias(f"_lat1_{n}"),
            F.max(on(F.col("longitude"))).alias(f"_lon1_{n}"),
            F.avg(F.when(mine & _before(w), F.col("sog"))).alias(f"vessel_{n}_avg_sog_before_10m"),
            F.avg(F.when(mine & _after(w), F.col("sog"))).alias(f"vessel_{n}_avg_sog_after_10m"),
            F.count(F.when(mine & _before(w), F.lit(1))).alias(f"vessel_{n}_points_before_10m"),
            F.count(F.when(mine & _after(w), F.lit(1))).alias(f"vessel_{n}_points_after_10m"),
        ]
    g = windows.groupBy(*KEY).agg(*aggs)
    g = g.where((F.col("vessel_1_points") > 0) & (F.col("vessel_2_points") > 0))
    cols = [*KEY]
    for n in (1, 2):
        drop, ratio = _speed_exprs(
            F.col(f"vessel_{n}_avg_sog_before_10m"),
            F.col(f"vessel_{n}_avg_sog_after_10m"),
            cfg.ratio_min_before_sog,
        )
        cols += [
            F.col(f"vessel_{n}_points"),
            haversine(f"_lat0_{n}", f"_lon0_{n}", f"_lat1_{n}", f"_lon1_{n}").alias(f"vessel_{n}_movement_m"),
            F.col(f"vessel_{n}_avg_sog"),
            F.col(f"vessel_{n}_avg_sog_before_10m"),
            F.col(f"vessel_{n}_avg_sog_after_10m"),
            drop.alias(f"vessel_{n}_sog_drop_10m"),
            ratio.alias(f"vessel_{n}_sog_after_before_ratio"),
            F.col(f"vessel_{n}_points_before_10m"),
            F.col(f"vessel_{n}_points_after_10m"),
        ]
    return g.select(*cols)


def candidate_features(
    cands: DataFrame,
    thinned: DataFrame,
    enc: DataFrame,
    pings: DataFrame,
    cfg: RankConfig = RankConfig(),
) -> DataFrame:
    """One wide row per candidate: 21 candidate columns and 23 measures.

    All joins are on the natural key (pair_id, pair_id_2, collision_timestamp), so they
    share one hash partitioning and never rely on the display id.
    """
    windows = candidate_track_windows(cands, pings, cfg.track_half_width_s)
    tracks = wide_track_features(windows, cfg)
    duration = close_duration(cands, thinned, cfg.duration_half_width_s)
    density = close_density(cands, enc, cfg)
    out = cands.join(tracks, KEY, "inner").join(duration, KEY, "inner").join(density, KEY, "inner")
    return out.select(*schemas.FEATURE_COLUMNS)
