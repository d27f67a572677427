"""Summaries over detected encounters: per pair, per vessel, per day, per cell, per area.

All are grouped aggregations with map-side partial aggregation; "closest" rows are taken
with a grouped ``min`` over a struct rather than a window, so hot pairs never collect
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE, ScoreWeights
from tidewatch.functions.geo import epoch_seconds, grid_bin, haversine
from tidewatch.functions.text import name_has_any
from tidewatch.operators.tracks import carry_forward, previous_row

PAIR = ["mmsi_1", "mmsi_2"]


def closest_approach_per_pair(enc: DataFrame) -> DataFrame:
    """Per vessel pair: count, first and last seen, and the closest encounter.

    Ties on distance go to the least time difference, then the earliest timestamps.
    """
    closest = F.min(
        F.struct(
            "distance_m",
            "time_diff_seconds",
            "timestamp_1",
            "timestamp_2",
            "collision_timestamp",
            "collision_latitude",
            "collision_longitude",
        )
    ).alias("_c")
    g = enc.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.min("collision_timestamp").alias("first_seen"),
        F.max("collision_timestamp").alias("last_seen"),
        closest,
    )
    return g.select(
        *PAIR,
        "encounter_count",
        "first_seen",
        "last_seen",
        F.col("_c.distance_m").alias("min_distance_m"),
        F.col("_c.collision_timestamp").alias("closest_timestamp"),
        F.col("_c.collision_latitude").alias("closest_latitude"),
        F.col("_c.collision_longitude").alias("closest_longitude"),
    )


def _both_sides(enc: DataFrame) -> DataFrame:
    """Each encounter once from each vessel's side: (mmsi, partner, date, distance_m)."""
    side = F.explode(
        F.array(
            F.struct(F.col("mmsi_1").alias("mmsi"), F.col("mmsi_2").alias("partner")),
            F.struct(F.col("mmsi_2").alias("mmsi"), F.col("mmsi_1").alias("partner")),
        )
    ).alias("_s")
    return enc.select(side, "date", "distance_m").select("_s.mmsi", "_s.partner", "date", "distance_m")


def vessel_encounter_counts(enc: DataFrame) -> DataFrame:
    """Per vessel: encounters, distinct partners, closest distance and distinct days."""
    return _both_sides(enc).groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.countDistinct("partner").alias("partner_count"),
        F.min("distance_m").alias("min_distance_m"),
        F.countDistinct("date").alias("days"),
    )


def daily_encounter_summary(enc: DataFrame) -> DataFrame:
    """Per day: encounters, distinct pairs, distinct vessels, nearest and mean distance."""
    per_day = enc.groupBy("date").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.countDistinct(*PAIR).alias("pair_count"),
        F.min("distance_m").alias("min_distance_m"),
        F.avg("distance_m").alias("avg_distance_m"),
    )
    vessels = (
        _both_sides(enc).select("date", "mmsi").distinct().groupBy("date").agg(
            F.count(F.lit(1)).alias("vessel_count")
        )
    )
    return per_day.join(vessels, "date").select(
        "date", "encounter_count", "pair_count", "vessel_count", "min_distance_m", "avg_distance_m"
    )


def encounter_episodes(enc: DataFrame, gap_s: int = 300, chunk_seconds: int = 3600) -> DataFrame:
    """Episodes of continuous closeness per pair: a new one after a gap above ``gap_s``.

    Each encounter's predecessor comes from the chunked ``previous_row``; an episode
    starts where the gap exceeds ``gap_s``, and every encounter takes the latest start at
    or before it via the chunked ``carry_forward``.  Gaps are measured across midnight.
    """
    e = enc.select(*PAIR, "collision_timestamp", "timestamp_1", "timestamp_2", "distance_m")
    order = ["collision_timestamp", "timestamp_1", "timestamp_2"]
    p = previous_row(e, PAIR, order, ["collision_timestamp"], "collision_timestamp", chunk_seconds)
    gap = epoch_seconds("collision_timestamp") - epoch_seconds("prev_collision_timestamp")
    start = F.col("prev_collision_timestamp").isNull() | (gap > gap_s)
    p = p.withColumn("_start", F.when(start, F.col("collision_timestamp")))
    p = carry_forward(p, PAIR, order, "_start", "episode_start", "collision_timestamp", chunk_seconds)
    g = p.groupBy(*PAIR, "episode_start").agg(
        F.max("collision_timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("encounter_count"),
        F.min("distance_m").alias("min_distance_m"),
    )
    return g.select(
        *PAIR,
        "episode_start",
        "episode_end",
        (epoch_seconds("episode_end") - epoch_seconds("episode_start")).cast("bigint").alias("duration_seconds"),
        "encounter_count",
        "min_distance_m",
    )


def vessel_encounter_partners(enc: DataFrame, gap_s: int = 300) -> DataFrame:
    """Each vessel's partners: encounters, episodes, days and the closest approach.

    A pair gives two rows with equal values, one from each side.  ``enc`` is read three times.
    """
    days = enc.groupBy(*PAIR).agg(F.countDistinct("date").alias("days"))
    episodes = encounter_episodes(enc, gap_s).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("episode_count"))
    pairs = closest_approach_per_pair(enc).join(days, PAIR).join(episodes, PAIR)
    values = ["encounter_count", "episode_count", "days", "first_seen", "last_seen", "min_distance_m", "closest_timestamp"]
    side = F.explode(
        F.array(
            F.struct(F.col("mmsi_1").alias("mmsi"), F.col("mmsi_2").alias("partner_mmsi")),
            F.struct(F.col("mmsi_2").alias("mmsi"), F.col("mmsi_1").alias("partner_mmsi")),
        )
    ).alias("_s")
    return pairs.select(side, *values).select("_s.mmsi", "_s.partner_mmsi", *values)


def twin_transponders(enc: DataFrame, min_count: int = 10, w: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Id pairs reporting the very same position and speed at the same time, repeatedly."""
    dup = (
        (F.col("time_diff_seconds") == 0)
        & (F.abs(F.col("latitude_1") - F.col("latitude_2")) < w.duplicate_deg)
        & (F.abs(F.col("longitude_1") - F.col("longitude_2")) < w.duplicate_deg)
        & (F.abs(F.col("sog_1") - F.col("sog_2")) < w.duplicate_sog)
    )
    g = enc.where(F.coalesce(dup, F.lit(False))).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("twin_count"),
        F.min("collision_timestamp").alias("first_seen"),
        F.max("collision_timestamp").alias("last_seen"),
    )
    return g.where(F.col("twin_count") >= min_count)


def service_vessel_encounters(enc: DataFrame, w: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Encounters involving rescue or service craft, which the score treats as harmless."""

    def either(words):
        return F.coalesce(
            name_has_any("vessel_name_1", words) | name_has_any("vessel_name_2", words), F.lit(False)
        )

    e = enc.withColumn("_r", either(w.rescue_words)).withColumn("_s", either(w.service_words))
    g = e.where(F.col("_r") | F.col("_s")).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.min("collision_timestamp").alias("first_seen"),
        F.max("collision_timestamp").alias("last_seen"),
        F.min("distance_m").alias("min_distance_m"),
        F.max("_r").alias("rescue"),
        F.max("_s").alias("service"),
    )
    return g


def vessel_types(typed_reports: DataFrame) -> DataFrame:
    """Most frequent non-NULL ship type per vessel (ties: the least text).

    Counts are reduced per (mmsi, ship_type) first, so the ranking window only sees the
    handful of distinct types each vessel sent.
    """
    counts = typed_reports.where(F.col("ship_type").isNotNull()).groupBy("mmsi", "ship_type").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("mmsi").orderBy(F.col("_n").desc(), F.col("ship_type").asc())
    ranked = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return ranked.select("mmsi", "ship_type")


def ship_type_encounter_matrix(enc: DataFrame, types: DataFrame) -> DataFrame:
    """Encounters and distinct pairs by the (lesser, greater) pair of ship types."""
    t1 = types.select(F.col("mmsi").alias("_m1"), F.col("ship_type").alias("_t1"))
    t2 = types.select(F.col("mmsi").alias("_m2"), F.col("ship_type").alias("_t2"))
    e = enc.select(*PAIR).join(t1, F.col("mmsi_1") == F.col("_m1"), "left").join(
        t2, F.col("mmsi_2") == F.col("_m2"), "left"
    )
    a = F.coalesce(F.col("_t1"), F.lit("Undefined"))
    b = F.coalesce(F.col("_t2"), F.lit("Undefined"))
    e = e.select(*PAIR, F.least(a, b).alias("type_a"), F.greatest(a, b).alias("type_b"))
    return e.groupBy("type_a", "type_b").agg(
        F.countDistinct(*PAIR).alias("pair_count"),
        F.count(F.lit(1)).alias("encounter_count"),
    )


def encounter_heatmap(enc: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    """Encounters, distinct pairs and nearest distance per grid cell of the collision point."""
    return (
        enc.withColumn("lat_bin", grid_bin("collision_latitude", cell_degrees))
        .withColumn("lon_bin", grid_bin("collision_longitude", cell_degrees))
        .groupBy("lat_bin", "lon_bin")
        .agg(
            F.count(F.lit(1)).alias("encounter_count"),
            F.countDistinct(*PAIR).alias("pair_count"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def in_area(lat, lon, ts, areas_prefix: str = "") -> F.Column:
    """Predicate over joined watch-area columns: inside the circle and the period."""
    p = areas_prefix
    d = haversine(F.col(f"{p}center_lat"), F.col(f"{p}center_lon"), lat, lon, radius=EARTH_RADIUS_KM)
    return (d <= F.col(f"{p}radius_nm") * KM_PER_NAUTICAL_MILE) & ts.between(
        F.col(f"{p}period_start"), F.col(f"{p}period_end")
    )


def watch_area_encounters(enc: DataFrame, areas: DataFrame) -> DataFrame:
    """Per watch area: encounters in its circle and period, distinct pairs, nearest distance.

    The area table is a small fixed list, so it is broadcast; areas without encounters
    get zero counts.
    """
    a = F.broadcast(areas.select("area_id", "center_lat", "center_lon", "radius_nm", "period_start", "period_end"))
    j = enc.join(a, in_area(F.col("collision_latitude"), F.col("collision_longitude"), F.col("collision_timestamp")))
    g = j.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.countDistinct(*PAIR).alias("pair_count"),
        F.min("distance_m").alias("min_distance_m"),
    )
    out = areas.select("area_id").join(g, "area_id", "left")
    return out.select(
        "area_id",
        F.coalesce("encounter_count", F.lit(0)).cast("bigint").alias("encounter_count"),
        F.coalesce("pair_count", F.lit(0)).cast("bigint").alias("pair_count"),
        "min_distance_m",
    )


def encounter_totals(enc: DataFrame, types: DataFrame, areas: DataFrame) -> DataFrame:
    """Encounters, distinct pairs and nearest distance for every choice of day, ship type and area.

    A column that is NULL is left open: its row totals over all values, encounters outside all
    areas included.  An encounter counts once per row, even if both vessels have the type.
    Encounters are added up per pair before the totals, so busy pairs stay small.
    """
    place = ["collision_latitude", "collision_longitude", "collision_timestamp"]
    held = enc.join(areas, in_area(*[F.col(c) for c in place])).select("date", *PAIR, "distance_m", "area_id")
    anywhere = enc.select("date", *PAIR, "distance_m", F.lit(None).cast("bigint").alias("area_id"))
    pairs = anywhere.unionByName(held).groupBy("date", *PAIR, "area_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("distance_m").alias("_d")
    )
    for n in (1, 2):
        own = types.select(F.col("mmsi").alias(f"mmsi_{n}"), F.col("ship_type").alias(f"_type_{n}"))
        pairs = pairs.join(own, f"mmsi_{n}", "left")
    kinds = F.array_distinct(F.array(*[F.coalesce(f"_type_{n}", F.lit("Undefined")) for n in (1, 2)]))
    pairs = pairs.withColumn("ship_type", F.explode(F.array_append(kinds, F.lit(None).cast("string"))))
    pairs = pairs.withColumn("date", F.explode(F.array("date", F.lit(None).cast("date"))))
    key = ["date", "ship_type", "area_id"]
    each = pairs.groupBy(*key, *PAIR).agg(F.sum("_n").alias("_n"), F.min("_d").alias("_d"))
    return each.groupBy(*key).agg(
        F.sum("_n").alias("encounter_count"), F.count(F.lit(1)).alias("pair_count"), F.min("_d").alias("min_distance_m")
    )


def approx_encounter_distance_quantiles(enc: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact count and approximate median, 90th and 99th distance percentiles."""
    q = F.percentile_approx("distance_m", [0.5, 0.9, 0.99], accuracy).alias("_q")
    g = enc.groupBy("date").agg(F.count(F.lit(1)).alias("encounter_count"), q)
    return g.select(
        "date",
        "encounter_count",
        F.col("_q")[0].alias("p50_m"),
        F.col("_q")[1].alias("p90_m"),
        F.col("_q")[2].alias("p99_m"),
    )
