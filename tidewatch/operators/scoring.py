"""Validation gates, the hand-made collision score, and the top-k ranking.

A lower score means a more likely collision.  Tiers use strict ``>``; the first match
wins.  NULL conditions fail, so a NULL flag or name adds no penalty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import RankConfig, ScoreWeights
from tidewatch.functions.text import name_has_any

# Ranking order of scored candidates; the last four columns make it total.
SCORE_ORDER = [
    "score",
    "distance_m",
    "time_diff_seconds",
    "mmsi_1",
    "mmsi_2",
    "timestamp_1",
    "timestamp_2",
]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def validate_candidates(features: DataFrame, cfg: RankConfig = RankConfig()) -> DataFrame:
    """Both vessels really moved and the encounter density is plausible."""
    cond = F.lit(True)
    for n in (1, 2):
        cond = (
            cond
            & (F.col(f"vessel_{n}_points") >= cfg.min_points)
            & (F.col(f"vessel_{n}_movement_m") >= cfg.min_movement_m)
            & (F.col(f"vessel_{n}_avg_sog") >= cfg.min_avg_sog)
        )
    cond = (
        cond
        & (F.col("close_event_count") >= cfg.min_close_events)
        & F.col("raw_close_event_count").between(cfg.min_raw_events, cfg.max_raw_events)
    )
    return features.where(_true(cond))


def _tiers(value: Column, tiers) -> Column:
    out = None
    for bound, penalty in tiers:
        out = F.when(value > bound, F.lit(float(penalty))) if out is None else out.when(
            value > bound, F.lit(float(penalty))
        )
    return out.otherwise(F.lit(0.0)) if out is not None else F.lit(0.0)


def score_candidates(validated: DataFrame, w: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Add the 12 scoring columns; ``score`` sums them with the weights, in a fixed order."""
    c = F.col
    dup = F.when(
        _true(
            (F.abs(c("latitude_1") - c("latitude_2")) < w.duplicate_deg)
            & (F.abs(c("longitude_1") - c("longitude_2")) < w.duplicate_deg)
            & (F.abs(c("sog_1") - c("sog_2")) < w.duplicate_sog)
            & (c("time_diff_seconds") == 0)
        ),
        F.lit(float(w.duplicate_penalty)),
    ).otherwise(F.lit(0.0))
    long_close = _tiers(c("close_duration_seconds"), w.long_close_tiers)
    balance = F.abs(c("vessel_1_movement_m") - c("vessel_2_movement_m")) / w.movement_balance_divisor
    density = _tiers(c("raw_close_event_count"), w.raw_density_tiers)
    max_drop = F.greatest("vessel_1_sog_drop_10m", "vessel_2_sog_drop_10m")
    min_ratio = F.least("vessel_1_sog_after_before_ratio", "vessel_2_sog_after_before_ratio")
    both_continue = (c("vessel_1_sog_after_before_ratio") >= w.continue_ratio) & (
        c("vessel_2_sog_after_before_ratio") >= w.continue_ratio
    )
    disappears = (
        (c("vessel_1_avg_sog_before_10m") >= w.disappear_before_sog)
        & c("vessel_1_avg_sog_after_10m").isNull()
    ) | (
        (c("vessel_2_avg_sog_before_10m") >= w.disappear_before_sog)
        & c("vessel_2_avg_sog_after_10m").isNull()
    )
    d = (
        validated.withColumn("duplicate_penalty", dup)
        .withColumn("long_close_penalty", long_close)
        .withColumn("movement_balance_penalty", balance)
        .withColumn("raw_density_penalty", density)
        .withColumn("max_sog_drop_10m", max_drop)
        .withColumn("min_sog_after_before_ratio", min_ratio)
        .withColumn("both_continue_after_collision", both_continue)
        .withColumn("one_vessel_disappears_after", disappears)
    )
    post = (
        F.when(c("one_vessel_disappears_after"), F.lit(float(w.disappear_penalty)))
        .when(c("both_continue_after_collision"), F.lit(float(w.continue_penalty)))
        .when(c("max_sog_drop_10m") >= w.drop_threshold, F.lit(float(w.drop_penalty)))
        .when(c("min_sog_after_before_ratio") <= w.ratio_threshold, F.lit(float(w.ratio_penalty)))
        .otherwise(F.lit(0.0))
    )
    def names_any(words):
        return name_has_any("vessel_name_1", words) | name_has_any("vessel_name_2", words)

    rescue = F.when(names_any(w.rescue_words), F.lit(float(w.rescue_penalty))).otherwise(F.lit(0.0))
    service = F.when(names_any(w.service_words), F.lit(float(w.service_penalty))).otherwise(F.lit(0.0))
    d = (
        d.withColumn("post_collision_speed_penalty", post)
        .withColumn("rescue_penalty", rescue)
        .withColumn("service_vessel_penalty", service)
    )
    score = (
        F.lit(w.w_raw_min_distance) * c("raw_min_distance_m")
        + F.lit(w.w_time_diff) * c("time_diff_seconds")
        + F.lit(w.w_movement_balance) * c("movement_balance_penalty")
        + F.lit(w.w_close_duration) * c("close_duration_seconds")
        + F.lit(w.w_long_close) * c("long_close_penalty")
        + c("raw_density_penalty")
        + c("duplicate_penalty")
        + c("post_collision_speed_penalty")
        + c("rescue_penalty")
        + c("service_vessel_penalty")
    )
    return d.withColumn("score", score).select(*schemas.SCORED_COLUMNS)


def score_order() -> list[Column]:
    return [F.col(x).asc() for x in SCORE_ORDER]


def top_candidates(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most likely collisions (Spark plans a bounded top-k, not a full sort)."""
    return scored.orderBy(*score_order()).limit(k)


def best_collision(scored: DataFrame) -> DataFrame:
    """The single most likely collision; no row when nothing validated."""
    return scored.orderBy(*score_order()).limit(1)


def count_validated(validated: DataFrame) -> DataFrame:
    """One row with the number of validated candidates (zero is a valid answer)."""
    return validated.agg(F.count(F.lit(1)).cast("bigint").alias("candidate_count"))
