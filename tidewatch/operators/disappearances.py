"""Why a vessel vanished from the tracks after an encounter.

Reports of the vessels concerned are joined to the events by ten-minute bucket, so an id that many
craft share is spread over its buckets.  The next sign of life may come weeks later: it is looked up
among the first report of each later bucket, not among all reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import AreaConfig, RankConfig, ScoreWeights
from tidewatch.functions.geo import epoch_seconds
from tidewatch.operators.cleaning import distance_from, normalize_reports, position_ok

EVENT = ["pair_id", "pair_id_2", "collision_timestamp", "vessel", "mmsi"]


def vanished_vessels(scored: DataFrame, before_sog: float = ScoreWeights.disappear_before_sog) -> DataFrame:
    """Vessels of scored candidates that moved before the encounter and have no ping after it."""
    sides = [
        F.struct(
            F.lit(n).alias("vessel"),
            F.col(f"mmsi_{n}").alias("mmsi"),
            F.col(f"vessel_{n}_avg_sog_before_10m").alias("before"),
            F.col(f"vessel_{n}_avg_sog_after_10m").alias("after"),
        )
        for n in (1, 2)
    ]
    each = scored.select(*EVENT[:3], F.inline(F.array(*sides)))
    return each.where((F.col("before") >= before_sog) & F.col("after").isNull()).select(*EVENT)


def disappearance_causes(
    scored: DataFrame, raw: DataFrame, area: AreaConfig = AreaConfig(), window_s: int = RankConfig.speed_window_s
) -> DataFrame:
    """What all archive reports say of each vanished vessel in the ``window_s`` after the encounter.

    ``cause`` is the first that applies: ``stopped`` (in the area, too slow for a ping), ``left_area``,
    ``unusable`` (reports without a use) or ``silent`` (no report).  ``next_report_at`` is the
    vessel's next report with a readable time, however late.
    """
    events = vanished_vessels(scored).withColumn("at", epoch_seconds("collision_timestamp"))
    events = events.withColumn("bucket", F.floor(F.col("at") / window_s))
    lat, lon, sog = F.col("latitude"), F.col("longitude"), F.col("sog")
    inside = distance_from(lat, lon, area.center_lat, area.center_lon) <= area.radius_km
    valid = position_ok(lat, lon)
    reports = normalize_reports(raw, area).where("timestamp is not null and mmsi is not null")
    reports = reports.join(events.select("mmsi").distinct(), "mmsi", "left_semi").select(
        F.col("mmsi").alias("_mmsi"),
        epoch_seconds("timestamp").alias("t"),
        F.floor(epoch_seconds("timestamp") / window_s).alias("_bucket"),
        F.coalesce(valid & inside & (sog >= 0) & (sog < area.min_sog), F.lit(False)).alias("stopped"),
        F.coalesce(valid & ~inside, F.lit(False)).alias("left"),
    )
    # The window after an event ends in the next bucket at the latest.
    near = events.withColumn("near", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1))).join(
        reports, (F.col("mmsi") == F.col("_mmsi")) & (F.col("near") == F.col("_bucket")) & (F.col("t") > F.col("at")), "left"
    )
    within = F.col("t") <= F.col("at") + window_s
    found = near.groupBy(*EVENT, "bucket").agg(
        F.count_if(within).alias("report_count"),
        F.coalesce(F.bool_or(within & F.col("stopped")), F.lit(False)).alias("stopped"),
        F.coalesce(F.bool_or(within & F.col("left")), F.lit(False)).alias("left"),
        F.min("t").alias("soon"),
    )
    firsts = reports.groupBy(F.col("_mmsi").alias("mmsi"), F.col("_bucket").alias("bucket")).agg(F.min("t").alias("first"))
    asked = events.select("mmsi", (F.col("bucket") + 1).alias("bucket")).distinct()
    later = Window.partitionBy("mmsi").orderBy(F.desc("bucket")).rangeBetween(Window.unboundedPreceding, -1)
    buckets = firsts.join(asked.withColumn("asked", F.lit(True)), ["mmsi", "bucket"], "full")
    afterwards = buckets.withColumn("later", F.min("first").over(later)).where("asked")
    afterwards = afterwards.select("mmsi", (F.col("bucket") - 1).alias("bucket"), "later")
    cause = (
        F.when(F.col("stopped"), "stopped").when(F.col("left"), "left_area").when(F.col("report_count") > 0, "unusable").otherwise("silent")
    )
    return found.join(afterwards, ["mmsi", "bucket"], "left").select(
        *EVENT, "report_count", cause.alias("cause"), F.timestamp_seconds(F.coalesce("soon", "later")).alias("next_report_at")
    )
