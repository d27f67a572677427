"""Rules for the decoded live feed: report identity, first delivery, lateness, validity.

A report is one distinct (mmsi, msg_time, latitude, longitude, sog, cog, heading); the
same report is often delivered more than once, by several receivers.  Its first
delivery is the one with the least ``received_at``, then the least ``msg_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import AreaConfig
from tidewatch.functions.geo import time_bin
from tidewatch.operators.cleaning import STORAGE_BUCKET_SECONDS, distance_from, moving, position_ok

REPORT_KEY = ["mmsi", "msg_time", "latitude", "longitude", "sog", "cog", "heading"]
LATENESS_S = 600


def delay_seconds() -> Column:
    """received_at minus msg_time in seconds, fractions kept."""
    return (F.unix_micros("received_at") - F.unix_micros("msg_time")) / F.lit(1_000_000.0)


def is_late(lateness_s: int = LATENESS_S) -> Column:
    return delay_seconds() > lateness_s


def first_delivery_flag(deliveries: DataFrame) -> DataFrame:
    """Adds ``is_first``: whether each delivery is the first of its report.

    A grouped ``min`` of (received_at, msg_id) per report joined back, so repeated
    reports are reduced map-side instead of sorted in a window.
    """
    first = deliveries.groupBy(*REPORT_KEY).agg(F.min(F.struct("received_at", "msg_id")).alias("_first"))
    j = deliveries.join(first, REPORT_KEY)
    return j.withColumn(
        "is_first", F.col("_first.msg_id") == F.col("msg_id")
    ).drop("_first")


def reject_reason(area: AreaConfig = AreaConfig(), lateness_s: int = LATENESS_S) -> Column:
    """First failing rule of a delivery flagged with ``is_first``; NULL when it is used."""
    start = F.to_timestamp(F.lit(area.period_start))
    end = F.to_timestamp(F.lit(area.period_end))
    lat, lon = F.col("latitude"), F.col("longitude")
    pos = position_ok(lat, lon)
    dist = distance_from(lat, lon, area.center_lat, area.center_lon)
    return (
        F.when(~F.col("is_first"), F.lit("repeat"))
        .when(is_late(lateness_s), F.lit("late"))
        .when(~F.coalesce(F.col("msg_time").between(start, end), F.lit(False)), F.lit("out_of_period"))
        .when(~pos, F.lit("bad_position"))
        .when(~moving(F.col("sog"), area), F.lit("not_moving"))
        .when(~F.coalesce(dist <= area.radius_km, F.lit(False)), F.lit("outside_area"))
    )


def feed_pings(used: DataFrame, area: AreaConfig = AreaConfig()) -> DataFrame:
    """Used deliveries as pings: the eight ping columns plus cog, heading, arrival, receiver."""
    dist = distance_from(F.col("latitude"), F.col("longitude"), area.center_lat, area.center_lon)
    return used.select(
        F.col("msg_time").alias("timestamp"),
        time_bin("msg_time", STORAGE_BUCKET_SECONDS).alias("time_bucket"),
        "mmsi",
        "vessel_name",
        "latitude",
        "longitude",
        "sog",
        dist.alias("distance_from_center_km"),
        "cog",
        "heading",
        "received_at",
        "receiver",
    )


def classify_deliveries(feed: DataFrame, area: AreaConfig = AreaConfig()) -> DataFrame:
    """Every delivery of a whole feed table with its ``reason`` (NULL when used)."""
    return first_delivery_flag(feed).withColumn("reason", reject_reason(area))


def ingest_feed(feed: DataFrame, area: AreaConfig = AreaConfig()) -> DataFrame:
    """The valid, de-duplicated, on-time pings of a whole feed table (the batch form)."""
    return feed_pings(classify_deliveries(feed, area).where(F.col("reason").isNull()), area)


def feed_rejects(feed: DataFrame, area: AreaConfig = AreaConfig()) -> DataFrame:
    c = classify_deliveries(feed, area).where(F.col("reason").isNotNull())
    return c.select("msg_id", "receiver", "mmsi", "msg_time", "received_at", "reason")


def feed_redelivery_counts(feed: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Per receiver: deliveries, first deliveries, repeats, and deliveries later than the limit."""
    f = first_delivery_flag(feed)
    return f.groupBy("receiver").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("is_first"), 1)).alias("first_deliveries"),
        F.count(F.when(~F.col("is_first"), 1)).alias("repeat_deliveries"),
        F.count(F.when(is_late(lateness_s), 1)).alias("late_deliveries"),
    )


def ping_part(feed_ping_rows: DataFrame) -> DataFrame:
    """The eight ping columns of ingested feed rows."""
    return feed_ping_rows.select(*schemas.PING_COLUMNS)
