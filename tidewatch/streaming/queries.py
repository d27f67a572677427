"""Named feed queries over a folder of input tables: each takes ``(spark, tables_dir)``.

The stream queries run the feed job (``FeedJob``) over ``ais_feed`` into a fresh folder
under the session's shared storage root and return one of its stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import feed, static_data
from tidewatch.operators.collision_course import CourseConfig
from tidewatch.sources import archive, stages
from tidewatch.streaming.feed_job import FeedJob
from tidewatch.streaming.register_job import RegisterJob


def run_feed_job(
    spark: SparkSession,
    tables_dir: str,
    rank_every_batch: bool = False,
    courses: CourseConfig | None = None,
    history: bool = False,
    visit_gap_s: int | None = None,
) -> FeedJob:
    job = FeedJob(
        spark,
        stages.new_run_folder(spark, "feed"),
        areas=archive.watch_areas(spark, tables_dir),
        rank_every_batch=rank_every_batch,
        courses=courses,
        history=history,
        visit_gap_s=visit_gap_s,
    )
    job.run(f"{tables_dir.rstrip('/')}/ais_feed.parquet")
    return job


def stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, de-duplicated, on-time pings ingested from the live feed stream."""
    return run_feed_job(spark, tables_dir).stored_pings()


def stream_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed delivery the ingest does not use, with the first reason."""
    return run_feed_job(spark, tables_dir, history=True).rejects()


def stream_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_feed_job(spark, tables_dir).latest()


def stream_late_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_feed_job(spark, tables_dir).lateness()


def stream_area_traffic_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_feed_job(spark, tables_dir).area_windows()


def stream_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_feed_job(spark, tables_dir).encounters()


def stream_close_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_feed_job(spark, tables_dir).alerts()


def predicted_collision_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that will pass within 100 metres in ten minutes, if both hold course and speed."""
    return run_feed_job(spark, tables_dir, courses=CourseConfig()).warnings()


def feed_clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_feed_job(spark, tables_dir).clean_tracks()


def stream_collision_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_feed_job(spark, tables_dir, rank_every_batch=True).ranked()


def feed_redelivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each receiver delivers reports already delivered (a batch query)."""
    return feed.feed_redelivery_counts(archive.feed(spark, tables_dir))


def stream_vessel_visits(spark: SparkSession, tables_dir: str, max_gap_s: int = 3600) -> DataFrame:
    """Each vessel's visits to the area, kept current from the live feed."""
    return run_feed_job(spark, tables_dir, visit_gap_s=max_gap_s).visits()


def typed_feed_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close encounters of the live feed with both vessels' ship types and lengths."""
    messages = archive.read_table(spark, tables_dir, "feed_static")
    return static_data.typed_encounters(run_feed_job(spark, tables_dir).encounters(), messages)


def feed_vessel_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed vessel's static data, with the period in which each version held."""
    job = RegisterJob(spark, stages.new_run_folder(spark, "register"))
    job.run(f"{tables_dir.rstrip('/')}/feed_static.parquet")
    return job.register()
