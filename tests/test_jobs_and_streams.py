"""Stored-stage jobs and the feed stream: idempotent reruns, resumes and restarts."""

from __future__ import annotations

import datetime as dt

import oracle
from pyspark.sql import functions as F

from tidewatch.operators import feed as feed_rules
from tidewatch.plans import jobs, queries, reference_sql
from tidewatch.sources import archive
from tidewatch.streaming import queries as stream_queries
from tidewatch.streaming.feed_job import FeedJob


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_replaces_only_chosen_days_and_resumes(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    full = queries.detect_encounters(spark, tables)
    days = sorted({r.date for r in full.select("date").distinct().collect()})
    chosen = days[:2]
    out = f"{scratch_dir}/bf"
    first = jobs.backfill_encounter_days(spark, tables, days=chosen, out_dir=out, days_per_batch=1)
    again = jobs.backfill_encounter_days(spark, tables, days=chosen, out_dir=out, days_per_batch=1)
    want = _rows(full.where(F.col("date").isin(*chosen)))
    assert _rows(first) == want and _rows(again) == want


def test_batch_ingest_is_exactly_once_after_a_stop(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/inc"
    jobs.incremental_preprocess_reports(spark, tables, out_dir=out, batch_rows=700, max_batches=2)
    done = jobs.incremental_preprocess_reports(spark, tables, out_dir=out, batch_rows=700)
    rerun = jobs.incremental_preprocess_reports(spark, tables, out_dir=out, batch_rows=700)
    want = _rows(queries.preprocess_reports(spark, tables))
    assert _rows(done) == want and _rows(rerun) == want


def _split_feed(spark, tables, folder, parts):
    """Writes the feed as several files in msg_id order, like deliveries landing over time."""
    f = spark.read.parquet(f"{tables}/ais_feed.parquet")
    bounds = f.agg(F.min("msg_id"), F.max("msg_id")).collect()[0]
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        f.where((F.col("msg_id") >= lo) & (F.col("msg_id") < lo + step)).coalesce(1).write.parquet(
            f"{folder}/part={i:03d}"
        )


def test_feed_stream_in_many_batches_and_restart_matches_batch_rules(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    landing = f"{scratch_dir}/landing"
    _split_feed(spark, tables, landing, 4)
    areas = archive.watch_areas(spark, tables)
    job = FeedJob(spark, f"{scratch_dir}/feed", areas=areas)
    # First run stops after the files that exist; more files "arrive"; a restart from the
    # saved progress picks up only the new ones.
    import shutil

    staged = f"{scratch_dir}/staged"
    shutil.move(f"{landing}/part=002", f"{staged}/part=002")
    shutil.move(f"{landing}/part=003", f"{staged}/part=003")
    job.run(landing, max_files_per_trigger=1, flush=False)
    shutil.move(f"{staged}/part=002", f"{landing}/part=002")
    shutil.move(f"{staged}/part=003", f"{landing}/part=003")
    job.run(landing, max_files_per_trigger=1)
    assert job.last_batch() >= 3
    whole = archive.feed(spark, tables)
    assert _rows(job.stored_pings()) == _rows(feed_rules.ingest_feed(whole))
    assert _rows(job.rejects()) == _rows(feed_rules.feed_rejects(whole))
    one = FeedJob(spark, f"{scratch_dir}/feed_one", areas=areas)
    one.run(f"{tables}/ais_feed.parquet")
    for name in ("encounters", "alerts", "latest", "lateness", "area_windows"):
        assert _rows(getattr(job, name)()) == _rows(getattr(one, name)()), name


def test_only_recent_reports_are_remembered(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    _split_feed(spark, tables, f"{scratch_dir}/landing", 3)
    job = FeedJob(spark, f"{scratch_dir}/feed", history=False)
    job.run(f"{scratch_dir}/landing", max_files_per_trigger=1)
    whole = archive.feed(spark, tables)
    assert _rows(job.stored_pings()) == _rows(feed_rules.ingest_feed(whole))
    assert job._read("seen") is None
    last = whole.agg(F.max("received_at")).first()[0]
    kept = spark.read.parquet(f"{scratch_dir}/feed/recent/version={job.last_batch()}")
    assert kept.where(F.col("msg_time") < last - dt.timedelta(seconds=600)).count() == 0
    assert 0 < kept.count() < whole.count() / 10


def test_queries_over_the_feed_equal_their_sql(spark, data_root):
    tables = f"{data_root}/sf0.001"
    con = oracle.duck_connection(tables)
    job = stream_queries.run_feed_job(spark, tables, rank_every_batch=True)
    found = {
        "STREAM_CLOSE_ALERTS_SQL": job.alerts(),
        "FEED_CLEAN_TRACKS_SQL": job.clean_tracks(),
        "STREAM_COLLISION_RANKING_SQL": job.ranked(),
        "FEED_REDELIVERY_COUNTS_SQL": stream_queries.feed_redelivery_counts(spark, tables),
    }
    for name, rows in found.items():
        oracle.assert_same(rows, con, getattr(reference_sql, name))


def test_ranking_of_the_feed_reads_encounters_that_are_computed_once(spark, scratch_dir):
    ranking = FeedJob(spark, f"{scratch_dir}/feed").ranking()
    # The jump filter looks at previous pings; the ranking itself has no need to.
    assert "prev_timestamp" not in ranking._jdf.queryExecution().optimizedPlan().toString()
