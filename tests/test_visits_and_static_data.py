"""Visits kept by the feed job, and static data joined as of a time."""

from __future__ import annotations

import oracle

from tidewatch.operators import feed as feed_rules
from tidewatch.operators import traffic
from tidewatch.plans import reference_sql
from tidewatch.sources import archive
from tidewatch.streaming import queries
from tidewatch.streaming.feed_job import FeedJob


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_visits_grow_with_the_feed_and_final_ones_stay(spark, data_root, scratch_dir):
    feed = spark.read.parquet(f"{data_root}/sf0.001/ais_feed.parquet")
    cuts = [-1, *feed.approxQuantile("msg_id", [0.2, 0.45, 0.7], 0.0), 2**60]
    final = set()
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        feed.where((feed.msg_id > low) & (feed.msg_id <= high)).coalesce(1).write.parquet(f"{scratch_dir}/landing/part={i}")
        # A new job each time, as after a restart.
        job = FeedJob(spark, f"{scratch_dir}/job", history=False, visit_gap_s=3600)
        job.run(f"{scratch_dir}/landing", flush=False)
        so_far = feed_rules.ingest_feed(feed.where(feed.msg_id <= high))
        assert _rows(job.visits()) == _rows(traffic.vessel_visits(so_far))
        now = {tuple(r) for r in job._read("visits").drop("batch").collect()}
        assert final <= now
        final = now
    assert final and len(final) < job.visits().count()


def test_visits_equal_their_sql(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = queries.stream_vessel_visits(spark, tables)
    oracle.assert_same(found, oracle.duck_connection(tables), reference_sql.STREAM_VESSEL_VISITS_SQL)


def test_feed_encounters_take_the_type_that_held(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = queries.typed_feed_encounters(spark, tables)
    assert found.where("ship_type_1 <> 'Undefined'").count() > 0
    oracle.assert_same(found, oracle.duck_connection(tables), reference_sql.TYPED_FEED_ENCOUNTERS_SQL)


def test_late_rows_join_visits(spark):
    names = "mmsi string, visit_start timestamp, visit_end timestamp, ping_count long, min_distance_from_center_km double"
    day = "2021-12-03"
    parts = spark.sql(
        f"""SELECT * FROM VALUES
        ('1', timestamp'{day} 01:00:00', timestamp'{day} 02:00:00', 2L, 5D),
        ('1', timestamp'{day} 03:00:00', timestamp'{day} 03:00:00', 1L, 4D),
        ('1', timestamp'{day} 01:10:00', timestamp'{day} 01:20:00', 7L, 9D),
        ('1', timestamp'{day} 04:00:01', timestamp'{day} 05:00:00', 3L, 1D)
        AS t({', '.join(n.split()[0] for n in names.split(', '))})"""
    )
    found = [(r.visit_start.hour, r.visit_end.hour, r.ping_count, r.min_distance_from_center_km) for r in traffic.merge_visits(parts).collect()]
    assert sorted(found) == [(1, 3, 10, 4.0), (4, 5, 3, 1.0)]


def test_archive_reader_needs_no_static_messages(spark, data_root):
    tables = f"{data_root}/sf0.001"
    encounters = queries.run_feed_job(spark, tables).encounters()
    none = archive.read_table(spark, tables, "feed_static").where("false")
    from tidewatch.operators.static_data import typed_encounters

    found = typed_encounters(encounters, none)
    assert found.count() == encounters.count()
    assert {tuple(r) for r in found.select("ship_type_1", "length_2").distinct().collect()} == {("Undefined", None)}
