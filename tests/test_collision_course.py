"""Collision warnings against all pairs, over the feed and on made-up traffic at high speed."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
import oracle
from pyspark.sql import functions as F

from tidewatch.operators.collision_course import CourseConfig, collision_courses, latest_per_minute
from tidewatch.plans import reference_sql
from tidewatch.streaming import queries
from tidewatch.streaming.feed_job import FeedJob


def test_warnings_equal_all_pairs(spark, data_root):
    tables = f"{data_root}/sf0.001"
    con = oracle.duck_connection(tables)
    oracle.assert_same(queries.predicted_collision_warnings(spark, tables), con, reference_sql.PREDICTED_COLLISION_WARNINGS_SQL)


def test_fast_vessels_from_afar(spark, scratch_dir):
    draw = random.Random(2)
    start = dt.datetime(2021, 12, 3, 23, 59)
    rows = []
    for i in range(600):
        # Made-up vessels on their way to a few places where they arrive at about the same time.
        arrival, sog, cog = draw.choice([30, 200, 400, 600, 655]), draw.choice([0.5, 8, 25, 60.0]), draw.choice([0, 90, 135, 270, draw.uniform(0, 360)])
        second = draw.randrange(60)
        way = sog * 1852 / 3600 * (arrival - second) / 111_195
        lat, lon = draw.choice([(55.2, 14.2), (55.3, 14.0)])
        east, north = math.sin(math.radians(cog)) / math.cos(math.radians(lat)), math.cos(math.radians(cog))
        lat, lon = lat - way * north + draw.uniform(-1, 1) * 5e-4, lon - way * east + draw.uniform(-1, 1) * 5e-4
        at = start + dt.timedelta(seconds=second)
        rows.append((i, at + dt.timedelta(seconds=draw.choice([0, 60, 61])), "r", f"{i:03}", at, lat, lon, float(sog), float(cog), 1, "s", None))
    names = "msg_id long, received_at timestamp, receiver string, mmsi string, msg_time timestamp, latitude double, longitude double, sog double, cog double, heading int, nav_status string, vessel_name string"
    feed = spark.createDataFrame(rows, names)
    feed.coalesce(1).write.parquet(f"{scratch_dir}/feed")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ais_feed AS SELECT * FROM '{scratch_dir}/feed/*.parquet'")
    latest = latest_per_minute(feed.withColumnRenamed("msg_time", "timestamp"))
    found = collision_courses(latest, CourseConfig())
    assert found.where(F.col("distance_m") > 15_000).count() > 10
    oracle.assert_same(found, con, reference_sql.PREDICTED_COLLISION_WARNINGS_SQL)


def test_warnings_are_told_once_and_in_time(spark, data_root, scratch_dir):
    feed = spark.read.parquet(f"{data_root}/sf0.001/ais_feed.parquet")
    cut = feed.agg(F.percentile_approx("msg_id", [0.4, 0.7])).first()[0]
    parts = [feed.where(F.col("msg_id") <= cut[0]), feed.where((F.col("msg_id") > cut[0]) & (F.col("msg_id") <= cut[1])), feed.where(F.col("msg_id") > cut[1])]
    told = []
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch_dir}/landing/part={i}")
        job = FeedJob(spark, f"{scratch_dir}/job", courses=CourseConfig())
        # The second stop also closes the minutes still open, as if the feed had ended.
        job.run(f"{scratch_dir}/landing", flush=i > 0)
        told.append({tuple(r) for r in job.warnings().collect()})
        assert len(told[-1]) == job.warnings().count()
    assert told[0] and told[0] <= told[1] <= told[2]
    con = oracle.duck_connection(f"{data_root}/sf0.001")
    want = {r[:3] for r in con.execute(reference_sql.PREDICTED_COLLISION_WARNINGS_SQL).fetchall()}
    open_minutes = {r[2] for r in told[1]} & {r[2] for r in told[2] - told[1]}
    assert {r[:3] for r in told[2] if r[2] not in open_minutes} == {r for r in want if r[2] not in open_minutes}
