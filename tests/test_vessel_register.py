"""The register of static data after late messages and restarts, against plain SQL."""

from __future__ import annotations

import duckdb
import oracle
import pytest
from pyspark.sql import functions as F

from tidewatch.plans import reference_sql
from tidewatch.streaming import queries
from tidewatch.streaming.register_job import RegisterJob


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_register_equals_its_sql(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    con = oracle.duck_connection(tables)
    oracle.assert_same(queries.feed_vessel_register(spark, tables), con, reference_sql.FEED_VESSEL_REGISTER_SQL)


def test_late_messages_change_only_what_follows(spark, data_root, scratch_dir):
    messages = spark.read.parquet(f"{data_root}/sf0.01/feed_static.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for i in range(3):
        # Dealt by chance, so that each part has messages from before those of the last one.
        part = messages.where(F.pmod(F.xxhash64("static_id"), F.lit(3)) == i)
        part.coalesce(1).write.parquet(f"{scratch_dir}/landing/part={i}")
        job = RegisterJob(spark, f"{scratch_dir}/job")
        job.run(f"{scratch_dir}/landing")
        con.execute(f"CREATE OR REPLACE VIEW feed_static AS SELECT * FROM '{scratch_dir}/landing/*/*.parquet'")
        oracle.assert_same(job.register(), con, reference_sql.FEED_VESSEL_REGISTER_SQL)
    # A batch that runs again changes nothing.
    job.process(part, 2)
    oracle.assert_same(job.register(), con, reference_sql.FEED_VESSEL_REGISTER_SQL)
