"""Stored jobs run again over changed input, and text that passes through CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.functions.parsing import parse_double, parse_timestamp
from tidewatch.operators.candidates import candidate_ids
from tidewatch.operators.graph import connected_components
from tidewatch.plans import jobs, queries
from tidewatch.plans.chain import CollisionChain
from tidewatch.sources import stages


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_a_rerun_over_other_input_gives_its_report(spark, data_root, scratch_dir):
    for tables in (f"{data_root}/sf0.001", f"{data_root}/sf0.01"):
        report = jobs.collision_end_to_end(spark, tables, out_dir=scratch_dir)
        assert _rows(report) == _rows(queries.collision_report(spark, tables))


def test_a_day_without_encounters_reads_as_empty(spark, data_root, scratch_dir):
    path = f"{scratch_dir}/encounters"
    pings = queries.preprocess_reports(spark, f"{data_root}/sf0.001").select(*schemas.PING_COLUMNS)
    jobs.store_encounter_days(spark, pings, path)
    days = [r.date for r in jobs.stored_encounters(spark, path).select("date").distinct().collect()]
    before = jobs.stored_encounters(spark, path).where(f"date <> '{days[0]}'").count()
    jobs.store_encounter_days(spark, pings.where("false"), path, days[:1])
    assert jobs.stored_encounters(spark, path).count() == before


def test_no_chosen_days_give_no_rows(spark, data_root, scratch_dir):
    assert jobs.backfill_encounter_days(spark, f"{data_root}/sf0.001", days=[], out_dir=scratch_dir).count() == 0


def test_names_pass_through_csv_unchanged(spark, scratch_dir):
    names = [" OUTER ", "", None, 'SAID "AHOY"', "COMMA, BACK\\SLASH", "TWO\nLINES", "\\N", "\\\\N", "\\"]
    df = spark.createDataFrame(list(enumerate(names)), "n int, name string")
    stages.sink_single_csv(df, f"{scratch_dir}/names")
    assert {r.n: r.name for r in stages.scan_result_csv(spark, f"{scratch_dir}/names", df.schema).collect()} == dict(enumerate(names))


def test_a_final_line_feed_does_not_parse(spark):
    df = spark.createDataFrame([("55.2\n", "01/12/2021 00:00:00\n"), ("55.2", "01/12/2021 00:00:00")], "a string, b string")
    got = df.select(parse_double("a").alias("a"), parse_timestamp("b").alias("b")).collect()
    assert tuple(got[0]) == (None, None)
    assert tuple(got[1]) == (55.2, dt.datetime(2021, 12, 1))


def test_only_whole_decimal_numbers_and_real_times_parse(spark):
    numbers = {"1.": 1.0, "+.5": 0.5, "-0012e1": -120.0, "1E-2": 0.01, "Infinity": float("inf")}
    wrong = ["", ".", "-", "1e", "1d", "1.0F", " 1", "1 ", "0x1p3", "0X1", "nan", "inf", "+NaN", "1,5", "1/2", "1.2.3", None]
    df = spark.createDataFrame([(t,) for t in [*numbers, *wrong]], "a string")
    assert [r[0] for r in df.select(parse_double("a")).collect()] == [*numbers.values(), *[None] * len(wrong)]
    times = {"29/02/2020 23:59:59": dt.datetime(2020, 2, 29, 23, 59, 59)}
    wrong = ["29/02/2021 00:00:00", "01/12/2021 24:00:00", "01/12/2021 23:59:60", "01-12-2021 00:00:00", "1/12/2021 00:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in [*times, *wrong]], "a string")
    assert [r[0] for r in df.select(parse_timestamp("a")).collect()] == [*times.values(), *[None] * len(wrong)]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 1500).selectExpr("id as a", "id - 1 as b")
    got = connected_components(chain).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, 1500)]


def test_batches_follow_an_archive_that_grows(spark, data_root, scratch_dir):
    reports = spark.read.parquet(f"{data_root}/sf0.001/ais_reports.parquet").limit(3000).checkpoint()
    folder, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    # A half-full last batch, then files whose names sort last and first, then one that has grown.
    for name, low, high in (("m", 0, 9), ("z", 9, 11), ("a", 11, 15), ("m2", 15, 16)):
        part = reports.where(F.pmod(F.hash("timestamp", "mmsi"), F.lit(16)).between(low, high - 1))
        part.coalesce(1).write.parquet(f"{folder}/ais_reports.parquet/part={name}")
        got = jobs.incremental_preprocess_reports(spark, folder, out_dir=out, batch_rows=700)
        assert _rows(got) == _rows(queries.preprocess_reports(spark, folder))


def test_waiting_batches_are_taken_together(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 3)], "path string, rows long")
    done = spark.createDataFrame([("old", "a", 1)], "batch string, path string, rows long")
    taken = jobs.next_batches(sizes, done, batch_rows=5)
    assert [r[1:] for r in taken] == [("a", 1, 6), ("a", 6, 10), ("b", 0, 1), ("b", 1, 3)]
    assert [r[0] for r in taken].count(taken[1][0]) == 2 and len({r[0] for r in taken}) == 3
    assert [r[1:] for r in jobs.next_batches(sizes, done, batch_rows=5, most=1)] == [("a", 1, 6)]


def test_pings_of_a_batch_that_was_cut_off_do_not_count(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    whole = jobs.incremental_preprocess_reports(spark, tables, out_dir=scratch_dir, batch_rows=2000, max_batches=1)
    before = _rows(whole)
    cut = whole.withColumns({"date": F.to_date("timestamp"), "batch": F.lit("cut")})
    cut.write.mode("append").partitionBy("date", "batch").parquet(f"{scratch_dir}/pings")
    assert _rows(jobs.read_ingested_pings(spark, scratch_dir)) == before
    assert _rows(jobs.incremental_preprocess_reports(spark, tables, out_dir=scratch_dir)) == _rows(queries.preprocess_reports(spark, tables))


def test_only_chosen_days_are_stored_and_read(spark, data_root, scratch_dir):
    day = dt.date(2021, 12, 13)
    jobs.backfill_encounter_days(spark, f"{data_root}/sf0.001", days=[day], out_dir=scratch_dir, run="one")
    path = f"{scratch_dir}/pings/one"
    assert [r.date for r in spark.read.parquet(path).select("date").distinct().collect()] == [day]
    plan = stages.read_pings(spark, path, [day])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_a_large_day_is_written_by_several_tasks(spark, scratch_dir):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        rows = spark.range(0, 60_000, 1, 8).selectExpr("timestamp'2021-12-01' + make_interval(0, 0, 0, 0, 0, 0, id % 80000) as timestamp", "uuid() as mmsi")
        stages.sink_pings(rows.unionByName(rows.limit(10).selectExpr("timestamp + interval 3 days as timestamp", "mmsi")), scratch_dir + "/p")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = spark.read.parquet(scratch_dir + "/p").groupBy("date").agg(F.count_distinct("_metadata.file_path").alias("n")).orderBy("date").collect()
    assert files[0].n > 3 and files[1].n == 1


def test_all_numbered_candidates_or_the_closest(spark, data_root):
    chain = CollisionChain(spark, f"{data_root}/sf0.001", materialize=True)
    order = ["distance_m", "time_diff_seconds", "mmsi_1", "mmsi_2", "timestamp_1", "timestamp_2"]
    every = candidate_ids(chain.thinned, None)
    assert every.count() == chain.thinned.count()
    closest = every.orderBy(*order).limit(3)
    assert _rows(candidate_ids(chain.thinned, 3).select(*order)) == _rows(closest.select(*order))
