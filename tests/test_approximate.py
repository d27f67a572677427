"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewatch.plans import jobs
from tidewatch.plans import queries as q


def test_daily_vessels_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.001"
    approx = {r.date: r for r in q.approx_daily_vessels(spark, tables).collect()}
    exact = (
        q.preprocess_reports(spark, tables)
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("mmsi").alias("v"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r.date]
        assert a.ping_count == r.n
        assert abs(a.approx_vessels - r.v) <= 0.05 * r.v


def test_distance_quantiles_within_rank_bound(spark, data_root):
    tables = f"{data_root}/sf0.001"
    enc = q.detect_encounters(spark, tables).select("date", "distance_m").collect()
    by_day = {}
    for r in enc:
        by_day.setdefault(r.date, []).append(r.distance_m)
    for r in q.approx_encounter_distance_quantiles(spark, tables).collect():
        vals = sorted(by_day[r.date])
        n = len(vals)
        assert r.encounter_count == n
        for p, v in ((0.5, r.p50_m), (0.9, r.p90_m), (0.99, r.p99_m)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_hot_cells_are_the_busiest(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = q.approx_hot_cells(spark, tables).collect()
    exact = sorted(
        (r.ping_count for r in q.grid_cell_traffic(spark, tables).collect()), reverse=True
    )
    kth = exact[min(len(exact), 20) - 1]
    assert len(got) == min(20, len(exact))
    assert all(r.approx_count >= 0.99 * kth for r in got)


def test_vessels_over_any_range_of_days(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    got = jobs.vessels_in_day_ranges(spark, tables, out_dir=scratch_dir)
    rows = {(r.first_date, r.last_date): r for r in got.collect()}
    assert len(rows) == 496
    pings = q.preprocess_reports(spark, tables).select(F.to_date("timestamp").alias("day"), "mmsi").toPandas()

    def check(found, kept):
        for (first, last), r in found.items():
            inside = kept[(kept.day >= first) & (kept.day <= last)]
            vessels = inside.mmsi.nunique()
            assert r.ping_count == len(inside)
            assert abs(r.approx_vessels - vessels) <= 0.05 * vessels

    check(rows, pings)
    # A recomputed day replaces its own summary only, even if it has lost all pings.
    day = pings.day.min()
    jobs.store_day_summaries(q.preprocess_reports(spark, tables).where("false"), f"{scratch_dir}/summaries", [day])
    again = jobs.vessels_in_ranges(spark, f"{scratch_dir}/summaries", jobs.december_days())
    check({(r.first_date, r.last_date): r for r in again.collect()}, pings[pings.day != day])
