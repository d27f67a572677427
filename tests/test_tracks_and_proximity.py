"""Hand-built tracks: jump filtering, same-second repeats, midnight, and the proximity join.

All vessel ids, names and positions below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import ProximityConfig, TrackConfig
from tidewatch.operators import cleaning, proximity, tracks

T0 = dt.datetime(2021, 12, 13, 10, 0, 0)


def _pings(spark, rows):
    """rows: (mmsi, seconds after T0, lat, lon[, sog, name])."""
    out = []
    for r in rows:
        mmsi, s, lat, lon = r[:4]
        sog = r[4] if len(r) > 4 else 10.0
        name = r[5] if len(r) > 5 else "TEST"
        ts = T0 + dt.timedelta(seconds=s)
        out.append((ts, int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 10, mmsi, name, lat, lon, sog, 1.0))
    return spark.createDataFrame(out, schemas.PING_SCHEMA)


def _times(df):
    return sorted((r.mmsi, int((r.timestamp - T0).total_seconds())) for r in df.collect())


def test_single_pass_spike_takes_next_ping(spark):
    # good, spike (far away), good, good, 10 s apart
    p = _pings(spark, [("1", 0, 55.0, 14.0), ("1", 10, 55.5, 14.0), ("1", 20, 55.0001, 14.0), ("1", 30, 55.0002, 14.0)])
    kept = _times(tracks.clean_tracks(p))
    assert kept == [("1", 0), ("1", 30)]


def test_iterative_filter_keeps_good_after_spike(spark):
    p = _pings(spark, [("1", 0, 55.0, 14.0), ("1", 10, 55.5, 14.0), ("1", 20, 55.0001, 14.0), ("1", 30, 55.0002, 14.0)])
    kept = _times(tracks.iterative_jump_filter(p))
    assert kept == [("1", 0), ("1", 20), ("1", 30)]


def test_iterative_filter_matches_sequential_across_small_chunks(spark):
    rng = random.Random(7)
    rows, t = [], 0
    for i in range(120):
        t += rng.choice([1, 5, 10, 30])
        spike = rng.random() < 0.15
        rows.append(("9", t, 55.0 + (0.3 if spike else i * 1e-5), 14.0))
    p = _pings(spark, rows)
    got = _times(tracks.iterative_jump_filter(p, TrackConfig(chunk_seconds=60)))
    # sequential reference
    want, last = [], None
    for mmsi, s, lat, lon in rows:
        if last is None:
            ok = True
        else:
            gap = s - last[0]
            p1, p2 = math.radians(last[1]), math.radians(lat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon - last[2]) / 2) ** 2
            m = 2 * 6_371_000.0 * math.asin(math.sqrt(a))
            ok = gap > 0 and (gap > 3600 or (m / 1000) / (gap / 3600) / 1.852 <= 80)
        if ok:
            want.append((mmsi, s))
            last = (s, lat, lon)
    assert got == want


def test_iterative_filter_is_one_pass_that_carries_the_last_kept_ping_between_batches(spark):
    spikes = {2, 3, 4, 5, 6, 7, 12}
    rows = [(m, 10 * i, 55.0 + (0.5 if i in spikes else 0.0), 14.0) for m in ("1", "2") for i in range(20)]
    p = _pings(spark, rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    spark.sparkContext.setJobGroup("building the filter", "")
    try:
        kept = tracks.iterative_jump_filter(p)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building the filter")
        assert _times(kept) == sorted((m, 10 * i) for m in ("1", "2") for i in range(20) if i not in spikes)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
        spark.sparkContext.setJobGroup("tests", "")


def test_each_report_text_is_parsed_once(spark):
    raw = spark.createDataFrame(
        [("13/12/2021 10:00:00", "1", "55.2", "14.2", "10", "TEST")], "timestamp string, mmsi string, latitude string, longitude string, sog string, name string"
    )
    for found in (cleaning.preprocess(raw), cleaning.classify_reports(raw).where("reason is null")):
        assert found.count() == 1
        assert found._jdf.queryExecution().optimizedPlan().toString().count("make_timestamp(") == 1


def test_gap_limit_is_strict(spark):
    # a 500 km jump after exactly 3600 s is dropped, after 3601 s kept
    p = _pings(spark, [("1", 0, 55.0, 14.0), ("1", 3600, 59.5, 14.0), ("2", 0, 55.0, 14.0), ("2", 3601, 59.5, 14.0)])
    assert _times(tracks.clean_tracks(p)) == [("1", 0), ("2", 0), ("2", 3601)]


def test_clean_tracks_judges_each_ping_by_its_predecessor_across_chunks(spark):
    rng = random.Random(8)
    # Half an hour on both sides of midnight, with repeats, gaps and jumps.
    at = [50400 + rng.randint(-1800, 1800) for _ in range(300)]
    rows = [(str(rng.randint(1, 3)), s, 55.0 + rng.choice((0.0, 0.0001, 0.02)), 14.0, float(rng.randint(5, 7)), "A") for s in at + at[:60]]
    p = _pings(spark, rows)
    for day_scoped in (True, False):
        cfg = TrackConfig(max_gap_seconds=20, chunk_seconds=60, day_scoped=day_scoped)
        steps = tracks.segment_kinematics(cleaning.dedup_pings(p), cfg)
        want = steps.where(F.coalesce(tracks.is_plausible_step(cfg), F.lit(False))).select(*p.columns)
        got = tracks.clean_tracks(p, cfg).select(*p.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        assert 0 < got.count() < cleaning.dedup_pings(p).count()


def test_close_encounters_read_and_clean_the_pings_once(spark):
    p = _pings(spark, [("1", 0, 55.0, 14.0), ("2", 1, 55.0, 14.0)])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = proximity.encounters(tracks.clean_tracks(p))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Window [") == 1 and plan.count("ReusedExchange") == 1
        assert found.count() == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_same_second_positions_keep_first_in_order(spark):
    p = _pings(spark, [("1", 0, 55.0, 14.0), ("1", 10, 55.0002, 14.0), ("1", 10, 55.0001, 14.0)])
    out = tracks.clean_tracks(cleaning.dedup_pings(p)).collect()
    assert sorted((r.latitude) for r in out) == [55.0, 55.0001]


def test_dedup_prefers_least_sog_then_null_name(spark):
    p = _pings(spark, [("1", 0, 55.0, 14.0, 5.0, "B"), ("1", 0, 55.0, 14.0, 5.0, None), ("1", 0, 55.0, 14.0, 6.0, "A")])
    (row,) = cleaning.dedup_pings(p).collect()
    assert row.sog == 5.0 and row.vessel_name is None


def test_chunked_previous_row_matches_plain_lag(spark):
    rng = random.Random(3)
    rows = [("1", rng.randint(0, 20000), 55.0 + rng.random() * 1e-3, 14.0) for _ in range(400)]
    p = cleaning.dedup_pings(_pings(spark, rows))
    small = tracks.segment_kinematics(p, TrackConfig(chunk_seconds=120)).select("timestamp", "latitude", "prev_timestamp")
    big = tracks.segment_kinematics(p, TrackConfig(chunk_seconds=10**7)).select("timestamp", "latitude", "prev_timestamp")
    assert sorted(small.collect()) == sorted(big.collect())


def _brute(rows, max_s, max_m, same_day):
    out = set()
    for a in rows:
        for b in rows:
            if not a[0] < b[0]:
                continue
            if abs(a[1] - b[1]) > max_s:
                continue
            da, db = T0 + dt.timedelta(seconds=a[1]), T0 + dt.timedelta(seconds=b[1])
            if same_day and da.date() != db.date():
                continue
            p1, p2 = math.radians(a[2]), math.radians(b[2])
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
            if 2 * 6_371_000.0 * math.asin(math.sqrt(min(h, 1.0))) <= max_m:
                out.add((a[0], a[1], b[0], b[1]))
    return out


def _pairs(df):
    return {
        (r.mmsi_1, int((r.timestamp_1 - T0).total_seconds()), r.mmsi_2, int((r.timestamp_2 - T0).total_seconds()))
        for r in df.collect()
    }


def test_proximity_join_equals_brute_force_anywhere_on_the_sphere(spark):
    rng = random.Random(11)
    rows = []
    # clusters near the centre, near the antimeridian and near the pole
    for lat0, lon0 in ((55.2, 14.2), (10.0, 179.9995), (89.9993, 0.0), (-33.0, -179.9999)):
        for i in range(60):
            rows.append(
                (
                    f"{rng.randint(100, 130)}",
                    rng.randint(0, 200) + 50400,
                    lat0 + rng.uniform(-0.0015, 0.0015),
                    ((lon0 + rng.uniform(-0.003, 0.003) + 180) % 360) - 180,
                )
            )
    rows = list({(r[0], r[1]): r for r in rows}.values())
    p = _pings(spark, rows)
    cfg = ProximityConfig(max_seconds=30, max_meters=100.0)
    got = _pairs(proximity.encounters(p, cfg))
    assert got == _brute(rows, 30, 100.0, same_day=True)
    assert len(got) > 0


def test_midnight_pairs_only_without_day_scope(spark):
    # 23:59:55 and 00:00:05 (T0 is 10:00, so offsets to midnight are 50395/50405)
    rows = [("1", 50395, 55.0, 14.0), ("2", 50405, 55.0001, 14.0)]
    p = _pings(spark, rows)
    assert _pairs(proximity.encounters(p, ProximityConfig(day_scoped=True))) == set()
    any_day = proximity.encounters(p, ProximityConfig(day_scoped=False)).collect()
    assert len(any_day) == 1
    assert any_day[0].collision_timestamp == T0 + dt.timedelta(seconds=50400)
    assert any_day[0].date == dt.date(2021, 12, 14)


def test_collision_time_is_floor_of_mean(spark):
    rows = [("1", 1, 55.0, 14.0), ("2", 30, 55.0, 14.0)]
    (r,) = proximity.encounters(_pings(spark, rows)).collect()
    assert r.collision_timestamp == T0 + dt.timedelta(seconds=15)
    assert r.time_diff_seconds == 29


def test_slices_union_to_the_whole(spark):
    rng = random.Random(5)
    rows = [(f"{rng.randint(1, 9)}", rng.randint(0, 1200), 55.0 + rng.uniform(0, 0.001), 14.0) for _ in range(300)]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    p = _pings(spark, rows)
    whole = _pairs(proximity.encounters(p))
    edges = [T0 + dt.timedelta(seconds=s) for s in (0, 300, 330, 900, 1230)]
    parts = []
    for a, b in zip(edges, edges[1:]):
        parts.append(_pairs(proximity.encounter_slice(p, a.isoformat(" "), b.isoformat(" "))))
    union = set().union(*parts)
    assert sum(len(x) for x in parts) == len(union) == len(whole)
    assert union == whole


def test_plan_has_no_nested_loop_or_python(spark):
    p = _pings(spark, [("1", 0, 55.0, 14.0), ("2", 1, 55.0, 14.0)])
    plan = proximity.encounters(tracks.clean_tracks(p))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan and "Python" not in plan
    assert F is not None
