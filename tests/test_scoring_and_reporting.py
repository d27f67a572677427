"""Scoring branches, report formatting and drawing helpers on hand-built rows.

Vessel ids and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.operators import reporting, scoring
from tidewatch.plans import queries
from tidewatch.sources import stages

T0 = dt.datetime(2021, 12, 5, 14, 6, 20)


def _scored_row(**over):
    base = {name: None for name in schemas.FEATURE_COLUMNS}
    base.update(
        candidate_id=1,
        pair_id="990000017",
        pair_id_2="990000042",
        date=T0.date(),
        mmsi_1="990000017",
        vessel_name_1="GREY HERON",
        timestamp_1=T0,
        latitude_1=55.401200,
        longitude_1=14.1105,
        sog_1=8.1,
        mmsi_2="990000042",
        vessel_name_2="MOORLAND TRADER",
        timestamp_2=T0,
        latitude_2=55.401260,
        longitude_2=14.110550,
        sog_2=5.2,
        time_diff_seconds=12,
        distance_m=7.5,
        collision_timestamp=T0,
        collision_latitude=55.40123,
        collision_longitude=14.110525,
        vessel_1_points=40,
        vessel_1_movement_m=900.0,
        vessel_1_avg_sog=9.0,
        vessel_2_points=40,
        vessel_2_movement_m=600.0,
        vessel_2_avg_sog=4.0,
        close_event_count=3,
        close_duration_seconds=120,
        raw_close_event_count=10,
        raw_min_distance_m=7.5,
        raw_max_distance_m=60.0,
        vessel_1_avg_sog_before_10m=10.0,
        vessel_1_avg_sog_after_10m=None,
        vessel_1_sog_drop_10m=None,
        vessel_1_sog_after_before_ratio=None,
        vessel_1_points_before_10m=20,
        vessel_1_points_after_10m=0,
        vessel_2_avg_sog_before_10m=4.0,
        vessel_2_avg_sog_after_10m=3.0,
        vessel_2_sog_drop_10m=1.0,
        vessel_2_sog_after_before_ratio=0.75,
        vessel_2_points_before_10m=20,
        vessel_2_points_after_10m=20,
    )
    base.update(over)
    return base


def _features(spark, rows):
    fields = [f for f in schemas.SCORED_SCHEMA.fields if f.name in schemas.FEATURE_COLUMNS]
    from pyspark.sql.types import StructType

    return spark.createDataFrame([tuple(r[f.name] for f in fields) for r in rows], StructType(fields))


def test_disappearing_vessel_takes_the_minus_sixty_branch(spark):
    (r,) = scoring.score_candidates(_features(spark, [_scored_row()])).collect()
    assert r.one_vessel_disappears_after is True
    assert r.post_collision_speed_penalty == -60.0
    expected = 0.4 * 7.5 + 0.1 * 12 + 0.2 * (300.0 / 150) + 0.001 * 120 + 0.2 * 0.0 + 0 + 0 - 60.0 + 0 + 0
    assert abs(r.score - expected) < 1e-9


def test_both_continue_and_tiers(spark):
    row = _scored_row(
        vessel_1_avg_sog_after_10m=9.0,
        vessel_1_sog_after_before_ratio=0.9,
        vessel_2_sog_after_before_ratio=0.85,
        close_duration_seconds=901,
        raw_close_event_count=501,
    )
    (r,) = scoring.score_candidates(_features(spark, [row])).collect()
    assert r.both_continue_after_collision is True
    assert r.post_collision_speed_penalty == 80.0
    assert r.long_close_penalty == 30.0 and r.raw_density_penalty == 40.0


def test_names_are_case_sensitive_and_null_safe(spark):
    rows = [
        _scored_row(vessel_name_1="rescue boat", vessel_name_2=None),
        _scored_row(candidate_id=2, vessel_name_1="DANPILOT 7", collision_timestamp=T0 + dt.timedelta(minutes=1)),
    ]
    got = {r.candidate_id: r for r in scoring.score_candidates(_features(spark, rows)).collect()}
    assert got[1].rescue_penalty == 0.0 and got[1].service_vessel_penalty == 0.0
    assert got[2].service_vessel_penalty == 80.0


def test_validation_gates_reject_edges(spark):
    rows = [
        _scored_row(),
        _scored_row(candidate_id=2, vessel_1_points=1, collision_timestamp=T0 + dt.timedelta(minutes=1)),
        _scored_row(candidate_id=3, vessel_2_movement_m=49.0, collision_timestamp=T0 + dt.timedelta(minutes=2)),
        _scored_row(candidate_id=4, raw_close_event_count=5001, collision_timestamp=T0 + dt.timedelta(minutes=3)),
        _scored_row(candidate_id=5, vessel_1_avg_sog=None, collision_timestamp=T0 + dt.timedelta(minutes=4)),
    ]
    kept = [r.candidate_id for r in scoring.validate_candidates(_features(spark, rows)).collect()]
    assert kept == [1]
    assert scoring.count_validated(scoring.validate_candidates(_features(spark, rows[1:2]))).collect()[0][0] == 0


def test_report_rounds_half_up_and_keeps_leading_zeros(spark, scratch_dir):
    scored = scoring.score_candidates(
        _features(spark, [_scored_row(mmsi_1="002190047", pair_id="002190047", distance_m=1.005, sog_1=2.675)])
    )
    rep = reporting.readable_report(scored)
    path = f"{scratch_dir}/report"
    stages.sink_single_csv(rep, path)
    (r,) = stages.scan_result_csv(spark, path, schemas.REPORT_SCHEMA).collect()
    assert r.mmsi_1 == "002190047"
    assert r.distance_between_vessels_m == 1.01
    assert r.vessel_1_speed_knots == 2.68
    assert r.collision_time == "2021-12-05 14:06:20"


def _track(spark, n, key="E"):
    rows = [
        (key, "B", T0, T0 + dt.timedelta(seconds=10 * i), "1", "X", 55.0 + i * 1e-4, 14.0, 5.0)
        for i in range(n)
    ]
    return spark.createDataFrame(
        rows,
        "pair_id STRING, pair_id_2 STRING, event_timestamp TIMESTAMP, timestamp TIMESTAMP, mmsi STRING, "
        "vessel_name STRING, latitude DOUBLE, longitude DOUBLE, sog DOUBLE",
    )


def test_direction_segments_and_time_marks_counts(spark):
    for n, segs, marks in ((1, 0, 0), (4, 3, 0), (5, 4, 4), (13, 6, 4)):
        t = _track(spark, n)
        assert reporting.direction_segments(t).count() == segs
        assert reporting.track_time_marks(t).count() == marks
    idx = sorted(r.row_index for r in reporting.track_time_marks(_track(spark, 13)).collect())
    assert idx == [0, 4, 8, 12]


def test_polylines_endpoints_and_bounds(spark):
    t = _track(spark, 5)
    (p,) = reporting.track_polylines(t).collect()
    assert p.n_points == 5 and p.points[0].timestamp == T0
    (e,) = reporting.track_endpoints(t).collect()
    assert e.start_latitude == 55.0 and abs(e.end_latitude - 55.0004) < 1e-12
    (b,) = reporting.trajectory_bounds(t).collect()
    assert abs(b.min_latitude - (55.0 - 0.01)) < 1e-12 and abs(b.min_longitude - (14.0 - 0.01)) < 1e-12


def test_labels(spark):
    df = spark.createDataFrame(
        [("1", "A", "2", None), ("3", "", "4", "B ")],
        "mmsi_1 STRING, vessel_name_1 STRING, mmsi_2 STRING, vessel_name_2 STRING",
    )
    got = {r.mmsi: r.label for r in reporting.vessel_labels(df).collect()}
    assert got == {"1": "A (1)", "2": "MMSI 2", "3": "MMSI 3", "4": "B  (4)"}
    assert F is not None


def test_sequence_numbers_are_consecutive_in_order(spark):
    from tidewatch.operators.candidates import sequence_numbers

    rows = [(i % 7, (i * 37) % 101, f"v{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "a INT, b INT, c STRING")
    order = [F.col("a").asc(), F.col("b").asc(), F.col("c").asc()]
    got = sequence_numbers(df, order, "n", partitions=5).orderBy("n").collect()
    want = sorted(rows)
    assert [r.n for r in got] == list(range(1, 301))
    assert [(r.a, r.b, r.c) for r in got] == want


def test_labels_come_from_stored_stages_not_from_the_archive_again(spark, scratch_dir):
    reports = [("13/12/2021 10:00:00", m, "55.2", "14.2", "10", "TEST") for m in ("990000017", "990000042")]
    columns = ["timestamp", "mmsi", "latitude", "longitude", "sog", "name"]
    spark.createDataFrame(reports, columns).write.parquet(f"{scratch_dir}/ais_reports.parquet")
    assert queries.vessel_labels(spark, scratch_dir).inputFiles() == []
