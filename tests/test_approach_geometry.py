"""Courses of close encounters, from made-up reports."""

from __future__ import annotations

from tidewatch.plans import queries


def test_courses_come_from_the_stored_reports(spark, scratch_dir):
    at = "05/12/2021 10:00:"
    rows = [
        (f"{at}00", "219000001", "A", "55.225", "14.245", "10", "90.5"),
        (f"{at}00", "219000001", "A", "55.225", "14.245", "10", "80"),
        (f"{at}00", "219000001", "A", "55.225", "14.245", "10", "360"),
        (f"{at}00", "219000001", "A", "55.225", "14.245", "11", "70"),
        (f"{at}10", "219000002", "B", "55.2255", "14.245", "8", None),
    ]
    reports = spark.createDataFrame(rows, "timestamp string, mmsi string, name string, latitude string, longitude string, sog string, cog string")
    reports.write.parquet(f"{scratch_dir}/ais_reports.parquet")
    found = queries.encounter_approach_geometry(spark, scratch_dir)
    # The archive is read once, before the search.
    assert not found.inputFiles()
    assert [(r.course_1, r.course_2) for r in found.collect()] == [(80.0, None)]
