"""Causes of disappearance and stages of loss on made-up reports, one vessel per case."""

from __future__ import annotations

import datetime as dt

from tidewatch.operators.disappearances import disappearance_causes

EVENT = dt.datetime(2021, 12, 5, 23, 58)


def after(seconds: int) -> dt.datetime:
    return EVENT + dt.timedelta(seconds=seconds)


def test_each_cause_and_the_next_report(spark):
    near, far = ("55.2", "14.2"), ("58.0", "11.0")
    reports = {
        "stopped": [(600, *near, "0.1"), (60, *far, "9"), (601, *near, "5")],
        "left": [(0, *near, "0.0"), (300, *far, "0.2")],
        "unusable": [(10, "91", "181", "NaN"), (10, *near, None), (20, *near, "7")],
        "silent": [(-5, *near, "8"), (601, *near, "0.0"), (90_000, *near, "8")],
        "late": [(0, *near, "8"), (1_000_000, *near, "8"), (2_000_000, *near, "8")],
        "never": [(-100, *near, "8")],
        "moving": [(100, *near, "8")],
    }
    raw = [(after(s).strftime("%d/%m/%Y %H:%M:%S"), v, la, lo, sog, None) for v, rows in reports.items() for s, la, lo, sog in rows]
    raw += [("no time", "never", *near, "0.1", None)]
    raw = spark.createDataFrame(raw, "timestamp string, mmsi string, latitude string, longitude string, sog string, name string")
    scored = [(v, "x", EVENT, v, "x", 2.0, None if v != "moving" else 5.0, 1.9, None) for v in reports]
    names = "pair_id string, pair_id_2 string, collision_timestamp timestamp, mmsi_1 string, mmsi_2 string"
    measures = ", ".join(f"vessel_{n}_avg_sog_{w}_10m double" for n in (1, 2) for w in ("before", "after"))
    got = disappearance_causes(spark.createDataFrame(scored, f"{names}, {measures}"), raw).collect()
    assert {(r.mmsi, r.vessel, r.report_count, r.cause, r.next_report_at) for r in got} == {
        ("stopped", 1, 2, "stopped", after(60)),
        ("left", 1, 1, "left_area", after(300)),
        ("unusable", 1, 3, "unusable", after(10)),
        ("silent", 1, 0, "silent", after(601)),
        ("late", 1, 0, "silent", after(1_000_000)),
        ("never", 1, 0, "silent", None),
    }
