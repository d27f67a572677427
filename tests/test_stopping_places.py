"""Stopping places, cell traffic and the cap on candidates on hand-built rows."""

from __future__ import annotations

import datetime as dt

from tidewatch.operators.candidates import candidate_ids
from tidewatch.operators.stopping_places import still_reports, stopping_places
from tidewatch.operators.traffic import unusual_cell_traffic
from tidewatch.plans import queries


def _middle(cell: int) -> float:
    return (cell + 0.5) * 0.005


def test_touching_cells_form_one_place(spark):
    # Made-up reports: (lat cell, lon cell, vessel, speed) around cell (11045, 2849).
    lain = [(0, 0, "1"), (0, 0, "1"), (1, 1, "2"), (2, 2, "3"), (2, 3, "4"), (9, 9, "1"), (9, 9, "2"), (9, 10, "3"), (20, 0, "1"), (20, 0, "2")]
    rows = [("05/12/2021 10:00:00", m, str(_middle(11045 + a)), str(_middle(2849 + b)), "0.2", None) for a, b, m in lain]
    # Moving, not known and negative speeds don't count, nor do other months.
    rows += [("05/12/2021 10:00:00", str(9 + i), str(_middle(11065)), str(_middle(2849)), s, None) for i, s in enumerate(["0.5", "NaN", "-0.1", None])]
    rows += [("05/11/2021 10:00:00", "8", str(_middle(11065)), str(_middle(2849)), "0", None)]
    raw = spark.createDataFrame(rows, "timestamp string, mmsi string, latitude string, longitude string, sog string, name string")
    met = spark.createDataFrame(
        [(_middle(11045 + a), _middle(2849 + b)) for a, b in [(1, 1), (2, 2), (2, 2), (0, 0), (20, 0)]],
        "collision_latitude double, collision_longitude double",
    )
    found = {(r[0] - 11045, r[1] - 2849): r for r in stopping_places(still_reports(raw), met).collect()}
    # Cells (0, 0) and (2, 3) see only two vessels in their neighbourhood.
    assert set(found) == {(1, 1), (9, 9)}
    assert [tuple(c) for c in found[1, 1].cells] == [(11046, 2850), (11047, 2851)]
    assert found[1, 1].encounter_count == 3 and found[9, 9].encounter_count == 0
    assert (found[9, 9].vessel_count, found[9, 9].report_count) == (3, 3)
    assert stopping_places(still_reports(raw.where("false")), met).count() == 0


def test_a_day_stands_out_by_more_than_the_limits(spark):
    day = dt.date(2021, 12, 1)
    weeks = {1: [4, 4, 4, 4, 4, 4, 4, 7], 2: [4, 4, 4, 4, 4, 4, 4, 6], 3: [5] * 7 + [0], 4: [0, 0, 0, 0, 0, 0, 7, 9], 5: [1, 3, 1, 3, 1, 3, 2, 5]}
    rows = [(day + dt.timedelta(d), cell, 0, n) for cell, week in weeks.items() for d, n in enumerate(week) if n]
    cells = spark.createDataFrame(rows, "date date, lat_bin long, lon_bin long, vessel_count long")
    found = {r.lat_bin: r for r in unusual_cell_traffic(cells, "2021-12-08", "2021-12-08").collect()}
    # Cell 4: mean 1, deviation 6 ** 0.5.  Cell 5: mean 2, deviation (6 / 7) ** 0.5.
    assert {c: r.unusual for c, r in found.items()} == {1: "high", 2: None, 3: "low", 4: "high", 5: "high"}
    assert found[3].vessel_count == 0 and found[3].week_mean == 5 and found[3].week_deviation == 0


def test_the_cap_keeps_the_closest_candidates(spark, data_root):
    thinned = queries.pair_minute_candidates(spark, f"{data_root}/sf0.01").checkpoint()
    every = candidate_ids(thinned, None).orderBy("candidate_id").collect()
    assert [r.candidate_id for r in every] == list(range(1, thinned.count() + 1)) and len(every) > 3
    assert [r.distance_m for r in every] == sorted(r.distance_m for r in every)
    assert candidate_ids(thinned, 3).orderBy("candidate_id").collect() == every[:3]
