"""Closest approach of moving vessels against a loop over every second, on made-up tracks."""

from __future__ import annotations

import datetime as dt
import math
import random

from tidewatch.operators.closest_approach import interpolated_closest_approach

START = dt.datetime(2021, 12, 1, 23, 55)


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def place(track, second, max_gap=300):
    if second in track:
        return track[second]
    before = max((t for t in track if t < second), default=None)
    after = min((t for t in track if t > second), default=None)
    if before is None or after is None or after - before > max_gap:
        return None
    part = (second - before) / (after - before)
    return tuple(a + (b - a) * part for a, b in zip(track[before], track[after]))


def test_equals_a_loop_over_seconds(spark):
    draw = random.Random(11)
    tracks = {}
    for vessel in "abcd":
        second, lat, lon, track = 0, 55.0, 14.0, {}
        while second < 3000:
            track[second] = (lat, lon)
            step = draw.choice([1, 7, 10, 60, 300, 301, 400])
            second, lat, lon = second + step, lat + draw.uniform(-1, 1) * 1e-3, lon + draw.uniform(-1, 1) * 1e-3
        tracks[vessel] = track
    tracks["e"] = {700: (55.0, 14.0)}

    def at(second):
        return START + dt.timedelta(seconds=second)

    pings = [(v, at(s), *p) for v, track in tracks.items() for s, p in track.items()]
    episodes = [("a", "b", 100, 2000), ("a", "c", 310, 310), ("b", "d", 2990, 3200), ("c", "e", 650, 660), ("a", "gone", 0, 50), ("d", "e", 9000, 9001)]
    table = spark.createDataFrame([(a, b, at(s), at(e)) for a, b, s, e in episodes], "mmsi_1 string, mmsi_2 string, episode_start timestamp, episode_end timestamp")
    got = interpolated_closest_approach(table, spark.createDataFrame(pings, "mmsi string, timestamp timestamp, latitude double, longitude double"))
    rows = {(r.mmsi_1, r.mmsi_2): r for r in got.collect()}
    assert len(rows) == len(episodes)
    for a, b, start, end in episodes:
        both = [(s, place(tracks.get(a, {}), s), place(tracks.get(b, {}), s)) for s in range(start - 90, end + 91)]
        near = [(round(metres(p, q), 2), s, *p, *q) for s, p, q in both if p and q]
        r = rows[a, b]
        if not near:
            assert r.closest_timestamp is None and r.closest_distance_m is None and r.latitude_1 is None
            continue
        want = min(near)
        assert (r.closest_distance_m, r.closest_timestamp) == (want[0], at(want[1]))
        assert all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip((r.latitude_1, r.longitude_1, r.latitude_2, r.longitude_2), want[2:]))
