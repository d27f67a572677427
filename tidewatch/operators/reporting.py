"""Evidence and presentation for ranked events: reports, trajectories and drawing data.

Everything works for any number of events at once.  The event side is the top k of the
ranking, so it is broadcast with a size bound that comes from k itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.functions.formatting import MARK_TIME_FORMAT, format_time, round_half_up
from tidewatch.functions.geo import epoch_seconds
from tidewatch.functions.text import vessel_label
from tidewatch.operators.scoring import score_order

EVENT_KEY = ["pair_id", "pair_id_2", "event_timestamp"]
TRACK_KEY = EVENT_KEY + ["mmsi"]
TRACK_ORDER = ["timestamp", "latitude", "longitude", "sog"]


def _report_exprs() -> list[Column]:
    return [
        format_time("collision_timestamp").alias("collision_time"),
        round_half_up("collision_latitude", 6).alias("collision_latitude"),
        round_half_up("collision_longitude", 6).alias("collision_longitude"),
        F.col("vessel_name_1"),
        F.col("mmsi_1").cast("string").alias("mmsi_1"),
        format_time("timestamp_1").alias("vessel_1_ais_time"),
        round_half_up("latitude_1", 6).alias("vessel_1_latitude"),
        round_half_up("longitude_1", 6).alias("vessel_1_longitude"),
        round_half_up("sog_1", 2).alias("vessel_1_speed_knots"),
        F.col("vessel_name_2"),
        F.col("mmsi_2").cast("string").alias("mmsi_2"),
        format_time("timestamp_2").alias("vessel_2_ais_time"),
        round_half_up("latitude_2", 6).alias("vessel_2_latitude"),
        round_half_up("longitude_2", 6).alias("vessel_2_longitude"),
        round_half_up("sog_2", 2).alias("vessel_2_speed_knots"),
        round_half_up("distance_m", 2).alias("distance_between_vessels_m"),
        F.col("time_diff_seconds").cast("bigint").alias("time_diff_seconds"),
        round_half_up("score", 2).alias("collision_score"),
    ]


def readable_report(scored: DataFrame) -> DataFrame:
    """The 18 readable report columns: text times, 6-decimal positions, 2-decimal values."""
    return scored.select(*_report_exprs())


def ranked_reports(top: DataFrame) -> DataFrame:
    """Report lines of ranked candidates, with ``position`` 1..k in ranking order.

    ``top`` is already limited to k rows, so the numbering window is bounded by k.
    """
    pos = F.row_number().over(Window.orderBy(*score_order())).cast("int").alias("position")
    return top.select("*", pos).select("position", *_report_exprs())


def event_windows(events: DataFrame, half_width_s: int = 600) -> DataFrame:
    """(event key, vessel mmsi, window) rows of ranked events, one per vessel."""
    v = F.explode(F.array(F.col("mmsi_1"), F.col("mmsi_2"))).alias("_vm")
    return events.select(
        "pair_id",
        "pair_id_2",
        F.col("collision_timestamp").alias("event_timestamp"),
        v,
    )


def event_trajectories(
    events: DataFrame, pings: DataFrame, half_width_s: int = 600, small_events: bool = True
) -> DataFrame:
    """Both vessels' pings within ``half_width_s`` of each event, inclusive.

    ``events`` holds ranked rows (pair_id, pair_id_2, collision_timestamp, mmsi_1,
    mmsi_2).  With ``small_events`` (the top k, bounded by k) the event side is broadcast
    and the pings are read once, in a map-side hash join on the vessel id.
    """
    ev = event_windows(events, half_width_s).withColumn("_et", epoch_seconds("event_timestamp"))
    if small_events:
        ev = F.broadcast(ev)
    p = pings.withColumn("_pt", epoch_seconds("timestamp"))
    j = p.join(
        ev,
        on=(p["mmsi"] == ev["_vm"]) & (F.abs(p["_pt"] - ev["_et"]) <= half_width_s),
        how="inner",
    )
    return j.select(*EVENT_KEY, *schemas.TRAJECTORY_COLUMNS)


def best_trajectories(best: DataFrame, pings: DataFrame, half_width_s: int = 600) -> DataFrame:
    """Evidence tracks of the single best event, ordered by mmsi then time."""
    t = event_trajectories(best, pings, half_width_s)
    return t.select(*schemas.TRAJECTORY_COLUMNS).orderBy("mmsi", "timestamp")


def _track_window():
    return Window.partitionBy(*TRACK_KEY).orderBy(*TRACK_ORDER)


def track_polylines(traj: DataFrame) -> DataFrame:
    """Time-ordered point list per event and vessel, repeats included."""
    pt = F.struct(*TRACK_ORDER)
    g = traj.groupBy(*TRACK_KEY).agg(F.array_sort(F.collect_list(pt)).alias("_pts"))
    points = F.transform(
        "_pts",
        lambda p: F.struct(
            p["timestamp"].alias("timestamp"),
            p["latitude"].alias("latitude"),
            p["longitude"].alias("longitude"),
        ),
    )
    return g.select(*TRACK_KEY, points.alias("points"), F.size("_pts").cast("bigint").alias("n_points"))


def track_endpoints(traj: DataFrame) -> DataFrame:
    """First and last time and position of each event track, in track order."""
    pt = F.struct(*TRACK_ORDER)
    g = traj.groupBy(*TRACK_KEY).agg(F.min(pt).alias("_s"), F.max(pt).alias("_e"))
    return g.select(
        *TRACK_KEY,
        F.col("_s.timestamp").alias("start_timestamp"),
        F.col("_s.latitude").alias("start_latitude"),
        F.col("_s.longitude").alias("start_longitude"),
        F.col("_e.timestamp").alias("end_timestamp"),
        F.col("_e.latitude").alias("end_latitude"),
        F.col("_e.longitude").alias("end_longitude"),
    )


def trajectory_bounds(traj: DataFrame, pad: float = 0.15, min_pad_deg: float = 0.01) -> DataFrame:
    """Box around both tracks of each event, each axis padded by max(pad * span, min_pad)."""
    g = traj.groupBy(*EVENT_KEY).agg(
        F.min("latitude").alias("_la0"),
        F.max("latitude").alias("_la1"),
        F.min("longitude").alias("_lo0"),
        F.max("longitude").alias("_lo1"),
    )
    pad_lat = F.greatest((F.col("_la1") - F.col("_la0")) * pad, F.lit(min_pad_deg))
    pad_lon = F.greatest((F.col("_lo1") - F.col("_lo0")) * pad, F.lit(min_pad_deg))
    return g.select(
        *EVENT_KEY,
        (F.col("_la0") - pad_lat).alias("min_latitude"),
        (F.col("_la1") + pad_lat).alias("max_latitude"),
        (F.col("_lo0") - pad_lon).alias("min_longitude"),
        (F.col("_lo1") + pad_lon).alias("max_longitude"),
    )


def _numbered(traj: DataFrame) -> DataFrame:
    w = _track_window()
    n = F.count(F.lit(1)).over(Window.partitionBy(*TRACK_KEY))
    return traj.select(
        *TRACK_KEY,
        *[c for c in TRACK_ORDER if c != "timestamp"],
        "timestamp",
        (F.row_number().over(w) - 1).alias("_i"),
        n.alias("_n"),
    )


def direction_segments(traj: DataFrame, parts: int = 6) -> DataFrame:
    """Segments from point i to i+1 for i = 0, step, 2 step, ... < n-1; step = max(1, n div parts)."""
    d = _numbered(traj)
    w = _track_window()
    d = d.withColumn("_to_lat", F.lead("latitude").over(w)).withColumn(
        "_to_lon", F.lead("longitude").over(w)
    )
    step = F.greatest(F.floor(F.col("_n") / parts), F.lit(1))
    keep = (F.col("_i") < F.col("_n") - 1) & (F.col("_i") % step == 0)
    return d.where(keep).select(
        *TRACK_KEY,
        F.col("_i").cast("int").alias("seg_index"),
        F.col("latitude").alias("from_latitude"),
        F.col("longitude").alias("from_longitude"),
        F.col("_to_lat").alias("to_latitude"),
        F.col("_to_lon").alias("to_longitude"),
    )


def track_time_marks(traj: DataFrame, min_points: int = 5) -> DataFrame:
    """Points 0, n div 3, 2n div 3 and n-1 of tracks with at least ``min_points`` rows."""
    d = _numbered(traj)
    n, i = F.col("_n"), F.col("_i")
    marks = (i == 0) | (i == F.floor(n / 3)) | (i == F.floor(2 * n / 3)) | (i == n - 1)
    return d.where((n >= min_points) & marks).select(
        *TRACK_KEY,
        i.cast("int").alias("row_index"),
        "timestamp",
        "latitude",
        "longitude",
        format_time("timestamp", MARK_TIME_FORMAT).alias("label"),
    )


def vessel_labels(ranked: DataFrame) -> DataFrame:
    """Display label per distinct (mmsi, vessel_name) of ranked events."""
    pairs = ranked.select(
        F.explode(
            F.array(
                F.struct(F.col("mmsi_1").alias("mmsi"), F.col("vessel_name_1").alias("vessel_name")),
                F.struct(F.col("mmsi_2").alias("mmsi"), F.col("vessel_name_2").alias("vessel_name")),
            )
        ).alias("_v")
    ).select("_v.mmsi", "_v.vessel_name")
    return pairs.distinct().select("mmsi", "vessel_name", vessel_label("mmsi", "vessel_name").alias("label"))
