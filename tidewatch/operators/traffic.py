"""Traffic and track-quality measures per vessel, day, hour, grid cell and watch area.

Per-vessel sequences (daily distance, gaps, visits) use the chunked ``previous_row`` and
``carry_forward`` from ``tracks``; everything else is a grouped aggregation.  Repeated
reports are first reduced per (mmsi, timestamp) where the measure allows it, so the
sequence work runs over distinct times only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import TrackConfig
from tidewatch.functions.geo import epoch_seconds, grid_bin, haversine
from tidewatch.operators.encounter_stats import in_area
from tidewatch.operators.tracks import carry_forward, previous_row


def vessel_daily_distance(clean: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Distance along each vessel's cleaned track per day, with ping count and time span."""
    d = clean.withColumn("date", F.to_date("timestamp"))
    p = previous_row(
        d, ["mmsi", "date"], ["timestamp"], ["latitude", "longitude"], chunk_seconds=chunk_seconds
    )
    step = F.coalesce(haversine("prev_latitude", "prev_longitude", "latitude", "longitude"), F.lit(0.0))
    return p.groupBy("mmsi", "date").agg(
        F.sum(step).alias("distance_m"),
        F.count(F.lit(1)).alias("ping_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def track_gaps(clean: DataFrame, min_gap_s: int = 3600, chunk_seconds: int = 3600) -> DataFrame:
    """Consecutive cleaned pings of a vessel more than ``min_gap_s`` apart, across dates."""
    p = previous_row(
        clean, ["mmsi"], ["timestamp"], ["timestamp", "latitude", "longitude"], chunk_seconds=chunk_seconds
    )
    gap = (epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")).cast("bigint")
    p = p.withColumn("gap_seconds", gap).where(F.col("gap_seconds") > min_gap_s)
    return p.select(
        "mmsi",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        "gap_seconds",
        haversine("prev_latitude", "prev_longitude", "latitude", "longitude").alias("gap_distance_m"),
    )


def vessel_visits(pings: DataFrame, max_gap_s: int = 3600, chunk_seconds: int = 3600) -> DataFrame:
    """Each vessel's presence split into visits separated by more than ``max_gap_s``.

    Repeats are reduced to one row per (mmsi, timestamp) first, carrying their count and
    nearest distance, so the visit boundaries come from a total order.
    """
    per_second = pings.groupBy("mmsi", "timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.min("distance_from_center_km").alias("_d")
    )
    p = previous_row(per_second, ["mmsi"], ["timestamp"], ["timestamp"], chunk_seconds=chunk_seconds)
    gap = epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")
    start = F.col("prev_timestamp").isNull() | (gap > max_gap_s)
    p = p.withColumn("_start", F.when(start, F.col("timestamp")))
    p = carry_forward(p, ["mmsi"], ["timestamp"], "_start", "visit_start", chunk_seconds=chunk_seconds)
    return p.groupBy("mmsi", "visit_start").agg(
        F.max("timestamp").alias("visit_end"),
        F.sum("_n").cast("bigint").alias("ping_count"),
        F.min("_d").alias("min_distance_from_center_km"),
    )


def merge_visits(visits: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    """Join visits of a vessel that overlap or lie at most ``max_gap_s`` apart.

    Takes visits found in separate parts of the reports and returns those of all parts together.
    """
    earlier = Window.partitionBy("mmsi").orderBy("visit_start", "visit_end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("visit_end").over(earlier)
    first = reached.isNull() | (epoch_seconds("visit_start") - epoch_seconds(reached) > max_gap_s)
    so_far = Window.partitionBy("mmsi").orderBy("visit_start", "visit_end").rowsBetween(Window.unboundedPreceding, 0)
    started = visits.withColumn("_first", F.when(first, F.col("visit_start")))
    started = started.withColumn("visit_start", F.last("_first", ignorenulls=True).over(so_far))
    return started.groupBy("mmsi", "visit_start").agg(
        F.max("visit_end").alias("visit_end"),
        F.sum("ping_count").cast("bigint").alias("ping_count"),
        F.min("min_distance_from_center_km").alias("min_distance_from_center_km"),
    )


def vessel_speed_profile(pings: DataFrame) -> DataFrame:
    """Per vessel: reports, mean and top speed, first and last seen, active days, last name."""
    named = F.when(
        F.col("vessel_name").isNotNull(),
        F.struct((-epoch_seconds("timestamp")).alias("t"), F.col("vessel_name").alias("n")),
    )
    g = pings.groupBy("mmsi").agg(
        F.min(named).alias("_name"),
        F.count(F.lit(1)).alias("ping_count"),
        F.avg("sog").alias("avg_sog"),
        F.max("sog").alias("max_sog"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.countDistinct(F.to_date("timestamp")).alias("active_days"),
    )
    return g.select(
        "mmsi",
        F.col("_name.n").alias("vessel_name"),
        "ping_count",
        "avg_sog",
        "max_sog",
        "first_seen",
        "last_seen",
        "active_days",
    )


def gps_spike_counts(dedup: DataFrame, clean: DataFrame) -> DataFrame:
    """Per vessel and day: de-duplicated pings, kept pings and pings the jump filter removed."""
    a = dedup.groupBy("mmsi", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("dedup_count")
    )
    b = clean.groupBy("mmsi", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("kept_count")
    )
    j = a.join(b, ["mmsi", "date"], "left")
    kept = F.coalesce(F.col("kept_count"), F.lit(0)).cast("bigint")
    return j.select(
        "mmsi", "date", "dedup_count", kept.alias("kept_count"), (F.col("dedup_count") - kept).alias("removed_count")
    )


def duplicate_report_counts(pings: DataFrame) -> DataFrame:
    """Per vessel: rows, exact repeats, same time-and-place variants, same-second positions.

    Computed as a cascade of reductions (full row, then time and place, then time), each
    smaller than the last; NULL names group together as equal values.
    """
    rows = pings.groupBy(*pings.columns).agg(F.count(F.lit(1)).alias("_n"))
    place = rows.groupBy("mmsi", "timestamp", "latitude", "longitude").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows")
    )
    second = place.groupBy("mmsi", "timestamp").agg(
        F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_places")
    )
    v = second.groupBy("mmsi").agg(
        F.sum("_n").alias("_n"),
        F.sum("_rows").alias("_rows"),
        F.sum("_places").alias("_places"),
        F.count(F.lit(1)).alias("_seconds"),
    )
    return v.select(
        "mmsi",
        F.col("_n").cast("bigint").alias("row_count"),
        (F.col("_n") - F.col("_rows")).cast("bigint").alias("exact_repeats"),
        (F.col("_rows") - F.col("_places")).cast("bigint").alias("variant_repeats"),
        (F.col("_places") - F.col("_seconds")).cast("bigint").alias("same_second_positions"),
    )


def vessel_name_history(pings: DataFrame) -> DataFrame:
    """Names each id used, as given, with first and last seen and count; and names per id."""
    g = pings.where(F.col("vessel_name").isNotNull()).groupBy("mmsi", "vessel_name").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("ping_count"),
    )
    return g.withColumn("name_count", F.count(F.lit(1)).over(Window.partitionBy("mmsi")))


def implausible_speed_vessels(kinematics: DataFrame, cfg: TrackConfig = TrackConfig()) -> DataFrame:
    """Ids whose consecutive reports imply speeds above the jump limit, with their share."""
    gap = F.col("time_gap_seconds")
    jump = (gap > 0) & (gap <= cfg.max_gap_seconds) & (F.col("implied_speed_knots") > cfg.max_jump_knots)
    jump = F.coalesce(jump, F.lit(False))
    g = kinematics.groupBy("mmsi").agg(
        F.count(F.when(jump, F.lit(1))).alias("jump_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.max(F.when(jump, F.col("implied_speed_knots"))).alias("max_implied_speed_knots"),
    )
    g = g.where(F.col("jump_count") > 0)
    return g.select(
        "mmsi",
        "jump_count",
        "row_count",
        (F.col("jump_count") / F.col("row_count")).alias("jump_share"),
        "max_implied_speed_knots",
    )


def watch_area_traffic(valid_reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Daily reports and distinct vessels inside each watch area's circle and period.

    The watch-area list is a short fixed table, so it is broadcast; a report counts for
    every area holding it.
    """
    a = F.broadcast(
        areas.select("area_id", "center_lat", "center_lon", "radius_nm", "period_start", "period_end")
    )
    j = valid_reports.join(a, in_area(F.col("latitude"), F.col("longitude"), F.col("timestamp")))
    return j.groupBy("area_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.countDistinct("mmsi").alias("vessel_count"),
    )


def grid_cells(df: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    return df.withColumn("lat_bin", grid_bin("latitude", cell_degrees)).withColumn(
        "lon_bin", grid_bin("longitude", cell_degrees)
    )


def grid_cell_traffic(clean: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    """Daily pings and distinct vessels per grid cell."""
    return (
        grid_cells(clean, cell_degrees)
        .groupBy(F.to_date("timestamp").alias("date"), "lat_bin", "lon_bin")
        .agg(F.count(F.lit(1)).alias("ping_count"), F.countDistinct("mmsi").alias("vessel_count"))
    )


def unusual_cell_traffic(
    cells: DataFrame, first_day: str, last_day: str, least_vessels: int = 3, deviations: int = 3
) -> DataFrame:
    """Each cell's daily vessels beside the seven days before, and whether the day stands out.

    ``cells`` holds ``date``, ``lat_bin``, ``lon_bin`` and ``vessel_count``; days without a row
    count as zero.  Every count is handed to its own day and the seven after it and summed there,
    so no cell's history is gathered in one place.  The limits compare whole numbers (seven times
    the counts), so rounding decides nothing.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("_ahead")
    n = F.col("vessel_count")
    spread = cells.select("date", "lat_bin", "lon_bin", n, ahead).withColumn("date", F.date_add("date", F.col("_ahead")))
    spread = spread.where(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    before = F.col("_ahead") > 0
    days = spread.groupBy("date", "lat_bin", "lon_bin").agg(
        F.coalesce(F.sum(F.when(~before, n)), F.lit(0)).cast("bigint").alias("vessel_count"),
        F.coalesce(F.sum(F.when(before, n)), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum(F.when(before, n * n)), F.lit(0)).alias("_squares"),
    )
    off = 7 * F.col("vessel_count") - F.col("_sum")
    variance = 7 * F.col("_squares") - F.col("_sum") * F.col("_sum")
    stands_out = (F.abs(off) >= 7 * least_vessels) & (off * off > deviations * deviations * variance)
    return days.select(
        "date",
        "lat_bin",
        "lon_bin",
        "vessel_count",
        (F.col("_sum") / 7).alias("week_mean"),
        (F.sqrt(variance) / 7).alias("week_deviation"),
        F.when(stands_out, F.when(off > 0, "high").otherwise("low")).alias("unusual"),
    )


def receiver_coverage_cells(feed: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    """Deliveries and distinct reports per receiver and grid cell, beside the cell's reports from all.

    Every delivery with a real position counts, late and repeated ones too.  Where
    ``report_count`` is below ``cell_report_count``, others heard reports that this receiver missed.
    """
    cell = ["lat_bin", "lon_bin"]
    report = ["mmsi", "msg_time", "latitude", "longitude", "sog", "cog", "heading"]
    placed = feed.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    heard = grid_cells(placed, cell_degrees).groupBy("receiver", *cell, *report).agg(F.count(F.lit(1)).alias("n"))
    cells = heard.select(*cell, *report).distinct().groupBy(*cell).agg(F.count(F.lit(1)).alias("cell_report_count"))
    own = heard.groupBy("receiver", *cell).agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("report_count")
    )
    return own.join(cells, cell).select("receiver", *cell, "deliveries", "report_count", "cell_report_count")


def hourly_traffic_profile(pings: DataFrame) -> DataFrame:
    """Reports, distinct vessels and mean speed per hour of day."""
    return pings.groupBy(F.hour("timestamp").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.countDistinct("mmsi").alias("vessel_count"),
        F.avg("sog").alias("avg_sog"),
    )


def approx_daily_vessels(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reports and HyperLogLog++ estimate of distinct vessels per day."""
    return pings.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.approx_count_distinct("mmsi", rsd).cast("bigint").alias("approx_vessels"),
    )


def hot_cells(clean: DataFrame, k: int = 20, cell_degrees: float = 0.005) -> DataFrame:
    """The ``k`` busiest (date, grid cell) groups; counts come from a partial aggregation."""
    g = (
        grid_cells(clean, cell_degrees)
        .groupBy(F.to_date("timestamp").alias("date"), "lat_bin", "lon_bin")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    return g.orderBy(F.col("approx_count").desc(), "date", "lat_bin", "lon_bin").limit(k)
