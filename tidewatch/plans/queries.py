"""Named queries over a folder of input tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``ais_reports.parquet``, ``ais_feed.parquet``,
``incident_log.parquet`` and ``watch_areas.parquet``.  Every query reads whole tables and
returns a lazy DataFrame; jobs that must store their stages live in
``tidewatch.plans.jobs`` and streaming jobs in ``tidewatch.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.config import JobConfig
from tidewatch.operators import (
    approach_geometry,
    cleaning,
    closest_approach,
    disappearances,
    encounter_stats,
    features,
    graph,
    reporting,
    scoring,
    stopping_places as stops,
    tracks,
    traffic,
)
from tidewatch.operators.proximity import encounter_slice as _encounter_slice
from tidewatch.plans.chain import CollisionChain
from tidewatch.sources import archive


def _chain(spark: SparkSession, tables_dir: str, cfg: JobConfig = JobConfig()) -> CollisionChain:
    """The stages for single-branch queries: one lazy plan, nothing materialised."""
    return CollisionChain(spark, tables_dir, cfg)


def _ranking_chain(spark: SparkSession, tables_dir: str, cfg: JobConfig = JobConfig()) -> CollisionChain:
    """The stages for queries that read pings and encounters in several branches."""
    return CollisionChain(spark, tables_dir, cfg, materialize=True)


# Preprocessing and cleaning -------------------------------------------------------------


def preprocess_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid pings of moving vessels in the watch area and period."""
    return _chain(spark, tables_dir).pings


def raw_report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row preprocessing drops, with the first rule it breaks."""
    return _chain(spark, tables_dir).rejects


def dedup_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ping per vessel, time and position."""
    return _chain(spark, tables_dir).dedup


def segment_kinematics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ping's step from the vessel's previous ping that day."""
    k = _chain(spark, tables_dir).kinematics
    return k.select(
        "mmsi",
        "timestamp",
        "latitude",
        "longitude",
        "sog",
        "vessel_name",
        "prev_timestamp",
        "prev_latitude",
        "prev_longitude",
        "time_gap_seconds",
        "segment_distance_m",
        "implied_speed_knots",
    )


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated pings without GPS jumps and same-second repeats."""
    return _chain(spark, tables_dir).clean


def iterative_jump_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated pings with GPS jumps judged against the last kept ping."""
    c = _chain(spark, tables_dir)
    return tracks.iterative_jump_filter(c.dedup, c.cfg.tracks)


def daily_time_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last 30-second bin and ping count per day of cleaned pings."""
    return tracks.daily_time_extent(_chain(spark, tables_dir).clean)


# Encounter detection --------------------------------------------------------------------


def detect_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every same-day pair of pings of two vessels within 30 s and 100 m."""
    return _chain(spark, tables_dir).encounters


def encounters_any_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close encounters with tracks and pairs not cut at midnight."""
    return _chain(spark, tables_dir).any_day().encounters


def encounter_slice(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2021-12-13 00:00:00",
    end: str = "2021-12-13 12:00:00",
) -> DataFrame:
    """Encounters whose first ping lies in ``[start, end)``, partners taken from outside too.

    Tracks are cleaned day by day, so only the days that the slice touches are cleaned.
    """
    c = _chain(spark, tables_dir)
    day = F.to_date("timestamp")
    touched = c.pings.where(day.between(F.lit(start).cast("timestamp").cast("date"), F.lit(end).cast("timestamp").cast("date")))
    c = CollisionChain(spark, tables_dir, c.cfg, pings=touched)
    return _encounter_slice(c.clean, start, end, c.cfg.proximity)


# Ranking --------------------------------------------------------------------------------


def pair_minute_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest encounter per vessel pair and clock minute."""
    return _ranking_chain(spark, tables_dir).thinned


def encounter_approach_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bearings and closing speed at each candidate, to tell crossings from overtaking."""
    c = CollisionChain(spark, tables_dir, materialize=True, keep=("cog",))
    return approach_geometry.approach_geometry(c.thinned, c.pings)


def candidate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest candidates up to the cap, numbered for display."""
    return _ranking_chain(spark, tables_dir).candidates


def close_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ranking_chain(spark, tables_dir)
    return features.close_duration(c.candidates, c.thinned, c.cfg.rank.duration_half_width_s)


def close_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ranking_chain(spark, tables_dir)
    return features.close_density(c.candidates, c.encounters, c.cfg.rank)


def candidate_track_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranking_chain(spark, tables_dir).track_windows


def speed_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ranking_chain(spark, tables_dir)
    return features.speed_behaviour(c.track_windows, c.cfg.rank)


def movement_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ranking_chain(spark, tables_dir)
    return features.movement_extent(c.track_windows, c.cfg.rank)


def candidate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranking_chain(spark, tables_dir).features


def validated_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranking_chain(spark, tables_dir).validated


def scored_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranking_chain(spark, tables_dir).scored


def validated_candidate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.count_validated(_ranking_chain(spark, tables_dir).validated)


def rank_collision_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most likely collisions, lowest score first."""
    return _ranking_chain(spark, tables_dir).top


def best_collision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranking_chain(spark, tables_dir).best


def top_candidates_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most likely collisions of each calendar day (a bounded per-day top-k)."""
    s = _ranking_chain(spark, tables_dir).scored.withColumn("day", F.to_date("collision_timestamp"))
    w = Window.partitionBy("day").orderBy(*scoring.score_order())
    ranked = s.withColumn("day_rank", F.row_number().over(w).cast("int")).where(F.col("day_rank") <= k)
    return ranked.select(
        "day",
        "day_rank",
        "pair_id",
        "pair_id_2",
        "collision_timestamp",
        "distance_m",
        "time_diff_seconds",
        "score",
    )


# Reporting ------------------------------------------------------------------------------


def collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.readable_report(_ranking_chain(spark, tables_dir).best)


def top_candidate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.ranked_reports(_ranking_chain(spark, tables_dir).top)


def collision_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ranking_chain(spark, tables_dir)
    return reporting.best_trajectories(c.best, c.pings, c.cfg.trajectory_half_width_s)


def top_candidate_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ranking_chain(spark, tables_dir)
    return reporting.event_trajectories(c.top, c.pings, c.cfg.trajectory_half_width_s)


def track_polylines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.track_polylines(top_candidate_trajectories(spark, tables_dir))


def track_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.track_endpoints(top_candidate_trajectories(spark, tables_dir))


def trajectory_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.trajectory_bounds(top_candidate_trajectories(spark, tables_dir))


def direction_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.direction_segments(top_candidate_trajectories(spark, tables_dir))


def track_time_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.track_time_marks(top_candidate_trajectories(spark, tables_dir))


def vessel_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.vessel_labels(_ranking_chain(spark, tables_dir).top)



# Encounter summaries --------------------------------------------------------------------


def closest_approach_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_stats.closest_approach_per_pair(_chain(spark, tables_dir).encounters)


def vessel_encounter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_stats.vessel_encounter_counts(_chain(spark, tables_dir).encounters)


def daily_encounter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_stats.daily_encounter_summary(_chain(spark, tables_dir).encounters)


def encounter_episodes(spark: SparkSession, tables_dir: str, gap_s: int = 300) -> DataFrame:
    return encounter_stats.encounter_episodes(_chain(spark, tables_dir).encounters, gap_s)


def interpolated_closest_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close both vessels of each encounter episode really came, at one and the same moment."""
    c = _ranking_chain(spark, tables_dir).with_stored_tracks()
    return closest_approach.interpolated_closest_approach(encounter_stats.encounter_episodes(c.encounters), c.clean)


def vessel_encounter_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's encounter partners, for a graph of who meets whom."""
    return encounter_stats.vessel_encounter_partners(_ranking_chain(spark, tables_dir).encounters)


def twin_transponders(spark: SparkSession, tables_dir: str, min_count: int = 10) -> DataFrame:
    return encounter_stats.twin_transponders(_chain(spark, tables_dir).encounters, min_count)


def service_vessel_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_stats.service_vessel_encounters(_chain(spark, tables_dir).encounters)


def _vessel_types(c: CollisionChain) -> DataFrame:
    kept = cleaning.classify_reports(c.raw, c.cfg.area, keep=("ship_type",)).where(F.col("reason").isNull())
    return encounter_stats.vessel_types(kept)


def ship_type_encounter_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ranking_chain(spark, tables_dir)
    return encounter_stats.ship_type_encounter_matrix(c.encounters, _vessel_types(c))


def encounter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close encounters by day, ship type and watch area, with every subtotal."""
    c = _ranking_chain(spark, tables_dir)
    return encounter_stats.encounter_totals(c.encounters, _vessel_types(c), archive.watch_areas(spark, tables_dir))


def encounter_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_stats.encounter_heatmap(_chain(spark, tables_dir).encounters)


def watch_area_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_stats.watch_area_encounters(
        _chain(spark, tables_dir).encounters, archive.watch_areas(spark, tables_dir)
    )


def approx_encounter_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_stats.approx_encounter_distance_quantiles(_chain(spark, tables_dir).encounters)


def encounter_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.encounter_groups(_chain(spark, tables_dir).encounters)


# Traffic and track quality --------------------------------------------------------------


def vessel_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.vessel_daily_distance(_chain(spark, tables_dir).clean)


def vessel_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.vessel_speed_profile(_chain(spark, tables_dir).pings)


def track_gaps(spark: SparkSession, tables_dir: str, min_gap_s: int = 3600) -> DataFrame:
    return traffic.track_gaps(_chain(spark, tables_dir).clean, min_gap_s)


def gps_spike_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _chain(spark, tables_dir)
    return traffic.gps_spike_counts(c.dedup, c.clean)


def duplicate_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.duplicate_report_counts(_chain(spark, tables_dir).pings)


def vessel_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.vessel_name_history(_chain(spark, tables_dir).pings)


def vessel_visits(spark: SparkSession, tables_dir: str, max_gap_s: int = 3600) -> DataFrame:
    return traffic.vessel_visits(_chain(spark, tables_dir).pings, max_gap_s)


def implausible_speed_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _chain(spark, tables_dir)
    return traffic.implausible_speed_vessels(c.kinematics, c.cfg.tracks)


def watch_area_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _chain(spark, tables_dir)
    valid = cleaning.valid_moving_reports(c.raw, c.cfg.area)
    return traffic.watch_area_traffic(valid, archive.watch_areas(spark, tables_dir))


def grid_cell_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.grid_cell_traffic(_chain(spark, tables_dir).clean)


def unusual_cell_traffic(spark: SparkSession, tables_dir: str, cell_degrees: float = 0.05) -> DataFrame:
    """Map cells with far more or fewer vessels than in the week before."""
    c = _chain(spark, tables_dir)
    first = dt.date.fromisoformat(c.cfg.area.period_start[:10]) + dt.timedelta(days=7)
    cells = traffic.grid_cell_traffic(c.clean, cell_degrees)
    return traffic.unusual_cell_traffic(cells, str(first), c.cfg.area.period_end[:10])


def stopping_places(spark: SparkSession, tables_dir: str, least_vessels: int = 3) -> DataFrame:
    """Harbours and anchorages, with the close encounters that fall there."""
    c = _chain(spark, tables_dir)
    return stops.stopping_places(stops.still_reports(c.raw, c.cfg.area), c.encounters, least_vessels)


def receiver_coverage_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each shore receiver hears per grid cell, to map gaps in the feed's coverage."""
    return traffic.receiver_coverage_cells(archive.feed(spark, tables_dir))


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic_profile(_chain(spark, tables_dir).pings)


def approx_daily_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_daily_vessels(_chain(spark, tables_dir).pings)


def approx_hot_cells(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return traffic.hot_cells(_chain(spark, tables_dir).clean, k)


# Incidents ------------------------------------------------------------------------------


def disappearance_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether vessels that vanish after a likely collision stopped, left the area or fell silent."""
    c = _ranking_chain(spark, tables_dir)
    return disappearances.disappearance_causes(c.scored.checkpoint(), c.raw, c.cfg.area)


# Learning from incidents --------------------------------------------------------------


def collision_classifier_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a collision classifier on validated candidates labelled by reported collisions."""
    from tidewatch.operators import learning

    return learning.classifier_summary(_ranking_chain(spark, tables_dir).scored, archive.incidents(spark, tables_dir))


def collision_probability_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every validated candidate by the classifier's collision probability."""
    from tidewatch.operators import learning

    return learning.probability_ranking(_ranking_chain(spark, tables_dir).scored, archive.incidents(spark, tables_dir))


def score_weight_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the hand-made score's weights so reported collisions rank first."""
    from tidewatch.operators import learning

    return learning.calibrate_score_weights(
        _ranking_chain(spark, tables_dir).scored, archive.incidents(spark, tables_dir)
    )
