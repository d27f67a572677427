"""Thresholds, limits and weights of the collision job, as frozen dataclasses.

Every operator takes one of these (or plain keyword arguments) so that a run can be
re-parameterised without touching code.  The defaults are the values the collision job
was designed with: a 50 nautical mile watch circle around 55.225 N, 14.245 E for
December 2021, encounters within 30 s and 100 m, and the hand-made collision score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

EARTH_RADIUS_M = 6_371_000.0
EARTH_RADIUS_KM = 6_371.0
KM_PER_NAUTICAL_MILE = 1.852


@dataclass(frozen=True)
class AreaConfig:
    """Which reports count as in the watch area and period, and as moving."""

    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_nm: float = 50.0
    period_start: str = "2021-12-01 00:00:00"
    period_end: str = "2021-12-31 23:59:59"
    min_sog: float = 0.5
    max_sog: float = 60.0
    time_format: str = "dd/MM/yyyy HH:mm:ss"

    @property
    def radius_km(self) -> float:
        return self.radius_nm * KM_PER_NAUTICAL_MILE


@dataclass(frozen=True)
class TrackConfig:
    """GPS-jump rule and the time chunk that splits long tracks across tasks."""

    max_jump_knots: float = 80.0
    max_gap_seconds: int = 3600
    day_scoped: bool = True
    # Window work over one vessel is split into chunks of this many seconds, so a
    # transmitter id shared by many craft never lands in a single task.
    chunk_seconds: int = 3600


@dataclass(frozen=True)
class ProximityConfig:
    """What counts as a close encounter and how the search is blocked."""

    max_seconds: int = 30
    max_meters: float = 100.0
    grid_degrees: float = 0.005
    day_scoped: bool = True
    # Width of the join's time bins; at twice max_seconds every ping of the copied side
    # lands in exactly two bins.
    time_bin_seconds: int | None = None

    @property
    def bin_seconds(self) -> int:
        return int(self.time_bin_seconds or max(2 * int(self.max_seconds), 1))


@dataclass(frozen=True)
class RankConfig:
    """Candidate limits, evidence windows and validation gates of the ranking."""

    max_distance_m: float = 500.0
    max_time_diff_s: int = 120
    candidate_cap: int | None = 1_000_000
    duration_half_width_s: int = 600
    density_half_width_s: int = 90
    track_half_width_s: int = 1200
    speed_window_s: int = 600
    min_points: int = 2
    min_movement_m: float = 50.0
    min_avg_sog: float = 0.2
    min_close_events: int = 1
    min_raw_events: int = 1
    max_raw_events: int = 5000
    ratio_min_before_sog: float = 0.2
    top_k: int = 100


@dataclass(frozen=True)
class ScoreWeights:
    """Weights, tiers and word lists of the collision score; lower is more likely."""

    w_raw_min_distance: float = 0.4
    w_time_diff: float = 0.1
    w_movement_balance: float = 0.2
    w_close_duration: float = 0.001
    w_long_close: float = 0.2
    duplicate_penalty: float = 100_000.0
    duplicate_deg: float = 1e-6
    duplicate_sog: float = 0.01
    # (seconds above which, penalty), highest tier first
    long_close_tiers: tuple = ((1800, 80.0), (900, 30.0), (300, 10.0))
    movement_balance_divisor: float = 150.0
    # (raw event count above which, penalty), highest tier first
    raw_density_tiers: tuple = ((1000, 80.0), (500, 40.0), (200, 15.0))
    disappear_before_sog: float = 2.0
    continue_ratio: float = 0.8
    disappear_penalty: float = -60.0
    continue_penalty: float = 80.0
    drop_threshold: float = 4.0
    drop_penalty: float = -10.0
    ratio_threshold: float = 0.55
    ratio_penalty: float = -10.0
    rescue_penalty: float = 150.0
    service_penalty: float = 80.0
    # Case-sensitive name fragments of rescue craft and of service craft.
    rescue_words: tuple = ("RESCUE", "LIFEGUARD")
    service_words: tuple = ("PILOT", "DANPILOT", "KBV", "SOUND SUPPORTER")


@dataclass(frozen=True)
class JobConfig:
    """Everything the end-to-end collision job needs."""

    area: AreaConfig = field(default_factory=AreaConfig)
    tracks: TrackConfig = field(default_factory=TrackConfig)
    proximity: ProximityConfig = field(default_factory=ProximityConfig)
    rank: RankConfig = field(default_factory=RankConfig)
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    trajectory_half_width_s: int = 600
