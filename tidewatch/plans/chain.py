"""The collision job's stages as one lazily built chain of DataFrames.

``CollisionChain`` wires the operators together once, so every query that needs, say,
the cleaned tracks or the scored candidates asks the chain for them.  Nothing runs until
an action; Catalyst sees each query as one plan and reuses identical exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewatch.config import JobConfig, ProximityConfig, TrackConfig
from tidewatch.operators import candidates, cleaning, features, proximity, scoring, tracks
from tidewatch.sources import archive
from tidewatch.sources.stages import ensure_checkpoint_dir


class CollisionChain:
    """Lazily derived stages of the collision job over one set of input tables.

    ``pings`` may be supplied instead of the raw archive (for instance pings from the
    live feed); then every stage downstream of preprocessing uses them.

    With ``materialize`` the pings and the encounters are each computed once and cut
    from their lineage with ``checkpoint()`` into the session's checkpoint folder: the
    ranking reads both in several branches (thinning, density, track windows, evidence),
    and without it each branch would rescan and re-clean the archive.  ``keep`` names further
    columns of the archive that the pings carry along.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None = None,
        cfg: JobConfig = JobConfig(),
        pings: DataFrame | None = None,
        clean: DataFrame | None = None,
        encounters: DataFrame | None = None,
        materialize: bool = False,
        keep: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cfg = cfg
        self._pings = pings
        self._clean = clean
        self._encounters = encounters
        self.materialize = materialize
        self.keep = keep

    def _cut(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        ensure_checkpoint_dir(self.spark)
        return df.checkpoint()

    @cached_property
    def raw(self) -> DataFrame:
        return archive.reports(self.spark, self.tables_dir)

    @cached_property
    def pings(self) -> DataFrame:
        if self._pings is not None:
            return self._pings
        return self._cut(cleaning.preprocess(self.raw, self.cfg.area, self.keep))

    @cached_property
    def rejects(self) -> DataFrame:
        return cleaning.rejected_reports(self.raw, self.cfg.area)

    @cached_property
    def dedup(self) -> DataFrame:
        return cleaning.dedup_pings(self.pings)

    @cached_property
    def kinematics(self) -> DataFrame:
        return tracks.segment_kinematics(self.dedup, self.cfg.tracks)

    @cached_property
    def clean(self) -> DataFrame:
        if self._clean is not None:
            return self._clean
        return tracks.clean_tracks(self.pings, self.cfg.tracks)

    @cached_property
    def encounters(self) -> DataFrame:
        if self._encounters is not None:
            return self._encounters
        return self._cut(proximity.encounters(self.clean, self.cfg.proximity))

    def any_day(self) -> "CollisionChain":
        """The same chain with tracks and pairs not cut at midnight."""
        t = self.cfg.tracks
        p = self.cfg.proximity
        cfg = JobConfig(
            area=self.cfg.area,
            tracks=TrackConfig(t.max_jump_knots, t.max_gap_seconds, False, t.chunk_seconds),
            proximity=ProximityConfig(p.max_seconds, p.max_meters, p.grid_degrees, False),
            rank=self.cfg.rank,
            weights=self.cfg.weights,
            trajectory_half_width_s=self.cfg.trajectory_half_width_s,
        )
        return CollisionChain(self.spark, self.tables_dir, cfg, pings=self._pings, materialize=self.materialize, keep=self.keep)

    def with_stored_tracks(self) -> "CollisionChain":
        """The same chain, with the cleaned tracks computed once for all who read them."""
        ensure_checkpoint_dir(self.spark)
        return CollisionChain(
            self.spark, self.tables_dir, self.cfg, self.pings, self.clean.checkpoint(), self._encounters, self.materialize
        )

    @cached_property
    def thinned(self) -> DataFrame:
        return candidates.pair_minute_candidates(self.encounters, self.cfg.rank)

    @cached_property
    def candidates(self) -> DataFrame:
        return candidates.candidate_ids(self.thinned, self.cfg.rank.candidate_cap)

    @cached_property
    def track_windows(self) -> DataFrame:
        return features.candidate_track_windows(
            self.candidates, self.pings, self.cfg.rank.track_half_width_s
        )

    @cached_property
    def features(self) -> DataFrame:
        return features.candidate_features(
            self.candidates, self.thinned, self.encounters, self.pings, self.cfg.rank
        )

    @cached_property
    def validated(self) -> DataFrame:
        return scoring.validate_candidates(self.features, self.cfg.rank)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.score_candidates(self.validated, self.cfg.weights)

    @cached_property
    def top(self) -> DataFrame:
        return scoring.top_candidates(self.scored, self.cfg.rank.top_k)

    @cached_property
    def best(self) -> DataFrame:
        return scoring.best_collision(self.scored)
