"""tidewatch: close-encounter and collision analytics for vessel position reports on Spark.

The package is a set of DataFrame -> DataFrame operators (``tidewatch.operators``), column
functions (``tidewatch.functions``), readers and writers (``tidewatch.sources``), stored
multi-stage jobs (``tidewatch.plans``) and Structured Streaming jobs
(``tidewatch.streaming``).  Operators never create a session, collect rows or hard-code
a path; the caller owns the session.
"""

from tidewatch.config import (
    AreaConfig,
    JobConfig,
    ProximityConfig,
    RankConfig,
    ScoreWeights,
    TrackConfig,
)

__all__ = [
    "AreaConfig",
    "JobConfig",
    "ProximityConfig",
    "RankConfig",
    "ScoreWeights",
    "TrackConfig",
]
