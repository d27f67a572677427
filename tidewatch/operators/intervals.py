"""Band (interval) joins expressed as equi-joins on a coarse time bucket.

Spark has no range-join strategy: a join keyed only on a vessel or a pair with a time
band as residual compares every row of the key with every other.  Here the right side
is bucketed by ``2 * half_width`` seconds and each left row is copied to the (always
two) buckets its window overlaps, so a join group only holds rows close in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[tuple[str, str]],
    left_time: str,
    right_time: str,
    half_width: int,
    how: str = "inner",
) -> DataFrame:
    """``left`` joined to ``right`` on ``keys`` and ``|left_time - right_time| <= half_width``.

    ``keys`` pairs a left column with a right column; times are epoch-second columns.  The
    two sides must not share column names.
    """
    width = max(2 * int(half_width), 1)
    lt, rt = F.col(left_time), F.col(right_time)
    r = right.withColumn("_band_r", F.floor(rt / width).cast("bigint"))
    lo = F.floor((lt - half_width) / width).cast("bigint")
    hi = F.floor((lt + half_width) / width).cast("bigint")
    l = left.withColumn("_band_l", F.explode(F.sequence(lo, hi)))
    cond: list[Column] = [l[a] == r[b] for a, b in keys]
    cond.append(l["_band_l"] == r["_band_r"])
    cond.append(F.abs(l[left_time] - r[right_time]) <= half_width)
    return l.join(r, on=cond, how=how).drop("_band_l", "_band_r")
