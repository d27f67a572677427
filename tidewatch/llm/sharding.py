"""Put records into weighted shards by rendezvous hashing of their keys.

Each shard draws a number from a record's key and the shard's own number; the largest draw,
scaled by weight, wins.  A further shard can only win records for itself, so all others stay
where they are; taking a shard away moves only its own records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that are numbered together, about.
RANGE_ROWS = 100_000


def shard_of(keys: list[str], weights: list[float]) -> Column:
    """The shard, from 0, of a record with these key columns.

    A shard of weight w gets w / sum(weights) of the keys on average; one of weight 0 gets none.
    NULL is a key like any other.  Equal keys share a shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative and one must be positive")

    def draw(shard: int) -> Column:
        # xxhash64 skips NULLs, so each key column comes with its own NULL mark.
        parts = [p for k in keys for p in (F.col(k), F.col(k).isNull())]
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), *parts, F.lit(shard)), 11)
        return (bits.cast("double") + 0.5) / float(1 << 53)

    # An exponential waiting time at rate w: the shortest wins.  Ties go to the lower shard.
    waits = [F.struct((-F.log(draw(i)) / F.lit(float(w))).alias("wait"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    return F.array_min(F.array(*waits))["shard"]


def number_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Add ``slot``: 0, 1, ... without gaps within each shard.

    Rows are cut by a hash of the ``order`` columns into ranges of about ``RANGE_ROWS`` rows.  Each
    range is numbered on its own and starts after the ranges before it, so no task sees a whole
    shard.  Rows that agree in all ``order`` columns are numbered in any order.
    """
    ranges = rows.select(F.count(F.lit(1))).first()[0] // RANGE_ROWS + 1
    rows = rows.withColumns({"_shard": F.col(shard), "_range": F.pmod(F.xxhash64(*order), F.lit(ranges))})
    before = F.expr("sum(count) over (partition by _shard order by _range rows between unbounded preceding and 1 preceding)")
    sizes = rows.groupBy("_shard", "_range").count()
    starts = sizes.select("_shard", "_range", F.coalesce(before, F.lit(0)).alias("_start"))
    within = F.expr(f"row_number() over (partition by _shard, _range order by {', '.join(f'`{c}`' for c in order)})")
    numbered = rows.join(starts, ["_shard", "_range"]).withColumn(slot, F.col("_start") + within - 1)
    return numbered.drop("_shard", "_range", "_start")
