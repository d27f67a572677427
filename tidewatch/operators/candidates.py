"""From encounters to ranked-for-validation candidates: limits, pair keys, thinning, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import RankConfig
from tidewatch.functions.geo import epoch_seconds
from tidewatch.sources.stages import ensure_checkpoint_dir

# Total order of encounters by closeness; the last four columns make it unique.
CLOSENESS_ORDER = ["distance_m", "time_diff_seconds", "mmsi_1", "mmsi_2", "timestamp_1", "timestamp_2"]


def ranking_encounters(enc: DataFrame, cfg: RankConfig = RankConfig()) -> DataFrame:
    """Encounters within the ranking limits, with the order-free pair key.

    ``pair_id`` is the smaller mmsi in string order and ``pair_id_2`` the larger.
    """
    e = enc.withColumn("mmsi_1", F.col("mmsi_1").cast("string")).withColumn(
        "mmsi_2", F.col("mmsi_2").cast("string")
    )
    e = e.where(
        F.col("collision_timestamp").isNotNull()
        & (F.col("distance_m") <= cfg.max_distance_m)
        & (F.col("time_diff_seconds") <= cfg.max_time_diff_s)
    )
    return e.select(
        F.least("mmsi_1", "mmsi_2").alias("pair_id"),
        F.greatest("mmsi_1", "mmsi_2").alias("pair_id_2"),
        *schemas.ENCOUNTER_COLUMNS,
    )


def pair_minute_candidates(enc: DataFrame, cfg: RankConfig = RankConfig()) -> DataFrame:
    """The closest encounter per vessel pair and clock minute of the collision time.

    A grouped ``min`` over a struct led by the closeness order: partial aggregation runs
    map-side, so a long-lived pair never piles up in one task.
    """
    e = ranking_encounters(enc, cfg)
    rest = [c for c in schemas.ENCOUNTER_COLUMNS if c not in CLOSENESS_ORDER]
    minute = F.floor(epoch_seconds("collision_timestamp") / 60).alias("_minute")
    best = F.min(F.struct(*CLOSENESS_ORDER, *rest)).alias("_b")
    g = e.groupBy("pair_id", "pair_id_2", minute).agg(best)
    return g.select("pair_id", "pair_id_2", *[F.col(f"_b.{c}").alias(c) for c in schemas.ENCOUNTER_COLUMNS])


def sequence_numbers(df: DataFrame, order: list, out_col: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (a total order) without funnelling them into one task.

    The rows are range-partitioned on the order and sorted within each partition, then
    materialised once with ``checkpoint()`` so both passes below see the same layout.
    Each row's number is its position in its partition plus the row count of all earlier
    partitions; only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part INT, _offset BIGINT")
    # Within a partition monotonically_increasing_id counts up from partition << 33.
    pos = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    out = ranged.join(F.broadcast(offset_df), "_part").withColumn(out_col, F.col("_offset") + pos + 1)
    return out.drop("_part", "_mid", "_offset")


def candidate_ids(thinned: DataFrame, cap: int | None = 1_000_000) -> DataFrame:
    """The closest ``cap`` candidates (all when ``cap`` is None), numbered from 1.

    The numbering is distributed (``sequence_numbers``) and the cap is a filter on it, so
    neither the cap nor the number of candidates ever lands in a single task.  The id is
    for display only; later stages join on the natural key (pair_id, pair_id_2,
    collision_timestamp).
    """
    order = [F.col(c).asc() for c in CLOSENESS_ORDER]
    numbered = sequence_numbers(thinned, order, "_n")
    if cap is not None:
        numbered = numbered.where(F.col("_n") <= cap)
    return numbered.withColumn("candidate_id", F.col("_n").cast("int")).select(*schemas.CANDIDATE_COLUMNS)
