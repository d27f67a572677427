"""Stored stage tables: where they live, and how they are written and read back.

Stages hand over through Parquet so that any later stage can be rerun alone.  Every
read-back uses a declared schema, so identifiers such as ``002190047`` stay text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidewatch import schemas


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored stages and checkpoints.

    The cluster's ``spark.checkpoint.dir`` when it names one, else the session's
    checkpoint directory, else the SQL warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: keep the session's folder, set one if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{storage_root(spark)}/tidewatch-checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared storage root."""
    return f"{storage_root(spark)}/tidewatch-runs/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def by_day(rows: DataFrame) -> DataFrame:
    """Deal rows to tasks by ``date``; a large day is split over as many tasks as its size needs."""
    return rows.hint("rebalance", "date")


def sink_pings(pings: DataFrame, path: str) -> None:
    """Overwrite stored pings, laid out by day so that day filters prune files."""
    write_parquet(by_day(pings.withColumn("date", F.to_date("timestamp"))), path, partition_by=["date"])


def read_pings(spark: SparkSession, path: str, days: list | None = None) -> DataFrame:
    """Stored pings, of the given days only if there are any given; other days aren't read."""
    schema = StructType(list(schemas.PING_SCHEMA.fields) + [StructField("date", DateType())])
    stored = spark.read.schema(schema).parquet(path)
    if days is not None:
        stored = stored.where(F.col("date").isin(*days))
    return stored.select(*schemas.PING_COLUMNS)


def sink_encounters(enc: DataFrame, path: str, run: str) -> None:
    """Write encounters by run and day.  Repeating a batch of a run replaces its own days only."""
    (
        by_day(enc.withColumn("run", F.lit(run)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("run", "date")
        .parquet(path)
    )


def read_encounters(spark: SparkSession, path: str, current: DataFrame) -> DataFrame:
    """Stored encounters of the runs that ``current``, one row of (date, run) for each day, names."""
    schema = StructType([*schemas.ENCOUNTER_SCHEMA.fields, StructField("run", StringType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored.join(current, ["date", "run"], "left_semi").select(*schemas.ENCOUNTER_COLUMNS)


def sink_ranked(ranked: DataFrame, path: str) -> None:
    write_parquet(ranked.coalesce(1), path)


def read_ranked(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SCORED_SCHEMA).parquet(path)


#: CSV settings that keep outer spaces, quotes and line breaks, and tell an empty text from NULL.
_TEXT_AS_IS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "escape": '"',
}


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to the text columns that start with a backslash."""
    text = [f.name for f in df.schema.fields if f.dataType == StringType()]
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), change(F.col(c))).otherwise(F.col(c)) for c in text})


def sink_single_csv(df: DataFrame, path: str) -> None:
    """Write a small result as one headered CSV part file, replacing earlier output.

    NULL is written as ``\\N``; a text that starts with a backslash gets another one in front.
    """
    df = _texts(df, lambda text: F.concat(F.lit("\\"), text))
    df.coalesce(1).write.mode("overwrite").options(**_TEXT_AS_IS, emptyValue='""').csv(path)


def scan_result_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a result CSV back with declared types, never inferred ones, and texts as they were."""
    read = spark.read.schema(schema).options(**_TEXT_AS_IS, emptyValue="", multiLine=True).csv(path)
    return _texts(read, lambda text: F.substring(text, 2, 1 << 30))
