"""A register of each vessel's static data, kept from the stream of its static messages.

Each micro-batch is merged into three stored tables, all laid out by ``batch``:

* ``told``      what each vessel told at which time;
* ``changes``   the first time in the batch for each vessel: its versions from then on are replaced;
* ``versions``  the vessel's versions from that time on, as they are now.

A late message thus splits, moves or removes only the versions after it.  A batch that is
replayed after a restart replaces its own rows and sees only those of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.operators import static_data
from tidewatch.streaming.feed_job import _exists, _write, feed_source

MESSAGE_SCHEMA = schemas._schema(
    "static_id BIGINT, mmsi STRING, msg_time TIMESTAMP, vessel_name STRING, callsign STRING, imo STRING, "
    "ship_type STRING, length INT, width INT"
)
REGISTER_SCHEMA = schemas._schema(
    "mmsi STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, vessel_name STRING, callsign STRING, imo STRING, "
    "ship_type STRING, length INT, width INT"
)


class RegisterJob:
    """Keeps the register under ``root`` (see the module text)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _store(self, rows: DataFrame, name: str, n: int) -> None:
        _write(rows.withColumn("batch", F.lit(n).cast("long")), self._path(name), ["batch"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        n = int(batch_id)
        self._store(static_data.told_values(batch), "told", n)
        told = self.spark.read.parquet(self._path("told")).where(F.col("batch") <= n)
        changes = told.where(F.col("batch") == n).groupBy("mmsi").agg(F.min("msg_time").alias("since"))
        self._store(changes, "changes", n)
        whole = static_data.merge_told(told.join(changes, "mmsi", "left_semi"))
        versions = static_data.vessel_versions(whole).join(changes, "mmsi").where("valid_from >= since")
        self._store(versions.drop("since"), "versions", n)

    def run(self, path: str, max_files_per_trigger: int | None = None) -> None:
        """Merge all messages that are there, then stop."""
        (
            feed_source(self.spark, path, max_files_per_trigger, MESSAGE_SCHEMA)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self._path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def register(self) -> DataFrame:
        """All versions as they are now, with the time from which and up to which each held."""
        if not _exists(self.spark, self._path("versions")):
            return self.spark.createDataFrame([], REGISTER_SCHEMA)
        # A row counts until a later batch replaces the vessel's versions from an earlier time on.
        later = Window.partitionBy("mmsi").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
        changes = self.spark.read.parquet(self._path("changes"))
        changes = changes.select("mmsi", "batch", F.min("since").over(later).alias("replaced_from"))
        versions = self.spark.read.parquet(self._path("versions")).join(changes, ["mmsi", "batch"])
        now = versions.where("replaced_from is null or valid_from < replaced_from")
        return static_data.with_ends(now).select(*REGISTER_SCHEMA.fieldNames())
