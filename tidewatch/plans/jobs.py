"""Jobs that store their stages: the end-to-end collision job, day backfills, batch ingest.

Stages hand over through Parquet tables under one folder, so any later stage can be
rerun alone.  Writes are idempotent: pings are laid out by day, encounters by run and
day, and each day reads from its latest finished run; ingest batches land in their own
``(date, batch)`` partitions, and a progress table records what is complete, so a
rerun or a resume after a stop neither repeats nor loses rows.

A registered query gets a fresh folder under the session's shared storage root
(``spark.checkpoint.dir`` or the warehouse folder); callers pass ``out_dir`` to choose one.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tidewatch import schemas
from tidewatch.config import JobConfig
from tidewatch.operators import cleaning, proximity, reporting, scoring, tracks
from tidewatch.plans.chain import CollisionChain
from tidewatch.sources import archive, stages


def _folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else stages.new_run_folder(spark, job)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


# Progress tables --------------------------------------------------------------------------

_DAY_PROGRESS = StructType(
    [StructField("date", DateType()), StructField("run", StringType()), StructField("finished_at", DoubleType())]
)
_BATCH_PROGRESS = StructType(
    [StructField("batch", StringType()), StructField("path", StringType()), StructField("rows", LongType())]
)


def _done(spark: SparkSession, path: str, schema: StructType, col: str, where=None) -> set:
    if not _exists(spark, path):
        return set()
    rows = spark.read.schema(schema).parquet(path)
    rows = rows if where is None else rows.where(where)
    return {r[0] for r in rows.select(col).distinct().collect()}


def _mark(spark: SparkSession, path: str, rows: list, schema: StructType) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


# Encounter backfill ---------------------------------------------------------------------


def december_days(year: int = 2021) -> list[dt.date]:
    return [dt.date(year, 12, d) for d in range(1, 32)]


def store_encounter_days(
    spark: SparkSession,
    pings: DataFrame | str,
    encounters_path: str,
    days: list[dt.date] | None = None,
    cfg: JobConfig = JobConfig(),
    days_per_batch: int = 31,
    run: str | None = None,
) -> None:
    """Compute encounters for ``days`` (all when None) and replace just those days.

    ``pings`` is a table or the path of stored pings, of which each batch then reads its days only.

    Every run writes files of its own; the progress table beside the encounters then names it as
    the latest run of its days.  So a day that has lost all encounters reads as empty, and other
    days stay as they are.  To resume a run that stopped half way, pass its ``run`` again: days
    that it has finished are skipped.
    """
    days = sorted(december_days() if days is None else days)
    run = run or uuid.uuid4().hex
    progress = f"{encounters_path.rstrip('/')}_progress"
    done = _done(spark, progress, _DAY_PROGRESS, "date", F.col("run") == run)
    todo = [d for d in days if d not in done]
    for i in range(0, len(todo), max(1, days_per_batch)):
        batch = todo[i : i + days_per_batch]
        day_lits = [F.lit(d) for d in batch]
        # Jump filtering runs on whole days; day-scoped tracks never cross midnight.
        if isinstance(pings, str):
            day_pings = stages.read_pings(spark, pings, batch)
        else:
            day_pings = pings.where(F.to_date("timestamp").isin(*day_lits))
        clean = tracks.clean_tracks(day_pings, cfg.tracks)
        enc = proximity.encounters(clean, cfg.proximity).where(F.col("date").isin(*day_lits))
        stages.sink_encounters(enc, encounters_path, run)
        _mark(spark, progress, [(d, run, time.time()) for d in batch], _DAY_PROGRESS)


def stored_encounters(spark: SparkSession, encounters_path: str) -> DataFrame:
    """The encounters of each day's latest finished run; none before the first run."""
    progress = f"{encounters_path.rstrip('/')}_progress"
    if not _exists(spark, progress):
        return spark.createDataFrame([], schemas.ENCOUNTER_SCHEMA).select(*schemas.ENCOUNTER_COLUMNS)
    current = spark.read.schema(_DAY_PROGRESS).parquet(progress).groupBy("date").agg(F.max_by("run", "finished_at").alias("run"))
    return stages.read_encounters(spark, encounters_path, current)


def backfill_encounter_days(
    spark: SparkSession,
    tables_dir: str,
    days: list[dt.date] | None = None,
    out_dir: str | None = None,
    cfg: JobConfig = JobConfig(),
    days_per_batch: int = 8,
    run: str | None = None,
) -> DataFrame:
    """Recompute encounters for the chosen days (all when None), store them and return those days.

    Each run reads the archive anew, so late reports arrive; pass ``run`` again to resume one.
    """
    root = _folder(spark, out_dir, "backfill_encounter_days")
    run = run or uuid.uuid4().hex
    pings_path = f"{root}/pings/{run}"
    chosen = sorted(december_days() if days is None else days)
    if not _exists(spark, f"{pings_path}/_SUCCESS"):
        pings = cleaning.preprocess(archive.reports(spark, tables_dir), cfg.area)
        stages.sink_pings(pings.where(F.to_date("timestamp").isin(*chosen)), pings_path)
    store_encounter_days(spark, pings_path, f"{root}/encounters", chosen, cfg, days_per_batch, run)
    stored = stored_encounters(spark, f"{root}/encounters")
    return stored.where(F.col("date").isin(*[F.lit(d) for d in chosen]))


# End-to-end collision job -----------------------------------------------------------------


def collision_end_to_end(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    cfg: JobConfig = JobConfig(),
) -> DataFrame:
    """Raw archive to readable report, storing every stage; returns the report rows.

    Stores pings (by day), encounters (by day), the ranked top k, the best row as one CSV
    file, its evidence tracks as one CSV file and the readable report as one CSV file,
    then reads the report back with declared types.
    """
    root = _folder(spark, out_dir, "collision_end_to_end")
    paths = {n: f"{root}/{n}" for n in ("pings", "encounters", "ranked", "best", "trajectories", "report")}

    raw = archive.reports(spark, tables_dir)
    stages.sink_pings(cleaning.preprocess(raw, cfg.area), paths["pings"])
    pings = stages.read_pings(spark, paths["pings"])

    days = [r[0] for r in pings.select(F.to_date("timestamp")).distinct().collect()]
    store_encounter_days(spark, paths["pings"], paths["encounters"], days, cfg)
    enc = stored_encounters(spark, paths["encounters"]).where(F.col("date").isin(*days))

    chain = CollisionChain(spark, tables_dir, cfg, pings=pings, encounters=enc)
    stages.sink_ranked(chain.top, paths["ranked"])
    ranked = stages.read_ranked(spark, paths["ranked"])

    best = scoring.best_collision(ranked)
    stages.sink_single_csv(best, paths["best"])
    stages.sink_single_csv(
        reporting.best_trajectories(best, pings, cfg.trajectory_half_width_s), paths["trajectories"]
    )
    stages.sink_single_csv(reporting.readable_report(best), paths["report"])
    return stages.scan_result_csv(spark, paths["report"], schemas.REPORT_SCHEMA)


# Daily summaries --------------------------------------------------------------------------

#: Size of a day's sketch of vessel ids, as a power of two: about 0.8 percent standard error.
SKETCH_BITS = 14


def store_day_summaries(pings: DataFrame, path: str, days: list[dt.date]) -> None:
    """Store the ping count and a sketch of the vessel ids of each day, replacing just ``days``."""
    spark = pings.sparkSession
    chosen = spark.createDataFrame([(d,) for d in days], "date date")
    counted = (
        pings.groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("ping_count"), F.hll_sketch_agg("mmsi", SKETCH_BITS).alias("vessels"))
    )
    # A day that has no pings any more gets an empty summary in place of its old one.
    (
        chosen.join(counted, "date", "left")
        .repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def vessels_in_ranges(spark: SparkSession, path: str, days: list[dt.date]) -> DataFrame:
    """Pings and distinct vessels in each range of ``days``, from the stored summaries alone."""
    summaries = spark.read.schema("ping_count long, vessels binary, date date").parquet(path)
    ranges = [(a, b) for a in days for b in days if a <= b]
    ranges = spark.createDataFrame(ranges, "first_date date, last_date date")
    each = ranges.withColumn("date", F.explode(F.sequence("first_date", "last_date"))).join(summaries, "date", "left")
    return each.groupBy("first_date", "last_date").agg(
        F.coalesce(F.sum("ping_count"), F.lit(0)).alias("ping_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("vessels")), F.lit(0)).cast("double").alias("approx_vessels"),
    )


def vessels_in_day_ranges(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, cfg: JobConfig = JobConfig()
) -> DataFrame:
    """How many different vessels were in the area over any range of days of the month."""
    path = f"{_folder(spark, out_dir, 'vessels_in_day_ranges')}/summaries"
    store_day_summaries(cleaning.preprocess(archive.reports(spark, tables_dir), cfg.area), path, december_days())
    return vessels_in_ranges(spark, path, december_days())


# Batch-by-batch ingest ------------------------------------------------------------------


#: Files, and batches, that one Spark job takes at most.
JOB_FILES, JOB_BATCHES = 1_000, 32


def next_batches(sizes: DataFrame, done: DataFrame, batch_rows: int, most: int = JOB_BATCHES) -> list[tuple[str, str, int, int]]:
    """Batch, path, first row and end of what the next batches take, each at most ``batch_rows`` rows.

    ``sizes`` has the rows of each file ``(path, rows)``, ``done`` those already taken.  Each file is
    taken from where it was left, so files may grow or arrive in any order.
    """
    taken = done.groupBy("path").agg(F.max("rows").alias("first"))
    rest = sizes.join(taken, "path", "left").select("path", F.coalesce("first", F.lit(0)).alias("first"), "rows")
    ranges, left, batch, begun = [], 0, "", 0
    for path, first, rows in rest.where("first < rows").orderBy("path").limit(JOB_FILES).collect():
        while first < rows:
            if not left:
                if begun == most:
                    return ranges
                left, batch, begun = batch_rows, uuid.uuid4().hex, begun + 1
            end = min(rows, first + left)
            ranges.append((batch, path, first, end))
            left -= end - first
            first = end
    return ranges


def archive_rows(raw: DataFrame, ranges: list[tuple[str, str, int, int]]) -> DataFrame:
    """The rows of a Parquet table in these ranges of its files, with their ``batch``; other files aren't read."""
    wanted = raw.sparkSession.createDataFrame(ranges, "batch string, _path string, _first long, _end long")
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    rows = raw.where(path.isin(*{r[1] for r in ranges})).select("*", path.alias("_path"), row.alias("_row"))
    rows = rows.join(F.broadcast(wanted), "_path").where("_row >= _first and _row < _end")
    return rows.select(*[rows[c] for c in raw.columns], "batch")


def incremental_preprocess_reports(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    batch_rows: int = 1_000_000,
    cfg: JobConfig = JobConfig(),
    max_batches: int | None = None,
) -> DataFrame:
    """Ingest what the archive has gained, batch by batch, into stored pings laid out by day.

    Each batch writes files of its own, late rows into their own day.  Only then the progress table
    names the batch, with how far it got in each file; pings of a batch that isn't named don't
    count.  So a stop, a rerun, a new file or a file that has grown neither repeats nor loses rows.
    When many batches wait, one Spark job writes up to ``JOB_BATCHES`` of them, so a large file isn't
    read again for each.  ``max_batches`` stops early, as a run that is cut off would.  Returns the
    stored pings.
    """
    root = _folder(spark, out_dir, "incremental_preprocess_reports")
    pings_path, progress = f"{root}/pings", f"{root}/pings_batches"
    raw = archive.read_table(spark, tables_dir, "ais_reports")
    stages.ensure_checkpoint_dir(spark)
    sizes = raw.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    ran = 0
    while max_batches is None or ran < max_batches:
        most = JOB_BATCHES if max_batches is None else min(JOB_BATCHES, max_batches - ran)
        ranges = next_batches(sizes, _batches(spark, progress), batch_rows, most)
        if not ranges:
            break
        pings = cleaning.preprocess(archive.as_text(archive_rows(raw, ranges)), cfg.area, keep=("batch",))
        pings = pings.withColumn("date", F.to_date("timestamp"))
        stages.by_day(pings).write.mode("append").partitionBy("date", "batch").parquet(pings_path)
        _mark(spark, progress, [(batch, path, end) for batch, path, _, end in ranges], _BATCH_PROGRESS)
        ran += len({r[0] for r in ranges})
    return read_ingested_pings(spark, root)


def _batches(spark: SparkSession, progress: str) -> DataFrame:
    if not _exists(spark, progress):
        return spark.createDataFrame([], _BATCH_PROGRESS)
    return spark.read.schema(_BATCH_PROGRESS).parquet(progress)


def quarantine_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cfg: JobConfig = JobConfig()) -> DataFrame:
    """Store every archive row that preprocessing drops, with the first rule it breaks, and return them."""
    path = f"{_folder(spark, out_dir, 'quarantine_reports')}/quarantine"
    stages.write_parquet(cleaning.rejected_reports(archive.reports(spark, tables_dir), cfg.area), path)
    return spark.read.parquet(path)


def store_top_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cfg: JobConfig = JobConfig()) -> DataFrame:
    """Write the readable lines of the most likely collisions as one headered CSV file and return them."""
    path = f"{_folder(spark, out_dir, 'store_top_reports')}/reports"
    reports = reporting.ranked_reports(CollisionChain(spark, tables_dir, cfg, materialize=True).top)
    stages.sink_single_csv(reports, path)
    return stages.scan_result_csv(spark, path, reports.schema)


def ingest_csv_archive(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None, cfg: JobConfig = JobConfig()
) -> DataFrame:
    """Turn a folder of headered CSV files into stored pings and return them.

    Dropped lines go to a quarantine table beside the pings, each with the first rule it breaks.
    Both replace earlier output.  Fails if they don't add up to the lines read.
    """
    root = _folder(spark, out_dir, "ingest_csv_archive")
    lines, seen = archive.scan_raw_csv(spark, csv_dir), Observation()
    stages.sink_pings(cleaning.preprocess(lines.observe(seen, F.count(F.lit(1)).alias("lines")), cfg.area), f"{root}/pings")
    stages.write_parquet(cleaning.rejected_reports(lines, cfg.area), f"{root}/quarantine")
    pings = stages.read_pings(spark, f"{root}/pings")
    read, kept, dropped = seen.get["lines"], pings.count(), spark.read.parquet(f"{root}/quarantine").count()
    if kept + dropped != read:
        raise RuntimeError(f"{csv_dir}: {read} lines, but {kept} kept and {dropped} in quarantine")
    return pings


def read_ingested_pings(spark: SparkSession, root: str) -> DataFrame:
    """The pings of all finished batches below ``root``."""
    if not _exists(spark, f"{root}/pings"):
        return spark.createDataFrame([], schemas.PING_SCHEMA)
    schema = StructType([*schemas.PING_SCHEMA.fields, StructField("date", DateType()), StructField("batch", StringType())])
    finished = _batches(spark, f"{root}/pings_batches").select("batch").distinct()
    stored = spark.read.schema(schema).parquet(f"{root}/pings")
    return stored.join(finished, "batch", "left_semi").select(*schemas.PING_COLUMNS)
