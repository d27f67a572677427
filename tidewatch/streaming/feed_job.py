"""Structured Streaming job over the decoded live feed.

The feed is read with ``readStream`` in arrival order and every micro-batch is handed to
``foreachBatch``, which updates a set of stored tables with plain DataFrame operations:

* ``pings``      valid, de-duplicated, on-time pings, laid out by ``date`` and ``batch``;
* ``rejects``    every delivery the ingest does not use, with its reason;
* ``recent``     the reports delivered so far that can still be repeated in time, so those of the
                 last ten minutes; one version per batch;
* ``seen``       the first delivery of each report, laid out by message date: only late deliveries
                 are looked up there, to tell a late repeat from a late report in ``rejects``;
* ``latest``     each vessel's latest position, merged batch by batch (one version per batch);
* ``lateness``   per-batch partial counts of lateness per receiver and hour;
* ``area_counts`` per-batch partial counts per watch area, ten-minute window and vessel;
* ``encounters`` close pairs among ingested pings, each appended once when its second ping
                 arrives;
* ``alerts``     one alert per pair and clock hour, emitted only once the hour can no
                 longer change, so it is never withdrawn or repeated;
* ``warnings``   pairs on collision course per clock minute, appended once no row that counts for
                 the minute can still arrive, when asked for;
* ``visits``     each vessel's visits that no row can change any more, appended once, when asked for;
* ``open_visits`` the visits that can still change, one version per batch;
* ``ranked``     the running collision ranking, replaced after each batch when asked for.

Exactly once: every write for micro-batch N goes to partitions tagged ``batch=N`` with
dynamic partition overwrite, and lookups of earlier state read only ``batch < N``.  A
batch replayed after a restart from the checkpoint therefore replaces its own output
and sees the same history.  No state lives in executor memory between batches.  Each batch
reads only what it can change: recent reports, and the hours and minutes that it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from tidewatch import schemas
from tidewatch.config import AreaConfig, JobConfig, ProximityConfig
from tidewatch.functions.geo import epoch_seconds
from tidewatch.operators import feed, proximity, scoring, tracks, traffic
from tidewatch.operators.collision_course import CourseConfig, collision_courses, latest_per_minute
from tidewatch.operators.encounter_stats import in_area
from tidewatch.plans.chain import CollisionChain
from tidewatch.sources import stages

KEY = feed.REPORT_KEY
REJECT_SCHEMA = schemas._schema(
    "msg_id BIGINT, receiver STRING, mmsi STRING, msg_time TIMESTAMP, received_at TIMESTAMP, reason STRING"
)
LATENESS_SCHEMA = schemas._schema(
    "receiver STRING, hour_start TIMESTAMP, deliveries BIGINT, late BIGINT, early BIGINT, max_delay_seconds DOUBLE"
)
LATEST_SCHEMA = schemas._schema(
    "mmsi STRING, timestamp TIMESTAMP, latitude DOUBLE, longitude DOUBLE, sog DOUBLE, vessel_name STRING, "
    "report_count BIGINT"
)
ALERT_SCHEMA = schemas._schema(
    "mmsi_1 STRING, mmsi_2 STRING, alert_hour TIMESTAMP, vessel_name_1 STRING, vessel_name_2 STRING, "
    "collision_timestamp TIMESTAMP, distance_m DOUBLE, collision_latitude DOUBLE, collision_longitude DOUBLE"
)

WARNING_SCHEMA = schemas._schema(
    "mmsi_1 STRING, mmsi_2 STRING, minute_start TIMESTAMP, warned_at TIMESTAMP, distance_m DOUBLE, "
    "predicted_distance_m DOUBLE, seconds_to_closest DOUBLE"
)

VISIT_SCHEMA = schemas._schema(
    "mmsi STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, ping_count BIGINT, min_distance_from_center_km DOUBLE"
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def feed_source(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = schemas.FEED_SCHEMA
) -> DataFrame:
    """The feed as a stream.  A landing folder is watched as is; a single file is matched
    with a glob, since a streaming file source needs a folder as its base."""
    p, fs = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        path = path + "*"
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _write(df: DataFrame, path: str, parts: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


_PING_TABLE = StructType(
    [StructField(f.name, f.dataType) for f in schemas.PING_SCHEMA.fields]
    + [
        StructField("cog", schemas.FEED_SCHEMA["cog"].dataType),
        StructField("heading", schemas.FEED_SCHEMA["heading"].dataType),
        StructField("received_at", TimestampType()),
        StructField("receiver", schemas.FEED_SCHEMA["receiver"].dataType),
        StructField("date", DateType()),
        StructField("batch", LongType()),
    ]
)


def _with(schema: StructType, *extra: tuple[str, object]) -> StructType:
    return StructType(list(schema.fields) + [StructField(n, t) for n, t in extra])


_BATCH = ("batch", LongType())
_BEST = StructType(
    [
        StructField("t", LongType()),
        StructField("latitude", schemas.PING_SCHEMA["latitude"].dataType),
        StructField("longitude", schemas.PING_SCHEMA["longitude"].dataType),
        StructField("sog", schemas.PING_SCHEMA["sog"].dataType),
        StructField("no_name", schemas._TYPES["BOOLEAN"]),
        StructField("vessel_name", schemas.PING_SCHEMA["vessel_name"].dataType),
        StructField("timestamp", TimestampType()),
    ]
)
# Declared schemas of the job's stored tables, so empty tables read back too.
TABLE_SCHEMAS = {
    "pings": _PING_TABLE,
    "rejects": _with(REJECT_SCHEMA, _BATCH),
    "seen": _with(
        StructType([schemas.FEED_SCHEMA[c] for c in feed.REPORT_KEY] + [schemas.FEED_SCHEMA["received_at"]]),
        ("_md", DateType()),
        _BATCH,
    ),
    "recent": _with(StructType([schemas.FEED_SCHEMA[c] for c in feed.REPORT_KEY]), ("version", LongType())),
    "lateness": _with(LATENESS_SCHEMA, _BATCH),
    "latest": StructType(
        [StructField("mmsi", schemas.PING_SCHEMA["mmsi"].dataType), StructField("best", _BEST)]
        + [StructField("report_count", LongType()), StructField("version", LongType())]
    ),
    "area_counts": schemas._schema("area_id BIGINT, window_start TIMESTAMP, mmsi STRING, n BIGINT, batch BIGINT"),
    "encounters": _with(schemas.ENCOUNTER_SCHEMA, _BATCH),
    "progress": schemas._schema("max_received TIMESTAMP, batch BIGINT"),
    "alerts": _with(ALERT_SCHEMA, _BATCH),
    "warnings": _with(WARNING_SCHEMA, _BATCH),
    "visits": _with(VISIT_SCHEMA, _BATCH),
    "open_visits": _with(VISIT_SCHEMA, ("version", LongType())),
}


class FeedJob:
    """Runs the feed stream into stored tables under ``root`` (see the module text)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        areas: DataFrame | None = None,
        cfg: JobConfig = JobConfig(),
        lateness_s: int = feed.LATENESS_S,
        rank_every_batch: bool = False,
        courses: CourseConfig | None = None,
        history: bool = True,
        visit_gap_s: int | None = None,
    ):
        """``history`` keeps all reports for the reasons in ``rejects``; without it, a late repeat
        counts as ``late`` and the job remembers reports for ``lateness_s`` only.  With
        ``visit_gap_s`` it also keeps each vessel's visits, which end after such a silence."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.areas = areas
        self.cfg = cfg
        self.area: AreaConfig = cfg.area
        self.lateness_s = lateness_s
        self.rank_every_batch = rank_every_batch
        self.courses = courses
        self.history = history
        self.visit_gap_s = visit_gap_s
        # Latest-position versions written by this job object, so superseded ones it made
        # itself can be removed.
        self._made_versions: dict[str, set[int]] = {"latest": set(), "recent": set(), "open_visits": set()}
        self.prox = ProximityConfig(
            cfg.proximity.max_seconds, cfg.proximity.max_meters, cfg.proximity.grid_degrees, False
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Reading stored tables -----------------------------------------------------------

    def _read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        p = self.path(name)
        if not _exists(self.spark, p):
            return None
        return self.spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(p)

    def stored_pings(self) -> DataFrame:
        """All ingested rows (feed ping columns)."""
        t = self._read("pings", _PING_TABLE)
        if t is None:
            return self.spark.createDataFrame([], _PING_TABLE).select(*schemas.FEED_PING_COLUMNS)
        return t.select(*schemas.FEED_PING_COLUMNS)

    def rejects(self) -> DataFrame:
        t = self._read("rejects")
        if t is None:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return t.select(*REJECT_SCHEMA.fieldNames())

    # One micro-batch -----------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        n = int(batch_id)
        flagged = feed.first_delivery_flag(batch.withColumn("_md", F.to_date("msg_time")))
        recent = self._version("recent", before=n)
        known = None if recent is None else recent.select(*KEY)
        seen = self._read("seen") if self.history else None
        if seen is not None:
            late = batch.where(feed.is_late(self.lateness_s)).select(F.to_date("msg_time")).distinct().collect()
            late = seen.where(F.col("_md").isin(*[r[0] for r in late]) & (F.col("batch") < n)).select(*KEY)
            known = late if known is None else known.unionByName(late)
        if known is not None:
            known = known.distinct().withColumn("_known", F.lit(True))
            flagged = flagged.join(known, KEY, "left")
            flagged = flagged.withColumn("is_first", F.col("is_first") & F.col("_known").isNull()).drop("_known")
        classified = flagged.withColumn("reason", feed.reject_reason(self.area, self.lateness_s))
        classified = classified.withColumn("batch", F.lit(n).cast("long")).persist()
        try:
            used = feed.feed_pings(classified.where(F.col("reason").isNull()), self.area)
            used = used.withColumn("date", F.to_date("timestamp")).withColumn("batch", F.lit(n).cast("long"))
            _write(used, self.path("pings"), ["date", "batch"])
            rej = classified.where(F.col("reason").isNotNull()).select(
                "msg_id", "receiver", "mmsi", "msg_time", "received_at", "reason", "batch"
            )
            _write(rej, self.path("rejects"), ["batch"])
            first = classified.where(F.col("is_first"))
            if self.history:
                _write(first.select(*KEY, "received_at", "_md", "batch"), self.path("seen"), ["_md", "batch"])
            self._lateness(classified, n)
            progress = classified.agg(F.max("received_at")).collect()[0][0]
            keep = first.select(*KEY) if recent is None else recent.select(*KEY).unionByName(first.select(*KEY))
            if progress is not None:
                keep = keep.where(F.col("msg_time") >= F.lit(progress) - F.expr(f"INTERVAL {self.lateness_s} SECONDS"))
            self._write_version("recent", keep, n)
        finally:
            classified.unpersist()
        new_pings = self._pings_of_batch(n)
        self._latest(new_pings, n)
        self._area_counts(new_pings, n)
        self._encounters(new_pings, n)
        self._progress(n, progress)
        self._alerts(n)
        self._warnings(n)
        self._visits(new_pings, n)
        if self.rank_every_batch:
            self.write_ranking()

    def _pings_of_batch(self, n: int) -> DataFrame:
        t = self._read("pings", _PING_TABLE)
        return t.where(F.col("batch") == n).select(*schemas.FEED_PING_COLUMNS)

    def _lateness(self, classified: DataFrame, n: int) -> None:
        delay = feed.delay_seconds()
        part = classified.groupBy("receiver", F.date_trunc("hour", "received_at").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(delay > self.lateness_s, 1)).alias("late"),
            F.count(F.when(F.col("received_at") < F.col("msg_time"), 1)).alias("early"),
            F.max(delay).alias("max_delay_seconds"),
        )
        _write(part.withColumn("batch", F.lit(n).cast("long")), self.path("lateness"), ["batch"])

    def _latest(self, new_pings: DataFrame, n: int) -> None:
        # Latest time first, then least latitude, longitude and speed; among rows tied on
        # all of these a known name wins, then the least name.
        best = F.struct(
            (-F.unix_micros("timestamp")).alias("t"),
            F.col("latitude"),
            F.col("longitude"),
            F.col("sog"),
            F.col("vessel_name").isNull().alias("no_name"),
            F.col("vessel_name"),
            F.col("timestamp"),
        )
        new = new_pings.groupBy("mmsi").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("report_count"))
        prev = self._version("latest", before=n)
        merged = new if prev is None else prev.select("mmsi", "best", "report_count").unionByName(new)
        merged = merged.groupBy("mmsi").agg(
            F.min("best").alias("best"), F.sum("report_count").cast("bigint").alias("report_count")
        )
        self._write_version("latest", merged, n)

    def _write_version(self, name: str, rows: DataFrame, n: int) -> None:
        _write(rows.withColumn("version", F.lit(n).cast("long")), self.path(name), ["version"])
        made = self._made_versions[name]
        made.add(n)
        # Keep this version and the one before it (a replay of batch n reads n - 1).
        for old in sorted(v for v in made if v < n - 1):
            p, fs = _fs(self.spark, f"{self.path(name)}/version={old}")
            fs.delete(p, True)
            made.discard(old)

    def _version(self, name: str, before: int | None = None) -> DataFrame | None:
        """The latest version of a table, or the latest before a batch."""
        t = self._read(name)
        if t is None:
            return None
        versions = [r[0] for r in t.select("version").distinct().collect()]
        if before is not None:
            versions = [v for v in versions if v < before]
        if not versions:
            return None
        return t.where(F.col("version") == max(versions))

    def _area_counts(self, new_pings: DataFrame, n: int) -> None:
        if self.areas is None:
            return
        a = F.broadcast(
            self.areas.select("area_id", "center_lat", "center_lon", "radius_nm", "period_start", "period_end")
        )
        j = new_pings.join(a, in_area(F.col("latitude"), F.col("longitude"), F.col("timestamp")))
        w = F.timestamp_seconds(F.floor(epoch_seconds("timestamp") / 600) * 600).alias("window_start")
        part = j.groupBy("area_id", w, "mmsi").agg(F.count(F.lit(1)).alias("n"))
        _write(part.withColumn("batch", F.lit(n).cast("long")), self.path("area_counts"), ["batch"])

    def _encounters(self, new_pings: DataFrame, n: int) -> None:
        """Pairs with at least one ping from this batch: new x (earlier + new), earlier x new.

        Earlier pings are read only within ``max_seconds`` of this batch's time span.
        """
        span = new_pings.agg(F.min("timestamp"), F.max("timestamp")).collect()[0]
        if span[0] is None:
            return
        pad = F.expr(f"INTERVAL {int(self.prox.max_seconds)} SECONDS")
        lo, hi = F.lit(span[0]) - pad, F.lit(span[1]) + pad
        t = self._read("pings", _PING_TABLE)
        earlier = t.where(
            (F.col("batch") < n)
            & F.col("date").between(F.to_date(lo), F.to_date(hi))
            & F.col("timestamp").between(lo, hi)
        ).select(*schemas.PING_COLUMNS)
        fresh = new_pings.select(*schemas.PING_COLUMNS)
        both = earlier.unionByName(fresh)
        pairs = proximity.proximity_pairs(fresh, self.prox, partner=both).unionByName(
            proximity.proximity_pairs(earlier, self.prox, partner=fresh)
        )
        enc = pairs.withColumn("date", F.to_date("collision_timestamp")).select(*schemas.ENCOUNTER_COLUMNS)
        _write(enc.withColumn("batch", F.lit(n).cast("long")), self.path("encounters"), ["date", "batch"])

    def _progress(self, n: int, max_received) -> None:
        s = StructType([StructField("max_received", TimestampType()), StructField("batch", LongType())])
        df = self.spark.createDataFrame([(max_received, n)], s)
        _write(df, self.path("progress"), ["batch"])

    def encounters(self) -> DataFrame:
        t = self._read("encounters")
        if t is None:
            return self.spark.createDataFrame([], schemas.ENCOUNTER_SCHEMA)
        return self.spark.read.schema(
            StructType(list(schemas.ENCOUNTER_SCHEMA.fields) + [StructField("batch", LongType())])
        ).parquet(self.path("encounters")).select(*schemas.ENCOUNTER_COLUMNS)

    def _alerts(self, n: int, final: bool = False) -> None:
        """Emit the alerts of the hours that this batch closes; at the end, of all still open.

        An hour is closed once any later ping would be too late to pair into it: pings are
        used only up to the lateness limit after they were sent, and a partner is at most
        ``max_seconds`` away.
        """
        late_s = self.lateness_s + int(self.prox.max_seconds)
        enc = self._newly_closed("encounters", "collision_timestamp", n, final, late_s, 3600)
        if enc is None:
            return
        enc = enc.withColumn("alert_hour", F.date_trunc("hour", "collision_timestamp"))
        first = F.min(
            F.struct(
                "collision_timestamp",
                "distance_m",
                "timestamp_1",
                "timestamp_2",
                F.col("vessel_name_1").isNull().alias("n1"),
                "vessel_name_1",
                F.col("vessel_name_2").isNull().alias("n2"),
                "vessel_name_2",
                "collision_latitude",
                "collision_longitude",
            )
        ).alias("_a")
        cand = enc.groupBy("mmsi_1", "mmsi_2", "alert_hour").agg(first)
        out = self._read("alerts")
        if out is not None:
            # Hours closed by the end of a bounded input may come up again if the feed goes on.
            cand = cand.join(
                out.where((F.col("batch") < 0) & (F.col("batch") != n)).select("mmsi_1", "mmsi_2", "alert_hour"),
                ["mmsi_1", "mmsi_2", "alert_hour"],
                "left_anti",
            )
        alerts = cand.select(
            "mmsi_1",
            "mmsi_2",
            "alert_hour",
            F.col("_a.vessel_name_1").alias("vessel_name_1"),
            F.col("_a.vessel_name_2").alias("vessel_name_2"),
            F.col("_a.collision_timestamp").alias("collision_timestamp"),
            F.col("_a.distance_m").alias("distance_m"),
            F.col("_a.collision_latitude").alias("collision_latitude"),
            F.col("_a.collision_longitude").alias("collision_longitude"),
        )
        _write(alerts.withColumn("batch", F.lit(n).cast("long")), self.path("alerts"), ["batch"])

    def _newly_closed(self, name: str, time: str, n: int, final: bool, late_s: int, unit_s: int) -> DataFrame | None:
        """Rows of a table by day whose hour or minute (``unit_s``) this batch closes.

        A unit is closed once no row that arrives up to ``late_s`` after its time can still come.
        Deliveries come in order of arrival, so none is older than the latest one so far.  With
        ``final``, all that is still open is closed.
        """
        rows, progress = self._read(name), self._read("progress")
        if rows is None or progress is None:
            return None

        def open_from(batches: DataFrame):
            latest = F.unix_micros(F.max("max_received")) / 1_000_000
            return batches.agg(F.timestamp_seconds(F.floor((latest - late_s) / unit_s) * unit_s)).first()[0]

        start = open_from(progress if final else progress.where(F.col("batch") < n))
        end = None if final else open_from(progress.where(F.col("batch") <= n))
        if end is None and not final:
            return rows.where("false")
        if start is not None:
            rows = rows.where((F.col("date") >= F.to_date(F.lit(start))) & (F.col(time) >= F.lit(start)))
        if end is not None:
            rows = rows.where((F.col("date") <= F.to_date(F.lit(end))) & (F.col(time) < F.lit(end)))
        return rows

    def _warnings(self, n: int, final: bool = False) -> None:
        """Warn for the minutes that this batch closes; at the end, for all that are still open."""
        if self.courses is None:
            return
        pings = self._newly_closed("pings", "timestamp", n, final, self.courses.prompt_s, 60)
        if pings is None:
            return
        found = collision_courses(latest_per_minute(pings, self.courses), self.courses)
        out = self._read("warnings")
        if out is not None:
            # Minutes closed by the end of a bounded input may come up again if the feed goes on.
            told = out.where((F.col("batch") < 0) & (F.col("batch") != n)).select("mmsi_1", "mmsi_2", "minute_start")
            found = found.join(told, ["mmsi_1", "mmsi_2", "minute_start"], "left_anti")
        _write(found.withColumn("batch", F.lit(n).cast("long")), self.path("warnings"), ["batch"])

    def warnings(self) -> DataFrame:
        t = self._read("warnings")
        if t is None:
            return self.spark.createDataFrame([], WARNING_SCHEMA)
        return t.select(*WARNING_SCHEMA.fieldNames())

    def _visits(self, new_pings: DataFrame, n: int) -> None:
        """Merge the batch into the open visits, and store those that have become final.

        A row that is still to come was sent at most ``lateness_s`` before the latest arrival, so a
        visit that ended more than the gap before that can neither grow nor be joined to another.
        """
        if self.visit_gap_s is None:
            return
        known = self._open_visits(before=n)
        visits = traffic.vessel_visits(new_pings, self.visit_gap_s)
        if known is not None:
            visits = traffic.merge_visits(visits.unionByName(known), self.visit_gap_s)
        latest = self._read("progress").where(F.col("batch") <= n).agg(F.max("max_received")).first()[0]
        if latest is None:
            final = F.lit(False)
        else:
            final = F.col("visit_end") < F.lit(latest) - F.expr(f"INTERVAL {self.lateness_s + self.visit_gap_s} SECONDS")
        visits = visits.withColumn("_final", final).persist()
        try:
            done = visits.where("_final").drop("_final")
            _write(done.withColumn("batch", F.lit(n).cast("long")), self.path("visits"), ["batch"])
            # A row without a vessel marks the version, so that one without open visits exists too.
            mark = self.spark.createDataFrame([(None,) * len(VISIT_SCHEMA)], VISIT_SCHEMA)
            self._write_version("open_visits", visits.where("not _final").drop("_final").unionByName(mark), n)
        finally:
            visits.unpersist()

    def _open_visits(self, before: int | None = None) -> DataFrame | None:
        t = self._version("open_visits", before)
        return None if t is None else t.where(F.col("mmsi").isNotNull()).select(*VISIT_SCHEMA.fieldNames())

    def visits(self) -> DataFrame:
        """All visits so far: the final ones and those that are still open."""
        done, still_open = self._read("visits"), self._open_visits()
        found = self.spark.createDataFrame([], VISIT_SCHEMA) if done is None else done.drop("batch")
        return found if still_open is None else found.unionByName(still_open)

    # Running the stream --------------------------------------------------------------

    def run(self, feed_path: str, max_files_per_trigger: int | None = None, flush: bool = True) -> None:
        """Process everything available, then stop; ``flush`` closes the open hours at the
        end of a bounded input."""
        q = (
            feed_source(self.spark, feed_path, max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if flush:
            self.flush()

    def last_batch(self) -> int:
        prog = self._read("progress")
        if prog is None:
            return -1
        return int(prog.agg(F.max("batch")).collect()[0][0])

    def flush(self) -> None:
        """End of a bounded input: emit the alerts and warnings of the hours and minutes still open.

        They go under a negative number of their own, so that a batch that follows after all
        neither replaces nor repeats them.
        """
        n = -self.last_batch() - 2
        self._alerts(n, final=True)
        self._warnings(n, final=True)

    # Final tables --------------------------------------------------------------------

    def latest(self) -> DataFrame:
        v = self._version("latest")
        if v is None:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        return v.select(
            "mmsi",
            F.col("best.timestamp").alias("timestamp"),
            F.col("best.latitude").alias("latitude"),
            F.col("best.longitude").alias("longitude"),
            F.col("best.sog").alias("sog"),
            F.col("best.vessel_name").alias("vessel_name"),
            "report_count",
        )

    def lateness(self) -> DataFrame:
        t = self._read("lateness")
        if t is None:
            return self.spark.createDataFrame([], LATENESS_SCHEMA)
        return t.groupBy("receiver", "hour_start").agg(
            F.sum("deliveries").cast("bigint").alias("deliveries"),
            F.sum("late").cast("bigint").alias("late"),
            F.sum("early").cast("bigint").alias("early"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )

    def area_windows(self) -> DataFrame:
        t = self._read("area_counts")
        if t is None:
            return self.spark.createDataFrame(
                [], schemas._schema("area_id BIGINT, window_start TIMESTAMP, report_count BIGINT, vessel_count BIGINT")
            )
        per_vessel = t.groupBy("area_id", "window_start", "mmsi").agg(F.sum("n").alias("n"))
        return per_vessel.groupBy("area_id", "window_start").agg(
            F.sum("n").cast("bigint").alias("report_count"),
            F.count(F.lit(1)).alias("vessel_count"),
        )

    def alerts(self) -> DataFrame:
        t = self._read("alerts")
        if t is None:
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return t.select(*ALERT_SCHEMA.fieldNames())

    def clean_tracks(self) -> DataFrame:
        """Ingested pings cleaned like archive pings, without repeats and jumps."""
        return tracks.clean_tracks(feed.ping_part(self.stored_pings()), self.cfg.tracks)

    def ranking(self) -> DataFrame:
        pings = feed.ping_part(self.stored_pings())
        # Several branches of the ranking read the encounters, so these are computed once.
        chain = CollisionChain(self.spark, None, self.cfg, pings=pings, clean=self.clean_tracks(), materialize=True)
        return chain.top

    def write_ranking(self) -> None:
        stages.sink_ranked(self.ranking(), self.path("ranked"))

    def ranked(self) -> DataFrame:
        if not _exists(self.spark, self.path("ranked")):
            self.write_ranking()
        return stages.read_ranked(self.spark, self.path("ranked")).orderBy(*scoring.score_order())
