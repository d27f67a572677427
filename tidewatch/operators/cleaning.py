"""Preprocessing of raw reports into pings, with a quarantine of what is dropped.

All of it is narrow (no shuffle) except de-duplication, which is one aggregation with a
map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import EARTH_RADIUS_KM, AreaConfig
from tidewatch.functions.geo import haversine, time_bin
from tidewatch.functions.parsing import parse_double, parse_timestamp
from tidewatch.sources.archive import REQUIRED_REPORT_COLUMNS, require_columns

STORAGE_BUCKET_SECONDS = 10


def _true(c: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(c, F.lit(False))


def normalize_reports(
    raw: DataFrame, area: AreaConfig = AreaConfig(), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Type the six archive columns preprocessing uses; bad text becomes NULL.

    Keeps the original text of the five checked fields as ``raw_*`` for the quarantine,
    and passes the archive columns named in ``keep`` through unchanged.
    """
    require_columns(raw, REQUIRED_REPORT_COLUMNS + tuple(keep), "report archive")
    return raw.select(
        *[F.col(c) for c in keep],
        parse_timestamp(F.col("timestamp"), area.time_format).alias("timestamp"),
        F.col("mmsi").cast("string").alias("mmsi"),
        F.col("name").cast("string").alias("vessel_name"),
        parse_double(F.col("latitude")).alias("latitude"),
        parse_double(F.col("longitude")).alias("longitude"),
        parse_double(F.col("sog")).alias("sog"),
        F.col("timestamp").alias("raw_timestamp"),
        F.col("latitude").alias("raw_latitude"),
        F.col("longitude").alias("raw_longitude"),
        F.col("sog").alias("raw_sog"),
    )


def distance_from(lat: Column, lon: Column, center_lat: float, center_lon: float) -> Column:
    """Haversine distance in km from a fixed centre."""
    return haversine(F.lit(center_lat), F.lit(center_lon), lat, lon, radius=EARTH_RADIUS_KM)


def position_ok(lat: Column, lon: Column) -> Column:
    return _true(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def moving(sog: Column, area: AreaConfig) -> Column:
    """SOG in the inclusive band; NULL and NaN fail (NaN sorts above every number)."""
    return _true(sog.between(area.min_sog, area.max_sog))


def _parsed(area: AreaConfig) -> Column:
    """Columns ``timestamp``, ``latitude``, ``longitude`` and ``sog`` from the archive's texts.

    They come out of a generator, which parses each text once.  Catalyst would copy the parsing
    of plain columns into every place of a later filter that uses them.
    """
    numbers = [parse_double(F.col(c)).alias(c) for c in ("latitude", "longitude", "sog")]
    return F.inline(F.array(F.struct(parse_timestamp(F.col("timestamp"), area.time_format).alias("timestamp"), *numbers)))


def classify_reports(
    raw: DataFrame, area: AreaConfig = AreaConfig(), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed reports with ``reason``: NULL when kept, else the first rule the row breaks.

    Rules in order: bad_time, out_of_period, no_mmsi, bad_position, not_moving,
    outside_area.  Kept and rejected rows come from this one plan, so together they count
    every input row exactly once.
    """
    require_columns(raw, REQUIRED_REPORT_COLUMNS + tuple(keep), "report archive")
    t = raw.select(
        *[F.col(c) for c in keep],
        F.col("mmsi").cast("string").alias("mmsi"),
        F.col("name").cast("string").alias("vessel_name"),
        F.col("timestamp").alias("raw_timestamp"),
        F.col("latitude").alias("raw_latitude"),
        F.col("longitude").alias("raw_longitude"),
        F.col("sog").alias("raw_sog"),
        _parsed(area),
    )
    start = F.to_timestamp(F.lit(area.period_start))
    end = F.to_timestamp(F.lit(area.period_end))
    lat, lon = F.col("latitude"), F.col("longitude")
    dist = F.when(position_ok(lat, lon), distance_from(lat, lon, area.center_lat, area.center_lon))
    t = t.withColumn("distance_from_center_km", dist)
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("bad_time"))
        .when(~_true(F.col("timestamp").between(start, end)), F.lit("out_of_period"))
        .when(F.col("mmsi").isNull(), F.lit("no_mmsi"))
        .when(~position_ok(lat, lon), F.lit("bad_position"))
        .when(~moving(F.col("sog"), area), F.lit("not_moving"))
        .when(~_true(F.col("distance_from_center_km") <= F.lit(area.radius_km)), F.lit("outside_area"))
    )
    return t.withColumn("reason", reason)


def valid_moving_reports(raw: DataFrame, area: AreaConfig = AreaConfig(), keep=()) -> DataFrame:
    """Typed reports passing the time, id, position and speed rules, in any area or period."""
    t = normalize_reports(raw, area, keep)
    ok = (
        F.col("timestamp").isNotNull()
        & F.col("mmsi").isNotNull()
        & position_ok(F.col("latitude"), F.col("longitude"))
        & moving(F.col("sog"), area)
    )
    return t.where(ok).drop("raw_timestamp", "raw_latitude", "raw_longitude", "raw_sog")


def preprocess(raw: DataFrame, area: AreaConfig = AreaConfig(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw archive rows -> typed, valid pings of moving vessels in the area and period.

    One output row per kept input row (repeats stay); ``time_bucket`` is the 10-second
    storage bucket.  Narrow: no shuffle.  Keeps the rows to which ``classify_reports`` gives no
    reason, and passes the columns named in ``keep`` through after the others.
    """
    require_columns(raw, REQUIRED_REPORT_COLUMNS + tuple(keep), "report archive")
    typed = raw.select(
        *[F.col(c) for c in keep],
        F.col("mmsi").cast("string").alias("mmsi"),
        F.col("name").cast("string").alias("vessel_name"),
        _parsed(area),
    )
    distance = distance_from(F.col("latitude"), F.col("longitude"), area.center_lat, area.center_lon)
    start = F.to_timestamp(F.lit(area.period_start))
    end = F.to_timestamp(F.lit(area.period_end))
    kept = typed.where(
        F.col("timestamp").between(start, end)
        & F.col("mmsi").isNotNull()
        & position_ok(F.col("latitude"), F.col("longitude"))
        & moving(F.col("sog"), area)
        & (distance <= F.lit(area.radius_km))
    )
    return kept.select(
        "timestamp",
        time_bin("timestamp", STORAGE_BUCKET_SECONDS).alias("time_bucket"),
        "mmsi",
        "vessel_name",
        "latitude",
        "longitude",
        "sog",
        distance.alias("distance_from_center_km"),
        *keep,
    )


def rejected_reports(raw: DataFrame, area: AreaConfig = AreaConfig()) -> DataFrame:
    """Every row preprocessing drops, its five checked fields as text and the reason."""
    rej = classify_reports(raw, area).where(F.col("reason").isNotNull())
    return rej.select(
        F.col("raw_timestamp").alias("timestamp"),
        "mmsi",
        F.col("raw_latitude").alias("latitude"),
        F.col("raw_longitude").alias("longitude"),
        F.col("raw_sog").alias("sog"),
        "reason",
    )


def dedup_pings(pings: DataFrame) -> DataFrame:
    """One ping per (mmsi, timestamp, latitude, longitude).

    The kept row has the least sog, then the least name (NULL first); the result does not
    depend on row order.  A grouped ``min`` of a struct, so repeats are merged map-side
    before the shuffle.
    """
    keys = ["mmsi", "timestamp", "latitude", "longitude"]
    rest = [c for c in pings.columns if c not in keys and c not in ("sog", "vessel_name")]
    best = F.min(F.struct("sog", "vessel_name", *rest)).alias("_best")
    out = pings.groupBy(*keys).agg(best)
    cols = {c: F.col(c) for c in keys}
    cols.update({c: F.col(f"_best.{c}") for c in ["sog", "vessel_name", *rest]})
    ordered = [c for c in pings.columns]
    return out.select(*[cols[c].alias(c) for c in ordered])


def ping_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.PING_COLUMNS)
