"""Readers for the position-report archive, the live feed and the reference tables.

The archive keeps every field as text.  It may come as a Parquet table of strings or as
headered CSV files; either way columns are bound by name, never by position.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Archive columns preprocessing needs, by their normalised name.
REQUIRED_REPORT_COLUMNS = ("timestamp", "mmsi", "latitude", "longitude", "sog", "name")


def normalize_header(name: str) -> str:
    """``'# Timestamp'`` -> ``'timestamp'``, ``'Type of mobile'`` -> ``'type_of_mobile'``."""
    n = name.strip().lstrip("#").strip().lower()
    return re.sub(r"[^0-9a-z]+", "_", n).strip("_")


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail with a clear message when a needed column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text under its normalised name."""
    return df.select([F.col(f"`{c}`").cast("string").alias(normalize_header(c)) for c in df.columns])


def read_report_archive(spark: SparkSession, path: str) -> DataFrame:
    """The raw archive as a Parquet table, every column as text with normalised names."""
    return as_text(spark.read.parquet(path))


def scan_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A directory of headered CSV archive files, all columns as text, bound by header name.

    Quotes inside a text are doubled; an empty field is NULL; all other text stays as it is.
    Reading fails if a file's header differs from the first one's.  ``comment`` stays unset
    because a header may start with ``#``.
    """
    raw = as_text(spark.read.options(header=True, enforceSchema=False, escape='"').csv(path))
    require_columns(raw, REQUIRED_REPORT_COLUMNS, path)
    return raw.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw report archive, as text."""
    return read_report_archive(spark, f"{tables_dir.rstrip('/')}/ais_reports.parquet")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ais_feed")


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_log")


def watch_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_areas")
