"""Find exact copies among texts: one record of each group stays.

Texts are grouped by a 128-bit hash together with their bytes.  Copies within a task collapse
before the shuffle, and texts that only share the hash fall into groups of their own.  A second
digest then names the group, so that records find it by a narrow join instead of by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.stages import ensure_checkpoint_dir


def find_copies(texts: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "min", content_hash=F.md5) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``texts``.

    Texts are equal when all their bytes are; NULL counts as empty.  ``keep`` is ``min`` or
    ``max``: whether the smallest or the largest id of a group stays.  Rows that repeat an id and
    its text are one record and are kept or dropped together, and so are the rows of a group
    without any id.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    least: Column = {"min": F.min, "max": F.max}[keep]("id")
    content = F.coalesce(F.col(text), F.lit(""))
    records = texts.select(F.col(id).alias("id"), content.alias("text"))
    records = records.withColumns({"hash": F.unhex(content_hash("text")), "sha": F.unhex(F.sha2("text", 256))})
    groups = (
        records.groupBy("hash", "text")
        .agg(least.alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.first("sha").alias("sha"))
        .select("hash", "sha", "keep_id", "group_size")
        .checkpoint()
    )
    # Both sides come straight from a shuffle, so a crowded group can be split between tasks.
    return records.select("id", "hash", "sha").join(groups, ["hash", "sha"]).select(
        F.col("id").alias(id),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def without_copies(texts: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "min") -> DataFrame:
    """The rows of ``texts`` that ``find_copies`` keeps; of a group without any id, one row."""
    found = find_copies(texts, id, text, keep).where("kept")
    kept = found.select(F.col(id).alias("_kept"))
    alone = found.where(F.col(id).isNull()).select(F.col("text_sha256").alias("_sha"))
    nameless = texts.where(F.col(id).isNull()).withColumn("_sha", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    nameless = nameless.join(alone, "_sha", "left_semi").dropDuplicates(["_sha"]).drop("_sha")
    return texts.join(kept, texts[id] == kept["_kept"], "left_semi").unionByName(nameless)
