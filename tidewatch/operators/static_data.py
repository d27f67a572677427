"""What vessels send about themselves: the value that held at a given time, and all versions.

A NULL in a message says nothing about its attribute.  Messages count by the time the vessel sent
them, so late and repeated ones change nothing but the past they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.geo import time_bin
from tidewatch.operators.tracks import carry_forward, previous_row

UNDEFINED = "Undefined"
ATTRIBUTES = ["vessel_name", "callsign", "imo", "ship_type", "length", "width"]


def _value_at(asked: DataFrame, messages: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the latest ``value`` sent up to each row's ``timestamp``, else the first one sent later.

    ``asked`` has distinct ``mmsi`` and ``timestamp``.  A vessel's first value also counts from the
    beginning of time, so one pass forward finds both.  An id that many craft share is spread
    over tasks by time.
    """
    sent = messages.select("mmsi", F.col("msg_time").alias("timestamp"), "static_id", value.alias("_v"))
    sent = sent.where(F.col("_v").isNotNull())
    first = sent.groupBy("mmsi").agg(F.min(F.struct("timestamp", (-F.col("static_id")).alias("i"), "_v")).alias("f"))
    first = first.select("mmsi", F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(-1).alias("static_id"), "f._v")
    known = sent.unionByName(first).withColumn("_asked", F.lit(False))
    rows = known.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    order = ["timestamp", "_asked", "static_id"]
    return carry_forward(rows, ["mmsi"], order, "_v", name, chunk_seconds=86_400).where("_asked").select(
        "mmsi", "timestamp", name
    )


def typed_encounters(encounters: DataFrame, messages: DataFrame) -> DataFrame:
    """Encounters with both vessels' ship type and length, one row for each row given.

    The type ``Undefined`` counts as not sent; it stands where a vessel never sent another one.
    """
    sides = [encounters.select(F.col(f"mmsi_{n}").alias("mmsi"), F.col("collision_timestamp").alias("timestamp")) for n in (1, 2)]
    asked = sides[0].unionByName(sides[1]).distinct()
    told = _value_at(asked, messages, F.nullif(F.col("ship_type"), F.lit(UNDEFINED)), "ship_type")
    told = told.join(_value_at(asked, messages, F.col("length"), "length"), ["mmsi", "timestamp"])
    for n in (1, 2):
        named = told.select(
            F.col("mmsi").alias(f"mmsi_{n}"),
            F.col("timestamp").alias("collision_timestamp"),
            F.coalesce("ship_type", F.lit(UNDEFINED)).alias(f"ship_type_{n}"),
            F.col("length").alias(f"length_{n}"),
        )
        encounters = encounters.join(named, [f"mmsi_{n}", "collision_timestamp"], "left")
    vessel = [f"{c}_{n}" for n in (1, 2) for c in ("mmsi", "timestamp", "ship_type", "length")]
    meeting = ["time_diff_seconds", "distance_m", "collision_timestamp", "collision_latitude", "collision_longitude"]
    return encounters.select(*vessel, *meeting)


def told_values(messages: DataFrame) -> DataFrame:
    """Per vessel and ``msg_time`` what it told: each attribute with the message that counts for it."""
    told = [F.when(F.col(a).isNotNull(), F.struct(F.col("static_id").alias("i"), F.col(a).alias("v"))).alias(a) for a in ATTRIBUTES]
    return merge_told(messages.select("mmsi", "msg_time", *told))


def merge_told(told: DataFrame) -> DataFrame:
    """Join rows of ``told_values`` from several sets of messages; the greatest message id counts."""
    return told.groupBy("mmsi", "msg_time").agg(*[F.max(a).alias(a) for a in ATTRIBUTES])


def vessel_versions(told: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """``(mmsi, valid_from)`` and the attributes from then on, a row for each change.

    An id that many craft share changes with nearly every message; its messages are spread over
    tasks by time, and only the last values of each stretch are handed on to the next.
    """
    d = told.select("mmsi", "msg_time", *[F.col(f"{a}.v").alias(a) for a in ATTRIBUTES])
    d = d.withColumn("_chunk", time_bin("msg_time", chunk_seconds))
    so_far = Window.partitionBy("mmsi", "_chunk").orderBy("msg_time").rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.max(F.when(F.col(a).isNotNull(), F.struct("msg_time", a))).getField(a).alias(a) for a in ATTRIBUTES]
    earlier = Window.partitionBy("mmsi").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = d.groupBy("mmsi", "_chunk").agg(*latest)
    before = before.select("mmsi", "_chunk", *[F.last(a, ignorenulls=True).over(earlier).alias(f"_{a}") for a in ATTRIBUTES])
    d = d.select("mmsi", "_chunk", "msg_time", *[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in ATTRIBUTES])
    state = F.struct(*[F.coalesce(a, f"_{a}").alias(a) for a in ATTRIBUTES]).alias("state")
    d = d.join(before, ["mmsi", "_chunk"]).select("mmsi", "msg_time", state)
    d = previous_row(d, ["mmsi"], ["msg_time"], ["msg_time", "state"], time_col="msg_time", chunk_seconds=chunk_seconds)
    new = F.col("prev_msg_time").isNull() | ~F.col("state").eqNullSafe(F.col("prev_state"))
    return d.where(new).select("mmsi", F.col("msg_time").alias("valid_from"), "state.*")


def with_ends(versions: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """Add ``valid_to``: when the vessel's next version begins, NULL for the last."""
    back = versions.withColumn("_back", F.timestamp_micros(-F.unix_micros("valid_from")))
    back = previous_row(back, ["mmsi"], ["_back"], ["valid_from"], time_col="_back", chunk_seconds=chunk_seconds)
    return back.select("mmsi", "valid_from", F.col("prev_valid_from").alias("valid_to"), *ATTRIBUTES)
