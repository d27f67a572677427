"""Connected components of a graph held as an edge table, and the daily encounter groups.

Components are found by alternating two star steps: each vertex first ties its larger
neighbours to the least vertex around it, then its smaller ones.  Every pass roughly halves
the distance to the least vertex of the component, so long chains need few passes.  A pass is
grouped minima (combined map-side) and joins on the vertex; the driver sees one checksum row,
and lineage is cut with ``checkpoint()`` in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.stages import ensure_checkpoint_dir


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(vertex, component)`` for every vertex with an edge to another one.

    ``component`` is the least vertex of the connected component.  Vertices may be of any type
    that Spark can order, structs included.  Repeated edges, loops and either direction are
    fine; edges with a NULL end are ignored.  Runs until nothing changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    first = F.col(a) > F.col(b)
    tree = edges.where(F.col(a) != F.col(b)).select(
        F.when(first, F.col(a)).otherwise(F.col(b)).alias("hi"),
        F.when(first, F.col(b)).otherwise(F.col(a)).alias("lo"),
    )
    tree = tree.distinct().checkpoint()
    seen = _checksum(tree)
    while True:
        both = tree.select(F.col("hi").alias("v"), F.col("lo").alias("n")).unionByName(
            tree.select(F.col("lo").alias("v"), F.col("hi").alias("n"))
        )
        around = both.groupBy("v").agg(F.min("n").alias("m"))
        around = around.select("v", F.when(F.col("m") < F.col("v"), F.col("m")).otherwise(F.col("v")).alias("m"))
        larger = both.join(around, "v").where("n > v").select(F.col("n").alias("hi"), F.col("m").alias("lo")).distinct()
        below = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(below, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        tree = smaller.unionByName(below.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        now = _checksum(tree)
        if now == seen:
            break
        seen = now
    roots = tree.select(F.col("lo").alias("vertex")).distinct()
    return tree.select(F.col("hi").alias("vertex"), F.col("lo").alias("component")).unionByName(
        roots.select("vertex", F.col("vertex").alias("component"))
    )


def encounter_groups(enc: DataFrame) -> DataFrame:
    """Per (date, mmsi): the least mmsi of its connected component and the component size."""
    edges = enc.select(
        F.struct("date", F.col("mmsi_1").alias("mmsi")).alias("a"),
        F.struct("date", F.col("mmsi_2").alias("mmsi")).alias("b"),
    )
    labels = connected_components(edges).select(
        F.col("vertex.date").alias("date"),
        F.col("vertex.mmsi").alias("mmsi"),
        F.col("component.mmsi").alias("group_id"),
    )
    sizes = labels.groupBy("date", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, ["date", "group_id"]).select("date", "mmsi", "group_id", "group_size")
