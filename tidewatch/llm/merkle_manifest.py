"""A manifest that proves what a dataset holds: a tree of digests over groups of records.

The leaves are digests of records, in order within each group.  Up to eight neighbours in a row
become one node, whose digest covers theirs, until one node is left for each group; the same is done
over the groups.  The store maps each node's digest to those of its children.

A proof for a leaf is found by going down the store from the root.  At each level one digit of the
leaf's rank, in base eight, selects a child; the others are the siblings that a verifier needs.
Leaves that share their first digits go down together, so a level costs as much as it has nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.sources.stages import new_run_folder

#: Children of a node, as the base of rank digits.
WIDTH = 8

_STEPS = "array<struct<before: string, after: string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256, in lower-case hex, of values written as UTF-8 length, colon and value; NULL is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(nodes: int) -> int:
    """Levels above so many nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // WIDTH), levels + 1
    return levels


def _store_ranked(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Store leaves with ``rank`` in their tree and ``nodes``, how many it has.

    A range sort gives each part of the table its own stretch of leaves.  Parts are numbered on
    their own and start after the parts before them, so no task sees a whole tree.
    """
    spark = leaves.sparkSession
    leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/sorted")
    leaves = spark.read.parquet(f"{folder}/sorted")
    sizes = leaves.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("tree", "part", F.coalesce(before, F.lit(0)).alias("start"), F.sum("size").over(tree).alias("nodes"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    ranked = leaves.withColumn("within", within).join(sizes, ["tree", "part"])
    ranked = ranked.withColumn("rank", F.col("start") + F.col("within") - 1).drop("part", "within", "start")
    ranked.write.parquet(f"{folder}/ranked")
    return spark.read.parquet(f"{folder}/ranked")


def _grow(leaves: DataFrame, folder: str) -> tuple[int, DataFrame]:
    """Store all nodes above ``(tree, rank, nodes, digest)``; return the height and each tree's top."""
    spark = leaves.sparkSession
    height = _levels(leaves.agg(F.max("nodes")).first()[0] or 0)
    level = leaves.select("tree", "rank", "nodes", "digest")
    tops = level.where("nodes = 1").withColumn("height", F.lit(0))
    for above in range(1, height + 1):
        children = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        grown = (
            level.where("nodes > 1")
            .groupBy("tree", F.expr(f"rank div {WIDTH}").alias("rank"), F.expr(f"(nodes + {WIDTH - 1}) div {WIDTH}").alias("nodes"))
            .agg(children.alias("children"))
        )
        path = f"{folder}/level={above}"
        grown.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(path)
        level = spark.read.parquet(path)
        tops = tops.unionByName(level.where("nodes = 1").drop("children").withColumn("height", F.lit(above)))
    return height, tops.drop("rank", "nodes")


def _descend(starts: DataFrame, wanted: DataFrame, folder: str, height: int) -> DataFrame:
    """Add ``path`` to the leaves ``(tree, rank, ...)`` in ``wanted``.

    ``starts`` has each tree's top ``(tree, height, digest, path)``.  The path lists, from the root
    down, the joined digests before and after the selected child.
    """
    spark = wanted.sparkSession
    requests = [wanted]
    for _ in range(height):
        requests.append(requests[-1].select("tree", F.expr(f"rank div {WIDTH}").alias("rank")).distinct())
    reached = None
    for level in range(height, -1, -1):
        here = starts.where(F.col("height") == level).drop("height")
        asked = requests[level]
        found = asked.join(here.drop("digest") if level == 0 else here, "tree")
        if reached is not None:
            store = spark.read.parquet(f"{folder}/level={level + 1}").select("digest", "children").dropDuplicates(["digest"])
            opened = reached.join(store, "digest").withColumnRenamed("rank", "parent").drop("digest")
            digit = F.expr(f"int(rank % {WIDTH})")
            step = F.struct(
                F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                F.array_join(F.slice("children", digit + 2, F.lit(WIDTH)), "").alias("after"),
            )
            below = asked.withColumn("parent", F.expr(f"rank div {WIDTH}")).join(opened, ["tree", "parent"])
            below = below.withColumns({"path": F.concat("path", F.array(step)), "_child": F.get("children", digit)})
            below = below.drop("parent", "children")
            below = below.drop("_child") if level == 0 else below.withColumnRenamed("_child", "digest")
            found = found.unionByName(below)
        reached = found
    return reached


def build_manifest(records: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """The ``records`` with ``subroot``, ``root`` and ``path``, the siblings from leaf to root.

    ``digest`` names the column of leaf digests.  Groups are ordered by their value as text, NULL
    first, and records within a group by ``order``, then by digest.  A group of one record has the
    leaf as its subroot, and a single group's subroot is the root.  All columns of ``records`` stay
    (but for ``subroot``, ``root`` and ``path``); equal records share a digest and each get a row.
    An empty table gives no rows.  The store of nodes is written to a new folder of the shared storage.
    """
    folder = new_run_folder(records.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keys = [F.col(c).alias(f"order_{i}") for i, c in enumerate(order)]
    leaves = records.select(F.struct("*").alias("record"), tree.alias("tree"), F.col(digest).alias("digest"), *keys)
    leaves = _store_ranked(leaves, [*(f"order_{i}" for i in range(len(order))), "digest"], f"{folder}/leaves")
    height, tops = _grow(leaves, f"{folder}/records")

    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", F.col("height").alias("group_height"))
    groups = _store_ranked(groups, ["group"], f"{folder}/subroots")
    top_height, root = _grow(groups, f"{folder}/groups")

    start = root.withColumns({"root": F.col("digest"), "path": F.expr(f"cast(array() as {_STEPS})")})
    starts = _descend(start, groups, f"{folder}/groups", top_height).select(
        F.col("group").alias("tree"), F.col("group_height").alias("height"), "digest", F.col("digest").alias("subroot"), "root", "path"
    )
    proven = _descend(starts, leaves.select("record", "tree", "rank"), f"{folder}/records", height)
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("subroot", "root", "path")]
    return proven.select(*kept, "subroot", "root", F.reverse("path").alias("path"))


def proof_digest(path: str = "path") -> Column:
    """One digest over all siblings of a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: str | Column, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
