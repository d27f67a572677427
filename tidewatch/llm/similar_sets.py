"""Find all pairs of similar sets among sets that share a bucket, and their components.

A blocking method gives rows of (bucket, node): similar sets share at least one bucket.  From
there on the work is the same for every such method:

1. ``shared_buckets`` keeps what is shared.  A task passes over its sorted rows without holding a
   crowded bucket whole.  Buckets with the same members count once.
2. ``possible_links`` compares small sketches of these members.  Most sets that share a bucket by
   chance turn out to be too different, so clusters stay small.  No similar pair is lost.
3. ``compare_clusters`` compares the sets of each cluster exactly, every pair once.  A large
   cluster is cut into blocks of bounded size, and each pair of blocks is a task's work.

Only links that are needed to connect similar sets leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import mix
from tidewatch.operators.graph import connected_components

#: Bounds of one block: set elements and sets.
BLOCK_ELEMENTS = 1_000_000
BLOCK_SETS = 1_000
#: Members of a bucket whose sketches are compared.
GROUP_SETS = 2_000
#: Members of a group whose pairs are compared together with those of other groups.
FEW = 4
#: Rows of one bucket that a task holds.
HELD_ROWS = 200_000


def sketch(items: np.ndarray) -> bytes:
    """One bit for each slot of a set's hashes: whether it holds an odd number of them.

    There are about as many slots as elements.  Two sets differ in at least as many elements as
    their sketches differ in bits.
    """
    slots = max(64, 1 << (len(items) - 1).bit_length())
    held = np.bincount((items & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((held & 1).astype(bool)).tobytes()


def sketches(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Size and ``sketch`` of many small sets at once, from their elements in a row, with repeats.

    Elements count as equal when their last 64 bits, less those that number the sets, agree.
    """
    shift = np.uint64(64 - max(1, len(counts).bit_length()))
    low = (np.uint64(1) << shift) - np.uint64(1)
    items = np.sort(np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << shift | hashes & low)
    items = items[np.concatenate(([True], items[1:] != items[:-1]))[: len(items)]]
    owner = (items >> shift).astype(np.int64)
    sizes = np.bincount(owner, minlength=len(counts))
    slots = np.left_shift(1, np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64))
    ends = np.cumsum(slots)
    at = (ends - slots)[owner] + (items & (slots[owner] - 1).astype(np.uint64)).astype(np.int64)
    held = np.bincount(at, minlength=int(slots.sum())) & 1
    offsets = np.concatenate(([0], ends // 8)).astype(np.int32)
    bits = np.packbits(held.astype(bool))
    return sizes, pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(bits)])


def _most_apart(sizes: np.ndarray, others: np.ndarray, similarity: int) -> np.ndarray:
    """Elements in which similar sets of these sizes can differ."""
    return (100 - similarity) * (sizes[:, None] + others[None, :]) // (100 + similarity)


def may_be_similar(sizes: np.ndarray, sketches: list[bytes], similarity: int) -> np.ndarray:
    """A square table: false where two sketches differ too much for similar sets."""
    possible = _most_apart(sizes, sizes, similarity) >= np.abs(sizes[:, None] - sizes[None, :])
    width = np.array([len(s) for s in sketches])
    for w in np.unique(width).tolist():
        # A sketch of twice the slots folds into half of them.
        here, double = np.flatnonzero(width == w), np.flatnonzero(width == 2 * w)
        bits = np.frombuffer(b"".join(sketches[i] for i in here.tolist()), np.uint64).reshape(len(here), w // 8)
        wide = np.frombuffer(b"".join(sketches[i] for i in double.tolist()), np.uint64).reshape(len(double), 2, w // 8)
        every = np.concatenate((here, double))
        folded = np.concatenate((bits, wide[:, 0] ^ wide[:, 1]))
        step = max(1, (1 << 21) // folded.size)
        for start in range(0, len(here), step):
            rows = here[start : start + step]
            apart = np.bitwise_count(bits[start : start + step, None] ^ folded[None]).sum(axis=2, dtype=np.int64)
            near = apart <= _most_apart(sizes[rows], sizes[every], similarity)
            possible[np.ix_(rows, every)] &= near
            possible[np.ix_(every, rows)] &= near.T
    return possible


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(group, node)`` for each distinct set of members of the buckets in a sorted partition.

    Members of the first, the last and any crowded bucket come out in parts, under a number that
    follows from the bucket.
    """

    def rows(groups: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(groups.view(np.int64)), pa.array(nodes)], ["group", "node"])

    def seam(nodes: np.ndarray, bucket: int) -> pa.RecordBatch:
        nodes = np.unique(nodes)
        return rows(np.repeat(mix(np.array([bucket]).view(np.uint64) + np.uint64(1)), len(nodes)), nodes)

    first, known = None, np.zeros(0, np.uint64)
    buckets, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = np.concatenate((buckets, batch.column("bucket").to_numpy()))
        nodes = np.concatenate((nodes, batch.column("node").to_numpy()))
        first = buckets[0] if first is None else first
        if buckets[0] == first:
            end = np.searchsorted(buckets, first, side="right")
            yield seam(nodes[:end], first)
            buckets, nodes = buckets[end:], nodes[end:]
        end = np.searchsorted(buckets, buckets[-1]) if len(buckets) else 0
        whole, members, buckets, nodes = buckets[:end], nodes[:end], buckets[end:], nodes[end:]
        if len(buckets) > HELD_ROWS:
            first = buckets[0]
            yield seam(nodes, first)
            buckets, nodes = buckets[:0], nodes[:0]
        if not end:
            continue
        members = members[np.lexsort((members, whole))]
        new = np.concatenate(([True], (whole[1:] != whole[:-1]) | (members[1:] != members[:-1])))
        whole, members = whole[new], members[new]
        starts = np.flatnonzero(np.concatenate(([True], whole[1:] != whole[:-1])))
        sizes = np.diff(np.append(starts, len(whole)))
        groups = mix(np.add.reduceat(mix(members.view(np.uint64)), starts) + sizes.astype(np.uint64))
        fresh = np.zeros(len(groups), dtype=bool)
        fresh[np.unique(groups, return_index=True)[1]] = True
        fresh &= (sizes > 1) & ~np.isin(groups, known)
        known = np.concatenate((known, groups[fresh]))
        yield rows(np.repeat(groups[fresh], sizes[fresh]), members[np.repeat(fresh, sizes)])
    if len(buckets):
        yield seam(nodes, buckets[-1])


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """``(group, node)``: the members of each bucket of two or more, from rows ``(bucket, node)``.

    Buckets that have the same members are one group.
    """
    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_members, "group long, node long")
        .distinct()
        .checkpoint()
    )


def near_pairs(sizes: np.ndarray, sketches: pa.Array, a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
    """Whether the sets at ``a`` and ``b`` may be similar, as ``may_be_similar`` tells for a whole table."""
    bits = np.frombuffer(sketches.buffers()[2], np.uint64, count=sketches.buffers()[2].size // 8)
    offsets = np.frombuffer(sketches.buffers()[1], np.int32)[sketches.offset : sketches.offset + len(sketches) + 1] // 8
    words = np.diff(offsets)
    a, b = np.where(words[a] <= words[b], a, b), np.where(words[a] <= words[b], b, a)
    most = (100 - similarity) * (sizes[a] + sizes[b]) // (100 + similarity)
    possible = np.abs(sizes[a] - sizes[b]) <= most
    for w in np.unique(words[a]).tolist():
        for times in (1, 2):
            every = np.flatnonzero(possible & (words[a] == w) & (words[b] == times * w))
            step = max(1, (1 << 20) // w)
            for start in range(0, len(every), step):
                at = every[start : start + step]
                apart = bits[offsets[a[at]][:, None] + np.arange(w)]
                for half in range(times):
                    apart = apart ^ bits[offsets[b[at]][:, None] + np.arange(half * w, half * w + w)]
                possible[at] = np.bitwise_count(apart).sum(axis=1, dtype=np.int64) <= most[at]
    return possible


def _match(similarity: int):
    def few(rows: pa.RecordBatch, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        pairs = [(starts[counts > j] + i, starts[counts > j] + j) for j in range(1, FEW) for i in range(j)]
        a, b = (np.concatenate(side) for side in zip(*pairs))
        near = near_pairs(rows.column("size").to_numpy(), rows.column("sketch"), a, b, similarity)
        nodes = rows.column("node").to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(nodes[a[near]]), pa.array(nodes[b[near]])], ["a", "b"])

    def many(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, members in _runs(batches, ["group"], ["size", "sketch"]):
            sizes = np.array([size for size, _ in members], dtype=np.int64)
            yield from _links(nodes, may_be_similar(sizes, [bits for _, bits in members], similarity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("group").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            if open_group and open_group[0].column("group")[0].as_py() != group[0]:
                yield from many(open_group)
                open_group = []
            # The last group may go on in the next batch, the first may have begun in an earlier one.
            if len(starts) > 1 and open_group:
                yield from many([*open_group, batch.slice(0, starts[1])])
                open_group, starts = [], starts[1:]
            if len(starts) > 1:
                counts = np.diff(starts)
                small = counts <= FEW
                yield few(batch, starts[:-1][small], counts[small])
                for start, count in zip(starts[:-1][~small].tolist(), counts[~small].tolist()):
                    yield from many([batch.slice(start, count)])
            open_group.append(batch.slice(starts[-1]))
        if open_group:
            yield from many(open_group)

    return run


def possible_links(groups: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``(a, b)`` that connect all members of each group that may be similar.

    ``sets`` has (node, size, sketch).  Groups of more than ``GROUP_SETS`` are linked as a whole.
    """
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("first"))
    groups = groups.join(sizes.where("members > 1"), "group")
    crowded = groups.where((F.col("members") > GROUP_SETS) & (F.col("node") != F.col("first")))
    links = (
        groups.where(F.col("members") <= GROUP_SETS)
        .select("group", "node")
        .join(sets.select("node", "size", "sketch"), "node")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_match(similarity), "a long, b long")
    )
    return links.unionByName(crowded.select(F.col("node").alias("a"), F.col("first").alias("b"))).distinct()


def similar_pairs(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """A square table: true where 100 * intersection >= ``similarity`` * union."""
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.float64)
    every = np.concatenate(sets)
    rows = np.repeat(np.arange(n), sizes.astype(np.int64))
    order = np.argsort(every)
    every, rows = every[order], rows[order]
    new = np.concatenate(([True], every[1:] != every[:-1]))
    element = np.cumsum(new) - 1
    shared = np.bincount(element) > 1
    column = np.cumsum(shared) - 1
    kept = shared[element]
    rows, columns = rows[kept], column[element[kept]]
    common = np.zeros((n, n), dtype=np.float64)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(columns, [start, start + 4096])
        held = np.zeros((n, min(4096, int(shared.sum()) - start)), dtype=np.float32)
        held[rows[a:b], columns[a:b] - start] = 1
        common += held @ held.T
    return 100 * common >= similarity * (sizes[:, None] + sizes[None, :] - common)


def _spanning_links(similar: np.ndarray) -> np.ndarray:
    """For each row the least row that it reaches through similar ones."""
    label = np.arange(len(similar))
    while True:
        least = np.where(similar, label[None, :], len(similar)).min(axis=1)
        least = np.minimum(least, label)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _links(nodes: list[int], similar: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links from nodes to the least ones that they reach."""
    label = _spanning_links(similar)
    linked = label != np.arange(len(label))
    if linked.any():
        nodes = np.array(nodes)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], ["a", "b"])


def _stored(items: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint64) for x in items]


def _compare(similarity: int, elements):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sets in _runs(batches, ["cluster", "low", "high"], ["items"]):
            if len(nodes) > 1:
                yield from _links(nodes, similar_pairs(elements([x for (x,) in sets]), similarity))

    return run


def _runs(batches: Iterator[pa.RecordBatch], key: list[str], values: list[str]) -> Iterator[tuple[list[int], list[tuple]]]:
    """The nodes and values of each key; a key's rows follow one another across batches."""
    current, nodes, found = None, [], []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in values)
        for at, node, value in zip(zip(*(batch.column(c).to_pylist() for c in key)), batch.column("node").to_pylist(), zip(*columns)):
            if at != current:
                if nodes:
                    yield nodes, found
                current, nodes, found = at, [], []
            nodes.append(node)
            found.append(value)
    if nodes:
        yield nodes, found


def compare_clusters(clusters: DataFrame, sets: DataFrame, similarity: int, elements=_stored) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of each cluster.

    ``clusters`` has (node, cluster, size), ``sets`` (node, items), from which ``elements``
    makes the distinct elements; by default they are 64-bit values in one binary.  Every pair of a cluster is compared in exactly one cell or, if
    both are in one block, in each cell of that block.
    """
    blocks = clusters.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_ELEMENTS, F.count(F.lit(1)) / BLOCK_SETS)).alias("blocks")
    )
    cells = (
        clusters.join(blocks, "cluster")
        .withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node")
    )
    key = ["cluster", "low", "high"]
    return (
        cells.join(sets, "node")
        .repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(_compare(similarity, elements), "a long, b long")
    )


def similar_components(buckets: DataFrame, sizes: DataFrame, fetch, similarity: int, elements=_stored) -> DataFrame:
    """``(vertex, component)`` of every set with a similar one.

    ``sizes`` has (node, size, sketch) for every node; ``fetch`` takes a frame of the nodes to
    compare and returns their sets as (node, items), which ``elements`` reads.
    """
    possible = possible_links(shared_buckets(buckets), sizes, similarity)
    clusters = connected_components(possible).select(
        F.col("vertex").alias("node"), F.col("component").alias("cluster")
    )
    clusters = clusters.join(sizes.select("node", "size"), "node").checkpoint()
    links = compare_clusters(clusters, fetch(clusters.select("node")), similarity, elements)
    return connected_components(links)
