"""Join texts whose sets of word n-grams are similar, by partitioning the universe of n-grams.

Two sets whose Jaccard similarity reaches the threshold differ in at most H elements, where H
follows from their size.  N-gram hashes are cut into more than H ranges, so two similar sets
agree on at least one whole segment: the segments of a set are its signatures.  The number of
segments is fixed for a band of sizes; a set is indexed in its own band and, if a smaller
partner may lie there, in the one below.

``allocate`` settles per band, by cost, how segments are used:

* a single segment finds partners that agree on it exactly (one signature);
* a double segment also finds partners that differ by one element there, as every set adds
  the segment's one-deletion neighbourhood; it stands for two single ones;
* with ``spare`` extra segments, each set leaves out its thinnest ones, which unrelated sets
  share by chance.  Equal segments are equally thin, so two similar sets, which agree on more
  than ``spare`` of them, both keep at least one that they share.

Candidates are then compared exactly, so the result has no false and no missing links, up to
collisions of 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.similar_sets import similar_components, sketch
from tidewatch.llm.words import NON_SPACE, mix, pieces, shingle_sets, split_words, text_buffer
from tidewatch.sources.stages import ensure_checkpoint_dir

#: Largest size of a band over its smallest.
BAND_WIDTH = 1.7
#: Cost, in signatures, of an empty segment that stays in the index: it ties unrelated sets.
EMPTY_COST = 3000.0


@dataclass(frozen=True)
class Band:
    """Sizes ``smallest`` to ``largest`` and how their segments are used."""

    number: int
    smallest: int
    largest: int
    reach: int
    single: int
    double: int
    spare: int


def _expected_over(mean: float, spare: int) -> float:
    """Expected excess of a Poisson count over ``spare``."""
    p, total = math.exp(-mean), 0.0
    for k in range(spare):
        total += (spare - k) * p
        p *= mean / (k + 1)
    return max(0.0, mean - spare + total)


def allocate(most_apart: int, size: int) -> tuple[int, int, int]:
    """Single, double and spare segments of least cost for sets of ``size`` elements."""
    best = None
    for spare in range(0, most_apart // 4 + 8, max(1, most_apart // 100)):
        for double in {0, 1, 2, 4, (most_apart + 1) // 2}:
            single = most_apart + 1 + spare - 2 * double
            if double and single < spare or single < 0:
                continue
            held = size / (single + double)
            cost = single - spare + double * (2 + held) + EMPTY_COST * _expected_over(single * math.exp(-held), spare)
            cost += EMPTY_COST * double * math.exp(-held)
            if best is None or cost < best[0]:
                best = (cost, single, double, spare)
    return best[1:]


@lru_cache(maxsize=None)
def band(number: int, similarity: int) -> Band:
    """Band ``number``; sizes start at 1."""
    smallest = 1 if number == 0 else band(number - 1, similarity).largest + 1
    largest = max(smallest, int(smallest * BAND_WIDTH))
    reach = largest * 100 // similarity
    # With a smaller set of at most `largest` elements, the larger one has at most `reach`.
    apart = (100 - similarity) * (largest + reach) // (100 + similarity)
    return Band(number, smallest, largest, reach, *allocate(apart, (smallest + largest) // 2)) if apart else Band(
        number, smallest, largest, reach, 0, 0, 0
    )


def bands_of(size: int, similarity: int) -> list[Band]:
    """The bands in which a set of ``size`` elements is indexed."""
    number, found = 0, []
    while band(number, similarity).smallest <= size:
        if size <= band(number, similarity).reach:
            found.append(band(number, similarity))
        number += 1
    return found


@lru_cache(maxsize=None)
def _segments(b: Band) -> tuple[np.ndarray, np.ndarray]:
    n = b.single + b.double
    edges = np.array([i * (1 << 64) // n for i in range(1, n)], dtype=np.uint64)
    return edges, mix(np.arange(n, dtype=np.uint64) + np.uint64((b.number + 1) << 32))


def signatures(items: np.ndarray, similarity: int) -> np.ndarray:
    """Buckets of one set of sorted distinct hashes."""
    found = []
    mixed = mix(items + np.uint64(1))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mixed, dtype=np.uint64)))
    for b in bands_of(len(items), similarity):
        if not b.single + b.double:
            continue
        edges, tags = _segments(b)
        cuts = np.concatenate(([0], np.searchsorted(items, edges), [len(items)]))
        whole = sums[cuts[1:]] - sums[cuts[:-1]]
        keys = mix(whole + tags)
        single = keys[b.double :]
        if b.spare:
            held = np.diff(cuts)[b.double :]
            single = single[np.lexsort((single, held))[b.spare :]]
        found.append(single)
        if b.double:
            end = cuts[b.double]
            at = np.repeat(np.arange(b.double), np.diff(cuts[: b.double + 1]))
            found += [keys[: b.double], mix(whole[at] - mixed[:end] + tags[at])]
    return np.concatenate(found) if found else items[:0]


def node_of(items: np.ndarray) -> int:
    """One signed 64-bit value for a set."""
    total = mix(items + np.uint64(2)).sum(dtype=np.uint64) + np.array([len(items)], dtype=np.uint64)
    return int(mix(total).view(np.int64)[0])


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    return shingle_sets(split_words(*text_buffer(batch.column("text")), NON_SPACE), words)


def _describe(words: int):
    def run(batches):
        for batch in pieces(batches, "text"):
            sets = [(len(s), node_of(s), sketch(s)) if len(s) else (0, None, None) for s in _sets(batch, words)]
            columns = [pa.array([s[i] for s in sets], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "size", "node", "sketch"])

    return run


def _index(words: int, similarity: int):
    def run(batches):
        for batch in pieces(batches, "text"):
            sets = {node_of(s): s for s in _sets(batch, words) if len(s)}
            keys = [signatures(s, similarity) for s in sets.values()]
            if keys:
                nodes = np.repeat(np.array(list(sets), dtype=np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(nodes)], ["bucket", "node"]
                )

    return run


def _items(words: int):
    def run(batches):
        for batch in pieces(batches, "text"):
            items = pa.array([s.tobytes() for s in _sets(batch, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), items], ["node", "items"])

    return run


def similar_texts(texts: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, similarity: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``texts``.

    A text's set holds its distinct runs of ``words`` words, where words are separated by white
    space and A to Z count as lower case; a text with fewer words has its whole sequence as the
    only run.  Two texts link when the Jaccard similarity of their sets is at least
    ``similarity`` percent.  ``component_id`` is the least id that a row reaches through links,
    itself included.  Texts without words, empty or NULL, have no shingles and stay alone.  Rows
    that repeat an id each get that id's result.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    texts = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    described = texts.mapInArrow(_describe(words), texts.select("id").schema.add("size", "long").add("node", "long").add("sketch", "binary"))
    described = described.checkpoint()
    nodes = described.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.max("size").alias("size"), F.first("sketch").alias("sketch"))

    def fetch(wanted: DataFrame) -> DataFrame:
        chosen = texts.join(wanted.join(nodes, "node").select("id", "node"), "id").select("node", "text")
        return chosen.mapInArrow(_items(words), "node long, items binary")

    buckets = texts.select("text").mapInArrow(_index(words, similarity), "bucket long, node long")
    components = similar_components(buckets, nodes.drop("id"), fetch, similarity)
    # One row for each distinct set: the least id of its component.
    labelled = nodes.join(components.withColumnRenamed("vertex", "node"), "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = labelled.join(least, "component").select("node", "component_id").checkpoint()
    return described.join(classes, "node", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def one_of_each_group(texts: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, similarity: int = 80) -> DataFrame:
    """The rows of ``texts`` whose id is the least of its group of similar texts, and all without an id."""
    found = similar_texts(texts, id, text, words, similarity)
    kept = found.where(F.col(id) == F.col("component_id")).select(F.col(id).alias("_kept")).distinct()
    return texts.join(kept, texts[id] == kept["_kept"], "left_semi").unionByName(texts.where(F.col(id).isNull()))
