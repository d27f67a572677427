"""Ranked search against scores of all pairs, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewatch.llm import k2_treap, ranked_search
from tidewatch.llm.ranked_search import best_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(texts: list[tuple], queries: list[tuple], most: int) -> list[tuple]:
    counts = [(i, Counter(words(t))) for i, t in texts]
    counts = [(i, c) for i, c in counts if c]
    total = sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    found = []
    for query, text in queries:
        scored = []
        for i, c in counts:
            length = 10 + (90 * c.total() * len(counts)) // total
            weight = {w: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1))) for w in set(words(text)) & c.keys()}
            score = sum(v * ((10**9 * c[w]) // (1000 * c[w] + 8 * length)) for w, v in weight.items())
            if score > 0:
                scored.append((-score, i is not None, i or 0, i))
        found += [(query, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:most], 1)]
    return found


@pytest.mark.parametrize("query_bytes", [1 << 21, 400_000])
def test_search_equals_all_pairs(spark, monkeypatch, query_bytes):
    draw = random.Random(3)
    vocabulary = ["Ärger", "ÄRGER", "中文", "it", "x1"] + [f"w{i}" for i in range(60)]
    texts = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 40, 400])))) for i in range(150)]
    # Copies that tie across the last rank, no id, a repeated id, no words, and a very long word.
    texts += [(i, "W3 w4, W3!") for i in range(500, 520)] + [(None, "w3"), (7, "w3 w5"), (900, None), (901, ""), (902, "?!"), (903, "z" * 1_000_000)]
    queries = [(1, "w3 W4 it's ärger"), (2, "ÄRGER 中文"), (2, "w7"), (3, None), (4, "nowhere"), (None, "z" * 1_000_000 + " w9 w9"), (5, " ".join(vocabulary))]
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, score int").repartition(4)
    got = best_texts(rows, spark.createDataFrame(queries, "item_id long, text string"), query_bytes=query_bytes).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(texts, queries, 10), key=repr)


def test_small_shards_give_the_same_index_entries():
    import pyarrow as pa

    texts = ["a b", "b c c", None, "", "d"]
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 4, 5], "text": texts})
    before = ranked_search.SHARD_BYTES
    try:
        ranked_search.SHARD_BYTES = 4
        shards = pa.Table.from_batches(ranked_search._index(3, 6)(iter([batch, batch]))).to_pylist()
    finally:
        ranked_search.SHARD_BYTES = before
    assert sorted(i for s in shards for i in s["ids"]) == sorted([1, 2, 3, 4, 5] * 2)
    held = Counter()
    for s in shards:
        held.update(dict(zip(s["words"], s["held"])))
    assert held == {b"a": 2, b"b": 4, b"c": 2, b"d": 2}


def test_tree_finds_the_best_columns():
    draw = np.random.default_rng(5)
    for height, width, points in ((1, 1, 1), (5, 3, 9), (200, 900, 5000), (1, 700, 300), (900, 1, 300), (3, 3, 0)):
        at = np.unique(draw.integers(0, height * width, points))
        grid = np.zeros((height, width), dtype=np.int64)
        grid[at // width, at % width] = value = draw.integers(1, 50, len(at))
        tree = k2_treap.K2Treap(*k2_treap.build(at // width, at % width, value))
        for _ in range(10):
            rows = draw.choice(height, min(height, 7), replace=False)
            weights = draw.integers(0, 9, len(rows))
            sums = weights @ grid[rows]
            last = max(1, np.sort(sums)[-10] if width >= 10 else 1)
            column, found = tree.best_columns(rows, weights, 10)
            assert sorted(column.tolist()) == np.flatnonzero(sums >= last).tolist()
            assert (sums[column] == found).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_texts(none, queries).count() == 0
    assert best_texts(none.unionByName(queries.toDF("doc_id", "text")), queries.where("false")).count() == 0
