"""Candidate search among sets against a comparison of all pairs, on made-up sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tidewatch.llm import similar_sets
from tidewatch.llm.ngram_join import node_of
from tidewatch.llm.similar_sets import may_be_similar, near_pairs, shared_buckets, similar_components, similar_pairs, sketch, sketches


def made_up_sets(seed: int, count: int = 250) -> list[np.ndarray]:
    """Sets of many sizes, of which a third are changed copies of others."""
    draw = np.random.default_rng(seed)
    sets = []
    for i in range(count):
        if i % 3 == 0 and sets:
            base = sets[draw.integers(len(sets))]
            kept = base[draw.random(len(base)) > draw.choice([0, 0.05, 0.1, 0.15])]
            extra = draw.integers(0, 1 << 63, int(len(base) * draw.choice([0, 0.05, 0.1])), dtype=np.uint64)
            sets.append(np.unique(np.concatenate((kept, extra, base[:1]))))
        else:
            sets.append(np.unique(draw.integers(0, 1 << 63, draw.choice([1, 2, 5, 30, 64, 65, 400, 3000]), dtype=np.uint64)))
    return sets


@pytest.mark.parametrize("similarity", [80, 90, 100])
def test_sketches_lose_no_similar_pair(similarity):
    sets = made_up_sets(similarity)
    possible = may_be_similar(np.array([len(s) for s in sets]), [sketch(s) for s in sets], similarity)
    similar = similar_pairs(sets, similarity)
    np.fill_diagonal(similar, True)
    assert not (similar & ~possible).any()
    assert similar.sum() > len(sets)
    assert possible.sum() < 3 * similar.sum()


def test_pairs_are_told_apart_as_in_a_whole_table():
    sets = made_up_sets(5)
    sizes, bits = np.array([len(s) for s in sets]), pa.array([b"12345678", *map(sketch, sets)], pa.binary())[1:]
    a, b = np.triu_indices(len(sets), 1)
    assert (near_pairs(sizes, bits, a, b, 80) == may_be_similar(sizes, bits.to_pylist(), 80)[a, b]).all()


def test_many_sketches_equal_single_ones():
    sets = made_up_sets(3)
    repeated = [np.concatenate((s, s[:2])) for s in sets]
    sizes, bits = sketches(np.concatenate(repeated), np.array([len(s) for s in repeated]))
    assert sizes.tolist() == [len(s) for s in sets]
    assert bits.to_pylist() == [sketch(s) for s in sets]
    assert len(sketches(np.zeros(0, np.uint64), np.zeros(0, np.int64))[1]) == 0


def test_rows_of_buckets_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.range(5000).selectExpr("id div 2 as bucket", "id as node").mapInArrow(counted, "bucket long, node long")
    assert shared_buckets(rows).count() == 5000
    assert made.value == 5000


def test_crowded_buckets_pass_in_parts(monkeypatch):
    monkeypatch.setattr(similar_sets, "HELD_ROWS", 10)
    buckets = np.repeat([3, 4, 7, 8, 9], [2, 90, 5, 60, 3])
    nodes = np.arange(len(buckets)) * 7 % 160
    rows = pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(nodes)], ["bucket", "node"])
    found: dict[int, set] = {}
    for part in similar_sets._members(rows.slice(at, 25) for at in range(0, len(buckets), 25)):
        assert part.num_rows <= 35
        for group, node in zip(part.column("group").to_pylist(), part.column("node").to_pylist()):
            found.setdefault(group, set()).add(node)
    assert {frozenset(g) for g in found.values()} == {frozenset(nodes[buckets == b].tolist()) for b in (3, 4, 7, 8, 9)}


def test_members_of_buckets_across_partitions_and_batches(spark):
    draw = np.random.default_rng(4)
    rows = {(int(b), int(n)) for b, n in zip(draw.integers(0, 300, 4000) ** 2 // 300, draw.integers(0, 900, 4000))}
    rows |= {(5, n) for n in range(900)} | {(1000 + i, n) for i in range(50) for n in (1, 2, 3)}
    table = spark.createDataFrame(sorted(rows) * 2, "bucket long, node long").repartition(7)
    found: dict[int, set] = {}
    for r in shared_buckets(table).collect():
        found.setdefault(r.group, set()).add(r.node)
    want: dict[int, set] = {}
    for b, n in rows:
        want.setdefault(b, set()).add(n)
    assert {frozenset(x) for x in found.values() if len(x) > 1} == {frozenset(x) for x in want.values() if len(x) > 1}


@pytest.mark.parametrize("group_sets", [8_000, 3])
def test_components_equal_all_pairs(spark, monkeypatch, group_sets):
    from tidewatch.sources.stages import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(similar_sets, "GROUP_SETS", group_sets)
    sets = {node_of(s): s for s in made_up_sets(9)}
    nodes = list(sets)
    # All sets share one bucket: nothing but the comparison can tell them apart.
    buckets = spark.createDataFrame([(0, n) for n in nodes], "bucket long, node long")
    sizes = spark.createDataFrame([(n, len(s), sketch(s)) for n, s in sets.items()], "node long, size long, sketch binary")
    items = spark.createDataFrame([(n, s.tobytes()) for n, s in sets.items()], "node long, items binary")
    got = {r.vertex: r.component for r in similar_components(buckets, sizes, lambda wanted: items.join(wanted, "node"), 80).collect()}
    label = similar_sets._spanning_links(similar_pairs(list(sets.values()), 80))
    groups: dict[int, set] = {}
    for n, k in zip(nodes, label.tolist()):
        groups.setdefault(k, set()).add(n)
    found: dict[int, set] = {}
    for n, c in got.items():
        found.setdefault(c, set()).add(n)
    assert {frozenset(g) for g in found.values()} == {frozenset(g) for g in groups.values() if len(g) > 1}
