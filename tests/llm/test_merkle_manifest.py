"""The manifest against a plain tree, on made-up records."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewatch.llm.merkle_manifest import build_manifest, fold, proof_digest, record_digest


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``leaves`` and each leaf's siblings from its own level upwards."""
    siblings = [[] for _ in leaves]
    below, nodes = [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    siblings[leaf] += [nodes[j] for j in run if j != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {"a": 9, None: 1}, {None: 3, "": 2, "b": 65, "ä": 130}, {f"g{i:02}": i for i in range(1, 12)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(k, g, f"text {k} of {g}", "x") for g, n in sizes.items() for k in range(n)]
    # A column named like one that the operator uses inside stays as it is.
    table = spark.createDataFrame(rows, "id long, lang string, text string, digest string").repartition(5)
    built = build_manifest(table.withColumn("leaf", record_digest("id", "lang", "text")), "lang", ["id"])
    got = built.select("id", "lang", "digest", "subroot", "root", proof_digest().alias("proof"), fold("leaf").alias("folded")).collect()

    groups = {}
    for k, g, text, _ in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (k, g, text)]
        groups.setdefault(g, []).append(digest(*parts))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    grown = {g: tree(groups[g]) for g in order}
    root, above = tree([grown[g][0] for g in order])
    want = {
        (k, g, "x", grown[g][0], root, digest(*siblings, *upper), root)
        for g, upper in zip(order, above)
        for k, siblings in enumerate(grown[g][1])
    }
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == want


def test_changed_records_fail_and_equal_ones_share_a_digest(spark):
    rows = [(1, "same", None)] * 20 + [(None, None, "x"), (2, "", "long " * 300_000)]
    table = spark.createDataFrame(rows, "id long, text string, lang string").withColumn("leaf", record_digest("id", "text", "lang"))
    built = build_manifest(table, "lang", ["id"])
    changed = built.withColumn("other", record_digest("id", F.concat("text", F.lit(" ")), "lang"))
    checked = changed.select("text", (fold("leaf") == F.col("root")).alias("right"), (fold("other") == F.col("root")).alias("wrong")).collect()
    assert len(checked) == len(rows)
    assert all(r.right for r in checked)
    assert all(r.wrong == (r.text is None) for r in checked)


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, lang string, leaf string")
    assert build_manifest(none, "lang", ["id"]).count() == 0
