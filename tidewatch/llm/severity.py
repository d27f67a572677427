"""Grade how toxic texts are with a cumulative-link ordinal regression on sparse text features.

The model has one weight for each feature and one threshold between each two grades:
P(grade <= k) = sigmoid(threshold[k] - score).  All thresholds share the weights, so rare severe
grades learn from mild ones.  Features are words and their beginnings, which also cover word
families that the labels show only in part.  Those that occur far more often in toxic texts than
in others, over all labelled texts, make up the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import pieces
from tidewatch.sources.stages import ensure_checkpoint_dir

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings of words that are features.
PREFIXES = (4, 5, 6, 7)
#: Most features in the model, and most labelled texts that it is fitted on.
MOST_FEATURES, MOST_ROWS = 5_000, 20_000
#: Least ratio of the shares of toxic and other texts that hold a feature, and the least number and
#: share of toxic texts that do; rarer features would only retell single texts.
LEAST_RATIO, LEAST_TEXTS, LEAST_SHARE = 8.0, 3, 0.02


def features(text: str | None) -> Counter[str]:
    """Words (ending in a space) and beginnings of longer words, with their counts."""
    found: Counter[str] = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        found[word + " "] += n
        for k in PREFIXES:
            if len(word) > k:
                found[word[:k]] += n
    return found


@dataclass
class OrdinalModel:
    """Weights by feature and the rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def score(self, text: str | None) -> float:
        known = self.weights
        return sum(known[f] * np.log1p(n) for f, n in features(text).items() if f in known)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_ordinal(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, grades: np.ndarray, columns: int, penalty: float = 0.01, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent on the penalised likelihood.

    ``row``, ``column`` and ``value`` are the entries of a sparse table with a row for each grade.
    """
    n, top = len(grades), int(grades.max(initial=1))
    weights, first, gaps = np.zeros(columns), 1.0, np.zeros(top - 1)
    # Adam: running means of each slope and of its square.
    means, squares = [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]
    for t in range(1, steps + 1):
        thresholds = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        # P(grade <= k) with the certain ends, so that grade g has the chance c[g + 1] - c[g].
        c = 1 / (1 + np.exp(np.clip(np.bincount(row, value * weights[column], minlength=n)[:, None] - thresholds, -50, 50)))
        c = np.hstack((np.zeros((n, 1)), c, np.ones((n, 1))))
        each = np.arange(n)
        upper, lower = c[each, grades + 1], c[each, grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope_up, slope_low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        on_threshold = np.array(
            [slope_up[grades == k].sum() - slope_low[grades == k + 1].sum() for k in range(top)]
        )
        step = [
            np.bincount(column, value * (slope_up - slope_low)[row], minlength=columns) / n + penalty * weights / np.sqrt(n),
            -on_threshold.sum() / n,
            -np.array([on_threshold[k + 1 :].sum() for k in range(top - 1)]) * np.exp(gaps) / n,
        ]
        moves = []
        for i, g in enumerate(step):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            moves.append(0.05 * means[i] / (1 - 0.9**t) / (np.sqrt(squares[i] / (1 - 0.99**t)) + 1e-8))
        weights, first, gaps = weights - moves[0], first - moves[1], gaps - moves[2]
    return weights, first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature, and in how many toxic and other texts of the batch it occurs."""
    for batch in pieces(batches, "text"):
        held: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            held[bool(toxic)].update(features(text).keys())
        # Features of harmless texts alone can't enter the vocabulary, but those of others need
        # their counts from all texts.
        names = list(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([held[1][f] for f in names], pa.int64()), pa.array([held[0][f] for f in names], pa.int64())],
            ["feature", "toxic", "other"],
        )


def toxic_features(labelled: DataFrame) -> list[str]:
    """The features most typical of toxic texts, from all rows of (text, toxic)."""
    totals = labelled.agg(F.sum(F.col("toxic").cast("int")), F.count(F.lit(1))).first()
    toxic, other = (totals[0] or 0), totals[1] - (totals[0] or 0)
    counts = labelled.mapInArrow(_counted, "feature string, toxic long, other long").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * toxic))
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("other") + 0.5) / max(other, 1))
    chosen = counts.where(ratio >= LEAST_RATIO).orderBy(F.desc(F.col("toxic") * F.log(ratio)), "feature")
    return [r.feature for r in chosen.limit(MOST_FEATURES).collect()]


def _sparse(names: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                own = features(text)
                found.append([(names[f], float(np.log1p(n))) for f, n in own.items() if f in names])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic"),
                    pa.array([[i for i, _ in r] for r in found], pa.list_(pa.int32())),
                    pa.array([[v for _, v in r] for r in found], pa.list_(pa.float32())),
                ],
                ["toxic", "at", "value"],
            )

    return run


def labelled_sample(texts: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", most: int = MOST_ROWS) -> DataFrame:
    """``(text, toxic)`` of at most ``most`` labelled texts, chosen by a hash of their id.

    Labels without an id or a value are left out.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    chosen = labels.where(F.col(id).isNotNull() & F.col("toxic").isNotNull()).select(F.col(id).alias("_id"), "toxic")
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(most)
    texts = texts.select(F.col(id).alias("_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "toxic").checkpoint()


def fit_severity(labelled: DataFrame, grades: int = 3) -> OrdinalModel:
    """Fit the model to rows of (text, toxic).

    Labels only say whether a text is toxic.  Toxic texts are graded 1 to ``grades`` - 1 by how
    many toxic features they hold, in equal parts; others have grade 0.  Sparse features of
    all rows meet in the driver, so take rows from ``labelled_sample``.  Without toxic or without
    other texts, or without typical features, no text is ever toxic.
    """
    labelled = labelled.select("text", F.coalesce(F.col("toxic").cast("boolean"), F.lit(False)).alias("toxic"))
    names = toxic_features(labelled)
    rows = labelled.mapInArrow(_sparse({f: i for i, f in enumerate(names)}), "toxic boolean, at array<int>, value array<float>")
    rows = rows.collect() if names else []
    toxic = np.array([r.toxic for r in rows], dtype=bool)
    if toxic.all() or not toxic.any():
        return OrdinalModel({}, np.full(grades - 1, 50.0))
    row = np.repeat(np.arange(len(rows)), [len(r.at) for r in rows])
    column = np.array([i for r in rows for i in r.at], dtype=np.int64)
    value = np.array([v for r in rows for v in r.value])
    amount = np.bincount(row, value, minlength=len(rows))
    cuts = np.quantile(amount[toxic], np.arange(1, grades - 1) / (grades - 1))
    grade = np.where(toxic, 1 + np.searchsorted(cuts, amount, side="right"), 0)
    weights, thresholds = fit_ordinal(row, column, value, grade, len(names))
    return OrdinalModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-4}, thresholds)


def _grade(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: OrdinalModel = shared.value
        for batch in pieces(batches, "text"):
            above = model.above(np.array([model.score(t) for t in batch.column("text").to_pylist()]))
            chance = above[:, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((above > 0.5).sum(axis=1)), pa.array(above.sum(axis=1)), pa.array(chance), pa.array(chance > 0.5)],
                ["id", "grade", "expected_severity", "toxic_chance", "toxic"],
            )

    return run


def grade_texts(texts: DataFrame, model: OrdinalModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, grade, expected_severity, toxic_chance, toxic)`` for every row of ``texts``.

    ``grade`` is the median grade and ``expected_severity`` the mean one; ``toxic`` says that a
    grade above 0 is more likely than not.  An empty or NULL text gets the chances of one without
    known features.
    """
    texts = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shared = texts.sparkSession.sparkContext.broadcast(model)
    schema = f"id {dict(texts.dtypes)['id']}, grade long, expected_severity double, toxic_chance double, toxic boolean"
    return texts.mapInArrow(_grade(shared), schema).withColumnRenamed("id", id)
