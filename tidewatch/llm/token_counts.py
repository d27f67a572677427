"""Count the tokens of whole texts by looking up the lengths of their words.

Most words of a corpus come from a small set.  A first pass finds the most frequent ones, whose
token counts go to every worker as one small table.  Other words are encoded when a worker first
meets them and kept in its cache.  Words never travel between tasks: a task hands on only its own
most frequent ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.pre_tokens import default_model, pre_tokens, processor
from tidewatch.llm.words import pieces

#: Words in the table that goes to every worker, and the longest of them in characters.
TABLE_WORDS = 50_000
LONGEST_WORD = 40
#: Words that a worker keeps besides.
CACHED_WORDS = 500_000

_caches: dict[str, dict[str, int]] = {}


def lengths_of(words: list[str], model: bytes) -> list[int]:
    """Token counts of parts of a text as ``pre_tokens`` cuts them."""
    encoded = processor(model).encode(words, num_threads=1)
    # The library puts a space in front of every text, which a part with a line feed hasn't.
    return [len(ids) - 1 if w[:1] == "\n" else len(ids) or 1 for w, ids in zip(words, encoded)]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's most frequent words; counts of rare ones are dropped on the way."""
    counts: Counter[str] = Counter()
    for batch in pieces(batches, "text"):
        for text in batch.column("text").to_pylist():
            counts.update(pre_tokens(text or ""))
        if len(counts) > CACHED_WORDS:
            counts = Counter(dict(counts.most_common(2 * TABLE_WORDS)))
    top = [(w, n) for w, n in counts.most_common(TABLE_WORDS) if len(w) <= LONGEST_WORD and n > 1]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])


def frequent_words(texts: DataFrame) -> list[str]:
    """At most ``TABLE_WORDS`` frequent words of all texts.  They settle speed, not results."""
    found = texts.select("text").mapInArrow(_frequent, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in found.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).collect()]


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value["model"], shared.value["table"]
        known = _caches.setdefault(hashlib.sha256(model).hexdigest(), {})
        known.update(table)
        for batch in pieces(batches, "text"):
            texts = [pre_tokens(t or "") for t in batch.column("text").to_pylist()]
            new = list(set().union(*texts) - known.keys())
            known.update(zip(new, lengths_of(new, model)))
            counts = [sum(map(known.__getitem__, t)) for t in texts]
            if len(known) > len(table) + CACHED_WORDS:
                known.clear()
                known.update(table)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    return run


def count_tokens(texts: DataFrame, id: str = "doc_id", text: str = "text", model_file: str | None = None) -> DataFrame:
    """``(id, n_tokens)`` for every row: the tokens of its whole text, without special ones.

    Counts equal those of the SentencePiece library for ``model_file``.  An empty or NULL text
    has none.
    """
    texts = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    with open(model_file or default_model(), "rb") as f:
        model = f.read()
    words = frequent_words(texts)
    shared = {"model": model, "table": dict(zip(words, lengths_of(words, model)))}
    shared = texts.sparkSession.sparkContext.broadcast(shared)
    counted = texts.mapInArrow(_count(shared), f"id {dict(texts.dtypes)['id']}, n_tokens long")
    return counted.withColumnRenamed("id", id)
