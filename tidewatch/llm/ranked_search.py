"""Find the texts that fit a query best, by the words they share.

Rare words weigh more, and repeats of a word count less and less, the more so in long texts.  The
index holds one K2-treap per shard of texts, over a grid of all its words and texts; a query goes
down the rows of its words together, most promising texts first, and stops when no other text can
still be among the best.  All scores are whole numbers, so that ties are exact.

Word weights depend on the whole corpus but not on the text.  They are applied when searching, with
counts that the shards store beside their words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.k2_treap import K2Treap, build
from tidewatch.llm.words import LETTERS_AND_DIGITS, LOWER, Numbers, text_buffer
from tidewatch.sources.stages import new_run_folder

#: Text of a shard, and of the queries that are searched for at once, in bytes.
SHARD_BYTES = 1 << 25
QUERY_BYTES = 1 << 21

_find = re.compile(rb"[0-9a-z\x80-\xff]+").findall
_lower = LOWER.tobytes()


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters and digits; only A to Z are lower-cased."""
    return _find(text.translate(_lower))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        inside = np.append(LETTERS_AND_DIGITS[LOWER[data]], False)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[offsets] = inside[offsets]
        counts = np.diff(np.concatenate(([0], np.cumsum(starts)))[offsets])
        yield pa.RecordBatch.from_pydict({"texts": [int((counts > 0).sum())], "words": [int(counts.sum())]})


def _shard(ids: list[pa.Array], numbers: Numbers, words: list[np.ndarray], texts: int, total: int, schema: pa.Schema) -> pa.RecordBatch:
    """One row of the index.  Texts are ordered by length and words by frequency, so that cells are alike."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    by_size = np.argsort(sizes, kind="stable")
    sizes = sizes[by_size]
    points = np.repeat(np.arange(len(words)), sizes) * len(numbers) + np.concatenate([words[i] for i in by_size.tolist()])
    points, times = np.unique(points, return_counts=True)
    text, word = points // max(len(numbers), 1), points % max(len(numbers), 1)
    held = np.bincount(word, minlength=len(numbers))
    by_count = np.argsort(-held, kind="stable")
    row = np.empty_like(by_count)
    row[by_count] = np.arange(len(row))
    length = 100 - 90 + (90 * sizes * texts) // max(total, 1)
    bits, children, drops = build(row[word], text, (10**9 * times) // (1000 * times + 8 * length[text]))
    spelled = list(numbers)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([pa.concat_arrays(ids).take(pa.array(by_size)).to_pylist()], schema.field("ids").type),
            pa.array([[spelled[i] for i in by_count.tolist()]], schema.field("words").type),
            pa.array([held[by_count]], schema.field("held").type),
            pa.array([bits], pa.int32()),
            pa.array([children], pa.binary()),
            pa.array([drops], pa.binary()),
        ],
        schema=schema,
    )


def _index(texts: int, total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, numbers, words, size, schema = [], Numbers(), [], 0, None
        for batch in batches:
            column = batch.column("id")
            schema = pa.schema(
                [("ids", pa.list_(column.type)), ("words", pa.list_(pa.binary())), ("held", pa.list_(pa.int64()))]
                + [("bits", pa.int32()), ("children", pa.binary()), ("drops", pa.binary())]
            )
            start = 0
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                found = words_of(text.as_py() or b"")
                words.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
                size += len(text.as_py() or b"")
                if size >= SHARD_BYTES:
                    ids.append(column.slice(start, i + 1 - start))
                    yield _shard(ids, numbers, words, texts, total, schema)
                    ids, numbers, words, size, start = [], Numbers(), [], 0, i + 1
            ids.append(column.slice(start))
        if words:
            yield _shard(ids, numbers, words, texts, total, schema)

    return run


def build_index(texts: DataFrame, id: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """The stored index of all ``texts``, and how many of them have words."""
    texts = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    totals = texts.select("text").mapInArrow(_count_words, "texts long, words long").agg(F.sum("texts"), F.sum("words")).first()
    schema = (
        f"ids array<{texts.schema['id'].dataType.simpleString()}>, words array<binary>, held array<long>, bits int, children binary, drops binary"
    )
    folder = new_run_folder(texts.sparkSession, "index")
    texts.mapInArrow(_index(totals[0] or 0, totals[1] or 0), schema).write.option("compression", "zstd").parquet(folder)
    return texts.sparkSession.read.parquet(folder), totals[0] or 0


def _search(shared, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        known = pa.array(list(weights), pa.binary())
        weight = np.array(list(weights.values()), dtype=np.int64)
        best: dict[int, pa.Table] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column("words")[i].values
                row = pc.index_in(known, words).fill_null(-1).to_numpy(zero_copy_only=False)
                tree = K2Treap(*(batch.column(c)[i].as_py() for c in ("bits", "children", "drops")))
                ids = batch.column("ids")[i].values
                for number, wanted in queries.items():
                    held = wanted[row[wanted] >= 0]
                    before = best.get(number)
                    least = before["score"][-1].as_py() if before is not None and len(before) == most else 1
                    column, score = tree.best_columns(row[held].astype(np.int64), weight[held], most, least)
                    if not len(column):
                        continue
                    found = pa.table({"id": ids.take(pa.array(column)), "score": score})
                    found = found if before is None else pa.concat_tables([before, found])
                    order = pc.sort_indices(found, [("score", "descending"), ("id", "ascending")], null_placement="at_start")
                    best[number] = found.take(order[:most])
        for number, found in best.items():
            query = pa.array(np.full(len(found), number), pa.int64())
            yield from pa.table({"query": query, "id": found["id"], "score": found["score"]}).combine_chunks().to_batches()

    return run


def best_texts(
    texts: DataFrame, queries: DataFrame, most: int = 10, id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_bytes: int = QUERY_BYTES
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``most`` best texts for each row of ``queries``, best first.

    ``queries`` has (``query_id``, text).  Equal scores are ordered by id, NULL first.  Texts that
    share no word with a query are left out, so a query may have fewer rows, or none if it is NULL
    or has no words.  Queries that repeat an id each get their rows.  ``id`` must be a column that
    can be sorted.  More than about ``query_bytes`` of queries are searched for in several passes
    over the index.
    """
    spark = texts.sparkSession
    index, count = build_index(texts, id, text)
    queries = queries.select(F.col(query_id).alias("query_id"), F.col("text").cast("binary").alias("text"))
    kind = index.schema["ids"].dataType.elementType.simpleString()
    passes = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes + 1
    result = None
    for part in range(passes):
        rows = queries.where(F.expr(f"pmod(xxhash64(query_id, text), {passes}) = {part}")).collect()
        numbers = Numbers()
        wanted = {i: np.array([numbers[w] for w in dict.fromkeys(words_of(bytes(r.text or b"")))], np.int64) for i, r in enumerate(rows)}
        asked = spark.createDataFrame([(w,) for w in numbers], "word binary")
        held = index.select(F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("held").alias("held"))))
        held = dict(held.join(F.broadcast(asked), "word").groupBy("word").agg(F.sum("held")).collect())
        held = {bytes(w): n for w, n in held.items()}
        weights = {w: math.floor(1000 * math.log((2 * count + 2) / (2 * held.get(w, 0) + 1))) for w in numbers}
        shared = spark.sparkContext.broadcast((wanted, weights))
        found = index.select("ids", "words", "bits", "children", "drops").mapInArrow(_search(shared, most), f"query long, id {kind}, score long")
        names = spark.createDataFrame([(i, r.query_id) for i, r in enumerate(rows)], f"query long, query_id {dict(queries.dtypes)['query_id']}")
        found = found.join(F.broadcast(names), "query").withColumn("part", F.lit(part))
        result = found if result is None else result.unionByName(found)
    best = Window.partitionBy("part", "query").orderBy(F.desc("score"), F.asc("id"))
    ranked = result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id), "score")
