"""Find passages of benchmark items in training texts with one FM-index per shard of texts.

Phrases are all runs of ``window`` consecutive words of an item, or the whole of a shorter item.
Each shard's words become numbers: words that no phrase holds count as a break, and runs too
short for any phrase are left out, which loses no occurrence.  The index of what remains is
searched backwards for all phrases at once, occurrences are located through sampled suffixes,
and overlapping ones merge into the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.fm_index import FMIndex
from tidewatch.llm.words import LETTERS_AND_DIGITS, Words, pieces, split_words, text_buffer

#: Bytes of text indexed together.
SHARD_BYTES = 8 << 20
#: Bytes of benchmark text that go to every worker at once; a larger benchmark takes more passes.
BENCHMARK_BYTES = 16 << 20

#: Word range and character range of each hit, ends excluded.
_RANGES = pa.list_(pa.struct([(c, pa.int64()) for c in ("first", "last", "start", "end")]))


def phrases_of(items: list[tuple[str | None, str | None]], window: int) -> dict:
    """Vocabulary, phrases as right-aligned rows of word numbers, and each phrase's item."""
    words = split_words(*text_buffer(pa.array([t for _, t in items], pa.string())), LETTERS_AND_DIGITS)
    vocabulary, number = np.unique(words.hashes, return_inverse=True)
    found: dict[tuple, None] = {}
    for item, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
        own = (number[a:b] + 1).tolist()
        for i in range(max(min(len(own), 1), len(own) - window + 1)):
            found[item, *own[i : i + window]] = None
    table = np.zeros((len(found), window), dtype=np.int64)
    for row, (_, *phrase) in zip(table, found):
        row[window - len(phrase) :] = phrase
    return {
        "vocabulary": vocabulary,
        "phrases": table,
        "lengths": (table > 0).sum(axis=1),
        "item": np.array([key[0] for key in found], dtype=np.int64),
        "ids": [i for i, _ in items],
    }


def _numbered(batch: pa.RecordBatch, vocabulary: np.ndarray) -> tuple[np.ndarray, Words]:
    """Word numbers of a shard, 0 for words outside the vocabulary, and where its words are."""
    parts, at, count = [], 0, 0
    for piece in pieces(iter([batch]), "text"):
        data, offsets = text_buffer(piece.column("text"))
        w = split_words(data, offsets, LETTERS_AND_DIGITS)
        slot = np.searchsorted(vocabulary, w.hashes) % max(len(vocabulary), 1)
        number = np.where(vocabulary[slot] == w.hashes, slot + 1, 0) if len(vocabulary) else slot * 0
        parts.append((number, w.starts + at, w.ends + at, w.rows[:-1] + count))
        at, count = at + len(data), count + len(number)
    number, starts, ends, rows = (np.concatenate(p) for p in zip(*parts))
    return number, Words(number, starts, ends, np.concatenate((rows, [count])))


def occurrences(number: np.ndarray, rows: np.ndarray, known: dict) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase of every occurrence in a shard."""
    edge = np.zeros(len(number) + 1, dtype=bool)
    edge[rows] = True
    inside = number > 0
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    long = ends - starts >= known["lengths"].min(initial=known["phrases"].shape[1])
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return starts, starts
    # Each run, followed by a 0.
    begin = np.concatenate(([0], np.cumsum(sizes + 1)))
    word = np.repeat(starts - begin[:-1], sizes + 1) + np.arange(begin[-1])
    text = np.zeros(begin[-1], dtype=np.int64)
    held = np.ones(begin[-1], dtype=bool)
    held[begin[1:] - 1] = False
    text[held] = number[word[held]]
    index = FMIndex(text, len(known["vocabulary"]) + 1)
    low, high = index.search(known["phrases"], known["lengths"])
    phrase = np.repeat(np.arange(len(low)), high - low)
    first = np.concatenate(([0], np.cumsum(high - low)))[:-1]
    suffix = np.arange(len(phrase)) + np.repeat(low - first, high - low)
    return word[index.locate(suffix)], phrase


def _search(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = known.value
        for batch in pieces(batches, "text", SHARD_BYTES):
            number, w = _numbered(batch, k["vocabulary"])
            at, phrase = occurrences(number, w.rows, k)
            depth = np.bincount(at, minlength=len(number) + 1) - np.bincount(
                at + k["lengths"][phrase], minlength=len(number) + 1
            )
            hit = np.cumsum(depth) > 0
            data, offsets = text_buffer(batch.column("text"))
            items: list[list] = [[] for _ in range(batch.num_rows)]
            ranges: list[list] = [[] for _ in range(batch.num_rows)]
            row = np.searchsorted(w.rows, at, side="right") - 1
            for r, i in sorted(set(zip(row.tolist(), k["item"][phrase].tolist()))):
                items[r].append(k["ids"][i])
            for r in np.unique(row).tolist():
                a, b = w.rows[r], w.rows[r + 1]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0]))))
                character = np.cumsum((data[offsets[r] : offsets[r + 1]] & 0xC0) != 0x80)
                for first, last in edges.reshape(-1, 2).tolist():
                    start, end = w.starts[a + first] - offsets[r], w.ends[a + last - 1] - offsets[r]
                    ranges[r].append(
                        {"first": first, "last": last, "start": int(character[start]) - 1, "end": int(character[end - 1])}
                    )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(w.rows)), pa.array(items, pa.list_(pa.string())), pa.array(ranges, _RANGES)],
                ["id", "n_words", "items", "ranges"],
            )

    return run


def _join_ranges(found: DataFrame, passes: int) -> DataFrame:
    """The rows of one pass, with the ranges and items of all; touching ranges merge.

    Rows with the same id have the same text, so their results are equal and merge once.
    """
    merged = """aggregate(ranges, slice(ranges, 1, 0), (done, x) ->
        CASE WHEN x.first > coalesce(try_element_at(done, -1).last, -1) THEN concat(done, array(x))
             ELSE concat(slice(done, 1, size(done) - 1), array(named_struct(
                 'first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, x.last),
                 'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))) END)"""
    return (
        found.groupBy("id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_set("items")).alias("items"),
            F.sort_array(F.flatten(F.collect_set("ranges"))).alias("ranges"),
            (F.count(F.lit(1)) / passes).cast("long").alias("rows"),
        )
        .withColumn("ranges", F.expr(merged))
        .withColumn("row", F.explode(F.expr("sequence(1L, rows)")))
    )


def find_leaks(
    texts: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    window: int = 10,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """``(id, n_words, n_hit, items, spans)`` for every row of ``texts``.

    ``benchmark`` has (item_id, text).  A word is a run of letters and digits, with A to Z as
    lower case.  ``n_hit`` counts the words inside any occurrence, ``items`` lists the ids of
    the items that occur, once each, and ``spans`` the character ranges to remove, end excluded,
    in order.  Texts and items that are NULL, empty or without words match nothing; an item
    without an id is searched for, but not listed.  A benchmark of more than ``benchmark_bytes``
    is searched in several passes.
    """
    texts = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // benchmark_bytes + 1
    if passes > 1:
        # Rows that repeat an id, or have none, are told apart by text.
        texts = texts.withColumn("id", F.struct("id", F.sha2("text", 256).alias("text_hash")))
    schema = (
        f"id {dict(texts.dtypes)['id']}, n_words long, items array<string>, "
        "ranges array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>"
    )
    found = None
    for k in range(passes):
        part = benchmark.where(F.expr(f"pmod(xxhash64(item_id, text), {passes}) = {k}"))
        known = phrases_of([tuple(r) for r in part.collect()], window)
        rows = texts.mapInArrow(_search(texts.sparkSession.sparkContext.broadcast(known)), schema)
        found = rows if found is None else found.unionByName(rows)
    if passes > 1:
        found = _join_ranges(found, passes).withColumn("id", F.col("id")["id"])
    return found.select(
        F.col("id").alias(id),
        "n_words",
        F.expr("aggregate(ranges, 0L, (n, x) -> n + x.last - x.first)").alias("n_hit"),
        F.array_distinct(F.filter("items", lambda x: x.isNotNull())).alias("items"),
        F.expr("transform(ranges, x -> named_struct('start', x.start, 'end', x.end))").alias("spans"),
    )
