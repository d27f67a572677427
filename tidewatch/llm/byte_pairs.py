"""Byte-level BPE ids of whole texts, with each distinct word of the corpus encoded once.

1. Texts are cut into words.  A chunk of texts numbers its own words and keeps, for each text, the
   word number at every position.
2. The chunks' distinct words are dealt out by their hash.  All chunks' copies of a word meet in one
   task, which encodes it once.
3. The ids go back to the chunks that asked for them, and each text is put together by position.

Only distinct words travel.  The numbered texts are stored in buckets of chunks, so the last join
finds them in place.  Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.piece_model import ragged
from tidewatch.llm.words import Numbers, pack, unpack
from tidewatch.sources.stages import new_run_folder

#: Where texts are cut: the pattern that the vocabulary was made with.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A chunk ends once it has so many distinct words, or words in all.
CHUNK_DISTINCT = 1 << 19
CHUNK_WORDS = 1 << 23
#: Words put together at once.
STEP_WORDS = 1 << 20


def default_ranks() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _word_encoder(content: bytes) -> tiktoken.Encoding:
    """An encoder that takes each string as a single word."""
    return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=read_ranks(content), special_tokens={})


def _slices(chunk: int, numbers: Numbers, slices: int, schema: pa.Schema) -> pa.RecordBatch:
    """A chunk's distinct words, dealt to slices by their hash; numbers are stored as steps."""
    words = list(numbers)
    dealt = np.fromiter((crc32(w.encode()) % slices for w in words), np.int32, len(words))
    order = np.argsort(dealt, kind="stable")
    found, first = np.unique(dealt[order], return_index=True)
    parts = np.split(order, first[1:]) if len(found) else []
    return pa.RecordBatch.from_pydict(
        {
            "chunk": [chunk] * len(parts),
            "id": [None] * len(parts),
            "places": [pack(np.diff(p, prepend=0)) for p in parts],
            "slice": found.tolist(),
            "words": [[words[i] for i in p.tolist()] for p in parts],
        },
        schema,
    )


def _number_words(slices: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(WORD).findall
        chunk, total, numbers, schema = TaskContext.get().partitionId() << 32, 0, Numbers(), None
        for batch in batches:
            ids = batch.column("id")
            schema = schema or pa.schema(
                [("chunk", pa.int64()), ("id", ids.type), ("places", pa.binary()), ("slice", pa.int32()), ("words", pa.list_(pa.string()))]
            )
            chunks, places = [], []
            for text in batch.column("text"):
                words = find(text.as_py() or "")
                if total and (total + len(words) > CHUNK_WORDS or len(numbers) > CHUNK_DISTINCT):
                    yield _slices(chunk, numbers, slices, schema)
                    chunk, total, numbers = chunk + 1, 0, Numbers()
                total += len(words)
                chunks.append(chunk)
                places.append(pack(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))))
            none = pa.nulls(len(places))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunks, pa.int64()), ids, pa.array(places, pa.binary()), none.cast(pa.int32()), none.cast(schema.field("words").type)],
                schema=schema,
            )
        if numbers:
            yield _slices(chunk, numbers, slices, schema)

    return run


def _encode_words(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(vocabulary.value).encode_ordinary
        current, known = None, {}
        for batch in batches:
            sizes, ids = [], []
            for part, words in zip(batch.column("slice").to_pylist(), batch.column("words")):
                if part != current:
                    current, known = part, {}
                words = words.as_py()
                for word in set(words) - known.keys():
                    known[word] = np.array(encode(word), dtype=np.uint32)
                found = [known[w] for w in words]
                sizes.append(pack(np.fromiter(map(len, found), np.uint32, len(found))))
                ids.append(pack(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk"), batch.column("places"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())],
                ["chunk", "numbers", "sizes", "ids"],
            )

    return run


def _put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of a chunk's texts, from the word number at each position and the ids of each word."""
    numbers = [np.cumsum(unpack(x.as_py()).view(np.int32)) for x in words.column("numbers")]
    sizes = [unpack(x.as_py()).astype(np.int64) for x in words.column("sizes")]
    tokens = np.concatenate([unpack(x.as_py()) for x in words.column("ids")] or [np.zeros(0, np.uint32)]).astype(np.int32)
    numbers, sizes = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (numbers, sizes))
    size, start = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    size[numbers], start[numbers] = sizes, np.cumsum(sizes) - sizes
    done = []
    for packed in texts.column("places"):
        places = unpack(packed.as_py())
        steps = [places[i : i + STEP_WORDS] for i in range(0, len(places), STEP_WORDS)]
        done.append(np.concatenate([tokens[ragged(start[p], size[p])] for p in steps] or [tokens[:0]]))
    offsets = np.concatenate(([0], np.cumsum([len(d) for d in done]))).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(done) if done else tokens[:0]))
    return pa.table({"id": texts.column("id"), "ids": ids})


def encode_bytes(texts: DataFrame, id: str = "doc_id", text: str = "text", ranks_file: str | None = None) -> DataFrame:
    """``(id, ids)`` for every row: the BPE ids of its whole text, without special tokens.

    The ids equal those of the tiktoken library for ``ranks_file``.  An empty or NULL text has
    none.  Rows that repeat an id, or have none, each get their own.  Numbered words are stored
    as a table of the session's catalog, in a new folder of the shared storage.
    """
    spark = texts.sparkSession
    with open(ranks_file or default_ranks(), "rb") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    texts = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"numbered_words_{uuid.uuid4().hex}"
    numbered = texts.mapInArrow(
        _number_words(4 * partitions), f"chunk long, id {kind}, places binary, slice int, words array<string>"
    )
    stored = numbered.write.option("path", new_run_folder(spark, "words")).option("compression", "zstd")
    stored.bucketBy(partitions, "chunk").saveAsTable(table)
    parts = spark.table(table)
    words = parts.where("slice is not null").select("chunk", "slice", "places", "words")
    encoded = (
        words.repartition(partitions, "slice")
        .sortWithinPartitions("slice")
        .mapInArrow(_encode_words(vocabulary), "chunk long, numbers binary, sizes binary, ids binary")
    )
    placed = parts.where("slice is null").select("chunk", "id", "places")
    found = placed.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(_put_together, f"id {kind}, ids array<int>")
    return found.withColumnRenamed("id", id)


def _join_bytes(vocabulary, ids_field: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(vocabulary.value)
        size = np.full(max(ranks.values()) + 1, -1, dtype=np.int64)
        size[list(ranks.values())] = [len(token) for token in ranks]
        joined = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)
        start = np.cumsum(np.maximum(size, 0)) - np.maximum(size, 0)
        for batch in batches:
            decoded = []
            for ids in batch.column("row").field(ids_field):
                ids = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int32)
                if len(ids) and (ids.min() < 0 or ids.max() >= len(size) or size[ids].min() < 0):
                    raise ValueError("an id is not in the vocabulary")
                steps = [ids[i : i + STEP_WORDS] for i in range(0, len(ids), STEP_WORDS)]
                decoded.append(b"".join(joined[ragged(start[i], size[i])].tobytes() for i in steps))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(decoded, pa.binary())], ["row", "decoded"])

    return run


def decode_bytes(encoded: DataFrame, ids: str = "ids", ranks_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for; no or NULL ids give none.

    An id outside the vocabulary is an error.  A column named ``decoded`` is replaced.
    """
    with open(ranks_file or default_ranks(), "rb") as f:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(f.read())
    rows = encoded.select(F.struct("*").alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    columns = [F.col("row")[c].alias(c) for c in encoded.columns if c != "decoded"]
    return rows.mapInArrow(_join_bytes(vocabulary, ids), f"row {kind}, decoded binary").select(*columns, "decoded")
