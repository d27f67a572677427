"""Byte-level BPE against the tokenizer library, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken

from tidewatch.llm import byte_pairs
from tidewatch.llm.byte_pairs import WORD, decode_bytes, default_ranks, encode_bytes, read_ranks
from tidewatch.llm.words import pack, unpack

# Odd spaces and signs, NULL, an empty text, repeats, and very long texts without a space.
TEXTS = [None, "", " ", "  two  spaces ", "a\n\nb \n", "it's 12 o'clock\t<|endoftext|>", "Ünïcode 中文 😀", "same", "same"]
LONG = ["x1" * 500_000, "中文" * 100_000, "one word and " * 20_000]


@pytest.fixture(scope="module")
def library():
    with open(default_ranks(), "rb") as f:
        ranks = read_ranks(f.read())
    return tiktoken.Encoding("test", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    texts = TEXTS + LONG
    rows = spark.createDataFrame([(i % 11, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    got = decode_bytes(encode_bytes(rows.repartition(3)).withColumnRenamed("doc_id", "row")).collect()
    want = [(i % 11, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)]
    assert sorted((r.row, r.ids, bytes(r.decoded)) for r in got) == sorted(want)


def test_chunks_may_end_anywhere(library, monkeypatch):
    import pyarrow as pa
    import pyarrow.compute as pc
    from pyspark import TaskContext

    monkeypatch.setattr(byte_pairs, "CHUNK_WORDS", 5)
    monkeypatch.setattr(TaskContext, "get", staticmethod(lambda: type("Task", (), {"partitionId": lambda self: 2})()))
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(TEXTS))), "text": TEXTS})
    parts = pa.Table.from_batches(byte_pairs._number_words(3)(iter([batch])))
    texts = parts.filter(pc.is_null(parts["slice"]))
    assert len(set(texts["chunk"].to_pylist())) > 2
    assert texts["id"].to_pylist() == list(range(len(TEXTS)))
    for chunk in set(texts["chunk"].to_pylist()):
        own = [r for r in parts.to_pylist() if r["chunk"] == chunk]
        words = {}
        for r in own:
            if r["words"]:
                words |= dict(zip(np.cumsum(unpack(r["places"]).view(np.int32)).tolist(), r["words"]))
        for r in own:
            if r["slice"] is None:
                assert "".join(words[n] for n in unpack(r["places"]).tolist()) == (TEXTS[r["id"]] or "")


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 70_000, 2**32 - 1], dtype=np.uint32)
    assert unpack(pack(numbers)).tolist() == numbers.tolist()
    assert unpack(pack(numbers[:0])).tolist() == []


def test_empty_table_and_unknown_ids(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert decode_bytes(encode_bytes(none)).count() == 0
    rows = spark.createDataFrame([(1, None, "old"), (2, [], "old")], "id long, ids array<int>, decoded string")
    assert {bytes(r.decoded) for r in decode_bytes(rows).collect()} == {b""}
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_bytes(spark.createDataFrame([([10**6],)], "ids array<int>")).collect()
