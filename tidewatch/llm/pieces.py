"""Turn texts into the piece ids of a SentencePiece model and back, without the library's loop.

A batch's distinct words are encoded together by ``piece_model``; each worker keeps the ids of
words it has met.  A text's ids are those of its words in a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm.piece_model import PieceModel, piece_model, ragged
from tidewatch.llm.pre_tokens import SPACE, default_model, pre_tokens
from tidewatch.llm.words import pieces

#: Bytes of text encoded together, and words that a worker keeps.
TEXT_BYTES = 4 << 20
CACHED_WORDS = 600_000

_caches: dict[str, WordPieces] = {}


class WordPieces:
    """Piece ids of the words met so far."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.sizes = np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text."""
        if len(self.row) > CACHED_WORDS:
            self.clear()
        words = [pre_tokens(t or "") for t in texts]
        new = list(set().union(*words) - self.row.keys())
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        ids, sizes = self.model.encode_words([w if w[:1] == "\n" else SPACE + w for w in new])
        self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
        counts = np.array([len(w) for w in words], dtype=np.int64)
        at = np.fromiter(map(self.row.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=int(counts.sum()))
        taken = self.sizes[at]
        ends = np.concatenate(([0], np.cumsum(taken)))[np.concatenate(([0], np.cumsum(counts)))]
        return self.ids[ragged((np.cumsum(self.sizes) - self.sizes)[at], taken)], ends


def _encode(shared, columns: list[str], text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        key = hashlib.sha256(model).hexdigest()
        if key not in _caches:
            _caches[key] = WordPieces(piece_model(model))
        for batch in pieces(batches, text, TEXT_BYTES):
            ids, ends = _caches[key].encode(batch.column(text).to_pylist())
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), ids], [*columns, "pieces"])

    return run


def decode_ids(model: PieceModel, ids: np.ndarray, ends: np.ndarray) -> list[str]:
    """The texts of id sequences that lie in a row; ids without a text, such as ends, add none."""
    sizes = model.plain_size[ids]
    data = model.plain[ragged(model.plain_start[ids], sizes)].tobytes()
    at = np.concatenate(([0], np.cumsum(sizes)))[ends].tolist()
    return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at, at[1:])]


def _decode(shared, columns: list[str], ids: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                held = part.column(ids).fill_null(pa.scalar([], part.column(ids).type))
                ends = np.concatenate(([0], np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False))))
                texts = decode_ids(model, held.flatten().to_numpy(zero_copy_only=False), ends.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(texts, pa.string())], [*columns, "decoded"]
                )

    return run


def _with_column(rows: DataFrame, run, shared_file: str | None, source: str, new: str, kind: str) -> DataFrame:
    with open(shared_file or default_model(), "rb") as f:
        shared = rows.sparkSession.sparkContext.broadcast(f.read())
    columns = [c for c in rows.columns if c != new]
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes if c != new)
    return rows.mapInArrow(run(shared, columns, source), f"{schema}, {new} {kind}")


def encode_texts(texts: DataFrame, text: str = "text", model_file: str | None = None) -> DataFrame:
    """All columns of ``texts`` and ``pieces``: the ids of the whole text, without special ones.

    Ids equal those of the SentencePiece library.  An empty or NULL text has an empty list.  A
    column that is already called ``pieces`` is replaced.
    """
    return _with_column(texts, _encode, model_file, text, "pieces", "array<int>")


def decode_pieces(rows: DataFrame, ids: str = "pieces", model_file: str | None = None) -> DataFrame:
    """All columns of ``rows`` and ``decoded``: the text that the ids stand for.

    The sign U+2581 comes back as a space; every other text is restored as it was.  NULL counts
    as an empty list.  A column that is already called ``decoded`` is replaced.
    """
    return _with_column(rows, _decode, model_file, ids, "decoded", "string")
