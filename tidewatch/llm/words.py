"""Word boundaries and word hashes for whole batches of texts, on their UTF-8 bytes.

A batch of texts is one byte buffer.  Words are found by a lookup table per byte and hashed
with prefix sums, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

#: Bytes of text handled at once; a longer text is handled alone.
PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Letters and digits: every byte but ASCII controls, spaces, punctuation and capitals.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but white space.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2**64."""
    key = str(base)
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one map."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word) -> int:
        number = self[word] = len(self)
        return number


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 in few bytes: all low bytes first, then the next ones."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


@dataclass
class Words:
    """Words of a batch: hash and byte range of each, and the range of words of each row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find the maximal runs of ``word_bytes`` in each row, after lower-casing A to Z."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.view(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    lower = LOWER[data]
    inside = word_bytes[lower]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has its whole sequence as the only run; one without words has none.
    """
    h, n = words.hashes, len(words.hashes)
    runs = np.zeros(max(n - size + 1, 0), dtype=np.uint64)
    for j in range(size):
        runs = runs * _BASE + h[j : j + len(runs)]
    runs = mix(runs)
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            whole = b - a
            for x in h[a:b].tolist():
                whole = (whole * int(_BASE) + x) % (1 << 64)
            yield mix(np.array([whole], dtype=np.uint64))
        else:
            yield h[:0]
