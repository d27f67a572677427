"""Find lines that repeat, exactly or nearly, across texts; one line of each group stays.

A line's set holds its runs of ``SHINGLE`` characters.  They are short, because one changed
character changes as many runs: at 80 percent, lines from about 40 characters on may differ in
one.  Unrelated lines share many such runs, so candidates are found by runs of ``LONG_SHINGLE``
characters: their MinHash signatures are cut into bands, and lines with an equal band are
candidates.  A pair at 80 percent similarity, at worst 70 percent by the longer runs, misses all
bands with a chance of about one in a thousand.  Candidates are compared exactly and joined into
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.piece_model import ragged
from tidewatch.llm.similar_sets import similar_components, sketches
from tidewatch.llm.words import mix, pieces
from tidewatch.sources.stages import ensure_checkpoint_dir, new_run_folder, write_parquet

#: Characters of a shingle and of those that find candidates, bands of a signature and values of a band.
SHINGLE, LONG_SHINGLE, BANDS, BAND_VALUES = 4, 6, 25, 4
#: Lines to compare that go to every worker at once; more are joined by a shuffle of all lines.
BROADCAST_LINES = 1_000_000
READ_CHARS, CACHED_VALUES = 200_000, 100_000

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 32, (BANDS, BAND_VALUES), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (BANDS, BAND_VALUES), dtype=np.uint32)


class Lines:
    """Lines of a batch of texts: owner, number in the text, hash and number of shingles."""

    def __init__(self, texts: list[str | None]):
        texts = [t or "" for t in texts]
        joined = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), dtype=np.uint32)
        ends = np.flatnonzero(joined == 10)
        starts = np.concatenate(([0], ends[:-1] + 1))
        per_text = np.array([t.count("\n") + 1 for t in texts])
        owner = np.repeat(np.arange(len(texts)), per_text)
        number = np.arange(len(starts)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        seen = np.concatenate(([0], np.cumsum((joined > 32) & (joined != 0xA0))))
        filled = seen[ends] > seen[starts]
        self.starts, self.ends, self.owner, self.number = starts[filled], ends[filled], owner[filled], number[filled]
        steps = np.full(len(joined), _BASE, dtype=np.uint64)
        steps[0] = 1
        back = np.full(len(joined), pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        back[0] = 1
        back = np.multiply.accumulate(back)
        self.back, self.sums = back, np.zeros(len(joined) + 1, dtype=np.uint64)
        np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(steps), out=self.sums[1:])
        size = self.ends - self.starts
        self.node = mix(self._hashes(self.starts, self.ends) + size.astype(np.uint64)).view(np.int64)

    def _hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.sums[last] - self.sums[first]) * self.back[first]

    def shingles(self, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``size`` characters, and how many each line has."""
        # A line shorter than a shingle is one shingle.
        counts = np.maximum(self.ends - self.starts - size + 1, 1)
        first = ragged(self.starts, counts)
        return mix(self._hashes(first, np.minimum(first + size, np.repeat(self.ends, counts)))), counts

    def buckets(self) -> np.ndarray:
        """Band keys: a row for each line."""
        shingles, counts = self.shingles(LONG_SHINGLE)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        ends = np.cumsum(counts)
        at = ends - counts
        least = np.empty((BANDS, BAND_VALUES, len(at)), dtype=np.uint32)
        # Blocks of lines that stay in a processor's cache, as all of their values are passed over again and again.
        cuts = np.flatnonzero(np.diff(at // CACHED_VALUES, prepend=-1, append=len(values) // CACHED_VALUES + 1)).tolist()
        for low, high in zip(cuts[:-1], cuts[1:]):
            block, firsts = values[at[low] : ends[high - 1]], at[low:high] - at[low]
            hashed = np.empty_like(block)
            for band in range(BANDS):
                for i in range(BAND_VALUES):
                    np.multiply(block, _FACTORS[band, i], out=hashed)
                    np.add(hashed, _SHIFTS[band, i], out=hashed)
                    np.minimum.reduceat(hashed, firsts, out=least[band, i, low:high])
        keys = np.zeros((len(at), BANDS), dtype=np.uint64)
        for band in range(BANDS):
            key = np.full(len(at), band + 1, dtype=np.uint64)
            for value in least[band]:
                key = mix(key + value)
            keys[:, band] = key
        # Five bytes tell buckets apart; the others are zero, which takes no room in a shuffle.
        return keys & ~np.uint64((1 << 24) - 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        lines = Lines(batch.column("text").to_pylist())
        ids = batch.column("id").take(pa.array(lines.owner))
        sizes, bits = sketches(*lines.shingles())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(lines.number), pa.array(lines.node), pa.array(sizes), bits], ["id", "line", "node", "size", "sketch"]
        )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        lines = Lines(batch.column("text").to_pylist())
        if len(lines.node):
            node, first = np.unique(lines.node, return_index=True)
            keys = lines.buckets()[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(node, BANDS))], ["bucket", "node"]
            )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts = batch.column("text").to_pylist()
        lines, parts = Lines(texts), [(t or "").split("\n") for t in texts]
        node, first = np.unique(lines.node, return_index=True)
        own = [parts[o][n] for o, n in zip(lines.owner[first].tolist(), lines.number[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(own, pa.string())], ["node", "text"])


def shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each line, none of them blank; about ``READ_CHARS`` characters are worked on at once."""
    ends = np.cumsum([len(line) for line in lines]) // READ_CHARS
    sets = []
    for part in np.split(np.arange(len(lines)), np.flatnonzero(np.diff(ends)) + 1):
        shingles, counts = Lines([lines[i] for i in part.tolist()]).shingles()
        sets += [np.unique(s) for s in np.split(shingles, np.cumsum(counts)[:-1])]
    return sets


def repeated_lines(texts: DataFrame, id: str = "doc_id", text: str = "text", similarity: int = 80) -> DataFrame:
    """``(id, line, keep_id, keep_line, kept)`` for every line that isn't blank.

    Lines are separated by line feeds and numbered from 0.  Lines are one group if links of at
    least ``similarity`` percent connect them; of each group the line with the least (id, number)
    stays.  Blank lines, and texts that are empty or NULL, have no rows: blank lines always stay.
    Rows that repeat an id get rows of their own.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    texts = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    lines = texts.mapInArrow(_describe, f"id {dict(texts.dtypes)['id']}, line long, node long, size long, sketch binary")
    # A table takes less room than a checkpoint.
    folder = new_run_folder(texts.sparkSession, "lines")
    write_parquet(lines, folder)
    lines = texts.sparkSession.read.schema(lines.schema).parquet(folder)
    nodes = lines.groupBy("node").agg(F.min(F.struct("id", "line")).alias("first"), F.max("size").alias("size"), F.first("sketch").alias("sketch"))

    def fetch(wanted: DataFrame) -> DataFrame:
        if wanted.count() <= BROADCAST_LINES:
            wanted = F.broadcast(wanted)
        # Texts are an eighth of the size of their shingles.
        found = texts.select("text").mapInArrow(_texts, "node long, items string").join(wanted, "node")
        return found.dropDuplicates(["node"])

    buckets = texts.select("text").mapInArrow(_index, "bucket long, node long")
    components = similar_components(buckets, nodes.drop("first"), fetch, similarity, shingle_sets)
    labelled = nodes.join(components.withColumnRenamed("vertex", "node"), "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component")
    )
    keep = labelled.groupBy("component").agg(F.min("first").alias("keep"))
    classes = labelled.join(keep, "component").select("node", "keep").checkpoint()
    return lines.join(classes, "node").select(
        F.col("id").alias(id),
        "line",
        F.col("keep.id").alias("keep_id"),
        F.col("keep.line").alias("keep_line"),
        (F.struct("id", "line") == F.col("keep")).alias("kept"),
    )


def without_lines(texts: DataFrame, lines: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``texts`` without the lines that ``repeated_lines`` doesn't keep; other columns stay."""
    gone = lines.where(~F.col("kept")).groupBy(F.col(id).alias("_id")).agg(F.collect_set("line").alias("_gone"))
    rest = F.array_join(
        F.filter(F.split(text, "\n", -1), lambda _, i: ~F.coalesce(F.array_contains("_gone", i.cast("long")), F.lit(False))), "\n"
    )
    return texts.join(gone, texts[id] == gone["_id"], "left").withColumn(text, rest).drop("_id", "_gone")
