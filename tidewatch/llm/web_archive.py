"""Write web pages as WARC archives with Zstandard, each with a dictionary of its own, and read them.

An archive starts with a skippable frame that holds the dictionary; every record follows as a frame
of its own, so that a reader can start at any record.  The dictionary is built from the archive's
own records.  A page whose content another page has already brought becomes a revisit record,
which names that page instead of repeating the content.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.words import pieces
from tidewatch.sources.stages import ensure_checkpoint_dir

#: Type of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of content in an archive, about, and of its dictionary.
ARCHIVE_BYTES, DICTIONARY_BYTES = 16 << 20, 64 << 10
#: Compressed bytes that the reader takes up at once.
CHUNK_BYTES = 8 << 10
#: Smaller contents are always stored in full.
LEAST_REVISIT_BYTES = 1000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def write_record(page: int, url: str | None, content: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One record; ``size`` and ``digest`` (hex SHA-1) are those of the full content."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + content
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{page}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {''.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_PAGE}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """Page, type, full size and digest, page referred to, and content of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, content = body.partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and (len(content) != size or hashlib.sha1(content).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page, refers = (fields.get(f, "").strip("<>").removeprefix(_PAGE) for f in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers) if refers else None,
        "html": content.decode("utf-8", "replace") if fields["WARC-Type"] == "response" else None,
    }


def pack(records: list[bytes]) -> bytes:
    """An archive of these records.  Too few or too small ones get an archive without dictionary."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[:: len(records) // 2000 + 1], k=200, d=8)
    except zstandard.ZstdError:
        return b"".join(map(zstandard.ZstdCompressor(level=3).compress, records))
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
    held = dictionary.as_bytes()
    return struct.pack("<II", DICTIONARY_FRAME, len(held)) + held + b"".join(map(compress, records))


def unpack(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one after another."""
    dictionary, at = None, 0
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", archive, 4)[0]
        dictionary = zstandard.ZstdCompressionDict(archive[8:at])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    view = memoryview(archive)
    while at < len(archive):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            chunk = view[at : at + CHUNK_BYTES]
            if not chunk:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(chunk))
            at += len(chunk)
        # The last chunk may reach into the next record.
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        records, held = [], 0

        def close() -> pa.RecordBatch:
            # A new name each time: a repeated task leaves its first archive alone, unlisted.
            name = f"{path}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(name, compression=None) as out:
                out.write(pack(records))
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(records)], pa.int64())], ["archive", "records"])

        for batch in pieces(batches, "html"):
            for row in batch.to_pylist():
                content = b"" if row["refers_to"] is not None else row["html"].encode()
                records.append(write_record(row["page_id"], row["url"], content, row["size"], row["digest"], row["refers_to"]))
                held += len(records[-1])
                if held >= ARCHIVE_BYTES:
                    yield close()
                    records, held = [], 0
        if records:
            yield close()

    return run


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with store.open_input_stream(name, compression=None) as source:
                    archive = source.read()
                rows: list[dict] = []
                for record in unpack(archive):
                    rows.append(read_record(record))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return run


_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("html", pa.string()),
    ]
)


def storage_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI for ``write_archives``, on the storage that Spark itself finds it on.

    A folder without a scheme lies on the cluster's default storage, which need not be a local disk.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = urlsplit(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString())
    # Spark's names for S3 are unknown elsewhere.
    scheme = "s3" if uri.scheme in ("s3a", "s3n") else uri.scheme
    return f"{scheme}://{uri.netloc}{uri.path}"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows of (page_id, url, html) to new archives in ``folder``; returns (archive, records).

    ``folder`` is a URI that all machines reach.  Of pages with the same content of at least
    ``LEAST_REVISIT_BYTES``, the one with the largest id is stored in full and the others revisit
    it.  NULL counts as empty content; pages without an id are left out; a repeated id gives a
    record for each row.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    content = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", "url", content.alias("html"))
    pages = pages.withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha1("html")})
    same = pages.where(F.col("size") >= LEAST_REVISIT_BYTES).select("page_id", "digest", "size")
    first = same.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").drop("n").checkpoint()
    revisits = same.join(first, ["digest", "size"]).where("page_id < refers_to").distinct()
    # A repeated id may have other content in each row.
    rows = pages.join(revisits, ["page_id", "digest", "size"], "left")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    return rows.mapInArrow(_write(folder), "archive string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives; ``html`` is NULL for revisits.

    Each partition of ``archives`` is a task.  Those of ``write_archives`` are as many as its tasks.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return archives.select("archive").mapInArrow(_read(folder), schema)
