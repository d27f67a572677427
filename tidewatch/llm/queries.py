"""The operators applied to the tables of a folder, each over all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.benchmark_leaks import find_leaks
from tidewatch.llm.byte_pairs import decode_bytes, encode_bytes
from tidewatch.llm.exact_copies import find_copies
from tidewatch.llm.merkle_manifest import build_manifest, fold, proof_digest, record_digest
from tidewatch.llm.ngram_join import similar_texts
from tidewatch.llm.pieces import decode_pieces, encode_texts
from tidewatch.llm.ranked_search import best_texts
from tidewatch.llm.secret_scan import KINDS, find_secrets
from tidewatch.llm.severity import fit_severity, grade_texts, labelled_sample
from tidewatch.llm.sharding import number_slots, shard_of
from tidewatch.llm.similar_lines import repeated_lines
from tidewatch.llm.token_counts import count_tokens
from tidewatch.llm.web_archive import read_archives, storage_uri, write_archives
from tidewatch.sources.archive import read_table
from tidewatch.sources.stages import new_run_folder


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by sets of three-word runs that are at least 90 percent similar."""
    return similar_texts(read_table(spark, tables_dir, "documents"), words=3, similarity=90)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside passages of ten words that a benchmark item also has."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and number of tokens of each document, and whether it exceeds 4,096 tokens."""
    documents = read_table(spark, tables_dir, "documents").select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("key"), "text"
    )
    return count_tokens(documents, "key").select("key.*", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = decode_pieces(encode_texts(documents))
    same = F.col("decoded") == F.translate("text", "▁", " ")
    return found.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", same.alias("restored"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of eight, its place there, and its shard if there were nine."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(["doc_id"], [1.0] * 8).alias("shard"),
        shard_of(["doc_id"], [1.0] * 9).alias("grown_shard"),
    )
    placed = number_slots(documents, "shard", ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text; the one with the largest id stays."""
    return find_copies(read_table(spark, tables_dir, "documents"), keep="max")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts of known forms and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def written(spans: str) -> str:
        kinds = "array({})".format(", ".join(f"'{k}'" for k in KINDS))
        return f"array_join(transform({spans}, s -> concat_ws(':', {kinds}[s.kind], s.start, s.end)), ',')"

    counts = [F.expr(f"size(filter(spans, s -> s.kind = {i}))").cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:3])]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(written("filter(spans, s -> s.kind < 3)")), 256).alias("base_sha256"),
        F.expr(written("spans")).alias("spans"),
    )


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a model fitted to a sample of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_severity(labelled_sample(documents, read_table(spark, tables_dir, "labels")))
    return grade_texts(documents, model)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of the documents and the equal or similar line that stays for it."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages' records, read back from archives in a new folder of the shared storage."""
    folder = storage_uri(spark, new_run_folder(spark, "archives"))
    pages = read_archives(write_archives(read_table(spark, tables_dir, "pages"), folder), folder)
    return pages.drop("html")


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes that they decode to."""
    found = decode_bytes(encode_bytes(read_table(spark, tables_dir, "documents")))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof in the manifest, tried on texts of which a third have been changed.

    The change, lower-case letters for capitals, shows that a proof fails for any other text.
    """
    documents = read_table(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = record_digest(*columns, "text")
    tried = F.when(changed, record_digest(*columns, F.translate("text", capitals, capitals.lower()))).otherwise(leaf)
    records = documents.select("doc_id", "lang", leaf.alias("leaf"), tried.alias("tried"))
    proven = build_manifest(records, "lang", ["doc_id"]).withColumn("folded_root", fold("tried"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by shared words."""
    return best_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
