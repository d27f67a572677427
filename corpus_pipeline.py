"""Turn raw documents into token ids for training, in five stages.

Each stage takes the documents that the stage before kept and writes its own as Parquet:

1. ``toxicity`` drops documents that are more likely toxic than not.
2. ``exact copies`` keeps one document of each group with the same text.
3. ``similar documents`` keeps one of each group with similar runs of five words.
4. ``benchmark passages`` drops documents that hold ten words in a row of a benchmark item: what
   stands around such a passage often gives the answer away.
5. ``pieces`` encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.benchmark_leaks import find_leaks
from tidewatch.llm.exact_copies import without_copies
from tidewatch.llm.ngram_join import one_of_each_group
from tidewatch.llm.pieces import encode_texts
from tidewatch.llm.severity import fit_severity, grade_texts, labelled_sample
from tidewatch.sources.archive import read_table
from tidewatch.sources.stages import new_run_folder


def _as_rows(documents: DataFrame) -> DataFrame:
    """Whole documents as an id, next to their text, so that a verdict needs no join."""
    return documents.select(F.struct(*documents.columns).alias("document"), "text")


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    model = fit_severity(labelled_sample(documents, read_table(spark, tables_dir, "labels")))
    return grade_texts(_as_rows(documents), model, id="document").where(~F.col("toxic")).select("document.*")


def drop_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return without_copies(documents)


def drop_similar(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each_group(documents, words=5, similarity=80)


def drop_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    found = find_leaks(_as_rows(documents), read_table(spark, tables_dir, "benchmark"), id="document")
    return found.where(F.col("n_hit") == 0).select("document.*")


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return encode_texts(documents).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("benchmark passages", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; results go to a new shared folder."""
    folder = new_run_folder(spark, "corpus")
    documents = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
