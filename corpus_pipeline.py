"""Training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage
before it kept.  Run it as a whole with ``run``:

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")

Null texts count as empty.  Rows that repeat a doc_id are copies, of which one stays.  Empty
tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.decontamination import find_benchmark_items
from topuplens.llm.line_dedup import dedup_lines
from topuplens.llm.near_duplicates import near_duplicate_groups
from topuplens.llm.packing import pack_documents
from topuplens.llm.quality import keep_good, train_on_labels
from topuplens.llm.staging import read_corpus
from topuplens.staging import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    return keep_good(docs, train_on_labels(docs, read_corpus(spark, tables_dir, "labels")))


def remove_copied_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines copied from earlier ones; those made of copied lines to four fifths go."""
    cleaned = dedup_lines(docs, min_left=0.2)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, once."""
    others = near_duplicate_groups(docs).where("doc_id != group_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    found = find_benchmark_items(docs, read_corpus(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in the packed training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_copied_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's output is written and read again."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
