"""A stored token index of documents, so that exact-term searches read no texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators.documents import DOC_KEY
from topuplens.operators.search import document_tokens

INDEX_SCHEMA = "field string, token string, collection string, doc_type string, doc_key string, occurrences long"


def write_token_index(docs: DataFrame, folder: str) -> None:
    """Write which documents hold each token of each field, and how often.

    Rows are sorted by field, token and document over all files, so a search for one token
    skips all other files and row groups, and a token of very many documents is split
    over several.
    """
    found = document_tokens(docs).select("field", F.explode("tokens").alias("token"), *DOC_KEY)
    counts = found.groupBy("field", "token", *DOC_KEY).agg(F.count(F.lit(1)).alias("occurrences"))
    order = ["field", "token", *DOC_KEY]
    counts.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(folder)


def search_index(index: DataFrame, field: str, term: str) -> DataFrame:
    """Keys of the documents whose field holds exactly ``term``; filters reach the files."""
    return index.where((F.col("field") == field) & (F.col("token") == term)).select(*DOC_KEY)


def token_frequencies(index: DataFrame) -> DataFrame:
    """Per field and token: documents that hold it, and occurrences in all of them."""
    return index.groupBy("field", "token").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("occurrences").alias("occurrences"))
