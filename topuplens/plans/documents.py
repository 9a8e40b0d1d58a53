"""Document store queries: bulk changes, gets, replay and token search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.config import run_dir
from topuplens.operators import documents as dx
from topuplens.operators import search as sx
from topuplens.sources import read_doc_requests, read_doc_store, read_search_requests


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_doc_store(spark, tables_dir), read_doc_requests(spark, tables_dir)


def put_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after bulk index requests (highest seq per key wins), with a created flag."""
    docs, reqs = _inputs(spark, tables_dir)
    return dx.put_documents(docs, reqs)


# The key fetched by get_document.
SAMPLE_KEY = ("shop", "books", "2")


def get_document(spark: SparkSession, tables_dir: str, key=SAMPLE_KEY) -> DataFrame:
    """The document with the given (collection, doc_type, doc_key), or no row."""
    return dx.get_document(read_doc_store(spark, tables_dir), key)


def get_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key of the get requests: stored fields and whether it was found."""
    docs, reqs = _inputs(spark, tables_dir)
    keys = dx.distinct_requests(reqs, ["get"])
    return dx.get_documents(docs, keys)


def patch_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store after applying update requests in seq order.

    The patched store and the update requests naming unknown keys are
    written to tables of their own; the store is returned read back.
    """
    docs, reqs = _inputs(spark, tables_dir)
    store, unknown = dx.patch_documents(docs, reqs)
    base = run_dir(spark, "patched_store")
    unknown.write.parquet(f"{base}/unknown_updates")
    store.write.parquet(f"{base}/documents")
    return spark.read.schema(store.schema).parquet(f"{base}/documents")


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store after upsert requests; created marks inserted documents."""
    docs, reqs = _inputs(spark, tables_dir)
    return dx.upsert_documents(docs, reqs)


def delete_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key of the delete requests with whether the store held it.

    The store without those keys and the report are written to tables of their
    own; the report is returned read back.
    """
    docs, reqs = _inputs(spark, tables_dir)
    report, remaining = dx.delete_documents(docs, dx.distinct_requests(reqs, ["delete"]))
    base = run_dir(spark, "deleted_store")
    remaining.write.parquet(f"{base}/documents")
    report.write.parquet(f"{base}/deletions")
    return spark.read.schema(report.schema).parquet(f"{base}/deletions")


def applied_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after applying every request in sequence order (not written)."""
    docs, reqs = _inputs(spark, tables_dir)
    return dx.apply_requests(docs, reqs).drop("created")


# ---------------------------------------------------------------- search


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search tokens per document and non-null field."""
    return sx.document_tokens(read_doc_store(spark, tables_dir))


def search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents where any token of '源码 Spark' is in the title or content."""
    return sx.search_text(read_doc_store(spark, tables_dir), "源码 Spark", ["title", "content"])


def search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose content holds the exact token '源'."""
    return sx.search_term(read_doc_store(spark, tables_dir), "content", "源")


def search_all_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose content holds both tokens '数' and '据'."""
    return sx.search_all_terms(read_doc_store(spark, tables_dir), "content", ["数", "据"])


def search_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a content token matching 'luc?ne*'."""
    return sx.search_wildcard(read_doc_store(spark, tables_dir), "content", "luc?ne*")


def search_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a title token within one edit of 'lucene'."""
    return sx.search_fuzzy(read_doc_store(spark, tables_dir), "title", "lucene", 1)


def search_phrase_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose content holds 'open' followed by a token starting 'sou'."""
    return sx.search_phrase_prefix(read_doc_store(spark, tables_dir), "content", "open sou")


def search_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a title token between '学习' and '方法', both inclusive."""
    return sx.search_range(read_doc_store(spark, tables_dir), "title", "学习", "方法", True, True)


def batch_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored search run over the store: one row per (search_id, matching key)."""
    return sx.batch_search(read_doc_store(spark, tables_dir), read_search_requests(spark, tables_dir))
