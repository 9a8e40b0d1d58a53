"""Stored word searches answered with their most relevant documents.

Only tokens that some search asks for are shuffled: each document's tokens meet the
searches' in a broadcast join, and carry the lengths of its fields with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.text import tokens
from topuplens.operators.dims import bounded_broadcast
from topuplens.operators.documents import DOC_KEY
from topuplens.operators.ranking import top_k_per_group
from topuplens.operators.search import PROBE_BROADCAST_ROWS, SEARCH_FIELDS

WORD_SEARCHES = ("text", "term", "all_terms")


def query_tokens(requests: DataFrame) -> DataFrame:
    """search_id, kind, fields, token and n_tokens: the distinct tokens of each word search.

    Those of a text search are cut from its terms; terms of the other kinds stay as they are.
    """
    kind, terms = F.col("kind"), F.col("terms")
    asked = (F.when(kind == "text", tokens(F.array_join(terms, " "))).when(kind == "term", F.slice(terms, 1, 1)).otherwise(terms))
    searches = requests.where(kind.isin(*WORD_SEARCHES)).select(
        "search_id", "kind", F.array_distinct("fields").alias("fields"), F.array_distinct(asked).alias("asked"))
    return searches.select("search_id", "kind", "fields", F.size("asked").alias("n_tokens"), F.explode("asked").alias("token"))


def token_hits(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """How often each document holds each token of each search, in total and per field.

    ``length`` is the number of all tokens in the search's fields.  Stored copies of a
    document count once.
    """
    texts = {f: F.coalesce(tokens(F.col(f)), F.array().cast("array<string>")) for f in SEARCH_FIELDS}
    found = docs.select(*DOC_KEY, *[words.alias(f) for f, words in texts.items()])
    places = found.select(
        *DOC_KEY, *[F.size(f).alias(f"{f}_length") for f in SEARCH_FIELDS],
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("tokens")) for f in SEARCH_FIELDS])),
    ).select("*", F.posexplode("tokens").alias("at", "token")).drop("tokens")
    hits = places.join(bounded_broadcast(queries, PROBE_BROADCAST_ROWS), "token").where(F.array_contains("fields", F.col("field")))
    length = reduce(Column.__add__, [
        F.when(F.array_contains("fields", f), F.col(f"{f}_length")).otherwise(0) for f in SEARCH_FIELDS])
    group = ["search_id", "kind", "n_tokens", *DOC_KEY, "token", "length"]
    return hits.withColumn("length", length).select(*group, "field", "at").distinct().groupBy(*group).agg(
        F.count(F.lit(1)).alias("times"), *[F.count_if(F.col("field") == f).alias(f"{f}_times") for f in SEARCH_FIELDS])


def ranked_search(docs: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every text, term and all_terms search.

    A document's score is the share of the search's tokens that it holds, times the sum over
    them of sqrt(times) * (1 + ln(N / (documents with the token + 1)))^2 / sqrt(length), to six
    decimals.  Ties go by document key.  An all_terms search needs all its terms in one field.
    """
    hits = token_hits(docs, query_tokens(requests))
    # One row per token of a search: as few as the searches ask for.
    holders = hits.groupBy("search_id", "token").agg(F.count(F.lit(1)).alias("holders"))
    n_docs = docs.select(*DOC_KEY).distinct().agg(F.count(F.lit(1)).alias("n_docs"))
    rarity = bounded_broadcast(holders.join(F.broadcast(n_docs)).select(
        "search_id", "token", (1 + F.log(F.col("n_docs") / (F.col("holders") + 1))).alias("rarity")), PROBE_BROADCAST_ROWS)
    weight = F.sqrt("times") * F.col("rarity") * F.col("rarity") / F.sqrt("length")
    whole = [F.count_if(F.col(f"{f}_times") > 0) == F.col("n_tokens") for f in SEARCH_FIELDS]
    scored = hits.join(rarity, ["search_id", "token"]).groupBy("search_id", "kind", "n_tokens", *DOC_KEY).agg(
        F.round(F.count(F.lit(1)) / F.col("n_tokens") * F.sum(weight), 6).alias("score"),
        reduce(Column.__or__, whole).alias("in_one_field"))
    matches = scored.where((F.col("kind") != "all_terms") | F.col("in_one_field"))
    best = top_k_per_group(matches, ["search_id"], [F.desc("score"), *DOC_KEY], k)
    return best.select("search_id", F.col("rank").cast("int").alias("rank"), *DOC_KEY, "score")
