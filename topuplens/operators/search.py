"""Token search over document tables.

Text is lower-cased and split into single Han characters and runs of other
letters and digits (see :func:`topuplens.functions.text.tokens`).  A single
search is a scan: each field's token array is tested by a native predicate,
and only the keys of matches move.  A table of stored searches runs as an inverted index: documents
are exploded into postings (key, field, position, token), each search becomes
a few probe keys, and postings meet probes in a broadcast hash join -- only
postings that share a key with some probe go further, and no pair of search
and document is ever formed blindly.

Probe keys by kind:
  exact token          text, term, all_terms, phrase tokens before the last
  first character      wildcard with a literal first character, phrase prefix
  code-point block     range; wildcard starting with * or ?
  token length         fuzzy (|len(token) - len(term)| <= max_edits)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.text import tokens, wildcard_to_like, wildcard_to_like_col
from topuplens.operators.dims import bounded_broadcast
from topuplens.operators.documents import DOC_KEY

SEARCH_FIELDS = ("title", "content")

# Code points per block for range probes: 4,352 blocks cover all of Unicode.
BLOCK_BITS = 8
MAX_CODE_POINT = 0x10FFFF

# Probe tables are broadcast up to this many rows (a stored search yields at
# most a few thousand probes per field).
PROBE_BROADCAST_ROWS = 500_000


def document_tokens(docs: DataFrame, fields=SEARCH_FIELDS) -> DataFrame:
    """One row per stored document and non-null field with its token array; moves no text."""
    per_field = docs.select(
        *DOC_KEY,
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields
        ])).alias("x"),
    ).where(F.col("x.text").isNotNull())
    return per_field.select(*DOC_KEY, F.col("x.field").alias("field"), tokens(F.col("x.text")).alias("tokens"))


# ---------------------------------------------------------------- single searches

def _matching(docs: DataFrame, fields, pred) -> DataFrame:
    """Keys of documents where ``pred(tokens)`` holds for some named, non-null field.

    Only the keys of matching documents are shuffled, to collapse stored copies.
    """
    conds = [F.coalesce(pred(tokens(F.col(f))), F.lit(False)) for f in fields]
    return docs.where(reduce(lambda a, b: a | b, conds)).select(*DOC_KEY).distinct()


def search_text(docs: DataFrame, text: str, fields=SEARCH_FIELDS) -> DataFrame:
    """Any token of ``text`` (tokenised the same way) equals a token of a field."""
    query = tokens(F.lit(text))
    return _matching(docs, fields, lambda t: F.arrays_overlap(t, query))


def search_term(docs: DataFrame, field: str, term: str) -> DataFrame:
    """A token equals ``term`` exactly; the term is not tokenised or lower-cased."""
    return _matching(docs, [field], lambda t: F.array_contains(t, F.lit(term)))


def search_all_terms(docs: DataFrame, field: str, terms) -> DataFrame:
    """Every term equals some token of the field, in any order."""
    def pred(t: Column) -> Column:
        return reduce(lambda a, b: a & b, [F.array_contains(t, F.lit(x)) for x in terms])
    return _matching(docs, [field], pred)


def search_wildcard(docs: DataFrame, field: str, pattern: str) -> DataFrame:
    """A whole token fits ``pattern``: ``*`` any run, ``?`` one character, the rest literal."""
    like = wildcard_to_like(pattern)
    return _matching(docs, [field], lambda t: F.exists(t, lambda x: x.like(like)))


def search_fuzzy(docs: DataFrame, field: str, term: str, max_edits: int) -> DataFrame:
    """A token lies within ``max_edits`` character edits of ``term``."""
    return _matching(
        docs, [field],
        lambda t: F.exists(t, lambda x: F.levenshtein(x, F.lit(term), max_edits) >= 0),
    )


def _spaced(arr: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(arr, " "))


def search_phrase_prefix(docs: DataFrame, field: str, phrase: str) -> DataFrame:
    """The phrase's tokens occur consecutively, the last as a prefix of its token.

    Tokens never hold spaces, so joining both sides with leading spaces turns
    the match into one substring test.
    """
    p = tokens(F.lit(phrase))
    return _matching(
        docs, [field],
        lambda t: (F.size(p) > 0) & F.contains(_spaced(t), _spaced(p)),
    )


def _in_range(x: Column, lo, hi, include_lo: bool, include_hi: bool) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((x >= F.lit(lo)) if include_lo else (x > F.lit(lo)))
    if hi is not None:
        cond = cond & ((x <= F.lit(hi)) if include_hi else (x < F.lit(hi)))
    return cond


def search_range(docs: DataFrame, field: str, lo, hi, include_lo: bool = True,
                 include_hi: bool = True) -> DataFrame:
    """A token lies between ``lo`` and ``hi`` in code-point order (bounds not lower-cased)."""
    return _matching(
        docs, [field], lambda t: F.exists(t, lambda x: _in_range(x, lo, hi, include_lo, include_hi))
    )


# ---------------------------------------------------------------- stored searches

def postings(docs: DataFrame, fields=SEARCH_FIELDS) -> DataFrame:
    """Inverted index rows: document key, field, position and token."""
    return document_tokens(docs, fields).select(
        *DOC_KEY, "field", F.posexplode("tokens").alias("pos", "token")
    )


def _block(cp: Column) -> Column:
    return F.shiftright(cp, BLOCK_BITS)


def _probes(requests: DataFrame) -> DataFrame:
    """Probe rows (search_id, kind, field, ktype, key, part, parts, arg, ...) per stored search."""
    r = requests.select(
        "search_id", "kind", F.explode("fields").alias("field"), "terms", "lo", "hi",
        "include_lo", "include_hi", "max_edits",
    )
    first = F.col("terms")[0]
    common = ["search_id", "kind", "field"]

    def rows(df: DataFrame, ktype: str, key: Column, part: Column, parts: Column, arg: Column) -> DataFrame:
        return df.select(
            *common, F.lit(ktype).alias("ktype"), key.cast("string").alias("key"),
            part.cast("int").alias("part"), parts.cast("int").alias("parts"), arg.cast("string").alias("arg"),
            "lo", "hi", "include_lo", "include_hi", "max_edits",
        )

    none = F.lit(None)
    # text: tokens of the terms joined by a space; any one suffices.
    text = r.where(F.col("kind") == "text").withColumn(
        "t", F.explode(F.array_distinct(tokens(F.array_join("terms", " "))))
    )
    text = rows(text, "t", F.col("t"), F.lit(0), F.lit(1), none)
    # term: the first term, untouched.
    term = r.where((F.col("kind") == "term") & first.isNotNull())
    term = rows(term, "t", first, F.lit(0), F.lit(1), none)
    # all_terms: every distinct term must be present in the field.
    allt = r.where(F.col("kind") == "all_terms").withColumn("d", F.array_distinct("terms"))
    allt = allt.where(F.size("d") > 0).select("*", F.posexplode("d").alias("i", "t"))
    allt = rows(allt, "t", F.col("t"), F.col("i"), F.size("d"), none)
    # wildcard: first term as pattern; anchor on a literal first character when there is one.
    wc = r.where((F.col("kind") == "wildcard") & first.isNotNull()).withColumn("p", first)
    lead = F.substring("p", 1, 1)
    anchored = wc.where(~lead.isin("*", "?") & (F.length("p") > 0))
    anchored = rows(anchored, "c", lead, F.lit(0), F.lit(1), wildcard_to_like_col(F.col("p")))
    loose = wc.where(lead.isin("*", "?")).withColumn(
        "b", F.explode(F.sequence(F.lit(0), F.lit(MAX_CODE_POINT >> BLOCK_BITS)))
    )
    loose = rows(loose, "b", F.col("b"), F.lit(0), F.lit(1), wildcard_to_like_col(F.col("p")))
    # fuzzy: tokens whose length is within max_edits of the term's.
    fz = r.where((F.col("kind") == "fuzzy") & first.isNotNull()).withColumn("k", F.coalesce("max_edits", F.lit(0)))
    fz = fz.withColumn("n", F.explode(F.sequence(
        F.greatest(F.length(first) - F.col("k"), F.lit(1)), F.length(first) + F.col("k"))))
    fz = rows(fz, "l", F.col("n"), F.lit(0), F.lit(1), first)
    # phrase_prefix: exact tokens at their offsets, the last as a prefix.
    ph = r.where((F.col("kind") == "phrase_prefix") & first.isNotNull()).withColumn("p", tokens(first))
    ph = ph.where(F.size("p") > 0).select("*", F.posexplode("p").alias("i", "t"))
    is_last = F.col("i") == F.size("p") - 1
    ph_exact = rows(ph.where(~is_last), "t", F.col("t"), F.col("i"), F.size("p"), none)
    ph_prefix = rows(ph.where(is_last), "c", F.substring("t", 1, 1), F.col("i"), F.size("p"), F.col("t"))
    # range: blocks of the first code point between the bounds' first code points.
    rg = r.where(F.col("kind") == "range")
    lo_b = F.when(F.length("lo") > 0, _block(F.ascii("lo"))).otherwise(F.lit(0))
    hi_b = F.when(F.col("hi").isNull(), F.lit(MAX_CODE_POINT >> BLOCK_BITS)).otherwise(
        F.when(F.length("hi") > 0, _block(F.ascii("hi"))).otherwise(F.lit(-1)))
    rg = rg.where(hi_b >= lo_b).withColumn("b", F.explode(F.sequence(lo_b, hi_b)))
    rg = rows(rg, "b", F.col("b"), F.lit(0), F.lit(1), none)
    parts = [text, term, allt, anchored, loose, fz, ph_exact, ph_prefix, rg]
    return reduce(DataFrame.unionByName, parts)


def _posting_keys(p: DataFrame) -> DataFrame:
    """Each posting under the four probe key types."""
    keys = F.array(
        F.struct(F.lit("t").alias("ktype"), F.col("token").alias("key")),
        F.struct(F.lit("c").alias("ktype"), F.substring("token", 1, 1).alias("key")),
        F.struct(F.lit("b").alias("ktype"), _block(F.ascii("token")).cast("string").alias("key")),
        F.struct(F.lit("l").alias("ktype"), F.length("token").cast("string").alias("key")),
    )
    return p.select("*", F.inline(keys))


def _check(kind: Column) -> Column:
    """Whether a posting that met a probe really matches it."""
    t = F.col("token")
    range_ok = (
        (F.col("lo").isNull() | F.when(F.col("include_lo"), t >= F.col("lo")).otherwise(t > F.col("lo")))
        & (F.col("hi").isNull() | F.when(F.col("include_hi"), t <= F.col("hi")).otherwise(t < F.col("hi")))
    )
    return (
        F.when(kind.isin("text", "term", "all_terms"), F.lit(True))
        .when(kind == "wildcard", F.like(t, F.col("arg")))
        .when(kind == "fuzzy", F.levenshtein(t, F.col("arg")) <= F.coalesce(F.col("max_edits"), F.lit(0)))
        .when(kind == "phrase_prefix",
              F.when(F.col("arg").isNull(), F.lit(True)).otherwise(F.startswith(t, F.col("arg"))))
        .when(kind == "range", range_ok)
        .otherwise(F.lit(False))
    )


def batch_search(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Run every stored search; one row per (search_id, matching document key).

    Kinds: text (terms joined by a space, then tokenised), term (first term),
    all_terms, wildcard (first term as pattern), fuzzy (first term,
    max_edits), phrase_prefix (first term) and range (lo, hi and flags).  A
    document matches when any listed field matches.
    """
    probes = _probes(requests)
    hits = _posting_keys(postings(docs)).join(
        bounded_broadcast(probes, PROBE_BROADCAST_ROWS), ["field", "ktype", "key"]
    ).where(_check(F.col("kind")))
    # Single-part kinds match on any hit; multi-part kinds need all parts in one field
    # (all_terms) or at consecutive positions (phrase_prefix).
    start = F.when(F.col("kind") == "phrase_prefix", F.col("pos") - F.col("part")).otherwise(F.lit(0))
    grouped = (
        hits.groupBy("search_id", *DOC_KEY, "field", start.alias("start"))
        # A search has a handful of parts, so the set of parts found stays tiny.
        .agg(F.size(F.collect_set("part")).alias("found"), F.max("parts").alias("parts"))
        .where(F.col("found") == F.col("parts"))
    )
    return grouped.select("search_id", *DOC_KEY).distinct()
