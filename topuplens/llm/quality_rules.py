"""Quality rules: boilerplate lines of a host, and repetition inside a text.

A line is boilerplate and is removed when more than ``MAX_SHARE`` of a host's different texts
hold it, and ``MIN_TEXTS`` at least.  A document is depleted when more than ``MAX_BOILERPLATE`` of it was removed, or
when the rest has too few words.
Copies of one text count once, so being copied does not make a text boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.staging import read_corpus
from topuplens.llm.words import hash_strings, mix, parts, split_words
from topuplens.operators.dims import bounded_broadcast
from topuplens.staging import join_frequent, staged

MAX_SHARE, MIN_TEXTS = 0.05, 5
MAX_BOILERPLATE = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# Up to this many documents with boilerplate are looked up without moving the texts.
MAX_BROADCAST_DOCS = 200_000


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words per text that lie in a window of ``WINDOW_WORDS`` words found twice or more in it."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(words)) + WINDOW_WORDS <= bounds[1:][owner])
    windows = mix(owner[starts].astype(np.uint64))
    for shift in range(WINDOW_WORDS):
        windows = mix(windows) + words[starts + shift]
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    again = starts[times[place] > 1]
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW_WORDS, -1)
    return _per_text(np.cumsum(edges[:-1]) > 0, bounds)


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        texts = part.column("text").fill_null("")
        words, codes, bounds = split_words(texts, pc.ascii_split_whitespace)
        lines, line_codes, line_bounds = split_words(texts, lambda t: pc.split_pattern(t, "\n"))
        worded = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[line_codes]
        owner = np.repeat(np.arange(part.num_rows), np.diff(line_bounds))[worded]
        firsts = np.unique(owner * (len(lines) + 1) + line_codes[worded]) // (len(lines) + 1)
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"),
            pa.array(np.diff(bounds)),
            pa.array(_per_text(pc.utf8_length(words).to_numpy(zero_copy_only=False)[codes], bounds).astype(np.int64)),
            pc.count_substring_regex(texts, r"[#*$%&|<>]").cast(pa.int64()),
            pa.array(np.bincount(owner, minlength=part.num_rows) - np.bincount(firsts, minlength=part.num_rows)),
            pa.array(_repeated_words(hash_strings(words)[codes], bounds)),
            *part.columns[2:],
        ], ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *part.schema.names[2:]])


def text_measures(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words stand between ASCII white space.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in eight-word windows found more
    than once.  Null texts are empty.  ``carried`` names further columns to keep.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", *carried)
    kinds = [f"{name} long" for name in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return docs.mapInArrow(_measures, ", ".join([*kinds, *(f"{name} {kind}" for name, kind in docs.dtypes[2:])]))


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines taken out of text, and boilerplate, their share of its characters.

    Reads doc_id, source (the host; null is a host of its own) and text.  Lines are
    compared in lower case without white space at the ends.
    """
    host = F.xxhash64(F.coalesce("source", F.lit("")))
    hosts = docs.where("text is not null").select(host.alias("host"), F.xxhash64("text").alias("text_key")).distinct().groupBy(
        "host").agg(F.count(F.lit(1)).alias("host_texts"))
    line = F.lower(F.btrim("line", F.lit(" \t\r")))
    lines = docs.select(
        "doc_id", host.alias("host"), F.xxhash64("text").alias("text_key"),
        F.length("text").alias("chars"), F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        "doc_id", "host", "text_key", "chars", "at", F.xxhash64("host", line).alias("line_key"), F.length("line").alias("size"),
        (F.length(line) > 0).alias("filled")).where("filled").drop("filled")
    repeated = lines.groupBy("line_key", "text_key").agg(
        F.count(F.lit(1)).alias("lines"), F.min("host").alias("host")).groupBy("line_key").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("lines").alias("lines"), F.min("host").alias("host")).where(
        F.col("texts") >= MIN_TEXTS)
    frequent = repeated.join(bounded_broadcast(staged(hosts, "hosts")), "host").where(
        F.col("texts") > MAX_SHARE * F.col("host_texts")).select("line_key", "lines")
    found = join_frequent(lines, staged(frequent, "boilerplate-lines"), "line_key", "lines", F.col("doc_id"))
    # Rows that repeat a document hold the same lines, and each place counts once.
    places = found.groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).agg(
        F.collect_set(F.struct("at", "size")).alias("places"), F.max("chars").alias("chars"))
    removed = staged(places.select(
        "_doc_id", "_text_key", F.col("places.at").alias("_removed_lines"),
        (F.aggregate("places.size", F.lit(0), lambda total, size: total + size) / F.col("chars")).alias("_removed_share")), "boilerplate")
    left = F.array_join(F.filter(
        F.split("text", "\n"), lambda _, at: ~F.array_contains("_removed_lines", at)), "\n")
    same = (docs["doc_id"] == F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_text_key"))
    return docs.join(bounded_broadcast(removed, MAX_BROADCAST_DOCS), same, "left").withColumns({
        "text": F.when(F.col("_removed_lines").isNull(), F.col("text")).otherwise(left),
        "boilerplate": F.coalesce("_removed_share", F.lit(0.0))}).drop(
        "_removed_lines", "_removed_share", "_doc_id", "_text_key")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """``text_measures`` of every document, with text, boilerplate, base_failed and kept.

    ``text`` is what ``remove_boilerplate`` leaves.  ``base_failed``: fewer than 20 words, or
    more than 30 % of them repeated, in the whole text.  ``kept``: not failed, and not depleted
    by the removal.
    """
    cleaned = remove_boilerplate(docs.select("doc_id", "source", "text", F.col("text").alias("whole")))
    measured = text_measures(cleaned.select(
        "doc_id", F.col("whole").alias("text"), F.col("text").alias("left_text"), "boilerplate"), ("left_text", "boilerplate"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    words_left = F.size(F.array_remove(F.split("left_text", r"[\x20\x09-\x0D]+"), ""))
    depleted = (F.col("boilerplate") > MAX_BOILERPLATE) | (F.col("boilerplate") > 0) & (words_left < MIN_WORDS)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & ~depleted}).withColumnRenamed("left_text", "text")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents; see ``apply_quality_rules``."""
    return apply_quality_rules(read_corpus(spark, tables_dir))
