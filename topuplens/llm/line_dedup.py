"""Near-duplicate lines across documents: a deletion-neighbourhood join.

Two lines are copies when one edit (a character inserted, deleted or replaced) or none
turns one into the other; short lines must be equal.  Then deleting one character of each,
or of the longer, leaves equal strings.  Joining all such variants of all lines would multiply the text
by its line lengths, so the neighbourhood is opened in two steps:

1. with half a line deleted, four hashed variants a line: an edit leaves one half as it was;
2. with single characters of the deleted half, only for lines that met another in step 1.

Every variant group keeps its earliest lines, to which each member is compared with
the edit distance, so a group of alike lines costs its size and not its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.staging import read_corpus
from topuplens.operators.dims import bounded_broadcast
from topuplens.staging import join_frequent, staged

# In shorter lines one edit changes what they say.
EDITED_CHARS = 20
# Up to this many documents with candidate lines are looked up without moving any text.
MAX_BROADCAST_DOCS = 200_000


def _line(text: Column) -> Column:
    """What is compared of a line: its text without white space at the ends."""
    return F.btrim(text, F.lit(" \t\r"))


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, pos, line: every line with a letter or digit; others, such as a bracket, are no text of their own."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.withColumn("line", _line(F.col("line"))).where(F.col("line").rlike(r"[\p{L}\p{N}]"))


def _key(line: Column) -> Column:
    """A 128-bit hash of a line."""
    return F.struct(F.xxhash64(line).alias("x"), F.xxhash64(F.lit(1), line).alias("y"))


def _half_deleted(line: Column) -> list[Column]:
    """Hashes of the line with its second or first half deleted.

    Lines meet under the length of the longer one: ``line`` is taken once as the
    longer or equal, once as the shorter by one character.
    """
    halves = []
    for shorter in (0, 1):
        longest = F.length(line) + shorter
        half = F.floor(longest / 2).cast("int")
        halves.append(F.xxhash64(longest, F.lit(0), F.substring(line, F.lit(1), half)))
        halves.append(F.xxhash64(longest, F.lit(1), F.right(line, longest - half)))
    return halves


def _one_deleted(line: Column, half: Column, shorter: Column) -> Column:
    """Variants of a line that met others with half ``half`` (0: the second, 1: the first) deleted.

    Structs of ``variant`` and ``whole``.  Replaced characters give equal variants at
    the same place; a missing character makes the shorter, whole line equal to a
    variant of the longer.
    """
    length = F.length(line)
    middle = F.floor(length / 2).cast("int")
    places = F.sequence(F.when(half == 0, middle + 1).otherwise(1),
                        F.when(half == 0, length).otherwise(middle))

    def without(at: Column) -> Column:
        return F.concat(F.substring(line, F.lit(1), at - 1), F.substring(line, at + 1, length))

    own = F.array(F.struct(F.xxhash64(F.lit(0), line).alias("variant"), F.lit(True).alias("whole")))
    replaced = F.transform(places, lambda at: F.struct(F.xxhash64(at, without(at)).alias("variant"), F.lit(False).alias("whole")))
    missing = F.transform(places, lambda at: F.struct(F.xxhash64(F.lit(0), without(at)).alias("variant"), F.lit(False).alias("whole")))
    return F.when(shorter, own).otherwise(F.concat(replaced, missing))


def _edited_copies(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """key of each distinct line that is one edit away from an earlier one."""
    met = lines.select("key", "first", F.posexplode("halves").alias("part", "half_key")).where("half_key is not null")
    met = met.withColumn("shorter", F.col("part") >= 2)
    shared = met.groupBy("half_key").agg(
        F.count(F.lit(1)).alias("texts"), F.count_if(~F.col("shorter")).alias("longer")
    ).where("texts > 1 and longer > 0")
    candidates = staged(
        join_frequent(met, staged(shared, "line-halves"), "half_key", "texts", F.col("key.x"))
        .select("key", "first", (F.col("part") % 2).alias("half"), "shorter").distinct(), "line-candidates")

    # The candidates' texts, from the documents where they first stand.
    places = candidates.select("key", "first").distinct().groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct(F.col("first.pos").alias("pos"), "key")).alias("places"))
    texts = docs.join(bounded_broadcast(staged(places, "line-places"), MAX_BROADCAST_DOCS), "doc_id").select(
        "doc_id", F.split("text", "\n").alias("lines"), F.explode("places").alias("place")).select(
        "place.key", F.struct("doc_id", "place.pos").alias("first"),
        _line(F.element_at("lines", F.col("place.pos") + 1)).alias("line"))
    texts = staged(texts.where(_key(F.col("line")) == F.col("key")).distinct(), "line-texts")

    # Few lines can have very many variants, so they are dealt to all tasks.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism,
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    variants = candidates.join(texts.select("key", "line"), "key").repartition(tasks, "key", "half", "shorter").select(
        "key", "first", F.explode(_one_deleted(F.col("line"), F.col("half"), F.col("shorter"))).alias("v")
    ).select("key", "first", "v.variant", "v.whole").distinct()
    variants = staged(variants, "line-variants")
    earliest = variants.groupBy("variant").agg(
        F.count(F.lit(1)).alias("members"), F.min("first").alias("low"),
        F.min(F.when(F.col("whole"), F.col("first"))).alias("low_whole")).where("members > 1")
    meetings = join_frequent(variants, staged(earliest, "line-earliest"), "variant", "members", F.col("key.x"))
    pairs = meetings.select("key", "first", F.explode(F.array("low", "low_whole")).alias("other")).where(
        "other < first").select("key", "other").distinct()
    # Verify: both texts side by side.
    weights = pairs.groupBy("other").agg(F.count(F.lit(1)).alias("pairs"))
    others = texts.select(F.col("first").alias("other"), F.col("line").alias("other_line")).join(weights, "other")
    both = join_frequent(pairs.join(texts.select("key", "line"), "key"), staged(others, "line-others"),
                         "other", "pairs", F.col("key.x"))
    return both.where(F.levenshtein("line", "other_line", 1) >= 0).select("key").distinct()


def copied_lines(docs: DataFrame) -> DataFrame:
    """doc_id and removed: where in each document the lines stand that copy an earlier line.

    Reads doc_id and text.  Earlier means a smaller doc_id, or a higher place in the
    same document.  A line counts as copied if any earlier line is equal or one edit
    away, whether that line is itself a copy or not.  Between lines of fewer than
    ``EDITED_CHARS`` characters only equal ones count, and lines without a letter or digit
    never do.  Documents without copied lines have no row.
    """
    docs = docs.select("doc_id", "text")
    halves = [f"half{i}" for i in range(4)]
    occurrences = _lines(docs).select("doc_id", "pos", _key(F.col("line")).alias("key"), *(
        F.when(F.length("line") >= EDITED_CHARS, half).alias(name) for half, name in zip(_half_deleted(F.col("line")), halves, strict=True)))
    lines = staged(occurrences.groupBy("key", *halves).agg(
        F.min(F.struct("doc_id", "pos")).alias("first"), F.count(F.lit(1)).alias("copies")).select(
        "key", "first", "copies", F.array(*halves).alias("halves")), "line-distinct")
    edited = _edited_copies(lines, docs).withColumn("edited", F.lit(True))
    repeated = lines.select("key", "first", "copies").join(edited, "key", "left").where("copies > 1 or edited")
    return (
        join_frequent(occurrences.select("doc_id", "pos", "key"), staged(repeated, "line-repeated"), "key", "copies",
                      F.col("doc_id"))
        .where("edited or (doc_id, pos) != (first.doc_id, first.pos)")
        .groupBy("doc_id").agg(F.collect_set("pos").alias("removed")))


def dedup_lines(docs: DataFrame, min_left: float | None = None) -> DataFrame:
    """``docs`` with all columns, the copied lines taken out of ``text``; see ``copied_lines``.

    Null texts stay null, and empty texts empty.  With ``min_left``, documents go that keep
    no word or less than this share of their characters: they were copies, and what is left
    of them are scraps.  Rows that repeat a doc_id keep and lose the same lines.
    """
    removed = copied_lines(docs).select(F.col("doc_id").alias("_doc"), F.col("removed").alias("_removed"))
    kept = F.array_join(F.filter(
        F.split(F.col("text"), "\n"), lambda line, at: ~F.array_contains("_removed", at)), "\n")
    cleaned = docs.join(removed, docs["doc_id"] == F.col("_doc"), "left").withColumns({
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept), "_chars": F.length("text")})
    if min_left is not None:
        cleaned = cleaned.where(F.col("_removed").isNull() | (
            F.col("text").rlike(r"\S") & (F.length("text") >= min_left * F.col("_chars"))))
    return cleaned.select(*docs.columns)


def documents_without_copied_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and text of all documents, without copied lines; see ``dedup_lines``."""
    return dedup_lines(read_corpus(spark, tables_dir).select("doc_id", "text"))
