"""Near-duplicate documents: a similarity join on word shingles.

Documents are sets of five-word shingles; two are near duplicates at a Jaccard
similarity of 0.8 or more.

1. Documents with equal shingles form one text class and go on as one.
2. Classes that agree on a band of MinHash values share a bucket.  All pairs that share a
   bucket are compared, each counted once.
3. Small buckets emit their pairs.  These compare MinHash values a few at a time, are dropped
   as soon as the posterior probability of reaching the threshold falls below a tolerance,
   and are else verified exactly on their texts.
4. Large buckets with the same first text are joined into one, as alike texts share most of
   their buckets, and cut into blocks.  A task holds the texts of one block, finds the exact
   similarity of all its pairs by matrix products, and returns one row per text, so that the
   rows stay in proportion to the texts although every pair is compared.
5. Links join classes to groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.staging import read_corpus
from topuplens.llm.words import mix, parts, shingle_hashes, word_hashes
from topuplens.operators.dims import bounded_broadcast
from topuplens.operators.groups import connected_groups
from topuplens.staging import join_frequent, staged

THRESHOLD = 0.8
BANDS, BAND_ROWS = 24, 6
HASHES = BANDS * BAND_ROWS
TOLERANCE = 1e-4
# Up to this many texts are fetched for verification without moving the others.
MAX_BROADCAST_TEXTS = 500_000
STEP = 24  # MinHash values compared between two looks at the posterior
SMALL_BUCKET = 32  # up to this many texts, a bucket emits its pairs
# A block holds about twice this many texts or shingles at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 2000, 2_000_000
SLICE = 4096  # columns of a matrix product

_FACTORS = (np.random.default_rng(20240501).integers(1, 1 << 63, HASHES, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        shingles, bounds = shingle_hashes(*word_hashes(part.column("text")))
        full = np.flatnonzero(np.diff(bounds))
        keys, sketches = [None] * part.num_rows, [None] * part.num_rows
        if len(full):
            starts = bounds[:-1][full]
            values = np.empty((HASHES, len(full)), dtype="<u4")
            for k, factor in enumerate(_FACTORS):
                values[k] = np.minimum.reduceat((shingles * factor) >> np.uint64(32), starts)
            sums = np.stack([np.add.reduceat(mix(shingles ^ seed), starts) for seed in _FACTORS[:2]], axis=1)
            for i, row, total in zip(full.tolist(), np.ascontiguousarray(values.T), sums, strict=True):
                keys[i], sketches[i] = total.tobytes(), row.tobytes()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary()), pa.array(np.diff(bounds))],
            ["doc_id", "text_key", "sketch", "shingles"])


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal MinHash values that keep a pair alive.

    With a uniform prior, the similarity given m equal values of n follows
    Beta(m + 1, n - m + 1), and P(similarity >= t) = P(Binomial(n + 1, t) <= m).
    """
    total, n = 0.0, compared + 1
    for m in range(compared + 1):
        total += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if total >= tolerance:
            return m
    return compared + 1


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    needed = {n: fewest_matches(n) for n in range(STEP, HASHES + 1, STEP)}
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, HASHES) for c in ("sketch_a", "sketch_b"))
        alive, equal = np.arange(len(a)), np.zeros(len(a), dtype=int)
        for n, least in needed.items():
            equal = equal + (a[alive, n - STEP:n] == b[alive, n - STEP:n]).sum(axis=1)
            alive, equal = alive[equal >= least], equal[equal >= least]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            (sa, ba), (sb, bb) = (shingle_hashes(*word_hashes(part.column(c))) for c in ("text_a", "text_b"))
            kept = []
            for i in range(part.num_rows):
                x, y = np.unique(sa[ba[i]:ba[i + 1]]), np.unique(sb[bb[i]:bb[i + 1]])
                common = len(np.intersect1d(x, y, assume_unique=True))
                if common >= THRESHOLD * (len(x) + len(y) - common):
                    kept.append(i)
            yield part.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Of candidate pairs ``a < b`` of classes, those at or above the threshold."""
    pairs = staged(pairs.distinct(), "near-candidates")
    meets = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("pairs"))

    def held(side: DataFrame, rows: DataFrame) -> DataFrame:
        wanted = staged(rows.select(F.explode(F.array("a", "b")).alias("text_id")).distinct(), "near-wanted")
        return side.join(bounded_broadcast(wanted, MAX_BROADCAST_TEXTS), "text_id")

    def with_both(rows: DataFrame, side: DataFrame, column: str) -> DataFrame:
        first = meets.join(side.select(F.col("text_id").alias("a"), F.col(column).alias(f"{column}_a")), "a")
        second = side.select(F.col("text_id").alias("b"), F.col(column).alias(f"{column}_b"))
        return join_frequent(rows.join(second, "b"), first, "a", "pairs", F.xxhash64("b")).select(
            "a", "b", f"{column}_a", f"{column}_b")

    sketches = held(classes.select("text_id", "sketch"), pairs)
    likely = staged(with_both(pairs, sketches, "sketch").mapInArrow(_plausible, "a long, b long"), "near-plausible")
    return staged(with_both(likely, staged(held(texts, likely), "near-texts"), "text").mapInArrow(_similar, "a long, b long"), "near-links")


def _in_common(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` owners have in common; an owner's repeated values count once."""
    _, codes = np.unique(values, return_inverse=True)
    codes, owner = np.divmod(np.unique(codes * n + owner), n)
    several = np.bincount(codes)[codes] > 1 if len(codes) else np.empty(0, dtype=bool)
    _, codes = np.unique(codes[several], return_inverse=True)
    owner, common = owner[several], np.zeros((n, n), dtype=np.float32)
    for start in range(0, codes[-1] + 1 if len(codes) else 0, SLICE):
        low, high = np.searchsorted(codes, [start, start + SLICE])
        held = np.zeros((n, SLICE), dtype=np.float32)
        held[owner[low:high], codes[low:high] - start] = 1
        common += held @ held.T
    return common


def _smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row it is connected to, or itself."""
    group = np.arange(len(links))
    while True:
        least = np.minimum(group, np.where(links, group, len(links)).min(axis=1))
        least = least[least]
        if (least == group).all():
            return group
        group = least


def _block_links(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    """Each text of a block that has links in it: one it is connected to, and how many links to count here."""
    bucket, low, high = (value.as_py() for value in key)
    ids, rows = np.unique(block.column("text_id").to_numpy(), return_index=True)
    block, n = block.take(pa.array(rows)), len(ids)
    shingles, bounds = shingle_hashes(*word_hashes(pa.concat_arrays(block.column("text").chunks)))
    sizes = np.array([len(np.unique(shingles[a:b])) for a, b in pairwise(bounds)])
    common = _in_common(shingles, np.repeat(np.arange(n), np.diff(bounds)), n)
    similar = common >= THRESHOLD * (sizes[:, None] + sizes - common)
    if low != high:
        part = block.column("part").to_numpy()
        similar &= part[:, None] != part
    np.fill_diagonal(similar, False)
    # A pair that shares several large buckets counts in the first.
    shared = pa.concat_arrays(block.column("buckets").chunks)
    owner, buckets = np.repeat(np.arange(n), pc.list_value_length(shared)), shared.flatten().to_numpy()
    counted = similar & (_in_common(buckets[buckets < bucket], owner[buckets < bucket], n) == 0)
    linked = np.flatnonzero(similar.any(axis=1))
    return pa.table({"a": ids[_smallest_linked(similar)[linked]], "b": ids[linked], "n_links": counted.sum(axis=1)[linked]})


def _large_bucket_links(members: DataFrame, classes: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``_block_links`` of all large buckets, and the texts in them with their joined buckets."""
    joined = staged(members.select("text_id", F.col("first").alias("bucket")).distinct().join(
        classes.select("text_id", "shingles"), "text_id"), "near-joined-buckets")
    sizes = joined.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts"), F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    known = staged(join_frequent(joined, staged(sizes, "near-blocks"), "bucket", "texts", F.col("text_id")).groupBy("text_id").agg(
        F.collect_list("bucket").alias("buckets"), F.collect_list(F.struct("bucket", "blocks")).alias("homes")), "near-large")
    chosen = staged(texts.join(bounded_broadcast(known, MAX_BROADCAST_TEXTS), "text_id"), "near-large-texts")
    part = F.pmod(F.xxhash64("text_id"), F.col("home.blocks"))
    rows = chosen.withColumn("home", F.explode("homes")).withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("home.blocks") - 1)))
    blocks = rows.select("home.bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                         "part", "text_id", "text", "buckets").groupBy("bucket", "low", "high")
    return staged(blocks.applyInArrow(_block_links, "a long, b long, n_links long"), "near-block-links"), known


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_id, group_id and n_links.

    Reads doc_id and text.  ``text_id`` is the smallest doc_id with the same
    shingles, ``group_id`` the smallest doc_id that the document is linked to,
    directly or through others, and ``n_links`` the number of other text classes
    that are similar to its own.  Null texts and texts without a
    word are similar to nothing.  Rows repeating a doc_id are copies of it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = staged(docs.mapInArrow(_sketches, "doc_id long, text_key binary, sketch binary, shingles long"), "near-sketches")
    classes = staged(
        sketches.where("text_key is not null").groupBy("text_key", "sketch").agg(
            F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"), F.max("shingles").alias("shingles")), "near-classes")

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("sketch", i * (4 * BAND_ROWS) + 1, F.lit(4 * BAND_ROWS))))
    members = classes.select("text_id", F.explode(band).alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts"), F.min("text_id").alias("first"))
    shared = staged(
        join_frequent(members, staged(buckets.where("texts > 1"), "near-buckets"), "bucket", "texts",
                      F.col("text_id")), "near-members")
    texts = docs.withColumnRenamed("doc_id", "text_id")
    in_blocks, large = _large_bucket_links(shared.where(F.col("texts") > SMALL_BUCKET), classes, texts)

    small = shared.where(F.col("texts") <= SMALL_BUCKET).groupBy("bucket").agg(F.sort_array(F.collect_list("text_id")).alias("ids"))
    pairs = small.select("ids", F.posexplode("ids").alias("at", "a")).select(
        "a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
    links = _verified(pairs, classes, texts).distinct()
    # Pairs that also share a large bucket are counted there.
    for end in ("a", "b"):
        links = links.join(large.select(F.col("text_id").alias(end), F.col("buckets").alias(f"in_{end}")), end, "left")
    links = staged(links.where(~F.coalesce(F.arrays_overlap("in_a", "in_b"), F.lit(False))).select("a", "b"), "near-links")

    groups = connected_groups(links.union(in_blocks.select("a", "b")))
    degrees = links.select(F.explode(F.array("a", "b")).alias("text_id"), F.lit(1).alias("n_links")).union(
        in_blocks.select("b", "n_links")).groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    known = classes.join(degrees, "text_id", "left").join(
        groups.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "text_key", "copies", "text_id", F.coalesce("group", "text_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
    sorted_in = join_frequent(sketches.select("doc_id", "text_key").where("text_key is not null"),
                              staged(known, "near-known"), "text_key", "copies", F.col("doc_id"))
    wordless = sketches.where("text_key is null").select(
        "doc_id", F.col("doc_id").alias("text_id"), F.col("doc_id").alias("group_id"), F.lit(0).cast("long").alias("n_links"))
    return sorted_in.select("doc_id", "text_id", "group_id", "n_links").union(wordless)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; see ``near_duplicate_groups``."""
    return near_duplicate_groups(read_corpus(spark, tables_dir))
