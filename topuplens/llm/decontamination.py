"""Benchmark decontamination: documents that hold a benchmark item, also when edited.

Texts are word sequences.  An item is found where at most a fifth of its words was
inserted, deleted or replaced, and one of a few words where it stands unchanged.

1. Item-sized windows go on if enough of their word triples occur in items of that size: an
   edit breaks three triples, so a window within the bound keeps the others.  Windows may
   stand out over both ends of a text by as many words as an item can have lost.
2. A random walk over a window's words copies each word or repeats it, by a coin that
   depends on the word and the step.  Walks of texts a few edits apart fall into step
   again, so edit distance becomes Hamming distance.
3. Each of several walks is sampled at a few steps; the sampled words are a join key.
4. Windows and items that share a key are verified with the exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.staging import read_corpus
from topuplens.llm.words import letters_and_digits, mix, parts, word_hashes
from topuplens.staging import staged

EDIT_SHARE = 0.2
MIN_WORDS = 3  # one or two words turn up in any text
EDITED_WORDS = 8  # shorter items are found unchanged only: edited ones turn up by chance
MAX_WORDS = 128  # longer items are searched by parts of this length
WALKS, SAMPLED_STEPS = 16, 3
TRIPLE_BITS = 1 << 24  # size of the set of word triples, whatever the number of items

_WINDOW = "doc_id long, start long, n_words int, context binary, keys array<long>"
_ITEM = "item_id long, part int, n_words int, words binary, keys array<long>"


def max_edits(n_words: int) -> int:
    return int(n_words * EDIT_SHARE) if n_words >= EDITED_WORDS else 0


def _triples(words: np.ndarray) -> np.ndarray:
    """A hash of each three words in a row."""
    return mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])


def _places(hashes: np.ndarray) -> np.ndarray:
    """Where hashes stand in the set of triples."""
    return (hashes >> np.uint64(40)).astype(np.int64)


def _starts(hits: np.ndarray, n_words: int) -> np.ndarray:
    """Starts of the windows of ``n_words`` words that hold enough of the triples at ``hits``."""
    needed = max(1, n_words - 2 - 3 * max_edits(n_words))
    first, last = hits[:max(0, len(hits) - needed + 1)], hits[needed - 1:]
    fits = last - first <= n_words - 3
    lows, counts = last[fits] - (n_words - 3), first[fits] - last[fits] + n_words - 2
    return np.unique(np.repeat(lows - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))


def walk_keys(words: np.ndarray, starts: np.ndarray, n_words: int) -> np.ndarray:
    """Join keys (windows x WALKS) of the windows of ``n_words`` words at ``starts``."""
    keys = np.empty((len(starts), WALKS), dtype=np.uint64)
    for walk in range(WALKS):
        random = np.random.default_rng((walk, n_words))
        sampled = set(random.choice(2 * n_words, SAMPLED_STEPS, replace=False).tolist())
        seeds = random.integers(1, 1 << 63, 2 * n_words, dtype=np.uint64)
        at, key = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), n_words, dtype=np.uint64)
        for step in range(max(sampled) + 1):
            word = np.where(at < n_words, words[starts + np.minimum(at, n_words - 1)], np.uint64(0))
            if step in sampled:
                key = mix(key) + word
            at += (mix(word ^ seeds[step]) >> np.uint64(63)).astype(np.int64)
        keys[:, walk] = mix(key + np.uint64(walk))
    return keys


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = word_hashes(batch.column("text"), letters_and_digits)
        rows = []
        for i, item in enumerate(batch.column("item_id").to_pylist()):
            words = hashes[bounds[i]:bounds[i + 1]]
            starts = {*range(0, len(words) - MAX_WORDS + 1, MAX_WORDS), max(0, len(words) - MAX_WORDS)}
            for part, start in enumerate(sorted(starts) if len(words) >= MIN_WORDS else ()):
                own = words[start:start + MAX_WORDS]
                keys = walk_keys(own, np.zeros(1, dtype=np.int64), len(own))[0].astype(np.int64)
                rows.append(dict(item_id=item, part=part, n_words=len(own), words=own.tobytes(), keys=keys.tolist()))
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("item_id", pa.int64()), ("part", pa.int32()), ("n_words", pa.int32()), ("words", pa.binary()),
            ("keys", pa.list_(pa.int64()))]))


def _windows(lengths: list[int], triple_set: bytes):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(triple_set, np.uint8)).view(bool)
        margin = max(map(max_edits, lengths), default=0)
        for part in parts(batches):
            words, bounds = word_hashes(part.column("text"), letters_and_digits)
            if not len(words) or not lengths:
                continue
            ids = part.column("doc_id")
            # Each text stands between two margins of zeros, which it shares with its neighbours.
            moved = margin * np.arange(1, part.num_rows + 1)
            begins, ends = bounds[:-1] + moved, bounds[1:] + moved
            filled = np.zeros(ends[-1] + margin, dtype=bool)
            filled[np.arange(len(words)) + np.repeat(moved, np.diff(bounds))] = True
            padded = np.zeros(len(filled), dtype=np.uint64)
            padded[filled] = words
            triples = _triples(padded)
            hits = np.flatnonzero(known[_places(triples)] & filled[:-2] & filled[1:-1] & filled[2:])
            for n in lengths:
                starts = _starts(hits[known[_places(mix(triples[hits] + np.uint64(n)))]], n)
                starts, spare = starts[(starts >= 0) & (starts < ends[-1])], max_edits(n)
                docs = np.searchsorted(ends, starts, side="right")
                inside = (starts >= begins[docs] - spare) & (starts + n <= ends[docs] + spare)
                starts, docs = starts[inside], docs[inside]
                if not len(starts):
                    continue
                keys = walk_keys(padded, starts, n).astype(np.int64)
                first, last = np.maximum(starts - spare, begins[docs]), np.minimum(starts + n + spare, ends[docs])
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(docs)), pa.array(first - begins[docs]), pa.array(np.full(len(starts), n, np.int32)),
                    pa.array([padded[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * WALKS, keys.ravel()),
                ], ["doc_id", "start", "n_words", "context", "keys"])

    return search


def nearest_edits(items: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """For each row, the fewest word edits between the item and any stretch of its context."""
    costs = np.repeat(np.arange(items.shape[1] + 1)[:, None], len(items), axis=1)
    best = costs[-1].copy()
    for j in range(contexts.shape[1]):
        diagonal = costs[0].copy()
        for i in range(items.shape[1]):
            replaced = diagonal + (items[:, i] != contexts[:, j])
            diagonal = costs[i + 1].copy()
            costs[i + 1] = np.minimum(np.minimum(costs[i] + 1, diagonal + 1), replaced)
        best = np.minimum(best, costs[-1])
    return best


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("n_words").to_numpy()
        contexts, items = batch.column("context").to_pylist(), batch.column("words").to_pylist()
        edits = np.empty(batch.num_rows, dtype=np.int32)
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            longest = 8 * (n + 2 * max_edits(n))
            edits[rows] = nearest_edits(
                np.frombuffer(b"".join(items[r] for r in rows), np.uint64).reshape(len(rows), n),
                np.frombuffer(b"".join(contexts[r].ljust(longest, b"\0") for r in rows), np.uint64).reshape(len(rows), -1))
        close = np.flatnonzero(edits <= np.array([max_edits(n) for n in lengths.tolist()]))
        found = batch.select(["doc_id", "item_id", "start", "n_words"]).take(pa.array(close))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(edits[close])], [*found.schema.names, "edits"])


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start, n_words, edits.

    Reads doc_id and text of ``docs``, item_id and text of ``items``.  One row per
    document and item: the word from which on the item stands there, the item's (or
    found part's) words, and the fewest edits between both.  Case and punctuation do
    not count.  Null and empty texts, and items of fewer than ``MIN_WORDS`` words,
    match nothing.
    """
    parts = staged(items.select(F.col("item_id").cast("long"), "text").mapInArrow(_parts, _ITEM), "benchmark-parts")
    lengths = sorted(row[0] for row in parts.select("n_words").distinct().collect())
    triples = parts.select("words").mapInArrow(_triple_places, "triple int").distinct().toPandas()["triple"].to_numpy()
    triple_set = np.zeros(TRIPLE_BITS, dtype=bool)
    triple_set[triples] = True
    windows = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _windows(lengths, np.packbits(triple_set).tobytes()), _WINDOW), "benchmark-windows")
    keys = parts.select("item_id", "part", F.explode("keys").alias("key"))
    met = windows.select("doc_id", "start", "n_words", "context", F.explode("keys").alias("key")).join(keys, "key")
    candidates = met.select("doc_id", "start", "context", "item_id", "part").distinct()
    found = candidates.join(parts.select("item_id", "part", "n_words", "words"), ["item_id", "part"]).mapInArrow(
        _matches, "doc_id long, item_id long, start long, n_words int, edits int")
    return found.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "start", "n_words")).alias("best")).select(
        "doc_id", "item_id", "best.start", "best.n_words", "best.edits")


def _triple_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in batch.column("words").to_pylist():
            # Each triple by itself, which sorts out most of a text, and with its item's length.
            own = _triples(np.frombuffer(words, np.uint64))
            both = np.concatenate([own, mix(own + np.uint64(len(own) + 2))])
            yield pa.RecordBatch.from_arrays([pa.array(_places(both).astype(np.int32))], ["triple"])


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents; see ``find_benchmark_items``."""
    return find_benchmark_items(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
