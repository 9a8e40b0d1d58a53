"""Quality classifier: logistic regression over hashed word n-grams.

Features are single words, pairs of words, and the same of word shapes (``Aa``,
``A!``, ``0``), hashed into a fixed number of weights.  In a pair, a word that repeats
the one before it counts as a repetition, whatever the word.  The weights are trained
with follow-the-regularised-leader updates, and a text's score is a sparse dot product.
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

WEIGHT_BITS = 18
# Labelled documents to learn from, chosen by a hash of their id; they fit on one machine.
TRAINING_ROWS = 6000
EPOCHS = 3
THRESHOLD = 0.3
HELD_OUT_FOLD, FOLDS = 0, 5

# FTRL-proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1


def _shape(words: pa.Array) -> pa.Array:
    """Runs of capitals, small letters and digits as A, a and 0; other characters once per run."""
    for pattern, sign in ((r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        words = pc.replace_substring_regex(words, pattern, sign)
    return words


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight places of all n-grams of the texts, and each text's bounds (four n-grams a word)."""
    words, codes, bounds = split_words(texts)
    first = np.zeros(len(codes), dtype=bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    found = []
    for seed, hashes in enumerate((hash_strings(words), hash_strings(_shape(words)))):
        own = mix(hashes[codes] + np.uint64(seed))
        before = np.where(first, np.uint64(seed), np.roll(own, 1)) if len(own) else own
        repeated = ~first & (np.roll(codes, 1) == codes)
        found += [own, mix(np.where(repeated, np.uint64(seed + 7), before * np.uint64(3) + own))]
    places = np.stack(found, axis=1).ravel() >> np.uint64(64 - WEIGHT_BITS)
    return places.astype(np.int64), bounds * len(found)


class QualityModel:
    """Weights of a trained classifier."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality of each text; without words the bias decides."""
        places, bounds = features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[places], dtype=np.float64)])
        counts = np.diff(bounds)
        totals = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(counts, 1))
        return 1 / (1 + np.exp(-np.clip(totals + self.bias, -30, 30)))


def train(texts: list[str | None], labels: list[int]) -> QualityModel:
    """Fit the classifier; without examples every score is one half."""
    size = 1 << WEIGHT_BITS
    z, n, weights = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    examples = []
    for at in range(0, len(texts), 256):
        places, bounds = features(pa.array(texts[at:at + 256], pa.string()))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own, counts = np.unique(places[a:b], return_counts=True)
            values = np.append(counts / np.sqrt(max(b - a, 1)), 1.0)
            examples.append((np.append(own, size).astype(np.int32), values.astype(np.float32)))
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            places, values = examples[i]
            zi, ni = z[places], n[places]
            w = np.where(np.abs(zi) <= L1, 0.0, -(zi - np.sign(zi) * L1) / ((BETA + np.sqrt(ni)) / ALPHA + L2))
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - labels[i]) * values
            grown = ni + gradient**2
            z[places] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / ALPHA * w
            n[places] = grown
    weights = np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    return QualityModel(weights[:size].astype(np.float32), float(weights[size]))


def held_out() -> F.Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def _train_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((row["doc_id"], row["quality"], row["text"] or "") for batch in batches for row in batch.to_pylist())
    model = train([text for *_, text in rows], [quality for _, quality, _ in rows])
    yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def train_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on up to ``TRAINING_ROWS`` labelled documents that are not held out.

    One task trains on this bounded sample; only the weights reach the caller.
    """
    chosen = labels.where("quality is not null").where(~held_out()).groupBy("doc_id").agg(
        F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    row = examples.repartition(1).mapInArrow(_train_in_task, "weights binary, bias double").first()
    return QualityModel(np.frombuffer(row["weights"], dtype=np.float32), row["bias"]) if row else train([], [])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(shared.value.scores(part.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield part.filter(pa.array(shared.value.scores(part.column("text")) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score, predicted (1 from a score of 0.3 on)."""
    docs = read_corpus(spark, tables_dir)
    model = train_on_labels(docs, read_corpus(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
