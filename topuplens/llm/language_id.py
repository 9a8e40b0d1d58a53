"""Language identification by unigram piece models, summed over all segmentations.

A language gives each piece of a fixed public vocabulary a probability.  A word's
probability is the sum over all ways to cut it into pieces, computed by a forward pass
over the word; a text's is the product over its words.  Piece probabilities are trained
by expectation maximisation on word counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.staging import read_corpus
from topuplens.llm.words import parts, split_words
from topuplens.operators.dims import bounded_broadcast

VOCABULARY_FILE = "piece_bpe_32k.model"
# Documents of each language to learn from, chosen by a hash of their id; they fit on one machine.
TRAINING_ROWS = 600
ROUNDS = 4
WIDTH = 24  # training cuts longer words into stretches of this length; predictions never do
RESCALE = 8  # letters after which sums are scaled up again, long before they get too small
SMOOTHING = 0.05
HELD_OUT_FOLD, FOLDS = 2, 4
UNKNOWN = "und"
WORD_START = "▁"


def vocabulary(folder: str | None = None) -> list[str]:
    """Lower-case letter pieces of the vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == WORD_START or p.removeprefix(WORD_START).isalpha())


def letter_words(words: pa.Array) -> pa.Array:
    """Words in lower case, letters only."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")


class PieceModel:
    """Piece probabilities of several languages over one vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.longest = max(map(len, pieces), default=0)
        letters = sorted(set("".join(pieces)))
        self.letters = np.zeros(0x110000, dtype=np.uint8 if len(letters) < 255 else np.int32)
        self.letters[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        # A trie: the node after a node and a letter.  Node 0 is the dead end, node 1 the root.
        nodes = {"": 1}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes) + 1)
        self.trie = np.zeros((len(nodes) + 1, len(letters) + 1), dtype=np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.trie[nodes[prefix[:-1]], self.letters[ord(prefix[-1])]] = node
        self.pieces = np.array([nodes[piece] for piece in pieces])
        self.probabilities = np.zeros((len(nodes) + 1, len(languages)))
        self.probabilities[self.pieces] = 1 / len(pieces)
        self.strange = 1e-7  # probability of a letter that no piece has

    def _matrix(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letters of all words (rows of WIDTH), each row's length and its word."""
        marked = [WORD_START + word for word in words]
        lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
        rows = -(-lengths // WIDTH)
        owner = np.repeat(np.arange(len(words)), rows)
        firsts = np.cumsum(rows) - rows
        letters = self.letters[np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32)]
        word = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        matrix = np.zeros((len(owner), WIDTH), dtype=np.int32)
        matrix[firsts[word] + at // WIDTH, at % WIDTH] = letters
        row_lengths = np.minimum(lengths[owner] - (np.arange(len(owner)) - firsts[owner]) * WIDTH, WIDTH)
        return matrix, row_lengths, owner

    def _steps(self, matrix: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, nodes) for all pieces in the rows, by ascending start."""
        for start in range(int(lengths.max(initial=0))):
            rows, node = np.flatnonzero(lengths > start), 1
            for end in range(start + 1, min(start + self.longest, WIDTH) + 1):
                node = self.trie[node, matrix[rows, end - 1]]
                alive = (node > 0) & (lengths[rows] >= end)
                rows, node = rows[alive], node[alive]
                if not len(rows):
                    break
                yield start, end, rows, node

    def _forward(self, matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sums = np.zeros((WIDTH + 1, len(matrix), len(self.languages)))
        sums[0] = 1
        passed = 0
        for start, end, rows, nodes in self._steps(matrix, lengths):
            while passed < start:  # a position that no piece reaches is passed as a strange letter
                passed += 1
                stuck = sums[passed] == 0
                sums[passed][stuck] = (sums[passed - 1] * self.strange)[stuck]
            sums[end, rows] += sums[start, rows] * self.probabilities[nodes]
        for at in range(passed + 1, WIDTH + 1):
            stuck = sums[at] == 0
            sums[at][stuck] = (sums[at - 1] * self.strange)[stuck]
        return sums

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over all its segmentations.

        A position that no piece reaches is passed as a strange letter.  Only the sums that a
        piece can still reach are held, so memory does not grow with a word's length.
        """
        marked = [WORD_START + word for word in words]
        lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
        letters = self.letters[np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32)]
        order = np.argsort(-lengths, kind="stable")
        firsts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        logs = np.zeros((len(words), len(self.languages)))
        slots = self.longest + 1
        sums = np.zeros((slots, *logs.shape))  # by position, modulo the number of slots
        sums[0], unfinished = 1, len(words)
        for start in range(int(lengths.max(initial=0)) + 1):
            here = sums[start % slots, :unfinished]
            if start:
                here = np.where(here == 0, before[:unfinished] * self.strange, here)
            # Longest words come first, so those that go on stand before those that end here.
            going_on = int(np.searchsorted(-lengths[:unfinished], -start))
            logs[going_on:unfinished] += np.log(here[going_on:])
            unfinished, here = going_on, here[:going_on].copy()
            sums[start % slots] = 0
            if start % RESCALE == RESCALE - 1:
                scale = np.maximum(here, sums[:, :unfinished].max(axis=0))
                logs[:unfinished] += np.log(scale)
                here /= scale
                sums[:, :unfinished] /= scale
            rows, node = np.arange(unfinished), 1
            for end in range(start + 1, start + slots):
                node = self.trie[node, letters[firsts[rows] + end - 1]]
                rows, node = rows[node > 0], node[node > 0]
                sums[end % slots, rows] += here[rows] * self.probabilities[node]
                longer = lengths[rows] > end
                rows, node = rows[longer], node[longer]
                if not len(rows):
                    break
            before = here
        found = np.empty_like(logs)
        found[order] = logs
        return found

    def learn(self, words: list[str], counts: np.ndarray) -> None:
        """One round of expectation maximisation on ``counts`` (words x languages)."""
        matrix, lengths, owner = self._matrix(words)
        forward = self._forward(matrix, lengths)
        rows = np.arange(len(matrix))
        backward = np.zeros_like(forward)
        backward[lengths, rows] = counts[owner] / np.maximum(forward[lengths, rows], 1e-300)
        expected = np.zeros_like(self.probabilities)
        for start, end, at, nodes in reversed(list(self._steps(matrix, lengths))):
            through = backward[end, at] * self.probabilities[nodes]
            backward[start, at] += through
            np.add.at(expected, nodes, forward[start, at] * through)
        own = expected[self.pieces] + SMOOTHING
        self.probabilities[self.pieces] = own / own.sum(axis=0)


def held_out() -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def training_rows(docs: DataFrame) -> DataFrame:
    """doc_id and chosen_lang of the ``TRAINING_ROWS`` documents per language that come first by hash.

    Hashes are even, so twice the share of a language that is needed surely holds them; only
    those rows are ranked, however many documents one language has.
    """
    from pyspark.sql import Window

    labelled = docs.where("lang is not null and text is not null").where(~held_out()).select("doc_id", "lang")
    sizes = bounded_broadcast(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs")))
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + F.lit(0.5)
    first = labelled.join(sizes, "lang").where(place * F.col("n_docs") <= 2 * TRAINING_ROWS)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return first.withColumn("row", F.row_number().over(order)).where(
        F.col("row") <= TRAINING_ROWS).select("doc_id", F.col("lang").alias("chosen_lang"))


def train_language_model(docs: DataFrame, tokenizer_dir: str | None = None) -> PieceModel:
    """Learn every ``lang`` value from up to ``TRAINING_ROWS`` documents each, held-out ones apart."""
    rows = docs.select("doc_id", "text").join(F.broadcast(training_rows(docs)), "doc_id").toPandas()
    languages = sorted(set(rows["chosen_lang"]))
    found, codes, bounds = split_words(pa.array(rows["text"], pa.string()))
    language = np.repeat(np.searchsorted(languages, rows["chosen_lang"].tolist()) if languages else [], np.diff(bounds))
    forms = letter_words(found).dictionary_encode()
    counts = np.zeros((len(forms.dictionary), len(languages)))
    np.add.at(counts, (forms.indices.to_numpy()[codes], language.astype(int)), 1)
    words = forms.dictionary.to_pylist()
    real = np.array([bool(word) for word in words], dtype=bool)
    words, counts = [word for word in words if word], counts[real]
    # Pieces with letters that no training word has would only swell the model.
    letters = {WORD_START, *"".join(words)}
    model = PieceModel([piece for piece in vocabulary(tokenizer_dir) if letters.issuperset(piece)], languages)
    for _ in range(ROUNDS if words else 0):
        model.learn(words, counts)
    return model


def identify_languages(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    ``score`` is the language's share of the probability of all, per word (a geometric
    mean).  Texts that are null or have no letter are ``und`` with score 0, and so are
    all texts if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for part in parts(batches):
            words, codes, bounds = split_words(part.column("text"))
            words = letter_words(words)
            lettered = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            logs = np.zeros((len(words), len(model.languages)))
            logs[lettered] = model.log_probabilities(words.filter(pa.array(lettered)).to_pylist())
            totals = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs[codes], axis=0)])[bounds]
            counts = np.diff(np.concatenate([[0], np.cumsum(lettered[codes])])[bounds])
            means = np.diff(totals, axis=0) / np.maximum(counts, 1)[:, None]
            known = (counts > 0) & bool(model.languages)
            best = np.where(known, means.argmax(axis=1) if model.languages else 0, len(model.languages))
            top = means.max(axis=1, initial=-np.inf)
            shares = np.exp(means - np.where(np.isfinite(top), top, 0)[:, None]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(names[best], pa.string()),
                pa.array(np.where(known, 1 / np.maximum(shares, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents: doc_id, held_out, lang_pred, score."""
    docs = read_corpus(spark, tables_dir)
    return identify_languages(docs, train_language_model(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
