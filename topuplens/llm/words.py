"""Vectorised word and word n-gram hashes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def parts(batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches cut into row ranges with about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(
    texts: pa.Array, split: Callable[[pa.Array], pa.Array] = pc.utf8_split_whitespace
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words between white space, each word's place among them, and each text's bounds.

    Text ``i`` owns the words from ``bounds[i]`` up to ``bounds[i + 1]``; a null text has none.
    """
    lists = split(texts.fill_null(""))
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return coded.dictionary, *_kept(coded.indices.to_numpy(), pc.not_equal(coded.dictionary, ""), offsets - offsets[0])


def _kept(codes: np.ndarray, wanted: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and bounds without the words that are not ``wanted``."""
    kept = wanted.to_numpy(zero_copy_only=False)[codes]
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if not len(strings):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def letters_and_digits(words: pa.Array) -> pa.Array:
    """Words in lower case without punctuation."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{N}]+", "")


def word_hashes(texts: pa.Array, form: Callable[[pa.Array], pa.Array] = pc.utf8_lower) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in a normal form, lower case by default, and each text's bounds.

    Words whose form is empty are left out.
    """
    words, codes, bounds = split_words(texts)
    words = form(words)
    codes, bounds = _kept(codes, pc.not_equal(words, ""), bounds)
    return hash_strings(words)[codes], bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and each text's bounds.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    shingles = np.zeros(len(words), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for shift in range(size):
        shingles = mix(shingles) + np.where(at + shift < ends, padded[shift:shift + len(words)], np.uint64(0))
    whole = (at + size <= ends) | (at == np.repeat(bounds[:-1], counts))
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mix(shingles[whole]), kept[bounds]
