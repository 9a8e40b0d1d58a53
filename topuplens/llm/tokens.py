"""Token ids of whole texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"

# A space between white space: there the tokenizer's own split depends on what surrounds it.
_ODD_SPACING = r"[\t-\r\x{85}\p{Z}] (?:[\t-\r\x{85}\p{Z}]|\z)"
# Words before which a space is not a token's first sign.
_BLANK_START = r"^(?:[\t-\r\x1c-\x1f\x{85}\p{Z}]|$)"
_WITH_ENDING = r"^\p{L}+[,.]$"
# Above this many words, a worker process forgets those that the texts at hand don't have.
_CACHED_WORDS = 1_000_000


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content, read once by the caller and shipped to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, each distinct word only once.

    Byte-level BPE never joins a word to the space after it, so a text's ids are
    those of its space-separated words in turn.  New words are encoded many at a
    time, as one text, and told apart by the tokens that begin with a space.
    Texts with runs of white space around single spaces are encoded whole.
    Control strings in a text are ordinary text.
    """

    _encoders: dict[int, WordEncoder] = {}

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.starts_with_space = np.zeros(self.vocabulary_size, dtype=bool)
        self.starts_with_space[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        self.words, self.pieces = pa.array([], pa.string()), pa.array([], pa.binary())
        self.comma, self.stop = self._whole(","), self._whole(".")

    @classmethod
    def of(cls, content: str) -> WordEncoder:
        """The encoder of this worker process for a tokenizer file's content."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(content)
        if key not in cls._encoders:
            cls._encoders[key] = cls(content)
        return cls._encoders[key]

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype="<u4").tobytes()

    def _new(self, words: pa.StringArray) -> pa.Array:
        """The ids of each word with a space before it."""
        found = []
        for at in range(0, len(words), 2000):
            part = words.slice(at, 2000)
            ids = self._whole(" " + " ".join(part.to_pylist()))
            starts = np.flatnonzero(self.starts_with_space[np.frombuffer(ids, dtype="<u4")])
            if len(starts) != len(part):
                raise ValueError("the tokenizer joins words")
            offsets = np.append(4 * starts, len(ids)).astype("<i4")
            found.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]))
        return pa.concat_arrays(found)

    def _known(self, words: pa.StringArray) -> pa.Array:
        """The same for distinct words, most of them seen before."""
        found = self.pieces.take(pc.index_in(words, value_set=self.words))
        missing = pc.is_null(found)
        if not pc.any(missing).as_py():
            return found
        new = words.filter(missing)
        blank = pc.match_substring_regex(new, _BLANK_START)
        made = pa.array([self._whole(" " + word) for word in new.filter(blank).to_pylist()], pa.binary())
        usual = new.filter(pc.invert(blank))
        if len(usual):
            order = pc.array_sort_indices(pc.cast(blank, pa.int8()))
            # Back from usual words first, then blank ones, to the order of ``new``.
            made = pa.concat_arrays([self._new(usual), made]).take(pc.array_sort_indices(order))
        found = pc.replace_with_mask(found, missing, made)
        if len(self.words) > _CACHED_WORDS:
            self.words, self.pieces = words, found
        else:
            self.words, self.pieces = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.pieces, made])
        return found

    def _all(self, words: pa.StringArray) -> pa.Array:
        """The same for any words; a closing comma or full stop is a piece of its own."""
        ended = pc.match_substring_regex(words, _WITH_ENDING)
        stems = pc.if_else(ended, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        ending = pc.if_else(ended, pc.if_else(pc.ends_with(words, ","), self.comma, self.stop), b"")
        return pc.binary_join_element_wise(self._known(stems.dictionary).take(stems.indices), ending, b"")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's bounds; a null text is empty."""
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, _ODD_SPACING)
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        coded = lists.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy().copy()
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        # No space comes before a text's first word; an odd text is one such word.
        firsts = pc.if_else(odd, texts, words.take(pa.array(codes[bounds[:-1]])))
        alone = pa.array([self._whole(text) for text in firsts.to_pylist()], pa.binary())
        codes[bounds[:-1]] = np.arange(len(words), len(words) + len(alone))
        pieces = pa.concat_arrays([self._all(words), alone])
        # Taking words by their codes puts their ids next to each other.
        _, ends, ids = pieces.take(pa.array(codes)).buffers()
        ends = np.frombuffer(ends, dtype="<i4", count=len(codes) + 1) // 4
        return np.frombuffer(ids or b"", dtype="<u4")[:ends[-1]], ends[bounds].astype(np.int64)

    def encode_closed(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Each text's ids with ``end_id`` after them, as little-endian 32-bit integers."""
        ids, bounds = self.encode(texts)
        end = np.array([end_id], dtype="<u4").tobytes()
        return [ids[a:b].tobytes() + end for a, b in pairwise(bounds.tolist())]
