"""License scans: licence phrases and notices inside texts.

All phrases and notices form one generalised suffix automaton over words.  Texts are
streamed through it, which gives at each word the longest stretch of a template that
ends there.  Maximal stretches are chained, in text and template order, each to its best
predecessor, into spans; the share of a notice that a chain covers tells how completely a
text quotes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.staging import read_corpus
from topuplens.llm.words import parts

# Phrases that name a licence: label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that licences ask to be put into files: label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "all rights reserved": "all-rights-reserved",
}

MIN_STRETCH = 3  # words of a notice in a row that count towards its span
MAX_GAP = 20  # words of other text inside a span
MIN_COVERED = 0.6  # share of a notice that earns its label

# A to Z in lower case; every byte that is no letter, digit or part of a non-ASCII character becomes a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def split_license_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, templates: list[str]):
        self.templates = [text.encode().split() for text in templates]
        self.words = {word: i for i, word in enumerate(dict.fromkeys(w for t in self.templates for w in t))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (template, words up to here)
        # Pairs of words that occur in templates: all else cannot continue a match.
        self.pairs = np.zeros((len(self.words) + 1, len(self.words) + 1), dtype=bool)
        for t, template in enumerate(self.templates):
            codes, last = [self.words[word] for word in template], 0
            self.pairs[codes[:-1], codes[1:]] = True
            for at, code in enumerate(codes):
                last = self._extend(last, code)
                self.ends[last].add((t, at + 1))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.met = [self._met(state) for state in range(len(self.next))]

    def _add(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, code: int) -> int:
        """The state that ``code`` leads to from ``state``, holding no longer string than that."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new, state = self._add({}, 0, self.length[last] + 1), last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, code)
        return new

    def _met(self, state: int) -> list[tuple[int, int, int]]:
        """(template, words up to here, shared words) of all templates that a match in ``state`` ends in.

        A match may end in more templates than hold all of it: those share its last words.
        """
        found: dict[tuple[int, int], int] = {}
        while state > 0 and self.length[state] > 1:
            for end in self.ends[state]:
                found.setdefault(end, self.length[state])
            state = self.link[state]
        return sorted((t, end, shared) for (t, end), shared in found.items())

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length): the longest template stretch of two words or more ending at each word."""
        unknown = len(self.words)
        find = self.words.get
        codes = np.fromiter((find(word, unknown) for word in words), dtype=np.int64, count=len(words))
        before, state, length = -1, 0, 0
        for at in (np.flatnonzero(self.pairs[codes[:-1], codes[1:]]) + 1).tolist():
            if at != before + 1:
                state, length = self.next[0][int(codes[at - 1])], 1
            code = int(codes[at])
            while code not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state, length, before = self.next[state][code], length + 1, at
            yield at, state, length

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Whole templates as (template, first word), and all spans that cover enough of a template.

        A span is (template, first word, word after the last, covered words).
        """
        places: list[tuple[int, int]] = []
        stretches: dict[int, list[tuple[int, int, int]]] = {}  # template: word after the last, the template's, words
        before, running = -1, {}
        for at, state, matched in chain(self.statistics(words), [(len(words) + 1, 0, 0)]):
            now = {(t, end): min(matched, shared) for t, end, shared in self.met[state]}
            for (t, end), length in running.items():
                if (at != before + 1 or (t, end + 1) not in now) and length >= min(MIN_STRETCH, len(self.templates[t])):
                    stretches.setdefault(t, []).append((before + 1, end, length))
            for (t, end), length in now.items():
                if end == len(self.templates[t]) <= length:
                    places.append((t, at + 1 - end))
            before, running = at, now
        return places, [(t, *span) for t, found in sorted(stretches.items())
                        for span in _spans(found, MIN_COVERED * len(self.templates[t]), len(words))]


def _chains(stretches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The best chain that ends in each stretch: first word, word after the last, covered words."""
    chains: list[tuple[int, int, int]] = []
    for j, (stop, end, length) in enumerate(stretches):
        best = (stop - length, stop, length)
        for i in range(j - 1, -1, -1):
            last, used, _ = stretches[i]
            if stop - length - last > MAX_GAP:
                break
            # Words that both stretches hold count once.
            new = min(length, stop - last, end - used)
            if new > 0 and chains[i][2] + new > best[2]:
                best = (chains[i][0], stop, chains[i][2] + new)
        chains.append(best)
    return chains


def _spans(stretches: list[tuple[int, int, int]], least: float, n_words: int) -> list[tuple[int, int, int]]:
    """Chains of one template that cover ``least`` words and do not overlap, the most complete first chosen."""
    spans, taken = [], bytearray(n_words)
    while stretches:
        before = len(spans)
        for first, stop, covered in sorted(_chains(stretches), key=lambda c: (-c[2], c[1] - c[0], c[0])):
            if covered < least:
                break
            if taken.find(1, first, stop) < 0:
                taken[first:stop] = b"\1" * (stop - first)
                spans.append((first, stop, covered))
        if len(spans) == before:
            break
        # What a chosen chain left over may form further chains.
        stretches = [s for s in stretches if taken.find(1, s[0] - s[2], s[0]) < 0]
    return sorted(spans)


def _scan(phrases: dict[str, str], notices: dict[str, str]):
    templates, labels = [*phrases, *notices], [*phrases.values(), *notices.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton(templates)
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(),
                 pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                                     ("covered", pa.float64())]))]
        for part in parts(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                words = split_license_words(text.as_py())
                places, found = automaton.scan(words)
                base = [(labels[t], at) for t, at in places if t < len(phrases)]
                spans = [dict(label=labels[t], first_word=first, end_word=end, covered=covered / len(automaton.templates[t]))
                         for t, first, end, covered in found]
                starts, named = [at for _, at in base], {label for label, _ in base}
                rows.append((
                    doc_id, len(words), len(base), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(named)), ",".join(sorted(named | {span["label"] for span in spans})),
                    max((span["covered"] for span in spans), default=0.0), spans))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every text: one row per document.

    doc_id; n_words; n_base, first_word and last_word (how many places hold a phrase, the
    first and the last, null without any); base_labels (of phrases) and labels (also of
    notices), sorted and comma-joined; score, the share of the best covered template; and
    spans, where phrases and notices stand and how much of each is there.  Words are runs
    of ASCII letters and digits and non-ASCII characters, in lower case for A to Z.  Null
    texts are empty.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan(phrases, notices),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label: string, first_word: long, end_word: long, covered: double>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence scan of all documents; see ``scan_licenses``."""
    return scan_licenses(read_corpus(spark, tables_dir))
