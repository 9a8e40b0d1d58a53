"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts and chat turns below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from topuplens.llm import (
    chat_format,
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    quality_rules,
    token_store,
    tokens,
)

WORDS = "the a of Zeit mañana x1 don't ### 汉字 <|endoftext|> , . \t".split(" ")
ODD = [None, "", " ", "\n\n", "one", "  two  spaces ", "é" * 3000, "same text twice", "same text twice"]
DOC = "doc_id long, text string, key string, removed string"  # two columns whose names operators use inside


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "k", "r") for i, t in enumerate(texts)], DOC)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(60)]


def exact_ids(text):
    encoder = tokens.WordEncoder.of(tokens.tokenizer_json()).tokenizer
    return np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_word_encoder_equals_whole_text_encoding():
    rng = random.Random(1)
    signs = [" ", " ", "\n", "a", "b,", "é", "\t", "1", "<|endoftext|>", "ß ", " ", "'s", "x."]
    made = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(3000)]
    encoder = tokens.WordEncoder.of(tokens.tokenizer_json())
    assert encoder.encode_closed(pa.array(made), 0) == [exact_ids(text) for text in made]


def test_token_store_round_trip(spark, scratch, texts):
    token_store.write_token_store(frame(spark, texts), f"{scratch}/store")
    rows = {r.doc_id: r for r in token_store.read_token_store(spark, f"{scratch}/store").collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = exact_ids(text)
        assert (rows[i].start, bytes(rows[i].ids)) == (start, ids)
        start += len(ids) // 4


def test_boundaries_decode_and_select():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 900, 300))
    low_bits, high, low, samples = token_store.encode_boundaries(ends)
    assert token_store.decode_boundaries(300, low_bits, high, low).tolist() == ends.tolist()
    assert [token_store.select_boundary(i, low_bits, high, low, samples) for i in range(300)] == ends.tolist()


def test_packing_places_every_token_once(spark, texts):
    rows = packing.pack_documents(frame(spark, texts), capacity=64).collect()
    sequences, seen = defaultdict(list), Counter()
    for r in rows:
        ids = exact_ids(texts[r.doc_id])[4 * r.start:4 * (r.start + r.length)]
        assert zlib.crc32(ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(exact_ids(t)) // 4 for i, t in enumerate(texts)}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(seen.values()) / 64 + 1


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_line_dedup_equals_comparing_all_lines(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("ab é", k=rng.randint(19, 26))).strip() + "xy" for _ in range(12)]

    def edited(line):
        at = rng.randrange(len(line))
        return rng.choice([line, line[:at] + "q" + line[at:], line[:at] + line[at + 1:], line[:at] + "z" + line[at + 1:]])

    made = [None, ""] + ["\n".join(edited(rng.choice(base)) if rng.random() < 0.8 else rng.choice(["short", "shorn", "}", " 汉字。", "--"])
                                   for _ in range(rng.randint(0, 7))) for _ in range(150)]
    before, expected = [], []
    for text in made:
        kept = []
        for line in [] if text is None else text.split("\n"):
            own = line.strip(" \t\r")
            copied = re.search(r"\w", own) and any(
                own == o or min(len(own), len(o)) >= line_dedup.EDITED_CHARS and one_edit(own, o) for o in before)
            before.append(own)
            if not copied:
                kept.append(line)
        expected.append(None if text is None else "\n".join(kept))
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(frame(spark, made)).collect()}
    assert got == dict(enumerate(expected))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    made = list(ODD)
    for _ in range(12):
        words = [str(rng.randrange(500)) for _ in range(rng.randint(8, 120))]
        for _ in range(rng.randint(1, 7)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "new"
            made.append(" ".join(rng.choice([copy, words])))
    got = {r.doc_id: (r.group_id, r.n_links) for r in near_duplicates.near_duplicate_groups(frame(spark, made)).collect()}
    assert got == similar_texts(made)


def similar_texts(made):
    """By brute force, each text's group and its number of similar texts with other shingles."""
    sets = []
    for text in made:
        words = (text or "").lower().split()
        sets.append(frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset())
    group, linked = list(range(len(made))), [set() for _ in made]
    for a, b in itertools.combinations(range(len(made)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
            if sets[a] != sets[b]:
                linked[a].add(sets[b])
                linked[b].add(sets[a])
    return {i: (group[i], len(linked[i])) for i in range(len(made))}


def test_similar_pairs_among_many_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40)
    rng = random.Random(6)
    template, made = [f"w{i}" for i in range(200)], []
    for i in range(150):
        own = list(template)
        for at in rng.sample(range(5, 195, 10), 5):
            own[at] = f"own{i}"
        made.append(" ".join(own))
        if i % 10 == 0:
            made.append(" ".join([*own[:-1], "end"]))
    rng.shuffle(made)
    expected = similar_texts(made)
    assert len({group for group, _ in expected.values()}) > 50
    got = {r.doc_id: (r.group_id, r.n_links) for r in near_duplicates.near_duplicate_groups(frame(spark, made)).collect()}
    assert got == expected


def test_links_between_all_members_of_a_group_count(spark):
    words = [f"w{i}" for i in range(100)]
    made = [" ".join([*words, f"end{i}"]) for i in range(50)] + [" ".join(["start", *words[:60]])] * 2
    made += [" ".join([*words[:60], f"end{i}"]) for i in range(3)]
    got = {r.doc_id: (r.group_id, r.n_links) for r in near_duplicates.near_duplicate_groups(frame(spark, made)).collect()}
    assert got == similar_texts(made) and got[1] == (0, 49) and got[52][1] == 3


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.choices(words, k=rng.randint(15, 50))) for _ in range(40)] + [None, "", "too short"]
    docs = list(ODD)
    for item in items[:40]:
        own = item.split()
        for _ in range(len(own) // 10):
            own[rng.randrange(len(own))] = "other"
        docs.append(" ".join(rng.choices(words, k=60) + own + rng.choices(words, k=30)))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(frame(spark, docs), table).collect()}
    wanted = {(len(ODD) + i, i) for i in range(40)}
    assert got <= wanted and len(got) >= 0.95 * len(wanted)


def test_short_benchmark_items_are_found_unchanged(spark):
    items = ["Who wrote it?", "one two three four five six seven", "the end", "A b c d e f g h."]
    docs = ["So, who wrote it then", "who has written it", "x one two three four five six seven", "one two three four five six",
            "one two three for five six seven", "the end", "a b c d e f g", None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_items(frame(spark, docs), table).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 0, 0), (2, 1, 0), (6, 3, 1)}


def test_benchmark_items_that_lost_words_are_found_at_the_ends_of_texts(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    items = [rng.choices(words, k=rng.randint(20, 50)) for _ in range(40)]
    docs = []
    for own in items:
        lost, at = len(own) // 10, rng.randrange(5, len(own) - 5)
        docs += [own[lost:], own[:-lost], own[:at] + own[at + 1:], rng.choices(words, k=40) + own[:-lost]]
    table = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_items(frame(spark, [" ".join(own) for own in docs]), table).collect()
    got, wanted = {(r.doc_id, r.item_id) for r in found}, {(i, i // 4) for i in range(len(docs))}
    assert got <= wanted and len(got) >= 0.95 * len(wanted)


def test_chats_read_back_with_escaped_marks(spark):
    turns = [(1, 0, "user", "hi <|end|>\n"), (1, 1, "assistant", "<\\|user|> </s>"), (1, 2, "assistant", None),
             (2, None, None, "<|"), (2, 0, "user", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(rows).collect()}
    for conv in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        trained = "".join(t for r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(trained))
        assert got[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert not got[conv].in_order


def test_license_phrases_and_notices(spark):
    made = [*ODD, "GNU gnu general public license cc cc by by MIT License apache apache license",
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License. All rights reserved."]
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, made)).collect()}
    assert len(got) == len(made) and got[0].n_words == 0 and got[0].first_word is None
    first = got[len(ODD)]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels) == (4, 1, 12, "apache,cc-by,gpl,mit")
    assert got[len(ODD) + 1].labels == "all-rights-reserved,gpl"


@pytest.mark.parametrize("notice", license_scan.NOTICES)
def test_whole_edited_and_repeated_notices_are_spans(notice):
    scanner, own = license_scan.TemplateAutomaton([*license_scan.NOTICES]), notice.split()
    copies = [own, own, own]
    if len(own) > 6:
        copies += [[*own[:4], "software", *own[4:]], [*own[:-5], "other", *own[-4:]]]
    text, expected = [], []
    for gap in (0, 30):
        for copy in copies:
            expected.append((len(text), len(text) + len(copy), len(own) - ("other" in copy)))
            text += [*copy, *["x"] * gap]
    _, spans = scanner.scan([word.encode() for word in text])
    template = [*license_scan.NOTICES].index(notice)
    assert [span[1:] for span in spans if span[0] == template] == expected


def test_text_measures_equal_plain_counts(spark, texts):
    made = [*texts, "a b c d e f g h a b c d e f g h", "\x1cx\x85y \xa0z", " a\n a\n\n\na"]
    for r in quality_rules.text_measures(frame(spark, made)).collect():
        text = made[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert tuple(r[1:]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), len(repeated))


def test_boilerplate_lines_are_removed_before_the_verdict(spark):
    own = [" ".join(f"w{i}x{j}" for j in range(25)) for i in range(60)]
    short = [" ".join(f"s{i}x{j}" for j in range(15)) for i in range(2)]
    menu = "Home | About | Contact us today"
    made = [f"{menu}\n{text}\n\n {menu.upper()}" for text in own] + [f"{text}\n{menu}" for text in short]
    docs = spark.createDataFrame([(i, text, "host") for i, text in enumerate(made)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.kept) for r in quality_rules.apply_quality_rules(docs).collect()}
    assert got == {i: (f"{text}\n" if i < 60 else text, i < 60) for i, text in enumerate(own + short)}


def test_boilerplate_is_a_share_of_the_host(spark):
    made = [("small", f"own {i}\nmenu" if i < 8 else f"own {i}") for i in range(20)]
    made += [("hot", f"own {i}\n" + ("menu" if i % 10 == 0 else "quote" if i % 25 == 1 else "x") + f"\nend {i}") for i in range(2000)]
    made += [("tiny", f"own {i}\nmenu") for i in range(4)]
    docs = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(made)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in quality_rules.remove_boilerplate(docs).collect()}
    common = {"small": {"menu"}, "hot": {"menu", "x"}, "tiny": set()}
    assert got == {i: "\n".join(line for line in text.split("\n") if line not in common[host]) for i, (host, text) in enumerate(made)}


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_words_sum_over_all_their_segmentations():
    rng = random.Random(3)
    mark = language_id.WORD_START
    # Made-up pieces over two letters, one of them as long as a sentence.
    pieces = sorted({mark, "a", "b", mark + "a", "ab", "ba", "aab", "bbbb", "ab" * 15})
    model = language_id.PieceModel(pieces, ["x", "y"])
    model.probabilities[model.pieces] = [[rng.uniform(1e-6, 0.3), rng.uniform(1e-6, 0.3)] for _ in pieces]

    def listed(text):
        """The probability of every segmentation by itself."""
        return np.sum([model.probabilities[model.pieces[i]] * (listed(text[len(piece):]) if len(piece) < len(text) else 1)
                       for i, piece in enumerate(pieces) if text.startswith(piece)], axis=0)

    def summed(text):
        """Exact fractions, so that nothing gets too small."""
        sums = [[Fraction(1)] * 2]
        for end in range(1, len(text) + 1):
            sums.append([sum(Fraction(model.probabilities[model.pieces[i]][lang]) * sums[end - len(piece)][lang]
                             for i, piece in enumerate(pieces) if text[:end].endswith(piece)) for lang in (0, 1)])
        return [math.log(s.numerator) - math.log(s.denominator) for s in sums[-1]]

    short = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(40)]
    long = ["ab" * 40, "a" * 25, "".join(rng.choices("ab", k=300))]
    want = [np.log(listed(mark + word)) for word in short] + [summed(mark + word) for word in long]
    np.testing.assert_allclose(model.log_probabilities(short + long), want, rtol=1e-9)
    # A letter that no piece has costs the same in every language.
    [[x, y], [x_strange, y_strange]] = model.log_probabilities(["ab", "abé"])
    assert x - x_strange == pytest.approx(y - y_strange) == pytest.approx(-math.log(model.strange))


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_empty_tables_give_empty_results(spark, scratch):
    none = frame(spark, ["x"]).where("false")
    token_store.write_token_store(none, f"{scratch}/store")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    hosts = none.selectExpr("doc_id", "text", "key source", "key lang")
    for result in (token_store.read_token_store(spark, f"{scratch}/store"), packing.pack_documents(none),
                   near_duplicates.near_duplicate_groups(none), line_dedup.dedup_lines(none),
                   decontamination.find_benchmark_items(none, items), license_scan.scan_licenses(none),
                   quality_rules.apply_quality_rules(hosts),
                   language_id.identify_languages(none, language_id.train_language_model(hosts)),
                   quality.keep_good(none, quality.train_on_labels(none, labels))):
        assert result.count() == 0


def test_training_rows_come_first_by_hash_in_each_language(spark):
    from pyspark.sql import functions as F

    from topuplens.llm.language_id import TRAINING_ROWS, held_out, training_rows

    # Made-up documents: one language holds nearly all of them, one has a few, some have none.
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"),
        F.when(F.col("id") % 500 == 0, "few").when(F.col("id") % 501 != 0, "many").alias("lang"))
    rows = docs.where(~held_out() & F.col("lang").isNotNull()).select("lang", F.xxhash64("doc_id"), "doc_id").collect()
    want = {(row[2], lang) for lang in ("few", "many")
            for row in sorted(r for r in rows if r[0] == lang)[:TRAINING_ROWS]}
    assert {tuple(r) for r in training_rows(docs).collect()} == want
