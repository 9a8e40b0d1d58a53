"""Conversation repair, curve shards and hard negatives against plain versions.

All turns, texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from topuplens.llm import conversation_repair, curve_shards, hard_negatives

TURNS = "conv_id long, turn long, role string, text string, cost string"  # one column named like a result


def plain_repair(rows):
    """Every edit of every row tried in turn, with up to two insertions between rows."""
    rows = sorted(((r[1], " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    counts, seen, options = dict(blank=0, duplicate=0, truncated=0), set(), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not kept else "duplicate" if (role, text) in seen
                 else "truncated" if kept[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        extra = 3 if fault == "truncated" else 0
        options.append([(4, "D", None)] + ([] if fault in ("blank", "duplicate") else [
            (extra, "K", (role, text)), (3 + extra, "R", ("user", text)), (3 + extra, "R", ("assistant", text))]))
    between = [[], *[[r] for r in ("user", "assistant")], *map(list, itertools.product(("user", "assistant"), repeat=2))]
    # Partial repairs by the initials written so far (only their last one or two matter).
    states = {"": (0, "", [])}

    def step(states, choices):
        reached = {}
        for initials, (cost, audit, lines) in states.items():
            for more, letters, turns in choices:
                added = initials + "".join(role[:1] or "-" for role, _ in turns)
                if not re.fullmatch(r"s?(ua)*u?", added):
                    continue
                key = re.sub(r"(ua)+", "ua", added)
                value = (cost + more, audit + letters, lines + turns)
                reached[key] = min(reached.get(key, value), value)
        return reached

    inserts = [(3 * len(b), "I" * len(b), [(role, "") for role in b]) for b in between]
    for row in options:
        states = step(step(states, inserts), [(c, a, [turn] if turn else []) for c, a, turn in row])
    states = step(states, inserts)
    cost, audit, lines = min(v for k, v in states.items() if re.fullmatch(r"(s?(ua)+)?", k))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(), illegal, cost, audit, digest)


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_cheapest_repair_equals_trying_all_edits(spark, partitions):
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "cut off", "", " \t\n", None, "Why? ", "é。", "Yes.\n"]
    rows = []
    for conv in range(300):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 40])):
            row = (conv, rng.choice([turn, turn, turn + 2, None]), rng.choice(roles), rng.choice(texts) if turn < 9 else f"Turn {turn}.", "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(rows, TURNS)
        got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_conversations(df, spark.range(302).toDF("conv_id")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    grouped = defaultdict(list)
    for row in rows:
        grouped[row[0]].append(row)
    assert got == {conv: plain_repair(grouped[conv]) for conv in range(302)}


def test_pieces_of_a_long_conversation_join(spark):
    # One conversation over many tasks, as it would be if it held most rows of a table.
    df = spark.range(5000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0 or id % 100 = 77, 'user', 'assistant') role",
                                      "concat('Turn ', id, '.') text", "'x' cost")
    (row,) = conversation_repair.repair_conversations(df).collect()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (0, 100, 150, 5000)
    assert row.audit == "".join("R" if i % 100 == 77 else "K" for i in range(5000))


def test_repair_of_no_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_repair.repair_conversations(none).count() == 0
    assert conversation_repair.repair_conversations(none, spark.range(1).toDF("conv_id")).collect()[0].audit == ""


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_curve_visits_neighbours(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    index = curve_shards.hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def shard_rows(n):
    rng = random.Random(3)
    hosts = [f"host{i:02}" for i in range(20)] + ["hot"] * 12 + [None]
    return [(None if i == 5 else i, rng.choice(["same text", "", None, f"own {i} " * 30]), rng.choice(["de", "en", "fr", None]),
             rng.choice(hosts), rng.randint(0, 500), "x") for i in range(n)]


SHARD_DOC = "doc_id long, text string, lang string, source string, n_chars int, slot string"


@pytest.mark.parametrize("n", [0, 1, 23, 2000])
def test_shards_hold_every_document_once(spark, scratch, n):
    made = shard_rows(n)
    curve_shards.write_shards(spark.createDataFrame(made, SHARD_DOC), f"{scratch}/shards")
    schema = "doc_id long, text string, lang string, source string, n_chars int, slot long, shard int"
    rows = spark.read.schema(schema).parquet(f"{scratch}/shards").collect() if n else []
    assert sorted(map(repr, ((*r[:5], "x") for r in rows))) == sorted(map(repr, made))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots.get(s, [])) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1 and len(slots) == min(n, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if n == 2000:
        # A filter on any of the columns can skip a third of the shards at least; in random order it reads all.
        for column in ("lang", "source", "n_chars"):
            at = schema.split(", ").index(f"{column} {'int' if column == 'n_chars' else 'string'}")
            spans = defaultdict(set)
            for r in rows:
                if r[at] is not None:
                    spans[r.shard].add(r[at])
            values = {v for s in spans.values() for v in s}
            assert np.mean([sum(min(s) <= v <= max(s) for s in spans.values()) for v in values]) <= 16, column


def test_document_shards_digests(spark, sf001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = curve_shards.document_shards(spark, sf001).collect()
    assert len(rows) == len(docs)
    assert all((r["size"], r.text_crc32) == (len(docs[r.doc_id].encode()) + 8, zlib.crc32(docs[r.doc_id].encode())) for r in rows)


def plain_negatives(rows):
    kept = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            kept[vec_id] = min(kept.get(vec_id, row), row)
    out = []
    for anchor in (i for i in kept if i % 50 == 0):
        label, vector = kept[anchor]
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, lab) for i, (lab, v) in kept.items() if i != anchor)
        for p, positive in [(s, i) for s, i, lab in scored if lab == label][:5]:
            inside = [(s, i) for s, i, lab in scored if lab != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 100])
def test_hard_negatives_equal_scoring_every_row(spark, monkeypatch, block):
    rng = np.random.default_rng(11)
    rows = []
    common = [float(np.float32(x)) for x in rng.normal(size=6)]
    for i in range(-50, 900):
        vector = common if i % 4 == 0 else [float(np.float32(x)) for x in rng.normal(size=rng.choice([6, 6, 6, 4]))]
        rows.append((i, vector, int(rng.integers(0, 4))))
    rows[60:68] = [(10, None, 1), (11, [1.0, None], 1), (12, [float("nan")] * 6, 1), (13, [float("inf")] * 6, 2), (14, common, None),
                   (50, [0.0] * 6, 1), (100, [], 1), (15, [0.0] * 6, 2)]
    rows += rows[:40]  # repeated rows
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 8192 if block > 1000 else 7)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows)
    assert hard_negatives.mine_hard_negatives(df.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_search_stops_before_it_has_seen_all_rows():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-99, 99, (20_000, 3))
    lists = hard_negatives.SortedDimensions(np.arange(20_000), vectors)

    class Counted(np.ndarray):
        scored = 0

        def __getitem__(self, at):
            Counted.scored += len(at)
            return np.asarray(self)[at]

    lists.vectors = vectors.view(Counted)
    anchor = np.array([50, -60, 9])
    (best,) = lists.best(anchor, np.ones(20_000, bool), [(-np.inf, np.inf)], 4)
    plain = sorted(zip(-(vectors @ anchor), range(20_000), strict=True))[:4]
    assert best == [(-s, i) for s, i in plain] and Counted.scored < 15_000
