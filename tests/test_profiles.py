"""Small inputs for vector sums, counts, distinct values, top-k, total order and gaps."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from topuplens.operators import profile as pf
from topuplens.operators import ranking as rk

VALUES = [1, 4, 1, 32, 2, 6, 4, 2, 69, 9, 4, 185, 2]


@pytest.fixture()
def xs(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "x long")


def test_vector_sum_truncates_to_shortest(spark):
    df = spark.createDataFrame(
        [("x", [1, 2, 3])] * 3 + [("y", [1, 2, 3]), ("z", [1, 2, 3]), ("z", [10, 20]), ("w", [])],
        "key string, v array<long>",
    )
    got = {r["key"]: r["sums"] for r in pf.vector_sum(df, ["key"], "v").collect()}
    assert got == {"x": [3, 6, 9], "y": [1, 2, 3], "z": [11, 22], "w": []}


def test_capped_counts(spark, xs):
    got = {r["x"]: r["count"] for r in pf.capped_counts(xs.unionByName(spark.createDataFrame([(4,)], "x long")), "x").collect()}
    assert got[4] == 3 and got[2] == 3 and got[1] == 2 and got[185] == 1


def test_distinct_values_ascending(xs):
    assert [r["x"] for r in pf.distinct_values(xs, "x").collect()] == [1, 2, 4, 6, 9, 32, 69, 185]


def test_singleton_values(xs):
    assert sorted(r["x"] for r in pf.singleton_values(xs, "x").collect()) == [6, 9, 32, 69, 185]


def test_top_two_per_month(spark):
    df = spark.createDataFrame(
        [(2019, 1, 2, 6), (2019, 1, 3, 4), (2019, 1, 4, 6), (2019, 2, 1, 3), (2019, 2, 6, 6), (2019, 2, 6, 9)],
        "year int, month int, day int, value int",
    )
    top = rk.top_k_per_group(df, ["year", "month"], [F.desc("value"), F.desc("day")], 2)
    got = sorted((r["month"], r["day"], r["value"], r["rank"]) for r in top.collect())
    assert got == [(1, 2, 6, 2), (1, 4, 6, 1), (2, 6, 6, 2), (2, 6, 9, 1)]


def test_top_k_plans_a_group_limit(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = rk.top_k_per_group(df, ["g"], [F.desc("v")], 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_sort_rows_positions(spark):
    df = spark.createDataFrame([(v,) for v in [2, 1, 4, 3, 6, 5, 8, 7]], "x long").repartition(3)
    out = rk.sort_rows(df, ["x"]).collect()
    assert sorted((r["pos"], r["x"]) for r in out) == [(i, i) for i in range(1, 9)]


def test_sort_rows_is_stable_with_tiebreak(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, i long").repartition(4)
    out = sorted((r["pos"], r["k"], r["i"]) for r in rk.sort_rows(df, ["k", "i"]).collect())
    assert [(k, i) for _, k, i in out] == sorted(rows)
    assert [p for p, _, _ in out] == list(range(1, 501))


def test_max_gap_sample(spark):
    df = spark.createDataFrame([(v,) for v in [3, 4, 7, 83, 54, 22, 34, 36]], "x long")
    assert pf.max_gap(df, "x").first()["gap"] == 29


def test_max_gap_edges(spark):
    assert pf.max_gap(spark.createDataFrame([(5,)], "x long"), "x").first()["gap"] is None
    assert pf.max_gap(spark.createDataFrame([], "x long"), "x").first()["gap"] is None
    assert pf.max_gap(spark.createDataFrame([(5,), (5,)], "x long"), "x").first()["gap"] == 0


def test_max_gap_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), rng.randint(0, 10_000)) for _ in range(3000)]
    rows += [("a", 777)] * 200 + [("d", 1)]
    df = spark.createDataFrame(rows, "k string, x long").repartition(5)
    got = {r["k"]: r["gap"] for r in pf.max_gap(df, "x", keys=["k"]).collect()}
    for k in "abcd":
        vals = sorted(x for kk, x in rows if kk == k)
        want = max((b - a for a, b in zip(vals, vals[1:])), default=None)
        assert got[k] == want
    whole = sorted(x for _, x in rows)
    assert pf.max_gap(df, "x").first()["gap"] == max(b - a for a, b in zip(whole, whole[1:]))
