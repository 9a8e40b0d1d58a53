"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topuplens.plans import reports

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_latency_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    tables = str(data_root / scale)
    approx = {(r["date"], r["province"]): r for r in reports.latency_quantiles_approx(spark, tables).collect()}
    facts = reports.load_facts(spark, tables).where(F.col("success") & F.col("latency_ms").isNotNull())
    groups: dict = {}
    for r in facts.select("date", "province", "latency_ms").collect():
        groups.setdefault((r["date"], r["province"]), []).append(r["latency_ms"])
    assert set(groups) == set(approx)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        row = approx[key]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = row[col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            # Some rank the value holds lies within 1% of n of the exact rank (at least one row).
            assert lo - max(0.01 * n, 1) <= target <= hi + max(0.01 * n, 1), (key, col)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_phones_within_two_percent(spark, data_root, scale):
    tables = str(data_root / scale)
    approx = {r["date"]: r["phones"] for r in reports.daily_distinct_phones_approx(spark, tables).collect()}
    facts = reports.load_facts(spark, tables, extra_fields=["phoneno"]).where(F.col("phoneno").isNotNull())
    exact = {r["date"]: r["n"] for r in facts.groupBy("date").agg(F.countDistinct("phoneno").alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.02 * n, (d, approx[d], n)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_p95_within_one_percent_of_rank(spark, data_root, scale):
    tables = str(data_root / scale)
    groups: dict = {}
    facts = reports.load_facts(spark, tables).where(F.col("success") & F.col("latency_ms").isNotNull())
    for r in facts.select("date", "hour", "province", "latency_ms").collect():
        groups.setdefault(tuple(r)[:3], []).append(r["latency_ms"])
    got = {tuple(r)[:3]: (r["n"], r["p95"]) for r in reports.province_hourly_latency_p95(spark, tables).collect()}
    assert {k: len(v) for k, v in groups.items()} == {k: n for k, (n, _) in got.items()}
    for key, vals in groups.items():
        n, v = got[key]
        slack = 1 + 0.01 * n
        assert v in vals
        assert sum(x < v for x in vals) + 1 - slack <= 0.95 * n <= sum(x <= v for x in vals) + slack, key
