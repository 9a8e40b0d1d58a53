"""Hand-computed results on the eight-line golden log and dirty edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import builders as B
from topuplens.operators import facts as fx
from topuplens.operators import ranking as rk
from topuplens.operators import records as rx
from topuplens.operators import reports as rp

D12, D13 = "2017-04-12", "2017-04-13"


@pytest.fixture()
def facts(spark):
    return fx.build_facts(B.golden_records(spark), B.provinces(spark))


def _set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latency_and_fee_by_outcome(facts):
    rows = sorted(facts.collect(), key=lambda r: r["offset"])
    assert [r["latency_ms"] for r in rows] == [19883, 500, 0, 1001, 0, 750, 3000]
    assert [r["fee"] for r in rows] == [1000, 5000, 0, 2000, 0, 10000, 3000]
    assert [r["requested_fee"] for r in rows] == [1000, 5000, 3000, 2000, 2000, 10000, 3000]


def test_payment_kind(spark):
    kinds = rx.payment_kinds(B.golden_records(spark))
    assert [r["kind"] for r in kinds.orderBy("offset").collect()] == [2, 1, 2, 3, 2, 2, 2, 3]


def test_daily_overview(facts):
    got = _set(rp.daily_overview(facts), "date", "orders", "successes", "fee", "latency_ms", "difftime")
    assert got == [(D12, 6, 4, 18000, 22134, 22), (D13, 1, 1, 3000, 3000, 3)]


def test_hourly_order_trend(facts):
    got = _set(rp.hourly_order_trend(facts), "date", "hour", "orders", "successes")
    assert got == [(D12, "03", 4, 3), (D12, "04", 1, 0), (D12, "23", 1, 1), (D13, "00", 1, 1)]


def test_province_hourly_failures(facts):
    got = _set(rp.province_hourly_failures(facts), "date", "hour", "province", "failures")
    assert got == sorted([(D12, "03", "四川", 1), (D12, "04", "北京", 1)])


def test_hourly_revenue(facts):
    got = _set(rp.hourly_revenue(facts), "date", "hour", "successes", "fee")
    assert got == [(D12, "03", 3, 8000), (D12, "23", 1, 10000), (D13, "00", 1, 3000)]


def test_success_and_failure_ratios(facts):
    assert _set(rp.province_success_ratio(facts), "date", "province", "orders", "ratio") == sorted(
        [(D12, "四川", 3, 0.7), (D12, "北京", 2, 0.5), (D12, "未知", 1, 1.0), (D13, "广东", 1, 1.0)])
    assert _set(rp.province_failure_ratio(facts), "date", "province", "failures", "ratio") == sorted(
        [(D12, "四川", 1, 0.33), (D12, "北京", 1, 0.5), (D12, "未知", 0, 0.0), (D13, "广东", 0, 0.0)])


def test_revenue_by_hour_and_minute(facts):
    assert _set(rp.province_hourly_revenue(facts), "date", "hour", "province", "fee", "successes") == sorted(
        [(D12, "03", "四川", 6000, 2), (D12, "03", "北京", 2000, 1), (D12, "23", "未知", 10000, 1),
         (D13, "00", "广东", 3000, 1)])
    assert _set(rp.province_minute_revenue(facts), "date", "hour", "minute", "province", "fee") == sorted(
        [(D12, "03", "00", "四川", 6000), (D12, "03", "59", "北京", 2000), (D12, "23", "59", "未知", 10000),
         (D13, "00", "00", "广东", 3000)])


def test_top_region_by_orders_and_by_name(facts):
    assert _set(rk.province_top10(facts, k=1), "date", "province") == [(D12, "四川"), (D13, "广东")]
    assert _set(rk.province_top10(facts, k=1, by="name"), "date", "province") == [(D12, "未知"), (D13, "广东")]


def test_counters(facts):
    rows = rp.counter_rows(rp.daily_overview(facts), rp.hourly_order_trend(facts))
    one = {r["field"]: r["value"] for r in rows.where(F.col("key") == f"one+{D12}").collect()}
    assert one == {"difftime": 22, "fee": 18000, "successnum": 4, "sum": 6}
    two = {r["field"]: r["value"] for r in rows.where(F.col("key") == f"two+{D12}").collect()}
    assert two["03successnum"] == 3 and two["03sum"] == 4 and two["04successnum"] == 0


def test_invariants(facts):
    minute = rp.province_minute_revenue(facts).agg(F.sum("fee"), F.sum("successes")).first()
    hourly = rp.province_hourly_revenue(facts).agg(F.sum("fee"), F.sum("successes")).first()
    total = rp.hourly_revenue(facts).agg(F.sum("fee"), F.sum("successes")).first()
    overview = rp.daily_overview(facts).agg(F.sum("fee"), F.sum("successes")).first()
    assert tuple(minute) == tuple(hourly) == (total[0], total[1]) == tuple(overview)
    fails = rp.province_hourly_failures(facts).agg(F.sum("failures")).first()[0]
    assert fails == rp.province_failure_ratio(facts).agg(F.sum("failures")).first()[0]


# Deliberately broken log lines, made up for this test.
BAD = [
    ("{bad", "bad_json"),
    ("", "bad_json"),
    ("[]", "bad_json"),
    (B.log_line("20170412030020010", B.ABSENT, B.ABSENT, "0000", "1000", "280"), "no_service"),
    (B.log_line("20170412030020010", B.ABSENT, "reChargeNotifyReq", B.ABSENT, "1000", "280"), "no_result"),
    (B.log_line("2017041203002001", B.ABSENT, "reChargeNotifyReq", "0000", "1000", "280", serial=""), "bad_request_id"),
    (B.log_line("20170231030020010", B.ABSENT, "reChargeNotifyReq", "0000", "1000", "280"), "bad_time"),
    (B.log_line("20170412030020010", B.ABSENT, "reChargeNotifyReq", "0000", "10.5", "280"), "bad_fee"),
    (B.log_line("20170412030020010", B.ABSENT, "reChargeNotifyReq", "0000", "１０", "280"), "bad_fee"),
    (B.log_line("20170412030020010", B.ABSENT, "rechargeNotifyReq", "0000", "1000", "280"), None),
]


def test_rejects_have_one_reason_each(spark):
    recs = B.records(spark, [v for v, _ in BAD] + [None])
    got = {r["offset"]: r["reason"] for r in fx.rejects(recs).collect()}
    want = {i: reason for i, (_, reason) in enumerate(BAD) if reason}
    want[len(BAD)] = "bad_json"
    assert got == want
    assert fx.build_facts(recs, B.provinces(spark)).count() == 0


def test_success_without_end_time_counts_with_null_latency(spark):
    recs = B.records(spark, [B.log_line("20170412030020010", B.ABSENT, "reChargeNotifyReq", "0000", " 1000 ", "280")])
    row = fx.build_facts(recs, B.provinces(spark)).first()
    assert row["success"] and row["fee"] == 1000 and row["latency_ms"] is None


def test_fee_sums_do_not_wrap(spark):
    line = B.log_line("20170412030020010", "20170412030021010", "reChargeNotifyReq", "0000", "2000000000", "280")
    facts = fx.build_facts(B.records(spark, [line, line]), B.provinces(spark))
    assert rp.hourly_revenue(facts).first()["fee"] == 4_000_000_000


def test_rounding_half_up(spark):
    fail = B.log_line("20170412030020010", "20170412030021010", "reChargeNotifyReq", "9999", "10", "280")
    ok = B.log_line("20170412030020010", "20170412030021010", "reChargeNotifyReq", "0000", "10", "280")
    facts = fx.build_facts(B.records(spark, [fail] * 23 + [ok] * 17), B.provinces(spark))
    assert rp.province_failure_ratio(facts).first()["ratio"] == 0.58
    facts = fx.build_facts(B.records(spark, [ok] + [fail] * 3), B.provinces(spark))
    assert rp.province_success_ratio(facts).first()["ratio"] == 0.3


def test_identity_is_three_columns(spark):
    line = B.log_line("20170412030020010", "20170412030021010", "reChargeNotifyReq", "0000", "10", "280")
    recs = (
        B.records(spark, [line], partition=1, start=11)
        .unionByName(B.records(spark, [line], partition=11, start=1))
        .unionByName(B.records(spark, [line], partition=1, start=11))  # a redelivered copy
        .unionByName(B.records(spark, [line], partition=1, start=12))  # same payload, new offset
    )
    assert fx.build_facts(recs, B.provinces(spark)).count() == 3


def test_second_sixty_is_no_time_and_newline_no_amount(spark):
    from pyspark.sql import functions as F

    from topuplens.functions.timefmt import compact_timestamp
    from topuplens.functions.values import parse_amount

    rows = spark.createDataFrame([("20170412030060000", "100\n"), ("20170412030059000", " 100 ")], "t string, fee string")
    got = rows.select(compact_timestamp(F.col("t")).isNull(), parse_amount(F.col("fee"))).collect()
    assert [tuple(r) for r in got] == [(True, None), (False, 100)]


def test_only_whole_objects_with_text_fields_count(spark):
    # Made-up values: each but the first is not one JSON object, or holds a field that is no text.
    good = '{"chargefee": "1", "gateway_id": null}'
    bad = [f"{good} junk", f"{good}, {good}", f"{good}]", f"{good}}}", "null", '"x"', "{bad", ""]
    odd_fields = ['{"chargefee": 10}', '{"chargefee": {"a": "1"}}', '{"chargefee": true}', "{}"]
    recs = B.records(spark, [good] + bad + odd_fields)
    lines = {r["offset"]: (r["corrupt"], r["chargefee"]) for r in rx.log_lines(recs).collect()}
    want = [(False, "1")] + [(True, None)] * len(bad) + [(False, None)] * len(odd_fields)
    assert [lines[i] for i in range(len(want))] == want
    kinds = {r["offset"]: r["kind"] for r in rx.payment_kinds(recs).collect()}
    assert kinds == {0: 2} | {i: 3 for i in range(1 + len(bad), len(want))}


def test_only_one_whole_object_is_a_log_line(spark):
    # Made-up lines; the bad ones close or extend the array that the check puts around a line.
    good = ['{"serviceName":"a"}', '  {"serviceName":"a","retMsg":"]}, {"}\n ', '{"serviceName":"a","x":[{}]}']
    bad = ['{"serviceName":"a"},{}] junk', '{"serviceName":"a"},{}]}', '{"serviceName":"a"},{}],[{}', '{"serviceName":"a"}]',
           '{"serviceName":"a"} x', '{"serviceName":"a"},{"b":1}', "[]", "null", "", "{bad", None]
    rows = rx.log_lines(B.records(spark, good + bad)).orderBy("offset").collect()
    assert [r["serviceName"] for r in rows] == ["a"] * len(good) + [None] * len(bad)
    assert [r["corrupt"] for r in rows] == [False] * len(good) + [True] * len(bad)
