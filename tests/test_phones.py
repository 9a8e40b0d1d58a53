"""Hand-computed phones, payers, outages, index and refresh; all records are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest
import support
from pyspark.sql import functions as F

from topuplens.operators import phones
from topuplens.operators.groups import connected_groups, payer_phone_groups
from topuplens.operators.outages import longest_outages
from topuplens.operators.token_index import read_token_index, search_index, token_frequencies, write_token_index
from topuplens.sinks.tables import publish_facts, read_facts, refresh_facts

FACT = "phoneno string, orderId string, event_time timestamp, date string, province string, success boolean, requested_fee long"


def phone_facts(spark, rows):
    made = []
    for phone, order, time, success, fee in rows:
        t = dt.datetime.fromisoformat(f"2031-05-{time}")
        made.append((phone, order, t, str(t.date()), "四川", success, fee))
    return spark.createDataFrame(made, FACT)


def test_repeats_within_an_hour(spark):
    facts = phone_facts(spark, [
        ("p", "1", "02 05:30:00", True, 1), ("p", "1", "02 05:10:00", True, 1), ("p", "1", "02 05:00:00", False, 1),  # at 05:10
        ("p", "2", "02 06:10:00", True, 1),  # an hour later, beyond a bucket's end
        ("p", "3", "02 06:10:00", True, 1), ("p", "4", "02 07:10:00.001", True, 1),  # a millisecond more than an hour
        ("p", "5", "02 07:00:00", False, 1),
        ("q", "1", "02 05:00:00", True, 1), ("q", "2", "02 06:00:00.000001", True, 1),
        (None, "9", "02 05:00:00", True, 1), ("q", None, "02 05:00:01", True, 1)])
    assert [tuple(r) for r in phones.repeat_topups(phones.phone_orders(facts)).collect()] == [("p", 4, 2, 3, 1)]


def test_busy_phone_is_spread_over_tasks(spark):
    # One phone every 20 minutes for 100 days.
    facts = spark.range(7200).select(
        F.lit("p").alias("phoneno"), F.col("id").cast("string").alias("orderId"),
        F.timestamp_seconds(F.col("id") * 1200).alias("event_time"), F.lit("d").alias("date"), F.lit("x").alias("province"),
        F.lit(True).alias("success"), F.lit(1).cast("long").alias("requested_fee"))
    assert [tuple(r) for r in phones.repeat_topups(phones.phone_orders(facts)).collect()] == [("p", 7200, 7199, 4, 0)]
    plan = phones.repeat_topups(phones.phone_orders(phone_facts(spark, [("p", "1", "02 05:30:00", True, 1)])))
    assert re.search(r"windowspecdefinition\(phoneno#\d+, bucket#", plan._jdf.queryExecution().optimizedPlan().toString())


def test_lost_topups_have_a_day_to_recover(spark):
    facts = phone_facts(spark, [
        ("p", "1", "02 10:00:00", False, 5), ("p", "2", "03 10:00:00", True, 9),  # a day later to the microsecond
        ("p", "3", "02 09:59:59.999999", False, 7),
        ("q", "1", "02 10:00:00", False, 3), ("q", "2", "02 10:00:00", True, 3),  # at once
        ("r", "1", "02 10:00:00", True, 3), ("r", "2", "02 10:00:01", False, 4), ("r", "2", "02 23:00:00", False, 100)])
    got = {(r.phoneno, r.orderId): r.recovered for r in phones.failed_orders(facts).collect()}
    assert got == {("p", "1"): True, ("p", "3"): False, ("q", "1"): True, ("r", "2"): False}
    assert [tuple(r) for r in phones.lost_topups(facts).collect()] == [("2031-05-02", "四川", 4, 2, 2, 11)]


def test_groups_of_long_chains_and_busy_phones(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(300)]
    star = [("hub", f"s{i:05}") for i in range(3000)] + [("s00001", "a")]
    links = spark.createDataFrame([*chain, *star, ("x", "x")], "a string, b string")
    found = {r["node"]: r["group"] for r in connected_groups(links).collect()}
    assert found == {f"c{i:04}": "c0000" for i in range(1, 301)} | {"hub": "a"} | {f"s{i:05}": "a" for i in range(3000)}


def test_payers_and_their_phones(spark):
    rows = [("1", "2", True), ("3", "2", True), ("4", "5", False), ("6", "6", True), (None, "7", True), ("8", "9", True), ("9", "8", True)]
    facts = spark.createDataFrame(rows, "payPhoneNo string, phoneno string, success boolean")
    assert sorted(tuple(r) for r in payer_phone_groups(facts).collect()) == [
        ("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("8", "8", 2), ("9", "8", 2)]


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_longest_outage_over_many_tasks(spark, partitions):
    def rows(gateway, marks, start=0):
        # One fact a second; F fails and S succeeds.
        return [(gateway, dt.datetime(2031, 5, 2) + dt.timedelta(seconds=start + i), "t", 0, start + i, m == "S") for i, m in enumerate(marks)]

    made = rows("bank", "S" + "F" * 40 + "S" + "F" * 39) + rows("tie", "FFSFFSF") + rows("fine", "SSS") + rows(None, "F" * 500)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    facts = spark.createDataFrame(made, "gateway_id string, event_time timestamp, topic string, partition int, offset long, success boolean")
    got = {r.institution: (r.failures, r.first_failure.second, (r.last_failure - r.first_failure).seconds) for r in longest_outages(facts).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {"bank": (40, 1, 39), "tie": (2, 0, 1), "未知": (500, 0, 499)}


def test_exact_search_reads_the_index_alone(spark, scratch):
    docs = spark.createDataFrame(
        [("shop", "book", "1", "Spark 源码", "spark, Spark!", 1), ("blog", "book", "1", "x", "Spark", 1), ("blog", "book", "2", None, "", 1)],
        "collection string, doc_type string, doc_key string, title string, content string, version long")
    write_token_index(docs, f"{scratch}/index")
    index = read_token_index(spark, f"{scratch}/index")
    hits = search_index(index, "content", "spark")
    assert sorted(tuple(r) for r in hits.collect()) == [("blog", "book", "1"), ("shop", "book", "1")]
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(token,spark)" in plan and plan.count("Scan") == 1
    got = {(r.field, r.token): (r.documents, r.occurrences) for r in token_frequencies(index).collect()}
    assert got == {("title", "spark"): (1, 1), ("title", "源"): (1, 1), ("title", "码"): (1, 1), ("title", "x"): (1, 1), ("content", "spark"): (2, 3)}


def test_refresh_adds_what_is_new_once(spark, scratch):
    def facts(rows):
        made = [("t", 0, o, dt.datetime(2031, 5, int(day)), f"2031-05-{day}", "00", "00", province, fee > 0, abs(fee), max(fee, 0), 0)
                for o, day, province, fee in rows]
        from topuplens.sinks.tables import FACT_SCHEMA_DDL
        return spark.createDataFrame(made, FACT_SCHEMA_DDL)

    publish_facts(facts([(0, "02", "四川", 10), (1, "02", "北京", 5), (2, "03", "四川", 7)]), f"{scratch}/facts")
    delivery = facts([(1, "02", "北京", 5), (3, "02", "四川", -9), (4, "04", "四川", 1)])
    changed = sorted(tuple(r) for r in refresh_facts(delivery, f"{scratch}/facts").collect())
    assert changed == [("2031-05-02", "北京", 1, 1, 5, 5), ("2031-05-02", "四川", 1, 2, 10, 10), ("2031-05-04", "四川", 0, 1, 0, 1)]
    stored = support.rows_of(read_facts(spark, f"{scratch}/facts"))
    assert len(stored) == 5
    again = refresh_facts(delivery, f"{scratch}/facts")
    assert all(r.orders_before == r.orders_after and r.fee_before == r.fee_after for r in again.collect())
    assert support.same_rows(support.rows_of(read_facts(spark, f"{scratch}/facts")), stored)[0]
