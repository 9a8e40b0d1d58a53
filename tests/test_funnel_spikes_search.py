"""Hand-computed order funnel, failure spikes, phone retention and ranked search; all rows are made up."""

from __future__ import annotations

import datetime as dt
from math import log, sqrt

import builders
import pytest

from topuplens.operators.orders import order_funnel
from topuplens.operators.phones import phone_retention
from topuplens.operators.ranked_search import ranked_search
from topuplens.operators.spikes import failure_spikes

DOCS = "collection string, doc_type string, doc_key string, title string, content string"
SEARCHES = "search_id long, kind string, fields array<string>, terms array<string>"


def test_phones_that_come_back(spark):
    rows = [("p", "2031-05-04 23:59:59.999", True),  # a Sunday
            ("p", "2031-05-05", True), ("p", "2031-05-05", True), ("p", "2031-05-25 23:00:00", True),
            ("q", "2031-04-28", True), ("q", "2031-05-12", False),
            ("r", "2031-04-30", False), ("r", "2031-05-11", True), (None, "2031-05-05", True)]
    facts = spark.createDataFrame([(p, dt.datetime.fromisoformat(t), ok) for p, t, ok in rows],
                                  "phoneno string, event_time timestamp, success boolean")
    assert sorted(tuple(r) for r in phone_retention(facts).collect()) == [
        ("2031-04-28", 0, 2, 2), ("2031-04-28", 1, 2, 1), ("2031-04-28", 3, 2, 1), ("2031-05-05", 0, 1, 1)]


def test_how_far_orders_get(spark):
    def event(offset, order, second, service, ok=True, code="280"):
        return "t", 0, offset, order, dt.datetime(2031, 5, 2, 10, 0, second), service, ok, "2031-05-02", 1, code

    events = spark.createDataFrame([
        event(1, "a", 0, "makeNewOrder"), event(2, "a", 2, "sendPayReq"), event(3, "a", 9, "sendPayReq"),
        event(4, "a", 3, "payNotifyReq", ok=False), event(5, "a", 4, "sendRechargeReq", code="100"),
        # Topped up before it was asked for; another service neither counts nor gives the region.
        event(6, "b", 1, "reChargeNotifyReq"), event(7, "b", 3, "sendRechargeReq"), event(8, "b", 0, "refundNotifyReq", code="100"),
        event(9, "c", 0, "makeNewOrder", ok=False), event(0, "d", 0, "refundNotifyReq"),
        # At the same time, the smaller offset gives the region.
        event(11, "e", 5, "sendPayReq", code="280"), event(10, "e", 5, "makeNewOrder", code="?"),
    ], "topic string, partition int, offset long, orderId string, event_time timestamp, service string, ok boolean, "
       "date string, fee long, provinceCode string")
    got = order_funnel(events, builders.provinces(spark)).collect()
    assert {(r.province, r.step): tuple(r)[3:] for r in got} == {
        ("四川", "makeNewOrder"): (3, 1, 0, 0, 0), ("四川", "sendPayReq"): (3, 1, 0, 1, 2000),
        ("四川", "payNotifyReq"): (3, 0, 0, 0, 0), ("四川", "sendRechargeReq"): (3, 2, 1, 0, 0),
        ("四川", "reChargeNotifyReq"): (3, 1, 1, 1, -2000),
        ("未知", "makeNewOrder"): (1, 1, 0, 0, 0), ("未知", "sendPayReq"): (1, 1, 1, 1, 0),
        ("未知", "payNotifyReq"): (1, 0, 0, 0, 0), ("未知", "sendRechargeReq"): (1, 0, 0, 0, 0),
        ("未知", "reChargeNotifyReq"): (1, 0, 0, 0, 0)}
    assert {r.date for r in got} == {"2031-05-02"}


def test_failures_far_above_the_week_before(spark):
    def hour(province, day, hour, orders, failures):
        return [(f"2031-05-{day:02}", f"{hour:02}", province, i >= failures) for i in range(orders)]

    facts = spark.createDataFrame(
        hour("exactly three", 1, 5, 36, 0) + hour("exactly three", 8, 5, 36, 8)
        + hour("above", 1, 5, 36, 0) + hour("above", 8, 5, 36, 9)
        + hour("too long ago", 1, 4, 36, 0) + hour("too long ago", 8, 5, 36, 9)
        + hour("better", 1, 5, 36, 30) + hour("better", 1, 6, 36, 0)
        + hour("all fail", 1, 5, 9, 9) + hour("all fail", 1, 6, 9, 9) + hour("none fails", 1, 5, 9, 0) + hour("none fails", 1, 6, 9, 0),
        "date string, hour string, province string, success boolean")
    [spike] = failure_spikes(facts).collect()
    assert tuple(spike)[:7] == ("2031-05-08", "05", "above", 36, 9, 36, 0)
    assert spike.score == pytest.approx(0.25 / sqrt(0.125 * 0.875 / 18))


def test_most_relevant_documents_first(spark):
    docs = spark.createDataFrame([
        ("c", "t", "1", "Spark spark", "data"), ("c", "t", "2", "spark", "x y"), ("c", "t", "3", "data", "spark"),
        ("c", "t", "3", "data", "spark"), ("c", "t", "4", None, "")], DOCS)
    both = ["title", "content"]
    searches = spark.createDataFrame([
        (1, "text", both, ["Spark", "data spark"]), (2, "all_terms", both, ["spark", "data"]),
        (3, "term", ["title"], ["spark", "data"]), (4, "all_terms", both, ["x", "y", "x"]),
        (5, "term", both, ["Spark"]), (6, "wildcard", both, ["spark"]), (7, "text", both, [])], SEARCHES)
    in_one, in_two = (1 + log(4 / 2)) ** 2, (1 + log(4 / 3)) ** 2  # a token of three of the four documents weighs 1
    want = [(1, 1, "3", (1 + in_two) / sqrt(2)), (1, 2, "1", (sqrt(2) + in_two) / sqrt(3)), (1, 3, "2", 0.5 / sqrt(3)),
            (3, 1, "1", in_two), (3, 2, "2", in_two), (4, 1, "2", 2 * in_one / sqrt(3))]
    got = sorted((r.search_id, r.rank, r.doc_key, r.score) for r in ranked_search(docs, searches).collect())
    assert got == [(search, rank, key, round(score, 6)) for search, rank, key, score in want]
    assert [r.doc_key for r in ranked_search(docs, searches, k=1).where("search_id = 1").collect()] == ["3"]
