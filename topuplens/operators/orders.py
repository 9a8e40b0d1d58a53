"""Orders put together from the log lines of all services that they pass through.

An order's lines arrive in any order and more than once.  Its state is therefore made of
minima and maxima only: states of any parts of the log merge into the same state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.timefmt import compact_date, compact_timestamp
from topuplens.functions.values import parse_amount
from topuplens.operators.dims import decode_codes
from topuplens.operators.records import evaluate_once, is_json_object, parsed_log
from topuplens.schema import NOTIFY_SERVICE, RECORD_KEY, SUCCESS_CODE

PAYMENT_SERVICE, REFUND_SERVICE = "payNotifyReq", "refundNotifyReq"
# The way of an order from its creation to the top-up.
FUNNEL_STEPS = ("makeNewOrder", "sendPayReq", PAYMENT_SERVICE, "sendRechargeReq", NOTIFY_SERVICE)
FUNNEL_MEASURES = ("passed", "ended", "timed", "wait_ms")
REQUIRED = ("orderId", "serviceName", "bussinessRst", "requestId")

# How each column of an order's state merges.
STATE = {"started": F.min, "last": F.max, "payment": F.min, "topped_up_at": F.min, "refunded_at": F.min}


def order_events(records: DataFrame) -> DataFrame:
    """Log lines that name an order, a service, a result and a real request time."""
    parsed = evaluate_once(records, RECORD_KEY, log=parsed_log(F.col("value"), (*REQUIRED, "chargefee", "provinceCode")))
    log = F.col("log")
    named = reduce(lambda a, b: a & b, [log[f].isNotNull() for f in REQUIRED])
    events = parsed.where(is_json_object(log) & named).select(
        *RECORD_KEY, log["orderId"].alias("orderId"), compact_timestamp(log["requestId"]).alias("event_time"),
        log["serviceName"].alias("service"), (log["bussinessRst"] == SUCCESS_CODE).alias("ok"),
        compact_date(log["requestId"]).alias("date"), parse_amount(log["chargefee"]).alias("fee"),
        log["provinceCode"].alias("provinceCode"))
    return events.where(F.col("event_time").isNotNull())


def order_states(events: DataFrame) -> DataFrame:
    """One state per order.

    started; ``last``, the latest event with its service and outcome; ``payment``, the
    earliest successful one with its date, fee and region code; topped_up_at and
    refunded_at, the earliest successes.  Equal times go by record identity.
    """
    def succeeded(service: str, value: Column) -> Column:
        return F.when(F.col("ok") & (F.col("service") == service), value)

    place = ("event_time", *RECORD_KEY)
    return events.select(
        "orderId", F.col("event_time").alias("started"), F.struct(*place, "service", "ok").alias("last"),
        succeeded(PAYMENT_SERVICE, F.struct(*place, "date", "fee", "provinceCode")).alias("payment"),
        succeeded(NOTIFY_SERVICE, F.col("event_time")).alias("topped_up_at"),
        succeeded(REFUND_SERVICE, F.col("event_time")).alias("refunded_at"),
    ).transform(merge_order_states)


def merge_order_states(states: DataFrame) -> DataFrame:
    """States of the same order made one."""
    return states.groupBy("orderId").agg(*[merge(name).alias(name) for name, merge in STATE.items()])


def order_status(states: DataFrame) -> DataFrame:
    """Where each order stands: its last step, and whether it was paid, topped up and refunded."""
    return states.select(
        "orderId", "started", F.col("last.event_time").alias("last_time"), F.col("last.service").alias("last_service"),
        F.col("last.ok").alias("last_ok"), F.col("payment").isNotNull().alias("paid"),
        F.col("topped_up_at").isNotNull().alias("topped_up"), F.col("refunded_at").isNotNull().alias("refunded"))


def overdue_topups(states: DataFrame, limit: str = "10 minutes") -> DataFrame:
    """Paid orders without a successful top-up up to ``limit`` after the payment.

    Time passes with the latest event of any order.
    """
    due = F.col("payment.event_time") + F.expr(f"INTERVAL {limit}")
    now = states.agg(F.max("last.event_time").alias("now"))
    overdue = states.where(F.col("payment").isNotNull() & (F.col("topped_up_at").isNull() | (F.col("topped_up_at") > due)))
    return overdue.join(F.broadcast(now), F.col("now") > due).select(
        "orderId", F.col("payment.event_time").alias("paid_at"), F.col("payment.fee").alias("fee"), "topped_up_at", "refunded_at")


def settled_payments(states: DataFrame, provinces: DataFrame) -> DataFrame:
    """Paid orders with the day, region and fee of their payment, and whether they were topped up and refunded."""
    paid = states.where(F.col("payment").isNotNull()).select(
        "orderId", "payment.date", "payment.fee", "payment.provinceCode",
        F.col("topped_up_at").isNotNull().alias("topped_up"), F.col("refunded_at").isNotNull().alias("refunded"))
    return decode_codes(paid, "provinceCode", provinces, "province").drop("provinceCode")


def payment_settlement(settled: DataFrame) -> DataFrame:
    """Per day and region: paid orders by what became of them, and the fee of those that got nothing."""
    topped, refunded = F.col("topped_up"), F.col("refunded")
    return settled.groupBy("date", "province").agg(
        F.count(F.lit(1)).alias("paid"), F.count_if(topped & ~refunded).alias("topped_up"),
        F.count_if(refunded & ~topped).alias("refunded"), F.count_if(topped & refunded).alias("both"),
        F.count_if(~topped & ~refunded).alias("neither"),
        F.coalesce(F.sum(F.when(~topped & ~refunded, F.col("fee"))), F.lit(0).cast("long")).alias("owed_fee"))


def order_funnel(events: DataFrame, provinces: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per day and region of an order's earliest event, one row for each step.

    orders: all orders; passed: those with a success of the step; ended: those for which it is
    the last step passed, even where earlier ones are missing; timed and wait_ms: orders that
    passed this step and the one before, and the time between both successes.
    """
    def at(i: int) -> Column:
        return F.col(f"step_{i}")

    def measures(i: int) -> list[Column]:
        ended = reduce(lambda a, b: a & b, [at(j).isNull() for j in range(i + 1, len(steps))], at(i).isNotNull())
        wait = at(i) - at(i - 1) if i else F.lit(None).cast("long")
        return [F.count(at(i)).alias(f"passed_{i}"), F.count_if(ended).alias(f"ended_{i}"),
                F.count(wait).alias(f"timed_{i}"), F.coalesce(F.sum(wait), F.lit(0).cast("long")).alias(f"wait_ms_{i}")]

    first = F.min(F.struct("event_time", *RECORD_KEY, "date", "provinceCode")).alias("first")
    passed = [F.min(F.when(F.col("ok") & (F.col("service") == step), F.unix_millis("event_time"))).alias(f"step_{i}")
              for i, step in enumerate(steps)]
    orders = events.where(F.col("service").isin(*steps)).groupBy("orderId").agg(first, *passed)
    placed = decode_codes(orders.select("first.date", "first.provinceCode", *[at(i) for i in range(len(steps))]),
                          "provinceCode", provinces, "province")
    totals = placed.groupBy("date", "province").agg(
        F.count(F.lit(1)).alias("orders"), *[column for i in range(len(steps)) for column in measures(i)])
    rows = [F.struct(F.lit(step).alias("step"), "orders", *[F.col(f"{name}_{i}").alias(name) for name in FUNNEL_MEASURES])
            for i, step in enumerate(steps)]
    return totals.select("date", "province", F.inline(F.array(*rows)))
