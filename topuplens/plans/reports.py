"""Fact reports: orders, revenue, failures, latency and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators import groups
from topuplens.operators import phones as ph
from topuplens.operators import profile as pf
from topuplens.operators import ranking as rk
from topuplens.operators import reports as rp
from topuplens.operators.dims import decode_codes
from topuplens.operators.outages import longest_outages
from topuplens.operators.records import classify_payment
from topuplens.plans.common import load_all_facts, load_facts
from topuplens.schema import UNKNOWN
from topuplens.sources import read_code_tables


def daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: orders, successes, success fee, total and mean latency, success rate."""
    return rp.daily_overview(load_facts(spark, tables_dir))


def hourly_order_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and successes per day and hour of event time."""
    return rp.hourly_order_trend(load_facts(spark, tables_dir))


def province_hourly_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per day, hour and region; no row where there are none."""
    return rp.province_hourly_failures(load_facts(spark, tables_dir))


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and fee of successes per day and hour."""
    return rp.hourly_revenue(load_facts(spark, tables_dir))


def province_success_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and region: orders, successes and success share to one decimal."""
    return rp.province_success_ratio(load_facts(spark, tables_dir))


def province_failure_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and region: orders, failures and failure share to two decimals."""
    return rp.province_failure_ratio(load_facts(spark, tables_dir))


def province_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee and count of successes per day, hour and region."""
    return rp.province_hourly_revenue(load_facts(spark, tables_dir))


def province_minute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee and count of successes per day, hour, minute and region."""
    return rp.province_minute_revenue(load_facts(spark, tables_dir))


def decode_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per decoded region name."""
    return rp.province_orders(load_facts(spark, tables_dir))


# Code-table dimensions and the log field each decodes.
CODE_DIMENSIONS = (
    ("platform", "sysId"),
    ("channel", "channelCode"),
    ("order_source", "srcChannel"),
    ("institution", "gateway_id"),
    ("user_type", "idType"),
)


def decode_code_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per dimension and decoded name for five documented code tables.

    The facts are unpivoted to (dimension, code) rows and decoded with one
    broadcast join on (dimension, code) against the deduplicated code table.
    """
    fields = [f for _, f in CODE_DIMENSIONS]
    facts = load_facts(spark, tables_dir, extra_fields=fields)
    stack = ", ".join(f"'{d}', {f}" for d, f in CODE_DIMENSIONS)
    long = facts.select(F.expr(f"stack({len(CODE_DIMENSIONS)}, {stack})").alias("dimension", "code"))
    codes = read_code_tables(spark, tables_dir)
    # One name per (table, code): the smallest where a code is listed twice.
    dim = codes.groupBy("table_name", "code").agg(F.min("name").alias("name"))
    dim = dim.select(F.concat_ws("\u0001", "table_name", "code").alias("code"), "name")
    keyed = long.withColumn("__k", F.concat_ws("\u0001", "dimension", "code"))
    keyed = keyed.withColumn("__k", F.when(F.col("code").isNotNull(), F.col("__k")))
    named = decode_codes(keyed, "__k", dim, "name", default=UNKNOWN)
    return named.groupBy("dimension", "name").agg(F.count(F.lit(1)).alias("orders"))


def province_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten regions per day with most orders (ties by name), with success share."""
    return rk.province_top10(load_facts(spark, tables_dir), by="orders")


def province_top10_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten regions per day with the largest names, descending, with orders and share."""
    return rk.province_top10(load_facts(spark, tables_dir), by="name")


def province_failure_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three regions per day with most failures (ties by name)."""
    return rk.province_failure_top3(load_facts(spark, tables_dir))


def top2_fees_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two largest successful top-ups per calendar month."""
    return rk.top2_fees_per_month(load_facts(spark, tables_dir))


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows of the province hourly revenue report by day, hour, region."""
    report = rp.province_hourly_revenue(load_facts(spark, tables_dir))
    return rk.preview(report, ["date", "hour", "province"], 20)


def sorted_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful facts in fee order (ties by identity) with 1-based positions."""
    return rk.sorted_fees(load_facts(spark, tables_dir))


def max_gap_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest silence in ms between consecutive successful top-ups overall."""
    succ = load_facts(spark, tables_dir).where(F.col("success"))
    times = succ.select(F.unix_millis("event_time").alias("t"))
    return pf.max_gap(times, "t", out="gap_ms")


def max_gap_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest silence in ms between consecutive successful top-ups per region."""
    succ = load_facts(spark, tables_dir).where(F.col("success"))
    times = succ.select("province", F.unix_millis("event_time").alias("t"))
    return pf.max_gap(times, "t", keys=["province"], out="gap_ms")


def measure_vector_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise sums of [1, success, fee, latency] vectors per day and region."""
    vectors = pf.fact_vectors(load_facts(spark, tables_dir))
    return pf.vector_sum(vectors, ["date", "province"], "vector")


def capped_fee_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per requested fee, counting no further than three."""
    return pf.capped_counts(load_facts(spark, tables_dir), "requested_fee", 3)


def distinct_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requested fees, ascending."""
    return pf.distinct_values(load_facts(spark, tables_dir), "requested_fee")


def singleton_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested fees held by exactly one fact."""
    return pf.singleton_values(load_facts(spark, tables_dir), "requested_fee")


def daily_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and hourly totals as key/field/value counter rows."""
    return rp.daily_counter_rows(load_facts(spark, tables_dir))


def province_daily_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and region: successes, timed successes, total and mean latency."""
    return rp.province_daily_latency(load_facts(spark, tables_dir))


def institution_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successes and fee per day and payment institution."""
    return rp.institution_daily_revenue(load_facts(spark, tables_dir, extra_fields=["gateway_id"]))


def payment_kind_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, successes and fee per day and payment kind."""
    facts = load_facts(spark, tables_dir, carry=[("kind", classify_payment(F.col("value")))])
    return rp.payment_kind_daily_mix(facts)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per event day and arrival-delay band."""
    return rp.late_arrival_profile(load_facts(spark, tables_dir, carry=["arrival_time"]))


def duplicate_order_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders notified by two or more records, with their identities."""
    return rp.duplicate_order_notifications(load_facts(spark, tables_dir, extra_fields=["orderId"]))


def failure_reason_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure reasons per day and region, densely ranked by count."""
    return rk.failure_reason_ranking(load_facts(spark, tables_dir, extra_fields=["retMsg"]))


def top_phones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten phones per day with most successful top-ups."""
    return rk.top_phones_per_day(load_facts(spark, tables_dir, extra_fields=["phoneno"]))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile latency per day and region."""
    return rp.latency_quantiles_approx(load_facts(spark, tables_dir))


def province_hourly_latency_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 95th percentile latency per day, hour and region, for latency alerts."""
    return rp.province_hourly_latency_p95(load_facts(spark, tables_dir))


def daily_distinct_phones_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct phones topped up per day."""
    return rp.daily_distinct_phones_approx(load_facts(spark, tables_dir, extra_fields=["phoneno"]))


def failure_code_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per day, hour and result code: which codes drive a failure spike."""
    return rp.failure_code_hourly(load_facts(spark, tables_dir, extra_fields=["bussinessRst"]))


def channel_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, successes and fee per day and sales channel decoded through the channel code table."""
    facts = load_facts(spark, tables_dir, extra_fields=["channelCode"])
    codes = read_code_tables(spark, tables_dir).where(F.col("table_name") == "channel")
    channels = codes.groupBy("code").agg(F.min("name").alias("name"))
    return rp.channel_daily_revenue(decode_codes(facts, "channelCode", channels, "channel", default=UNKNOWN))


def phone_repeat_topups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones topped up more than once within an hour."""
    return ph.repeat_topups(ph.phone_orders(load_all_facts(spark, tables_dir, ["phoneno", "orderId"])))


def phone_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the phones first topped up in a week, how many are topped up again in each later week."""
    # Weeks are collected as sets, so redelivered records need no step of their own.
    return ph.phone_retention(load_all_facts(spark, tables_dir, ["phoneno"], dedupe=False))


def lost_topups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and region: failed orders whose phone was not topped up within a day, and the fee lost."""
    return ph.lost_topups(load_all_facts(spark, tables_dir, ["phoneno", "orderId"]))


def payer_phone_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones connected by who paid for whose top-up."""
    return groups.payer_phone_groups(load_all_facts(spark, tables_dir, ["payPhoneNo", "phoneno"]))


def institution_longest_outage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest unbroken run of failures per payment institution."""
    return longest_outages(load_facts(spark, tables_dir, extra_fields=["gateway_id"]))
