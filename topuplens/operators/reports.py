"""Reports over facts: orders, revenue, failures and latency by time and region.

Every report is a single ``groupBy().agg()`` over facts, so Spark combines
partial aggregates map-side before the shuffle; a region that holds a large
share of all rows costs no more than any other.  The additive measures
(``*_measures``) are kept separate from the derived ratios (``finish_*``) so
streaming jobs can add micro-batch deltas into running totals and derive the
ratios afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.values import rounded_ratio
from topuplens.staging import staged


def _success_latency():
    return F.when(F.col("success"), F.col("latency_ms"))


def overview_measures(facts: DataFrame, keys=("date",)) -> DataFrame:
    """Additive daily measures: orders, successes, fee, latency_ms and timed."""
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("success")).alias("successes"),
        F.sum("fee").alias("fee"),
        F.sum(_success_latency()).alias("latency_ms"),
        F.count(_success_latency()).alias("timed"),
    )


def finish_overview(m: DataFrame, keys=("date",)) -> DataFrame:
    """Derived daily columns from additive measures."""
    return m.select(
        *keys, "orders", "successes", "fee", "latency_ms",
        # Integral division truncates toward zero.
        (F.col("latency_ms") / F.lit(1000)).cast("long").alias("difftime"),
        rounded_ratio("successes", "orders", 2).alias("success_rate"),
        F.when(F.col("timed") > 0, F.col("latency_ms") / F.col("timed")).alias("mean_latency_ms"),
    )


def daily_overview(facts: DataFrame) -> DataFrame:
    """Per date: orders, successes, success fee, total and mean latency, success rate."""
    return finish_overview(overview_measures(facts))


def hourly_order_trend(facts: DataFrame) -> DataFrame:
    """Orders and successes per event date and hour; late records count in their hour."""
    return facts.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("success")).alias("successes"),
    )


def province_hourly_failures(facts: DataFrame) -> DataFrame:
    """Failures per date, hour and region; no row where there are none."""
    return (
        facts.where(~F.col("success"))
        .groupBy("date", "hour", "province")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def hourly_revenue(facts: DataFrame) -> DataFrame:
    """Count and fee (64-bit) of successes per date and hour."""
    return (
        facts.where(F.col("success"))
        .groupBy("date", "hour")
        .agg(F.count(F.lit(1)).alias("successes"), F.sum("fee").alias("fee"))
    )


def province_measures(facts: DataFrame) -> DataFrame:
    """Additive per (date, region) measures: orders and successes."""
    return facts.groupBy("date", "province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("success")).alias("successes"),
    )


def finish_success_ratio(m: DataFrame) -> DataFrame:
    """Success share to one decimal from per (date, region) orders and successes."""
    return m.select("date", "province", "orders", "successes",
                    rounded_ratio("successes", "orders", 1).alias("ratio"))


def finish_failure_ratio(m: DataFrame) -> DataFrame:
    """Failures and failure share to two decimals from per (date, region) orders and successes."""
    failures = F.col("orders") - F.col("successes")
    return m.select("date", "province", "orders", failures.alias("failures"),
                    rounded_ratio(failures, F.col("orders"), 2).alias("ratio"))


def province_success_ratio(facts: DataFrame) -> DataFrame:
    """Per date and region: orders, successes and success share to one decimal."""
    return finish_success_ratio(province_measures(facts))


def province_failure_ratio(facts: DataFrame) -> DataFrame:
    """Per date and region: orders, failures and failure share to two decimals.

    Groups without failures stay, with 0 failures and ratio 0.0.
    """
    return finish_failure_ratio(province_measures(facts))


def province_hourly_revenue(facts: DataFrame) -> DataFrame:
    """Fee and count of successes per date, hour and region."""
    return (
        facts.where(F.col("success"))
        .groupBy("date", "hour", "province")
        .agg(F.sum("fee").alias("fee"), F.count(F.lit(1)).alias("successes"))
    )


def province_hourly_totals(facts: DataFrame) -> DataFrame:
    """Per date, hour and region: orders, successes, failures and the fee of successes."""
    succeeded = F.count_if(F.col("success"))
    return facts.groupBy("date", "hour", "province").agg(
        F.count(F.lit(1)).alias("orders"),
        succeeded.alias("successes"),
        (F.count(F.lit(1)) - succeeded).alias("failures"),
        F.sum("fee").alias("fee"),
    )


def province_minute_revenue(facts: DataFrame) -> DataFrame:
    """Fee and count of successes per date, hour, minute and region."""
    return (
        facts.where(F.col("success"))
        .groupBy("date", "hour", "minute", "province")
        .agg(F.sum("fee").alias("fee"), F.count(F.lit(1)).alias("successes"))
    )


def minute_totals(facts: DataFrame) -> DataFrame:
    """Additive orders, successes and fee per date, hour, minute and region, from which coarser reports roll up."""
    return facts.groupBy("date", "hour", "minute", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("success")).alias("successes"), F.sum("fee").alias("fee"))


def rolled_up_revenue(totals: DataFrame, *keys: str) -> DataFrame:
    """Fee and count of successes per ``keys``, from :func:`minute_totals`."""
    return totals.groupBy(*keys).agg(F.sum("fee").alias("fee"), F.sum("successes").alias("successes")).where("successes > 0")


LEVELS = {
    "day": ("date",), "hour": ("date", "hour"), "province_day": ("date", "province"),
    "province_hour": ("date", "hour", "province"), "province_minute": ("date", "hour", "minute", "province"),
}


def report_levels(facts: DataFrame) -> DataFrame:
    """Totals of all five reporting levels in one pass; columns that a level does not use are null.

    ``phones`` counts the distinct phones of successes.
    """
    columns = ("date", "hour", "minute", "province")
    # Bit masks of the columns that a level leaves out, the first column highest.
    levels = {sum((c not in keys) << 3 - i for i, c in enumerate(columns)): level for level, keys in LEVELS.items()}
    sets = [[F.col(c) for c in keys] for keys in LEVELS.values()]
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.grouping_id().cast("int"))
    return facts.groupingSets(sets, *columns).agg(
        level.alias("level"), F.count(F.lit(1)).alias("orders"), F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"), F.sum("fee").alias("fee"),
        F.count_distinct(F.when(F.col("success"), F.col("phoneno"))).alias("phones"),
    ).select("level", *columns, "orders", "successes", "failures", "fee", "phones")


def province_orders(facts: DataFrame) -> DataFrame:
    """Facts per decoded region name; all unknown codes share one row."""
    return facts.groupBy("province").agg(F.count(F.lit(1)).alias("orders"))


def province_daily_latency(facts: DataFrame) -> DataFrame:
    """Per date and region: successes, timed successes, total and mean latency."""
    m = (
        facts.where(F.col("success"))
        .groupBy("date", "province")
        .agg(
            F.count(F.lit(1)).alias("successes"),
            F.count("latency_ms").alias("timed"),
            F.sum("latency_ms").alias("latency_ms"),
        )
    )
    return m.select(
        "date", "province", "successes", "timed", "latency_ms",
        F.when(F.col("timed") > 0, F.col("latency_ms") / F.col("timed")).alias("mean_latency_ms"),
    )


def failure_code_hourly(facts: DataFrame) -> DataFrame:
    """Failed notifications per date, hour and result code (bussinessRst exactly as logged)."""
    return (
        facts.where(~F.col("success"))
        .groupBy("date", "hour", F.col("bussinessRst").alias("result_code"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def channel_daily_revenue(facts: DataFrame) -> DataFrame:
    """Orders, successes and success fee per date and decoded sales channel (column ``channel``)."""
    return facts.groupBy("date", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("success")).alias("successes"),
        F.sum("fee").alias("fee"),
    )


def institution_daily_revenue(facts: DataFrame, default: str = "未知") -> DataFrame:
    """Successes and fee per date and payment institution (gateway_id as given)."""
    return (
        facts.where(F.col("success"))
        .withColumn("institution", F.coalesce(F.col("gateway_id"), F.lit(default)))
        .groupBy("date", "institution")
        .agg(F.count(F.lit(1)).alias("successes"), F.sum("fee").alias("fee"))
    )


def payment_kind_daily_mix(facts: DataFrame) -> DataFrame:
    """Per date and payment kind: orders, successes and success fee."""
    return facts.groupBy("date", "kind").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("success")).alias("successes"),
        F.sum("fee").alias("fee"),
    )


# Arrival delay bands, upper bounds in milliseconds (exclusive).
DELAY_BANDS = (("on_time", 60_000), ("1m_1h", 3_600_000), ("1h_1d", 86_400_000))
LAST_BAND = "over_1d"


def late_arrival_profile(facts: DataFrame) -> DataFrame:
    """Records per event date and arrival delay band (arrival_time minus event_time)."""
    delay = F.unix_millis(F.col("arrival_time").cast("timestamp")) - F.unix_millis(F.col("event_time"))
    band = F.lit(LAST_BAND)
    for name, bound in reversed(DELAY_BANDS):
        band = F.when(delay < F.lit(bound), F.lit(name)).otherwise(band)
    return (
        facts.select("date", band.alias("band"))
        .groupBy("date", "band")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def duplicate_order_notifications(facts: DataFrame) -> DataFrame:
    """Orders notified by two or more distinct records, with their identities.

    Orders are counted first; identities are gathered for repeated ones only, whose result
    rows need them whole.
    """
    ident = F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    notices = staged(facts.where(F.col("orderId").isNotNull()).select("orderId", ident.alias("record")), "order_notices")
    repeated = notices.groupBy("orderId").agg(F.count(F.lit(1)).alias("notices")).where(F.col("notices") >= 2)
    return notices.join(repeated, "orderId").groupBy("orderId", "notices").agg(
        F.array_sort(F.collect_list("record")).alias("offsets"))


def province_hourly_latency_p95(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Timed successes per date, hour and region, and their approximate 95th percentile latency.

    As in :func:`latency_quantiles_approx`, sketches combine map-side; hours
    of a few thousand rows are exact.
    """
    timed = facts.where(F.col("success") & F.col("latency_ms").isNotNull())
    return timed.groupBy("date", "hour", "province").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", 0.95, accuracy).cast("long").alias("p95"),
    )


def latency_quantiles_approx(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile latency of timed successes per date and region.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    sketches combine map-side; relative rank error is about 1 / accuracy.
    """
    timed = facts.where(F.col("success") & F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return (
        timed.groupBy("date", "province")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("date", "province", "n",
                F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95"))
    )


# HLL sketch size: 2**16 buckets, a relative standard error near 0.4%.
HLL_LG_K = 16


def phone_sketches(facts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per date, a mergeable HyperLogLog sketch of the phone numbers topped up.

    Sketches of different batches or days combine with ``hll_union_agg``, so
    streams and longer periods never revisit the facts.
    """
    return (
        facts.where(F.col("phoneno").isNotNull())
        .groupBy("date")
        .agg(F.hll_sketch_agg("phoneno", lg_k).alias("sketch"))
    )


def daily_distinct_phones_approx(facts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct phone numbers per date from HyperLogLog sketches.

    Each task builds one compact sketch per date and only sketches shuffle;
    the estimate is within about 0.4% (one standard error) of the exact count.
    """
    return phone_sketches(facts, lg_k).select(
        "date", F.hll_sketch_estimate("sketch").cast("long").alias("phones")
    )


def daily_counter_rows(facts: DataFrame) -> DataFrame:
    """Counters from one pass over facts: hourly measures, rolled up to days."""
    hourly = overview_measures(facts, keys=("date", "hour"))
    daily = hourly.groupBy("date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("orders", "successes", "fee", "latency_ms", "timed")]
    )
    return counter_rows(finish_overview(daily), hourly.select("date", "hour", "orders", "successes"))


def counter_rows(overview: DataFrame, trend: DataFrame) -> DataFrame:
    """Daily and hourly totals as key/field/value counters.

    Key ``one+<date>`` has fields difftime, fee, successnum and sum; key
    ``two+<date>`` has ``<HH>successnum`` and ``<HH>sum``.
    """
    daily = overview.select(
        F.concat(F.lit("one+"), "date").alias("key"),
        F.expr("stack(4, 'difftime', difftime, 'fee', fee, 'successnum', successes, 'sum', orders)")
        .alias("field", "value"),
    )
    hourly = trend.select(
        F.concat(F.lit("two+"), "date").alias("key"),
        F.col("hour"),
        F.expr("stack(2, 'successnum', successes, 'sum', orders)").alias("suffix", "value"),
    ).select("key", F.concat("hour", "suffix").alias("field"), "value")
    return daily.unionByName(hourly).select("key", "field", F.col("value").cast("long").alias("value"))
