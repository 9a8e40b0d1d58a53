"""What the streaming jobs keep: running totals, rankings, counters, late records and rejects.

Each function returns a :class:`~topuplens.streaming.ledgered.StreamReport` for
:class:`~topuplens.streaming.ledgered.LedgeredJob`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.operators import ranking as rk
from topuplens.operators import reports as rp
from topuplens.streaming.ledgered import StreamReport, Totals

HOURLY = Totals("hourly_totals", rp.hourly_revenue, ("date", "hour"), ("successes", "fee"))
OVERVIEW = Totals("daily_measures", rp.overview_measures, ("date",),
                  ("orders", "successes", "fee", "latency_ms", "timed"))
TREND = Totals("hourly_trend", rp.hourly_order_trend, ("date", "hour"), ("orders", "successes"))
PROVINCE = Totals("province_totals", rp.province_measures, ("date", "province"), ("orders", "successes"))


def _failures_with_last(facts: DataFrame) -> DataFrame:
    last = F.struct("topic", "partition", "offset")
    return (
        facts.where(~F.col("success"))
        .groupBy("date", "hour", "province")
        .agg(F.count(F.lit(1)).alias("failures"), F.max(last).alias("last"))
    )


FAILURES = Totals("province_failures", _failures_with_last, ("date", "hour", "province"),
                  ("failures",), ("last",))


def hourly_revenue_report() -> StreamReport:
    """Hourly success totals."""
    return StreamReport([HOURLY])


def leaderboard_report(k: int = 10) -> StreamReport:
    """Running (date, region) totals, the top-k table replaced each trigger, and hourly totals."""
    return StreamReport(
        [PROVINCE, HOURLY],
        derived={"top10": lambda m: rk.rank_totals(rp.finish_success_ratio(m["province_totals"]), k)},
    )


def province_failures_report() -> StreamReport:
    """Failures per day, hour and region with the last applied record."""
    return StreamReport([FAILURES])


def daily_counters_report() -> StreamReport:
    """Daily and hourly totals published as absolute key/field counters."""
    return StreamReport(
        [OVERVIEW, TREND],
        derived={"counters": lambda m: rp.counter_rows(rp.finish_overview(m["daily_measures"]),
                                                       m["hourly_trend"])},
    )


def rejects_report() -> StreamReport:
    """Quarantine only: rejected records appended once each."""
    return StreamReport([], quarantine="quarantine")


def overview_report() -> StreamReport:
    """Additive daily measures for the daily overview."""
    return StreamReport([OVERVIEW])


def trend_report() -> StreamReport:
    """Hourly orders and successes."""
    return StreamReport([TREND])


def province_report() -> StreamReport:
    """Running orders and successes per day and region."""
    return StreamReport([PROVINCE])


def failures_table(failures: DataFrame) -> DataFrame:
    """The failures table with ``last_record`` as 'topic:partition:offset'."""
    return failures.select(
        "date", "hour", "province", "failures",
        F.concat_ws(":", "last.topic", F.col("last.partition").cast("string"),
                    F.col("last.offset").cast("string")).alias("last_record"),
    )


def _is_late(lateness: str) -> Column:
    """Whether a fact arrived after its hour's close, ``lateness`` after the hour's end."""
    close = F.date_trunc("hour", "event_time") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    return F.col("arrival_time").cast("timestamp") > close


def hourly_close_report(lateness: str = "1 hour") -> StreamReport:
    """Hourly regional totals that close ``lateness`` after each hour's end.

    Facts that arrive later count only as ``late`` and go to the table ``late_records``.
    ``closed_days`` totals the facts in time per day.  A fact's own arrival time decides,
    so the result does not depend on how the stream was read.
    """
    def in_time(measure: Column | str) -> Column:
        return F.coalesce(F.sum(F.when(~F.col("is_late"), measure)), F.lit(0).cast("long"))

    def totals(*keys: str):
        def delta(facts: DataFrame) -> DataFrame:
            success = F.col("success").cast("long")
            return facts.withColumn("is_late", _is_late(lateness)).groupBy(*keys).agg(
                in_time(F.lit(1)).cast("long").alias("orders"), in_time(success).alias("successes"),
                in_time(1 - success).alias("failures"), in_time(F.col("fee")).alias("fee"),
                F.count_if("is_late").alias("late"))
        return delta

    measures = ("orders", "successes", "failures", "fee")
    return StreamReport(
        [Totals("closed_hours", totals("date", "hour", "province"), ("date", "hour", "province"), (*measures, "late")),
         Totals("closed_days", lambda facts: totals("date")(facts).where("orders > 0"), ("date",), measures)],
        selected={"late_records": lambda facts: facts.where(_is_late(lateness))}, carry=("arrival_time",))
