"""Longest runs of failures in a sorted log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.schema import RECORD_KEY, UNKNOWN
from topuplens.staging import staged_in_order


def longest_outages(facts: DataFrame) -> DataFrame:
    """Each payment institution's longest unbroken run of failures: failures, first_failure, last_failure.

    Facts go by event time, then record identity; of equally long runs the first counts.
    Failures with as many successes before them form one run.  Successes are counted
    within sorted ranges and added up over ranges, so one institution may span many tasks.
    """
    rows = facts.select(F.coalesce("gateway_id", F.lit(UNKNOWN)).alias("institution"), "event_time", *RECORD_KEY,
                        F.col("success").cast("int").alias("success"))
    ordered = staged_in_order(rows, "outages", "institution", "event_time", *RECORD_KEY)
    # One row per institution and range.
    ranges = ordered.groupBy("institution", "_part").agg(F.sum("success").alias("successes"))
    earlier = F.sum("successes").over(Window.partitionBy("institution").orderBy("_part")) - F.col("successes")
    within = F.sum("success").over(Window.partitionBy("institution", "_part").orderBy("_row"))
    runs = ordered.withColumn("within", within).where("success = 0").groupBy("institution", "_part", "within").agg(
        F.count(F.lit(1)).alias("failures"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    runs = runs.join(ranges.select("institution", "_part", earlier.alias("earlier")), ["institution", "_part"]).groupBy(
        "institution", (F.col("earlier") + F.col("within")).alias("run")).agg(
        F.sum("failures").alias("failures"), F.min("first").alias("first"), F.max("last").alias("last"))
    longest = F.max(F.struct("failures", (-F.col("run")).alias("run"), "first", "last")).alias("longest")
    return runs.groupBy("institution").agg(longest).select(
        "institution", "longest.failures", F.col("longest.first").alias("first_failure"),
        F.col("longest.last").alias("last_failure"))
