"""Hours in which a region's top-ups failed clearly more often than shortly before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_HOURS = 168
SPIKE_SCORE = 3


def failure_spikes(facts: DataFrame, baseline_hours: int = BASELINE_HOURS, threshold: int = SPIKE_SCORE) -> DataFrame:
    """Hours whose failure share lies more than ``threshold`` standard errors above the baseline's.

    The baseline is all facts of the same region in the ``baseline_hours`` hours before; hours
    without facts add nothing to it.  The score is that of a test of two shares with a pooled
    variance.  There is none without a baseline, or if all facts or none failed.
    """
    hours = facts.groupBy("date", "hour", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~F.col("success")).alias("failures"))
    # Only hourly totals are sorted: 24 rows a day and region, however many facts they count.
    at = F.datediff(F.to_date("date"), F.lit("1970-01-01").cast("date")) * 24 + F.col("hour").cast("int")
    before = Window.partitionBy("province").orderBy("at").rangeBetween(-baseline_hours, -1)
    totals = hours.withColumn("at", at).withColumns({
        "usual_orders": F.sum("orders").over(before), "usual_failures": F.sum("failures").over(before)})
    n, f, m, g = (F.col(c).cast("double") for c in ("orders", "failures", "usual_orders", "usual_failures"))
    failed, passed = f + g, n + m - f - g
    share = failed / (n + m)
    score = (f / n - g / m) / F.sqrt(share * (1 - share) * (1 / n + 1 / m))
    # The same comparison without fractions, so that a score of exactly the threshold is not above it.
    excess = f * m - g * n
    above = (excess > 0) & (excess * excess * (n + m) > threshold ** 2 * failed * passed * n * m)
    return totals.where((m > 0) & (failed > 0) & (passed > 0) & above).select(
        "date", "hour", "province", "orders", "failures", "usual_orders", "usual_failures", score.alias("score"))
