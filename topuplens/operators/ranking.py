"""Ranking, top-k, previews and total orders.

Top-k per group uses ``row_number() <= k`` over a window; Spark plans it as a
``WindowGroupLimit`` that keeps only k rows per group in each task before the
shuffle, so even a group holding most rows moves at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topuplens.config import reliable_checkpoint
from topuplens.operators.reports import finish_failure_ratio, finish_success_ratio, province_measures


def top_k_per_group(df: DataFrame, keys, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``; ``order`` must break all ties."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def province_top10(facts: DataFrame, k: int = 10, by: str = "orders") -> DataFrame:
    """Ten regions per date with their success share.

    ``by="orders"`` ranks by orders descending, ties by region name ascending.
    ``by="name"`` ranks by region name descending (code-point order).
    """
    return rank_totals(finish_success_ratio(province_measures(facts)), k, by)


def rank_totals(totals: DataFrame, k: int = 10, by: str = "orders") -> DataFrame:
    """Top ``k`` rows of per (date, province) totals carrying orders and ratio."""
    if by == "orders":
        order = [F.desc("orders"), F.asc("province")]
    elif by == "name":
        order = [F.desc("province")]
    else:
        raise ValueError(f"unknown ranking {by!r}")
    ranked = top_k_per_group(totals, ["date"], order, k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "province", "orders", "ratio")


def province_failure_top3(facts: DataFrame, k: int = 3) -> DataFrame:
    """Regions with most failures per date, ties by name; zero-failure regions may fill places."""
    ratios = finish_failure_ratio(province_measures(facts))
    ranked = top_k_per_group(ratios, ["date"], [F.desc("failures"), F.asc("province")], k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "province", "failures", "ratio")


def top2_fees_per_month(facts: DataFrame, k: int = 2) -> DataFrame:
    """Largest successful fees per calendar month; ties by later time, then larger identity."""
    succ = facts.where(F.col("success")).withColumn("month", F.substring("date", 1, 7))
    order = [F.desc("fee"), F.desc("event_time"), F.desc("topic"), F.desc("partition"), F.desc("offset")]
    ranked = top_k_per_group(succ, ["month"], order, k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "topic", "partition", "offset",
                         "fee", "event_time")


def top_phones_per_day(facts: DataFrame, k: int = 10) -> DataFrame:
    """Phones with most successful top-ups per date (then fee, then number)."""
    per_phone = (
        facts.where(F.col("success") & F.col("phoneno").isNotNull())
        .groupBy("date", "phoneno")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("fee").alias("fee"))
    )
    ranked = top_k_per_group(per_phone, ["date"], [F.desc("orders"), F.desc("fee"), F.asc("phoneno")], k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "phoneno", "orders", "fee")


def failure_reason_ranking(facts: DataFrame) -> DataFrame:
    """Failure reasons (trimmed retMsg) per date and region, densely ranked by count."""
    reasons = (
        facts.where(~F.col("success"))
        .withColumn("reason", F.regexp_replace(F.col("retMsg"), r"^\s+|\s+$", ""))
        .groupBy("date", "province", "reason")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    w = Window.partitionBy("date", "province").orderBy(F.desc("failures"), F.asc_nulls_last("reason"))
    return reasons.withColumn("rank", F.dense_rank().over(w).cast("int"))


def preview(df: DataFrame, order, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n sort, no full sort)."""
    return df.orderBy(*order).limit(n)


def _order_cols(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def sort_rows(df: DataFrame, order, pos_col: str = "pos") -> DataFrame:
    """Total order with 1-based positions, computed without a single-partition step.

    ``order`` must break all ties (end it with a unique key) so the order is
    stable.  The input is staged, range-partitioned and sorted, and cut from
    its lineage with a reliable checkpoint so every later pass sees the same
    partitions,
    then each row's position is its partition's starting offset plus its index
    in the partition.  Only one row per partition reaches the small offsets
    table, which is broadcast back.
    """
    cols = _order_cols(order)
    # The input is staged first: the range partitioner samples it in a separate
    # pass, which would otherwise recompute everything upstream.
    ordered = reliable_checkpoint(reliable_checkpoint(df).orderBy(*cols))
    rid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("__rid", rid)
    part = F.shiftright(F.col("__rid"), 33)
    index = F.col("__rid").bitwiseAND(F.lit((1 << 33) - 1))
    tagged = tagged.withColumn("__part", part).withColumn("__idx", index)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.withColumn(
        "__start",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__start")
    out = tagged.join(F.broadcast(starts), "__part").withColumn(
        pos_col, (F.col("__start") + F.col("__idx") + 1).cast("long")
    )
    return out.drop("__rid", "__part", "__idx", "__start")


def sorted_fees(facts: DataFrame) -> DataFrame:
    """Successful facts in fee order, ties by identity, with their positions."""
    succ = facts.where(F.col("success")).select("fee", "topic", "partition", "offset")
    out = sort_rows(succ, ["fee", "topic", "partition", "offset"])
    return out.select("pos", "fee", "topic", "partition", "offset")
