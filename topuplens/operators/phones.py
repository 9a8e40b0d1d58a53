"""What happens to a phone over time: repeated top-ups and failures made good later.

Time ranges are found by sorting, never by pairing a phone's records.  Times are cut into
buckets and a record that reaches into the next bucket stands in both, so a busy phone is
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
REPEAT_SPAN, REPEAT_BUCKET = HOUR, 6 * HOUR
RECOVERY_SPAN = 24 * HOUR


def _of_known_orders(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("phoneno").isNotNull() & F.col("orderId").isNotNull())


def phone_orders(facts: DataFrame) -> DataFrame:
    """One row per phone and order: its earliest fact and its earliest success, if any."""
    first = F.min(F.struct("event_time", "province", "requested_fee", "date"))
    return _of_known_orders(facts).groupBy("phoneno", "orderId").agg(
        first.alias("first"), F.min(F.when(F.col("success"), F.col("event_time"))).alias("topped_up_at"))


def _bucket(time: Column, length: int) -> Column:
    return F.floor(time / length)


def repeat_topups(orders: DataFrame) -> DataFrame:
    """Phones topped up twice within an hour, both ends included.

    phoneno; topups; repeats: neighbouring top-ups at most an hour apart; peak: most
    top-ups within any hour; failed: orders without a success.
    """
    at = F.unix_micros("topped_up_at")
    end = at + REPEAT_SPAN
    # A top-up counts from its time to an hour later; it opens and closes in each bucket it touches.
    buckets = F.explode(F.array_distinct(F.array(_bucket(at, REPEAT_BUCKET), _bucket(end, REPEAT_BUCKET))))
    spans = orders.where(F.col("topped_up_at").isNotNull()).select("phoneno", at.alias("at"), end.alias("end"), buckets.alias("bucket"))
    own = F.col("bucket") == _bucket(F.col("at"), REPEAT_BUCKET)
    events = spans.select("phoneno", "bucket", F.inline(F.array(
        F.struct(F.col("at").alias("time"), F.lit(1).alias("change"), own.alias("own")),
        F.struct(F.col("end").alias("time"), F.lit(-1).alias("change"), F.lit(False).alias("own")))))
    # Equal times: openings first, so that exactly an hour counts.
    order = Window.partitionBy("phoneno", "bucket").orderBy("time", F.desc("change")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("open", F.sum("change").over(order)).where("own").groupBy("phoneno").agg(
        F.count(F.lit(1)).alias("topups"), F.count_if(F.col("open") > 1).alias("repeats"), F.max("open").alias("peak"))
    failed = orders.groupBy("phoneno").agg(F.count_if(F.col("topped_up_at").isNull()).alias("failed"))
    return found.where("repeats > 0").join(failed, "phoneno")


def failed_orders(facts: DataFrame) -> DataFrame:
    """Orders without a success, and whether their phone had any success within 24 hours from then.

    phoneno, orderId, date, province and requested_fee of the order's earliest fact, recovered.
    """
    failures = phone_orders(facts).where(F.col("topped_up_at").isNull()).select(
        "phoneno", F.unix_micros("first.event_time").alias("time"), F.struct("orderId", "first.*").alias("order"))
    kind = failures.schema["order"].dataType
    successes = _of_known_orders(facts).where("success").select(
        "phoneno", F.unix_micros("event_time").alias("time"), F.lit(None).cast(kind)).dropDuplicates(["phoneno", "time"])
    # A success also serves failures of the bucket before its own.
    bucket = _bucket(F.col("time"), RECOVERY_SPAN)
    rows = failures.withColumn("bucket", bucket).union(successes.withColumn("bucket", F.explode(F.array(bucket, bucket - 1))))
    # From the latest time back, the success read last is the next one.
    order = Window.partitionBy("phoneno", "bucket").orderBy(F.desc("time"), F.col("order").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    following = F.last(F.when(F.col("order").isNull(), F.col("time")), ignorenulls=True).over(order)
    recovered = F.coalesce(F.col("next") - F.col("time") <= RECOVERY_SPAN, F.lit(False))
    return rows.withColumn("next", following).where(F.col("order").isNotNull()).select(
        "phoneno", "order.orderId", "order.date", "order.province", "order.requested_fee", recovered.alias("recovered"))


def lost_topups(facts: DataFrame) -> DataFrame:
    """Per day and region: failed orders, how many were recovered within 24 hours, and the fee of the rest."""
    lost = ~F.col("recovered")
    return failed_orders(facts).groupBy("date", "province").agg(
        F.count(F.lit(1)).alias("failed"), F.count_if("recovered").alias("recovered"), F.count_if(lost).alias("lost"),
        F.coalesce(F.sum(F.when(lost, F.col("requested_fee"))), F.lit(0).cast("long")).alias("lost_fee"))


def phone_retention(facts: DataFrame) -> DataFrame:
    """Phones by the week of their first successful top-up, and how many came back in each later week.

    first_week: its Monday; weeks_later: 0 for the first week itself; first_phones: all phones
    of that week; phones: those topped up in the week counted.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    # A phone has at most as many entries as the log has weeks, however often it was topped up.
    weeks = facts.where(F.col("success") & F.col("phoneno").isNotNull()).groupBy("phoneno").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "first") / 7).cast("int")
    counts = active.groupBy("first", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("phones"))
    first_phones = F.max(F.when(F.col("weeks_later") == 0, F.col("phones"))).over(Window.partitionBy("first"))
    return counts.select(F.date_format("first", "yyyy-MM-dd").alias("first_week"), "weeks_later",
                         first_phones.alias("first_phones"), "phones")
