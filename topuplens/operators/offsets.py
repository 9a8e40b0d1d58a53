"""Consumer positions: resume from a ledger, skip replays, advance the ledger.

A ledger row (topic, partition, next_offset) says every record of that bus
partition below ``next_offset`` was applied.  Ledgers hold one row per bus
partition, a number fixed by the topic layout, so they are broadcast.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.operators.dims import bounded_broadcast
from topuplens.schema import RECORD_KEY

# A ledger larger than this is joined with a shuffle instead of a broadcast.
LEDGER_BROADCAST_ROWS = 100_000


def latest_ledger(ledger: DataFrame) -> DataFrame:
    """One row per (topic, partition): the latest ``updated_at``, ties by larger offset."""
    if "updated_at" not in ledger.columns:
        return ledger.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
    newest = F.max_by("next_offset", F.struct("updated_at", "next_offset"))
    return ledger.groupBy("topic", "partition").agg(newest.alias("next_offset"))


def _with_ledger(records: DataFrame, ledger: DataFrame) -> DataFrame:
    led = ledger.select(
        F.col("topic").alias("__topic"), F.col("partition").alias("__partition"),
        F.col("next_offset").alias("__next"),
    )
    led = bounded_broadcast(led, LEDGER_BROADCAST_ROWS)
    cond = (F.col("topic") == F.col("__topic")) & (F.col("partition") == F.col("__partition"))
    return records.join(led, cond, "left")


def unapplied(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records at or above their partition's ledger offset (all when it has no row)."""
    joined = _with_ledger(records, ledger)
    keep = F.col("offset") >= F.coalesce(F.col("__next"), F.lit(0).cast("long"))
    return joined.where(keep).drop("__topic", "__partition", "__next")


def current_partitions(records: DataFrame, topics) -> DataFrame:
    """The bus partitions of ``topics`` with their smallest offset and one past the largest."""
    return records.where(F.col("topic").isin(*topics)).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))


def start_offsets(partitions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where a stream starts in each current partition: topic, partition, start_offset.

    ``partitions`` names exactly the partitions that the topics have now, with first_offset
    and end_offset.  A stored position counts while it lies between the two; otherwise the
    partition starts at its first offset.  Ledger rows for other partitions give no row.
    """
    stored = latest_ledger(ledger).select("topic", "partition", "next_offset")
    start = F.when(F.col("next_offset").between(F.col("first_offset"), F.col("end_offset")), F.col("next_offset"))
    return partitions.join(stored, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce(start, F.col("first_offset")).alias("start_offset"))


def start_offsets_json(starts: DataFrame) -> str:
    """The ``startingOffsets`` text that Kafka takes: ``{"topic": {"0": 42}}``.

    Kafka accepts it only when it names every partition of the subscribed topics and no
    others; the topics' layout bounds its size.
    """
    spec: dict[str, dict[str, int]] = {}
    for row in starts.collect():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return json.dumps(spec, sort_keys=True)


def applied_flag(records: DataFrame, ledger: DataFrame, out: str = "applied") -> DataFrame:
    """Records with a flag: true when the ledger says they were applied already."""
    joined = _with_ledger(records, ledger)
    flag = F.col("offset") < F.coalesce(F.col("__next"), F.lit(0).cast("long"))
    return joined.withColumn(out, flag).drop("__topic", "__partition", "__next")


def resume_from_offsets(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct records not yet applied according to the (latest) ledger."""
    fresh = unapplied(records.select(*RECORD_KEY, "value"), latest_ledger(ledger))
    return fresh.dropDuplicates(list(RECORD_KEY))


def drop_replays(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records applied before (below the ledger) and second deliveries are skipped.

    Identity is the three columns, so partition 1 offset 11 and partition 11
    offset 1 stay apart; the same payload at two offsets is two records.
    """
    return resume_from_offsets(records, ledger)


def advance_ledger(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Next offset per partition after consuming ``records``.

    The larger of the old value (0 if none) and one past the largest offset
    seen; partitions without records and unseen topics keep their row.
    """
    seen = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("__seen"))
    old = ledger.select("topic", "partition", F.col("next_offset").alias("__old"))
    merged = old.join(seen, ["topic", "partition"], "full_outer")
    return merged.select(
        "topic", "partition",
        F.greatest(F.coalesce("__old", F.lit(0).cast("long")),
                   F.coalesce("__seen", F.lit(0).cast("long"))).alias("next_offset"),
    )


def offset_ledger_update(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """The new ledger after consuming all records, from the latest stored rows."""
    return advance_ledger(latest_ledger(ledger), records.select("topic", "partition", "offset"))


def consumer_lag(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per partition: stored next offset, end offset and distinct records still unread.

    One pass over the distinct identities gives both the end offset and the
    unread count; partitions known only to the ledger keep a row.
    """
    led = latest_ledger(ledger)
    ids = records.select(*RECORD_KEY).distinct()
    per_part = applied_flag(ids, led).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.count_if(~F.col("applied")).alias("unread"),
    )
    return led.join(per_part, ["topic", "partition"], "full_outer").select(
        "topic", "partition", "next_offset", "end_offset",
        F.coalesce("unread", F.lit(0).cast("long")).alias("unread"),
    )
