"""Streams whose aggregation state lives in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topuplens.operators.facts import build_facts
from topuplens.schema import RECORD_KEY
from topuplens.sinks.batches import write_batch


def hourly_revenue_watermarked(records: DataFrame, provinces: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Streaming hourly success totals that close each hour once the watermark passes it.

    Records later than ``lateness`` behind the largest event time seen are
    dropped.  Copies of a record are dropped on (identity, event_time), so
    the deduplication state is evicted with the watermark as well; output
    rows are final and written once in append mode.
    """
    facts = build_facts(records, provinces, dedupe=False).where(F.col("success"))
    deduped = facts.withWatermark("event_time", lateness).dropDuplicates([*RECORD_KEY, "event_time"])
    hours = deduped.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("successes"), F.sum("fee").alias("fee")
    )
    return hours.select(
        F.date_format("w.start", "yyyy-MM-dd").alias("date"),
        F.date_format("w.start", "HH").alias("hour"),
        "successes", "fee",
    )


def word_counts(lines: DataFrame) -> DataFrame:
    """Running count per token; tokens are split on single spaces, empty ones dropped.

    Tabs stay inside tokens and case is kept.  Null lines add nothing.
    """
    words = lines.select(F.explode(F.split(F.col("value"), " ")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_snapshot_sink(df: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish a complete-mode aggregation as a snapshot table that each trigger replaces.

    Its rows are the :func:`~topuplens.sinks.batches.latest_batch` of ``folder``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, batch_id)

    return (
        df.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def start_append_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write finished rows once to a Parquet folder (exactly once through the sink's log)."""
    return (
        df.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
