"""Consumer-position queries: resume, replay filtering, ledger update and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import offsets as ox
from topuplens.plans.common import load_records
from topuplens.sources import read_ledger, read_table


def resume_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records at or above their partition's stored offset."""
    return ox.resume_from_offsets(load_records(spark, tables_dir), read_ledger(spark, tables_dir))


def drop_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records not applied before, each delivered once."""
    return ox.drop_replays(load_records(spark, tables_dir), read_ledger(spark, tables_dir))


def offset_ledger_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset per partition after consuming every record; idle partitions kept."""
    return ox.offset_ledger_update(load_records(spark, tables_dir), read_ledger(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored next offset, end offset and unread records per partition."""
    return ox.consumer_lag(load_records(spark, tables_dir), read_ledger(spark, tables_dir))


def stream_start_offsets(spark: SparkSession, tables_dir: str, topics=("topup-notify", "order-flow")) -> DataFrame:
    """Where a stream over the topics starts in each of their current partitions."""
    records = read_table(spark, tables_dir, "topup_messages").select("topic", "partition", "offset").union(
        read_table(spark, tables_dir, "order_messages").select("topic", "partition", "offset"))
    return ox.start_offsets(ox.current_partitions(records, topics), read_ledger(spark, tables_dir))
