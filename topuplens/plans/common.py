"""Shared loaders for the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.config import use_utc
from topuplens.operators.facts import build_facts
from topuplens.sources import read_messages, read_provinces, read_table
from topuplens.sources.tables import spread_across_cores


def load_facts(spark: SparkSession, tables_dir: str, extra_fields=(), carry=()) -> DataFrame:
    """Facts of the folder's bus records, regions decoded with its code table."""
    use_utc(spark)
    return build_facts(read_messages(spark, tables_dir), read_provinces(spark, tables_dir),
                       extra_fields=extra_fields, carry=carry)


def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus records of the folder, spread over all cores when the scan has few splits."""
    use_utc(spark)
    return read_messages(spark, tables_dir)


def load_all_facts(spark: SparkSession, tables_dir: str, extra_fields=(), dedupe: bool = True) -> DataFrame:
    """Facts of both bus topics, the notifications' own and the orders'."""
    use_utc(spark)
    records = read_table(spark, tables_dir, "topup_messages").unionByName(read_table(spark, tables_dir, "order_messages"))
    return build_facts(spread_across_cores(records), read_provinces(spark, tables_dir), extra_fields=extra_fields, dedupe=dedupe)
