"""Tables written batch by batch: ordinary Parquet tables partitioned by ``batch_id``.

A batch that runs again overwrites its own partition and nothing else, so it never
counts twice and older rows are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` as the rows of one batch, in place of what the same batch wrote before."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(folder))


def read_batches(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """All rows with their ``batch_id``; a table without rows needs its ``schema``."""
    reader = spark.read
    if schema is not None:
        fields = [f for f in schema if f.name != BATCH]
        reader = reader.schema(StructType(fields).add(BATCH, LongType()))
    return reader.parquet(folder)


def latest_batch(table: DataFrame) -> DataFrame:
    """The rows of the last batch that wrote any."""
    return rows_of_batch(table, table.agg(F.max(BATCH)).first()[0])


def rows_of_batch(table: DataFrame, batch_id: int | None) -> DataFrame:
    """One batch's rows; none without a ``batch_id``."""
    return table.where(F.lit(False) if batch_id is None else F.col(BATCH) == batch_id).drop(BATCH)


def replace_snapshot(df: DataFrame, view: str, folder: str) -> DataFrame:
    """Make ``df`` the whole content of the catalog view ``view`` and return the view.

    The rows go to a new folder below ``folder``; then the view is pointed at it in one
    step.  Readers of the view see the content before until then, never an empty or
    partial one.  Old folders stay for readers that are still at work.
    """
    target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(target)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{target}`")
    return df.sparkSession.table(view)
