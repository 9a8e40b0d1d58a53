"""Shards cut from a Hilbert curve through several metadata columns.

Each column's values are quantised to cells of about equal row counts.  Documents are
sorted by where their cells lie on a Hilbert curve, and the sorted run is cut into shards.
Neighbours on the curve are close in every column, so a filter on any of the columns can
skip most files by their minimum and maximum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.config import run_dir
from topuplens.llm.staging import read_corpus
from topuplens.staging import staged_in_order

SHARDS = 24
DIMENSIONS = ("lang", "source", "n_chars")
CELL_BITS = 5


def hilbert_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Where each point lies on the Hilbert curve through a grid of ``2 ** bits`` cells a side."""
    axes = [np.asarray(c, dtype=np.int64).copy() for c in cells]
    # From the coarsest level down, turn each sub-cube as the curve enters it.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = axis >> level & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    # Gray code across the axes.
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turned) >> level & 1
    return index


def _before(parts: DataFrame, weight: Column) -> DataFrame:
    """``_part`` and the total ``_before`` it; one row for each task that wrote."""
    totals = parts.groupBy("_part").agg(weight.alias("_sum"))
    return F.broadcast(totals.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_before")))


def cell_bounds(docs: DataFrame, column: str, cells: int) -> list[tuple[int, object]]:
    """Each cell that holds values, with its smallest: at most ``cells`` pairs, counted over all rows."""
    counts = staged_in_order(docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")), "shard-values", "value")
    total = counts.agg(F.sum("rows")).first()[0] or 1
    running = F.sum("rows").over(Window.partitionBy("_part").orderBy("_row")) - F.col("rows")
    cell = F.floor((F.col("_before") + F.col("_running")) * cells / total)
    found = (counts.withColumn("_running", running).join(_before(counts, F.sum("rows")), "_part")
             .groupBy(cell.alias("cell")).agg(F.min("value").alias("value")).orderBy("cell").collect())
    return [(row.cell, row.value) for row in found]


def curve_position(docs: DataFrame, dimensions: tuple[str, ...], bits: int = CELL_BITS) -> Column:
    """A column with each row's place on the curve; null values lie in the first cell."""
    def cell(name: str) -> Column:
        reached = F.lit(0)
        for number, least in cell_bounds(docs, name, 1 << bits):
            reached = F.when(F.col(name) >= F.lit(least), number).otherwise(reached)
        return reached.cast("int")

    @F.pandas_udf("long")
    def place(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([c.to_numpy() for c in cells], bits))

    return place(*[cell(name) for name in dimensions])


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> None:
    """Write every document to ``folder`` in ``shards`` folders ``shard=N`` along the curve.

    Row counts of shards differ by at most one; ``slot`` counts a shard's rows from 0.
    Rows at one place of the curve go by text digest, so copies stand together, then by
    doc_id.  Reads doc_id, text and the ``dimensions``, which may hold nulls; all columns
    are written, but for existing ones called shard or slot.  Repeated rows are all kept.
    An empty table writes no shard.
    """
    ordered = staged_in_order(
        docs.drop("shard", "slot").withColumns({"_curve": curve_position(docs, dimensions), "_text": F.crc32("text")}),
        "shard-order", "_curve", "_text", "doc_id")
    total = ordered.count()
    rank = F.col("_before") + F.col("_row")
    shard = F.expr(f"(_rank * {shards}) div {max(total, 1)}")
    # The first rank r with r * shards >= shard * total.
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    (ordered.join(_before(ordered, F.count(F.lit(1))), "_part").withColumn("_rank", rank)
     .withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first)
     .drop("_part", "_row", "_before", "_rank", "_curve", "_text")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to shards of equal row counts and list them as read back.

    doc_id, size (bytes of the text and 8 for its id), text_crc32, law ('rows'), shard,
    slot and grown_shard, which is null: another shard count moves rows everywhere.
    """
    folder = run_dir(spark, "shards")
    docs = read_corpus(spark, tables_dir)
    write_shards(docs, folder)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
