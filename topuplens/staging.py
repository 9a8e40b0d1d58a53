"""Written intermediate tables, total orders and skew-safe joins shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.config import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Cuts the lineage: later passes, and tasks repeated after a lost executor,
    read the written columns instead of computing them again.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def staged_in_order(df: DataFrame, name: str, *order: str) -> DataFrame:
    """``df`` written in a total order.

    ``_part`` numbers the sorted ranges and ``_row`` the rows of one; a group of rows that
    are equal in part of the order may lie in many ranges.
    """
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()))
    return staged(placed, name).withColumns({
        "_part": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_place")


# A key above this share of the rows is split over SALTS tasks.  At most 1 / HOT_SHARE keys
# can be that frequent, so the list of them is safe to broadcast at any size of the input.
HOT_SHARE = 0.001
SALTS = 32


def join_frequent(left: DataFrame, right: DataFrame, key: str, count: str, spread: Column,
                  how: str = "inner") -> DataFrame:
    """Join on ``key`` where a few keys may hold a large share of ``left``'s rows.

    ``right`` has one row per key and ``count``, the number of ``left`` rows with
    that key.  Rows of frequent keys are dealt over ``SALTS`` tasks by ``spread``
    (an integer column of ``left``), and the matching ``right`` rows are repeated
    as often.  The result equals a plain join on ``key``.
    """
    total = right.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) > F.lit(max(total * HOT_SHARE, 1000.0))
    frequent = right.where(hot).select(F.col(key).alias("_hot_key"))
    left = left.join(F.broadcast(frequent), F.col(key) == F.col("_hot_key"), "left")
    left = left.withColumn(
        "_salt", F.when(F.col("_hot_key").isNotNull(), F.pmod(spread, F.lit(SALTS)).cast("int")).otherwise(0)
    ).drop("_hot_key")
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    right = right.withColumn("_salt", F.explode(salts))
    return left.join(right, [key, "_salt"], how).drop("_salt")
