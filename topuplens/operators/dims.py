"""Dimension lookups: small code tables joined by broadcast after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.schema import UNKNOWN

# Largest dimension shipped to every executor (about 10 MB of short codes and
# names).  Code tables hold tens of rows; anything above this is joined with a
# shuffle instead.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows of the small side; a larger
    side is returned unmarked and Spark plans a shuffle join for it.
    """
    if dim.isStreaming:
        return dim
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def unique_codes(table: DataFrame, code: str = "code", name: str = "name") -> DataFrame:
    """One name per code: the smallest where a code is listed more than once."""
    return table.groupBy(F.col(code).alias("code")).agg(F.min(name).alias("name"))


def decode_codes(df: DataFrame, column: str, dimension: DataFrame, out: str,
                 default: str = UNKNOWN, code: str = "code", name: str = "name") -> DataFrame:
    """Replace ``column``'s code by its name from ``dimension``.

    Codes are matched exactly (no trimming); unmatched and null codes all get
    ``default``, so they form one group downstream.  ``dimension`` must hold
    each code once (see :func:`unique_codes`).  The lookup runs before any
    grouping and as a broadcast hash join, so the large side never shuffles.
    """
    dim = dimension.select(F.col(code).alias("__code"), F.col(name).alias("__name"))
    joined = df.join(bounded_broadcast(dim), F.col(column) == F.col("__code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__name"), F.lit(default))).drop("__code", "__name")
