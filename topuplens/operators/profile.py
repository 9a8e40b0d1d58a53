"""Profiles of a column: vector sums, capped counts, distinct values and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topuplens.config import reliable_checkpoint


def vector_sum(df: DataFrame, keys, column: str, out: str = "sums") -> DataFrame:
    """Element-wise sum of array ``column`` per key, as long as the shortest array.

    Elements are exploded with their position and summed per (key, position)
    with map-side combining; only one small row per position and key is then
    gathered, so the gathered list is bounded by the vector length, not by the
    number of rows.
    """
    keys = list(keys)
    exploded = df.select(*keys, F.size(column).alias("__n"),
                         F.posexplode_outer(column).alias("__pos", "__v"))
    per_pos = exploded.groupBy(*keys, "__pos").agg(
        F.sum("__v").alias("__s"), F.min("__n").alias("__n")
    )
    per_key = per_pos.groupBy(*keys).agg(
        F.min("__n").alias("__n"),
        F.collect_list(F.when(F.col("__pos").isNotNull(), F.struct("__pos", "__s"))).alias("__parts"),
    )
    kept = F.filter(F.array_sort("__parts"), lambda e: e["__pos"] < F.col("__n"))
    return per_key.select(*keys, F.transform(kept, lambda e: e["__s"]).alias(out))


def fact_vectors(facts: DataFrame) -> DataFrame:
    """Per fact: [1, success as 0/1, fee, latency_ms]; a null latency ends it after fee."""
    base = F.array(F.lit(1).cast("long"), F.col("success").cast("long"), F.col("fee").cast("long"))
    vec = F.when(F.col("latency_ms").isNull(), base).otherwise(
        F.concat(base, F.array(F.col("latency_ms").cast("long")))
    )
    return facts.select("date", "province", vec.alias("vector"))


def capped_counts(df: DataFrame, column: str, cap: int = 3) -> DataFrame:
    """Occurrences of each value, counting no further than ``cap``."""
    return df.groupBy(column).agg(F.least(F.count(F.lit(1)), F.lit(cap).cast("long")).alias("count"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values in ascending order (a distributed range-partitioned sort).

    The distinct values are staged first, so the sort's sampling pass reads
    them instead of recomputing the input.
    """
    return reliable_checkpoint(df.select(column).distinct()).orderBy(column)


def singleton_values(df: DataFrame, column: str) -> DataFrame:
    """Values that occur exactly once."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("__n")).where("__n = 1").select(column)


_SEGMENT_SCHEMA = T.StructType([
    T.StructField("__key", T.StringType(), True),
    T.StructField("__lo", T.LongType(), True),
    T.StructField("__hi", T.LongType(), True),
    T.StructField("__gap", T.LongType(), True),
    T.StructField("__n", T.LongType(), True),
])
_SEGMENT_COLUMNS = ["__key", "__lo", "__hi", "__gap", "__n"]


def _segments(batches):
    """Summarise runs of sorted (key, value, multiplicity) rows.

    Input batches come from one range partition, sorted by key then value, so
    a key's rows are contiguous; one row per key and partition leaves with
    the first and last value, the largest step between neighbours and the
    number of input rows.
    """
    import numpy as np
    import pandas as pd

    current = None  # [key, lo, hi, gap, n] of the run still open
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["__key"].to_numpy(dtype=object)
        vals = pdf["__v"].to_numpy(dtype="int64")
        mult = pdf["__m"].to_numpy(dtype="int64")
        change = np.ones(len(keys), dtype=bool)
        if len(keys) > 1:
            change[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], len(keys))
        steps = np.diff(vals)
        done = []
        for s, e in zip(starts, ends):
            k, lo, hi, n = keys[s], int(vals[s]), int(vals[e - 1]), int(mult[s:e].sum())
            gap = int(steps[s:e - 1].max()) if e - s > 1 else None
            if current is not None and current[0] == k:
                found = [g for g in (current[3], gap, lo - current[2]) if g is not None]
                current[2], current[3], current[4] = hi, max(found), current[4] + n
                continue
            if current is not None:
                done.append(tuple(current))
            current = [k, lo, hi, gap, n]
        if done:
            yield pd.DataFrame(done, columns=_SEGMENT_COLUMNS)
    if current is not None:
        yield pd.DataFrame([tuple(current)], columns=_SEGMENT_COLUMNS)


def max_gap(df: DataFrame, column: str, keys=(), out: str = "gap") -> DataFrame:
    """Largest difference between neighbouring sorted values of ``column`` per key.

    ``column`` is a long (use epoch milliseconds for times).  Equal values
    give 0; a key with fewer than two rows gives null; with no keys the result
    is one row.  Exact and skew-proof: values collapse to (value,
    multiplicity) with map-side combining, so a hot value is one row; the
    rows are range-partitioned on (key, value), so no partition exceeds its
    share even when one key holds most rows; each sorted partition is
    summarised in one vectorised pass; and the summaries -- one per key and
    partition -- are stitched with a ``lag``.
    """
    keys = list(keys)
    key_type = T.StructType([df.schema[k] for k in keys])
    key_col = F.to_json(F.struct(*keys)) if keys else F.lit("{}")
    rows = df.select(key_col.alias("__key"), F.col(column).cast("long").alias("__v")).where(
        F.col("__v").isNotNull()
    )
    # Staged once: range partitioning samples its input in a separate pass,
    # which would otherwise recompute everything upstream.
    distinct = reliable_checkpoint(rows.groupBy("__key", "__v").agg(F.count(F.lit(1)).alias("__m")))
    ordered = distinct.repartitionByRange("__key", "__v").sortWithinPartitions("__key", "__v")
    segments = ordered.mapInPandas(_segments, _SEGMENT_SCHEMA)
    w = Window.partitionBy("__key").orderBy("__lo")
    stitched = segments.withColumn("__step", F.col("__lo") - F.lag("__hi").over(w))
    best = stitched.groupBy("__key").agg(
        F.greatest(F.max("__gap"), F.max("__step")).alias("__best"), F.sum("__n").alias("__n")
    )
    gap = (
        F.when(F.coalesce(F.col("__n"), F.lit(0)) < 2, F.lit(None).cast("long"))
        .otherwise(F.coalesce(F.col("__best"), F.lit(0).cast("long")))
        .alias(out)
    )
    if keys:
        parsed = F.from_json("__key", key_type)
        return best.select(*[parsed[k].alias(k) for k in keys], gap)
    one = df.sparkSession.range(1).select(F.lit("{}").alias("__key"))
    return one.join(best, "__key", "left").select(gap)
