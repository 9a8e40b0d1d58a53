"""Report sinks.

Reports go to Parquet folders (or any file format) or to a JDBC table.
Appends are plain appends: running a job twice over the same input writes
its rows twice, which is what a report log wants.  Tables that are replaced as a
whole or gain rows batch by batch are in :mod:`topuplens.sinks.batches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.schema import RECORD_KEY
from topuplens.staging import staged


def append_report(df: DataFrame, target: str, fmt: str = "parquet", jdbc: dict | None = None) -> None:
    """Append report rows to a folder, or to a JDBC table when ``jdbc`` gives url/table/properties."""
    if jdbc:
        df.write.jdbc(jdbc["url"], jdbc["table"], mode="append", properties=jdbc.get("properties", {}))
    else:
        df.write.mode("append").format(fmt).save(target)


FACT_SCHEMA_DDL = (
    "topic string, partition int, offset bigint, event_time timestamp, date string, hour string, "
    "minute string, province string, success boolean, requested_fee bigint, fee bigint, latency_ms bigint"
)
_FACT_COLUMNS = [c.split()[0] for c in FACT_SCHEMA_DDL.split(", ")]


def publish_facts(facts: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write facts as a Parquet table partitioned by date, or ``append`` them to one.

    Rows are range-partitioned on (date, record identity), so each task writes
    one or two day folders and a day holding a third of all rows is split
    over many tasks instead of landing in one.  Reports reading the table
    prune days and read only the columns they use.
    """
    ordered = facts.select(*_FACT_COLUMNS).repartitionByRange("date", "topic", "partition", "offset")
    ordered.sortWithinPartitions("date").write.mode(mode).partitionBy("date").parquet(target)


def read_facts(spark, path: str) -> DataFrame:
    """A published fact table with its declared types (dates stay text)."""
    return spark.read.schema(FACT_SCHEMA_DDL).parquet(path).select(*_FACT_COLUMNS)


def refresh_facts(delivery: DataFrame, target: str) -> DataFrame:
    """Add a delivery's facts to the published table and return what that changed.

    Per date and region of the delivery: orders and success fee in the table before and
    after.  Only facts that the table lacks are written, into the folders of their dates,
    so the same delivery again changes nothing, also after a run that broke off.
    """
    spark = delivery.sparkSession
    delivery = staged(delivery.select(*_FACT_COLUMNS), "delivery")
    touched = delivery.select("date", "province").distinct()

    def figures(suffix: str) -> DataFrame:
        stored = read_facts(spark, target).join(F.broadcast(delivery.select("date").distinct()), "date", "left_semi")
        return stored.groupBy("date", "province").agg(
            F.count(F.lit(1)).alias(f"orders_{suffix}"), F.sum("fee").alias(f"fee_{suffix}"))

    before = staged(figures("before"), "figures")
    stored = read_facts(spark, target).join(F.broadcast(delivery.select("date").distinct()), "date", "left_semi")
    publish_facts(delivery.join(stored, ["date", *RECORD_KEY], "left_anti"), target, mode="append")
    changed = touched.join(before, ["date", "province"], "left").join(figures("after"), ["date", "province"], "left")
    return changed.na.fill(0).select("date", "province", "orders_before", "orders_after", "fee_before", "fee_after")


def merge_additive(current: DataFrame | None, delta: DataFrame, keys, measures,
                   maxima=()) -> DataFrame:
    """Add ``delta`` into ``current``: new keys are inserted, existing keys add measures.

    ``maxima`` columns keep the larger value instead of the sum.  Both sides
    are per-key totals, so the union is as small as the key space.
    """
    cols = list(keys) + list(measures) + list(maxima)
    both = delta.select(*cols) if current is None else current.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*keys).agg(
        *[F.sum(m).cast("long").alias(m) for m in measures],
        *[F.max(m).alias(m) for m in maxima],
    )


def to_counters(df: DataFrame, key: str, fields: dict) -> DataFrame:
    """Unpivot measures into (key, field, value) counter rows.

    ``key`` is a column holding the counter key; ``fields`` maps field name
    (a literal or a Column giving it) to the measure column.
    """
    parts = []
    for name, measure in fields.items():
        field = F.lit(name) if isinstance(name, str) else name
        parts.append(df.select(F.col(key).alias("key"), field.alias("field"),
                               F.col(measure).cast("long").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_lines(lines: DataFrame, topic: str, target: str | None = None,
                  kafka_options: dict | None = None) -> None:
    """Send each line as one message with no key.

    With ``kafka_options`` the lines go to the Kafka topic; otherwise they are
    appended as (key, value) rows to ``<target>/<topic>``.  Values are passed
    through byte for byte; order is not kept.
    """
    msgs = lines.where(F.col("value").isNotNull()).select(
        F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
    if kafka_options:
        msgs.write.format("kafka").options(**kafka_options).option("topic", topic).save()
    else:
        if target is None:
            raise ValueError("a target folder or Kafka options are required")
        msgs.write.mode("append").parquet(f"{target.rstrip('/')}/{topic}")
