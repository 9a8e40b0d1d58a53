"""Replay-safe micro-batch jobs over bus records.

A job keeps everything below one folder: Spark's streaming checkpoint, which says where the
source goes on, and plain tables partitioned by the micro-batch that wrote them.

- Totals tables hold each batch's partial totals; reading adds them up.
- ``applied`` holds which offsets a batch counted, as one bitmap per partition and block of
  32,768 offsets.  A record whose bit an earlier batch has set is skipped, so second
  deliveries change nothing and late records count, in any order and any split.
- ``positions`` holds one past the largest offset seen per partition, and how many new
  records the batch had, for monitoring and hand-over.

A batch that runs again after a failure finds only the bits of earlier batches and
overwrites its own rows, so it does not matter where it was cut off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topuplens.operators.facts import build_facts, checked_records, narrow_checked, rejects_from_checked
from topuplens.operators.offsets import unapplied
from topuplens.schema import LEDGER_SCHEMA, RECORD_KEY, RECORD_SCHEMA
from topuplens.sinks.batches import BATCH, read_batches, rows_of_batch, write_batch
from topuplens.sinks.tables import merge_additive

EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}


@dataclass(frozen=True)
class Totals:
    """An additive totals table: per-key measures summed over batches."""

    name: str
    delta: Callable[[DataFrame], DataFrame]
    keys: tuple
    measures: tuple
    maxima: tuple = ()


@dataclass
class StreamReport:
    """What a job keeps of its records.

    ``totals`` are added up over batches.  ``derived`` tables are worked out from the
    summed totals after each batch and replaced whole.  ``selected`` tables gain each
    batch's facts that a function picks.  ``quarantine`` names a table of rejects.
    """

    totals: list[Totals] = field(default_factory=list)
    derived: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = field(default_factory=dict)
    selected: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    quarantine: str | None = None
    extra_fields: tuple = ()
    carry: tuple = ()


def _block() -> Column:
    return F.bitmap_bucket_number("offset").alias("block")


def counted_offsets(records: DataFrame) -> DataFrame:
    """One bitmap of offsets per partition and block."""
    return records.groupBy("topic", "partition", _block()).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))


def seen_blocks(records: DataFrame) -> DataFrame:
    """The blocks of offsets that the records lie in, with one past the largest offset of each."""
    return records.groupBy("topic", "partition", _block()).agg((F.max("offset") + 1).alias("next_offset"))


def not_counted(records: DataFrame, applied: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Records whose offset has no bit in ``applied``, of which only the blocks at hand are read.

    ``blocks`` passes the records' :func:`seen_blocks` where they are known already.
    """
    touched = (seen_blocks(records) if blocks is None else blocks).select("topic", "partition", "block")
    marks = applied.join(touched, ["topic", "partition", "block"], "left_semi").groupBy(
        F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "block").agg(
        F.bitmap_or_agg("bits").alias("bits"))
    place = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    counted = F.col("bits").isNotNull() & (F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1)
    return records.join(
        marks, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
        & (F.bitmap_bucket_number("offset") == F.col("block")), "left"
    ).where(~counted).select(*records.columns)


class LedgeredJob:
    """Keeps a :class:`StreamReport` of bus records in tables below ``folder``.

    A new object on the same folder goes on where the last one stopped.
    ``initial_ledger`` gives the first start per bus partition (for example stored
    consumer offsets): records below it were applied elsewhere.
    """

    def __init__(self, spark: SparkSession, folder: str, report: StreamReport, provinces: DataFrame,
                 initial_ledger: DataFrame | None = None):
        self.spark, self.folder, self.report, self.provinces = spark, folder.rstrip("/"), report, provinces
        self.initial_ledger = initial_ledger
        no_records = spark.createDataFrame([], RECORD_SCHEMA)
        tables, _ = self._partial_tables(self._checked(no_records))
        tables |= {"applied": counted_offsets(no_records), "positions": self._positions(seen_blocks(no_records), counted_offsets(no_records)),
                   "start": spark.createDataFrame([], LEDGER_SCHEMA)}
        self._schemas = {name: df.schema for name, df in tables.items()}
        totals = {t.name: self._summed(t, tables[t.name]) for t in report.totals}
        self._schemas |= {name: derive(totals).schema for name, derive in report.derived.items()}

    def _checked(self, records: DataFrame) -> DataFrame:
        """Records with the fields that the report needs; only rejects keep their line."""
        return narrow_checked(checked_records(records, self.report.extra_fields, self.report.carry))

    def fresh(self, batch: DataFrame, batch_id: int, blocks: DataFrame | None = None) -> DataFrame:
        """The batch's records that no earlier batch has counted, each once and checked.

        Copies meet in one task, which parses the lines before it sorts out copies, so whole
        lines are neither sorted nor cached.
        """
        applied = self.rows("applied").where(F.col(BATCH) < batch_id)
        checked = self._checked(unapplied(batch, self.read("start")).repartition(*RECORD_KEY))
        return not_counted(checked, applied, seen_blocks(batch) if blocks is None else blocks).dropDuplicates(list(RECORD_KEY))

    def _partial_tables(self, checked: DataFrame) -> tuple[dict[str, DataFrame], list[DataFrame]]:
        """The batch's own rows of each table, and what was cached for them."""
        report, cached, tables = self.report, [], {}
        if report.quarantine:
            tables[report.quarantine] = rejects_from_checked(checked, dedupe=False)
        if report.totals or report.selected:
            facts = build_facts(None, self.provinces, report.extra_fields, report.carry, dedupe=False,
                                checked=checked)
            # A single table needs few of the columns, and only those are worked out then.
            if len(report.totals) + len(report.selected) > 1:
                cached.append(facts.persist())
            tables |= {t.name: t.delta(facts).select(*t.keys, *t.measures, *t.maxima) for t in report.totals}
            tables |= {name: select(facts) for name, select in report.selected.items()}
        return tables, cached

    @staticmethod
    def _positions(blocks: DataFrame, counted: DataFrame) -> DataFrame:
        seen = blocks.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
        new = counted.groupBy("topic", "partition").agg(F.sum(F.bitmap_count("bits")).alias("records"))
        return seen.join(new, ["topic", "partition"], "left").withColumn("records", F.coalesce("records", F.lit(0).cast("long")))

    @staticmethod
    def _summed(t: Totals, partials: DataFrame) -> DataFrame:
        return merge_additive(None, partials, t.keys, t.measures, t.maxima)

    def rows(self, name: str) -> DataFrame:
        """All rows of a table with the ``batch_id`` that wrote them."""
        return read_batches(self.spark, f"{self.folder}/{name}", self._schemas[name])

    def read(self, name: str) -> DataFrame:
        """A table as it stands: totals added up, derived tables as last replaced, others whole."""
        for t in self.report.totals:
            if t.name == name:
                return self._summed(t, self.rows(name))
        if name in self.report.derived:
            # Positions are written last, so this is the last batch that is complete.
            return rows_of_batch(self.rows(name), self.rows("positions").agg(F.max(BATCH)).first()[0])
        return self.rows(name).drop(BATCH)

    def ledger(self) -> DataFrame:
        """The next offset per bus partition, idle ones included."""
        known = self.rows("start").select("topic", "partition", "next_offset").union(
            self.rows("positions").select("topic", "partition", "next_offset"))
        return known.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))

    def triggers(self) -> DataFrame:
        """Per trigger that read input: its number, partitions with a stored position, new records."""
        per_batch = self.rows("positions").groupBy(BATCH).agg(F.sum("records").alias("new_records"))
        first = self.rows("start").select("topic", "partition", F.lit(-1).cast("long").alias(BATCH)).union(
            self.rows("positions").select("topic", "partition", BATCH)).groupBy("topic", "partition").agg(
            F.min(BATCH).alias(BATCH)).groupBy(BATCH).agg(F.count(F.lit(1)).alias("known"))
        # One row per trigger.
        known = F.sum(F.coalesce("known", F.lit(0))).over(Window.orderBy(BATCH))
        return first.join(per_batch, BATCH, "full").withColumn("ledger_rows", known).where(
            F.col("new_records").isNotNull()).select(F.col(BATCH).alias("trigger"), "ledger_rows", "new_records")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of records; the same ``batch_id`` again replaces its own rows."""
        batch = batch.select(*RECORD_KEY, "value", "arrival_time")
        blocks = seen_blocks(batch).persist()
        fresh = self.fresh(batch, batch_id, blocks).persist()
        tables, cached = self._partial_tables(fresh)
        try:
            # Writing ``applied`` drops what was cached from it, so it comes after the others.
            for name, df in (tables | {"applied": counted_offsets(fresh)}).items():
                write_batch(df, f"{self.folder}/{name}", batch_id)
            totals = {t.name: self.read(t.name) for t in self.report.totals} if self.report.derived else {}
            for name, derive in self.report.derived.items():
                write_batch(derive(totals), f"{self.folder}/{name}", batch_id)
            counted = self.rows("applied").where(F.col(BATCH) == batch_id)
            write_batch(self._positions(blocks, counted), f"{self.folder}/positions", batch_id)
        finally:
            for df in [*cached, fresh, blocks]:
                df.unpersist()

    def prepare(self) -> None:
        """Create the tables, so that readers find them before any record arrives."""
        for name, schema in self._schemas.items():
            self.spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("long")).write.mode(
                "append").partitionBy(BATCH).parquet(f"{self.folder}/{name}")
        if self.initial_ledger is not None and self.rows("positions").isEmpty():
            write_batch(self.initial_ledger.select("topic", "partition", "next_offset"), f"{self.folder}/start", 0)

    def start(self, records: DataFrame, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        """Run over a streaming DataFrame of records, from where the job last stopped."""
        self.prepare()
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.folder}/_checkpoint")
        if name:
            writer = writer.queryName(name)
        return writer.trigger(**(trigger or EVERY_FIVE_SECONDS)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
