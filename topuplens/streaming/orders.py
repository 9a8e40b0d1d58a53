"""A streaming job that keeps one state per order.

Each micro-batch writes the states of the orders it saw.  States merge in any order, so
neither repeated records nor repeated batches matter.  ``orders`` holds one row per order;
it is replaced whole, from its last content and the states written since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topuplens.operators.orders import merge_order_states, order_events, order_states
from topuplens.schema import RECORD_SCHEMA
from topuplens.sinks.batches import BATCH, read_batches, rows_of_batch, write_batch
from topuplens.sources.tables import spread_across_cores
from topuplens.streaming.ledgered import EVERY_FIVE_SECONDS, run_to_end


class OrderJob:
    """Order states from a stream of bus records, in tables below ``folder``.

    A new object on the same folder goes on where the last one stopped.  ``derived``
    tables are worked out from all orders and replaced with them.  With a table of very
    many orders, ``publish_every`` spares rewriting it at each trigger; ``orders()`` is up
    to date all the same.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None, publish_every: int = 1):
        self.spark, self.folder, self.publish_every = spark, folder.rstrip("/"), publish_every
        self.derived = {"orders": lambda states: states} | (derived or {})
        states = order_states(order_events(spark.createDataFrame([], RECORD_SCHEMA)))
        self._schemas = {"changes": states.schema} | {name: f(states).schema for name, f in self.derived.items()}

    def _rows(self, name: str) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/{name}", self._schemas[name])

    def read(self, name: str) -> DataFrame:
        """``orders`` or a derived table as last published."""
        return rows_of_batch(self._rows(name), self._rows("orders").agg(F.max(BATCH)).first()[0])

    def orders(self, before: int | None = None) -> DataFrame:
        """One state per order: what was published last, and all changes since."""
        published, changes = self._rows("orders"), self._rows("changes")
        if before is not None:
            published = published.where(F.col(BATCH) < before)
        last = published.agg(F.max(BATCH)).first()[0]
        if last is None:
            return merge_order_states(changes.drop(BATCH))
        return merge_order_states(published.where(F.col(BATCH) == last).union(changes.where(F.col(BATCH) > last)).drop(BATCH))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the states of the batch's orders, and publish when it is due."""
        write_batch(order_states(order_events(spread_across_cores(batch))), f"{self.folder}/changes", batch_id)
        if batch_id % self.publish_every == 0:
            states = self.orders(before=batch_id).persist()
            # Orders are written last: their last batch is complete.
            for name in sorted(self.derived, key="orders".__eq__):
                write_batch(self.derived[name](states), f"{self.folder}/{name}", batch_id)
            states.unpersist()

    def start(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Run over a streaming DataFrame of records, from where the job last stopped."""
        for name, schema in self._schemas.items():
            self.spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("long")).write.mode(
                "append").partitionBy(BATCH).parquet(f"{self.folder}/{name}")
        return (records.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.folder}/_checkpoint")
                .trigger(**(trigger or EVERY_FIVE_SECONDS)).start())

    def run(self, records: DataFrame, trigger: dict) -> None:
        """Start, and wait for the end of the input or of the query."""
        run_to_end(self.start(records, trigger))
