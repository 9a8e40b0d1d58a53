"""Batch and streaming readers.

Tables are Parquet files named ``<table>.parquet`` in a folder given by the
caller.  Streams come from Kafka in production; any file format with the same
columns serves as a replayable stand-in (one file per delivery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.schema import CORRUPT_COLUMN, LOG_FIELDS, RECORD_SCHEMA, log_schema

# Every micro-batch has a fixed cost: state, checkpoints and table commits.  For a stored table
# read as a stream, the amount of data then sets their number, not how many files hold it.
BACKLOG = {"maxBytesPerTrigger": str(512 * 1024**2)}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder; filters and projections reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_across_cores(df: DataFrame, keys=("topic", "partition", "offset")) -> DataFrame:
    """Spread a scan that has fewer splits than task slots over every slot.

    A single large row group or a handful of files would leave the JSON
    parsing to one or two tasks.  Rows are hash-partitioned on the record
    identity, so copies of a record meet in one task and the later
    deduplication needs no shuffle of its own.  Large inputs already have
    more splits than slots and pass unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    present = [k for k in keys if k in df.columns]
    return df.repartition(slots, *present) if len(present) == len(keys) else df.repartition(slots)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus records: topic, partition, offset, value (a JSON log line), arrival_time."""
    return spread_across_cores(read_table(spark, tables_dir, "topup_messages"))


def read_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region code table: code, name."""
    return read_table(spark, tables_dir, "province_codes")


def read_code_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other code tables: table_name, code, name."""
    return read_table(spark, tables_dir, "code_tables")


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored consumer positions: topic, partition, next_offset, updated_at."""
    return read_table(spark, tables_dir, "offset_ledger")


def read_doc_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed documents: collection, doc_type, doc_key, id, title, content, version."""
    return read_table(spark, tables_dir, "doc_store")


def read_doc_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document change and read requests with their sequence numbers."""
    return read_table(spark, tables_dir, "doc_requests")


def read_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored searches: kind, fields, terms and range bounds."""
    return read_table(spark, tables_dir, "search_requests")


def read_console_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the console feed: line_id, received_at, value."""
    return read_table(spark, tables_dir, "console_lines")


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines log files read with the declared 26-field string schema.

    Absent keys and JSON nulls become null; a line that is not a JSON object
    keeps its text in ``_corrupt_record``.  No schema inference pass is run.
    """
    return (
        spark.read.schema(log_schema(LOG_FIELDS, corrupt=True))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(path)
    )


def read_log_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Lines of log files as bus records, for every operator that takes records.

    Lines have no position on a bus: ``topic`` names the file, ``partition``
    and ``offset`` are null, and equal lines are separate records.  Callers
    therefore pass ``dedupe=False`` where copies would collapse.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        "value",
    )


def read_log_stream(spark: SparkSession, fmt: str, options: dict | None = None,
                    path: str | None = None, starts: DataFrame | None = None) -> DataFrame:
    """Bus records as a streaming DataFrame with the record columns.

    ``fmt="kafka"`` subscribes through the Kafka source (``subscribe`` and
    ``kafka.bootstrap.servers`` come in ``options``); with ``starts``, from
    :func:`~topuplens.operators.offsets.start_offsets`, each partition starts where
    they say, otherwise at the earliest offset.
    Any other format reads files holding the record columns, oldest first, one
    file per micro-batch unless ``maxFilesPerTrigger`` says otherwise.
    """
    options = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        if starts is not None:
            from topuplens.operators.offsets import start_offsets_json

            options.setdefault("startingOffsets", start_offsets_json(starts))
        options.setdefault("startingOffsets", "earliest")
        raw = reader.options(**options).load()
        return raw.select(
            "topic", "partition", "offset",
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").cast("timestamp_ntz").alias("arrival_time"),
        )
    options.setdefault("maxFilesPerTrigger", "1")
    reader = reader.schema(RECORD_SCHEMA).options(**options)
    return reader.load(path) if path else reader.load()


def read_text_stream(spark: SparkSession, fmt: str, options: dict | None = None,
                     path: str | None = None) -> DataFrame:
    """Lines of text as a stream with a ``value`` column.

    ``fmt="socket"`` reads a socket (``host``, ``port``); file formats read the
    folder one file per micro-batch.
    """
    options = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt != "socket":
        options.setdefault("maxFilesPerTrigger", "1")
    reader = reader.options(**options)
    return reader.load(path) if path else reader.load()


def read_stream_table(spark: SparkSession, path: str, schema, options: dict | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Files of a table as a stream, one file per micro-batch by default.

    ``maxBytesPerTrigger`` sizes micro-batches by their data instead (see ``BACKLOG``).
    """
    options = dict(options or {})
    if "maxBytesPerTrigger" not in options:
        options.setdefault("maxFilesPerTrigger", "1")
    return spark.readStream.format(fmt).schema(schema).options(**options).load(path)
