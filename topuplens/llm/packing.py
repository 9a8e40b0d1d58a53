"""Best-fit packing of tokenised documents into fixed-length training sequences.

The packing is planned on the histogram of lengths, not on documents: for each
length, longest first, the plan says which ranks of that length go to which run of
alike sequences.  Its size depends on the sequence length alone.  Documents then
take their slots by joining on their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.llm.staging import read_corpus
from topuplens.llm.tokens import WordEncoder, tokenizer_json
from topuplens.llm.words import parts
from topuplens.staging import staged

SEQUENCE_TOKENS = 2048
END_ID = 0
PLAN_SCHEMA = "length int, first_rank long, end_rank long, first_sequence long, per_sequence int, base int"


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows of ``PLAN_SCHEMA``.

    Items of a length with ranks ``first_rank`` up to ``end_rank`` fill sequences
    from ``first_sequence`` on, ``per_sequence`` in each, from offset ``base``.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free tokens: (first sequence, count)
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, count = 0, histogram[length]
        while rank < count:
            # The fullest sequences that still take this length, else new ones.
            free = next((r for r in range(length, capacity + 1) if room[r]), None)
            each = (free or capacity) // length
            if free is None:
                free, runs = capacity, [(sequences, -(-(count - rank) // each))]
                sequences += runs[0][1]
            else:
                runs, room[free] = room[free], []
            for first, many in runs:
                filled = min(many, (count - rank) // each)
                if filled:
                    plan.append((length, rank, rank + filled * each, first, each, capacity - free))
                    room[free - each * length].append((first, filled))
                    rank += filled * each
                if filled < many and rank < count:
                    plan.append((length, rank, count, first + filled, each, capacity - free))
                    room[free - (count - rank) * length].append((first + filled, 1))
                    rank, filled = count, filled + 1
                if filled < many:
                    room[free].append((first + filled, many - filled))
    return plan


def _pieces(tokenizer: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chunk = WordEncoder.of(tokenizer), TaskContext.get().partitionId()
        ranks = [0] * (capacity + 1)
        for part in parts(batches):
            rows = []
            for key, ids in zip(part.column("doc_id").to_pylist(), encoder.encode_closed(part.column("text"), END_ID),
                                strict=True):
                start, piece, total = 0, 0, len(ids) // 4
                length = total % capacity or capacity
                while start < total:
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((key, piece, start, length, crc, chunk, ranks[length]))
                    ranks[length] += 1
                    start, piece, length = start + length, piece + 1, capacity
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*rows, strict=True),
                (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "piece", "start", "length", "ids_crc32", "chunk", "chunk_rank"])

    return cut


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Reads doc_id and text; a null text is empty and every document ends with the
    end id.  Documents longer than ``capacity`` are cut, the first piece being the
    short one.  One row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Sequences are filled from 0 without gaps.  Rows that
    repeat a doc_id are packed as documents of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = staged(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _pieces(tokenizer_json(tokenizer_dir), capacity),
            "doc_id long, piece int, start long, length int, ids_crc32 long, chunk int, chunk_rank long"),
        "packing-pieces")
    # Ranks count within the task that cut the piece; earlier tasks' counts make them global.
    counts = staged(pieces.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("pieces")), "packing-counts")
    before = counts.select("length", "chunk", (F.sum("pieces").over(
        Window.partitionBy("length").orderBy("chunk")) - F.col("pieces")).alias("before"))
    histogram = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("pieces")).collect()}
    plan = spark.createDataFrame(plan_slots(histogram, capacity), PLAN_SCHEMA)
    ranked = pieces.join(before, ["length", "chunk"]).withColumn("rank", F.col("chunk_rank") + F.col("before"))
    place = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(
            F.col("first_rank"), F.col("end_rank") - 1))
        .select("doc_id", "piece", "start", ranked["length"].cast("long").alias("length"), "ids_crc32",
                (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
                (F.col("base") + place % F.col("per_sequence") * ranked["length"]).cast("long").alias("offset"))
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; see ``pack_documents``."""
    return pack_documents(read_corpus(spark, tables_dir))
