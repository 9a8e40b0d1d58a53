"""Token-id store: concatenated id arrays with Elias-Fano coded document boundaries.

The store is a Parquet table of blocks.  A shard is what one task wrote: documents
in ascending id order, cut into blocks.  Each block holds

- ``ids``: the ids of its documents, one after the other, each document closed by
  an end id, as 16-bit (``width`` 2) or 32-bit little-endian integers;
- ``high``, ``low``, ``low_bits``: the ends of its documents in that array, coded by
  Elias and Fano in about 2 + log2(ids / documents) bits a document;
- ``samples``: where every 64th one-bit of ``high`` stands, so that selecting one
  boundary reads a few bytes;
- ``first_id``: how many ids of the shard come before the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.config import run_dir
from topuplens.llm.staging import read_corpus
from topuplens.llm.tokens import WordEncoder, tokenizer_json
from topuplens.llm.words import parts

END_ID = 0
BLOCK_IDS = 1 << 18
SAMPLE_EVERY = 64
BLOCK_SCHEMA = ("shard int, block int, first_id long, n_ids long, doc_ids array<long>, width int, "
                "ids binary, low_bits int, high binary, low binary, samples binary")


def encode_boundaries(ends: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """Elias-Fano code of ascending ``ends``: low_bits, high, low, samples."""
    ends = ends.astype(np.int64)
    low_bits = max(0, int(ends[-1] // len(ends)).bit_length() - 1)
    ones = (ends >> low_bits) + np.arange(len(ends))
    high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    high[ones] = 1
    low = (ends[:, None] >> np.arange(low_bits)) & 1
    return (low_bits, np.packbits(high, bitorder="little").tobytes(),
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            ones[::SAMPLE_EVERY].astype("<u4").tobytes())


def decode_boundaries(count: int, low_bits: int, high: bytes, low: bytes) -> np.ndarray:
    """All boundaries of a block."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little"))
    bits = np.unpackbits(np.frombuffer(low, np.uint8), bitorder="little", count=count * low_bits)
    lows = bits.reshape(count, low_bits).astype(np.int64) @ (1 << np.arange(low_bits, dtype=np.int64))
    return ((ones - np.arange(count)) << low_bits) + lows


def select_boundary(i: int, low_bits: int, high: bytes, low: bytes, samples: bytes) -> int:
    """The ``i``-th boundary alone, from the nearest sample on."""
    at = int(np.frombuffer(samples, "<u4", count=1, offset=i // SAMPLE_EVERY * 4)[0])
    left = i % SAMPLE_EVERY
    while left:
        at += 1
        left -= high[at >> 3] >> (at & 7) & 1
    value = sum((low[bit >> 3] >> (bit & 7) & 1) << k
                for k, bit in enumerate(range(i * low_bits, (i + 1) * low_bits)))
    return (at - i << low_bits) + value


def _blocks(tokenizer: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = WordEncoder.of(tokenizer), TaskContext.get().partitionId()
        width = 2 if encoder.vocabulary_size <= 1 << 16 else 4
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()),
                            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("width", pa.int32()),
                            ("ids", pa.binary()), ("low_bits", pa.int32()), ("high", pa.binary()),
                            ("low", pa.binary()), ("samples", pa.binary())])
        block = first = size = 0
        keys: list[int | None] = []
        arrays: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            low_bits, high, low, samples = encode_boundaries(np.cumsum(np.concatenate(lengths)))
            return pa.RecordBatch.from_pylist([dict(
                shard=shard, block=block, first_id=first, n_ids=size, doc_ids=keys, width=width,
                ids=np.concatenate(arrays).astype(f"<u{width}").tobytes(),
                low_bits=low_bits, high=high, low=low, samples=samples)], schema=schema)

        for part in parts(batches):
            ids, bounds = encoder.encode(part.column("text"))
            ids, bounds = np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(bounds))
            doc_ids, at = part.column("doc_id").to_pylist(), 0
            while at < len(doc_ids):
                # Up to the document that fills the block.
                end = min(len(doc_ids), int(np.searchsorted(bounds, bounds[at] + BLOCK_IDS - size)))
                keys += doc_ids[at:end]
                arrays.append(ids[bounds[at]:bounds[end]])
                lengths.append(np.diff(bounds[at:end + 1]))
                size, at = size + len(arrays[-1]), end
                if size >= BLOCK_IDS:
                    yield closed()
                    block, first, size, keys, arrays, lengths = block + 1, first + size, 0, [], [], []
        if keys:
            yield closed()

    return write


def write_token_store(docs: DataFrame, folder: str, tokenizer_dir: str | None = None) -> None:
    """Write the ids of every document's whole text, by ascending ``doc_id``, to ``folder``.

    Reads the columns doc_id and text.  A null text is empty: its document holds
    the end id alone.  A null doc_id comes first.  An empty table gives an empty store.
    """
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(tokenizer_json(tokenizer_dir)), BLOCK_SCHEMA)
     .write.parquet(folder))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            ids = np.frombuffer(block["ids"], f"<u{block['width']}").astype("<u4")
            ends = decode_boundaries(len(block["doc_ids"]), block["low_bits"], block["high"], block["low"])
            bounds = np.append(0, ends)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([block["shard"]] * len(ends), pa.int32()),
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": pa.array(bounds[:-1] + block["first_id"], pa.int64()),
                "ids": pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer((4 * bounds).astype("<i4")), pa.py_buffer(ids)]),
            })


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a store: doc_id, start, ids.

    ``start`` counts the ids of all documents before it in the whole store;
    ``ids`` are little-endian 32-bit integers with the end id.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    # One row per shard, as many as there were writing tasks.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select(
        "shard", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")).alias("shard_start"))
    documents = blocks.mapInArrow(_documents, "shard int, doc_id long, start long, ids binary")
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "ids")


def token_store_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and list them as read back from it.

    doc_id, start (ids before the document), n_tokens (with the end id) and
    ids_crc32, the checksum of its ids as 32-bit little-endian integers.
    """
    folder = run_dir(spark, "token-store")
    write_token_store(read_corpus(spark, tables_dir), folder)
    return read_token_store(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
