"""Sources and sinks: JSON log files, offsets for Kafka, snapshots, publishing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import builders as B
from topuplens.operators.documents import DOC_SCHEMA, create_collection
from topuplens.operators.facts import filter_outcome, with_record_id
from topuplens.operators.offsets import advance_ledger, start_offsets, start_offsets_json
from topuplens.sinks.batches import latest_batch, read_batches, replace_snapshot, write_batch
from topuplens.sinks.tables import append_report, merge_additive, publish_lines, to_counters
from topuplens.sources import read_logs


def test_read_logs_declared_schema(spark, scratch):
    path = f"{scratch}/logs.json"
    lines = [B.log_line(*B.GOLDEN[0]), "{bad", json.dumps({"serviceName": None, "extra": "x"})]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_logs(spark, path)
    assert len(df.columns) == 27
    rows = df.collect()
    assert rows[0]["requestId"].startswith("20170412030020010") and rows[0]["_corrupt_record"] is None
    assert rows[1]["_corrupt_record"] == "{bad"
    assert rows[2]["serviceName"] is None and rows[2]["_corrupt_record"] is None


def test_start_offsets_name_exactly_the_current_partitions(spark):
    t0, t1 = dt.datetime(2031, 5, 1), dt.datetime(2031, 5, 2)
    ledger = spark.createDataFrame(
        [("a", 0, 10, t0), ("a", 0, 7, t1), ("a", 1, 3, t0), ("a", 2, 99, t0), ("a", 3, 20, t0), ("b", 0, 5, t0)],
        "topic string, partition int, next_offset long, updated_at timestamp_ntz",
    )
    current = spark.createDataFrame(
        [("a", 0, 2, 20), ("a", 1, 4, 20), ("a", 2, 0, 20), ("a", 3, 0, 20), ("a", 4, 6, 8)],
        "topic string, partition int, first_offset long, end_offset long")
    starts = start_offsets(current, ledger)
    # In turn: stored, no longer there, beyond the end, at the end, never stored.
    assert json.loads(start_offsets_json(starts)) == {"a": {"0": 7, "1": 4, "2": 0, "3": 20, "4": 6}}


def test_advance_ledger_keeps_idle_partitions(spark):
    ledger = spark.createDataFrame([("a", 0, 10), ("a", 1, 3), ("z", 0, 9)], "topic string, partition int, next_offset long")
    recs = spark.createDataFrame([("a", 0, 12), ("a", 0, 4), ("a", 2, 0)], "topic string, partition int, offset long")
    got = {(r[0], r[1]): r[2] for r in advance_ledger(ledger, recs).collect()}
    assert got == {("a", 0): 13, ("a", 1): 3, ("a", 2): 1, ("z", 0): 9}


def test_snapshot_is_replaced_whole(spark, scratch):
    first = replace_snapshot(spark.range(5), "numbers_snapshot", scratch)
    kept = first.where("id > 0")
    assert replace_snapshot(kept, "numbers_snapshot", scratch).count() == 4
    assert first.count() == 5  # a reader that was at work already
    assert replace_snapshot(kept.where("false"), "numbers_snapshot", scratch).count() == 0


def test_batches_overwrite_only_themselves(spark, scratch):
    for batch_id, rows in ((0, 3), (1, 2), (1, 4)):
        write_batch(spark.range(rows), f"{scratch}/t", batch_id)
    table = read_batches(spark, f"{scratch}/t")
    assert sorted(r.batch_id for r in table.collect()) == [0, 0, 0, 1, 1, 1, 1]
    assert latest_batch(table).count() == 4


def test_merge_additive_inserts_and_adds(spark):
    cur = spark.createDataFrame([("d", "01", 2, 100)], "date string, hour string, successes long, fee long")
    delta = spark.createDataFrame([("d", "01", 1, 5), ("d", "02", 1, 7)], "date string, hour string, successes long, fee long")
    got = sorted(tuple(r) for r in merge_additive(cur, delta, ["date", "hour"], ["successes", "fee"]).collect())
    assert got == [("d", "01", 3, 105), ("d", "02", 1, 7)]


def test_to_counters(spark):
    df = spark.createDataFrame([("one+d", 3, 4)], "k string, s long, n long")
    got = sorted(tuple(r) for r in to_counters(df, "k", {"successnum": "s", "sum": "n"}).collect())
    assert got == [("one+d", "successnum", 3), ("one+d", "sum", 4)]


def test_publish_lines_keeps_values_and_repeats(spark, scratch):
    lines = spark.createDataFrame([("a|b",), ("a|b",), (None,), ('{"x": "\\u5145"}',)], "value string")
    publish_lines(lines, "replay", target=scratch)
    out = spark.read.parquet(f"{scratch}/replay")
    assert sorted(r["value"] for r in out.collect()) == sorted(["a|b", "a|b", '{"x": "\\u5145"}'])
    assert out.where(F.col("key").isNotNull()).count() == 0


def test_append_report_appends_twice(spark, scratch):
    df = spark.range(3)
    append_report(df, f"{scratch}/r")
    append_report(df, f"{scratch}/r")
    assert spark.read.parquet(f"{scratch}/r").count() == 6


def test_create_collection_refuses_existing(spark, scratch):
    create_collection(spark, f"{scratch}/c")
    got = spark.read.parquet(f"{scratch}/c").schema
    assert [(f.name, f.dataType) for f in got] == [(f.name, f.dataType) for f in DOC_SCHEMA]
    with pytest.raises(Exception):
        create_collection(spark, f"{scratch}/c")


def test_outcome_filter_and_record_id(spark):
    recs = B.records(spark, ["x"], partition=1, start=11).unionByName(B.records(spark, ["y"], partition=11, start=1))
    ids = sorted(r["record_id"] for r in with_record_id(recs).collect())
    assert ids == ["topup-notify:11:1", "topup-notify:1:11"]
    facts = spark.createDataFrame([(True,), (False,), (False,)], "success boolean")
    assert filter_outcome(facts, False).count() == 2


def test_file_streams_of_records_and_lines(spark, scratch):
    import datetime as dt

    from topuplens.schema import RECORD_SCHEMA
    from topuplens.sources import read_log_stream, read_text_stream

    when = dt.datetime(2031, 5, 1)
    spark.createDataFrame([("t", 0, i, f"v{i}", when) for i in range(5)], RECORD_SCHEMA).write.parquet(
        f"{scratch}/records/a")
    recs = read_log_stream(spark, "parquet", path=f"{scratch}/records/*")
    assert recs.isStreaming and [f.name for f in recs.schema] == [f.name for f in RECORD_SCHEMA]
    q = recs.writeStream.format("memory").queryName("records_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.sql("SELECT count(*) FROM records_probe").first()[0] == 5

    import os

    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/part-0.txt", "w", encoding="utf-8") as fh:
        fh.write("a b\nc\n")
    lines = read_text_stream(spark, "text", path=f"{scratch}/lines")
    q = lines.writeStream.format("memory").queryName("lines_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r[0] for r in spark.sql("SELECT value FROM lines_probe").collect()) == ["a b", "c"]
