"""Streams equal batch for any split into micro-batches, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import builders as B
import pytest
from pyspark.sql import functions as F

import support
from topuplens.operators import orders
from topuplens.operators import reports as rp
from topuplens.operators import ranking as rk
from topuplens.operators.facts import build_facts, rejects
from topuplens.operators.offsets import latest_ledger, offset_ledger_update, resume_from_offsets, unapplied
from topuplens.plans import streams
from topuplens.schema import RECORD_SCHEMA
from topuplens.sinks.batches import latest_batch, read_batches
from topuplens.sources import read_ledger, read_messages, read_provinces, read_stream_table
from topuplens.sources.tables import BACKLOG
from topuplens.streaming import jobs as sj
from topuplens.streaming import stateful as st
from topuplens.streaming.ledgered import LedgeredJob, run_to_end
from topuplens.streaming.orders import OrderJob

NOW = {"availableNow": True}


def write_chunks(spark, records, folder, bounds):
    """Split records into files by offset range so each partition arrives in offset order."""
    edges = [None, *bounds, None]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = records
        if lo is not None:
            part = part.where(F.col("offset") >= lo)
        if hi is not None:
            part = part.where(F.col("offset") < hi)
        part.coalesce(1).write.parquet(f"{folder}/chunk_{i:03d}")


def stream_of(spark, folder):
    return read_stream_table(spark, f"{folder}/chunk_*/*.parquet", RECORD_SCHEMA)


def test_stream_equals_batch_across_micro_batches(spark, sf001, scratch):
    records = read_messages(spark, sf001)
    provinces = read_provinces(spark, sf001)
    write_chunks(spark, records, f"{scratch}/in", [150, 400, 700])
    report = sj.StreamReport([sj.OVERVIEW, sj.TREND, sj.PROVINCE], quarantine="quarantine")
    store = LedgeredJob(spark, f"{scratch}/job", report, provinces)
    run_to_end(store.start(stream_of(spark, f"{scratch}/in"), NOW))
    assert sorted(r.trigger for r in store.triggers().collect()) == [0, 1, 2, 3]
    facts = build_facts(records, provinces)
    pairs = [
        (rp.finish_overview(store.read("daily_measures")), rp.daily_overview(facts)),
        (store.read("hourly_trend"), rp.hourly_order_trend(facts)),
        (rp.finish_failure_ratio(store.read("province_totals")), rp.province_failure_ratio(facts)),
        (store.read("quarantine"), rejects(records)),
    ]
    for ours, ref in pairs:
        ok, msg = support.same_rows(support.rows_of(ours.select(*ref.columns)), support.rows_of(ref))
        assert ok, msg


@pytest.mark.parametrize("table, stream", [
    ("topup_messages", streams.message_stream), ("order_messages", streams.order_stream),
    ("console_lines", streams.line_stream)])
def test_size_not_file_count_sets_the_micro_batches(spark, scratch, monkeypatch, table, stream):
    B.golden_records(spark).repartition(4).write.parquet(f"{scratch}/{table}.parquet")

    def batches(checkpoint: str) -> list[int]:
        sizes = []
        run_to_end(stream(spark, scratch).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
                   .option("checkpointLocation", f"{scratch}/{checkpoint}").trigger(**NOW).start())
        return sizes

    assert batches("whole") == [len(B.GOLDEN)]
    monkeypatch.setitem(BACKLOG, "maxBytesPerTrigger", "1")
    split = batches("split")
    assert len(split) == 4 and sum(split) == len(B.GOLDEN)


def test_restart_resumes_without_double_counting(spark, sf001, scratch):
    records = read_messages(spark, sf001)
    provinces = read_provinces(spark, sf001)
    ledger = latest_ledger(read_ledger(spark, sf001))
    first = records.where(F.col("offset") < 500)
    write_chunks(spark, first, f"{scratch}/in", [250])
    job = LedgeredJob(spark, f"{scratch}/job", sj.leaderboard_report(), provinces, ledger)
    run_to_end(job.start(stream_of(spark, f"{scratch}/in"), NOW))
    # More input arrives while the job is down; a new job resumes from the same folder.
    rest = records.where(F.col("offset") >= 500)
    rest.coalesce(1).write.parquet(f"{scratch}/in/chunk_100")
    again = LedgeredJob(spark, f"{scratch}/job", sj.leaderboard_report(), provinces, ledger)
    run_to_end(again.start(stream_of(spark, f"{scratch}/in"), NOW))
    facts = unapplied(build_facts(records, provinces), ledger)
    pairs = [(again.read("hourly_totals").select("date", "hour", "successes", "fee"), rp.hourly_revenue(facts)),
             (again.read("top10"), rk.province_top10(facts)),
             (again.ledger(), offset_ledger_update(records, ledger))]
    for ours, ref in pairs:
        ok, msg = support.same_rows(support.rows_of(ours), support.rows_of(ref))
        assert ok, msg
    triggers = sorted(again.triggers().collect())
    assert [r.trigger for r in triggers] == [0, 1, 2]
    assert sum(r.new_records for r in triggers) == resume_from_offsets(records, ledger).count()
    assert [r.ledger_rows for r in triggers] == sorted(r.ledger_rows for r in triggers)
    assert triggers[-1].ledger_rows == offset_ledger_update(records, ledger).count()


def test_repeated_batches_and_records_change_nothing(spark, sf001, scratch):
    records = read_messages(spark, sf001).where(F.col("partition") < 3)
    job = LedgeredJob(spark, f"{scratch}/job", sj.hourly_revenue_report(), read_provinces(spark, sf001))
    job.prepare()
    job.process(records, 0)
    before = support.rows_of(job.read("hourly_totals"))
    job.process(records, 0)
    job.process(records.where(F.col("offset") < 100), 1)
    assert support.same_rows(support.rows_of(job.read("hourly_totals")), before)[0]


@pytest.mark.parametrize("lost", ["hourly_totals", "applied", "positions"])
def test_batch_cut_off_before_any_write_is_made_good(spark, sf001, scratch, monkeypatch, lost):
    from topuplens.streaming import ledgered

    records = read_messages(spark, sf001).where(F.col("partition") < 2)
    provinces = read_provinces(spark, sf001)
    job = LedgeredJob(spark, f"{scratch}/job", sj.hourly_revenue_report(), provinces)
    job.prepare()
    job.process(records.where("offset < 200"), 0)

    def failing(df, folder, batch_id):
        if folder.endswith(lost):
            raise RuntimeError("lost the application")
        write_batch(df, folder, batch_id)

    write_batch = ledgered.write_batch
    with monkeypatch.context() as patched:
        patched.setattr(ledgered, "write_batch", failing)
        with pytest.raises(RuntimeError):
            job.process(records, 1)
    retry = LedgeredJob(spark, f"{scratch}/job", sj.hourly_revenue_report(), provinces)
    retry.process(records, 1)
    retry.process(records, 2)
    ok, msg = support.same_rows(support.rows_of(retry.read("hourly_totals").select("date", "hour", "successes", "fee")),
                                support.rows_of(rp.hourly_revenue(build_facts(records, provinces))))
    assert ok, msg


def test_watermarked_hours_never_exceed_batch(spark, sf001, scratch):
    records = read_messages(spark, sf001)
    provinces = read_provinces(spark, sf001)
    write_chunks(spark, records, f"{scratch}/in", [300, 600])
    hours = st.hourly_revenue_watermarked(stream_of(spark, f"{scratch}/in"), provinces, "1 hour")
    run_to_end(st.start_append_sink(hours, f"{scratch}/out", f"{scratch}/ckpt", NOW))
    got = {(r["date"], r["hour"]): (r["successes"], r["fee"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    full = {(r["date"], r["hour"]): (r["successes"], r["fee"])
            for r in rp.hourly_revenue(build_facts(records, provinces)).collect()}
    assert got
    for key, (n, fee) in got.items():
        assert n <= full[key][0] and fee <= full[key][1]


def test_watermarked_hours_in_one_batch_are_complete(spark, sf001):
    import datetime as dt
    from topuplens.plans import streams

    got = {(r["date"], r["hour"]): (r["successes"], r["fee"])
           for r in streams.hourly_revenue_watermarked(spark, sf001).collect()}
    facts = build_facts(read_messages(spark, sf001), read_provinces(spark, sf001))
    full = {(r["date"], r["hour"]): (r["successes"], r["fee"]) for r in rp.hourly_revenue(facts).collect()}
    last = facts.where("success").agg(F.max("event_time")).first()[0].replace(tzinfo=None)
    for (d, h), want in full.items():
        end = dt.datetime.fromisoformat(f"{d}T{h}:00:00") + dt.timedelta(hours=1)
        if end <= last - dt.timedelta(hours=1):
            assert got.get((d, h)) == want, (d, h)


def test_word_count_is_cumulative(spark, scratch):
    # Made-up console lines; tabs stay inside tokens and empty tokens drop.
    schema = "line_id long, received_at timestamp_ntz, value string"
    import datetime as dt
    t = dt.datetime(2031, 5, 1)
    spark.createDataFrame([(1, t, "a b a"), (2, t, None)], schema).coalesce(1).write.parquet(f"{scratch}/in/c0")
    stored = spark.createDataFrame([], schema).schema

    def count() -> dict:
        counts = st.word_counts(read_stream_table(spark, f"{scratch}/in/*/*.parquet", stored))
        run_to_end(st.start_snapshot_sink(counts, f"{scratch}/words", f"{scratch}/ckpt", NOW))
        return {r["word"]: r["count"] for r in latest_batch(read_batches(spark, f"{scratch}/words")).collect()}

    assert count() == {"a": 2, "b": 1}
    spark.createDataFrame([(3, t, "b  c\tc ")], schema).coalesce(1).write.parquet(f"{scratch}/in/c1")
    assert count() == {"a": 2, "b": 2, "c\tc": 1}


def test_scratch_is_fresh(scratch):
    assert os.listdir(scratch) == []


def test_redelivery_in_a_later_batch_counts_once(spark, sf001, scratch):
    records = read_messages(spark, sf001)
    provinces = read_provinces(spark, sf001)
    first = records.where(F.col("offset") < 400)
    # The second delivery repeats a slice the first already applied, then moves on.
    second = records.where((F.col("offset") >= 300) & (F.col("offset") < 500))
    third = records.where(F.col("offset") >= 500)
    for i, part in enumerate([first, second, third]):
        part.coalesce(1).write.parquet(f"{scratch}/in/chunk_{i:03d}")
    store = LedgeredJob(spark, f"{scratch}/job", sj.overview_report(), provinces)
    run_to_end(store.start(stream_of(spark, f"{scratch}/in"), NOW))
    ok, msg = support.same_rows(support.rows_of(rp.finish_overview(store.read("daily_measures"))),
                                support.rows_of(rp.daily_overview(build_facts(records, provinces))))
    assert ok, msg


def test_tables_exist_before_any_record(spark, sf001, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    provinces = read_provinces(spark, sf001)
    job = LedgeredJob(spark, f"{scratch}/job", sj.daily_counters_report(), provinces,
                      latest_ledger(read_ledger(spark, sf001)))
    run_to_end(job.start(stream_of(spark, f"{scratch}/in"), NOW))
    assert job.read("counters").count() == 0
    assert job.ledger().count() == latest_ledger(read_ledger(spark, sf001)).count()


@pytest.mark.parametrize("order", ["stored", "reversed"])
def test_files_in_any_offset_order_lose_nothing(spark, sf001, scratch, order):
    records = read_messages(spark, sf001).where("partition < 3").persist()
    slices = [records.where(F.pmod(F.xxhash64("offset"), F.lit(4)) == i) for i in range(4)]
    # Some records are delivered again in a later file.
    slices[3] = slices[3].union(slices[0].limit(50))
    provinces = read_provinces(spark, sf001)
    job = LedgeredJob(spark, f"{scratch}/job", sj.province_report(), provinces)
    job.prepare()
    for number, part in enumerate([*(slices if order == "stored" else reversed(slices)), slices[1]]):
        job.process(part, number)
    facts = build_facts(records, provinces)
    expected = facts.agg(F.count(F.lit(1)), F.sum(F.col("success").cast("long"))).first()
    got = job.read("province_totals").agg(F.sum("orders"), F.sum("successes")).first()
    assert tuple(got) == tuple(expected)


def test_only_rejects_keep_their_line_while_a_batch_is_counted(spark, scratch):
    # Made-up log lines, the last one broken on purpose.
    records = B.golden_records(spark).union(B.records(spark, ["{bad"], start=100))
    job = LedgeredJob(spark, f"{scratch}/job", sj.province_report(), B.provinces(spark))
    job.prepare()
    fresh = job.fresh(records.union(records), 0)
    assert sorted((r.offset, r.value) for r in fresh.collect()) == [*((i, None) for i in range(len(B.GOLDEN))), (100, "{bad")]
    job.process(records.where("offset < 3"), 0)
    assert sorted(r.offset for r in job.fresh(records, 1).collect()) == [*range(3, len(B.GOLDEN)), 100]


def test_counted_offsets_are_told_apart(spark):
    from topuplens.streaming import ledgered

    rows = spark.range(0, 40000).selectExpr("'t' topic", "0 partition", "id offset")
    # Two batches count the odd and the even offsets of the same blocks.
    marks = ledgered.counted_offsets(rows.where("offset % 2 = 0")).union(ledgered.counted_offsets(rows.where("offset % 2 = 1 and offset != 17")))
    more = spark.range(0, 40010).selectExpr("'t' topic", "0 partition", "id offset")
    assert sorted(r.offset for r in ledgered.not_counted(more, marks).collect()) == [17, *range(40000, 40010)]


def at(text):
    return dt.datetime.fromisoformat(f"2031-05-{text}")


def test_hours_close_by_arrival_time(spark, scratch):
    # A made-up log around the close of hour 03, which is at 05:00.
    lines = [("20310502031000000", "0000", "100", "02 04:59:59"), ("20310502035959999", "0000", "20", "02 05:00:00"),
             ("20310502030000000", "0000", "3", "02 05:00:00.000001"), ("20310502031500000", "0001", "7", "02 03:20:00"),
             ("20310502040000000", "0000", "50", "03 00:00:00")]
    rows = [("t", 0, i, B.log_line(time, B.ABSENT, "reChargeNotifyReq", result, fee, "280"), at(arrival))
            for i, (time, result, fee, arrival) in enumerate(lines)]
    job = LedgeredJob(spark, f"{scratch}/job", sj.hourly_close_report(), B.provinces(spark))
    job.prepare()
    job.process(spark.createDataFrame(rows[2:], RECORD_SCHEMA), 0)
    # A new job goes on; one record comes again.
    job = LedgeredJob(spark, f"{scratch}/job", sj.hourly_close_report(), B.provinces(spark))
    job.process(spark.createDataFrame(rows[:3], RECORD_SCHEMA), 1)
    assert sorted(tuple(r) for r in job.read("closed_hours").collect()) == [
        ("2031-05-02", "03", "四川", 3, 2, 1, 120, 1), ("2031-05-02", "04", "四川", 0, 0, 0, 0, 1)]
    assert [tuple(r) for r in job.read("closed_days").collect()] == [("2031-05-02", 3, 2, 1, 120)]
    assert sorted(r.offset for r in job.read("late_records").collect()) == [2, 4]


# Made-up lines of three orders: service, order, time, result, fee.
ORDER_LINES = [
    ("makeNewOrder", "a", "20310502100000000", "0000", "10"), ("payNotifyReq", "a", "20310502100100000", "0000", "10"),
    ("reChargeNotifyReq", "a", "20310502101100000", "0000", "10"),  # ten minutes after the payment, to the millisecond
    ("payNotifyReq", "b", "20310502100000000", "0000", "x"), ("payNotifyReq", "b", "20310502100000000", "0000", "9"),
    ("reChargeNotifyReq", "b", "20310502101000001", "0000", "9"), ("refundNotifyReq", "b", "20310502110000000", "0000", "9"),
    ("payNotifyReq", "c", "20310502105000000", "0000", "5"), ("payNotifyReq", "c", "20310502104000000", "0001", "5"),
    ("refundNotifyReq", None, "20310502230000000", "0000", "5"), ("payNotifyReq", "d", "20310230230000000", "0000", "5"),
]


def order_records(spark):
    rows = [("order-flow", 0, i, B.log_line(time, B.ABSENT, service, result, fee, "280", orderId=order), at("03"))
            for i, (service, order, time, result, fee) in enumerate(ORDER_LINES)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.mark.parametrize("publish_every", [1, 3])
def test_orders_over_stops_and_restarts(spark, scratch, publish_every):
    records = order_records(spark)

    def resumed():
        return OrderJob(spark, f"{scratch}/job", {"overdue": orders.overdue_topups}, publish_every)

    for i, part in enumerate(["offset % 3 = 2", "offset % 3 = 0", "offset < 4", "offset % 3 = 1"]):
        records.where(part).coalesce(1).write.parquet(f"{scratch}/in/chunk_{i}")
        resumed().run(stream_of(spark, f"{scratch}/in"), NOW)
    job = resumed()
    times = {"a": ("10:00:00", "10:11:00"), "b": ("10:00:00", "11:00:00"), "c": ("10:40:00", "10:50:00")}
    want = {o: (at(f"02 {start}"), at(f"02 {last}")) for o, (start, last) in times.items()}
    got = {r.orderId: tuple(r)[1:] for r in orders.order_status(job.orders()).collect()}
    assert got == {"a": (*want["a"], "reChargeNotifyReq", True, True, True, False),
                   "b": (*want["b"], "refundNotifyReq", True, True, True, True),
                   "c": (*want["c"], "payNotifyReq", True, True, False, False)}
    published = job.read("orders")
    assert published.count() == published.select("orderId").distinct().count() == 3
    # Order b was topped up a millisecond too late; c has ten minutes up to the latest event.
    assert [tuple(r) for r in job.read("overdue").collect()] == [
        ("b", at("02 10:00:00"), None, at("02 10:10:00.001"), at("02 11:00:00"))]


def test_settlement_of_paid_orders(spark):
    settled = orders.settled_payments(orders.order_states(orders.order_events(order_records(spark))), B.provinces(spark))
    assert [tuple(r) for r in orders.payment_settlement(settled).collect()] == [("2031-05-02", "四川", 3, 1, 0, 1, 1, 5)]
