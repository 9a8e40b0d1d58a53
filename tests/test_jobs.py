"""Batch jobs write what they promise."""

from __future__ import annotations

import support
from topuplens.operators.facts import rejects
from topuplens.operators.reports import province_hourly_revenue
from topuplens.plans.common import load_facts
from topuplens.plans.jobs import province_revenue_report
from topuplens.sources import read_messages, read_provinces


def test_revenue_report_and_quarantine_from_one_parse(spark, odd, scratch, capsys):
    records = read_messages(spark, odd)
    province_revenue_report(records, read_provinces(spark, odd), f"{scratch}/report", f"{scratch}/quarantine")
    preview = capsys.readouterr().out
    assert "province" in preview and preview.count("\n") >= 20
    ok, msg = support.same_rows(support.rows_of(spark.read.parquet(f"{scratch}/quarantine")),
                                support.rows_of(rejects(records)))
    assert ok, msg
    ok, msg = support.same_rows(support.rows_of(spark.read.parquet(f"{scratch}/report")),
                                support.rows_of(province_hourly_revenue(load_facts(spark, odd))))
    assert ok, msg
    # A second run over the same input appends the rows again.
    province_revenue_report(records, read_provinces(spark, odd), f"{scratch}/report", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/report").count() == 2 * province_hourly_revenue(load_facts(spark, odd)).count()


def test_published_facts_feed_reports_with_day_pruning(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from topuplens.operators.reports import hourly_revenue
    from topuplens.sinks.tables import publish_facts, read_facts

    facts = load_facts(spark, sf001)
    publish_facts(facts, f"{scratch}/facts")
    stored = read_facts(spark, f"{scratch}/facts")
    ok, msg = support.same_rows(support.rows_of(hourly_revenue(stored)), support.rows_of(hourly_revenue(facts)))
    assert ok, msg
    one_day = stored.where(F.col("date") == "2031-05-03")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert one_day.count() == facts.where(F.col("date") == "2031-05-03").count()


def test_report_from_log_files_counts_every_line(spark, scratch):
    import builders as B

    from topuplens.plans.jobs import log_files_report

    # A made-up log: two equal successes and a failure in one hour, another service, and a bad line.
    ok = B.log_line("20170412030020010", "20170412030021010", "reChargeNotifyReq", "0000", "1000", "280")
    failed = B.log_line("20170412031020010", "20170412031021010", "reChargeNotifyReq", "9999", "500", "280")
    other = B.log_line("20170412031020010", B.ABSENT, "sendRechargeReq", "0000", "500", "280")
    spark.createDataFrame([(v,) for v in (ok, failed, ok, other, "{bad")], "value string").write.text(f"{scratch}/logs")
    log_files_report(spark, f"{scratch}/logs", B.provinces(spark), f"{scratch}/report", f"{scratch}/quarantine")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/report").collect()] == [
        ("2017-04-12", "03", "四川", 3, 2, 1, 2000)]
    bad = spark.read.parquet(f"{scratch}/quarantine").select("reason", "raw").collect()
    assert [tuple(r) for r in bad] == [("bad_json", "{bad")]
