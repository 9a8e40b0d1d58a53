"""Batch jobs that write their results, returned read back from what was written.

Outputs go to a new folder below the shared ``spark.checkpoint.dir`` for
each call; production callers pass their own targets to the operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.config import reliable_checkpoint, run_dir, use_utc
from topuplens.operators import documents as dx
from topuplens.operators import orders as od
from topuplens.operators import ranking as rk
from topuplens.operators import reports as rp
from topuplens.operators import token_index as ti
from topuplens.operators.facts import build_facts, checked_records, narrow_checked, rejects_from_checked
from topuplens.operators.offsets import applied_flag, latest_ledger
from topuplens.operators.ranked_search import ranked_search
from topuplens.operators.spikes import failure_spikes
from topuplens.plans.common import load_facts
from topuplens.sinks.batches import replace_snapshot
from topuplens.sinks.tables import (
    append_report,
    merge_additive,
    publish_facts,
    publish_lines,
    read_facts,
)
from topuplens.sources import (
    read_doc_requests,
    read_doc_store,
    read_ledger,
    read_log_file_records,
    read_messages,
    read_provinces,
    read_search_requests,
    read_table,
)
from topuplens.sources.tables import spread_across_cores
from topuplens.staging import staged

PREVIEW_ORDER = ["date", "hour", "province"]


def province_revenue_report(records: DataFrame, provinces: DataFrame, report_dir: str,
                            quarantine_dir: str, preview_rows: int = 20) -> None:
    """Batch report: valid notifications, regions decoded, fee and successes per day,
    hour and region appended to ``report_dir``; rejects to ``quarantine_dir``;
    a preview printed.

    Each line is parsed once: the checked rows (raw text kept only for
    rejects) are staged with a reliable checkpoint in the shared checkpoint
    folder, and both outputs read the staged rows.
    """
    checked = reliable_checkpoint(narrow_checked(checked_records(records)))
    append_report(rejects_from_checked(checked), quarantine_dir)
    report = rp.province_hourly_revenue(build_facts(None, provinces, checked=checked))
    append_report(report, report_dir)
    written = report.sparkSession.read.parquet(report_dir)
    rk.preview(written, PREVIEW_ORDER, preview_rows).show(preview_rows, truncate=False)


def log_files_report(spark: SparkSession, logs_path: str, provinces: DataFrame, report_dir: str,
                     quarantine_dir: str) -> None:
    """Batch report from a folder of JSON log files.

    Appends orders, successes, failures and fee per day, hour and region to
    ``report_dir``, and each bad line with its reason to ``quarantine_dir``.
    Every line counts, also where another line is equal.
    """
    use_utc(spark)
    checked = reliable_checkpoint(narrow_checked(checked_records(read_log_file_records(spark, logs_path))))
    append_report(rejects_from_checked(checked, dedupe=False), quarantine_dir)
    facts = build_facts(None, provinces, dedupe=False, checked=checked)
    append_report(rp.province_hourly_totals(facts), report_dir)


def batch_province_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch revenue report into a fresh folder and return the appended report rows."""
    use_utc(spark)
    base = run_dir(spark, "batch_province_revenue")
    province_revenue_report(read_messages(spark, tables_dir), read_provinces(spark, tables_dir),
                            f"{base}/report", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/report")


def province_failure_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts and shares per day and region, appended as a report table."""
    use_utc(spark)
    base = run_dir(spark, "province_failure_ratio")
    append_report(rp.province_failure_ratio(load_facts(spark, tables_dir)), f"{base}/report")
    return spark.read.parquet(f"{base}/report")


def append_province_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the failure-ratio, hourly and minute revenue reports; rows written per report."""
    use_utc(spark)
    base = run_dir(spark, "province_reports")
    totals = staged(rp.minute_totals(load_facts(spark, tables_dir)), "minute_totals")
    days = totals.groupBy("date", "province").agg(F.sum("orders").alias("orders"), F.sum("successes").alias("successes"))
    reports = {
        "province_failure_ratio": rp.finish_failure_ratio(days),
        "province_hourly_revenue": rp.rolled_up_revenue(totals, "date", "hour", "province"),
        "province_minute_revenue": rp.rolled_up_revenue(totals, "date", "hour", "minute", "province"),
    }
    for name, df in reports.items():
        append_report(df, f"{base}/{name}")
    counts = [
        spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows")
        for name in reports
    ]
    return reduce(DataFrame.unionByName, counts)


def replace_top10_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the latest top-10 ranking as the whole content of its snapshot table."""
    use_utc(spark)
    return replace_snapshot(rk.province_top10(load_facts(spark, tables_dir)), "province_top10", run_dir(spark, "top10_snapshot"))


def merge_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of facts already applied (below the ledger) plus the delta of new ones,
    merged and published in place of the totals before."""
    use_utc(spark)
    records = read_messages(spark, tables_dir)
    ledger = latest_ledger(read_ledger(spark, tables_dir))
    provinces = read_provinces(spark, tables_dir)
    flagged = applied_flag(build_facts(records, provinces), ledger)
    # One pass over the facts: hourly totals split by whether the ledger covers them.
    split = (
        flagged.where(F.col("success"))
        .groupBy("date", "hour", "applied")
        .agg(F.count(F.lit(1)).alias("successes"), F.sum("fee").alias("fee"))
        .persist()
    )
    folder = run_dir(spark, "hourly_totals")
    stored = replace_snapshot(split.where(F.col("applied")).drop("applied"), "hourly_totals", folder)
    delta = split.where(~F.col("applied")).drop("applied")
    merged = replace_snapshot(merge_additive(stored, delta, ["date", "hour"], ["successes", "fee"]), "hourly_totals", folder)
    split.unpersist()
    return merged


def publish_log_lines_job(spark: SparkSession, tables_dir: str, topic: str = "topup-replay") -> DataFrame:
    """Every non-null log line (repeats included) as an unkeyed message to a topic folder."""
    use_utc(spark)
    base = run_dir(spark, "publish_log_lines")
    publish_lines(read_messages(spark, tables_dir).select("value"), topic, target=base)
    return spark.read.parquet(f"{base}/{topic}")


def apply_document_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all requests to the store; write the new store, and the failed requests with their reasons."""
    docs, reqs = read_doc_store(spark, tables_dir), read_doc_requests(spark, tables_dir)
    base, store = run_dir(spark, "doc_store"), dx.apply_requests(docs, reqs).drop("created")
    dx.failed_requests(reqs).write.parquet(f"{base}/failed_requests")
    store.write.parquet(f"{base}/documents")
    return spark.read.schema(store.schema).parquet(f"{base}/documents")


def published_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned facts as a date-partitioned table and return it read back."""
    use_utc(spark)
    target = f"{run_dir(spark, 'facts')}/facts"
    publish_facts(load_facts(spark, tables_dir), target)
    return read_facts(spark, target)


def report_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the totals of all reporting levels, worked out from the published facts instead of the log."""
    use_utc(spark)
    base = run_dir(spark, "report_levels")
    load_facts(spark, tables_dir, extra_fields=["phoneno"]).write.partitionBy("date").parquet(f"{base}/facts")
    facts = spark.read.option("basePath", f"{base}/facts").parquet(f"{base}/facts").withColumn("date", F.col("date").cast("string"))
    append_report(rp.report_levels(facts), f"{base}/report")
    return spark.read.parquet(f"{base}/report")


def payment_settlement_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write what became of paid orders per day and region, and a table of those settled twice or not at all."""
    use_utc(spark)
    base = run_dir(spark, "payment_settlement")
    records = spread_across_cores(read_table(spark, tables_dir, "order_messages"))
    settled = staged(od.settled_payments(od.order_states(od.order_events(records)), read_provinces(spark, tables_dir)),
                     "settled_payments")
    append_report(settled.where("topped_up = refunded"), f"{base}/open_orders")
    append_report(od.payment_settlement(settled), f"{base}/report")
    return spark.read.parquet(f"{base}/report")


def order_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write how far orders get from creation to top-up, per day, region and step."""
    use_utc(spark)
    report = f"{run_dir(spark, 'order_funnel')}/report"
    records = spread_across_cores(read_table(spark, tables_dir, "order_messages"))
    append_report(od.order_funnel(od.order_events(records), read_provinces(spark, tables_dir)), report)
    return spark.read.parquet(report)


def failure_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an alert for each hour in which a region's top-ups failed more than in the week before."""
    use_utc(spark)
    alerts = f"{run_dir(spark, 'failure_spikes')}/alerts"
    append_report(failure_spikes(load_facts(spark, tables_dir)), alerts)
    return spark.read.parquet(alerts)


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ten most relevant documents of every stored word search."""
    answers = f"{run_dir(spark, 'ranked_search')}/answers"
    append_report(ranked_search(read_doc_store(spark, tables_dir), read_search_requests(spark, tables_dir)), answers)
    return spark.read.parquet(answers)


def search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a token index of the documents after all change requests; how frequent each token is."""
    docs = dx.apply_requests(read_doc_store(spark, tables_dir), read_doc_requests(spark, tables_dir))
    folder = f"{run_dir(spark, 'search_index')}/index"
    ti.write_token_index(docs, folder)
    return ti.token_frequencies(ti.read_token_index(spark, folder))
