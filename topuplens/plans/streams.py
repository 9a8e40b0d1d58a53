"""Streaming queries.

Each function reads ``topup_messages`` (or ``console_lines``) of the folder
as a file stream, runs the job until all available input is processed, and
returns the job's published table.  State, checkpoints and tables live in a
new folder below the shared ``spark.checkpoint.dir`` for every call.  The
same jobs run against Kafka by passing another source stream to the
underlying functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.config import run_dir, use_utc
from topuplens.operators import reports as rp
from topuplens.operators.offsets import latest_ledger
from topuplens.operators.orders import order_status, overdue_topups
from topuplens.schema import RECORD_SCHEMA
from topuplens.sinks.batches import latest_batch, read_batches
from topuplens.sources import read_ledger, read_provinces, read_stream_table
from topuplens.sources.tables import BACKLOG
from topuplens.streaming import jobs as sj
from topuplens.streaming import stateful as st
from topuplens.streaming.ledgered import LedgeredJob, run_to_end
from topuplens.streaming.orders import OrderJob

AVAILABLE_NOW = {"availableNow": True}
LINE_SCHEMA = "line_id long, received_at timestamp_ntz, value string"


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topup_messages`` of the folder as a stream (the glob names exactly that file)."""
    return read_stream_table(spark, f"{tables_dir.rstrip('/')}/topup_message[s].parquet", RECORD_SCHEMA, BACKLOG)


def run_report(spark: SparkSession, tables_dir: str, job: str, report: sj.StreamReport,
               from_ledger: bool = False) -> LedgeredJob:
    """Keep ``report`` over the folder's messages up to the end of the input."""
    use_utc(spark)
    initial = latest_ledger(read_ledger(spark, tables_dir)) if from_ledger else None
    runner = LedgeredJob(spark, run_dir(spark, job), report, read_provinces(spark, tables_dir), initial)
    run_to_end(runner.start(message_stream(spark, tables_dir), AVAILABLE_NOW))
    return runner


def stream_hourly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly success totals from stored offsets on."""
    job = run_report(spark, tables_dir, "stream_hourly_revenue", sj.hourly_revenue_report(), from_ledger=True)
    return job.read("hourly_totals").select("date", "hour", "successes", "fee")


def recoverable_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 regions per day, replaced each trigger, with hourly totals and offsets."""
    return run_report(spark, tables_dir, "recoverable_leaderboard", sj.leaderboard_report(), from_ledger=True).read("top10")


def stream_province_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per day, hour and region with the last applied record, replay-safe."""
    job = run_report(spark, tables_dir, "stream_province_failures", sj.province_failures_report(), from_ledger=True)
    return sj.failures_table(job.read("province_failures"))


def stream_daily_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute daily and hourly counters, republished each trigger."""
    return run_report(spark, tables_dir, "stream_daily_counters", sj.daily_counters_report()).read("counters")


def stream_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records of the stream, each once."""
    return run_report(spark, tables_dir, "stream_log_rejects", sj.rejects_report()).read("quarantine")


def stream_daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily overview kept current over the stream; equals the batch overview."""
    return rp.finish_overview(run_report(spark, tables_dir, "stream_daily_overview", sj.overview_report()).read("daily_measures"))


def stream_hourly_order_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly orders and successes kept current over the stream."""
    job = run_report(spark, tables_dir, "stream_hourly_order_trend", sj.trend_report())
    return job.read("hourly_trend").select("date", "hour", "orders", "successes")


def stream_province_failure_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts and shares per day and region kept current over the stream."""
    job = run_report(spark, tables_dir, "stream_province_failure_ratio", sj.province_report())
    return rp.finish_failure_ratio(job.read("province_totals"))


def running_province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running orders and successes per day and region; the whole table every trigger."""
    job = run_report(spark, tables_dir, "running_province_totals", sj.province_report())
    return job.read("province_totals").select("date", "province", "orders", "successes")


def hourly_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly regional totals of facts that arrived within an hour of the hour's end, and how many came later."""
    return run_report(spark, tables_dir, "hourly_close", sj.hourly_close_report()).read("closed_hours")


def stream_dedupe_state_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trigger of a running job: partitions with a stored position, and new records applied."""
    return run_report(spark, tables_dir, "stream_dedupe", sj.hourly_revenue_report(), from_ledger=True).triggers()


def order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_messages`` of the folder as a stream."""
    return read_stream_table(spark, f"{tables_dir.rstrip('/')}/order_message[s].parquet", RECORD_SCHEMA, BACKLOG)


def stream_order_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order: when it started, its last step, and whether it was paid, topped up, refunded."""
    use_utc(spark)
    job = OrderJob(spark, run_dir(spark, "order_status"))
    job.run(order_stream(spark, tables_dir), AVAILABLE_NOW)
    return order_status(job.orders())


def overdue_topups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders whose top-up did not succeed within ten minutes, and what became of them."""
    use_utc(spark)
    job = OrderJob(spark, run_dir(spark, "overdue_topups"), {"overdue": overdue_topups})
    job.run(order_stream(spark, tables_dir), AVAILABLE_NOW)
    return job.read("overdue")


def hourly_revenue_watermarked(spark: SparkSession, tables_dir: str, lateness: str = "1 hour") -> DataFrame:
    """Hourly success totals with a lateness bound, finished hours written once."""
    use_utc(spark)
    base = run_dir(spark, "hourly_revenue_watermarked")
    hours = st.hourly_revenue_watermarked(message_stream(spark, tables_dir), read_provinces(spark, tables_dir),
                                          lateness)
    run_to_end(st.start_append_sink(hours, f"{base}/hours", f"{base}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{base}/hours")


def line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``console_lines`` of the folder as a stream."""
    return read_stream_table(spark, f"{tables_dir.rstrip('/')}/console_line[s].parquet", LINE_SCHEMA, BACKLOG)


def stream_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative token counts over the console lines read as a stream."""
    use_utc(spark)
    base = run_dir(spark, "stream_word_count")
    counts = st.word_counts(line_stream(spark, tables_dir))
    run_to_end(st.start_snapshot_sink(counts, f"{base}/word_counts", f"{base}/checkpoint", AVAILABLE_NOW))
    return latest_batch(read_batches(spark, f"{base}/word_counts", counts.schema))
