"""topuplens: Spark-native analytics for mobile top-up (recharge) notification logs.

The package turns bus records that carry JSON log lines into cleaned facts, and
facts into order, revenue, failure and latency reports by day, hour, minute and
region.  The same DataFrame code serves batch and Structured Streaming jobs.
It also keeps a keyed document store with bulk change requests and token
search over it, plus a few general operators (top-k per group, occurrence
counts, gaps between sorted values).

Layout:
  functions/  Column expressions (time slicing, amounts, ratios, tokens)
  sources/    Readers for bus records, log files, ledgers and text streams
  operators/  DataFrame -> DataFrame building blocks
  sinks/      Report tables, snapshots and tables written batch by batch
  streaming/  Replay-safe micro-batch jobs and stateful stream reports
  plans/      Ready-made queries of (spark, tables_dir) -> DataFrame
"""

__version__ = "0.1.0"
