"""Run one query or job from the command line.

    python -m topuplens QUERY TABLES_DIR [--show N] [--out PATH] [--format parquet]

QUERY is the name of a function in topuplens.plans.{logs, reports, offsets,
documents, jobs, streams}.  The result is printed (--show) or written to
PATH (--out); streaming queries run until all available input is processed.
Cluster settings (master, spark.checkpoint.dir, ...) come from spark-submit
or spark-defaults.conf as usual.
"""

from __future__ import annotations

import argparse
import sys

from topuplens.plans import documents, jobs, logs, offsets, reports, streams

MODULES = (logs, reports, offsets, documents, jobs, streams)


def find_query(name: str):
    """The query function called ``name`` in the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="topuplens", description=__doc__.split("\n\n")[0])
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"topuplens-{args.query}").getOrCreate()
    result = find_query(args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
