"""The command-line runner finds queries by name and writes or prints their results."""

from __future__ import annotations

import pytest

from topuplens.__main__ import find_query, main
from topuplens.plans import reports


def test_find_query_by_name():
    assert find_query("province_top10") is reports.province_top10
    with pytest.raises(SystemExit):
        find_query("load_facts")


def test_main_writes_the_result(spark, sf001, scratch):
    assert main(["hourly_revenue", sf001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == reports.hourly_revenue(spark, sf001).count()
