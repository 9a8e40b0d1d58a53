"""Physical plans: pruned scans, broadcast lookups, no Python in reports, bounded top-k."""

from __future__ import annotations

from topuplens.plans import documents, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for fn in (reports.hourly_revenue, reports.province_top10, reports.daily_overview,
               reports.province_failure_ratio):
        plan = plan_of(fn(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_region_lookup_is_a_broadcast(spark, sf001):
    plan = plan_of(reports.province_hourly_revenue(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reports.hourly_revenue(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan
    assert "arrival_time" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(reports.top_phones_per_day(spark, sf001))


def test_batch_search_joins_by_broadcast(spark, sf001):
    plan = plan_of(documents.batch_search_requests(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
