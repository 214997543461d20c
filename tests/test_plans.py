"""Every named job plans with built-in operators only: no Python UDF, no cartesian product."""

from __future__ import annotations

import inspect

import pytest

from bidwright import schemas
from bidwright.operators import daily, typos
from bidwright.plans import jobs, merge
from bidwright.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian_nodes(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    window = daily.rolling_performance(read_table(spark, f"{data_dir}/sf0.001", "kw_daily_report"), "2026-11-28")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(report_date), GreaterThanOrEqual(report_date" in plan
    scan = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "campaign" not in scan and "keyword" not in scan


def test_typo_index_is_not_sent_through_the_driver(spark, scratch):
    keywords = spark.createDataFrame([("c", "g", "cheap doro", 1, "Exact", 5, 1.0, 1.0)], schemas.KW_ATTRIBUTES)
    keywords.write.parquet(f"{scratch}/keywords")
    plan = typos.keyword_typos(spark.read.parquet(f"{scratch}/keywords"))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_input_tables_are_not_sent_through_the_driver(spark, data_dir):
    keywords, performance = (read_table(spark, f"{data_dir}/sf0.001", n) for n in ("kw_attributes", "kw_performance"))
    assert "Broadcast" not in _plan(keywords.join(performance.groupBy("kw_id").count(), "kw_id"))


@pytest.mark.parametrize("name", ["conversion_lag_report", "device_bid_adjustments", "cvr_breaks", "market_cvr_trend"])
def test_versions_are_not_sorted_before_the_shuffle(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "SortAggregate" in plan
    assert "SortAggregate" not in plan[plan.rindex("Exchange"):]


def test_merged_report_reads_only_the_columns_asked_for(spark, data_dir, scratch):
    report = read_table(spark, f"{data_dir}/sf0.001", "kw_daily_report")
    merge.apply_batch(spark, scratch, "one", report)
    plan = _plan(merge.read_merged(spark, scratch, ["kw_id", "clicks"]))
    assert "ad_group" not in plan and "clicks" in plan
    dates = [r.report_date for r in report.select("report_date").distinct().collect()]
    plan = _plan(merge.read_dates(spark, scratch, dates, "9", ["ad_group"]))
    assert "ad_group" in plan and "match_type" not in plan
