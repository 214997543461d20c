"""Tables stored in buckets by keyword id keep every row and join without a shuffle."""

from __future__ import annotations

import pytest

from bidwright.operators import rollups
from bidwright.plans import jobs
from bidwright.sources.buckets import store_in_buckets
from bidwright.sources.tables import read_table


@pytest.fixture()
def no_broadcast(spark):
    """Tables too large to broadcast, as far as the planner knows."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_joins_and_sums_by_id_have_no_exchange(spark, data_dir, no_broadcast, size):
    folder = f"{data_dir}/{size}"
    plain = [read_table(spark, folder, n) for n in ("kw_attributes", "kw_performance")]
    keywords, performance = (store_in_buckets(t, f"t{k}", 4) for k, t in enumerate(plain))
    assert keywords.exceptAll(plain[0]).isEmpty() and keywords.count() == plain[0].count()
    for job in (rollups.performance_join, rollups.keyword_facts):
        assert "Exchange" in job(*plain)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in job(keywords, performance)._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_equals_the_plain_one(spark, data_dir):
    folder = f"{data_dir}/odd"
    found, expected = jobs.bucketed_inputs(spark, folder), jobs.performance_join(spark, folder)
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
