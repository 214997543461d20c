"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from bidwright.plans import jobs, jobs_sql

from compare import duckdb_rows, same_rows

NAMES = sorted(jobs_sql.ORACLES)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, size):
    folder = f"{data_dir}/{size}"
    df = getattr(jobs, name)(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(folder, jobs_sql.ORACLES[name], df.columns)
    problem = same_rows(actual, expected)
    assert problem is None, f"{name}: {problem}"
