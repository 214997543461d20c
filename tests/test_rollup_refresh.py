"""Rollups kept current from merged batches equal rollups built anew."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bidwright import schemas
from bidwright.plans import merge, rollup_refresh
from bidwright.sources import publish

UTC = dt.timezone.utc
GROUPS = ["AG-X-DAL-MK_Kia-MO_Rio-YR_15", "AG-X-DAL-MK_Kia-MO_Rio-YR_16", "AG-X-ATL-MK_Kia-MO_Rio-YR_15", "odd name", None]


def row(kw_id, day, loaded_day, conversions, ad_group=GROUPS[0], clicks=10):
    return (dt.date(2026, 8, day), kw_id, "c", ad_group, "k", "Exact", "mobile", 9, clicks, 1.0, conversions,
            dt.datetime(2026, 8, loaded_day, 5, tzinfo=UTC))


def read(spark, target, level="ad_group"):
    rows = rollup_refresh.read_rollup(spark, target, level).collect()
    keys = rollup_refresh.LEVELS[level]
    return {tuple(r[k] for k in keys): (r.clicks, r.conversions) for r in rows}


def deliver(spark, table, name, rows):
    merge.apply_batch(spark, table, name, spark.createDataFrame(rows, schemas.KW_DAILY_REPORT))


def test_a_restated_row_leaves_its_old_group(spark, scratch):
    table, target = f"{scratch}/report", f"{scratch}/rollups"
    deliver(spark, table, "one", [row(1, 1, 2, 1), row(2, 1, 2, 3)])
    assert rollup_refresh.refresh_rollups(spark, table, target) == 1
    assert read(spark, target) == {(GROUPS[0],): (20, 4)}
    deliver(spark, table, "two", [row(1, 1, 3, 2, GROUPS[2]), row(2, 1, 3, 0, GROUPS[2], clicks=0)])
    assert rollup_refresh.refresh_rollups(spark, table, target) == 1
    assert read(spark, target) == {(GROUPS[2],): (10, 2)}
    assert read(spark, target, "market") == {("ATL",): (10, 2)}
    assert read(spark, target, "model") == {("Kia", "Rio"): (10, 2)}


def test_only_touched_groups_are_written_and_repeats_change_nothing(spark, scratch):
    table, target = f"{scratch}/report", f"{scratch}/rollups"
    deliver(spark, table, "one", [row(k, 1, 2, 1, GROUPS[k]) for k in range(4)])
    rollup_refresh.refresh_rollups(spark, table, target)
    before = read(spark, target)
    deliver(spark, table, "again", [row(k, 1, 2, 1, GROUPS[k]) for k in range(4)])
    deliver(spark, table, "older", [row(2, 1, 1, 8, GROUPS[3])])  # a version that was replaced before it came
    assert rollup_refresh.refresh_rollups(spark, table, target) == 2
    assert rollup_refresh.refresh_rollups(spark, table, target) == 0
    assert read(spark, target) == before
    deliver(spark, table, "two", [row(1, 1, 3, 5, GROUPS[1])])
    rollup_refresh.refresh_rollups(spark, table, target)
    last = publish.latest(spark, target)["parts"][-1]
    assert [r.ad_group for r in spark.read.parquet(f"{last}/rollup_level=ad_group").collect()] == [GROUPS[1]]


@pytest.mark.parametrize("fold_after", [2, 20])
def test_any_history_gives_the_rollups_of_a_rebuild(spark, scratch, monkeypatch, fold_after):
    """Made-up batches with restatements, late rows and changed ad groups; the table is compacted in between."""
    monkeypatch.setattr(rollup_refresh, "FOLD_AFTER", fold_after)
    table, target, made = f"{scratch}/report", f"{scratch}/rollups", random.Random(7)
    for batch in range(6):
        rows = [row(made.randrange(8), made.randrange(1, 4), made.randrange(4, 9), made.randrange(3), made.choice(GROUPS))
                for _ in range(12)]
        deliver(spark, table, f"b{batch}", rows)
        if batch == 3:
            merge.compact(spark, table)
        if batch % 2 or batch > 3:
            rollup_refresh.refresh_rollups(spark, table, target)
    expected = {}
    for r in merge.read_merged(spark, table).collect():
        clicks, conversions = expected.get((r.ad_group,), (0, 0))
        expected[(r.ad_group,)] = (clicks + r.clicks, conversions + r.conversions)
    assert read(spark, target) == expected


def test_batches_are_named_without_a_shuffle_or_a_look_at_file_names(spark, scratch):
    table = f"{scratch}/report"
    deliver(spark, table, "one", [row(1, 1, 2, 1)])
    report = spark.createDataFrame([row(2, 1, 3, 1), row(3, 1, 4, 1)], schemas.KW_DAILY_REPORT)
    merge.merge_daily_arrivals(spark, report, table, compact_after=False)
    arrivals = merge.read_batches(spark, merge.batches_after(spark, table, ""))
    plan = arrivals._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "file_path" not in plan
    named = {r.kw_id: r.batch.split("-", 1)[1] for r in arrivals.collect()}
    assert named == {1: "one", 2: "2026-08-03", 3: "2026-08-04"}
