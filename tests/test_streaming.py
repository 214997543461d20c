"""Streaming ingest and upserts on small made-up landing files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.streaming import report as stream


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, tzinfo=dt.timezone.utc)


def _row(kw_id, conversions, loaded, day=1, device="mobile", ad_group="AG-X-DAL-MK_Kia-MO_Rio-YR_15"):
    return (dt.date(2026, 8, day), kw_id, "AG-X-DAL", ad_group, "rio", "Exact", device, 100, 10, 5.0,
            conversions, loaded)


# Two arrival days: the first version of kw 1, then its restatement, a late
# row (five days after its day) and a repeated row.
DAY_ONE = [_row(1, 1, _at(2, 1)), _row(2, 3, _at(2, 2), device="desktop")]
DAY_TWO = [_row(1, 4, _at(3, 5)), _row(2, 9, _at(6, 1), device="desktop"), _row(3, 2, _at(3, 6), day=2),
           _row(3, 2, _at(3, 6), day=2)]


@pytest.fixture()
def landing(spark, scratch):
    folder = f"{scratch}/landing"
    for i, rows in enumerate((DAY_ONE, DAY_TWO)):
        spark.createDataFrame(rows, schemas.KW_DAILY_REPORT).coalesce(1).write.parquet(f"{folder}/day {i}")
    return folder


def test_ingest_appends_every_file_once(spark, scratch, landing):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    for _ in range(2):
        q = stream.start_ingest(spark, f"{landing}/*", table, ckpt)
        q.awaitTermination()
    rows = stream.read_report_table(spark, table).collect()
    assert len(rows) == len(DAY_ONE) + len(DAY_TWO)


# Made up for the test: ways in which a landing file can differ from the report schema.
UNFIT = {
    "missing nullable column": lambda df: df.drop("ad_group"),
    "narrower type": lambda df: df.withColumn("kw_id", F.col("kw_id").cast("int")),
    "wrong type": lambda df: df.withColumn("cost", F.col("cost").cast("string")),
    "unknown column": lambda df: df.withColumn("note", F.lit("x")),
}


@pytest.mark.parametrize("change", UNFIT)
def test_ingest_appends_nothing_of_a_file_that_does_not_fit(spark, scratch, change):
    table = f"{scratch}/table"
    rows = spark.createDataFrame(DAY_ONE, schemas.KW_DAILY_REPORT)
    UNFIT[change](rows).write.parquet(f"{scratch}/bad/day 0")
    q = stream.start_ingest(spark, f"{scratch}/bad/*", table, f"{scratch}/c")
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()
    assert stream.read_report_table(spark, table).count() == 0


@pytest.mark.parametrize("compact_every", [1, 2, 20])
def test_current_versions_replace_restatements_and_drop_late_rows(spark, scratch, landing, compact_every):
    changelog, ckpt = f"{scratch}/versions", f"{scratch}/ckpt"
    for _ in range(2):
        q = stream.start_current_versions(spark, f"{landing}/*", changelog, ckpt, compact_every=compact_every)
        q.awaitTermination()
    current = stream.current_on_time(spark, changelog)
    totals = {r["kw_id"]: r["conversions"] for r in stream.keyword_totals(current).collect()}
    assert totals == {1: 4, 2: 3, 3: 2}
    markets = stream.market_daily_cvr(current).collect()
    assert {(r["market"], r["report_date"].day, r["conversions"]) for r in markets} == {("DAL", 1, 7), ("DAL", 2, 2)}


def test_a_silence_is_listed_once_it_cannot_end(spark, scratch):
    """Days on which made-up ids are reported; the table ends on day 40, so silences from day 22 on are open."""
    days = {1: [1, 10, 30], 2: [1, 15, 30], 3: [1, 17, 40], 4: [22], 5: [23], 6: [*range(1, 41)]}
    start = dt.date(2026, 8, 1)
    for day in range(1, 41):
        date = start + dt.timedelta(days=day - 1)
        loaded = dt.datetime.combine(date, dt.time(5), dt.timezone.utc) + dt.timedelta(days=1)
        rows = [(date, k, "c", "g", "k", "Exact", "mobile", 1, 0, 0.0, 0, loaded) for k, on in days.items() if day in on]
        if day == 20:  # a late row, which does not count
            rows.append((start + dt.timedelta(days=11), 1, "c", "g", "k", "Exact", "mobile", 1, 0, 0.0, 0, loaded))
        spark.createDataFrame(rows, schemas.KW_DAILY_REPORT).coalesce(1).write.parquet(f"{scratch}/landing/day {day:02}")
    for _ in range(2):
        stream.start_silences(spark, f"{scratch}/landing/*", f"{scratch}/t", f"{scratch}/c", 10).awaitTermination()
    found = {(r.kw_id, (r.first_date - start).days + 1, (r.last_date - start).days + 1)
             for r in stream.read_silences(spark, f"{scratch}/t").collect()}
    # Days 1 and 15 have 13 days between them, 15 and 30 have 14: the first is too short for a silence.
    assert found == {(1, 1, 10), (2, 1, 15), (3, 1, 1), (3, 17, 17), (4, 22, 22)}
