"""Upserting daily report arrivals into a table keyed by (kw_id, report_date, device).

The table is a base plus a log of applied batches.  A batch is one UTC day of
arrivals; applying it writes its rows once, as they come, and publishes a commit
marker.  Days that are merged together share a folder.  Markers are numbered in the order of commits, so a
batch for an earlier day, or a day that gained rows after it was applied, is
simply the next one.  Reading the table takes, for every key, the current
version over the base and the batches after it: the pick is a maximum, so
applying rows twice changes nothing.

``compact`` folds the batches into the base.  The base holds one folder for
each report date, and only dates that the batches touch are written anew.  A
batch with exactly the rows of one that the base has taken in already is passed
over, so delivering it again costs no more than storing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.operators.daily import COLUMNS, by_keyword, current_versions
from bidwright.sources import publish

BASE = "base"
#: Report rows take about half the room that they take with Spark's default.
COMPRESSION = "zstd"


def arrival_day():
    """The UTC day a report row arrived, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))


def _next_name(names: list[str], label: str) -> str:
    """The name of the next commit marker; names sort in the order of commits."""
    number = int(names[-1].split("-")[0]) + 1 if names else 0
    return f"{number:012d}-{label}"


def _label(name: str) -> str:
    return name.split("-", 1)[1]


def _content() -> Column:
    """What tells the rows of a batch from those of any other, in whatever order they come."""
    # A hash passes over nulls, so it must be told where they are.
    whole = [*COLUMNS, *[F.isnull(c) for c in COLUMNS]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *whole).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.concat_ws(" ", F.count(F.lit(1)), *sums)


def applied_rows(spark: SparkSession, table: str) -> dict[str, int]:
    """The applied batches, with the number of arrivals that each had when it was last applied."""
    rows: dict[str, int] = {}
    for name, payload in publish.commits(spark, table):
        if _label(name) != BASE:
            rows[_label(name)] = payload["rows"]
    return rows


def _live(spark: SparkSession, table: str, upto: str | None = None) -> tuple[dict[str, str], list[dict], str]:
    """Folders of the base by report date, the payloads of the batches after it, and the last marker.

    With ``upto``, as they were when that marker was the last one.
    """
    names = [n for n in publish.commit_names(spark, table) if upto is None or n <= upto]
    bases = [n for n in names if _label(n) == BASE]
    base = publish.read_commit(spark, table, bases[-1]) if bases else {"dates": {}, "last": ""}
    batches = [n for n in names if _label(n) != BASE and n > base["last"]]
    return base["dates"], [publish.read_commit(spark, table, n) for n in batches], (names or [""])[-1]


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schemas.KW_DAILY_REPORT)
    return spark.read.schema(schemas.KW_DAILY_REPORT).parquet(*paths)


def _read_all(spark: SparkSession, folders: Iterable[str], batches: list[dict]) -> DataFrame:
    """The rows of some folders of the base and of some batches."""
    days: dict[str, list[dt.date]] = {}
    for batch in batches:
        if "day" in batch:
            days.setdefault(batch["path"], []).append(dt.date.fromisoformat(batch["day"]))
    whole = [*folders, *(batch["path"] for batch in batches if "day" not in batch)]
    # Only days with a marker count: a merge may have stopped before it published the others.
    parts = [_read(spark, [path]).where(arrival_day().isin(published)) for path, published in days.items()]
    return reduce(DataFrame.unionByName, parts if parts and not whole else [_read(spark, whole), *parts])


def read_merged(spark: SparkSession, table: str, columns: list[str] = COLUMNS) -> DataFrame:
    """The keyed report table: one row per (kw_id, report_date, device), current version."""
    dates, batches, _ = _live(spark, table)
    rows = _read_all(spark, dates.values(), batches)
    # A base alone has one row per key already.
    return (current_versions(rows, columns=columns) if batches else rows).select(*columns)


def batches_after(spark: SparkSession, table: str, marker: str) -> dict[str, dict]:
    """Names and payloads of the batches applied after a marker, in order."""
    names = [n for n in publish.commit_names(spark, table) if n > marker and _label(n) != BASE]
    return {n: publish.read_commit(spark, table, n) for n in names}


def read_batches(spark: SparkSession, batches: dict[str, dict]) -> DataFrame:
    """The rows of some batches with the name of their ``batch``."""
    days: dict[str, list[tuple[dt.date, str]]] = {}
    parts = []
    for name, batch in batches.items():
        if "day" in batch:
            days.setdefault(batch["path"], []).append((dt.date.fromisoformat(batch["day"]), name))
        else:
            parts.append(_read(spark, [batch["path"]]).withColumn("batch", F.lit(name)))
    for path, named in days.items():
        names = F.broadcast(spark.createDataFrame(named, "arrival_day date, batch string"))
        parts.append(_read(spark, [path]).withColumn("arrival_day", arrival_day()).join(names, "arrival_day").drop("arrival_day"))
    return reduce(DataFrame.unionByName, parts)


def read_dates(spark: SparkSession, table: str, dates: list[dt.date], upto: str, columns: list[str] = COLUMNS) -> DataFrame:
    """The current versions of some report dates as they were after the batch ``upto`` (none if it is empty)."""
    base, batches, _ = _live(spark, table, upto)
    old = [base[d.isoformat()] for d in dates if d.isoformat() in base]
    return current_versions(_read_all(spark, old, batches).where(F.col("report_date").isin(dates)), columns=columns)


def apply_batch(spark: SparkSession, table: str, batch_id: str, arrivals: DataFrame) -> bool:
    """Upsert one batch of arrivals; returns False when a batch of that name was applied before.

    The rows are written as they come: readers and ``compact`` pick the current
    version over all batches anyway, so a pick here would only shuffle them once more.
    """
    if any(_label(name) == batch_id for name in publish.commit_names(spark, table)):
        return False
    attempt = publish.new_version(table, f"batch-{batch_id}")
    counted = Observation()
    rows = arrivals.select(*COLUMNS).observe(counted, F.count(F.lit(1)).alias("rows"), _content().alias("content"))
    rows.write.option("compression", COMPRESSION).parquet(attempt)
    name = _next_name(publish.commit_names(spark, table), batch_id)
    publish.commit(spark, table, name, {"path": attempt, **counted.get})
    return True


def merge_daily_arrivals(spark: SparkSession, report: DataFrame, table: str, compact_after: bool = True) -> int:
    """Apply every arrival day of ``report`` that is new or has gained rows, in day order.

    ``report`` is the whole arrival log so far.  A delivery that holds only
    part of a day's arrivals goes through ``apply_batch`` under a name of its own.

    The pending days are written by one job, as they come, and then committed
    one marker per day, so calling this again after a stop resumes after the
    last applied batch.  Returns the number of batches applied.
    """
    done = applied_rows(spark, table)
    sizes = {r["day"]: r["count"] for r in report.groupBy(arrival_day().alias("day")).count().collect()}
    pending = sorted(day for day, rows in sizes.items() if done.get(day.isoformat(), -1) < rows)
    if not pending:
        return 0
    attempt = publish.new_version(table, "arrivals")
    rows = report.select(*COLUMNS).where(arrival_day().isin(pending))
    rows.write.option("compression", COMPRESSION).parquet(attempt)
    names = publish.commit_names(spark, table)
    for day in pending:
        name = _next_name(names, day.isoformat())
        names = [name]
        payload = {"path": attempt, "day": day.isoformat(), "rows": sizes[day]}
        publish.commit(spark, table, name, payload)
    if compact_after:
        compact(spark, table)
    return len(pending)


def compact(spark: SparkSession, table: str) -> None:
    """Fold all batches into the base, writing only the report dates that they touch."""
    dates, batches, last = _live(spark, table)
    if not last:
        raise FileNotFoundError(f"nothing to compact under {table}")
    if not batches:
        return
    # The pick is a maximum, so rows that the base has taken in once change nothing.
    applied = [payload for name, payload in publish.commits(spark, table) if _label(name) != BASE]
    folded = {payload.get("content") for payload in applied[: -len(batches)]} - {None}
    batches = [batch for batch in batches if batch.get("content") not in folded]
    if not batches:
        publish.commit(spark, table, _next_name([last], BASE), {"dates": dates, "last": last})
        return
    arrivals = _read_all(spark, [], batches)
    touched = [r["report_date"].isoformat() for r in arrivals.select("report_date").distinct().collect()]
    old = [dates[day] for day in touched if day in dates]
    rows = arrivals.unionByName(_read(spark, old)) if old else arrivals
    base = publish.new_version(table, BASE)
    (
        current_versions(by_keyword(rows), ("id",))
        .select(*COLUMNS, F.col("report_date").cast("string").alias("base_date"))
        .sortWithinPartitions("base_date", "ad_group", "keyword")  # like texts together take less room
        .write.option("compression", COMPRESSION)
        .partitionBy("base_date")
        .parquet(base)
    )
    now = dates | {day: f"{base}/base_date={day}" for day in touched}
    name = _next_name(publish.commit_names(spark, table), BASE)
    publish.commit(spark, table, name, {"dates": now, "last": last})

