"""The daily keyword report: current versions, late rows, rolling windows, lag.

A report fact is one (kw_id, report_date, device).  Later rows restate it;
its current version is the latest arrival, ties broken by the highest
conversions, cost, clicks and impressions, then by the remaining columns so
the pick is always the same.  The pick is a ``max`` over a struct, which
combines map-side and is associative: merging in batches or all at once gives
the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.functions.columns import cvr, is_late, market_of

KEY = list(schemas.DAILY_REPORT_KEY)
ORDER = list(schemas.DAILY_REPORT_VERSION_ORDER)
REST = [c for c in schemas.KW_DAILY_REPORT.fieldNames() if c not in KEY + ORDER]
COLUMNS = schemas.KW_DAILY_REPORT.fieldNames()


def version_columns(columns: list[str] = COLUMNS) -> list[str]:
    """What to compare to find a fact's current version, as far as ``columns`` depend on it."""
    return ORDER + REST[: max((REST.index(c) + 1 for c in columns if c in REST), default=0)]


def current_versions(report: DataFrame, extra_keys: tuple[str, ...] = (), columns: list[str] = COLUMNS) -> DataFrame:
    """One row per (kw_id, report_date, device): its current version.

    ``extra_keys`` splits the pick further, for example by arrival batch.  A
    caller that needs few ``columns`` names them: the others are not shuffled then.
    """
    keys, version = [*extra_keys, *KEY], version_columns(columns)
    latest = report.groupBy(*keys).agg(F.max(F.struct(*version)).alias("v"))
    picked = [F.col(c) if c in KEY else F.col(f"v.{c}").alias(c) for c in COLUMNS if c in KEY + version]
    return latest.select(*extra_keys, *picked)


def by_fact(report: DataFrame) -> DataFrame:
    """``report`` with all rows of a fact in one task, for picks that follow.

    Versions are compared by sorting.  Without this, every task would first
    sort the whole piece of the table that it reads, which takes several
    gigabytes of its memory and leaves nearly all rows, as few are restated.
    """
    return report.repartition(*KEY)


def by_keyword(report: DataFrame) -> DataFrame:
    """``report`` with all rows of a keyword id in one task, and that task's key ``id``.

    The texts of an id hardly change from day to day, but take more than half of a
    row's room in a shuffle.  So rows travel with a hash of their texts, and the
    texts once for each id.  A pick with ``id`` among its keys needs no further shuffle.
    """
    # A hash passes over nulls, so it must be told where they are.
    mark = F.xxhash64(*REST, *[F.isnull(c) for c in REST])
    known = F.coalesce("kw_id", F.lit(0)).alias("id")  # a join would lose rows without an id
    texts = report.select(known, mark.alias("mark"), F.struct(*REST).alias("texts")).distinct()
    by_id = texts.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("mark", "texts"))).alias("texts"))
    rows = report.select(known, *KEY, *ORDER, mark.alias("mark")).repartition("id")
    whole = rows.join(by_id.hint("shuffle_hash"), "id").withColumn("texts", F.col("texts")[F.col("mark")])
    return whole.select("id", *[F.col(f"texts.{c}").alias(c) if c in REST else F.col(c) for c in COLUMNS])


def ad_group_changes(known: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What each batch of ``arrivals`` adds to the sums of an ad group, and takes from them.

    ``known`` holds the current versions before the batches, one row a fact;
    ``arrivals`` has the rows of each ``batch``, which names sort in the order of
    their application.  When a row replaces a fact's version, the old numbers
    leave their ad group and the new ones enter theirs, maybe another one.
    Versions that a batch replaces itself cancel out.
    """
    version = version_columns(["ad_group"])
    columns = [*KEY, *version]
    rows = known.select(F.lit("").alias("batch"), *columns).unionByName(arrivals.select("batch", *columns))
    history = Window.partitionBy(*KEY).orderBy("batch")
    now = F.max(F.struct(*version)).over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = rows.select("batch", *KEY, now.alias("now"))
    changed = versions.withColumn("old", F.lag("now").over(history)).where(
        (F.col("batch") != "") & ~F.col("now").eqNullSafe(F.col("old"))
    )
    measures = ("clicks", "conversions")

    def signed(version: str, sign: int) -> Column:
        sums = [(F.coalesce(f"{version}.{m}", F.lit(0)) * sign).cast("long").alias(m) for m in measures]
        return F.struct(F.col(f"{version}.ad_group").alias("ad_group"), F.lit(sign).alias("facts"), *sums)

    both = F.when(F.col("old").isNull(), F.array(signed("now", 1))).otherwise(F.array(signed("now", 1), signed("old", -1)))
    sums = changed.select("batch", F.inline(both)).groupBy("batch", "ad_group").agg(
        *[F.sum(c).alias(c) for c in ("facts", *measures)]
    )
    return sums.where("facts <> 0 or clicks <> 0 or conversions <> 0")


def device_bid_adjustments(report: DataFrame) -> DataFrame:
    """Per campaign and device, by which share its conversion rate is above or below the campaign's."""
    sums = current_versions(by_fact(report), columns=["campaign"]).groupBy("campaign", "device").agg(
        F.sum("clicks").cast("long").alias("clicks"), F.sum("conversions").cast("long").alias("conversions")
    )
    # A campaign has few devices, so the window holds a handful of rows.
    campaign = Window.partitionBy("campaign")
    rate = cvr(F.sum("conversions").over(campaign), F.sum("clicks").over(campaign))
    own = cvr("conversions", "clicks")
    return sums.select(
        "campaign", "device", "clicks", "conversions", own.alias("cvr"), (F.try_divide(own, rate) - 1).alias("adjustment")
    )


def late_rows(report: DataFrame, days: int = 4) -> DataFrame:
    """Rows that arrived at or after midnight UTC of report_date + ``days``."""
    return report.where(is_late(days=days))


def on_time_rows(report: DataFrame, days: int = 4) -> DataFrame:
    """Rows that arrived before midnight UTC of report_date + ``days``."""
    return report.where(~is_late(days=days))


def rolling_performance(report: DataFrame, last_day: dt.date | str = "2026-11-28", days: int = 120) -> DataFrame:
    """The performance file, one row per kw_id, over the ``days`` days ending ``last_day``.

    The window filter is applied before the version pick, which is exact
    because the report date is part of the fact key, and lets Parquet skip
    row groups outside the window.
    """
    end = F.lit(last_day).cast("date")
    window = report.where(
        (F.col("report_date") >= F.date_sub(end, days - 1)) & (F.col("report_date") <= end)
    )
    return performance_of(window)


def performance_of(report: DataFrame) -> DataFrame:
    """All rows of ``report`` in the performance file's layout: current versions, summed per kw_id."""
    # Only the measures are summed, and they are all part of the version
    # order, so the pick needs no other column and the scan reads none.
    # Hashing the rows by kw_id once serves both the per-fact pick and the
    # per-id sums: the fact key contains kw_id, so the second aggregation
    # needs no shuffle of its own.
    latest = report.repartition("kw_id").groupBy(*KEY).agg(F.max(F.struct(*ORDER)).alias("v"))
    current = latest.select("kw_id", *[F.col(f"v.{c}").alias(c) for c in ORDER])
    sums = current.groupBy("kw_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversion"),
    )
    return sums.select(
        "kw_id",
        F.col("impressions").cast("string").alias("impression"),
        F.col("clicks").cast("long").alias("clicks"),
        "cost",
        F.col("conversion").cast("long").alias("conversion"),
    )


def conversion_lag_report(report: DataFrame) -> DataFrame:
    """Per report day: conversions as first reported against after all restatements.

    A fact has more than one distinct row when the smallest and largest hash of
    its rows differ, so one aggregation per fact answers all three, and no
    text is carried through the shuffle.
    """
    hashed = by_fact(report.select(*KEY, *ORDER, F.xxhash64(*COLUMNS).alias("whole")))
    per_fact = hashed.groupBy(*KEY).agg(
        F.min(F.struct("loaded_at", "conversions")).alias("first"),
        F.max(F.struct(*ORDER)).alias("final"),
        F.min("whole").alias("lo"),
        F.max("whole").alias("hi"),
    )
    return per_fact.groupBy("report_date").agg(
        F.sum("first.conversions").alias("first_conversions"),
        F.sum("final.conversions").alias("final_conversions"),
        F.count_if(F.col("lo") != F.col("hi")).alias("restated_keys"),
    )


def performance_reconciliation(performance: DataFrame, rolling: DataFrame) -> DataFrame:
    """Keyword ids whose delivered and rebuilt 120-day clicks or conversions differ."""
    file_side = performance.where(F.col("kw_id").isNotNull()).groupBy("kw_id").agg(
        F.sum("clicks").alias("file_clicks"), F.sum("conversion").alias("file_conversions")
    )
    daily_side = rolling.where(F.col("kw_id").isNotNull()).select(
        "kw_id", F.col("clicks").alias("daily_clicks"), F.col("conversion").alias("daily_conversions")
    )
    both = file_side.join(daily_side, "kw_id", "full").select(
        "kw_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("file_clicks", "daily_clicks", "file_conversions", "daily_conversions")],
    )
    return both.where(
        (F.col("file_clicks") != F.col("daily_clicks")) | (F.col("file_conversions") != F.col("daily_conversions"))
    )


def market_weekly_cvr(report: DataFrame) -> DataFrame:
    """Per market and week (weeks start on Monday): clicks, conversions and CVR.

    Each fact counts once, at its current version, whenever it arrived; the
    market is parsed from the reported ad group and may be null.
    """
    current = current_versions(by_fact(report), columns=["ad_group"])
    sums = current.groupBy(
        market_of("ad_group").alias("market"),
        F.date_trunc("week", F.col("report_date")).cast("date").alias("week_start"),
    ).agg(F.sum("clicks").cast("long").alias("clicks"), F.sum("conversions").cast("long").alias("conversions"))
    return sums.select("market", "week_start", "clicks", "conversions", cvr("conversions", "clicks").alias("cvr"))
