"""Checks on the inputs: unparsable rows, orphans, duplicates, conflicts, coverage.

Each returns the rows that need attention, so a pricing run can quarantine
them or stop before it starts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidwright.functions.columns import ad_group_fields, keyword_key, make_of, market_of, model_of, parsed_impressions, year_of
from bidwright.operators import lookups, rollups
from bidwright.operators.dimensions import with_keyword_key


def unparsable_ad_groups(keywords: DataFrame) -> DataFrame:
    """Keyword rows whose ad group yields no market, make, model or year."""
    parsed = keywords.select("kw_id", "ad_group", "keyword", *ad_group_fields("ad_group"))
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("ad_group", "market", "make", "model", "year")])
    return parsed.where(bad)


def orphan_performance(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Performance rows whose kw_id is null or unknown to the keyword table."""
    known = keywords.select("kw_id").where(F.col("kw_id").isNotNull()).distinct()
    return performance.join(known, "kw_id", "left_anti")


def duplicate_keyword_ids(keywords: DataFrame) -> DataFrame:
    """Keyword ids on more than one keyword row, repeated or different."""
    per_row = keywords.where(F.col("kw_id").isNotNull()).groupBy(*keywords.columns).agg(F.count("*").alias("n"))
    per_id = per_row.groupBy("kw_id").agg(
        F.sum("n").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(keyword_key()).alias("keywords"),
    )
    return per_id.where(F.col("row_count") > 1)


def repeated_performance_ids(performance: DataFrame) -> DataFrame:
    """Keyword ids with more than one performance row."""
    per_row = performance.where(F.col("kw_id").isNotNull()).groupBy(*performance.columns).agg(
        F.count("*").alias("n")
    )
    per_id = per_row.groupBy("kw_id").agg(F.sum("n").alias("row_count"), F.count("*").alias("distinct_rows"))
    return per_id.where(F.col("row_count") > 1)


def revenue_key_conflicts(revenue: DataFrame) -> DataFrame:
    """Revenue keys held by more than one row once letter case is ignored."""
    return (
        revenue.where(F.col("makemodel").isNotNull())
        .groupBy(F.lower("makemodel").alias("lookup_key"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("asr").alias("asr_values"),
            F.min("asr").alias("min_asr"),
            F.max("asr").alias("max_asr"),
        )
        .where(F.col("row_count") > 1)
    )


def vehicle_coverage(keywords: DataFrame, inventory_current: DataFrame, inventory_history: DataFrame,
                     revenue: DataFrame) -> DataFrame:
    """Vehicles named in ad groups that lack current stock, stock history or revenue."""
    vehicles = (
        keywords.select(make_of().alias("make"), model_of().alias("model"), year_of().alias("year"))
        .where(F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull())
        .distinct()
        .transform(lookups.with_vehicle_keys)
    )
    keys = ["make_key", "model_key", "year"]
    cur = rollups.current_inventory(inventory_current).select(*keys, F.lit(True).alias("in_current"))
    hist = rollups.historical_inventory(inventory_history).select(*keys, F.lit(True).alias("in_history"))
    rev = lookups.revenue_by_key(revenue).where(F.col("ars").isNotNull()).select(
        "revenue_key", F.lit(True).alias("has_revenue")
    )
    joined = (
        vehicles.join(cur, keys, "left")
        .join(hist, keys, "left")
        .withColumn("revenue_key", lookups.revenue_key())
        .join(rev, "revenue_key", "left")
        .select(
            "make",
            "model",
            "year",
            F.coalesce("in_current", F.lit(False)).alias("in_current"),
            F.coalesce("in_history", F.lit(False)).alias("in_history"),
            F.coalesce("has_revenue", F.lit(False)).alias("has_revenue"),
        )
    )
    return joined.where(~(F.col("in_current") & F.col("in_history") & F.col("has_revenue")))


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and null counts of every column of every table, one scan per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count("*").alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(df.columns)],
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{i}").alias("null_count"))
              for i, c in enumerate(df.columns)]
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), "row_count", F.inline(pairs))
            .select("table_name", "column_name", "row_count", "null_count")
        )
    return reduce(DataFrame.unionByName, parts)


def multi_group_texts(keywords: DataFrame) -> DataFrame:
    """Keyword texts that span several ad groups, vehicles or match types."""
    rows = with_keyword_key(keywords).select(
        "keyword_key",
        "keyword",
        "kw_id",
        "ad_group",
        F.lower("match_type").alias("match_type"),
        market_of().alias("market"),
        make_of().alias("make"),
        model_of().alias("model"),
        year_of().alias("year"),
    )
    vehicle = F.when(
        F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull(),
        F.struct("make", "model", "year"),
    )
    counts = rows.groupBy("keyword_key").agg(
        F.count_distinct("kw_id").alias("ids"),
        F.count_distinct("ad_group").alias("ad_groups"),
        F.count_distinct("market").alias("markets"),
        F.count_distinct(vehicle).alias("vehicles"),
        F.count_distinct("match_type").alias("match_types"),
        F.count_distinct("keyword").alias("spellings"),
    )
    return counts.where((F.col("ad_groups") > 1) | (F.col("vehicles") > 1) | (F.col("match_types") > 1))


def keyword_ctr(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Click-through rate per keyword text, from impressions exported as text."""
    parsed = performance.where(F.col("kw_id").isNotNull()).withColumn("impr", parsed_impressions("impression"))
    per_id = parsed.groupBy("kw_id").agg(
        F.sum("impr").alias("impressions"),
        F.sum(F.when(F.col("impr").isNotNull(), F.col("clicks"))).alias("clicks"),
        F.count_if(F.col("impr").isNull()).alias("unparsed_rows"),
    )
    texts = with_keyword_key(keywords).where(F.col("kw_id").isNotNull()).select("keyword_key", "kw_id")
    per_text = texts.join(per_id, "kw_id").groupBy("keyword_key").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("unparsed_rows").alias("unparsed_rows"),
    )
    return per_text.select(
        "keyword_key",
        "impressions",
        "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")).alias("ctr"),
        F.col("unparsed_rows").cast("long").alias("unparsed_rows"),
    )


def top_keyword_texts(keywords: DataFrame, performance: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` keyword texts with the most conversions.

    ``orderBy().limit()`` runs as a per-partition top-n merged once, so only
    ``n`` rows per partition ever move; the rank is numbered over those ``n``.
    """
    sums = rollups.keyword_sums(keywords, performance).where(F.col("conversions").isNotNull())
    top = sums.orderBy(F.col("conversions").desc(), F.col("keyword_key").asc()).limit(n)
    order = Window.orderBy(F.col("conversions").desc(), F.col("keyword_key").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank_no"),
        "keyword_key",
        "conversions",
        "clicks",
        F.try_divide(F.col("conversions").cast("double"), F.col("clicks").cast("double")).alias("cvr"),
    )


def approx_distinct_texts(keywords: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate count of distinct case-folded texts per market (HyperLogLog++)."""
    rows = with_keyword_key(keywords).select("keyword_key", market_of().alias("market"))
    return rows.groupBy("market").agg(
        F.approx_count_distinct("keyword_key", relative_sd).cast("double").alias("approx_texts")
    )
