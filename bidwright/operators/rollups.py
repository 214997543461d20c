"""Conversion rollups over the keyword facts, and the per-text aggregates.

A fact is a pair of one performance row and one keyword row with the same
kw_id, so repeated rows on either side multiply.  Performance is first
reduced to one row per kw_id; the sums over facts are unchanged by that, and
the largest table is shuffled once, already combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import ad_group_fields, cvr, keyword_key, market_of
from bidwright.operators.dimensions import with_keyword_key


def performance_by_id(performance: DataFrame) -> DataFrame:
    """Per non-null kw_id: summed conversions and clicks over its performance rows."""
    return (
        performance.where(F.col("kw_id").isNotNull())
        .groupBy("kw_id")
        .agg(F.sum("conversion").alias("conversions"), F.sum("clicks").alias("clicks"))
    )


def performance_join(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """The fact rows: an inner join of performance and keywords on kw_id."""
    kw = keywords.select("kw_id", "ad_group", "keyword", "match_type").where(F.col("kw_id").isNotNull())
    return performance.join(kw, "kw_id").select(
        "kw_id", "ad_group", "keyword", "match_type", "impression", "clicks", "cost", "conversion"
    )


def keyword_facts(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Keyword rows that have performance, each with its id's summed conversions and clicks."""
    kw = keywords.select("kw_id", "ad_group", "keyword").where(F.col("kw_id").isNotNull())
    return kw.join(performance_by_id(performance), "kw_id")


def _cvr_agg(conversions: str = "conversions", clicks: str = "clicks") -> list:
    return [
        F.sum(conversions).alias("conversions"),
        cvr(F.sum(conversions), F.sum(clicks)).alias("cvr"),
    ]


def ad_group_sums(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Per ad group (exact, null its own group): summed conversions and clicks."""
    return (
        keyword_facts(keywords, performance)
        .groupBy("ad_group")
        .agg(F.sum("conversions").alias("conversions"), F.sum("clicks").alias("clicks"))
    )


def ad_group_cvr(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Conversions and CVR per ad group, grouped exactly as stored."""
    sums = ad_group_sums(keywords, performance)
    return sums.select("ad_group", "conversions", cvr("conversions", "clicks").alias("cvr"))


def _level(keywords: DataFrame, performance: DataFrame, keys: list[str]) -> DataFrame:
    # Every level above the ad group is a function of the ad group name, so it
    # is rolled up from the (much smaller) ad-group sums.
    sums = ad_group_sums(keywords, performance).select(
        "conversions", "clicks", *ad_group_fields("ad_group")
    )
    return sums.groupBy(*keys).agg(*_cvr_agg())


def vehicle_cvr(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Conversions and CVR per parsed (make, model, year)."""
    return _level(keywords, performance, ["make", "model", "year"])


def model_cvr(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Conversions and CVR per parsed (make, model), all years and markets."""
    return _level(keywords, performance, ["make", "model"])


def market_cvr(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Conversions and CVR per parsed market."""
    return _level(keywords, performance, ["market"])


def level_rollups(keywords: DataFrame, performance: DataFrame) -> dict[str, DataFrame]:
    """The four rollups (ad group, vehicle, model, market) from one shared ad-group sum.

    All four read the same DataFrame, so Spark computes the facts and the
    ad-group sums once and reuses that exchange for every level.
    """
    return levels_from_sums(ad_group_sums(keywords, performance))


def levels_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The four rollups from ad-group sums (``ad_group``, ``conversions``, ``clicks``)."""
    parsed = sums.select("conversions", "clicks", *ad_group_fields("ad_group"))
    return {
        "ad_group": sums.select("ad_group", "conversions", cvr("conversions", "clicks").alias("cvr")),
        "vehicle": parsed.groupBy("make", "model", "year").agg(*_cvr_agg()),
        "model": parsed.groupBy("make", "model").agg(*_cvr_agg()),
        "market": parsed.groupBy("market").agg(*_cvr_agg()),
    }


def stack_levels(levels: dict[str, DataFrame]) -> DataFrame:
    """The four rollups in one table, one row per level and group.

    ``levels`` maps ``ad_group``, ``vehicle``, ``model`` and ``market`` to their
    rollups; columns a level does not group by are null.
    """
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    parts = []
    for level in ("ad_group", "vehicle", "model", "market"):
        df = levels[level]
        parts.append(
            df.select(
                F.lit(level).alias("rollup_level"),
                *[
                    (F.col(c) if c in df.columns else (null_i if c == "year" else null_s)).alias(c)
                    for c in ("ad_group", "market", "make", "model", "year")
                ],
                "conversions",
                "cvr",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def site_cvr(performance: DataFrame) -> DataFrame:
    """One row over the whole performance table, unknown and null ids included."""
    return performance.agg(*_cvr_agg("conversion", "clicks"))


def keyword_sums(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Per keyword text with at least one fact: summed conversions and clicks."""
    facts = keyword_facts(keywords, performance).where(F.col("keyword").isNotNull())
    return (
        facts.groupBy(keyword_key().alias("keyword_key"))
        .agg(F.sum("conversions").alias("conversions"), F.sum("clicks").alias("clicks"))
    )


def keyword_cvr(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Conversions and CVR per case-folded keyword text with at least one fact."""
    sums = keyword_sums(keywords, performance)
    return sums.select("keyword_key", "conversions", cvr("conversions", "clicks").alias("cvr"))


def ad_group_totals_by_text(keywords: DataFrame, ad_groups: DataFrame) -> DataFrame:
    """Per keyword text with at least one non-null ad group: ``ag_conv`` and ``ag_cvr``.

    ``ad_groups`` is the ad-group rollup.  Each of the text's ad groups finds
    its rollup row ignoring letter case (the lowest stored spelling if several
    match); a group without a row adds 0.  The CVRs are added, not pooled, so
    the rate grows with the number of groups; a matched null CVR makes the sum
    null.
    """
    lookup = (
        ad_groups.where(F.col("ad_group").isNotNull())
        .groupBy(F.lower("ad_group").alias("ag_key"))
        .agg(F.min(F.struct("ad_group", "conversions", "cvr")).alias("r"))
        .select(
            "ag_key",
            F.col("r.conversions").alias("conversions"),
            F.col("r.cvr").alias("cvr"),
            F.lit(True).alias("found"),
        )
    )
    pairs = (
        with_keyword_key(keywords)
        .where(F.col("ad_group").isNotNull())
        .select("keyword_key", "ad_group")
        .distinct()
        .withColumn("ag_key", F.lower("ad_group"))
    )
    found = pairs.join(lookup, "ag_key", "left").select(
        "keyword_key",
        F.col("cvr"),
        F.coalesce(F.col("conversions"), F.lit(0)).alias("conversions"),
        (F.col("found") & F.col("cvr").isNull()).alias("null_cvr"),
    )
    return found.groupBy("keyword_key").agg(
        F.sum("conversions").cast("long").alias("ag_conv"),
        F.when(F.max("null_cvr"), F.lit(None)).otherwise(F.sum(F.coalesce("cvr", F.lit(0.0)))).alias("ag_cvr"),
        F.lit(True).alias("has_groups"),
    )


def keyword_ad_group_totals(keywords: DataFrame, ad_groups: DataFrame) -> DataFrame:
    """``ad_group_totals_by_text`` for every keyword text; a text without ad groups gets 0 and 0."""
    keys = with_keyword_key(keywords).select("keyword_key").distinct()
    return with_default_totals(keys.join(ad_group_totals_by_text(keywords, ad_groups), "keyword_key", "left"))


def with_default_totals(df: DataFrame) -> DataFrame:
    """Texts that had no ad-group totals (``has_groups`` null) get 0 conversions and CVR 0."""
    missing = F.col("has_groups").isNull()
    return df.withColumns(
        {
            "ag_conv": F.when(missing, F.lit(0)).otherwise(F.col("ag_conv")).cast("long"),
            "ag_cvr": F.when(missing, F.lit(0.0)).otherwise(F.col("ag_cvr")),
        }
    ).drop("has_groups")


def market_cvr_by_text(keywords: DataFrame, markets: DataFrame) -> DataFrame:
    """Per keyword text with a priced market: the plain mean CVR of its distinct markets."""
    pairs = (
        with_keyword_key(keywords)
        .select("keyword_key", market_of().alias("market"))
        .where(F.col("market").isNotNull())
        .distinct()
    )
    rates = markets.where(F.col("market").isNotNull() & F.col("cvr").isNotNull()).select("market", "cvr")
    return pairs.join(rates, "market").groupBy("keyword_key").agg(F.avg("cvr").alias("mkt_cvr"))


def keyword_market_cvr(keywords: DataFrame, markets: DataFrame) -> DataFrame:
    """Per keyword text: the plain mean CVR of the distinct markets it is bought in (null if none)."""
    keys = with_keyword_key(keywords).select("keyword_key").distinct()
    return keys.join(market_cvr_by_text(keywords, markets), "keyword_key", "left")


def keyword_estimates(keywords: DataFrame) -> DataFrame:
    """Per keyword text: mean QS and summed first-position and top-of-page estimates."""
    return (
        with_keyword_key(keywords)
        .groupBy("keyword_key")
        .agg(
            F.avg("qs").alias("qs"),
            F.sum("est_first_pos_bid").alias("first_sum"),
            F.sum("est_top_page_bid").alias("top_sum"),
        )
    )


def mean_top_page_bid(keywords: DataFrame) -> DataFrame:
    """One row: the mean top-of-page estimate over every keyword row."""
    return keywords.agg(F.avg("est_top_page_bid").alias("mean_top"))


def _stock(inventory: DataFrame, value: str, out: str) -> DataFrame:
    rows = inventory.where(F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy(
        F.lower("make").alias("make_key"), F.lower("model").alias("model_key"), F.col("year")
    ).agg(F.sum(value).alias(out))


def current_inventory(inventory_current: DataFrame) -> DataFrame:
    """Units on site per vehicle, ignoring letter case; every repeated row counts."""
    return _stock(inventory_current, "current_onsite_inventory", "cur")


def historical_inventory(inventory_history: DataFrame) -> DataFrame:
    """Trailing average units per vehicle, ignoring letter case; repeats count."""
    return _stock(inventory_history, "hist_avg_inv", "hist")
