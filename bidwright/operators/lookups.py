"""Lookups that attach rollups, revenue, stock and table-wide values to keyword texts.

Every lookup side is first reduced to one row per lookup key, so a lookup
never multiplies the rows it is attached to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import make_of, model_of, nulls_last
from bidwright.operators import rollups
from bidwright.operators.dimensions import keyword_representative, with_keyword_key


def revenue_by_key(revenue: DataFrame) -> DataFrame:
    """One revenue per sale per lower-cased ``makemodel``.

    When several stored keys fold to the same text, the lowest stored key wins,
    then the lowest value, nulls last.  Keys are not trimmed, so a key with two
    spaces never matches ``make || ' ' || model``.
    """
    return (
        revenue.where(F.col("makemodel").isNotNull())
        .groupBy(F.lower("makemodel").alias("revenue_key"))
        .agg(F.min(nulls_last("makemodel", "asr")).alias("r"))
        .select("revenue_key", F.col("r.v1").alias("ars"))
    )


def revenue_key(make: str = "make", model: str = "model"):
    """The revenue lookup text for a make and model: lower-cased ``make || ' ' || model``."""
    return F.lower(F.concat(F.col(make), F.lit(" "), F.col(model)))


def revenue_lookup(keywords: DataFrame, revenue: DataFrame) -> DataFrame:
    """Revenue per sale for each distinct (make, model) named in the ad groups."""
    pairs = (
        keywords.select(make_of().alias("make"), model_of().alias("model"))
        .where(F.col("make").isNotNull() & F.col("model").isNotNull())
        .distinct()
        .withColumn("revenue_key", revenue_key())
    )
    return pairs.join(revenue_by_key(revenue), "revenue_key", "left").select("make", "model", "ars")


def case_folded(levels: DataFrame, keys: list[str]) -> DataFrame:
    """A rollup keyed by lower-cased make and model (and year): lowest stored spelling wins."""
    rows = levels.where(F.col("make").isNotNull() & F.col("model").isNotNull())
    lookup_keys = [F.lower("make").alias("make_key"), F.lower("model").alias("model_key")]
    if "year" in keys:
        rows = rows.where(F.col("year").isNotNull())
        lookup_keys.append(F.col("year"))
    return (
        rows.groupBy(*lookup_keys)
        .agg(F.min(F.struct("make", "model", "conversions", "cvr")).alias("r"))
        .select(
            "make_key",
            "model_key",
            *(["year"] if "year" in keys else []),
            F.col("r.conversions").alias("conversions"),
            F.col("r.cvr").alias("cvr"),
        )
    )


def with_vehicle_keys(df: DataFrame) -> DataFrame:
    """Adds lower-cased ``make_key`` and ``model_key`` for case-insensitive vehicle lookups."""
    return df.withColumn("make_key", F.lower("make")).withColumn("model_key", F.lower("model"))


def rollup_lookup(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Conversions and CVR at keyword, ad-group, vehicle and model level per text.

    The vehicle and model come from the text's representative row and match
    the rollups ignoring letter case.  A missing row gives 0 conversions and a
    null CVR, and so does a representative that lacks a make, model or year, at
    both levels.
    """
    rep = with_vehicle_keys(keyword_representative(keywords))
    kw = rollups.keyword_cvr(keywords, performance).select(
        "keyword_key", F.col("conversions").alias("kw_conv"), F.col("cvr").alias("kw_cvr")
    )
    ag = rollups.keyword_ad_group_totals(keywords, rollups.ad_group_cvr(keywords, performance))
    veh = case_folded(rollups.vehicle_cvr(keywords, performance), ["make", "model", "year"]).select(
        "make_key", "model_key", "year", F.col("conversions").alias("veh_conv"), F.col("cvr").alias("veh_cvr")
    )
    mod = case_folded(rollups.model_cvr(keywords, performance), ["make", "model"]).select(
        "make_key", "model_key", F.col("conversions").alias("mod_conv"), F.col("cvr").alias("mod_cvr")
    )
    joined = (
        rep.join(kw, "keyword_key", "left")
        .join(ag, "keyword_key", "left")
        .join(veh, ["make_key", "model_key", "year"], "left")
        .join(mod, ["make_key", "model_key"], "left")
    )
    parsed = F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull()
    joined = joined.withColumns({c: F.when(parsed, F.col(c)) for c in ("veh_conv", "veh_cvr", "mod_conv", "mod_cvr")})
    return joined.select(
        "keyword_key",
        "kw_id",
        "make",
        "model",
        "year",
        "match_type",
        F.coalesce("kw_conv", F.lit(0)).cast("long").alias("kw_conv"),
        "kw_cvr",
        F.coalesce("ag_conv", F.lit(0)).cast("long").alias("ag_conv"),
        "ag_cvr",
        F.coalesce("veh_conv", F.lit(0)).cast("long").alias("veh_conv"),
        "veh_cvr",
        F.coalesce("mod_conv", F.lit(0)).cast("long").alias("mod_conv"),
        "mod_cvr",
    )


def inventory_by_vehicle(inventory_current: DataFrame, inventory_history: DataFrame) -> DataFrame:
    """Current and historical stock per case-folded vehicle, null where absent."""
    cur = rollups.current_inventory(inventory_current)
    hist = rollups.historical_inventory(inventory_history)
    return cur.join(hist, ["make_key", "model_key", "year"], "full")


def inventory_lookup(keywords: DataFrame, inventory_current: DataFrame, inventory_history: DataFrame) -> DataFrame:
    """Per keyword text, current and historical stock of its representative vehicle."""
    rep = with_vehicle_keys(keyword_representative(keywords))
    cur = rollups.current_inventory(inventory_current)
    hist = rollups.historical_inventory(inventory_history)
    keys = ["make_key", "model_key", "year"]
    return rep.join(cur, keys, "left").join(hist, keys, "left").select("keyword_key", "cur", "hist")


def table_wide_values(keywords: DataFrame, performance: DataFrame) -> tuple:
    """The site CVR and the mean top-of-page estimate as scalar subqueries.

    Each is one aggregate row computed once by Spark and read as a constant,
    so no join or broadcast of a table is needed.
    """
    site = rollups.site_cvr(performance).select("cvr").scalar()
    mean_top = rollups.mean_top_page_bid(keywords).scalar()
    return site, mean_top


def attach_globals(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Per keyword text, the site CVR and the mean top-of-page estimate."""
    site, mean_top = table_wide_values(keywords, performance)
    keys = with_keyword_key(keywords).select("keyword_key").distinct()
    return keys.select("keyword_key", site.alias("site_cvr"), mean_top.alias("mean_top"))


def exact_members(keywords: DataFrame) -> DataFrame:
    """Distinct (ad_group, exact keyword) pairs of rows with an exact match type."""
    return (
        keywords.where(
            F.col("keyword").isNotNull()
            & F.col("ad_group").isNotNull()
            & (F.lower("match_type") == F.lit("exact"))
        )
        .select("ad_group", F.col("keyword").alias("exact_keyword"))
        .distinct()
    )


def text_groups(keywords: DataFrame) -> DataFrame:
    """Distinct (keyword_key, ad_group) pairs with a non-null ad group."""
    return (
        with_keyword_key(keywords)
        .where(F.col("ad_group").isNotNull())
        .select("keyword_key", "ad_group")
        .distinct()
    )


def exact_siblings(keywords: DataFrame) -> DataFrame:
    """Per keyword text, the distinct exact texts found in any of its ad groups.

    Both sides are deduplicated per ad group before the join, so the join
    emits only the pairs that make up the answer.
    """
    return (
        text_groups(keywords)
        .join(exact_members(keywords), "ad_group")
        .select("keyword_key", "exact_keyword")
        .distinct()
    )
