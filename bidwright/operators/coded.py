"""Bid rules as the pricing code applies them, per case-folded keyword text.

Each rule adds one column to a per-text table and keeps the earlier ones, so
every step can be read and checked on its own.  Steps 2 to 4 each start again
from the base bid ``b0``: a step that fires replaces the earlier result
rather than compounding it.  That, negative market-adjusted bids and caps
tested against the base bid are the code's behaviour and are kept here; the
brief's reading lives in ``documented``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import cvr, make_of, model_of, nulls_last, year_of
from bidwright.operators import lookups, rollups
from bidwright.operators.dimensions import with_keyword_key
from bidwright.operators.policy import DEFAULT_POLICY, BidPolicy

TIERS = ("keyword", "ad_group", "vehicle", "model", "estimate")
MARKET_ADJUSTED_TIERS = ("vehicle", "model", "estimate")


def tier_expr(threshold: int | Column) -> Column:
    """The coded tier: the first level with more than ``threshold`` conversions."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    unparsed = F.col("make").isNull() | F.col("model").isNull() | F.col("year").isNull()
    return (
        F.when(unparsed, F.lit(None).cast("string"))
        .when(F.col("kw_conv") > t, F.lit("keyword"))
        .when(F.col("ag_conv") > t, F.lit("ad_group"))
        .when(F.col("veh_conv") > t, F.lit("vehicle"))
        .when(F.col("mod_conv") > t, F.lit("model"))
        .otherwise(F.lit("estimate"))
    )


def text_facts(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Per keyword text, in one aggregation: representative row, estimates, own conversions."""
    per_id = rollups.performance_by_id(performance)
    texts = with_keyword_key(keywords).join(per_id, "kw_id", "left")
    agg = texts.groupBy("keyword_key").agg(
        F.min(nulls_last("kw_id", "ad_group", "match_type")).alias("r"),
        F.avg("qs").alias("qs"),
        F.sum("est_first_pos_bid").alias("first_sum"),
        F.sum("est_top_page_bid").alias("top_sum"),
        F.sum("conversions").alias("kw_conv_sum"),
        F.sum("clicks").alias("kw_clicks"),
    )
    return agg.select(
        "keyword_key",
        F.col("r.v0").alias("kw_id"),
        make_of("r.v1").alias("make"),
        model_of("r.v1").alias("model"),
        year_of("r.v1").alias("year"),
        F.col("r.v2").alias("match_type"),
        "qs",
        "first_sum",
        "top_sum",
        F.coalesce("kw_conv_sum", F.lit(0)).cast("long").alias("kw_conv"),
        cvr("kw_conv_sum", "kw_clicks").alias("kw_cvr"),
    )


def pricing_facts(inputs, policy: BidPolicy = DEFAULT_POLICY, levels: dict | None = None) -> DataFrame:
    """One row per keyword text with every value the coded rules read.

    ``levels`` are the four stored rollups of a load run (``ad_group``,
    ``vehicle``, ``model``, ``market``); without them they are built here
    from one shared ad-group sum.  The per-text aggregates are one
    aggregation; the vehicle-level lookups are small tables joined by key.
    """
    kw, perf = inputs.keywords, inputs.performance
    levels = levels or rollups.level_rollups(kw, perf)
    per_text = lookups.with_vehicle_keys(text_facts(kw, perf))
    ag = rollups.ad_group_totals_by_text(kw, levels["ad_group"])
    mkt = rollups.market_cvr_by_text(kw, levels["market"])
    veh = lookups.case_folded(levels["vehicle"], ["make", "model", "year"]).select(
        "make_key", "model_key", "year", F.col("conversions").alias("veh_conv"), F.col("cvr").alias("veh_cvr")
    )
    mod = lookups.case_folded(levels["model"], ["make", "model"]).select(
        "make_key", "model_key", F.col("conversions").alias("mod_conv"), F.col("cvr").alias("mod_cvr")
    )
    cur = rollups.current_inventory(inputs.inventory_current)
    hist = rollups.historical_inventory(inputs.inventory_history)
    revenue = lookups.revenue_by_key(inputs.revenue)
    site, mean_top = lookups.table_wide_values(kw, perf)
    vehicle = ["make_key", "model_key", "year"]
    return (
        per_text.join(ag, "keyword_key", "left")
        .join(mkt, "keyword_key", "left")
        .join(veh, vehicle, "left")
        .join(mod, ["make_key", "model_key"], "left")
        .join(cur, vehicle, "left")
        .join(hist, vehicle, "left")
        .withColumn("revenue_key", lookups.revenue_key())
        .join(revenue, "revenue_key", "left")
        .transform(rollups.with_default_totals)
        .withColumns(
            {
                "veh_conv": F.coalesce("veh_conv", F.lit(0)).cast("long"),
                "mod_conv": F.coalesce("mod_conv", F.lit(0)).cast("long"),
                "site_cvr": site,
                "mean_top": mean_top,
            }
        )
        .drop("make_key", "model_key", "revenue_key")
    )


def base_bid(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``tier`` and ``base_bid``: CVR x revenue at the first level over the threshold, else the summed first-position estimate."""
    tier = tier_expr(policy.min_conversions)
    bid = (
        F.when(F.col("tier") == "keyword", F.col("kw_cvr") * F.col("ars"))
        .when(F.col("tier") == "ad_group", F.col("ag_cvr") * F.col("ars"))
        .when(F.col("tier") == "vehicle", F.col("veh_cvr") * F.col("ars"))
        .when(F.col("tier") == "model", F.col("mod_cvr") * F.col("ars"))
        .when(F.col("tier") == "estimate", F.col("first_sum"))
    )
    return df.withColumn("tier", tier).withColumn("base_bid", bid)


def inventory_adjustment(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Sets the bid to a share of the base bid when stock is below its history.

    ``(hist - cur) / hist * 50 * b0 / 100``: stock 15 against 20 turns 1 into 0.125.
    """
    b0, cur, hist = F.col("base_bid"), F.col("cur"), F.col("hist")
    share = F.try_divide((hist - cur).cast("double"), hist.cast("double"))
    b1 = (
        F.when(b0.isNull(), F.lit(None).cast("double"))
        .when(hist.isNull(), b0)
        .when(cur.isNull(), F.lit(None).cast("double"))
        .when(cur < hist, share * F.lit(policy.stock_share_percent) * b0 / F.lit(100.0))
        .otherwise(b0)
    )
    return df.withColumn("b1", b1)


def market_adjustment(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """For vehicle, model and estimate tiers: ``(site_cvr - mkt_cvr) / 2 * b0``."""
    adjusted = (F.col("site_cvr") - F.col("mkt_cvr")) / F.lit(policy.market_divisor) * F.col("base_bid")
    b2 = (
        F.when(F.col("tier").isNull(), F.lit(None).cast("double"))
        .when(
            F.col("tier").isin(*MARKET_ADJUSTED_TIERS),
            F.when(F.col("b1").isNull(), F.lit(None).cast("double")).otherwise(adjusted),
        )
        .otherwise(F.col("b1"))
    )
    return df.withColumn("b2", b2)


def quality_score_cap(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Picks a cap by mean QS and applies it when the base bid exceeds it."""
    qs, first, top, mean_top = F.col("qs"), F.col("first_sum"), F.col("top_sum"), F.col("mean_top")
    middle = F.when(first.isNull() | mean_top.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(first, mean_top)
    )
    cap = (
        F.when(qs > policy.qs_high, first)
        .when((qs > policy.qs_low) & (qs <= policy.qs_high), middle)
        .otherwise(top * F.lit(policy.top_weight) + first * F.lit(policy.first_weight))
    )
    b0, b2 = F.col("base_bid"), F.col("b2")
    b3 = (
        F.when(b0.isNull() | b2.isNull() | F.col("cap").isNull(), F.lit(None).cast("double"))
        .when(b0 > F.col("cap"), F.col("cap"))
        .otherwise(b2)
    )
    return df.withColumn("cap", cap).withColumn("b3", b3)


def bid_ceiling(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Any bid, or any base bid, above the ceiling becomes exactly the ceiling."""
    c = F.lit(policy.ceiling)
    b4 = (
        F.when(F.col("b3").isNull(), F.lit(None).cast("double"))
        .when((F.col("b3") > c) | (F.col("base_bid") > c), c)
        .otherwise(F.col("b3"))
    )
    return df.withColumn("b4", b4)


def lowest_exact_bid_per_group(keywords: DataFrame, bids: DataFrame, bid_col: str = "b4") -> DataFrame:
    """Per ad group: the lowest non-null bid among the texts of its exact rows.

    ``bids`` holds one row per keyword_key.  The minimum is taken per ad group
    first, so no broad-by-exact pairs are ever built.
    """
    members = lookups.exact_members(keywords).select(
        "ad_group", F.lower("exact_keyword").alias("keyword_key")
    ).distinct()
    # min skips null bids; filtering them first would push the whole bid
    # expression down into the scan side of the join.
    priced = bids.select("keyword_key", F.col(bid_col).alias("sibling_bid"))
    return members.join(priced, "keyword_key").groupBy("ad_group").agg(F.min("sibling_bid").alias("min_exact"))


def broad_match_cap(df: DataFrame, keywords: DataFrame, bid_col: str = "b4", out: str = "bid") -> DataFrame:
    """A broad text bids at most the lowest bid of the exact texts in its ad groups.

    Siblings are read at ``bid_col``, before any broad cap, so caps do not chain.
    """
    group_min = lowest_exact_bid_per_group(keywords, df, bid_col)
    broad_keys = df.where(F.lower("match_type") == F.lit("broad")).select("keyword_key")
    sibling_min = (
        lookups.text_groups(keywords)
        .join(broad_keys, "keyword_key", "left_semi")
        .join(group_min, "ad_group")
        .groupBy("keyword_key")
        .agg(F.min("min_exact").alias("sibling_min"))
    )
    is_broad = F.lower(F.col("match_type")) == F.lit("broad")
    capped = F.when(
        is_broad & F.col(bid_col).isNotNull() & F.col("sibling_min").isNotNull(),
        F.least(F.col(bid_col), F.col("sibling_min")),
    ).otherwise(F.col(bid_col))
    return df.join(sibling_min, "keyword_key", "left").withColumn(out, capped)


def price_texts(inputs, policy: BidPolicy = DEFAULT_POLICY, cut=None, levels: dict | None = None) -> DataFrame:
    """Every coded step for every keyword text: tier, base_bid, b1, b2, cap, b3, b4, bid.

    The broad cap reads the capped bids twice (as the texts and as their
    siblings).  ``cut``, for example ``lambda df: df.checkpoint()``, stores
    them once so the pricing plan before it runs only once.
    """
    df = pricing_facts(inputs, policy, levels)
    for step in (base_bid, inventory_adjustment, market_adjustment, quality_score_cap, bid_ceiling):
        df = step(df, policy)
    df = df.withColumn("issue", issue_reason())
    if cut is not None:
        df = cut(df)
    return broad_match_cap(df, inputs.keywords)


def issue_step() -> Column:
    """The first coded step whose result is null."""
    return (
        F.when(F.col("base_bid").isNull(), F.lit("base_bid"))
        .when(F.col("b1").isNull(), F.lit("inventory_adjustment"))
        .when(F.col("b2").isNull(), F.lit("market_adjustment"))
        .when(F.col("b3").isNull(), F.lit("quality_score_cap"))
        .when(F.col("b4").isNull(), F.lit("bid_ceiling"))
        .otherwise(F.lit("broad_match_cap"))
    )


def issue_reason(first: str = "first_sum") -> Column:
    """Why a bid is null: the missing input behind the first step that failed.

    ``bad_ad_group`` (no vehicle could be parsed), ``no_estimate`` (a needed
    bid estimate is missing), ``no_revenue``, ``no_cvr`` (a needed rate is
    missing or its clicks are 0) or ``no_inventory`` (history without current
    stock).  Null for priced rows.
    """
    return (
        F.when(F.col("b4").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("tier").isNull(), F.lit("bad_ad_group"))
        .when(F.col("base_bid").isNull() & (F.col("tier") == "estimate"), F.lit("no_estimate"))
        .when(F.col("base_bid").isNull() & F.col("ars").isNull(), F.lit("no_revenue"))
        .when(F.col("base_bid").isNull(), F.lit("no_cvr"))
        .when(F.col("b1").isNull(), F.lit("no_inventory"))
        .when(F.col("b2").isNull(), F.lit("no_cvr"))
        .otherwise(F.lit("no_estimate"))
    )


def keyword_bids(inputs, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per distinct (keyword_key, kw_id): each id gets its text's bid."""
    priced = price_texts(inputs, policy).select("keyword_key", "bid")
    pairs = with_keyword_key(inputs.keywords).where(F.col("kw_id").isNotNull()).select(
        "keyword_key", "kw_id"
    ).distinct()
    return pairs.join(priced, "keyword_key", "left").select(F.col("kw_id").alias("keyword_id"), "bid")
