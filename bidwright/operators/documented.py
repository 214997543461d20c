"""Bid rules as the written brief states them, per keyword id.

Each id is priced from its own row: its own performance, its one ad group,
the vehicle, model and market parsed from that ad group, its own quality
score and estimates.  Steps compound, and every cap is an upper bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import ad_group_fields, cvr, nulls_last
from bidwright.operators import coded, lookups, rollups
from bidwright.operators.policy import DEFAULT_POLICY, BidPolicy

MARKET_ADJUSTED_TIERS = ("vehicle", "model")

UNIT_COLUMNS = (
    "ad_group",
    "keyword",
    "match_type",
    "campaign",
    "qs",
    "est_first_pos_bid",
    "est_top_page_bid",
)


def pricing_units(keywords: DataFrame) -> DataFrame:
    """One row per distinct non-null kw_id: its row of lowest (ad_group, keyword, match_type).

    The remaining columns break ties, nulls last, so the pick is deterministic.
    """
    first = (
        keywords.where(F.col("kw_id").isNotNull())
        .groupBy("kw_id")
        .agg(F.min(nulls_last(*UNIT_COLUMNS)).alias("r"))
    )
    return first.select(
        "kw_id", *[F.col(f"r.v{i}").alias(c) for i, c in enumerate(UNIT_COLUMNS)]
    ).select("*", *ad_group_fields("ad_group"))


def level_facts(keywords: DataFrame, performance: DataFrame, levels: dict) -> DataFrame:
    """Each pricing unit with the conversions and CVR of its own, its ad group, vehicle and model."""
    own = rollups.performance_by_id(performance).select(
        "kw_id", F.col("conversions").alias("own_conv_raw"), F.col("clicks").alias("own_clicks")
    )
    ag = levels["ad_group"].where(F.col("ad_group").isNotNull()).select(
        "ad_group", F.col("conversions").alias("ag_conv"), F.col("cvr").alias("ag_cvr")
    )
    veh = levels["vehicle"].where(
        F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull()
    ).select("make", "model", "year", F.col("conversions").alias("veh_conv"), F.col("cvr").alias("veh_cvr"))
    mod = levels["model"].where(F.col("make").isNotNull() & F.col("model").isNotNull()).select(
        "make", "model", F.col("conversions").alias("mod_conv"), F.col("cvr").alias("mod_cvr")
    )
    joined = (
        pricing_units(keywords).join(own, "kw_id", "left")
        .join(ag, "ad_group", "left")
        .join(veh, ["make", "model", "year"], "left")
        .join(mod, ["make", "model"], "left")
    )
    return joined.select(
        "*",
        F.coalesce("own_conv_raw", F.lit(0)).cast("long").alias("own_conv"),
        cvr("own_conv_raw", "own_clicks").alias("own_cvr"),
    ).drop("own_conv_raw", "own_clicks").withColumns(
        {
            "ag_conv": F.coalesce("ag_conv", F.lit(0)).cast("long"),
            "veh_conv": F.coalesce("veh_conv", F.lit(0)).cast("long"),
            "mod_conv": F.coalesce("mod_conv", F.lit(0)).cast("long"),
        }
    )


def pricing_facts(inputs, policy: BidPolicy = DEFAULT_POLICY, levels: dict | None = None) -> DataFrame:
    """One row per keyword id with every value the documented rules read.

    ``levels`` are stored rollups, as in ``coded.pricing_facts``.
    """
    kw, perf = inputs.keywords, inputs.performance
    levels = levels or rollups.level_rollups(kw, perf)
    mkt = levels["market"].where(F.col("market").isNotNull()).select(
        "market", F.col("cvr").alias("mkt_cvr")
    )
    cur = rollups.current_inventory(inputs.inventory_current)
    hist = rollups.historical_inventory(inputs.inventory_history)
    revenue = lookups.revenue_by_key(inputs.revenue)
    site, _ = lookups.table_wide_values(kw, perf)
    stock_keys = ["make_key", "model_key", "year"]
    return (
        level_facts(kw, perf, levels)
        .join(mkt, "market", "left")
        .transform(lookups.with_vehicle_keys)
        .join(cur, stock_keys, "left")
        .join(hist, stock_keys, "left")
        .withColumn("revenue_key", lookups.revenue_key())
        .join(revenue, "revenue_key", "left")
        .withColumn("site_cvr", site)
        .drop("make_key", "model_key", "revenue_key")
    )


def tier_expr(policy: BidPolicy = DEFAULT_POLICY) -> Column:
    """The first level with more conversions than the policy asks for."""
    t = F.lit(policy.min_conversions)
    unparsed = F.col("make").isNull() | F.col("model").isNull() | F.col("year").isNull()
    return (
        F.when(unparsed, F.lit(None).cast("string"))
        .when(F.col("own_conv") > t, F.lit("keyword"))
        .when(F.col("ag_conv") > t, F.lit("ad_group"))
        .when(F.col("veh_conv") > t, F.lit("vehicle"))
        .when(F.col("mod_conv") > t, F.lit("model"))
        .otherwise(F.lit("estimate"))
    )


def level_rate() -> Column:
    """The conversion rate of the level that ``tier`` names; an estimate has none."""
    return (
        F.when(F.col("tier") == "keyword", F.col("own_cvr"))
        .when(F.col("tier") == "ad_group", F.col("ag_cvr"))
        .when(F.col("tier") == "vehicle", F.col("veh_cvr"))
        .when(F.col("tier") == "model", F.col("mod_cvr"))
    )


def base_bid(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``tier`` and ``base_bid`` from the id's own row and levels."""
    bid = F.when(F.col("tier") == "estimate", F.col("est_first_pos_bid")).otherwise(level_rate() * F.col("ars"))
    return df.withColumn("tier", tier_expr(policy)).withColumn("base_bid", bid)


def inventory_adjustment(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Reduces the bid by half the stock shortfall: 15 against 20 turns 1 into 0.875."""
    b0, cur, hist = F.col("base_bid"), F.col("cur"), F.col("hist")
    share = F.try_divide((hist - cur).cast("double"), hist.cast("double"))
    b1 = (
        F.when(b0.isNull(), F.lit(None).cast("double"))
        .when(hist.isNull(), b0)
        .when(cur.isNull(), F.lit(None).cast("double"))
        .when(cur < hist, b0 * (F.lit(1.0) - share / F.lit(policy.stock_divisor)))
        .otherwise(b0)
    )
    return df.withColumn("b1", b1)


def market_adjustment(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Vehicle and model tiers move by half the market's CVR gap: 1.07x gives 1.035."""
    site, mkt, b1 = F.col("site_cvr"), F.col("mkt_cvr"), F.col("b1")
    ratio = F.try_divide(mkt, site)
    adjusted = b1 * (F.lit(1.0) + (ratio - F.lit(1.0)) / F.lit(policy.market_divisor))
    b2 = (
        F.when(F.col("tier").isNull(), F.lit(None).cast("double"))
        .when(
            F.col("tier").isin(*MARKET_ADJUSTED_TIERS),
            F.when(site == 0, F.lit(None).cast("double")).otherwise(adjusted),
        )
        .otherwise(b1)
    )
    return df.withColumn("b2", b2)


def quality_score_cap(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds the row's quality-score ``cap`` and ``b3``, the bid held under it."""
    qs, first, top = F.col("qs"), F.col("est_first_pos_bid"), F.col("est_top_page_bid")
    cap = (
        F.when(qs > policy.qs_high, first)
        .when((qs > policy.qs_low) & (qs <= policy.qs_high), (top + first) / F.lit(2.0))
        .otherwise(top * F.lit(policy.top_weight) + first * F.lit(policy.first_weight))
    )
    b2 = F.col("b2")
    b3 = F.when(b2.isNull() | F.col("cap").isNull(), F.lit(None).cast("double")).otherwise(
        F.least(b2, F.col("cap"))
    )
    return df.withColumn("cap", cap).withColumn("b3", b3)


def bid_ceiling(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``b4``, the bid held under the ceiling."""
    b3 = F.col("b3")
    b4 = F.when(b3.isNull(), F.lit(None).cast("double")).otherwise(F.least(b3, F.lit(policy.ceiling)))
    return df.withColumn("b4", b4)


def broad_match_cap(df: DataFrame) -> DataFrame:
    """A broad id bids at most the lowest exact bid in its own ad group.

    The lowest exact bid is aggregated per ad group and joined back, which
    combines map-side and never holds a whole ad group in one task.
    """
    is_exact = F.lower("match_type") == F.lit("exact")
    group_min = (
        df.where(is_exact & F.col("ad_group").isNotNull() & F.col("b4").isNotNull())
        .groupBy("ad_group")
        .agg(F.min("b4").alias("min_exact"))
    )
    is_broad = F.lower(F.col("match_type")) == F.lit("broad")
    capped = F.when(
        is_broad & F.col("b4").isNotNull() & F.col("min_exact").isNotNull(),
        F.least(F.col("b4"), F.col("min_exact")),
    ).otherwise(F.col("b4"))
    return df.join(group_min, "ad_group", "left").withColumn("bid", capped)


def price_ids(inputs, policy: BidPolicy = DEFAULT_POLICY, cut=None, levels: dict | None = None) -> DataFrame:
    """Every documented step for every keyword id; ``cut`` as in ``coded.price_texts``."""
    df = pricing_facts(inputs, policy, levels)
    for step in (base_bid, inventory_adjustment, market_adjustment, quality_score_cap, bid_ceiling):
        df = step(df, policy)
    df = df.withColumn("issue", coded.issue_reason())
    if cut is not None:
        df = cut(df)
    return broad_match_cap(df)


def keyword_bids(inputs, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per keyword id with its documented bid."""
    return price_ids(inputs, policy).select(F.col("kw_id").alias("keyword_id"), "bid")
