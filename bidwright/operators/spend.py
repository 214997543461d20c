"""What clicks cost and bring in: bid changes, budget, return on spend, and a backtest of pricing levels.

Units are keyword ids.  An id's performance is summed before it is joined, so
an id on several keyword rows counts its clicks and cost once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.operators import daily, documented, lookups, rollups
from bidwright.operators.policy import DEFAULT_POLICY, BidPolicy


def with_spend(units: DataFrame, performance: DataFrame) -> DataFrame:
    """Adds the clicks, cost and conversions of each ``kw_id``, 0 where it has none."""
    sums = performance.groupBy("kw_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"), F.sum("conversion").alias("conversions")
    )
    return units.join(sums, "kw_id", "left").fillna(0, ["clicks", "cost", "conversions"])


def bid_changes(bids: DataFrame, previous: DataFrame) -> DataFrame:
    """Each keyword id's new bid against the upload before; of several earlier lines the lowest counts."""
    before = previous.groupBy("keyword_id").agg(F.min("bid").alias("previous_bid"))
    change = F.col("new_bid") - F.col("previous_bid")
    return (
        bids.select("keyword_id", F.col("bid").alias("new_bid"))
        .join(before, "keyword_id", "full")
        .select(
            "keyword_id",
            "previous_bid",
            "new_bid",
            change.alias("change"),
            F.try_divide(change, F.col("previous_bid")).alias("change_share"),
        )
    )


def budget_impact(priced_ids: DataFrame, performance: DataFrame) -> DataFrame:
    """Per market, what past clicks cost and the most that they would cost at the new bids."""
    units = with_spend(priced_ids.select("kw_id", "market", "bid"), performance)
    priced, none = F.col("bid").isNotNull(), F.lit(0.0)
    return units.groupBy("market").agg(
        F.count("bid").alias("priced_ids"),
        F.sum(F.when(priced, F.col("clicks")).otherwise(F.lit(0))).alias("clicks"),
        F.sum(F.when(priced, F.col("cost")).otherwise(none)).alias("cost"),
        F.sum(F.when(priced, F.col("clicks") * F.col("bid")).otherwise(none)).alias("max_cost"),
        F.count_if(~priced).alias("unpriced_ids"),
        F.sum(F.when(priced, none).otherwise(F.col("cost"))).alias("unpriced_cost"),
    )


def limit_to_budget(priced_ids: DataFrame, performance: DataFrame, budgets: DataFrame | None = None) -> DataFrame:
    """Bids lowered by one factor per market, so that its past clicks can't cost more than its budget at them.

    ``budgets`` has market and budget; a market without one may spend what its
    clicks cost so far.  One factor for all bids of a market keeps their order,
    so no broad bid rises above an exact one of its ad group.
    """
    limits = budget_impact(priced_ids, performance).select("market", "cost", "max_cost")
    if budgets is not None:
        given = budgets.select(F.col("market").alias("of"), "budget")
        limits = limits.join(given, F.col("market").eqNullSafe(F.col("of")), "left")
        limits = limits.withColumn("cost", F.coalesce("budget", "cost"))
    factor = F.when(F.col("max_cost") > F.col("cost"), F.col("cost") / F.col("max_cost")).otherwise(1.0)
    factors = limits.select(F.col("market").alias("of"), factor.alias("factor"))
    return priced_ids.join(factors, F.col("market").eqNullSafe(F.col("of")), "left").select(
        F.col("kw_id").alias("keyword_id"), "market", "factor", (F.col("bid") * F.col("factor")).alias("bid")
    )


def return_on_ad_spend(keywords: DataFrame, performance: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per make and model, ad spend against the revenue of the cars sold through the ads."""
    units = documented.pricing_units(keywords).select("kw_id", "make", "model")
    sums = with_spend(units, performance).groupBy("make", "model").agg(
        F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions")
    )
    priced = sums.withColumn("revenue_key", lookups.revenue_key()).join(
        lookups.revenue_by_key(revenue), "revenue_key", "left"
    )
    earned = F.col("conversions") * F.col("ars")
    return priced.select(
        "make",
        "model",
        "cost",
        "conversions",
        earned.alias("revenue"),
        F.try_divide(earned, F.col("cost")).alias("return_ratio"),
    )


def pricing_level_backtest(keywords: DataFrame, report: DataFrame, split_day: dt.date,
                           policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per tier, the conversions that followed ``split_day`` against those its rate had promised.

    Tiers and rates come from the report as it stood at midnight UTC of that
    day.  Ids without a rate count in ``ids``, ``clicks`` and ``conversions`` only.
    """
    midnight = F.lit(dt.datetime(split_day.year, split_day.month, split_day.day, tzinfo=dt.timezone.utc))
    known = report.where((F.col("loaded_at") < midnight) & (F.col("report_date") < F.lit(split_day)))
    past = daily.performance_of(known)
    future = daily.performance_of(report.where(F.col("report_date") >= F.lit(split_day)))
    units = documented.level_facts(keywords, past, rollups.level_rollups(keywords, past))
    rated = units.withColumn("tier", documented.tier_expr(policy)).select(
        "kw_id", "tier", documented.level_rate().alias("rate")
    )
    expected = F.col("rate") * F.col("clicks")
    return with_spend(rated, future).groupBy("tier").agg(
        F.count("*").alias("ids"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum(expected).alias("expected"),
        F.sum(F.abs(expected - F.col("conversions"))).alias("abs_error"),
    )
