"""Reports over priced keywords: issues, tier mixes, distributions, rule comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import keyword_key
from bidwright.operators import coded, lookups
from bidwright.operators.dimensions import with_keyword_key
from bidwright.operators.policy import DEFAULT_POLICY, BidPolicy


def bid_issues(priced_texts: DataFrame) -> DataFrame:
    """Keyword texts the coded rules cannot price, with the first step that failed."""
    return priced_texts.where(F.col("bid").isNull()).select("keyword_key", "tier", coded.issue_step().alias("step"))


def documented_issues(priced_ids: DataFrame) -> DataFrame:
    """Keyword ids the documented rules cannot price, with the first step that failed."""
    step = F.concat(coded.issue_step(), F.lit("_documented"))
    return priced_ids.where(F.col("bid").isNull()).select("kw_id", "tier", step.alias("step"))


def tier_counts(priced_texts: DataFrame, priced_ids: DataFrame) -> DataFrame:
    """Units and unpriced units per tier under both rule sets."""

    def counts(df: DataFrame, rule_set: str) -> DataFrame:
        return df.groupBy("tier").agg(
            F.count("*").alias("units"), F.count_if(F.col("bid").isNull()).alias("null_bids")
        ).select(F.lit(rule_set).alias("rule_set"), "tier", "units", "null_bids")

    return counts(priced_texts, "coded").unionByName(counts(priced_ids, "documented"))


def threshold_sensitivity(pricing_facts: DataFrame, thresholds=(5, 10, 20, 50)) -> DataFrame:
    """The coded tier mix for several conversion thresholds, in one pass."""
    tiers = F.array(
        *[F.struct(F.lit(t).cast("int").alias("threshold"), coded.tier_expr(t).alias("tier")) for t in thresholds]
    )
    per_key = pricing_facts.select(F.inline(tiers))
    return per_key.groupBy("threshold", "tier").agg(F.count("*").alias("units"))


def bid_quantiles(priced_texts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of coded bids per tier.

    ``percentile_approx`` keeps a bounded sketch per group, so a tier of any
    size is summarised without sorting it; its rank error is at most
    ``n / accuracy``.
    """
    priced = priced_texts.where(F.col("bid").isNotNull() & F.col("tier").isNotNull())
    q = F.percentile_approx("bid", [0.1, 0.5, 0.9], accuracy)
    return priced.groupBy("tier").agg(F.count("*").alias("units"), q.alias("q")).select(
        "tier", "units", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def bid_rule_comparison(priced_texts: DataFrame, priced_ids: DataFrame) -> DataFrame:
    """Each keyword id's coded and documented tier and bid side by side."""
    coded_side = priced_texts.select(
        "keyword_key", F.col("tier").alias("coded_tier"), F.col("bid").alias("coded_bid")
    )
    doc = priced_ids.select(
        "kw_id",
        keyword_key("keyword").alias("keyword_key"),
        F.col("tier").alias("documented_tier"),
        F.col("bid").alias("documented_bid"),
    )
    joined = doc.join(coded_side, "keyword_key", "left")
    return joined.select(
        "kw_id",
        "coded_tier",
        "coded_bid",
        "documented_tier",
        "documented_bid",
        (F.col("documented_bid") - F.col("coded_bid")).alias("diff"),
    )


def coded_bid_anomalies(keywords: DataFrame, priced_texts: DataFrame) -> DataFrame:
    """Coded upload bids that are negative or above their own quality-score cap."""
    pairs = with_keyword_key(keywords).where(F.col("kw_id").isNotNull()).select(
        "keyword_key", F.col("kw_id").alias("keyword_id")
    ).distinct()
    bids = priced_texts.select("keyword_key", "bid", "cap")
    rows = pairs.join(bids, "keyword_key").select(
        "keyword_key",
        "keyword_id",
        "bid",
        "cap",
        (F.col("bid") < 0).alias("negative"),
        (F.col("cap").isNotNull() & (F.col("bid") > F.col("cap"))).alias("above_cap"),
    )
    return rows.where(F.col("bid").isNotNull() & (F.col("negative") | F.col("above_cap")))


def _grouped_rows(keywords: DataFrame) -> DataFrame:
    return with_keyword_key(keywords).where(F.col("kw_id").isNotNull() & F.col("ad_group").isNotNull())


def broad_exact_violations(keywords: DataFrame, priced_texts: DataFrame) -> DataFrame:
    """Broad rows whose coded bid still exceeds the lowest coded exact bid of their ad group.

    Repeated rows go before bids are joined: a text has one bid, and a join
    that nothing by the same key follows can be split where one text is in
    many ad groups.
    """
    bids = priced_texts.select("keyword_key", "bid")
    rows = _grouped_rows(keywords).withColumn("mt", F.lower("match_type"))
    exact = rows.where(F.col("mt") == "exact").select("ad_group", "keyword_key").distinct()
    group_min = exact.join(bids, "keyword_key").groupBy("ad_group").agg(F.min("bid").alias("min_exact_bid"))
    broad = rows.where(F.col("mt") == "broad").select(
        "ad_group", F.col("kw_id").alias("keyword_id"), "keyword_key"
    ).distinct()
    return broad.join(bids, "keyword_key").join(group_min, "ad_group").select(
        "ad_group", "keyword_id", "keyword_key", "bid", "min_exact_bid"
    ).where(F.col("bid").isNotNull() & F.col("min_exact_bid").isNotNull() & (F.col("bid") > F.col("min_exact_bid")))


def _bid_stats() -> list:
    return [
        F.count("*").alias("ids"),
        F.count("bid").alias("priced"),
        F.min("bid").alias("min_bid"),
        F.max("bid").alias("max_bid"),
        F.avg("bid").alias("avg_bid"),
    ]


def ad_group_bid_summary(keywords: DataFrame, priced_texts: DataFrame) -> DataFrame:
    """Per ad group: keyword ids, how many got a coded bid, and the bids' range and mean."""
    triples = _grouped_rows(keywords).select("ad_group", "keyword_key", "kw_id").distinct()
    bids = priced_texts.select("keyword_key", "bid")
    return triples.join(bids, "keyword_key", "left").groupBy("ad_group").agg(*_bid_stats())


def market_bid_summary(priced_ids: DataFrame) -> DataFrame:
    """Per market and tier: keyword ids the brief's rules priced, and their bids."""
    return priced_ids.groupBy("market", "tier").agg(*_bid_stats())


def stock_limited_keywords(priced_ids: DataFrame) -> DataFrame:
    """Keyword ids whose documented bid the low-stock rule lowered, and by how much."""
    return priced_ids.where(F.col("b1") < F.col("base_bid")).select(
        "kw_id",
        "keyword",
        "make",
        "model",
        "year",
        "cur",
        "hist",
        "base_bid",
        "b1",
        (F.col("base_bid") - F.col("b1")).alias("reduction"),
    )


def tier_shift(file_facts: DataFrame, daily_facts: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per keyword text: its coded tier from two performance sources and whether it moved."""
    t = coded.tier_expr(policy.min_conversions)
    a = file_facts.select("keyword_key", t.alias("file_tier"))
    b = daily_facts.select("keyword_key", t.alias("daily_tier"))
    return a.join(b, "keyword_key", "full").select(
        "keyword_key", "file_tier", "daily_tier", (~F.col("file_tier").eqNullSafe(F.col("daily_tier"))).alias("shifted")
    )


def vehicle_stock_status(inventory_current: DataFrame, inventory_history: DataFrame,
                         policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per vehicle: current and historical stock and each rule set's low-stock bid factor."""
    stock = lookups.inventory_by_vehicle(inventory_current, inventory_history)
    cur, hist = F.col("cur"), F.col("hist")
    share = F.try_divide((hist - cur).cast("double"), hist.cast("double"))
    one = F.lit(1.0)

    def factor(low):
        return (
            F.when(hist.isNull(), one)
            .when(cur.isNull(), F.lit(None).cast("double"))
            .when(cur < hist, low)
            .otherwise(one)
        )

    return stock.select(
        "make_key",
        "model_key",
        "year",
        "cur",
        "hist",
        factor(share * F.lit(policy.stock_share_percent / 100.0)).alias("coded_factor"),
        factor(one - share / F.lit(policy.stock_divisor)).alias("documented_factor"),
    )


def broad_cap_fixpoint(priced_texts: DataFrame, keywords: DataFrame, cut_lineage=None) -> DataFrame:
    """Apply the broad-match cap round after round until no bid changes.

    Every round reads the previous round's bids, so a broad text never ends
    above an exact sibling even when that sibling was lowered itself.  Each
    round is one distributed job; ``cut_lineage`` (for example
    ``DataFrame.checkpoint``) keeps the plan from growing with the rounds.
    Bids only fall, and only to other bids, so the rounds come to an end.
    """
    cut = cut_lineage or (lambda df: df.checkpoint())
    current = cut(priced_texts.select("keyword_key", "match_type", F.col("b4").alias("bid")))
    while True:
        step = coded.broad_match_cap(current, keywords, bid_col="bid", out="next_bid")
        step = cut(step.select("keyword_key", "match_type", "bid", "next_bid"))
        changed = step.where(~F.col("bid").eqNullSafe(F.col("next_bid"))).limit(1).count()
        current = step.select("keyword_key", "match_type", F.col("next_bid").alias("bid"))
        if changed == 0:
            return current.select("keyword_key", "bid")
