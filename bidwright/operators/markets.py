"""Markets compared: their effect beyond their mix of models, the days their rate shifted, and stock they don't advertise."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import cvr, market_of
from bidwright.operators import daily, dimensions, rollups, smoothing
from bidwright.operators.documented import pricing_units

#: Clicks at the site's rate that each pair of market and model gets on top of its own.
ADDED_CLICKS = 10
#: How much a market's effect may still change when fitting ends.
TOLERANCE = 1e-13
#: Of the largest cumulative deviation that chance alone explains, in 19 of 20 cases.
CRITICAL = 1.36


def market_model_sums(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Clicks and conversions per market, make and model, over ids whose ad group names all three."""
    markets = pricing_units(keywords).select("kw_id", "market")
    units = smoothing.unit_sums(keywords, performance).join(markets, "kw_id")
    named = units.where("market is not null and make is not null and model is not null")
    return named.groupBy("market", "make", "model").agg(
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")
    )


def market_effects(pairs: DataFrame, cut: Callable[[DataFrame], DataFrame], added_clicks: float = ADDED_CLICKS) -> DataFrame:
    """Per market, its conversion rate against the site's, as it is and with its mix of models allowed for.

    ``pairs`` are those of ``market_model_sums``.  Effects of markets and rates
    of models are fitted in turns until the fitted conversions of every market
    and every model are the observed ones.  A model is one row that holds the
    clicks of all markets, so a turn is one aggregation; the Spark driver holds
    one number per market.
    """
    own = cut(pairs.groupBy("market").agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")))
    rows = own.orderBy("market").collect()
    clicks, conversions = (float(sum(r[c] for r in rows)) for c in ("clicks", "conversions"))
    site = conversions / clicks if clicks else None
    raw = cvr("conversions", "clicks") / F.lit(site or None)
    if not site:
        return own.select("market", "clicks", "conversions", raw.alias("raw_effect"), F.lit(None).cast("double").alias("effect"))
    names = [r.market for r in rows]
    place = F.array_position(F.array(*map(F.lit, names)), F.col("market"))
    by_model = pairs.groupBy("make", "model").agg(
        *[F.sum(F.when(place == k, F.col("clicks")).otherwise(0)).alias(f"m{k}") for k in range(1, len(names) + 1)],
        F.sum("conversions").alias("conversions"),
    )
    models = cut(
        by_model.select(
            F.array(*[F.col(f"m{k}") + float(added_clicks) for k in range(1, len(names) + 1)]).alias("clicks"),
            (F.col("conversions") + added_clicks * site * len(names)).alias("conversions"),
        )
    )
    sums = models.agg(F.count("*").alias("n"), *[F.sum(F.col("clicks")[k]).alias(f"c{k}") for k in range(len(names))]).first()
    weights = np.array([sums[f"c{k}"] for k in range(len(names))])
    wanted = np.array([r.conversions for r in rows]) + added_clicks * site * sums.n
    effects = np.ones(len(names))
    while True:
        fitted = sum(F.col("clicks")[k] * float(e) for k, e in enumerate(effects))
        rate = F.col("conversions") / fitted
        found = models.agg(*[F.sum(F.col("clicks")[k] * rate) for k in range(len(names))]).first()
        new = wanted / np.array(found, float)
        new /= np.average(new, weights=weights)
        change, effects = np.abs(new / np.where(effects, effects, 1) - 1).max(initial=0, where=new != 0), new
        if change < TOLERANCE:
            break
    effect = F.element_at(F.array(*map(F.lit, effects.tolist())), place.cast("int"))
    return own.select("market", "clicks", "conversions", raw.alias("raw_effect"), effect.alias("effect"))


def split_where_shifted(clicks: np.ndarray, conversions: np.ndarray) -> list[tuple[int, int]]:
    """Runs of days (first, one past the last) within which the conversion rate did not shift.

    A run's days are compared with its own rate.  Where their deviations add
    up to more than chance explains, the run is split after the day on which
    the sum is largest, and both parts are looked at again.
    """
    open_runs, done = [(0, len(clicks))], []
    while open_runs:
        first, end = open_runs.pop()
        n, x = clicks[first:end], conversions[first:end]
        deviation = x - x.sum() / n.sum() * n if n.sum() else np.zeros(end - first)
        total = np.abs(np.cumsum(deviation))
        # The sum over the whole run is 0 but for rounding, so its last day is never a split.
        last = int(np.argmax(total[:-1])) if end - first > 1 else 0
        if end - first > 1 and total[last] > CRITICAL * np.sqrt((deviation**2).sum()):
            open_runs += [(first, first + last + 1), (first + last + 1, end)]
        else:
            done.append((first, end))
    return sorted(done)


def _runs(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("report_date")
    clicks, conversions = days.clicks.to_numpy(np.int64), days.conversions.to_numpy(np.int64)
    rows = [
        (days.market.iloc[0], days.report_date.iloc[a], days.report_date.iloc[b - 1], clicks[a:b].sum(), conversions[a:b].sum())
        for a, b in split_where_shifted(clicks, conversions)
    ]
    return pd.DataFrame(rows, columns=["market", "first_date", "last_date", "clicks", "conversions"])


def cvr_breaks(report: DataFrame) -> DataFrame:
    """Per market, the runs of report days between shifts of its conversion rate.

    Facts are summed per market and day by Spark; a task then holds one row for
    each day of a market.
    """
    current = daily.current_versions(daily.by_fact(report), columns=["ad_group"])
    days = current.groupBy(market_of().alias("market"), "report_date").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), F.coalesce(F.sum("conversions"), F.lit(0)).alias("conversions")
    )
    schema = "market string, first_date date, last_date date, clicks long, conversions long"
    runs = days.groupBy("market").applyInPandas(_runs, schema)
    return runs.withColumn("cvr", cvr("conversions", "clicks"))


def unadvertised_stock(keywords: DataFrame, inventory_current: DataFrame) -> DataFrame:
    """Per market, the vehicles in stock that none of its ad groups names, whatever the letter case."""
    groups = dimensions.ad_group_dimensions(keywords)
    markets = groups.agg(F.collect_set("market")).scalar()  # a handful of codes; nulls are left out
    advertised = groups.select("market", F.lower("make").alias("make_key"), F.lower("model").alias("model_key"), "year")
    stock = rollups.current_inventory(inventory_current).where("cur > 0")
    # Every market is set against the whole stock: the result itself has nearly all of these pairs.
    every = stock.withColumn("markets", markets).select("*", F.explode("markets").alias("market")).drop("markets")
    return every.join(advertised, ["market", "make_key", "model_key", "year"], "left_anti").select(
        "market", "make_key", "model_key", "year", "cur"
    )
