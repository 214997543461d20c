"""Smoothed rates, market effects, forecasts, breaks and typing errors on small worked examples."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from bidwright import schemas
from bidwright.functions.columns import keyword_key
from bidwright.operators import forecast, markets, smoothing, spend, typos

UTC = dt.timezone.utc


def keep(df):
    return df.cache()


def test_gamma_functions():
    z = np.array([0.01, 0.5, 1, 3.7, 40, 1e6])
    assert np.allclose(smoothing.log_gamma(z), [math.lgamma(v) for v in z], rtol=1e-12, atol=1e-10)
    step = 1e-5 * z
    slope = (smoothing.log_gamma(z + step) - smoothing.log_gamma(z - step)) / (2 * step)
    assert np.allclose(smoothing.digamma(z), slope, rtol=1e-4)


def test_fitted_weight_is_the_likeliest(spark):
    rows = [(n, x, 0.1) for n, x in [(100, 5), (100, 18), (50, 5), (400, 30), (20, 6), (10, 0)]] + [(0, 0, 0.1), (5, 9, 0.1)]
    nodes = spark.createDataFrame(rows, "clicks long, conversions long, parent double")
    weight = smoothing.fit_weight(nodes)

    def likelihood(m):
        def beta(a, b):
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        return sum(beta(m * p + x, m * (1 - p) + n - x) - beta(m * p, m * (1 - p)) for n, x, p in rows[:6])

    tried = [likelihood(math.exp(k / 100)) for k in range(1382)]
    assert likelihood(weight) >= max(tried) and 1 < weight < 1e6


def test_equal_rates_weigh_the_parent_most_and_no_nodes_least(spark):
    nodes = spark.createDataFrame([(1000, 100, 0.1)] * 5, "clicks long, conversions long, parent double")
    assert smoothing.fit_weight(nodes) == pytest.approx(1e6)
    assert smoothing.fit_weight(nodes.where("clicks < 0")) == 1.0


def test_an_id_without_clicks_gets_its_parents_rate(spark):
    units = [(k, f"g{k % 3}", "Kia", "Rio", 2015 + k % 2, 100 * k, 3 * k + k % 4) for k in range(8)]
    df = spark.createDataFrame(units, "kw_id long, ad_group string, make string, model string, year int, clicks long, conversions long")
    rates = {r.kw_id: r for r in smoothing.smoothed_cvr(df, keep).collect()}
    assert len(rates) == 8 and rates[0].cvr == pytest.approx(rates[0].ad_group_cvr)
    nothing = smoothing.smoothed_cvr(df.withColumns({"clicks": keyword_key("kw_id").cast("long") * 0}), keep).collect()
    assert {r.cvr for r in nothing} == {None}


def test_market_effects_match_both_margins(spark):
    # The second market sells more of the model that converts well, but converts worse on both.
    pairs = [("A", "Kia", "Rio", 900, 18), ("A", "BMW", "X5", 100, 10), ("B", "Kia", "Rio", 100, 1), ("B", "BMW", "X5", 900, 72)]
    df = spark.createDataFrame(pairs, "market string, make string, model string, clicks long, conversions long")
    found = {r.market: r for r in markets.market_effects(df, keep, added_clicks=0).collect()}
    assert found["B"].raw_effect > found["A"].raw_effect and found["B"].effect < found["A"].effect
    clicks, conversions = np.array([[900, 100], [100, 900]]), np.array([[18, 10], [1, 72]])
    effects = np.array([found["A"].effect, found["B"].effect])
    rates = conversions.sum(axis=0) / (clicks * effects[:, None]).sum(axis=0)
    fitted = clicks * effects[:, None] * rates
    assert np.allclose(fitted.sum(axis=0), conversions.sum(axis=0)) and np.allclose(fitted.sum(axis=1), conversions.sum(axis=1))
    assert effects.mean() == pytest.approx(1)


def test_planted_shifts_are_found_on_their_day():
    clicks = np.full(90, 1000)
    conversions = np.concatenate([np.full(40, 50), np.full(20, 80), np.full(30, 20)]) + np.arange(90) % 3
    assert markets.split_where_shifted(clicks, conversions) == [(0, 40), (40, 60), (60, 90)]
    assert markets.split_where_shifted(clicks[:40], conversions[:40]) == [(0, 40)]
    assert markets.split_where_shifted(clicks * 0, conversions * 0) == [(0, 90)]
    assert markets.split_where_shifted(clicks[:1], conversions[:1]) == [(0, 1)]


def test_forecast_of_a_small_triangle(spark):
    def row(day, conversions, loaded_day, kw_id=1):
        return (dt.date(2026, 8, day), kw_id, "c", "g", "k", "Exact", "mobile", 9, 9, 1.0, conversions,
                dt.datetime(2026, 8, loaded_day, 5, tzinfo=UTC))

    # Known after one, two and three days: day 1: 4, 6, 6; day 2: 6, 9; day 3: 10.  Later rows count in the end only.
    rows = [row(1, 4, 2), row(1, 6, 3), row(2, 6, 3), row(2, 9, 4), row(3, 10, 4), row(3, 17, 9)]
    report = spark.createDataFrame(rows, schemas.KW_DAILY_REPORT)
    found = {r.report_date.day: r for r in forecast.conversion_forecast(report, dt.date(2026, 8, 5)).collect()}
    assert {d: (r.age, r.known_conversions, r.final_conversions) for d, r in found.items()} == {
        1: (3, 6, 6), 2: (2, 9, 9), 3: (1, 10, 17)}
    assert found[3].forecast == pytest.approx(10 * 15 / 10) and found[2].forecast == 9 and found[3].error == pytest.approx(-2)


def one_edit_apart(a, b):
    """Plain comparison of two texts, the change being no digit."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) == 1:
        return any(b[:k] + b[k + 1 :] == a and b[k] not in "0123456789" for k in range(len(b)))
    changed = [(x, y) for x, y in zip(a, b) if x != y]
    return len(a) == len(b) and len(changed) == 1 and not set("".join(changed[0])) & set("0123456789")


def test_typing_errors_match_all_pairs(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/kw_attributes.parquet")
    made = ["cheap doro", "cheap doro ", "chep doro", "chéap doro", "doro 2013", "doro 2014", "aab", "ab", "a", "", "1", "ba", "😀b", "AB"]
    keywords = stored.select("keyword").unionByName(spark.createDataFrame([(t,) for t in made], "keyword string"))
    texts = sorted(r.t for r in keywords.select(keyword_key().alias("t")).distinct().collect() if r.t is not None)
    expected = {(a, b) for k, a in enumerate(texts) for b in texts[k + 1 :] if one_edit_apart(a, b)}
    found = [tuple(r) for r in typos.keyword_typos(keywords).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_budget_lowers_all_bids_of_a_market_alike(spark):
    priced = spark.createDataFrame([(1, "A", 2.0), (2, "A", 1.0), (3, None, 3.0), (4, "A", None)], "kw_id long, market string, bid double")
    clicks = spark.createDataFrame([(1, "", 40, 60.0, 0), (2, "", 20, 20.0, 0), (3, "", 1, 9.0, 0)], schemas.KW_PERFORMANCE)
    assert {r.keyword_id: r.bid for r in spend.limit_to_budget(priced, clicks).collect()} == {1: 1.6, 2: 0.8, 3: 3.0, 4: None}
    budgets = spark.createDataFrame([("A", 50.0), (None, 1.5)], "market string, budget double")
    assert {r.keyword_id: r.bid for r in spend.limit_to_budget(priced, clicks, budgets).collect()} == {1: 1.0, 2: 0.5, 3: 1.5, 4: None}
