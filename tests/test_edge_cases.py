"""Changes to the ten-keyword example and the brief's three worked numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.operators import coded, documented, lookups, reports

from example import KEYWORDS, VEHICLES, example_inputs, performance_rows


def _coded_bids(inputs) -> dict:
    return {r["keyword_key"]: r for r in coded.price_texts(inputs).collect()}


def _with(keywords, kid, **changes):
    names = ["kid", "kw", "m", "mk", "mo", "yy", "mt", "qs", "first", "top", "clicks", "conv"]
    out = []
    for row in keywords:
        if row[0] == kid:
            d = dict(zip(names, row))
            d.update(changes)
            row = tuple(d[n] for n in names)
        out.append(row)
    return out


def test_brief_examples(spark):
    # Stock 15 against 20 and a bid of 1; market 0.0107 against a site rate of 0.01.
    df = spark.createDataFrame(
        [(1.0, 15, 20, "vehicle", 0.01, 0.0107)],
        "base_bid double, cur long, hist long, tier string, site_cvr double, mkt_cvr double",
    )
    c = coded.market_adjustment(coded.inventory_adjustment(df)).first()
    assert c["b1"] == pytest.approx(0.125)
    assert c["b2"] == pytest.approx(-0.00035)
    d = documented.market_adjustment(documented.inventory_adjustment(df.withColumn("b1", F.lit(1.0)))).first()
    assert d["b1"] == pytest.approx(0.875)
    d = documented.market_adjustment(df.withColumn("b1", F.lit(1.0))).first()
    assert d["b2"] == pytest.approx(1.035)


def test_brief_broad_example(spark):
    # Exact bids 1.50, 1.75 and 1.60 and a broad 2.00 in one ad group give 1.50.
    rows = [
        (1, "G", "e1", "Exact", 1.50),
        (2, "G", "e2", "exact", 1.75),
        (3, "G", "e3", "EXACT", 1.60),
        (4, "G", "b1", "Broad", 2.00),
    ]
    ids = spark.createDataFrame(rows, "kw_id long, ad_group string, keyword string, match_type string, b4 double")
    out = {r["kw_id"]: r["bid"] for r in documented.broad_match_cap(ids).collect()}
    assert out == {1: 1.50, 2: 1.75, 3: 1.60, 4: 1.50}
    keywords = spark.createDataFrame(
        [(None, g, kw, kid, mt, 5, 1.0, 1.0) for kid, g, kw, mt, _ in rows], schemas.KW_ATTRIBUTES
    )
    texts = ids.select(F.col("keyword").alias("keyword_key"), "match_type", "b4")
    capped = {r["keyword_key"]: r["bid"] for r in coded.broad_match_cap(texts, keywords).collect()}
    assert capped["b1"] == 1.50


def test_threshold_is_strict(spark):
    # Ten conversions fall through to the next level; eleven price on the keyword.
    bids = _coded_bids(example_inputs(spark, _with(KEYWORDS, 6, conv=11)))
    assert bids["rio 2015"]["tier"] == "keyword"
    assert bids["rio 2015"]["base_bid"] == pytest.approx(5.5)
    assert bids["rio 2015"]["bid"] == pytest.approx(3.0)


def test_missing_performance_falls_through(spark):
    perf = [r for r in performance_rows() if r[0] != 2]
    bids = _coded_bids(example_inputs(spark, performance=perf))
    assert bids["used accord 2013"]["tier"] == "ad_group"
    assert bids["used accord 2013"]["base_bid"] == pytest.approx(6.0)


def test_zero_clicks_leave_the_bid_unpriced(spark):
    bids = _coded_bids(example_inputs(spark, _with(KEYWORDS, 7, clicks=0)))
    assert bids["x5 2016"]["bid"] is None
    assert bids["x5 2016"]["issue"] == "no_cvr"
    issues = {r["keyword_key"]: r["step"] for r in reports.bid_issues(coded.price_texts(
        example_inputs(spark, _with(KEYWORDS, 7, clicks=0)))).collect()}
    assert issues == {"x5 2016": "base_bid"}


def test_unparsable_ad_group(spark):
    inputs = example_inputs(spark)
    junk = inputs.keywords.withColumn(
        "ad_group", F.when(F.col("kw_id") == 6, F.lit("junk")).otherwise(F.col("ad_group"))
    )
    bids = _coded_bids(type(inputs)(junk, inputs.performance, inputs.inventory_current,
                                    inputs.inventory_history, inputs.revenue))
    assert bids["rio 2015"]["tier"] is None and bids["rio 2015"]["bid"] is None
    assert bids["rio 2015"]["issue"] == "bad_ad_group"


def test_missing_revenue_only_hurts_tiers_that_use_it(spark):
    revenue = [(f"{mk} {mo}", mk, mo, ars) for mk, mo, *_, ars in VEHICLES if mk not in ("BMW", "Kia")]
    bids = _coded_bids(example_inputs(spark, revenue=sorted(set(revenue))))
    assert bids["x5 2016"]["bid"] is None and bids["x5 2016"]["issue"] == "no_revenue"
    assert bids["rio 2015"]["bid"] == pytest.approx(0.012375) and bids["rio 2015"]["issue"] is None


def test_missing_history_skips_the_stock_rule(spark):
    inputs = example_inputs(spark)
    history = inputs.inventory_history.where(~((F.col("model") == "Accord") & (F.col("year") == 2013)))
    bids = _coded_bids(type(inputs)(inputs.keywords, inputs.performance, inputs.inventory_current, history,
                                    inputs.revenue))
    assert bids["accord 2013"]["bid"] == pytest.approx(6.0)


def test_missing_current_stock_leaves_the_bid_unpriced(spark):
    inputs = example_inputs(spark)
    current = inputs.inventory_current.where(~((F.col("model") == "Accord") & (F.col("year") == 2013)))
    bids = _coded_bids(type(inputs)(inputs.keywords, inputs.performance, current, inputs.inventory_history,
                                    inputs.revenue))
    assert bids["accord 2013"]["bid"] is None and bids["accord 2013"]["issue"] == "no_inventory"
    assert bids["used accord 2013"]["bid"] is None


def test_null_quality_score_is_the_lowest_band(spark):
    bids = _coded_bids(example_inputs(spark, _with(KEYWORDS, 5, qs=None)))
    assert bids["accord 2015"]["bid"] == pytest.approx(2.3)
    bids = _coded_bids(example_inputs(spark, _with(KEYWORDS, 5, top=None)))
    assert bids["accord 2015"]["bid"] is None and bids["accord 2015"]["issue"] == "no_estimate"


def test_vehicle_level_reads_one_year(spark):
    bids = _coded_bids(example_inputs(spark, _with(KEYWORDS, 5, kw="accord 2014 dal")))
    row = bids["accord 2014 dal"]
    assert row["match_type"] == "Exact" and row["year"] == 2014
    assert row["veh_conv"] == 12


def test_lower_case_revenue_key_sorts_after_stored_spelling(spark):
    revenue = sorted({(f"{mk} {mo}", mk, mo, a) for mk, mo, *_, a in VEHICLES}) + [("honda accord", "h", "a", 300.0)]
    assert _coded_bids(example_inputs(spark, revenue=revenue))["accord 2013"]["bid"] == pytest.approx(0.75)


def test_unknown_performance_id_counts_only_in_the_site_rate(spark):
    perf = performance_rows() + [(99, "0", 1000, 1.0, 0)]
    inputs = example_inputs(spark, performance=perf)
    site = coded.pricing_facts(inputs).select("site_cvr").first()[0]
    assert site == pytest.approx(84 / 3000)
    bids = _coded_bids(inputs)
    assert bids["accord 2013"]["kw_conv"] == 12


def test_mean_quality_score_bands(spark):
    for qs_pair, band_cap in [((5, 5), 2 * 2 * 0.9 + 10 * 0.1), ((5, 6), 10.0), ((7, 7), 10.0), ((7, 8), 10.0)]:
        keywords = _with(_with(KEYWORDS, 8, qs=qs_pair[0]), 9, qs=qs_pair[1])
        row = _coded_bids(example_inputs(spark, keywords))["camry 2015"]
        assert row["cap"] == pytest.approx(band_cap), qs_pair


def test_missing_market_prefix_leaves_the_bid_unpriced(spark):
    inputs = example_inputs(spark)
    moved = inputs.keywords.withColumn(
        "ad_group", F.when(F.col("kw_id") == 6, F.lit("DAL-MK_Kia-MO_Rio-YR_15")).otherwise(F.col("ad_group"))
    )
    bids = _coded_bids(type(inputs)(moved, inputs.performance, inputs.inventory_current, inputs.inventory_history,
                                    inputs.revenue))
    assert bids["rio 2015"]["tier"] == "estimate"
    assert bids["rio 2015"]["bid"] is None and bids["rio 2015"]["issue"] == "no_cvr"


def test_ceiling_holds_under_both_rule_sets(spark):
    inputs = example_inputs(spark)
    assert all(r["bid"] <= 12 for r in coded.price_texts(inputs).collect() if r["bid"] is not None)
    assert all(r["bid"] <= 12 for r in documented.price_ids(inputs).collect() if r["bid"] is not None)


def test_a_vehicle_without_a_year_has_no_rates_of_its_own(spark):
    keywords = [("c", f"AG-X-DAL-MK_Kia-MO_Rio-YR_{yy}", text, k, "Exact", 9, 1.0, 1.0)
                for k, (text, yy) in enumerate([("rio", "new"), ("rio 2015", "15")])]
    performance = [(k, "10", 100, 5.0, 7) for k in range(2)]
    found = {
        r.keyword_key: (r.kw_conv, r.veh_conv, r.veh_cvr, r.mod_conv, r.mod_cvr)
        for r in lookups.rollup_lookup(
            spark.createDataFrame(keywords, schemas.KW_ATTRIBUTES), spark.createDataFrame(performance, schemas.KW_PERFORMANCE)
        ).collect()
    }
    assert found == {"rio": (7, 0, None, 0, None), "rio 2015": (7, 7, 0.07, 14, 0.07)}
