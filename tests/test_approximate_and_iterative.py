"""Jobs without a SQL statement, checked against brute force on small or real tables."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.functions.columns import keyword_key, market_of
from bidwright.operators import checks, coded, reports
from bidwright.sources.tables import read_inputs


def _brute_force_fixpoint(rows, b4):
    """Reference loop: broad texts take the lowest sibling bid until nothing changes."""
    groups_of, exact_in = {}, {}
    for group, text, _, match in rows:
        groups_of.setdefault(text.lower(), set()).add(group)
        if match.lower() == "exact":
            exact_in.setdefault(group, set()).add(text.lower())
    rep = {}
    for group, text, kid, match in sorted(rows, key=lambda r: (r[2], r[0], r[3])):
        rep.setdefault(text.lower(), match)
    bids = dict(b4)
    while True:
        nxt = {}
        for key, bid in bids.items():
            siblings = set().union(*[exact_in.get(g, set()) for g in groups_of.get(key, set())])
            sib = [bids[s] for s in siblings if bids.get(s) is not None]
            if rep[key].lower() == "broad" and bid is not None and sib:
                nxt[key] = min(bid, min(sib))
            else:
                nxt[key] = bid
        if nxt == bids:
            return bids
        bids = nxt


def _fixpoint(spark, rows, b4):
    keywords = spark.createDataFrame(
        [(None, g, t, k, m, 5, 1.0, 1.0) for g, t, k, m in rows], schemas.KW_ATTRIBUTES
    )
    reps = {}
    for g, t, k, m in sorted(rows, key=lambda r: (r[2], r[0], r[3])):
        reps.setdefault(t.lower(), m)
    priced = spark.createDataFrame(
        [(key, reps[key], bid) for key, bid in b4.items()], "keyword_key string, match_type string, b4 double"
    )
    out = reports.broad_cap_fixpoint(priced, keywords)
    return {r["keyword_key"]: r["bid"] for r in out.collect()}, coded.broad_match_cap(priced, keywords)


def test_fixpoint_follows_a_chain_of_caps(spark):
    rows = [("G1", "a", 1, "Broad"), ("G2", "b", 2, "Broad"), ("G1", "b", 3, "Exact"), ("G2", "c", 4, "Exact")]
    b4 = {"a": 5.0, "b": 4.0, "c": 1.0}
    fixed, one_pass = _fixpoint(spark, rows, b4)
    assert fixed == {"a": 1.0, "b": 1.0, "c": 1.0}
    assert {r["keyword_key"]: r["bid"] for r in one_pass.collect()}["a"] == 4.0


def test_fixpoint_matches_brute_force_on_random_groups(spark):
    rng = random.Random(7)
    texts = [f"t{i}" for i in range(30)]
    rows = []
    for kid in range(120):
        rows.append((f"G{rng.randrange(8)}", rng.choice(texts).upper() if rng.random() < 0.1 else rng.choice(texts),
                     kid, rng.choice(["Exact", "Broad", "Phrase", "exact", "BROAD"])))
    keys = {t.lower() for _, t, _, _ in rows}
    b4 = {k: (None if rng.random() < 0.1 else round(rng.uniform(-1, 12), 3)) for k in sorted(keys)}
    fixed, _ = _fixpoint(spark, rows, b4)
    assert fixed == _brute_force_fixpoint(rows, b4)


def test_approx_distinct_texts_within_five_percent(spark, data_dir):
    keywords = read_inputs(spark, f"{data_dir}/sf0.01").keywords
    approx = {r["market"]: r["approx_texts"] for r in checks.approx_distinct_texts(keywords).collect()}
    exact = {
        r["market"]: r["n"]
        for r in keywords.where(F.col("keyword").isNotNull())
        .groupBy(market_of().alias("market"))
        .agg(F.count_distinct(keyword_key()).alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for market, n in exact.items():
        assert abs(approx[market] - n) <= 0.05 * n, market


def test_bid_quantiles_within_rank_tolerance(spark, data_dir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.01")
    priced = coded.price_texts(inputs)
    bids = {}
    for r in priced.where(F.col("bid").isNotNull() & F.col("tier").isNotNull()).collect():
        bids.setdefault(r["tier"], []).append(r["bid"])
    for r in reports.bid_quantiles(priced).collect():
        values = sorted(bids[r["tier"]])
        n = len(values)
        assert r["units"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            lo = sum(v < got for v in values) + 1
            hi = sum(v <= got for v in values)
            assert got in values
            assert lo - 0.01 * n - 1 <= rank <= hi + 0.01 * n + 1, (r["tier"], q)
