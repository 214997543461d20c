"""Laws of the bid rules on generated inputs."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.operators import coded, documented
from bidwright.sources.tables import Inputs

MAKES = [("Honda", "Accord"), ("Kia", "Rio"), ("BMW", "X5")]
MARKETS = ["DAL", "ATL", "NYC"]


def _inputs(spark, seed: int, shuffle: bool = False) -> Inputs:
    """Random non-negative inputs: 40 keyword rows over a few texts, groups and vehicles."""
    rng = random.Random(seed)
    rows, perf = [], []
    for kid in range(40):
        mk, mo = rng.choice(MAKES)
        yy = rng.choice([13, 14, 15])
        market = rng.choice(MARKETS)
        group = f"AG-X-{market}-MK_{mk}-MO_{mo}-YR_{yy}"
        text = rng.choice([f"{mo} {yy}", f"used {mo}", f"{mk} deals", "used cars for sale"])
        text = text.upper() if rng.random() < 0.1 else text.lower()
        first = round(rng.uniform(0, 15), 2)
        top = round(rng.uniform(0, 10), 2)
        qs = rng.choice([None, *range(1, 11)])
        rows.append((f"AG-X-{market}", group, text, kid, rng.choice(["Exact", "Broad", "Phrase"]), qs, first, top))
        clicks = rng.randrange(0, 300)
        perf.append((kid, str(clicks * 10), clicks, clicks / 3, rng.randrange(0, clicks + 1) // 4))
    vehicles = [(mk, mo, 2000 + yy) for mk, mo in MAKES for yy in (13, 14, 15)]
    cur = [(mk, mo, y, rng.randrange(0, 30)) for mk, mo, y in vehicles] * 2
    hist = [(mk, mo, y, rng.randrange(1, 30)) for mk, mo, y in vehicles] * 2
    rev = [(f"{mk} {mo}", mk, mo, float(rng.randrange(50, 500))) for mk, mo in MAKES]
    if shuffle:
        for table in (rows, perf, cur, hist):
            rng.shuffle(table)
    frames = (
        spark.createDataFrame(rows, schemas.KW_ATTRIBUTES),
        spark.createDataFrame(perf, schemas.KW_PERFORMANCE),
        spark.createDataFrame(cur, schemas.INVENTORY_CURRENT),
        spark.createDataFrame(hist, schemas.INVENTORY_HISTORICAL),
        spark.createDataFrame(rev, schemas.MAKE_MODEL_ASR),
    )
    if shuffle:
        frames = tuple(f.repartition(3) for f in frames)
    return Inputs(*frames)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000))
def test_documented_laws(spark, seed):
    priced = documented.price_ids(_inputs(spark, seed)).collect()
    by_group = {}
    for r in priced:
        if r["bid"] is None:
            continue
        assert r["bid"] <= 12 + 1e-12
        assert r["bid"] <= r["cap"] + 1e-12
        assert r["bid"] >= 0
        by_group.setdefault(r["ad_group"], []).append(r)
    for rows in by_group.values():
        exact = [r["bid"] for r in rows if r["match_type"].lower() == "exact"]
        for r in rows:
            if r["match_type"].lower() == "broad" and exact:
                assert r["bid"] <= min(exact) + 1e-12


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000))
def test_coded_bids_ignore_row_order_and_partitioning(spark, seed):
    def bids(shuffle):
        df = coded.price_texts(_inputs(spark, seed, shuffle)).select("keyword_key", "tier", "bid")
        return {r["keyword_key"]: (r["tier"], None if r["bid"] is None else round(r["bid"], 9)) for r in df.collect()}

    plain, shuffled = bids(False), bids(True)
    assert plain == shuffled
    assert all(b is None or b <= 12 for _, b in plain.values())


def test_doubling_both_inventories_changes_nothing(spark):
    inputs = _inputs(spark, 3)
    doubled = Inputs(inputs.keywords, inputs.performance, inputs.inventory_current.unionAll(inputs.inventory_current),
                     inputs.inventory_history.unionAll(inputs.inventory_history), inputs.revenue)

    def bids(i):
        return {r[0]: r[1] for r in coded.price_texts(i).select("keyword_key", F.round("bid", 9)).collect()}

    assert bids(inputs) == bids(doubled)
