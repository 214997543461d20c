"""The ten-keyword example priced under both rule sets, checked step by step."""

from __future__ import annotations

import pytest

from bidwright.operators import coded, documented

from example import CODED, DOCUMENTED, KEYWORDS, example_inputs

STEPS = ("tier", "base_bid", "b1", "b2", "cap", "b3", "b4", "bid")


def _check(actual: dict, expected: dict):
    assert set(actual) == set(expected)
    for key, want in expected.items():
        got = actual[key]
        assert got[0] == want[0], (key, got, want)
        for name, g, w in zip(STEPS[1:], got[1:], want[1:]):
            assert g == pytest.approx(w, abs=1e-6), (key, name, g, w)


def test_coded_steps(spark):
    priced = coded.price_texts(example_inputs(spark)).select("keyword_key", *STEPS).collect()
    by_text = {r["keyword_key"]: tuple(r[s] for s in STEPS) for r in priced}
    # Ids 8 and 9 differ only by letter case and share one text.
    expected = {}
    for kid, kw, *_ in KEYWORDS:
        expected[kw.lower()] = CODED[kid]
    _check(by_text, expected)


def test_coded_fan_out(spark):
    rows = coded.keyword_bids(example_inputs(spark)).collect()
    assert sorted(r["keyword_id"] for r in rows) == list(range(1, 11))
    for r in rows:
        assert r["bid"] == pytest.approx(CODED[r["keyword_id"]][-1], abs=1e-6)


def test_documented_steps(spark):
    priced = documented.price_ids(example_inputs(spark)).select("kw_id", *STEPS).collect()
    _check({r["kw_id"]: tuple(r[s] for s in STEPS) for r in priced}, DOCUMENTED)
