"""Parsing market, make, model and year out of ad group names."""

from __future__ import annotations

import pytest

from bidwright.functions.columns import ad_group_fields, keyword_key, parsed_impressions

CASES = [
    # name, market, make, model, year
    ("P-X-DAL-MK_Vo-Lt-MO_R-4-YR_13", "DAL", "Vo-Lt", "R-4", 2013),
    ("SRCH000004-A-MRD-MK_Casni-Zen-MO_Marve LX-YR_16", "MRD", "Casni-Zen", "Marve LX", 2016),
    ("B-DAL-MK_Vo-MO_R4-YR_13", None, "Vo", "R4", 2013),
    ("P-X-DAL-MK_Vo-MO_R4-YR_4 ", "DAL", "Vo", "R4", 2004),
    ("P-X-DAL-MK_Vo-MO_R4-YR_2014", "DAL", "Vo", "R4", 2014),
    ("P-X-DAL-mk_Vo-mo_R4-yr_13", None, None, None, 2013),
    ("P-X-DAL-MK_Vo-MO_R4-YR_ab", "DAL", "Vo", "R4", None),
    ("7", None, None, None, None),
    ("P-X--MK_Vo-MO_R4-YR_13", "", "Vo", "R4", 2013),
    (None, None, None, None, None),
]


def test_ad_group_fields(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "ad_group string")
    rows = df.select("ad_group", *ad_group_fields("ad_group")).collect()
    got = {r["ad_group"]: (r["market"], r["make"], r["model"], r["year"]) for r in rows}
    for name, *want in CASES:
        assert got[name] == tuple(want), name


@pytest.mark.parametrize(
    "text,value",
    [("12,345", 12345), (" 972 ", 972), ("1,234,567", 1234567), ("--", None), ("12,34", None), (None, None),
     ("1.5", None)],
)
def test_impressions_parse(spark, text, value):
    got = spark.createDataFrame([(text,)], "impression string").select(parsed_impressions()).first()[0]
    assert got == value


def test_keyword_key_folds_case_only(spark):
    # Made-up texts: an accent, a no-break space and a trailing space stay as they are.
    texts = ["Used Cars For Sale", "CAFÉ rio", "rio\u00a02015", "rio 2015 "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "keyword string").select(keyword_key()).collect()]
    assert got == ["used cars for sale", "café rio", "rio\u00a02015", "rio 2015 "]
