"""Column expressions shared by the operators."""

from bidwright.functions.columns import (
    ad_group_fields,
    cvr,
    keyword_key,
    make_of,
    market_of,
    model_of,
    nulls_last,
    parsed_impressions,
    plain_decimal,
    year_of,
)

__all__ = [
    "ad_group_fields",
    "cvr",
    "keyword_key",
    "make_of",
    "market_of",
    "model_of",
    "nulls_last",
    "parsed_impressions",
    "plain_decimal",
    "year_of",
]
