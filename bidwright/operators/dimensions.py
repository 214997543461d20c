"""Keyword dimensions: the parsed ad-group hierarchy, filters and per-text picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import (
    ad_group_fields,
    keyword_key,
    make_of,
    market_of,
    model_of,
    nulls_last,
    year_of,
)


def with_keyword_key(keywords: DataFrame) -> DataFrame:
    """Keyword rows with a non-null keyword, plus their case-folded ``keyword_key``."""
    return keywords.where(F.col("keyword").isNotNull()).withColumn("keyword_key", keyword_key())


def ad_group_dimensions(keywords: DataFrame) -> DataFrame:
    """One row per distinct non-null ad group with its market, make, model and year."""
    groups = keywords.select("ad_group").where(F.col("ad_group").isNotNull()).distinct()
    return groups.select("ad_group", *ad_group_fields("ad_group"))


def extract_make_model(keywords: DataFrame) -> DataFrame:
    """Every keyword row with make and model parsed from its ad group."""
    return keywords.select("kw_id", "ad_group", make_of().alias("make"), model_of().alias("model"))


def extract_year(keywords: DataFrame) -> DataFrame:
    """Every keyword row with the model year parsed from its ad group."""
    return keywords.select("kw_id", "ad_group", year_of().alias("year"))


def extract_market(keywords: DataFrame) -> DataFrame:
    """Every keyword row with the market parsed from its ad group."""
    return keywords.select("kw_id", "ad_group", market_of().alias("market"))


def keyword_filter(keywords: DataFrame, text: str) -> DataFrame:
    """All rows of one keyword text, ignoring letter case; spaces compare as stored."""
    return keywords.where(keyword_key() == F.lower(F.lit(text)))


def match_type_filter(keywords: DataFrame, match_type: str) -> DataFrame:
    """All rows of one match type ('exact' or 'broad'), ignoring letter case."""
    return keywords.where(F.lower("match_type") == F.lit(match_type.lower()))


def distinct_keywords(keywords: DataFrame) -> DataFrame:
    """The distinct keyword texts as stored; case, spaces and accents all count."""
    return keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct()


def keyword_representative(keywords: DataFrame) -> DataFrame:
    """One row per keyword text: its row of lowest (kw_id, ad_group, match_type).

    Coded pricing reads the vehicle and match type of a text from this row.
    """
    first = (
        with_keyword_key(keywords)
        .groupBy("keyword_key")
        .agg(F.min(nulls_last("kw_id", "ad_group", "match_type")).alias("r"))
    )
    return first.select(
        "keyword_key",
        F.col("r.v0").alias("kw_id"),
        make_of("r.v1").alias("make"),
        model_of("r.v1").alias("model"),
        year_of("r.v1").alias("year"),
        F.col("r.v2").alias("match_type"),
    )


def fan_out_ids(keywords: DataFrame) -> DataFrame:
    """Distinct (keyword_key, keyword_id) pairs: where a text's bid is copied to."""
    return (
        with_keyword_key(keywords)
        .where(F.col("kw_id").isNotNull())
        .select("keyword_key", F.col("kw_id").alias("keyword_id"))
        .distinct()
    )
