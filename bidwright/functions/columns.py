"""Column expressions: ad-group parsing, case folding, rates and formats.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ad group names look like ``<prefix>-<one char>-<market>-MK_<make>-MO_<model>-YR_<yy>``.
# Each pattern must match the whole name; makes and models may hold dashes,
# so names are never split on every dash.  The prefix is the shortest one,
# the captured field the longest one.  ``\z`` is the very end of the text.
MARKET_PATTERN = r"(?s)^.*?-.-(.*)-MK..*\z"
MAKE_PATTERN = r"(?s)^.*?-MK.(.*)-MO..*\z"
MODEL_PATTERN = r"(?s)^.*?-MO.(.*)-YR..*\z"
# The last two characters, surrounding spaces allowed, read as an integer.
YEAR_TAIL_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# An impression count: digits, optionally grouped in threes by commas.
IMPRESSION_PATTERN = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_key(c: str | Column = "keyword") -> Column:
    """The case-folded keyword text that coded pricing works on (not trimmed)."""
    return F.lower(_col(c))


def _capture(c: str | Column, pattern: str) -> Column:
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def market_of(ad_group: str | Column = "ad_group") -> Column:
    """The market code of an ad group name, or null if the name does not fit."""
    return _capture(ad_group, MARKET_PATTERN)


def make_of(ad_group: str | Column = "ad_group") -> Column:
    """The make of an ad group name, or null if the name does not fit."""
    return _capture(ad_group, MAKE_PATTERN)


def model_of(ad_group: str | Column = "ad_group") -> Column:
    """The model of an ad group name, or null if the name does not fit."""
    return _capture(ad_group, MODEL_PATTERN)


def year_of(ad_group: str | Column = "ad_group") -> Column:
    """2000 plus the name's last two characters; null if they are no number."""
    c = _col(ad_group)
    tail = F.right(c, F.lit(2))
    return F.when(
        (F.length(c) >= 2) & tail.rlike(YEAR_TAIL_PATTERN),
        (F.lit(2000) + F.trim(tail).try_cast("int")).cast("int"),
    )


def ad_group_fields(ad_group: str | Column = "ad_group") -> list[Column]:
    """market, make, model and year parsed from an ad group name."""
    return [
        market_of(ad_group).alias("market"),
        make_of(ad_group).alias("make"),
        model_of(ad_group).alias("model"),
        year_of(ad_group).alias("year"),
    ]


def cvr(conversions: str | Column, clicks: str | Column) -> Column:
    """Conversion rate as a double; null when clicks are 0 or null."""
    return F.try_divide(_col(conversions).cast("double"), _col(clicks).cast("double"))


def nulls_last(*cols: str | Column) -> Column:
    """A struct that orders rows by ``cols`` ascending with nulls last.

    Taking ``min`` of it picks the first row of that order; equal nulls compare
    equal, so the order is total and the choice deterministic.
    """
    fields = []
    for i, c in enumerate(cols):
        c = _col(c)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)


def parsed_impressions(c: str | Column = "impression") -> Column:
    """Impressions exported as text, as a long; null when they do not parse."""
    t = F.trim(_col(c))
    return F.when(t.rlike(IMPRESSION_PATTERN), F.regexp_replace(t, ",", "").try_cast("long"))


def plain_decimal(c: str | Column) -> Column:
    """A double written in plain decimal notation, never with an exponent.

    The digits are those of Spark's shortest round-trip form, so the text reads
    back as exactly the same double.
    """
    s = _col(c).cast("string")
    sci = r"^(-?)([0-9]+)\.?([0-9]*)[eE]([+-]?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    whole = F.regexp_extract(s, sci, 2)
    frac = F.regexp_extract(s, sci, 3)
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    digits = F.concat(whole, frac)
    point = F.length(whole) + exp
    n = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    return F.when(s.rlike(sci), F.concat(sign, shifted)).otherwise(s)


def deadline_micros(report_date: str | Column = "report_date", days: int = 4) -> Column:
    """Microseconds since the epoch of midnight UTC at the start of report_date + days."""
    return (F.unix_date(_col(report_date)) + F.lit(days)).cast("long") * F.lit(86_400_000_000)


def is_late(report_date: str | Column = "report_date", loaded_at: str | Column = "loaded_at",
            days: int = 4) -> Column:
    """True when a report row arrived ``days - 1`` or more days after its day ended."""
    return F.unix_micros(_col(loaded_at)) >= deadline_micros(report_date, days)
