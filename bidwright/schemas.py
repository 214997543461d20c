"""Schemas, table names and file names of the pricing inputs.

Columns keep the order of the delivered files, because CSV loads bind
columns by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


KW_ATTRIBUTES = _schema(
    ("campaign", StringType()),
    ("ad_group", StringType()),
    ("keyword", StringType()),
    ("kw_id", LongType()),
    ("match_type", StringType()),
    ("qs", IntegerType()),
    ("est_first_pos_bid", DoubleType()),
    ("est_top_page_bid", DoubleType()),
)

KW_PERFORMANCE = _schema(
    ("kw_id", LongType()),
    ("impression", StringType()),
    ("clicks", IntegerType()),
    ("cost", DoubleType()),
    ("conversion", IntegerType()),
)

INVENTORY_CURRENT = _schema(
    ("make", StringType()),
    ("model", StringType()),
    ("year", IntegerType()),
    ("current_onsite_inventory", IntegerType()),
)

INVENTORY_HISTORICAL = _schema(
    ("make", StringType()),
    ("model", StringType()),
    ("year", IntegerType()),
    ("hist_avg_inv", IntegerType()),
)

MAKE_MODEL_ASR = _schema(
    ("makemodel", StringType()),
    ("make", StringType()),
    ("model", StringType()),
    ("asr", DoubleType()),
)

KW_DAILY_REPORT = _schema(
    ("report_date", DateType()),
    ("kw_id", LongType()),
    ("campaign", StringType()),
    ("ad_group", StringType()),
    ("keyword", StringType()),
    ("match_type", StringType()),
    ("device", StringType()),
    ("impressions", IntegerType()),
    ("clicks", IntegerType()),
    ("cost", DoubleType()),
    ("conversions", IntegerType()),
    ("loaded_at", TimestampType()),
)

# The lines of a published bid upload.
BID_UPLOAD = _schema(("keyword_id", LongType()), ("bid", DoubleType()))

# The five inputs of one pricing run, by table name.
PRICING_INPUTS: dict[str, StructType] = {
    "inventory_current_onsite": INVENTORY_CURRENT,
    "inventory_historical": INVENTORY_HISTORICAL,
    "kw_attributes": KW_ATTRIBUTES,
    "kw_performance": KW_PERFORMANCE,
    "make_model_asr": MAKE_MODEL_ASR,
}

ALL_TABLES: dict[str, StructType] = {**PRICING_INPUTS, "kw_daily_report": KW_DAILY_REPORT}

# File names of the delivered input files, by table name.
INPUT_FILE_NAMES: dict[str, str] = {
    "inventory_current_onsite": "Inventory_Current_Onsite.csv",
    "inventory_historical": "Inventory_Historical.csv",
    "kw_attributes": "KW_Attributes.csv",
    "kw_performance": "KW_Performance_L120D.csv",
    "make_model_asr": "Make_Model_ASR.csv",
}

# Other names a delivered file may carry, tried when the first name is absent.
INPUT_FILE_ALTERNATIVES: dict[str, tuple[str, ...]] = {
    "make_model_asr": ("Make_Model_ARS.csv",),
}

# Columns of the daily report that are always filled; a null there means a
# landing file does not fit the report schema.
DAILY_REPORT_REQUIRED = (
    "report_date",
    "kw_id",
    "device",
    "impressions",
    "clicks",
    "cost",
    "conversions",
    "loaded_at",
)

# The key of one daily report fact and the order that picks its current
# version: latest arrival, then the highest conversions, cost, clicks and
# impressions.
DAILY_REPORT_KEY = ("kw_id", "report_date", "device")
DAILY_REPORT_VERSION_ORDER = ("loaded_at", "conversions", "cost", "clicks", "impressions")
