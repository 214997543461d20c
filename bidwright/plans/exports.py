"""Raw keyword and performance exports, cleaned into the tables that pricing reads.

Exports write numbers for people: with thousands commas and, for money, a
dollar sign.  Keyword texts carry a plus sign before each word.  Everything is
read as text first, so a field that holds no plain number fails the load
instead of turning into a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bidwright import schemas
from bidwright.sources import publish
from bidwright.sources.csv import CSV_OPTIONS

EXPORTS = ("kw_attributes", "kw_performance")
WHOLE = r"^[+-]?\d+\z"
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _cleaned(field: StructField) -> Column:
    text = F.col(field.name)
    if field.dataType == StringType():
        return (F.replace(text, F.lit("+"), F.lit("")) if field.name == "keyword" else text).alias(field.name)
    plain = F.regexp_replace(text, "[$,]", "")
    fits = plain.rlike(DECIMAL if field.dataType == DoubleType() else WHOLE)
    refused = F.raise_error(F.concat(F.lit(f"{field.name} holds no plain number: "), text))
    return F.when(text.isNull() | fits, plain.cast(field.dataType)).otherwise(refused).alias(field.name)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One export with the types of ``schema``, bound by position; quoted fields may hold line breaks."""
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(as_text).options(**CSV_OPTIONS, multiLine="true").csv(path)
    return raw.select(*(_cleaned(f) for f in schema.fields))


def load_exports(spark: SparkSession, source_folder: str, target: str) -> dict[str, str]:
    """Clean both exports into a new version of ``target``; returns the path of each table.

    The version is published once both are written.  A bad number in either
    file fails the load, and readers see neither table.
    """
    version = publish.new_version(target, "exports")
    tables = {name: f"{version}/{name}" for name in EXPORTS}
    for name, path in tables.items():
        file = f"{source_folder.rstrip('/')}/{schemas.INPUT_FILE_NAMES[name]}"
        read_export(spark, file, schemas.PRICING_INPUTS[name]).write.parquet(path)
    publish.commit(spark, target, version.rsplit("/", 1)[1], {"path": version, "tables": tables})
    return tables


def loaded_export(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the last complete load of exports under ``target``."""
    found = publish.latest(spark, target)
    if found is None:
        raise FileNotFoundError(f"no complete load of exports under {target}")
    return spark.read.schema(schemas.PRICING_INPUTS[name]).parquet(found["tables"][name])
