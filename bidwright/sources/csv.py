"""Delivered CSV inputs: quoted, with a header line, bound to fixed schemas by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    # Columns bind by position; the header's names are not checked.
    "enforceSchema": "true",
    # An empty unquoted field is null; a quoted empty field stays an empty string.
    # Unquoted ones read as the null value, which therefore must not be empty itself.
    "nullValue": "\u0000",
    "emptyValue": "",
}

#: What a number with decimals may look like; the plain cast also takes endings such as "2.5d".
NUMBER = r"(?i)^[+-]?(\d+\.?\d*([e][+-]?\d+)?|\.\d+([e][+-]?\d+)?|inf|infinity|nan)$"


def _number(name: str) -> Column:
    """The column as a double; text that is no number fails the read."""
    text = F.col(name)
    refused = F.raise_error(F.concat(F.lit(f"{name} holds no number: "), text))
    return F.when(text.isNull() | text.rlike(NUMBER), text.cast("double")).otherwise(refused).alias(name)


def read_input_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False,
                   validate: bool = True) -> DataFrame:
    """Read one delivered file with ``schema``; any value that does not fit fails the read.

    The reader parses lazily and only the columns a query needs, so by
    default this forces one pass that touches every column: a bad value in a
    column no later step reads still fails the read here.  A caller that
    writes every column right away (a load) passes ``validate=False``; the
    write parses every field and fails the same way.
    """
    as_text = StructType(
        [StructField(f.name, StringType() if f.dataType == DoubleType() else f.dataType, True) for f in schema.fields]
    )
    reader = spark.read.schema(as_text).options(**CSV_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    df = reader.csv(path)
    df = df.select(*(_number(f.name) if f.dataType == DoubleType() else F.col(f.name) for f in schema.fields))
    if validate:
        df.agg(*[F.count(F.col(c)) for c in df.columns]).collect()
    return df
