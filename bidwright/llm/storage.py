"""Reading documents and storing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.plans.workspace import run_folder

#: White space of the byte-exact text rules: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a folder, reduced to ``columns`` when given."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This computes a result once, cuts its lineage and survives lost executors.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
