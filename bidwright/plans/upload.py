"""The bid upload file: ``keyword_id,bid``, one line per keyword id.

Bids are written in plain decimal notation with every digit of the double,
never rounded and never with an exponent.  A null bid fails the write unless
the caller asks to drop such rows.  Each write goes to a fresh version folder
that is published only once complete, so a stopped run leaves nothing a
reader would take for an upload, and a restart never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from bidwright.functions.columns import plain_decimal
from bidwright.sources import publish

UPLOAD_SCHEMA = StructType([StructField("keyword_id", LongType(), True), StructField("bid", DoubleType(), True)])


def upload_lines(bids: DataFrame, drop_null: bool = False, decimals: int | None = None) -> DataFrame:
    """The upload rows as text columns; a null bid raises unless dropped.

    Bids keep every digit unless ``decimals`` asks for rounding (half up),
    for example 2 for cents.
    """
    if drop_null:
        bids = bids.where(F.col("bid").isNotNull())
    if decimals is not None:
        bids = bids.withColumn("bid", F.round("bid", decimals))
    bid = F.when(F.col("bid").isNull(), F.raise_error(F.lit("null bid in upload; price it or drop it"))).otherwise(
        plain_decimal("bid")
    )
    return bids.select(F.col("keyword_id").cast("string").alias("keyword_id"), bid.alias("bid"))


def write_bid_upload(spark: SparkSession, bids: DataFrame, folder: str, single_file: bool = False,
                     drop_null: bool = False, decimals: int | None = None) -> str:
    """Write and publish an upload under ``folder``; returns the published version folder."""
    lines = upload_lines(bids, drop_null, decimals)
    if single_file:
        lines = lines.repartition(1)
    version = publish.new_version(folder, "upload")
    lines.write.option("header", True).option("quote", '"').csv(version)
    publish.commit(spark, folder, version.rsplit("/", 1)[1], {"path": version})
    return version


def published_upload(spark: SparkSession, folder: str) -> str:
    """The folder of the last finished upload under ``folder``."""
    found = publish.latest(spark, folder)
    if found is None:
        raise FileNotFoundError(f"no finished upload under {folder}")
    return found["path"]


def read_bid_upload(spark: SparkSession, folder: str) -> DataFrame:
    """The last finished upload under ``folder``, read back with its fixed schema."""
    return spark.read.schema(UPLOAD_SCHEMA).option("header", True).csv(published_upload(spark, folder))


def upload_text(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines of the last finished upload, header included."""
    return spark.read.text(published_upload(spark, folder))
