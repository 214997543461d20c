"""Pricing tables stored in buckets by keyword id, so that joins and sums by id need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from bidwright.plans.workspace import run_folder


def store_in_buckets(df: DataFrame, name: str, buckets: int, key: str = "kw_id") -> DataFrame:
    """Write ``df`` to a new catalog table of ``buckets`` buckets by ``key`` and read it back.

    Rows are hashed by the key first, which makes one sorted file per bucket.
    Tables with the same number of buckets join on the key without an
    exchange.  Choose the number so that a bucket of the largest table fits a
    task.  Rows without a key are kept, all in one bucket.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    writer.option("path", run_folder(spark, name)).saveAsTable(table)
    return spark.table(table)
