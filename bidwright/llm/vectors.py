"""Embedding rows as whole numbers, so that sums over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAST_LONG = 2**63 - 1


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def whole_vectors(rows: DataFrame, scale: int, *others: str) -> DataFrame:
    """vec_id, ``others`` and x, the entries of ``embedding`` times ``scale``, rounded down.

    Rows go whose vector is null or empty or holds a null or non-finite entry,
    and those whose vector is longer or shorter than that of the smallest
    vec_id left.  An entry beyond the range of a long is put at its end.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = rows.select("vec_id", "embedding", *others).where("size(embedding) > 0").where(finite)
    usual = kept.agg(F.min_by(F.size("embedding"), F.coalesce("vec_id", F.lit(LAST_LONG))).alias("n")).first().n
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    return kept.where(F.size("embedding") == F.lit(usual)).select("vec_id", *others, x.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact(numbers: np.ndarray, dimensions: int, largest: float | None = None) -> np.ndarray:
    """``numbers`` in a type whose squared differences can be summed over all dimensions without overflow.

    That is long for all usual data, else Python's unbounded numbers.
    ``largest`` is the largest difference, if it isn't that of the numbers themselves.
    """
    if largest is None:
        largest = 2 * float(np.abs(numbers.astype(float)).max(initial=0))
    return numbers if largest**2 * dimensions < 2.0**62 else numbers.astype(object)


def longs(values: np.ndarray) -> pa.Array:
    """Whole numbers as an Arrow column; null where one does not fit a long."""
    if values.dtype != object:
        return pa.array(values, pa.int64())
    return pa.array([int(v) if abs(v) <= LAST_LONG else None for v in values], pa.int64())
