"""Conversion rates that lean on the level above them the less traffic they have.

Site, model, vehicle, ad group and keyword id form a tree.  A node's rate is
(conversions + m * p) / (clicks + m), where p is its parent's rate and m the
number of clicks that the parent's rate is worth.  There is one m per level,
fitted to the level's own nodes: the true rates are taken to follow a beta
distribution with parameters m * p and m * (1 - p), and m is the value that
makes the observed conversions likeliest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import cvr
from bidwright.operators.documented import pricing_units

#: The keys of each level, from the coarsest to the finest, and the name of its rate.
LEVELS = (
    (("make", "model"), "model_cvr"),
    (("make", "model", "year"), "vehicle_cvr"),
    (("make", "model", "year", "ad_group"), "ad_group_cvr"),
    (("make", "model", "year", "ad_group", "kw_id"), "cvr"),
)
LEAST, MOST = 1.0, 1_000_000.0
#: Values tried at first, and again between the neighbours of the best one.
FIRST_TRIES, TRIES = 61, 33


def unit_sums(keywords: DataFrame, performance: DataFrame) -> DataFrame:
    """Every keyword id whose ad group names a vehicle, with its clicks and conversions (0 if it has none)."""
    units = pricing_units(keywords).select("kw_id", "ad_group", "make", "model", "year")
    sums = performance.where("clicks is not null and conversion is not null").groupBy("kw_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("conversion").alias("conversions")
    )
    return units.join(sums, "kw_id", "left").fillna(0, ["clicks", "conversions"])


def log_gamma(z: np.ndarray) -> np.ndarray:
    """ln Gamma(z) for z > 0, by Stirling's series at z + 8."""
    w = z + 8
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * w**2)) / w**2) / w**2) / w
    shift = np.log(z * (z + 1) * (z + 2) * (z + 3)) + np.log((z + 4) * (z + 5) * (z + 6) * (z + 7))
    return (w - 0.5) * np.log(w) - w + 0.5 * np.log(2 * np.pi) + series - shift


def digamma(z: np.ndarray) -> np.ndarray:
    """The derivative of ln Gamma(z) for z > 0."""
    w = z + 8
    series = (1 / 12 - (1 / 120 - (1 / 252 - (1 / 240 - 1 / (132 * w**2)) / w**2) / w**2) / w**2) / w**2
    return np.log(w) - 1 / (2 * w) - series - sum(1 / (z + k) for k in range(8))


def log_likelihood(m: float, n: np.ndarray, x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """How likely x conversions of n clicks are for each node, up to a constant, if its parent's rate is p."""
    a, b = m * p, m * (1 - p)
    return log_gamma(m) - log_gamma(m + n) + log_gamma(a + x) - log_gamma(a) + log_gamma(b + n - x) - log_gamma(b)


def likelihood_slope(m: float, n: np.ndarray, x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The derivative of ``log_likelihood`` in m."""
    a, b = m * p, m * (1 - p)
    return digamma(m) - digamma(m + n) + p * (digamma(a + x) - digamma(a)) + (1 - p) * (digamma(b + n - x) - digamma(b))


def _totals(nodes: DataFrame, value: Callable, tries: list[float]) -> list[float]:
    """The sum of ``value`` over all nodes, for each of ``tries``, in one pass."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(tries))
        for batch in batches:
            n, x, p = (batch.column(c).to_numpy().astype(float) for c in ("clicks", "conversions", "parent"))
            sums += [value(m, n, x, p).sum() for m in tries]
        yield pa.RecordBatch.from_pydict({"k": np.arange(len(tries)), "total": sums})

    parts = nodes.select("clicks", "conversions", "parent").mapInArrow(add, "k long, total double")
    found = {r.k: r.total for r in parts.groupBy("k").agg(F.sum("total").alias("total")).collect()}
    return [found.get(k, 0.0) for k in range(len(tries))]


def _spread(low: float, high: float, n: int) -> list[float]:
    """``n`` numbers from ``low`` to ``high`` in equal ratios."""
    inner = [low * (high / low) ** (k / (n - 1)) for k in range(1, n - 1)]
    return [low, *inner, high]


def fit_weight(nodes: DataFrame) -> float:
    """The m that makes the conversions of ``nodes`` (clicks, conversions, parent) likeliest; the smallest if tied.

    The likelihood picks the neighbourhood, and the sign of its slope narrows
    it down; sums over all nodes are worked out by Spark, for many m at once.
    """
    counted = nodes.where("clicks > 0 and conversions >= 0 and conversions <= clicks and parent > 0 and parent < 1")
    tries = _spread(LEAST, MOST, FIRST_TRIES)
    likely = _totals(counted, log_likelihood, tries)
    best = likely.index(max(likely))
    low, high = tries[max(0, best - 1)], tries[min(len(tries) - 1, best + 1)]
    while high - low > 1e-10 * high:
        tries = _spread(low, high, TRIES)
        slopes = _totals(counted, likelihood_slope, tries)
        falling = next((k for k, s in enumerate(slopes) if s <= 0), len(tries))
        if falling == 0:
            return low
        if falling == len(tries):
            return high
        low, high = tries[falling - 1], tries[falling]
    return (low + high) / 2


def smoothed_cvr(units: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per keyword id, its smoothed rate and those of the levels above it; all null if nothing was clicked.

    ``units`` are those of ``unit_sums``.  ``cut`` stores an intermediate
    result, since each level is read several times.
    """
    known = cut(units.where("make is not null and model is not null and year is not null"))
    site = known.agg(cvr(F.sum("conversions"), F.sum("clicks")).alias("rate")).first().rate
    parents, above = None, ()
    for keys, name in LEVELS:
        nodes = known.groupBy(*keys).agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))
        if parents is None:
            nodes = nodes.withColumn("parent", F.lit(site).cast("double"))
        else:
            nodes = nodes.join(parents, list(above))
        nodes = cut(nodes)
        weight = fit_weight(nodes) if site is not None else LEAST
        rate = (F.col("conversions") + weight * F.col("parent")) / (F.col("clicks") + weight)
        rated = nodes.withColumn(name, rate)
        carried = [rate_name for _, rate_name in LEVELS if rate_name in rated.columns]
        parents = rated.select(*keys, *carried, F.col(name).alias("parent"))
        above = keys
    return rated.select("kw_id", "clicks", "conversions", *[name for _, name in LEVELS])
