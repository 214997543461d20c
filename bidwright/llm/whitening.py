"""Whitening embeddings: their leading components, each scaled to variance one.

The covariance is never decomposed as a whole from scratch:

1.  Every task keeps the count, the sums and the spectrum (eigenvalues and
    eigenvectors) of the vectors that it has seen.  A batch of centred vectors
    is first rotated into as many vectors as there are dimensions, which have
    the same scatter.  Each of these updates the spectrum by a rank of one: the
    new eigenvalues are the roots of a secular equation, and eigenvectors that
    the update does not touch are deflated, that is, kept as they are.
2.  The spectra of tasks are combined in the same way, one eigenvector after
    the other and then the difference of the two means.
3.  A last pass over all vectors works out their second moments in the basis
    found (Rayleigh-Ritz), which removes the rounding errors of the updates.

The components are those of the distinct vectors, so copies don't weigh more.
Rows without a usable vector are dropped (see ``whole_vectors``).  A component
without variance is left out, so equal vectors alone give no rows.  A deviation
that does not fit a long is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.storage import stored
from bidwright.llm.vectors import exact, longs, matrix, read_embeddings, whole_vectors

#: Vector entries are multiplied by this and rounded down.
SCALE = 256
COMPONENTS = 4
#: Spectra combined by one task at each step.
FAN_IN = 32
#: Halvings of the interval that holds a root; enough for roots very close to one end.
HALVINGS = 110

SPECTRUM_SCHEMA = "task int, n long, sums array<decimal(38,0)>, values array<double>, vectors array<double>"
SPECTRUM_ARROW = pa.schema(
    [
        ("task", pa.int32()),
        ("n", pa.int64()),
        ("sums", pa.list_(pa.decimal128(38, 0))),
        ("values", pa.list_(pa.float64())),
        ("vectors", pa.list_(pa.float64())),
    ]
)


def add_rank_one(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``vectors @ diag(values) @ vectors.T + outer(x, x)``; values rise."""
    z = vectors.T @ x
    size = max(float(values[-1]), float(z @ z))
    if size == 0:
        return values, vectors
    least = 8 * np.finfo(float).eps * size
    vectors = vectors.copy()
    # Of two equal eigenvalues, a rotation of their eigenvectors frees one from the update.
    for k in np.flatnonzero(np.diff(values) <= least):
        length = np.hypot(z[k], z[k + 1])
        if length:
            c, s = z[k + 1] / length, z[k] / length
            vectors[:, [k, k + 1]] = vectors[:, [k, k + 1]] @ np.array([[c, s], [-s, c]])
            z[k], z[k + 1] = 0.0, length
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
    if not len(moved):
        return values, vectors
    poles, weights = values[moved], z[moved] ** 2
    gaps = np.append(np.diff(poles), weights.sum())
    # Root k lies between poles k and k + 1.  It is kept as the distance to the nearer of both.
    between = poles - poles[:, None]
    middle = 1 + (weights / (between - (gaps / 2)[:, None])).sum(axis=1)
    origin = np.arange(len(poles)) + ((middle < 0) & (np.arange(len(poles)) < len(poles) - 1))
    offsets = poles - poles[origin][:, None]
    low = np.where(origin > np.arange(len(poles)), -gaps / 2, 0.0)
    high = np.where(origin > np.arange(len(poles)), 0.0, np.append(gaps[:-1] / 2, gaps[-1]))
    for _ in range(HALVINGS):
        root = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            right = 1 + (weights / (offsets - root[:, None])).sum(axis=1) < 0
        low, high = np.where(right, root, low), np.where(right, high, root)
    root = (low + high) / 2
    distance = offsets - root[:, None]  # of each root (row) to each pole
    # The update for which these roots are exact: its eigenvectors are orthogonal to the last digit.
    np.fill_diagonal(between, 1.0)
    exact_weights = np.abs(np.prod(distance / between, axis=0))
    turned = np.sign(z[moved]) * np.sqrt(exact_weights) / distance
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    values = values.copy()
    values[moved] = poles[origin] + root
    vectors[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Vectors summed up: their count, exact sums, and the spectrum of their scatter about the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions, object), np.zeros(dimensions), np.eye(dimensions))

    def _add(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with these ``sums`` whose scatter is that of ``rows``."""
        if self.n:
            between = (self.sums / self.n - sums / n).astype(float)
            rows = np.vstack([rows, between * np.sqrt(self.n * n / (self.n + n))])
        for row in rows:
            self.values, self.vectors = add_rank_one(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, x: np.ndarray) -> None:
        sums = exact(x, 1, float(np.abs(x.astype(float)).sum())).sum(axis=0).astype(object)
        centred = x.astype(float) - (sums / len(x)).astype(float)
        self._add(len(x), sums, np.linalg.qr(centred, mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        self._add(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def batch(self, task: int) -> pa.RecordBatch:
        row = {
            "task": task,
            "n": self.n,
            "sums": [Decimal(int(s)) for s in self.sums],
            "values": self.values,
            "vectors": self.vectors.ravel(),
        }
        return pa.RecordBatch.from_pylist([row], SPECTRUM_ARROW)

    @classmethod
    def read(cls, row: dict) -> Spectrum:
        sums = np.array([int(s) for s in row["sums"]], object)
        return cls(row["n"], sums, np.array(row["values"]), np.array(row["vectors"]).reshape(len(sums), -1))


def _task_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum = None
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column("x"))
            spectrum = spectrum or Spectrum.empty(x.shape[1])
            spectrum.add_vectors(x)
    if spectrum:
        yield spectrum.batch(TaskContext.get().partitionId())


def _combine(table: pa.Table) -> pa.Table:
    first, *others = sorted(table.to_pylist(), key=lambda row: row["task"])
    spectrum = Spectrum.read(first)
    for other in others:
        spectrum.add_spectrum(Spectrum.read(other))
    return pa.Table.from_batches([spectrum.batch(first["group"])])


def fit_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all ``vectors`` (column x), or None if there are none."""
    spectra = vectors.select("x").mapInArrow(_task_spectrum, SPECTRUM_SCHEMA)
    for groups in (FAN_IN**2, FAN_IN, 1):
        spectra = spectra.withColumn("group", F.col("task") % groups).groupBy("group").applyInArrow(_combine, SPECTRUM_SCHEMA)
    found = spectra.first()
    return Spectrum.read(found.asDict()) if found else None


def _moments(mean: np.ndarray, basis: np.ndarray) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            if batch.num_rows:
                projected = (matrix(batch.column("x")) - mean) @ basis
                total += projected.T @ projected
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total.ravel())], ["a", "b", "total"])

    return add


def second_moments(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the centred ``vectors`` projected on the columns of ``basis``."""
    sums = vectors.select("x").mapInArrow(_moments(mean, basis), "a int, b int, total double")
    result = np.zeros((basis.shape[1], basis.shape[1]))
    for row in sums.groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        result[row.a, row.b] = row.total / n
    return (result + result.T) / 2


@dataclass(frozen=True)
class Whitening:
    """What turns a vector x into its components: ``(x - sums / n) @ weights``."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return (self.sums / self.n).astype(float)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``vectors`` (column x, each once), or None if there are none.

    The Spark driver holds matrices of dimensions by dimensions at most.
    """
    spectrum = fit_spectrum(vectors)
    if spectrum is None:
        return None
    mean = (spectrum.sums / spectrum.n).astype(float)
    values, turn = np.linalg.eigh(second_moments(vectors, spectrum.n, mean, spectrum.vectors))
    total = float(values.sum())
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > 1e-12 * total]
    weights = spectrum.vectors @ turn[:, order] / np.sqrt(values[order])
    left = second_moments(vectors, spectrum.n, mean, weights) - np.eye(len(order)) if len(order) else np.zeros(1)
    explained = values[order] / total if len(order) else values[:0]
    return Whitening(spectrum.n, spectrum.sums, weights, explained, float(np.abs(left).max()))


def _whiten(model: Whitening) -> Callable:
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.weights.shape[1]
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = matrix(batch.column("x"))
            furthest = model.n * float(np.abs(x.astype(float)).max()) + float(np.abs(model.sums).max())
            wide = exact(x, x.shape[1], furthest)
            sums = model.sums if wide.dtype == object else model.sums.astype(np.int64)
            deviation = ((wide * model.n - sums) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                    longs(np.repeat(deviation, k)),
                    pa.array(((x - model.mean) @ model.weights).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    return whiten


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """For every usable row of ``rows`` and each component: the whitened value and how good the fit is.

    ``deviation`` is the squared distance to the mean, times the square of the
    number of distinct vectors n, which keeps it whole; ``explained`` is the
    component's share of the variance; ``identity_error`` is how far the
    covariance of the whitened vectors is from the identity.
    """
    vectors = whole_vectors(rows, SCALE)
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    schema = "vec_id long, component int, deviation long, whitened double, explained double"
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(_whiten(model), schema)
    return found.select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of all embeddings, whitened."""
    return whiten(read_embeddings(spark, folder))
