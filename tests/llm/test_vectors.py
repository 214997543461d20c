"""Whitening and compression of vectors against plain numpy versions."""

from __future__ import annotations

import numpy as np
import pytest

from bidwright.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, code int, n int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Vectors of a few directions, with ties and copies."""
    random = np.random.default_rng(3)
    made = (random.normal(size=(400, 5)) * [3, 2, 1, 0.5, 0.5]) @ random.normal(size=(5, 16)) / 10
    made = np.concatenate([made, np.repeat(made[:1], 150, axis=0), np.zeros((3, 16))]).astype(np.float32)
    return [(k, v.tolist(), [1, 2, None][k % 3]) for k, v in enumerate(made)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [
        (900, None, 1),
        (901, [], 1),
        (902, [0.5, None] * 8, 1),
        (903, [NAN] * 16, None),
        (904, [0.1] * 15 + [-INF], 2),
        (905, [0.1] * 3, 2),
    ]
    return spark.createDataFrame([(*row, "x", 1, 2) for row in vectors + odd], SCHEMA).repartition(5)


def whole(vectors, scale):
    return np.floor(np.array([v for _, v, _ in vectors], np.float32).astype(float) * scale).astype(np.int64)


def test_whitened_values_match_a_full_decomposition(table, vectors):
    x = whole(vectors, 256)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    rows = whitening.whiten(table).collect()
    assert len(rows) == 4 * len(vectors) and {r.n for r in rows} == {n}
    found = np.zeros((len(vectors), 4))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert r.explained == pytest.approx(values[r.component - 1] / np.cov(distinct.T, bias=True).trace(), rel=1e-9)
        assert r.identity_error < 1e-9
    expected = (x - sums / n) @ axes / np.sqrt(values)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)


@pytest.mark.parametrize("kind", ["spread", "one direction", "axes", "few values"])
def test_rank_one_updates_give_the_spectrum_of_the_sum(kind):
    random = np.random.default_rng(5)
    rows = {
        "spread": random.normal(size=(60, 12)),
        "one direction": np.repeat(random.integers(-5, 5, (40, 1)), 12, axis=1),
        "axes": np.eye(12)[random.integers(0, 12, 90)] * 7,
        "few values": random.integers(0, 2, (50, 12)),
    }[kind].astype(float)
    values, vectors = np.zeros(12), np.eye(12)
    for row in rows:
        values, vectors = whitening.add_rank_one(values, vectors, row)
    scale = np.abs(rows.T @ rows).max()
    assert np.allclose(vectors * values @ vectors.T, rows.T @ rows, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)


def test_codes_match_plain_rounds_of_assigning_and_averaging(table, vectors):
    x = whole(vectors, 4096)
    parts = [x[:, 2 * k : 2 * k + 2] for k in range(8)]
    books = [p[:16].copy() for p in parts]
    for round_ in range(7):
        distances = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]
        nearest = [d.argmin(axis=1) for d in distances]
        for p, b, a in zip(parts, books, nearest):
            for entry in np.unique(a) if round_ < 6 else []:
                b[entry] = p[a == entry].sum(axis=0) // np.count_nonzero(a == entry)
    rows, found = vector_codes.compress_vectors(table)
    assert all((f == b).all() for f, b in zip(found, books))
    codes, errors = np.stack(nearest, axis=1), sum(d.min(axis=1) for d in distances)
    expected = {k: (label, bytes(codes[k].tolist()).hex(), int(errors[k])) for k, _, label in vectors}
    assert {r.vec_id: (r.label, r.code, r.error) for r in rows.collect()} == expected


def test_very_large_entries(spark):
    """Sums that do not fit a long are null; other rows keep exact values."""
    rows = [(k, [float(k), 1e30 if k == 3 else 2.0], 0) for k in range(6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    codes = {r.vec_id: r.error for r in vector_codes.compress_vectors(table, parts=2, entries=1, rounds=0)[0].collect()}
    assert codes[3] is None and codes[2] == (2 * 4096) ** 2
    assert {r.deviation for r in whitening.whiten(table).collect()} == {None}


def test_tables_without_vectors_or_variance(table, spark):
    nothing = table.where("vec_id >= 900 and vec_id < 905")
    assert whitening.whiten(nothing).count() == 0
    assert vector_codes.compress_vectors(nothing)[0].count() == 0
    same = spark.createDataFrame([(k % 2, [0.5, 0.25], None) for k in range(4)], "vec_id long, embedding array<float>, label int")
    assert whitening.whiten(same).count() == 0
    assert {(r.code, r.error) for r in vector_codes.compress_vectors(same)[0].collect()} == {("0000", 0)}
