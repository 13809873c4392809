"""Whitening against the eigenvectors of numpy, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from muletrace.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, x string, deviation string"


def table(spark, vectors):
    """Vectors with extra columns that are named like the operator's own."""
    return spark.createDataFrame([(i, v, "other", "other", "other") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize(
    "values",
    [[1.0, 2.0, 3.0], [5.0, 5.0, 1.0, 1.0, 0.0], [4.0] * 6, [1e9, 1.0, 1e-6], list(range(1, 41)), [0.0, 0.0], [3.0]],
)
def test_subspaces_split_into_eigenvectors(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]
    for basis in np.eye(size), turn:
        matrix = basis @ np.diag(values) @ basis.T
        found, vectors = whitening.principal_components(matrix)
        largest = max(values) or 1.0
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * largest)
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * largest * size


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(7)
    sound = (rng.standard_normal((200, 12)) * np.linspace(0.2, 2, 12)).astype(np.float32)
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1e30] * 12, [1.0, 2.0]]
    copies = [sound[0]] * 150
    found = whitening.whiten(table(spark, [v.tolist() for v in [*sound, *copies]] + odd), components=5)
    rows = found.toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 350 * 5 and set(rows["n"]) == {200}

    x = np.floor(64 * np.vstack([sound, copies]).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - fit.mean(axis=0)) @ vectors[:, :5] / np.sqrt(values[:5])
    got = rows["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(rows["explained"][:5], values[:5] / values.sum())
    assert rows["identity_error"].max() < 1e-9
    sums = fit.sum(axis=0).tolist()
    exact = [sum((200 * a - s) ** 2 for a, s in zip(row, sums, strict=True)) for row in x.tolist()]
    assert rows["deviation"].to_numpy().reshape(-1, 5)[:, 0].tolist() == exact


@pytest.mark.parametrize(("vectors", "rows"), [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 2)])
def test_components_without_variance_are_left_out(spark, vectors, rows):
    assert whitening.whiten(table(spark, vectors)).count() == rows


def test_deviation_beyond_a_long_is_null(spark):
    found = whitening.whiten(table(spark, [[1e12, 0.0], [-1e12, 1.0], [0.0, 0.5]]), components=1)
    assert [r["deviation"] for r in found.orderBy("vec_id").collect()][:2] == [None, None]
