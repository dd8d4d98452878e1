"""Whitened embeddings against exact integer sums and a dense eigen-solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hackney.llm.embedding_whitening import principal_components, whiten, whitened_embeddings


def _plain(rows, components=8):
    """Expected rows by vector id and component; the sign of a component is free."""
    vectors = {i: v for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    whole = {i: [math.floor(1024 * c) + 100_000 for c in v] for i, v in vectors.items()}
    n = len(whole)
    sums = [sum(column) for column in zip(*whole.values())]
    deviation = {i: sum((n * x - s) ** 2 for x, s in zip(v, sums)) for i, v in whole.items()}
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in whole.values()])
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return n, deviation, dict(zip(whole, centred @ directions / np.sqrt(values))), values / np.trace(covariance)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_vectors_equal_those_of_a_dense_solver(spark, tables_root, table_set):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables_root}/{table_set}/embeddings.parquet").collect()]
    n, deviation, whitened, explained = _plain(rows)
    got = whitened_embeddings(spark, f"{tables_root}/{table_set}")
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    got = got.collect()
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    found = np.zeros((n, 8))
    place = {i: k for k, i in enumerate(whitened)}
    for r in got:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9
    expected = np.array(list(whitened.values()))
    signs = np.sign((found * expected).sum(axis=0))
    np.testing.assert_allclose(found * signs, expected, atol=1e-7)


def test_eigenvectors_of_a_badly_scaled_matrix():
    draw = np.random.default_rng(4)
    basis, _ = np.linalg.qr(draw.normal(size=(9, 9)))
    scales = 10.0 ** np.arange(4, -5, -1)
    values, directions = principal_components(basis * scales @ basis.T)
    np.testing.assert_allclose(values, scales, rtol=1e-6)
    np.testing.assert_allclose(np.abs(directions.T @ basis), np.eye(9), atol=1e-7)
    low_rank = draw.normal(size=(9, 3))
    values, directions = principal_components(low_rank @ low_rank.T)
    np.testing.assert_allclose(directions * values @ directions.T, low_rank @ low_rank.T, atol=1e-12)


def test_odd_vectors(spark):
    # made-up vectors: NULLs, non-finite, absurd, of another length, empty, repeated
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i % 5), float(i % 3), 1.0]) for i in range(30)]
    bad = [(90, None), (91, [1.0, None, 2.0]), (92, [nan, 1.0, 1.0]), (93, [inf, 1.0, 1.0]), (94, [1e300, 1.0, 1.0]), (95, [1.0]), (96, [])]
    schema = "vec_id long, embedding array<double>, vector string, n int"

    def table(rows):
        return spark.createDataFrame([(*r, "x", 1) for r in rows], schema).repartition(3)

    got = whiten(table(good + bad + good[:1])).collect()
    assert {r.n for r in got} == {31} and {r.component for r in got} == {1, 2}  # the third entry never varies
    assert len(got) == 62 and sum(r.explained for r in got) / 31 == pytest.approx(1.0)
    assert whiten(table(good[:1] * 4)).count() == 0
    assert whiten(table(bad[:4])).count() == 0
    assert whiten(table([])).count() == 0
