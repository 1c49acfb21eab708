import math

import numpy as np
import pytest

from hourtally.llm.eigen import count_above, leading_eigenpairs
from hourtally.llm.queries import whitened_embeddings
from hourtally.llm.whitening import fit_whitening


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 20), [5.0] * 8 + [1.0] * 12, [5, 5 - 1e-9, 5 - 2e-9] + [1.0] * 17, [1e6, 1, 1e-3] + [0.0] * 17, 2.0 ** -np.arange(20)])
def test_eigenpairs_of_known_spectra(values):
    """Even spread, equal, nearly equal, missing and fast falling eigenvalues."""
    values = np.array(values, dtype=float)
    q = np.linalg.qr(np.random.default_rng(4).standard_normal((20, 20)))[0]
    matrix = (q * values) @ q.T
    got, vectors = leading_eigenpairs(matrix, 8)
    k = min(8, int((values > 1e-12 * values.max()).sum()))
    assert np.allclose(got, np.sort(values)[::-1][:k], rtol=0, atol=1e-14 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-14 * values.max()
    assert [count_above(matrix, s) for s in (values.max() * 1.01, -1.0)] == [0, 20]


def test_query_matches_dense_decomposition(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    x = np.floor(np.array([r.embedding for r in rows]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])
    at = {r.vec_id: i for i, r in enumerate(rows)}
    got, shares = np.zeros_like(expected), set()
    for r in whitened_embeddings(spark, sf001).collect():
        got[at[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((n * x[at[r.vec_id]] - sums) ** 2).sum() and r.identity_error < 1e-10
        shares.add((r.component, r.explained))
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose([s for _, s in sorted(shares)], values[:16] / values.sum(), rtol=1e-12)


def test_odd_vectors(spark):
    """Unusable vectors get no row; repeated rows count once in the fit and each get their own."""
    good = [(1, [0.0, 1.0], 7), (1, [0.0, 1.0], 7), (None, [1.0, 0.0], 7), (3, [2.0, 5.0], 7)]
    bad = [(4, None, 7), (5, [], 7), (6, [None, 1.0], 7), (7, [math.nan, 1.0], 7), (8, [math.inf, 1.0], 7), (9, [1e300, 1.0], 7)]
    df = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, deviation int")
    model = fit_whitening(df)
    out = model.apply(df).collect()
    assert model.n == 3 and sorted(r.id or 0 for r in out) == [0, 1, 1, 3] and {len(r.whitened) for r in out} == {2}
    alike = df.where("vec_id = 1")
    assert fit_whitening(alike).apply(alike).count() == 0  # one vector has no variance
    assert fit_whitening(df.limit(0)).apply(df).count() == 0
    with pytest.raises(ValueError, match="1 to 2 entries"):
        fit_whitening(df.union(spark.createDataFrame([(10, [1.0], 7)], df.schema)))


def test_large_entries_stay_exact(spark):
    vectors = [[1e9 + i, -3e9 * i] for i in range(5)]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x)]
    got = {r.id: int(r.deviation) for r in fit_whitening(df).apply(df).collect()}
    assert got == {i: sum((5 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
