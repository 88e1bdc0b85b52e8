"""Whitening against a direct eigendecomposition, on small rows made up for the tests."""

import numpy as np
import pytest

from tessera.llm import embedding_whitening
from tessera.llm.spectra import Spectrum, rank_one_update


def vectors_of(spectrum):
    return spectrum.vectors @ np.diag(spectrum.values) @ spectrum.vectors.T


@pytest.mark.parametrize("kind", ["spread", "few directions", "equal variances", "equal rows"])
def test_batches_and_merges_give_the_scatter_matrix(kind):
    rng = np.random.default_rng(3)
    x = rng.integers(-500, 500, (400, 12)) * (1 + 9 * np.arange(12))
    if kind == "few directions":
        x[:, 3:] = x[:, :1]
    if kind == "equal variances":
        x = np.concatenate([np.eye(12, dtype=int) * 100, np.eye(12, dtype=int) * -100] * 9)
    if kind == "equal rows":
        x[:] = x[0]
    x += 100_000
    parts = [Spectrum.empty(12) for _ in range(3)]
    for i in range(0, len(x), 37):
        parts[i % 3].add_rows(x[i:i + 37])
    whole = parts[0]
    for part in parts[1:]:
        whole.merge(part)
    centred = x - x.mean(0)
    scatter = centred.T @ centred
    assert whole.n == len(x) and (whole.sums == x.sum(0)).all()
    assert np.abs(vectors_of(whole) - scatter).max() <= 1e-10 * max(np.abs(scatter).max(), 1)
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(12)).max() < 1e-10


def test_one_update_with_equal_and_untouched_eigenvalues():
    values, vectors = rank_one_update(np.array([0.0, 2.0, 2.0, 5.0]), np.eye(4), np.array([0, 3.0, 4.0, 0]))
    assert values == pytest.approx([0, 2, 5, 27])
    assert vectors @ np.diag(values) @ vectors.T == pytest.approx(
        np.diag([0, 2, 2, 5]) + np.outer([0, 3, 4, 0], [0, 3, 4, 0]))


def test_whitened_rows_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    good = rng.normal(size=(301, 10)) * np.linspace(0.1, 1, 10)
    rows = [(i, v.tolist(), i) for i, v in enumerate(good)] + [(300, good[300].tolist(), 0)]
    odd = [None, [], [None] * 10, [float("nan")] + [0.0] * 9, [float("-inf")] * 10]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>, component int").repartition(20)
    found = embedding_whitening.whiten(df).collect()
    x = np.floor(np.vstack([good, good[300:]]) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 8 * len(x)
    for r in found:
        k = -r.component
        assert abs(r.whitened) == pytest.approx(abs(centred[r.vec_id] @ axes[:, k]) / values[k] ** 0.5, abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-9
        assert r.deviation == ((len(x) * x[r.vec_id] - x.sum(0)) ** 2).sum() and r.n == len(x)


def test_rows_without_variance_and_odd_lengths(spark):
    rows = lambda *v: spark.createDataFrame([(i, list(x)) for i, x in enumerate(v)],
                                            "vec_id long, embedding array<float>")
    assert embedding_whitening.whiten(rows()).count() == 0
    assert embedding_whitening.whiten(rows([1.0, 2.0], [1.0, 2.0])).count() == 0
    assert embedding_whitening.whiten(rows([0.0, 0.0], [1.0, 1.0])).count() == 2
    with pytest.raises(ValueError):
        embedding_whitening.whiten(rows([1.0], [1.0, 2.0]))
