import numpy as np
import pytest

from tessera.operators import cell_search


def brute_force(ids, vectors, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for i, own in enumerate(unit):
        score = np.round(unit @ own, 9)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        found |= {(ids[i], r + 1): (ids[j], pytest.approx(score[j], abs=1e-12)) for r, j in enumerate(order)}
    return found


@pytest.mark.parametrize("rows, group", [(500, 4096), (500, 20), (3, 4096), (1, 4096)])
def test_neighbours_equal_brute_force(spark, monkeypatch, rows, group):
    monkeypatch.setattr(cell_search, "ROWS", group)
    rng = np.random.default_rng(rows)
    centres = rng.normal(size=(20, 6)) * 3
    vectors = centres[rng.integers(0, 20, rows)] + rng.normal(size=(rows, 6)) * 0.2
    vectors[rows // 2:rows // 2 + 60] = vectors[0]               # equal vectors, and one twice as long
    vectors[-1] = 2 * vectors[0]
    ids = rng.permutation(rows * 3)[:rows]
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "track long, v array<double>")
    found = cell_search.exact_neighbours(cell_search.usable_vectors(df, "track", "v", 6).repartition(4), 5)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.rows.collect()} == brute_force(ids, vectors, 5)
    if rows == 500:
        assert found.searched < 0.3                              # far cells were left out


def test_unusable_vectors_are_left_out(spark):
    rows = [None, [0.0, 0.0], [1.0], [1.0, None], [float("nan"), 1.0], [1.0, float("inf")]]
    df = spark.createDataFrame(list(enumerate(rows)), "id long, v array<double>")
    vectors = cell_search.usable_vectors(df, "id", "v", 2)
    assert vectors.count() == 0 and cell_search.exact_neighbours(vectors).rows.count() == 0


def test_vectors_are_not_copied_for_the_cells_they_look_into(spark):
    rng = np.random.default_rng(3)                               # without clusters many cells are looked into
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))],
                               "id long, vector array<double>")
    found = cell_search.exact_neighbours(df, 5)
    assert found.searched > 0.2 and found.rows.count() == 1500
    assert "explode" not in found.rows._jdf.queryExecution().toString().lower()
