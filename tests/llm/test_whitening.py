"""Whitening of embeddings, and the division of a matrix into components."""

import math

import numpy as np
import pytest

from lineforge.llm import spectral, whitening


def symmetric(n: int, rank: int) -> np.ndarray:
    a = np.random.default_rng(n).standard_normal((n, rank))
    return a @ a.T


MATRICES = [np.eye(5), np.zeros((3, 3)), np.array([[0.0, 1.0], [1.0, 0.0]]), np.diag([3.0, 3.0, 1.0, 0.0]), np.ones((6, 6)), symmetric(1, 1), symmetric(64, 64), symmetric(40, 7)]


@pytest.mark.parametrize("matrix", MATRICES, ids=range(len(MATRICES)))
def test_eigenvectors(matrix):
    values, vectors = spectral.eigen(matrix)
    size = max(1.0, np.linalg.norm(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size)


def test_whitened_rows_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((400, 20)) * np.linspace(0.5, 6, 20), 3).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), 0) for i in range(300)]
    odd = [(-1, None, 0), (-2, [1.0] * 19 + [None], 0), (-3, [math.nan] * 20, 0), (-4, [math.inf] * 20, 0), (-5, [], 0), (-6, [1.0] * 3, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int").repartition(4)
    got = whitening.whiten(df).toPandas()
    assert len(got) == 16 * len(rows)
    assert set(got["n"]) == {400}
    assert got["identity_error"].max() < 1e-9

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = apart / len(x) @ directions[:, :16] / np.sqrt(values[:16])
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()[: len(x)]
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-8)
    first = got[got["component"] == 1].set_index("vec_id")
    assert first["deviation"].loc[range(400)].tolist() == (apart**2).sum(axis=1).tolist()
    assert np.isclose(first["explained"].iloc[0], values[0] / values.sum())


def test_few_or_no_vectors(spark):
    def whiten(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()

    assert whiten([]) == []
    assert whiten([(1, None)]) == []
    # Two distinct vectors vary along one line only.
    two = whiten([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (None, [1.0, 1.0])])
    assert [(r["component"], None if r["whitened"] is None else abs(round(r["whitened"], 9))) for r in two] == [(1, 1.0), (2, None)] * 3
    assert {r["deviation"] for r in two} == {2 * 64**2}
    (one,) = whiten([(1, [2.0])])
    assert (one["n"], one["whitened"], one["deviation"], one["identity_error"]) == (1, None, 0, 0.0)
