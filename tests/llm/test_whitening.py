"""Whitening against a full eigendecomposition, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from salescope.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string, n string"


def frame(spark, vectors):
    return spark.createDataFrame([(number, vector, "own", "own") for number, vector in enumerate(vectors)],
                                 SCHEMA).repartition(4)


@pytest.mark.parametrize("dimension, spread", [(3, 1.0), (48, 0.0), (48, 0.3)])
def test_equals_full_decomposition(spark, dimension, spread):
    random = np.random.default_rng(dimension)
    whole = random.normal(size=(400, dimension)) * np.exp(-spread * np.arange(dimension)) + 2
    rows = [list(map(float, row)) for row in whole] + [list(map(float, whole[0]))] * 50
    odd = [None, [], [None] * dimension, [math.nan] * dimension, [math.inf] * dimension, [1.0]]
    found = whitening.whiten(frame(spark, rows + odd)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.array(rows)).astype(int)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    kept = min(4, dimension)
    values, vectors, trace = values[::-1][:kept], vectors[:, ::-1][:, :kept], values.sum()
    expected = (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    got = found.whitened.to_numpy().reshape(len(rows), kept)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    # One sign per component, not per row.
    assert np.linalg.matrix_rank(np.round(np.sign(got * expected), 0)[np.abs(expected).min(axis=1) > 1e-3]) == 1
    assert np.allclose(found.explained.to_numpy()[:kept], values / trace, rtol=1e-9)
    assert found.identity_error.max() < 1e-9 and set(found.n) == {len(fit)}
    off = len(fit) * x - fit.sum(axis=0)
    assert [int(d) for d in found.deviation.to_numpy()[::kept]] == (off * off).sum(axis=1).tolist()


def test_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitening.whiten(frame(spark, vectors)).count() == 0
    line = whitening.whiten(frame(spark, [[float(i), 0.0] for i in range(5)])).toPandas()
    assert set(line.component) == {1} and math.isclose(line.explained[0], 1)


def test_small_tables_are_read_in_few_tasks(spark):
    """However many partitions the vectors were computed in."""
    fit = spark.range(0, 1000, 1, 40).selectExpr("array(id, -id) AS x")
    assert whitening.gathered(fit, 1000, 2).rdd.getNumPartitions() == 1
    assert whitening.gathered(fit, 3 * whitening.TASK_BYTES // 16, 2).rdd.getNumPartitions() == 3
    assert whitening.gathered(fit, 10 ** 9, 2).rdd.getNumPartitions() == 40
