"""Whitening against numpy and exact integers. All vectors are made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest

from positra.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def table(spark, rows):
    return spark.createDataFrame([(k, v, "a column named like a result") for k, v in enumerate(rows)], SCHEMA)


def test_whitened_vectors_equal_numpy(spark):
    values = np.random.default_rng(1).normal(size=(300, 6)) * [3, 1, 1, 0.5, 0.2, 5]
    rows = values.astype(np.float32).tolist()
    odd = [None, [], [1.0, 2.0], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] * 6]
    found, model = whitening.whitened(table(spark, rows + odd + rows[:3]), components=4)
    x = np.floor(np.array(rows + rows[:3], np.float32).astype(float) * 64)
    n, centred = len(x), x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert model.n == n and model.variances == pytest.approx(variances[::-1][:4])
    assert model.explained == pytest.approx(variances[::-1][:4] / variances.sum())
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = sorted((r["vec_id"], r["deviation"], r["whitened"]) for r in found.collect())
    white = np.array([r[2] for r in got])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected * signs) and [r[0] for r in got] == [*range(300), 306, 307, 308]
    exact = ((n * x.astype(int) - x.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r[1]) for r in got] == exact.tolist()
    assert whitening.identity_error(found.withColumnRenamed("embedding", "vector"), model) < 1e-9


def test_large_entries_add_up_exactly(spark):
    rows = [[2.0**40, 1.0], [-(2.0**41), 3.0], [1.5, -(2.0**45)]]
    given = table(spark, rows).selectExpr("embedding AS vector")
    n, sums, products = whitening.scatter_sums(given, 2)
    whole = [[int(v * 64) for v in row] for row in rows]
    assert n == 3 and sums.tolist() == [sum(r[i] for r in whole) for i in range(2)]
    assert products.tolist() == [[sum(r[i] * r[j] for r in whole) for j in range(2)] for i in range(2)]


def test_equal_vectors_and_none(spark):
    for rows in ([], [[1.0, 2.0]] * 3, [None]):
        found, model = whitening.whitened(table(spark, rows))
        assert found.collect() == [] and len(model.variances) == 0


def test_polynomial_and_repeated_roots(spark):
    # Eigenvalues 3, 3 and 1.
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [-9, 15, -7, 1]
    roots = whitening.greatest_roots(polynomial, 3)
    assert roots == [(Fraction(3), 2), (Fraction(1), 1)]
    axes = whitening.components_of(spark, matrix, roots)
    assert np.allclose(axes.T @ axes, np.eye(3)) and np.allclose(matrix.astype(float) @ axes, axes * [3, 3, 1])


def test_nearly_equal_roots_are_told_apart(spark):
    # They differ in the 25th digit, which doubles can't show.
    matrix = np.array([[10**24, 1], [1, 10**24]], object)
    roots = whitening.greatest_roots(whitening.characteristic_polynomial(spark, matrix), 2)
    assert roots == [(Fraction(10**24 + 1), 1), (Fraction(10**24 - 1), 1)]
    axes = whitening.components_of(spark, matrix, roots)
    assert np.allclose(np.abs(axes), math.sqrt(0.5)) and axes[0, 0] * axes[1, 0] > 0 > axes[0, 1] * axes[1, 1]
