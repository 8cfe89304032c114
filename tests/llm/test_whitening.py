"""Whitening against numpy, exact polynomials against determinants."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from eventfold.llm.whitening import characteristic_polynomial, fit, largest_roots, polynomials_modulo, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def determinant(matrix: list[list[int]]) -> Fraction:
    rows, result = [[Fraction(c) for c in row] for row in matrix], Fraction(1)
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return Fraction(0)
        if pivot != k:
            rows[k], rows[pivot], result = rows[pivot], rows[k], -result
        result *= rows[k][k]
        for i in range(k + 1, len(rows)):
            factor = rows[i][k] / rows[k][k]
            rows[i] = [a - factor * b for a, b in zip(rows[i], rows[k], strict=True)]
    return result


def random_scatter(d: int, rank: int, seed: int, size: int = 1000) -> list[list[int]]:
    choose = random.Random(seed)
    rows = [[choose.randint(-size, size) * choose.randint(0, 1) for _ in range(d)] for _ in range(rank)]
    return [[sum(row[i] * row[j] for row in rows) for j in range(d)] for i in range(d)]


@pytest.mark.parametrize(("d", "rank"), [(1, 1), (2, 2), (5, 8), (7, 3), (9, 20)])
def test_polynomial_is_the_determinant(spark, d, rank):
    matrix = random_scatter(d, rank, seed=d)
    coefficients = characteristic_polynomial(spark, matrix)
    assert coefficients[d] == 1
    for x in range(-2, d):
        value = determinant([[(x if i == j else 0) - c for j, c in enumerate(row)] for i, row in enumerate(matrix)])
        assert value == sum(c * x ** k for k, c in enumerate(coefficients))


def test_polynomial_with_zero_pivots():
    matrix = [[0, 0, 1, 0], [0, 0, 0, 1], [1, 0, 0, 0], [0, 1, 0, 0]]  # (x * x - 1) squared
    assert polynomials_modulo(matrix, np.array([101, 2147483647])).tolist() == [[1, 0, 99, 0, 1], [1, 0, 2147483645, 0, 1]]


def test_repeated_and_close_roots():
    roots = [0, 3, 10**12, 10**12 + 1, 10**12 + 1]
    coefficients = [1]
    for root in roots:
        coefficients = [a - root * b for a, b in zip([0, *coefficients], [*coefficients, 0], strict=True)]
    assert largest_roots(coefficients, sum(roots), 5) == [r << 128 for r in sorted(roots, reverse=True)]


def check(rows: list[tuple], found, d: int) -> None:
    """Compare with numpy, up to the sign of each component."""
    vectors = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v in rows}
    fitted = np.unique(np.array([*vectors.values()]), axis=0)
    values, vectors_of = np.linalg.eigh(np.cov(fitted.T, bias=True).reshape(d, d))
    found = found.sort_values(["component", "vec_id"])
    for component, part in found.groupby("component"):
        e, v = values[-component], vectors_of[:, -component]
        want = np.array([(vectors[i] - fitted.mean(axis=0)) @ v / math.sqrt(e) for i in part.vec_id])
        assert min(abs(want - part.whitened).max(), abs(want + part.whitened).max()) < 1e-9
        assert part.explained.tolist() == pytest.approx([e / values.sum()] * len(part))
    n, sums = len(fitted), fitted.sum(axis=0)
    assert all(r.deviation == sum(int(n * x - s) ** 2 for x, s in zip(vectors[r.vec_id], sums, strict=True)) for r in found.itertuples())
    assert set(found.n) == {n} and found.identity_error.max() < 1e-12


def test_vectors_with_odd_rows(spark):
    choose = np.random.default_rng(2)
    good = [(i, choose.normal(size=6).astype(np.float32).tolist()) for i in range(300)]
    good += [(1000 + i, good[i][1]) for i in range(50)]  # repeated vectors count once
    odd = [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2003, [1.0] * 5 + [float("-inf")]), (2004, []), (2005, [1.0])]
    frame = spark.createDataFrame([(i, v, 0, "more") for i, v in good + odd], SCHEMA)
    found = whiten(frame).toPandas()
    assert len(found) == 4 * len(good)
    check(good, found, 6)


def test_equal_variances_have_orthogonal_components(spark):
    rows = [(i, [1.0 * (i == j) - 1.0 * (i == j + 3) for j in range(3)]) for i in range(6)]
    found = whiten(spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA)).toPandas()
    assert found.component.max() == 3 and found.identity_error.max() < 1e-12
    values = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.cov(values.T, bias=True) == pytest.approx(np.eye(3), abs=1e-12)


def test_huge_entries_are_exact(spark):
    rows = [(i, [x, 1.0]) for i, x in enumerate([2.0 ** 50, -(2.0 ** 49), 3.0])]
    frame = spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA)
    assert fit(whole_vectors(frame)).sums == [2 ** 58 - 2 ** 57 + 768, 768]
    assert {r.deviation for r in whiten(frame).collect()} == {None}


def test_tables_without_variance(spark):
    rows = [(i, [0.5, 0.25], 0, "") for i in range(5)]
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
