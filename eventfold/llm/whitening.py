"""Whitening of embeddings from an exact characteristic polynomial.

Entries are rounded down to whole multiples of 1/256, so the scatter matrix of all distinct
vectors consists of integers. Spark tasks sum it up, then work out its characteristic
polynomial modulo many primes, each by Hessenberg reduction. Chinese remaindering gives the
true coefficients. All roots are real, so counting sign changes isolates the largest ones to
any precision, and inverse iteration near each root gives its component. The driver holds
matrices of the vectors' dimension only. The work grows with its third power, which suits
vectors of up to some hundred entries.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import isqrt, prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 256  # of an entry between two whole numbers
COMPONENTS = 4
#: Binary places to which roots are isolated, and decimal digits of the work on components.
PLACES, DIGITS = 128, 120
PRIMES_PER_TASK = 16
_LIMB = 20  # bits of a factor, so that the products of 8192 rows are exact as doubles
_DIGIT = 40  # bits of the parts in which Spark adds large integers
_ROWS = 8192


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: usable vectors in whole steps.

    Vectors that are null or empty, or hold null, NaN or infinite entries are dropped.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return embeddings.where(usable & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))


def _matrices(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices of at most ``_ROWS`` rows, one length each."""
    lengths = np.diff(column.offsets.to_numpy())
    for length in np.unique(lengths):
        rows = column.filter(pa.array(lengths == length)).flatten().to_numpy().reshape(-1, length)
        yield from (rows[i:i + _ROWS] for i in range(0, len(rows), _ROWS))


def _cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python integers, exact for entries of any size."""
    limbs, rest = [], rows
    while rest.any():
        low = ((rest + (1 << _LIMB - 1)) & (1 << _LIMB) - 1) - (1 << _LIMB - 1)
        limbs.append(low.astype(float))
        rest = (rest >> _LIMB) + (low < 0)
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << _LIMB * (i + j)
    return total


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Sums of cross products of (1, x) over a partition, in parts that a long can hold."""
    totals: dict[int, np.ndarray] = defaultdict(int)
    for batch in batches:
        for rows in _matrices(batch.column(0)):
            totals[rows.shape[1]] += _cross_products(np.insert(rows, 0, 1, axis=1))
    parts = []
    for length, total in totals.items():
        for i, j in zip(*np.triu_indices(length + 1), strict=True):
            value, place = int(total[i, j]), 0
            while value not in (0, -1):
                parts.append((length, i, j, place, value & (1 << _DIGIT) - 1))
                value, place = value >> _DIGIT, place + 1
            parts.append((length, i, j, place, value))
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*parts)], ["d", "i", "j", "place", "part"])


@dataclass(frozen=True)
class Whitening:
    """Number and sum of the distinct vectors, and what turns a vector into whitened values."""

    n: int
    sums: list[int]
    #: For each component a column of factors for ``n * x - sums``.
    factors: np.ndarray
    explained: list[float]
    identity_error: float


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors ``x``; None without vectors.

    Of vectors with different lengths the most frequent length counts, the greater if tied.
    There are no components without variance, so equal vectors have none. A component's
    largest entry is positive.
    """
    summed = (vectors.select("x").distinct().mapInArrow(_sums, "d long, i long, j long, place long, part long")
              .groupBy("d", "i", "j", "place").agg(F.sum("part").alias("part")))
    totals: dict[int, dict[tuple[int, int], int]] = defaultdict(lambda: defaultdict(int))
    for d, i, j, place, part in summed.collect():  # d * d / 2 entries
        totals[d][i, j] += part << _DIGIT * place
    if not totals:
        return None
    d = max(totals, key=lambda length: (totals[length][0, 0], length))
    total = totals[d]
    n, sums = total[0, 0], [total[0, i] for i in range(1, d + 1)]
    scatter = [[n * total[min(i, j), max(i, j)] - sums[i - 1] * sums[j - 1] for j in range(1, d + 1)]
               for i in range(1, d + 1)]
    trace = sum(scatter[i][i] for i in range(d))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), trace, min(components, d)) if trace else []
    roots = [root for root in roots if root > 1]
    with localcontext(prec=DIGITS):
        scale = Decimal(2) ** PLACES
        found = _components(scatter, [root / scale for root in map(Decimal, roots)])
        factors = np.array([[float(c / (root / scale).sqrt()) for c in v] for v, root in zip(found, map(Decimal, roots), strict=True)])
        factors = factors.reshape(-1, d).T
        exact = np.array([[Decimal(float(c)) for c in row] for row in factors], object).reshape(d, -1)
        covariance = exact.T @ np.array(scatter, object) @ exact if roots else np.zeros((0, 0))
        error = max((abs(float(c - (i == j))) for (i, j), c in np.ndenumerate(covariance)), default=0.0)
        return Whitening(n, sums, factors, [float(root / scale / trace) for root in map(Decimal, roots)], error)


def _primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2**31."""
    width, end = 64 * count + 1024, 1 << 31  # about one number in 21 is a prime here
    small, there = np.ones(isqrt(end) + 1, bool), np.ones(width, bool)
    for p in range(2, len(small)):
        if small[p]:
            small[p * p::p] = False
            there[-(end - width) % p::p] = False
    return (np.flatnonzero(there)[::-1][:count] + end - width).tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of ``det(x - matrix)``, constant first, of a matrix without negative eigenvalues."""
    d = len(matrix)
    bound = (sum(matrix[i][i] for i in range(d)) // d + 2) ** d  # of the sum of all coefficients without signs
    primes = _primes(bound.bit_length() // 30 + 2)
    tasks = -(-len(primes) // PRIMES_PER_TASK)

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), PRIMES_PER_TASK):
                p = batch.p.to_numpy()[i:i + PRIMES_PER_TASK]
                yield pd.DataFrame({"p": p, "coefficients": [*polynomials_modulo(matrix, p)]})

    frame = spark.range(len(primes), numPartitions=tasks).select(F.element_at(F.lit(primes), (F.col("id") + 1).cast("int")).alias("p"))
    found = frame.mapInPandas(remainders, "p long, coefficients array<long>").collect()
    modulus, coefficients = prod(primes), [0] * (d + 1)
    for p, rests in found:
        weight = modulus // p * pow(modulus // p, -1, p)
        coefficients = [c + weight * rest for c, rest in zip(coefficients, rests, strict=True)]
    return [(c + modulus // 2) % modulus - modulus // 2 for c in coefficients]


def polynomials_modulo(matrix: list[list[int]], primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial modulo each prime below 2**31, all worked out side by side."""
    d, each = len(matrix), np.arange(len(primes))
    p1, p2 = primes[:, None], primes[:, None, None]
    h = np.array([[[c % p for c in row] for row in matrix] for p in primes.tolist()], np.int64)
    for k in range(d - 2):
        # Clear column k below its subdiagonal entry, which must not be zero for that.
        pivot = (h[:, k + 1:, k] != 0).argmax(axis=1) + k + 1
        h[each, k + 1], h[each, pivot] = h[each, pivot], h[each, k + 1].copy()
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, k + 1].copy()
        inverse = np.array([pow(v, p - 2, p) for v, p in zip(h[:, k + 1, k].tolist(), primes.tolist(), strict=True)])
        factor = h[:, k + 2:, k] * inverse[:, None] % p1
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p2).sum(axis=2)) % p1
    # Polynomial k belongs to the leading k rows and columns, and follows from those before it.
    found = np.zeros((len(primes), d + 1, d + 1), np.int64)
    found[:, 0, 0] = 1
    below = np.ones((len(primes), 0), np.int64)  # products of subdiagonal entries down to row k
    for k in range(d):
        if k:
            below = np.concatenate([below, np.ones((len(primes), 1), np.int64)], axis=1) * h[:, k, k - 1, None] % p1
        factor = np.concatenate([h[:, :k, k] * below % p1, h[:, k, k, None]], axis=1)
        found[:, k + 1, 1:] = found[:, k, :-1]
        found[:, k + 1] = (found[:, k + 1] - (found[:, :k + 1] * factor[:, :, None] % p2).sum(axis=1)) % p1
    return found[:, d]


def largest_roots(coefficients: list[int], bound: int, count: int) -> list[int]:
    """The largest roots in steps of ``2**-PLACES``, rounded up, repeated ones repeatedly.

    All roots must be real and between 0 and ``bound``. Then the number of roots above a point
    equals the number of sign changes in the coefficients as seen from there.
    """
    d = len(coefficients) - 1
    scaled = [c << PLACES * (d - i) for i, c in enumerate(coefficients)]

    def above(point: int) -> int:
        moved = scaled.copy()
        for i in range(d):
            for j in range(d - 1, i - 1, -1):
                moved[j] += point * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    roots, most = [], bound << PLACES
    for k in range(1, count + 1):
        low, high = -1, most
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if above(middle) < k else (middle, high)
        roots.append(high)
        most = high
    return roots


def _components(matrix: list[list[int]], roots: list[Decimal]) -> list[np.ndarray]:
    """A unit vector for each root, from the null space of ``matrix - root``; those of equal roots are orthogonal."""
    found: list[np.ndarray] = []
    d = len(matrix)
    for root in roots:
        a = np.array([[Decimal(c) - (root if i == j else 0) for j, c in enumerate(row)] for i, row in enumerate(matrix)], object)
        order = np.arange(d)
        for k in range(d):  # factors of a, in its place
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            a[k, k] = a[k, k] or Decimal(10) ** (-DIGITS // 2)
            a[k + 1:, k] = a[k + 1:, k] / a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        v = np.array([Decimal(1) / (i + 2 + len(found)) for i in range(d)], object)
        for _ in range(4):
            v = _unit(v, found)[order]
            for k in range(1, d):
                v[k] -= a[k, :k] @ v[:k]
            for k in reversed(range(d)):
                v[k] = (v[k] - a[k, k + 1:] @ v[k + 1:]) / a[k, k]
        v = _unit(v, found)
        found.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    return found


def _unit(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    v = v / max(np.abs(v))
    for other in others:
        v = v - (v @ other) * other
    return v / (v @ v).sqrt()


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Up to ``components`` whitened values of every usable vector, one row each.

    ``deviation`` is the squared distance of ``n * x`` from the sum of the ``n`` distinct
    vectors, null where it exceeds a long. ``explained`` is the component's share of the
    variance, and ``identity_error`` tells how far the whitened values' covariance is from the
    identity at most. Repeated rows get a result each, rows of another length than the fitted
    one none. Other columns are ignored; an empty table gives an empty one.
    """
    vectors = whole_vectors(embeddings)
    made = fit(vectors, components)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if made is None or not made.explained:
        return embeddings.sparkSession.createDataFrame([], schema)
    kept = len(made.explained)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.array(batch.column(1).flatten().to_numpy()).reshape(len(batch), -1)
            distance, deviation = _deviations(whole, made)
            columns = [batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), kept))),
                       pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(batch))),
                       pa.array(np.full(len(batch) * kept, made.n)),
                       pa.array([x for x in deviation for _ in range(kept)], pa.int64()),
                       pa.array((distance @ made.factors).ravel()),
                       pa.array(np.tile(made.explained, len(batch))),
                       pa.array(np.full(len(batch) * kept, made.identity_error))]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in schema.split(", ")])

    return vectors.where(F.size("x") == len(made.sums)).mapInArrow(rows, schema)


def _deviations(whole: np.ndarray, made: Whitening) -> tuple[np.ndarray, list[int | None]]:
    """``n * x - sums`` of each row as doubles, and its exact squared length if a long can hold it."""
    largest = made.n * int(np.abs(whole.astype(float)).max(initial=0)) + max(map(abs, made.sums))
    if largest ** 2 * whole.shape[1] < 1 << 62:
        distance = whole * made.n - np.array(made.sums)
        return distance.astype(float), (distance * distance).sum(axis=1).tolist()
    distance = whole.astype(object) * made.n - np.array(made.sums, object)
    squares = (distance * distance).sum(axis=1).tolist()
    return distance.astype(float), [x if x < 1 << 63 else None for x in squares]


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whitened values of the embeddings table."""
    return whiten(spark.read.parquet(os.path.join(base_dir, "embeddings.parquet")))


__all__ = ["Whitening", "characteristic_polynomial", "fit", "largest_roots", "whiten", "whitened_embeddings", "whole_vectors"]
