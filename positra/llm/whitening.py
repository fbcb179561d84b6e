"""Whitens vectors: rotates and scales them so that their components are uncorrelated and vary by one.

The principal components come from whole numbers, so they don't depend on the order of additions and are right to
the last digit even where two of them hardly differ:

1. Every entry is rounded down to 1/64. Spark adds up the products of the entries, exactly.
2. The characteristic polynomial of this scatter matrix is worked out modulo many primes, each by a reduction to Hessenberg
   form, in Spark tasks. Chinese remaindering gives its coefficients.
3. Its roots are real. Descartes' rule of signs then counts them exactly, which isolates them; bisection narrows them down.
4. Inverse iteration in high precision finds the null space that belongs to each root: the components.

Only sums and matrices of the vectors' length reach the driver. Steps 2 to 4 take time with the fourth power of that length,
which suits vectors of some hundred entries.

Defined results: vectors that are null, have null or non-finite entries or another length than most are left out; so are components
in which nothing varies, and with them all rows if all vectors are equal; scaled entries beyond 2**62 count as
that; repeated rows count each time; an empty table gives an empty result; other columns are kept, those named like a
result are replaced.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import count, islice
from math import gcd, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
STEP = 64  # parts of one that an entry is rounded down to
LIMB_BITS = 20  # products of two limbs add up exactly in doubles, over LIMB_ROWS rows
LIMB_ROWS = 4_096
ROOT_BITS = 80  # binary places of the roots
DIGITS = 80  # decimal digits of the inverse iteration


# ------------------------------------------------------------------ step 1: exact sums


def usable(vector: Column, size: int) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~bad, F.lit(False))


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Entries as whole multiples of 1/``STEP``, one row a vector."""
    values = np.asarray(vectors.flatten(), np.float64).reshape(-1, size)
    return np.clip(np.floor(values * STEP), -(2.0**62), 2.0**62).astype(np.int64)


def scatter_sums(rows: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of ``rows`` (vector), the sum of their entries and that of the entries' products, all exact."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = whole_numbers(batch["vector"], size)
            # A column of ones gives the number of rows and the plain sums as well.
            values = np.hstack([np.ones((len(values), 1), np.int64), values])
            for start in range(0, len(values), LIMB_ROWS):
                rest, limbs = values[start : start + LIMB_ROWS], []
                while np.abs(rest).max() >= 1 << LIMB_BITS:
                    limbs.append(rest & ((1 << LIMB_BITS) - 1))
                    rest = rest >> LIMB_BITS
                limbs = [part.astype(np.float64) for part in [*limbs, rest]]
                for i, a in enumerate(limbs):
                    for j, b in enumerate(limbs):
                        sums[i + j] = sums.get(i + j, 0) + (a.T @ b).astype(np.int64).astype(object)
        for limb, total in sums.items():
            i, j = np.triu_indices(size + 1)
            exact = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            limbs = pa.array(np.full(len(i), limb, np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), limbs, exact], ["i", "j", "limb", "value"])

    parts = rows.select("vector").mapInArrow(partial, "i int, j int, limb int, value decimal(38,0)")
    total = np.zeros((size + 1, size + 1), object)
    for i, j, limb, value in parts.groupBy("i", "j", "limb").agg(F.sum("value")).collect():
        total[i, j] += int(value) << (LIMB_BITS * limb)
        total[j, i] = total[i, j]
    return total[0, 0], total[0, 1:], total[1:, 1:]


# ------------------------------------------------------------------ step 2: characteristic polynomial


def primes() -> Iterator[int]:
    """Primes below 2**31, the greatest first; the product of two remainders fits a 64-bit integer."""
    for n in count(2**31 - 1, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases tell all primes of that size.
        if all(_passes(pow(base, odd, n), twos, n) for base in (2, 3, 5, 7)):
            yield n


def _passes(power: int, twos: int, n: int) -> bool:
    seen = [power]
    while len(seen) < twos:
        seen.append(seen[-1] ** 2 % n)
    return power == 1 or n - 1 in seen


def polynomials_modulo(matrix: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial of ``matrix``, one row for each prime, the constant one first."""
    size, every = len(matrix), np.arange(len(moduli))
    p2, p3 = moduli[:, None], moduli[:, None, None]
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in moduli])
    for j in range(size - 2):
        # Brings an entry other than zero below the diagonal and clears those under it, as a change of basis.
        pivot = j + 1 + np.argmax(h[:, j + 1 :, j] != 0, axis=1)
        for axis in (1, 2):
            swapped = h.swapaxes(1, axis)
            swapped[every, j + 1], swapped[every, pivot] = swapped[every, pivot].copy(), swapped[every, j + 1].copy()
        inverse = np.array([pow(int(a), int(p) - 2, int(p)) for a, p in zip(h[:, j + 1, j], moduli)])
        factors = h[:, j + 2 :, j] * inverse[:, None] % p2
        h[:, j + 2 :] = (h[:, j + 2 :] - factors[:, :, None] * h[:, j + 1, None, :] % p3) % p3
        h[:, :, j + 1] = (h[:, :, j + 1] + (h[:, :, j + 2 :] * factors[:, None, :] % p3).sum(axis=2)) % p2
    found = np.zeros((size + 1, len(moduli), size + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        below = np.ones(len(moduli), np.int64)
        for i in range(k, -1, -1):
            found[k + 1] = (found[k + 1] - (h[:, i, k] * below % moduli)[:, None] * found[i] % p2) % p2
            below = below * h[:, i, i - 1] % moduli if i else below
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a matrix of integers without negative roots, the constant one first."""
    size = len(matrix)
    # The absolute coefficients add up to the product of 1 + root, which is greatest if all roots are equal.
    bits = size * log2(1 + int(np.trace(matrix)) / size) + 2
    moduli = list(islice(primes(), int(bits / 30.9) + 1))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = polynomials_modulo(matrix, batch["p"].to_numpy())
            yield pd.DataFrame({"p": batch["p"], "rest": list(rows)})

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    given = spark.createDataFrame(pd.DataFrame({"p": moduli})).repartition(tasks)
    product = 1
    for p in moduli:
        product *= p
    out = [0] * (size + 1)
    for p, rest in given.mapInPandas(reduce, "p long, rest array<long>").collect():
        unit = product // p * pow(product // p, -1, p)
        out = [(c + unit * r) % product for c, r in zip(out, rest)]
    return [c - product if 2 * c > product else c for c in out]


# ------------------------------------------------------------------ step 3: roots


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are greater than ``x``, by the signs of the polynomial moved there; exact if all roots are real."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += x * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def greatest_roots(polynomial: list[int], wanted: int) -> list[tuple[Fraction, int]]:
    """The greatest roots above zero and how often each occurs, exact to ``ROOT_BITS`` binary places. All roots must be real."""
    degree = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * (degree - k)) for k, c in enumerate(polynomial)]
    top = 1 - scaled[degree - 1]  # more than the sum of the roots
    todo, found = [(0, top, roots_above(scaled, 0), 0)], []
    while todo and sum(n for _, n in found) < wanted:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            low, high = _narrowed(scaled, low, high, above_low)
        if high - low == 1:
            found.append((Fraction(high, 1 << ROOT_BITS), above_low - above_high))
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _narrowed(polynomial: list[int], low: int, high: int, above_low: int) -> tuple[int, int]:
    """Bisects an interval with a single root; the polynomial's sign tells on which side it lies."""
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in reversed(polynomial):
            value = value * middle + c
        if value and (value < 0) == (above_low % 2 == 1):
            low = middle
        else:
            high = middle
    return low, high


# ------------------------------------------------------------------ step 4: components


def null_space(matrix: np.ndarray, root: Fraction, dimensions: int) -> np.ndarray:
    """Orthonormal vectors that ``matrix`` only stretches, by ``root``: one a row."""
    size, rng = len(matrix), random.Random(0)
    with localcontext() as context:
        context.prec = DIGITS
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        tiny = (1 + abs(a).max()) * Decimal(10) ** (-DIGITS // 2 - 10)
        a[np.diag_indices(size)] -= Decimal(root.numerator) / root.denominator
        b = np.array([[Decimal(rng.randint(-1000, 1000)) for _ in range(dimensions)] for _ in range(size)], object)
        order = list(range(size))
        for k in range(size):
            pivot = k + int(np.argmax(abs(a[k:, k])))
            a[[k, pivot]], order[k], order[pivot] = a[[pivot, k]], order[pivot], order[k]
            # The matrix is singular but for rounding, and its inverse is all the better for it.
            a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        for _ in range(3):
            b = b[order]
            for k in range(size):
                b[k] -= a[k, :k] @ b[:k] if k else 0
            for k in reversed(range(size)):
                b[k] = (b[k] - (a[k, k + 1 :] @ b[k + 1 :] if k + 1 < size else 0)) / a[k, k]
            for j in range(dimensions):
                for i in range(j):
                    b[:, j] -= (b[:, i] @ b[:, j]) * b[:, i]
                b[:, j] /= (b[:, j] @ b[:, j]).sqrt()
        return b.T.astype(np.float64)


def components_of(spark: SparkSession, matrix: np.ndarray, roots: list[tuple[Fraction, int]]) -> np.ndarray:
    """The null spaces of all ``roots``, one component a column. Each root is a task's work of its own."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            axes = [null_space(matrix, *roots[k]).ravel() for k in batch["id"]]
            yield pd.DataFrame({"id": batch["id"], "axes": axes})

    given = spark.range(0, len(roots), 1, min(len(roots), spark.sparkContext.defaultParallelism))
    found = sorted(given.mapInPandas(solve, "id long, axes array<double>").collect())
    return np.concatenate([np.reshape(axes, (-1, len(matrix))) for _, axes in found]).T


# ------------------------------------------------------------------ the whole


@dataclass
class Whitening:
    """``axes`` has one component a column, ``variances`` that of each in units of 1/``STEP`` squared."""

    size: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: pa.Array) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, exact."""
        values, largest = whole_numbers(vectors, self.size), 1 << 62
        if self.n * int(np.abs(values).max(initial=0)) + max(map(abs, self.sums)) >= largest:
            return values.astype(object) * self.n - self.sums
        return values * self.n - self.sums.astype(np.int64)

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        return deviations.astype(np.float64) / self.n @ self.axes / np.sqrt(self.variances)


def fitted(rows: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of all ``rows`` (vector), which have ``size`` entries each."""
    n, sums, products = scatter_sums(rows, size)
    scatter = n * products - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(size, n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    # A common factor only lengthens the numbers.
    common = gcd(*[int(v) for v in scatter.flat])
    matrix = scatter // common
    roots = greatest_roots(characteristic_polynomial(rows.sparkSession, matrix), components)
    axes = components_of(rows.sparkSession, matrix, roots)[:, :components]
    values = [root * common for root, times in roots for _ in range(times)][:components]
    variances, explained = ([float(v / whole) for v in values] for whole in (n * n, trace))
    return Whitening(size, n, sums, axes, np.array(variances), np.array(explained))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``rows`` (vector) is from the identity matrix at most."""
    k = model.axes.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            white = model.apply(model.deviations(batch["vector"]))
            total += np.vstack([white.sum(axis=0), white.T @ white])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel().astype(np.int32)), pa.array(j.ravel().astype(np.int32)), pa.array(total.ravel())], ["i", "j", "value"])

    total = np.zeros((k + 1, k))
    for i, j, value in rows.select("vector").mapInArrow(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value / model.n
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(k)).max())


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """``vectors`` with ``deviation`` and ``whitened``, and how they were whitened. ``deviation`` is the squared distance from the mean,
    in units of 1/``STEP`` times the number of vectors; it is null beyond 38 digits."""
    vector = F.col(column)
    sizes = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    rows = vectors.filter(usable(vector, size))
    model = fitted(rows.select(vector.alias("vector")), size, components)
    if not len(model.variances):
        rows = rows.limit(0)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def white(batch: pa.Array) -> pa.Array:
        deviations = model.deviations(batch)
        exact = deviations if np.abs(deviations).max(initial=0) < 2**62 / 2**31 / size else deviations.astype(object)
        squares = [int(v) for v in (exact * exact).sum(axis=1)]
        squares = pa.array([Decimal(v) if v < 10**38 else None for v in squares], pa.decimal128(38, 0))
        flat = model.apply(deviations)
        lists = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32), pa.array(flat.ravel()))
        return pa.StructArray.from_arrays([squares, lists], ["deviation", "whitened"])

    names = ("deviation", "whitened")
    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in names]
    return rows.select(*kept, white(vector).alias("_white")).select(*kept, *[F.col("_white")[c].alias(c) for c in names]), model


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of the table, whitened: one row for each vector and component."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    rows, model = whitened(vectors)
    error = identity_error(vectors.filter(usable(F.col("embedding"), model.size)).select(F.col("embedding").alias("vector")), model) if len(model.variances) else None
    each = rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist() or [0.0]), F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
