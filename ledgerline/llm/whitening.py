"""Whitening of embeddings: each vector's place along the main directions of variation, scaled to unit variance.

Vectors are scaled to whole numbers.  Means and covariance come from each distinct
vector once, so copies do not bend the result, and are summed in parallel; only
sums of fixed size reach the driver.  There, the leading eigenvectors of the
covariance are found by contour integration: counts of eigenvalues above a
number (Sylvester's law of inertia) bracket the wanted ones in intervals, the
resolvent integrated around an interval projects random vectors onto its
eigenvectors, and a Rayleigh-Ritz step separates these.  The step is repeated until
it stands still, and must then have found as many as the counts promise.

Vectors that are null, or hold a null or a number that is not finite, are left
out; so are empty ones, which have no directions.  Vectors of different length are
whitened each among their own.  Directions without variance cannot be scaled, so
there are fewer components than asked for if vectors vary in fewer directions, and
none for a single distinct vector.  Repeated rows are returned as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import checkpointed

COMPONENTS = 4
#: An entry c counts as floor(SCALE * c).
SCALE = 256

#: Points on the half circle around the wanted eigenvalues at which the resolvent is taken.
CONTOUR_POINTS = 8
MOST_REFINEMENTS = 40
#: Eigenvalues closer than this share of the largest possible one are found together.
CLOSE = 1e-6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one (Householder)."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            part = a[k + 1 :, k:]
            part -= np.outer(v, (2 / size) * (v @ part))
            part = a[k:, k + 1 :]
            part -= np.outer((2 / size) * (part @ v), v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, bound: float) -> int:
    """How many eigenvalues of the tridiagonal matrix exceed ``bound``: the positive pivots of its shifted factorisation."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    above, pivot = 0, 1.0
    for d, e in zip(diagonal.tolist(), [0.0, *off.tolist()], strict=True):
        pivot = d - bound - e * e / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def _eigenvalue(count: Callable[[float], int], k: int, low: float, high: float) -> float:
    """The kth largest eigenvalue, between the bounds, by halving."""
    while True:
        middle = (low + high) / 2
        if not low < middle < high:
            return low
        if count(middle) >= k:
            low = middle
        else:
            high = middle


def _projected(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """The vectors' parts along eigenvectors with eigenvalues inside the interval: the resolvent integrated around it."""
    centre, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(vectors)
    for t, weight in zip(*np.polynomial.legendre.leggauss(CONTOUR_POINTS), strict=True):
        turn = np.exp(0.5j * np.pi * (1 - t))
        solved = np.linalg.solve((centre + radius * turn) * np.eye(len(matrix)) - matrix, vectors.astype(complex))
        total += weight / 2 * (radius * turn * solved).real
    return total


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``expected`` eigenvalues of a symmetric matrix inside the interval, falling, and their unit eigenvectors."""
    width = min(len(matrix), expected + max(4, expected // 2))
    vectors = np.random.default_rng(5).standard_normal((len(matrix), width))
    best = np.inf
    for _ in range(MOST_REFINEMENTS):
        basis, _ = np.linalg.qr(_projected(matrix, vectors, low, high))
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0)
        if len(inside) == expected and error >= best / 2:
            return values[inside], vectors[:, inside]
        best = min(best, error) if len(inside) == expected else np.inf
    raise ArithmeticError(f"found {len(inside)} of {expected} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues that are not zero, falling, and their unit eigenvectors as columns.

    Each interval reaches half way to the next eigenvalue outside, so that its contour
    separates even close ones; eigenvalues too close for that share an interval.
    """
    diagonal, off = tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max(initial=0) * 1.01

    def count(bound: float) -> int:
        return count_above(diagonal, off, bound)

    k = min(k, count(reach * len(matrix) * np.finfo(float).eps)) if reach else 0
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    near = reach * CLOSE
    found, upper, done = [], reach + near, 0
    while done < k:
        first = last = _eigenvalue(count, done + 1, -reach, reach)
        until = done + 1
        while True:
            following = _eigenvalue(count, until + 1, -reach, last) if until < len(matrix) else last - reach
            if last - following > near:
                break
            last, until = following, until + 1
        gap = min(upper - first, last - following) / 2
        found.append(eigenpairs_between(matrix, last - gap, first + gap, until - done)[1])
        upper, done = last, until
    basis, _ = np.linalg.qr(np.hstack(found))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:k], (basis @ turned)[:, ::-1][:, :k]


def _rows(column: pa.Array) -> np.ndarray:
    """A column of lists of equal, positive length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], columns: int, kind: str) -> np.ndarray:
    """The sum over all rows of x of ``measure``, a matrix of so many columns: each task sends its own sum, and Spark adds these up."""
    arrow = pa.list_(pa.int64() if kind == "long" else pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_rows(b.column("x"))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), arrow)], names=["row", "parts"])

    rows = vectors.select("x").mapInArrow(run, f"row int, parts array<{kind}>")
    sums = F.array(*[F.sum(F.col("parts")[i]) for i in range(columns)])
    found = rows.groupBy("row").agg(sums.alias("sums")).collect()
    return np.array([r["sums"] for r in sorted(found, key=lambda r: r["row"])])


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """For each row, the sum over dimensions of (n * x - sum)^2, exact however large."""
    if len(x) and np.abs(x).max() >= 2**31 // x.shape[1]:
        x, sums = x.astype(object), sums.astype(object)
    squares, high, low = (x * x).sum(axis=1), x @ (sums >> 31), x @ (sums & (2**31 - 1))
    constant = sum(s * s for s in map(int, sums))
    return [n * n * int(q) - 2 * n * ((int(h) << 31) + int(r)) + constant for q, h, r in zip(squares, high, low, strict=True)]


def _whitened(vectors: DataFrame, fit: DataFrame, length: int, components: int) -> DataFrame:
    """The result for vectors of one length; ``fit`` holds each distinct one once."""
    sums = _summed(fit, lambda x: np.vstack([x.sum(axis=0), np.full(length, len(x))]), length, "long")
    sums, n = sums[0], int(sums[1, 0])
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(fit, products, length, "double") / n
    values, directions = leading_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)
    share = values / max(np.trace(covariance), np.finfo(float).tiny)

    def white_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = float(np.abs(_summed(fit, white_products, len(values), "double") / n - np.eye(len(values))).max()) if len(values) else 0.0
    k = len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x, m = _rows(batch.column("x")), batch.num_rows
            deviations = pa.array(squared_deviations(x, n, sums), pa.decimal128(38, 0))
            owners = pa.array(np.repeat(np.arange(m), k))
            columns = [batch.column("vec_id").take(owners), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                       deviations.take(owners), pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(share, m)), pa.array(np.full(m * k, error))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(run, f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector of ``embeddings`` (vec_id, embedding) and component, the leading one first.

    ``n`` is the number of distinct vectors, ``deviation`` the squared distance of n
    times the vector from the sum of all, ``explained`` the component's share of all
    variance and ``identity_error`` how far the covariance of the result is from
    the identity matrix.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    vectors = embeddings.filter(F.col("embedding").isNotNull() & usable).select("vec_id", x.alias("x"))
    fit = checkpointed(vectors.select("x").distinct())
    lengths = [r[0] for r in fit.select(F.size("x")).distinct().collect()]
    parts = [_whitened(vectors.filter(F.size("x") == n), fit.filter(F.size("x") == n), n, components) for n in sorted(lengths)]
    if parts:
        return reduce(DataFrame.unionByName, parts)
    return vectors.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("component", "int"), ("n", "long"), ("deviation", "decimal(38,0)"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))])


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's place along the four main directions of variation."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
