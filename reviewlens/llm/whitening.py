"""Whitened leading components of embeddings, with eigenvalues found by spectrum slicing.

Entries are rounded to a grid: c becomes floor(64 * c) + 1,000,000, so sums are exact.  Every
distinct vector counts once in the fit.  Spark adds up the sums and the centred products over all
vectors; only the covariance matrix, whose size is set by the number of dimensions, reaches the driver.

There the LDL' pivots of the covariance less a shift tell how many eigenvalues lie above the shift.
Halving an interval by these counts isolates the i-th largest eigenvalue, Rayleigh quotient
iteration then finds it and its vector, and counts just above and below certify its number.

Rows are left out when their vector is null or empty, has a null, infinite or unrepresentable entry
(2^56 or more), or has another length than most vectors.  Repeated rows keep one result each.
Components without variance are left out, so a table of equal vectors, like an empty one, gives no
rows.  ``deviation`` is null where it doesn't fit a long.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.stages import shared_root

_EPS = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.astype(float)
    for i in range(len(a) - 2):
        x = a[i + 1:, i].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size > 0:
            x /= size
            a[i + 1:, i:] -= 2 * np.outer(x, x @ a[i + 1:, i:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ x, x)
    return np.diag(a).tolist(), (np.diag(a, 1) ** 2).tolist()


def count_above(reduced: tuple[list[float], list[float]], shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix."""
    diagonal, squares = reduced
    above, pivot = 0, 1.0
    for value, square in zip(diagonal, [0.0, *squares]):
        pivot = value - shift - square / pivot
        if pivot == 0:
            pivot = -_EPS * (abs(shift) + _EPS)
        above += pivot > 0
    return above


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as rows; those of no size are left out."""
    reduced, rng = tridiagonal(matrix), np.random.default_rng(1)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    close, values, vectors = 16 * len(matrix) * _EPS * scale, [], np.empty((0, len(matrix)))
    for number in range(1, min(k, len(matrix)) + 1):
        low, high = close, values[-1] + close if values else scale * 1.01
        if scale == 0 or count_above(reduced, low) < number:
            break
        alone = False
        while True:
            while high - low > close and not alone:
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(reduced, middle) >= number else (low, middle)
                alone = count_above(reduced, low) == number and count_above(reduced, high) == number - 1
            value, vector = _iterate(matrix, (low + high) / 2, vectors, rng)
            certain = count_above(reduced, value + close) < number <= count_above(reduced, value - close)
            if certain or high - low <= close:
                break
            # The iteration went to a neighbour: come closer first.
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(reduced, middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors found before."""
    scale = np.abs(matrix).sum(axis=1).max()
    vector, left = rng.standard_normal(len(matrix)), np.inf
    for step in range(30):
        shifted = matrix - shift * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + _EPS * scale * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - (found @ vector) @ found
            vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - quotient * vector)
        if error <= 4 * _EPS * scale or step > 4 and error >= left:
            break
        if step:  # the first steps keep the shift, to settle on its eigenvector
            shift = quotient
        left = error
    return quotient, vector


@dataclass
class Whitening:
    """Sizes and sums of the fit, its leading components, and how far they are from white on it."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Less the mean, whose whole part is subtracted exactly."""
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def grid_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, x): usable vectors on the grid of longs."""
    usable = rows.select("vec_id", F.col(vector).cast("array<double>").alias("_v")).filter(
        (F.size("_v") > 0) & F.forall("_v", lambda c: F.coalesce(F.abs(c) < float(1 << 56), F.lit(False))))
    width = usable.groupBy(F.size("_v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return usable.filter(F.size("_v") == (width["width"] if width else 0)).select(
        "vec_id", F.transform("_v", lambda c: F.floor(c * 64.0) + 1_000_000).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, products) -> dict[tuple[int, int], int | float]:
    """Sums over all vectors of the matrix that ``products`` makes of a block of them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products(_matrix(b)) for b in batches if b.num_rows)
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    kind = "long" if products is _halves else "double"
    parts = vectors.select("x").mapInArrow(partial, f"i long, j long, value {kind}")
    return {(r["i"], r["j"]): r["value"] for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}


def _halves(x: np.ndarray) -> np.ndarray:
    """Sums of the upper and lower 32 bits and the number of rows, none of which can overflow."""
    return np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), np.full(x.shape[1], len(x))])


def _square(sums: dict[tuple[int, int], float], n: int) -> np.ndarray:
    side = 1 + max(i for i, _ in sums)
    matrix = np.array([[sums[i, j] for j in range(side)] for i in range(side)]) / n
    return (matrix + matrix.T) / 2


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the distinct vectors of ``vectors`` (x); None when there are none."""
    spark = vectors.sparkSession
    folder = f"{shared_root(spark)}/vectors-{uuid.uuid4().hex}"
    vectors.select("x").distinct().write.parquet(folder)
    unique = spark.read.schema("x array<bigint>").parquet(folder)
    halves = _summed(unique, _halves)
    if not halves:
        return None
    width, n = len(halves) // 3, halves[2, 0]
    sums = [(halves[0, j] << 32) + halves[1, j] for j in range(width)]
    model = Whitening(n, sums, np.empty(0), np.empty((0, width)), 0.0)

    def spread(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    covariance = _square(_summed(unique, spread), n)
    values, found = leading_components(covariance, components)
    fitted = Whitening(n, sums, values, found, float(np.trace(covariance)))

    def white(x: np.ndarray) -> np.ndarray:
        whitened = fitted.whiten(x)
        return whitened.T @ whitened

    if len(values):
        fitted.identity_error = float(np.abs(_square(_summed(unique, white), n) - np.eye(len(values))).max())
    return fitted


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row per usable vector and component: its whitened value, and figures of the fit."""
    vectors = grid_vectors(rows, vector)
    model = fit(vectors, components)
    if model is None:
        vectors, model = vectors.limit(0), Whitening(1, [], np.empty(0), np.empty((0, 0)), 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.array([(s + (1 << 63)) % (1 << 64) - (1 << 63) for s in model.sums])
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                whitened = model.whiten(x)
                # Longs wrap around, so the sum of squares is exact whenever it fits one.
                exact = ((x * np.int64(model.n) - low) ** 2).sum(axis=1)
                fits = ((model.centred(x) * model.n) ** 2).sum(axis=1) < 2.0**63
                starts = np.arange(0, whitened.size + 1, max(1, whitened.shape[1]), dtype=np.int32)[:len(x) + 1]
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "deviation": pa.array(exact, mask=~fits),
                                       "whitened": pa.ListArray.from_arrays(starts, whitened.ravel())})

    if not len(model.values):
        vectors = vectors.limit(0)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    shares = F.array(*[F.lit(float(v / model.variance)) for v in model.values]).cast("array<double>")
    found = vectors.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
