"""Whitening of embeddings: projections on their main directions, each with variance 1.

Spark sums up means and centred products in its tasks, one small matrix per task.  The covariance has one row
per dimension, so its eigenvectors are found on the driver: Householder reflections make it tridiagonal, Sturm
counts locate the leading eigenvalues, inverse iteration gives their vectors.  The projection then goes to all rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import work_path

STEPS = 256  # a unit of an embedding is cut into so many steps
COMPONENTS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    a, reflections = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        p = a[k + 1 :, k + 1 :] @ v
        w = 2 * (p - (v @ p) * v)
        a[k + 1 :, k + 1 :] -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * (v @ a[k + 1 :, k]) * v
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The signs of the pivots of T - x tell how many eigenvalues are smaller than x.
    """
    radius = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low, high = np.full(count, (diagonal - radius).min()), np.full(count, (diagonal + radius).max())
    tiny = max(np.abs(diagonal).max(), radius.max()) * np.finfo(float).eps ** 2 + np.finfo(float).tiny
    smaller = len(diagonal) - 1 - np.arange(count)  # than the eigenvalue wanted
    for _ in range(120):
        middle = (low + high) / 2
        pivot, below = np.ones(count), np.zeros(count, dtype=int)
        for i, d in enumerate(diagonal):
            pivot = d - middle - (beside[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below <= smaller, middle, low), np.where(below <= smaller, high, middle)
        if ((middle == low) | (middle == high)).all() and (high - low <= np.spacing(np.abs(middle)) * 2).all():
            break
    return (low + high) / 2


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # the pivot and the two entries behind it
    x = right.copy()
    now = np.array([diagonal[0] - shift, beside[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([beside[i], diagonal[i + 1] - shift, beside[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(now[0]) < tiny:
            now[0] = tiny
        factor = below[0] / now[0]
        rows[i], x[i + 1] = now, x[i + 1] - factor * x[i]
        now = np.array([below[1] - factor * now[1], below[2] - factor * now[2], 0.0])
    rows[-1] = now if abs(now[0]) >= tiny else [tiny, 0, 0]
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - (rows[i, 1] * x[i + 1] if i + 1 < n else 0) - (rows[i, 2] * x[i + 2] if i + 2 < n else 0)) / rows[i, 0]
    return x


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues, falling, and unit eigenvectors (one per column) of a covariance.

    Directions without variance are left out.  Vectors of eigenvalues that lie close together are made orthogonal.
    """
    n = len(matrix)
    scale = np.abs(matrix).max() if n else 0
    if not scale:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, beside, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, min(count, n))
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    values = values[values > n * np.finfo(float).eps * norm]
    draw, found = np.random.default_rng(0), []
    for i, value in enumerate(values):
        close = [v for v, other in zip(found, values) if other - value < 1e-3 * norm]
        x = draw.normal(size=n)
        for _ in range(5):
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x), np.finfo(float).eps * norm)
            for _ in range(2):
                for v in close:
                    x = x - (v @ x) * v
        found.append(x / np.linalg.norm(x))
    vectors = np.array(found).T.reshape(n, len(values))
    for k, v in reversed(list(enumerate(reflections))):
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values * scale, vectors


def steps(vector: str) -> Column:
    """The vector in whole steps; null if it is null or holds a null, NaN or infinite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sum_over_rows(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part(matrix of a batch)``, a small matrix, over all rows; one such matrix leaves each task."""

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                sums = part(_matrix(batch.column("x"), width))
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], names=["line", "sums"])

    lines = rows.select("x").mapInArrow(add, f"line int, sums array<{kind}>").select("line", F.posexplode("sums").alias("place", "value"))
    sums = lines.groupBy("line", "place").agg(F.sum("value").alias("value")).orderBy("line", "place").toPandas()
    return sums["value"].to_numpy().reshape(sums["line"].iloc[-1] + 1, -1)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n * x - sums)^2 of each row, exact; null where it doesn't fit into 64 bits."""
    most = max(n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max()), 1)
    if most * most * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(d) if d < 1 << 63 else None for d in exact]


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Project each vector on the leading components of all distinct vectors, scaled to variance 1.

    Entries count in whole steps of 1/256.  Vectors that are null or hold a null or non-finite entry are left
    out, as are those of another length than most (of equally common lengths, the greatest holds).  Equal vectors
    count once for mean and covariance.  There are fewer components where the vectors have fewer directions, and
    no rows if all vectors are equal.

    Returns a row per vector and component: key; component, from 1; n, the number of distinct vectors;
    deviation, the exact sum of (n * x - sum of the distinct vectors)^2; whitened; explained, the component's share of
    the variance; identity_error, by how much the covariance of the whitened vectors misses the identity.
    """
    spark = rows.sparkSession
    kind = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    known = rows.select(key, steps(vector).alias("x")).where(F.size("x") > 0)
    widths = known.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], schema)
    width = widths["width"]
    known = known.where(F.size("x") == width)
    path = work_path(spark, "distinct_vectors", uuid.uuid4().hex)
    known.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)

    n, sums = distinct.count(), _sum_over_rows(distinct, width, lambda x: x.sum(axis=0, keepdims=True), "long")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - sums // n) - (sums % n) / n

    covariance = _sum_over_rows(distinct, width, lambda x: centred(x).T @ centred(x)) / n
    values, vectors = principal_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    projection = vectors / np.sqrt(values)

    def products(x: np.ndarray) -> np.ndarray:
        whitened = centred(x) @ projection
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    moments = _sum_over_rows(distinct, width, products) / n
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches):
        for batch in batches:
            x, k = _matrix(batch.column("x"), width), len(values)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    pa.array(deviations(x, n, sums), pa.int64()).take(each),
                    pa.array((centred(x) @ projection).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return known.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four main components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
