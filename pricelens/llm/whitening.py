"""Whiten embeddings: centred covariance from all rows, leading components, projection.

The covariance is summed over the cluster.  Householder reflections turn it
into a tridiagonal matrix, Sturm counts bracket its leading eigenvalues by
bisection, and inverse iteration gives their vectors.  These small matrices
(one row for each dimension) are solved where the job starts, and travel to the
tasks that project the rows.

Vectors count on an integer scale, so that sums over rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import finite_vectors, read_table, vector_matrix, write_and_read
from pricelens.session import run_folder

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000

#: Eigenvalues below this share of the largest are rounding, and their components are left out.
_RANK_TOLERANCE = 1e-12

#: Extended precision, where the machine has it: a few far outliers would drown the other components in doubles.
_REAL = np.longdouble


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis ``q`` of a symmetric matrix, with ``matrix = q @ t @ q.T`` (Householder)."""
    a = matrix.astype(_REAL)
    n = len(a)
    q = np.eye(n, dtype=_REAL)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.sqrt((v * v).sum())
        v[0] += np.copysign(length, v[0])
        norm = (v * v).sum()
        if norm == 0:
            continue
        part = a[k + 1 :, :]
        part -= np.outer(2 * v / norm, v @ part)
        part = a[:, k + 1 :]
        part -= np.outer(part @ v, 2 * v / norm)
        part = q[:, k + 1 :]
        part -= np.outer(part @ v, 2 * v / norm)
    return a.diagonal().copy(), a.diagonal(-1).copy(), q


def _counts_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Number of eigenvalues below each value: negative pivots of the shifted matrix (Sturm)."""
    tiny = np.finfo(_REAL).tiny ** _REAL(0.5)
    squares = np.concatenate([[0], off * off])
    pivot, below = np.ones(len(values), _REAL), np.zeros(len(values), int)
    for d, s in zip(diagonal, squares, strict=True):
        pivot = d - values - s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    n = len(diagonal)
    reach = np.concatenate([np.abs(off), [0]]) + np.concatenate([[0], np.abs(off)])
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = n - 1 - np.arange(count)  # eigenvalues below the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = _counts_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, value: np.floating, right: np.ndarray, least: np.floating) -> np.ndarray:
    """Solve (t - value) x = right by elimination with row exchanges."""
    n = len(diagonal)
    rows = np.zeros((n, 3), _REAL)  # the diagonal and two places right of it
    rows[:, 0] = diagonal - value
    rows[:-1, 1] = off
    x = right.copy()
    for k in range(n - 1):
        below = np.array([off[k], rows[k + 1, 0], rows[k + 1, 1]], _REAL)
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(rows[k, 0]) < least:
            rows[k, 0] = least
        factor = below[0] / rows[k, 0]
        rows[k + 1, 0], rows[k + 1, 1] = below[1] - factor * rows[k, 1], below[2] - factor * rows[k, 2]
        x[k + 1] -= factor * x[k]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for k in range(n - 1, -1, -1):
        later = sum(rows[k, j] * x[k + j] for j in (1, 2) if k + j < n)
        x[k] = (x[k] - later) / rows[k, 0]
    return x


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors (as rows) of a covariance; at most as many as its rank."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(covariance)))
    values = values[(values > 0) & (values > _RANK_TOLERANCE * values.max(initial=0))]
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    least = max(size * np.finfo(_REAL).eps, np.finfo(_REAL).tiny)
    start = np.random.default_rng(1)
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values):
        # Close eigenvalues have nearly the same inverse iteration, so each vector is kept apart from its cluster's.
        cluster = [v for v, other in zip(vectors, values, strict=False) if abs(other - value) <= 1e-3 * value]
        x = start.standard_normal(len(diagonal)).astype(_REAL)
        for _ in range(5):
            x = _solve_shifted(diagonal, off, value, x / np.abs(x).max(), least)
            x /= np.abs(x).max()
            for _ in range(2):
                for v in cluster:
                    x -= (v @ x) * v
            x /= np.sqrt(x @ x)
        vectors.append(x)
    return values, np.array(vectors, _REAL).reshape(-1, len(diagonal)) @ q.T


@dataclass
class Moments:
    """Number of rows, exact sum of each dimension, and covariance (divisor ``n``)."""

    n: int
    sums: list[int]
    covariance: np.ndarray


def _scaled(column: pa.Array, scale: int, offset: int) -> np.ndarray:
    return np.floor(vector_matrix(column) * scale).astype(np.int64) + offset


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n``; the whole part of the mean goes first, in integers."""
    whole, rest = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])
    return (x - whole) - rest


def _covariance_sums(vectors: DataFrame, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of ``centred(column)``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                d = centred(batch.column(0))
                total = total + d.T @ d
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["row", "products"])

    each = vectors.mapInArrow(products, "row long, products array<double>").select("row", F.posexplode("products").alias("column", "value"))
    cells = each.groupBy("row", "column").agg(F.sum("value").alias("value")).collect()  # one for each pair of dimensions
    total = np.zeros((max((c["row"] for c in cells), default=-1) + 1,) * 2)
    for c in cells:
        total[c["row"], c["column"]] = c["value"]
    return total


def fit_moments(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> Moments | None:
    """Moments of ``x = floor(scale * entry) + offset`` over the vectors in the first column; None without rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _scaled(batch.column(0), scale, offset).sum(axis=0)
                yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(np.full(len(total), batch.num_rows)), pa.array(total)], ["dimension", "n", "total"])

    found = vectors.mapInArrow(sums, "dimension long, n long, total long").groupBy("dimension")
    rows = sorted(found.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    if not rows:
        return None
    n, totals = rows[0]["n"], [int(r["total"]) for r in rows]
    return Moments(n, totals, _covariance_sums(vectors, lambda column: _centred(_scaled(column, scale, offset), n, totals)) / n)


def whiten(embeddings: DataFrame, path: str, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Whitened coordinates of every vector; ``path`` is a new folder for the projected rows.

    Returns a row for each vector: ``vec_id``, ``n`` (vectors used),
    ``deviation`` (exact sum over dimensions of ``(n*x - S)**2``, S being the
    dimension's sum), ``whitened`` and ``explained`` (a value for each
    component) and ``identity_error`` (largest absolute entry of the whitened
    rows' covariance minus the identity).  There are fewer than ``components``
    values where the vectors span fewer dimensions, and none where all are equal.

    Vectors that are null or empty, or hold nulls, NaN or infinities, are left
    out, and so are those whose length differs from the commonest (the longest
    of these on a tie).  Repeated rows and null ids count like all others.
    Other columns are ignored.  Entries must stay below 2**40.
    """
    vectors = finite_vectors(embeddings)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.filter(F.size("embedding") == (common["length"] if common else 0))
    moments = fit_moments(vectors.select("embedding"), scale, offset) if common else None
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if moments is None:
        values, explained, projected, error = [], [], embeddings.sparkSession.createDataFrame([], schema), None
    else:
        n, sums = moments.n, moments.sums
        values, axes = leading_components(moments.covariance, components)
        explained = [float(v / np.trace(moments.covariance)) for v in values]
        weights = (axes / np.sqrt(values)[:, None]).T.astype(float)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _scaled(batch["embedding"], scale, offset)
                whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums], object)
                # n * x - S = n * (x - S // n) - S % n, squared and summed without rounding
                near = x - whole
                linear = (near * rest).sum(axis=1) if len(near) else np.array([], object)
                deviation = n * n * (near.astype(object) ** 2).sum(axis=1) - 2 * n * linear + sum(r * r for r in rest)
                whitened = _centred(x, n, sums) @ weights
                yield pa.record_batch(
                    [batch["vec_id"], pa.array([int(d) for d in deviation], pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"],
                )

        projected = write_and_read(vectors.mapInArrow(project, schema), f"{path}/projected")
        error = 0.0
        if len(values):
            covariance = _covariance_sums(projected.select("whitened"), vector_matrix) / n  # these rows are centred already
            error = float(np.abs(covariance - np.eye(len(values))).max())
    return projected.select(
        "vec_id",
        F.lit(moments.n if moments else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings, a row for each vector and component."""
    found = whiten(read_table(spark, tables_dir, "embeddings"), run_folder(spark, "whitening"))
    each = found.select("*", F.posexplode("whitened").alias("at", "value"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.element_at("explained", F.col("at") + 1).alias("explained"),
        "identity_error",
    )
