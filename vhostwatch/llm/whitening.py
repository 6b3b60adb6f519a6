"""Whiten embeddings: project them on their leading components, each with variance one.

Mean and covariance come from all different vectors and are summed in Spark.
The small covariance matrix is then reduced to tridiagonal form, its leading
eigenvalues are found by bisection and their vectors by inverse iteration.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.llm.vectors import as_matrix, integer_vectors
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table


def tridiagonal(a: np.ndarray):
    """Diagonal, off-diagonal and basis ``q`` of a symmetric matrix: ``a = q t q'``."""
    a, n = np.array(a, float), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value of ``at``.

    Their number is that of the negative terms in the Sturm sequence.
    """
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    step = diagonal[0] - at
    below = (step < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        step = d - at - e * e / np.where(np.abs(step) < tiny, -tiny, step)
        below += step < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection down to neighbouring numbers."""
    around = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    high += np.finfo(float).eps * np.abs(high) + np.finfo(float).tiny
    rank = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_components(covariance: np.ndarray, k: int):
    """The ``k`` largest eigenvalues (falling) and their unit eigenvectors as columns.

    Vectors whose eigenvalues nearly coincide are kept orthogonal to each
    other. A vector's largest entry is positive.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, k)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = max(np.abs(t).sum(axis=1).max(), np.finfo(float).tiny)
    rng, vectors = np.random.default_rng(0), np.zeros((len(t), k))
    for i, value in enumerate(values):
        close = vectors[:, :i][:, np.abs(values[:i] - value) <= 1e-3 * scale]
        # A shift just beside the eigenvalue keeps the system solvable.
        shifted = t - (value + (i + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(t))
        v = rng.normal(size=len(t))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= close @ (close.T @ v)
        vectors[:, i] = v / np.linalg.norm(v)
    vectors = q @ vectors
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])


def _summed(rows: DataFrame, make) -> np.ndarray:
    """Sum over all rows of the matrix that ``make`` builds from a block of vectors."""
    def partial(batches):
        blocks = [make(as_matrix(batch.column("x"))) for batch in batches if batch.num_rows]
        if blocks:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(blocks[0])), "line": list(sum(blocks))})

    def add(lines: pa.Table) -> pa.Table:
        return pa.table({"i": lines.column("i")[:1], "line": [as_lines(lines).sum(axis=0)]})

    def as_lines(lines: pa.Table) -> np.ndarray:
        return lines.column("line").combine_chunks().flatten().to_numpy().reshape(lines.num_rows, -1)

    kind = "i bigint, line array<double>"
    summed = rows.mapInArrow(partial, kind).groupBy("i").applyInArrow(add, kind).collect()
    return np.array([r["line"] for r in sorted(summed, key=lambda r: r["i"])])


def whitened_components(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Every usable vector on the ``k`` leading components, one row per component.

    Columns: ``vec_id, component`` (from 1), ``n`` (different vectors),
    ``deviation`` (exact sum of squares of n * x - total), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened``, measured over all different vectors, is from
    the identity). ``integer_vectors`` tells which rows are left out and what
    x is. Repeated rows are all returned but count once. A component without
    variance has null ``whitened``; an empty table gives no rows.

    The driver holds one matrix, as wide and high as a vector is long.
    """
    folder = new_run_dir(vectors.sparkSession, "whitening")
    usable = write_table(integer_vectors(vectors, "vec_id"), f"{folder}/vectors")
    fit = write_table(usable.select("x").distinct(), f"{folder}/fit")
    width = fit.select(F.max(F.size("x"))).first()[0] or 0
    n, *totals = fit.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    k = min(k, width)
    mean = np.array(totals, float) / max(n, 1)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(fit, scatter) / max(n, 1)
    if n:
        values, components = leading_components(covariance, k)
        trace = np.trace(covariance)
        real = values > len(covariance) * np.finfo(float).eps * trace
        explained = values / trace if trace else np.zeros(k)
        project = components[:, real] / np.sqrt(values[real])

        def moments(x: np.ndarray) -> np.ndarray:
            y = np.column_stack([np.ones(len(x)), (x - mean) @ project])
            return y.T @ y

        m = _summed(fit, moments) / n
        error = np.abs(m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:]) - np.eye(real.sum())).max(initial=0)

    def whiten(batches):
        for batch in batches:
            x = as_matrix(batch.column("x"))
            y = np.full((len(x), k), np.nan)
            y[:, real] = (x - mean) @ project
            squares = (x * x).sum(axis=1).tolist()
            products = [sum(a * b for a, b in zip(row, totals)) for row in x.tolist()]
            own = sum(t * t for t in totals)
            deviation = [Decimal(n * n * s - 2 * n * p + own) for s, p in zip(squares, products)]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(np.repeat(np.arange(len(x)), k)),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(len(x) * k, n)),
                pa.array(deviation, pa.decimal128(38, 0)).take(np.repeat(np.arange(len(x)), k)),
                pa.array(y.ravel(), from_pandas=True), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(whiten, "vec_id bigint, component int, n bigint, deviation decimal(38,0), "
                                     "whitened double, explained double, identity_error double")
