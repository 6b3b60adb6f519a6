"""Embedding columns as fixed-point integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256  # integer steps per unit
LIMIT = 1 << 29  # larger integers could overflow when squared and summed


def integer_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``x``: each component c of ``embedding`` as floor(256 * c).

    Left out are rows whose vector is null, holds null or non-finite
    components, or has another length than most vectors. Components beyond
    about two million raise an error.
    """
    whole = vectors.select(*keep, F.col("embedding").cast("array<double>").alias("v")).where(
        "v is not null and size(v) > 0 and forall(v, c -> c is not null and not isnan(c) "
        "and abs(c) < double('infinity'))")
    usual = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (whole.where(F.size("v") == (usual["n"] if usual else 0))
            .select(*keep, F.expr(f"transform(v, c -> floor({STEPS} * c))").alias("x")))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all of one length, as rows of a matrix."""
    if not len(column):
        return np.zeros((0, 0), np.int64)
    matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    if matrix.size and max(-int(matrix.min()), int(matrix.max())) > LIMIT:
        raise ValueError("a vector component is too large for exact integer distances")
    return matrix
