"""Compress vectors to one byte per part, with exact integer codebooks.

Each part of a vector is replaced by the index of its nearest codebook entry.
Distances from every part to a few fixed pivots are computed once and stored.
In each round the difference between a part's and an entry's distance to a
pivot is a lower bound of the distance between the two, so entries are tried
in the order of their bounds and most are never compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.llm.vectors import as_matrix, integer_vectors
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

PIVOTS = 4
_WAVES = (0, 1, 4, 16, 64, 256)  # entries are compared in runs of growing length
_SALTS = 32


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances (m, k) between integer rows ``a`` (m, w) and ``b`` (k, w)."""
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2, dtype=np.float64))


def nearest_entries(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray):
    """Nearest entry of each row of ``x`` and its squared distance; ties go to the lower index.

    ``to_pivots`` holds the stored distances of ``x`` to ``pivots``. Also
    returns how many exact distances were needed.
    """
    gap = np.abs(to_pivots[:, None, :] - distances(entries, pivots)[None, :, :]).max(axis=2)
    # Stored distances are rounded to single precision; the margin keeps the bound a bound.
    bound = np.maximum(gap - 1e-6 * (to_pivots.max(axis=1)[:, None] + gap) - 1e-6, 0) ** 2
    order = np.argsort(bound, axis=1, kind="stable")
    bound = np.take_along_axis(bound, order, 1)
    best = np.full(len(x), np.iinfo(np.int64).max)
    chosen, compared = np.zeros(len(x), np.int64), 0
    for low, high in zip(_WAVES, _WAVES[1:]):
        rows, at = np.nonzero(bound[:, low:high] <= best[:, None])
        if not len(rows):
            break
        entry = order[rows, low + at]
        away = ((x[rows] - entries[entry]) ** 2).sum(axis=1)
        compared += len(rows)
        by = np.lexsort((entry, away, rows))
        first = by[np.unique(rows[by], return_index=True)[1]]
        row, entry, away = rows[first], entry[first], away[first]
        better = (away < best[row]) | ((away == best[row]) & (entry < chosen[row]))
        best[row[better]], chosen[row[better]] = away[better], entry[better]
    return chosen, best, compared


def _first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks (parts, entries, width) from the vectors with the smallest ids."""
    ids = [r[0] for r in vectors.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    if not ids:
        return np.zeros((parts, 0, 0), np.int64)
    rows = (vectors.where(F.col("vec_id") <= ids[-1])
            .groupBy("vec_id").agg(F.min("x").alias("x")).orderBy("vec_id").collect())
    start = np.array([r["x"] for r in rows], np.int64).reshape(len(rows), -1)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of length {start.shape[1]} can't be cut into {parts} equal parts")
    return start.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def _assign(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray):
    """For every part of every vector: the vectors' parts, entry and squared distance."""
    x = as_matrix(batch.column("x")).reshape(batch.num_rows, len(books), -1)
    stored = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), "<f4").astype(np.float64)
    stored = stored.reshape(batch.num_rows, len(books), -1)
    found = [nearest_entries(x[:, p], stored[:, p], books[p], pivots[p])[:2] for p in range(len(books))]
    return x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def vector_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks_sha256`` for every usable vector.

    ``code`` names the nearest entry of each part in two hex digits; ``error``
    sums their squared distances, and ``label_error`` the errors of all rows
    with the same label, nulls together. ``integer_vectors`` tells which rows
    are left out. Of a repeated ``vec_id`` among the first entries the smallest
    vector counts; all its rows are returned. An empty table gives no rows.

    The driver holds the codebooks only: one vector per entry. Everything else
    is written to shared storage between the rounds.
    """
    if entries > 256:
        raise ValueError("an entry's index must fit two hex digits")
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector_codes")
    usable = integer_vectors(vectors, "vec_id", "label")
    books = _first_codebooks(usable, parts, entries)
    pivots = books[:, np.linspace(0, max(books.shape[1] - 1, 0), PIVOTS).astype(int)] if books.size else books

    def measure(batches):
        for batch in batches:
            x = as_matrix(batch.column("x")).reshape(batch.num_rows, parts, -1)
            away = np.stack([distances(x[:, p], pivots[p]) for p in range(parts)], axis=1)
            yield batch.append_column("to_pivots", pa.array([r.tobytes() for r in away.astype("<f4")], pa.binary()))

    kind = dict(usable.dtypes)["label"]
    measured = write_table(usable.mapInArrow(
        measure, f"vec_id bigint, label {kind}, x array<bigint>, to_pivots binary"), f"{folder}/parts")
    for _ in range(rounds if books.size else 0):
        def totals(batches, books=books):
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                x, entry, _ = _assign(batch, books, pivots)
                for p in range(parts):
                    count[p] += np.bincount(entry[:, p], minlength=count.shape[1])
                    np.add.at(total[p], entry[:, p], x[:, p])
            part, entry, place = (a.ravel() for a in np.indices(books.shape))
            used = count[part, entry] > 0
            yield pa.RecordBatch.from_pydict({
                "part": part[used], "entry": entry[used], "place": place[used],
                "n": count[part, entry][used], "total": total.ravel()[used]})

        sums = (measured.select("x", "to_pivots")
                .mapInArrow(totals, "part bigint, entry bigint, place bigint, n bigint, total bigint")
                .groupBy("part", "entry", "place").agg(F.sum("n"), F.sum("total")).collect())
        books = books.copy()
        for part, entry, place, n, total in sums:
            books[part, entry, place] = total // n

    def encode(batches):
        for batch in batches:
            _, entry, away = _assign(batch, books, pivots)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": [row.tobytes().hex() for row in entry.astype(np.uint8)], "error": away.sum(axis=1)})

    coded = write_table(measured.mapInArrow(encode, f"vec_id bigint, label {kind}, code string, error bigint"),
                        f"{folder}/codes")
    # A label may hold a third of all rows: its one sum is copied to several join keys.
    sums = (coded.groupBy("label").agg(F.sum("error").alias("label_error"))
            .select(F.col("label").alias("_label"), "label_error",
                    F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_salt")))
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(_SALTS)).cast("int")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(sums, coded["label"].eqNullSafe(sums["_label"]) & (salt == sums["_salt"]))
            .select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
