"""Table sinks.

Jobs write each result to a fresh run folder and return the table read back,
so the caller gets a lineage-free DataFrame and a re-run never overwrites an
earlier result. Publishing a run (pointing readers at it) is a separate,
atomic step: ``publish`` writes a small marker only after every table of the
run was written.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from vhostwatch.session import new_run_dir


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The folder a job writes to: ``out_dir`` if given, else a new run folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return it read back from storage."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path) \
        if not partition_by else df.sparkSession.read.format(fmt).load(path)


def publish(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Mark a run complete by writing ``_PUBLISHED`` after all its tables.

    Readers only trust folders with the marker, so a failed run is never
    mistaken for a good one and the previous good run stays in use.
    """
    text = json.dumps(manifest, sort_keys=True)
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "_PUBLISHED"))
    fs = target.getFileSystem(hconf)
    out = fs.create(target, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def is_published(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "_PUBLISHED"))
    return bool(target.getFileSystem(hconf).exists(target))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(hconf).exists(p))


def append_new(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append to a keyed table only the rows whose key it does not hold yet.

    Re-running a job on the same input therefore adds nothing. Returns the
    rows that were appended.
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(*key)
        fresh = df.join(held, key, "left_anti")
    fresh.write.mode("append").parquet(path)
    return fresh


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """The published run folders directly under ``root``, sorted."""
    pattern, fs = _fs(spark, f"{root}/*/_PUBLISHED")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(pattern) or [])


def latest_published(spark: SparkSession, root: str) -> str | None:
    """The published run folder directly under ``root`` with the greatest name."""
    return max(published_runs(spark, root), default=None)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Micro-batch id -> the one published attempt folder written for it."""
    pattern, fs = _fs(spark, f"{root}/batch=*/attempt=*/_PUBLISHED")
    found = fs.globStatus(pattern) or []
    chosen: dict[int, str] = {}
    for status in found:
        attempt = status.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        path = attempt.toString()
        if batch not in chosen or path < chosen[batch]:
            chosen[batch] = path
    return chosen


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one micro-batch's rows exactly once, for ``foreachBatch`` sinks.

    A batch replayed after a failure finds its published attempt and writes
    nothing; an attempt that failed half-way is never published, so readers
    ignore it. Nothing is overwritten or deleted. Returns True when written.
    """
    spark = df.sparkSession
    if batch_id in published_batches(spark, root):
        return False
    attempt = f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    publish(spark, attempt, {"batch": batch_id})
    return True


def read_batches(spark: SparkSession, root: str, schema: str,
                 below: int | None = None) -> DataFrame:
    """The published micro-batches under ``root`` (only ids < ``below`` if given)."""
    chosen = published_batches(spark, root) if path_exists(spark, root) else {}
    paths = [p for b, p in sorted(chosen.items()) if below is None or b < below]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
