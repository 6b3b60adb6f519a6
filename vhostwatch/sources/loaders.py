"""Loaders: raw tables into clean tables, invalid rows set aside with a reason.

A loader never drops a row silently. Every raw row is either in the clean
result (once, repeats removed) or in the quarantine result with ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table
from vhostwatch.sources.tables import unique_by_key

FILE_KINDS = ("file", "dir", "symlink")
HTTP_METHODS = ("HEAD", "GET", "POST")


def each_key_once(rows: DataFrame, *key: str) -> DataFrame:
    """Rows without their copies, where rows with an equal key are copies.

    Only rows whose key repeats are grouped; all others pass straight through,
    so their text is not shuffled. The repeated keys, few in a sound listing,
    are written first: the planner then knows their size and broadcasts them
    only when they are small.
    """
    repeated = rows.groupBy(*key).agg(F.count("*").alias("n")).filter("n > 1").select(*key)
    repeated = write_table(repeated, new_run_dir(rows.sparkSession, "repeated_keys"))
    return rows.join(repeated, list(key), "left_anti").unionByName(
        unique_by_key(rows.join(repeated, list(key), "left_semi"), *key))


def _split(raw: DataFrame, reason: Column, *key: str) -> tuple[DataFrame, DataFrame]:
    """Clean rows, each key once, and rejected rows with their reason."""
    tagged = raw.withColumn("_reason", reason)
    clean = each_key_once(tagged.filter(F.col("_reason").isNull()).drop("_reason"), *key)
    quarantine = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantine


def load_file_inventory(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid entries: absolute path, known kind, size of 0 or more. Text unchanged."""
    reason = (F.when(F.col("server").isNull(), "missing server")
              .when(F.col("path").isNull() | ~F.col("path").startswith("/"), "path not absolute")
              .when(~F.coalesce(F.col("kind").isin(*FILE_KINDS), F.lit(False)), "unknown kind")
              .when(F.col("size_bytes").isNull() | (F.col("size_bytes") < 0), "invalid size"))
    return _split(raw, reason, "server", "path")


def load_http_captures(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid captures: method HEAD, GET or POST exactly, path starting with '/'.

    Null or empty header text is kept: it records a failed fetch.
    """
    reason = (F.when(F.col("target").isNull(), "missing target")
              .when(~F.coalesce(F.col("method").isin(*HTTP_METHODS), F.lit(False)), "unknown method")
              .when(F.col("path").isNull() | ~F.col("path").startswith("/"), "path not absolute"))
    return _split(raw, reason, "target", "method", "path")


def load_observations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise polls: every distinct poll with its status and validity.

    Invalid polls stay in the clean table with ``valid = false`` (so counts of
    polls stay right) and are also copied to the quarantine with their raw
    value and a reason.
    """
    status = C.setting_status("raw_value")
    clean = unique_by_key(raw, "seq").select(
        "server", "domain", "observed_at", "seq", "raw_value",
        status.alias("status"), status.isNotNull().alias("valid"))
    quarantine = clean.filter(~F.col("valid")).select(
        "server", "domain", "observed_at", "seq", "raw_value",
        F.when(F.col("raw_value").isNull(), "missing value")
        .otherwise("not true or false").alias("reason"))
    return clean, quarantine
