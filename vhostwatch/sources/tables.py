"""Readers for the fleet tables, always with a fixed schema.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers only
declare the scan; Catalyst pushes filters and column pruning into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch import schemas
from vhostwatch.functions import columns as C
from vhostwatch.session import configure, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read fleet table ``name`` from ``data_dir`` with its declared schema.

    All fleet timestamps are UTC, and day and hour boundaries are taken in
    the session time zone, so the session is pinned to UTC first.
    """
    configure(spark)
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def unique_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Drop exact repeats of rows that are copies whenever their key is equal.

    The inputs promise that rows sharing these key columns are copies, so a
    full-row ``distinct`` keeps exactly one row per key. Callers project wide
    text away (or reduce it to flags) first, so the rows are narrow; a
    ``distinct`` over them plans as a hash aggregate with a map-side partial
    step, where keeping non-key columns with ``dropDuplicates`` would need a
    sort-based aggregate. Rows holding map columns (not comparable) fall back
    to ``dropDuplicates`` on the key.
    """
    from pyspark.sql.types import MapType
    if any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        return df.dropDuplicates(list(key))
    return df.distinct()


def sites_from_targets(targets: DataFrame) -> DataFrame:
    """Audit sites: targets with one trailing '/' removed, one row per site.

    ``reachable`` is true when any copy says true, false when one says false
    and none true, and null when unknown. ``extra_paths`` is the smallest
    non-null list among the copies (copies normally agree).
    """
    return (targets
            .select(C.strip_one_trailing_slash("target").alias("target"), "reachable",
                    "extra_paths")
            .groupBy("target")
            .agg(F.bool_or("reachable").alias("reachable"),
                 F.min("extra_paths").alias("extra_paths")))
