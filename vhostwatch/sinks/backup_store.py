"""A store of database backups that keeps the same table content only once.

The content of a table is named by a digest of its rows, in any order. Each run
writes the tables whose content the store does not hold yet, then a manifest
that says, for every table, in which run its rows lie. Any published run can
therefore be restored exactly, although most of them wrote little.

    <store>/rows/run=<id>       rows of the tables that were new in this run
    <store>/log/run=<id>        success or failure of every database
    <store>/manifest/run=<id>   tables of the run; published last
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vhostwatch.schemas import DB_ROWS
from vhostwatch.sinks.tables import publish, published_runs, write_table

DATABASE = ["server", "db_name"]
TABLE = [*DATABASE, "table_name"]
MANIFEST = ("server string, db_name string, table_name string, rows bigint, written_rows bigint, "
            "digest string, stored_in string")


def table_digests(rows: DataFrame) -> DataFrame:
    """Per table its number of rows and a digest that doesn't depend on their order.

    Each row is hashed with SHA-256 and the hashes are added up, so partial
    sums from all over the cluster can be combined and a large table needs no
    sorting. Null cells, an empty list and a list of nulls give different hashes.
    """
    row = F.sha2(F.to_json(F.struct("row_id", "cells")), 256)
    pieces = [F.conv(F.substring(row, 1 + 16 * i, 16), 16, 10).cast("decimal(38,0)") for i in range(4)]
    sums = rows.groupBy(*TABLE).agg(F.count("*").alias("rows"),
                                    *[F.sum(p).alias(f"_{i}") for i, p in enumerate(pieces)])
    return sums.select(*TABLE, "rows", F.sha2(F.concat_ws(",", "rows", "_0", "_1", "_2", "_3"), 256)
                       .alias("digest"))


def export_run(databases: DataFrame, tables: DataFrame, rows: DataFrame, store: str) -> str:
    """Back up ``databases`` into ``store`` as one run and return the run's id.

    ``tables`` holds the reported ``row_count`` of each table. A database fails
    when one of its tables has fewer rows, or changes while it is copied. It is
    logged, and the run leaves all of it out; its earlier runs stay as they are.
    """
    spark = databases.sparkSession
    before = runs(spark, store)
    run = f"{int(before[-1].split('-')[0]) + 1 if before else 1:08d}-{uuid.uuid4().hex[:8]}"
    missing = F.col("rows") < F.col("row_count")
    plan = (databases.select(*DATABASE).distinct().join(tables.distinct(), DATABASE, "left")
            .join(table_digests(rows), TABLE, "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
            .join(stored_tables(spark, store), [*TABLE, "digest"], "left")
            .select(*TABLE, "rows", "digest", "stored_in", F.when(missing, F.format_string(
                "%s: %d of %d rows", "table_name", "rows", "row_count")).alias("error")))
    plan = write_table(plan, f"{store}/plan/run={run}")
    short = plan.filter("error IS NOT NULL").select(*DATABASE).distinct()
    new = plan.filter("rows > 0 AND stored_in IS NULL").join(short, DATABASE, "left_anti")
    # Files of even size: databases stay together unless one alone fills several files.
    copied = (rows.select(*DB_ROWS.names).join(new, TABLE, "left_semi")
              .hint("rebalance", *[F.col(c) for c in DATABASE]).sortWithinPartitions(*TABLE))
    saved = write_table(copied, f"{store}/rows/run={run}")
    written = table_digests(saved).select(*TABLE, F.col("digest").alias("written"))
    changed = (F.col("stored_in").isNull() & (F.col("rows") > 0)
               & ~F.col("written").eqNullSafe(F.col("digest")) & F.col("error").isNull())
    outcome = (plan.join(written, TABLE, "left").join(
        short.withColumn("short", F.lit(True)), DATABASE, "left")
        .withColumn("error", F.when(changed & F.col("short").isNull(), F.concat(
            "table_name", F.lit(": changed while it was copied"))).otherwise(F.col("error"))))
    log = outcome.groupBy(*DATABASE).agg(
        F.count("table_name").alias("n_tables"), F.sum("rows").alias("n_rows"),
        F.array_join(F.sort_array(F.collect_list("error")), "; ").alias("error"))
    log = write_table(log.select(*DATABASE, "n_tables", "n_rows", (F.col("error") == "").alias("ok"),
                                 F.nullif("error", F.lit("")).alias("error")), f"{store}/log/run={run}")
    written_rows = F.when(F.col("stored_in").isNull(), F.col("rows")).otherwise(0)
    manifest = plan.join(log.filter("ok"), DATABASE, "left_semi").select(
        *TABLE, "rows", written_rows.alias("written_rows"), "digest",
        F.when(F.col("rows") > 0, F.coalesce("stored_in", F.lit(run))).alias("stored_in"))
    write_table(manifest, f"{store}/manifest/run={run}")
    publish(spark, f"{store}/manifest/run={run}", {"run": run})
    return run


def runs(spark: SparkSession, store: str) -> list[str]:
    """Ids of the published runs, oldest first."""
    return [path.rsplit("=", 1)[1] for path in published_runs(spark, f"{store}/manifest")]


def stored_tables(spark: SparkSession, store: str) -> DataFrame:
    """Every table content in the store and the run that holds it."""
    manifests = published_runs(spark, f"{store}/manifest")
    held = (spark.read.schema(MANIFEST).parquet(*manifests) if manifests
            else spark.createDataFrame([], MANIFEST))
    return held.filter("written_rows > 0").groupBy(*TABLE, "digest").agg(
        F.min("stored_in").alias("stored_in"))


def run_log(spark: SparkSession, store: str, run: str) -> DataFrame:
    """``server, db_name, n_tables, n_rows, ok, error`` for every database of a run."""
    return spark.read.parquet(f"{store}/log/run={run}")


def manifest(spark: SparkSession, store: str, run: str) -> DataFrame:
    """The tables that a run backed up, with the rows written for each."""
    return spark.read.schema(MANIFEST).parquet(f"{store}/manifest/run={run}")


def restore(spark: SparkSession, store: str, run: str) -> DataFrame:
    """All rows of a run as they were when it was made, whichever run stored them."""
    tables = manifest(spark, store, run).filter("rows > 0").select(*TABLE, F.col("stored_in").alias("run"))
    holders = [r[0] for r in tables.select("run").distinct().collect()]
    if not holders:
        return spark.createDataFrame([], DB_ROWS)
    rows = (spark.read.schema(T.StructType([*DB_ROWS, T.StructField("run", T.StringType())]))
            .option("basePath", f"{store}/rows").parquet(*[f"{store}/rows/run={r}" for r in holders]))
    return rows.join(tables, [*TABLE, "run"], "left_semi").select(*DB_ROWS.names)
