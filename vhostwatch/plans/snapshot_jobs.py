"""Database snapshot export, nightly backup run, catalog load and report export.

An export compares the rows that can be read with the counts that the servers
report, table by table, and copies the complete databases in one distributed
write. Its manifest is published last, so an incomplete copy never replaces an
earlier good one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch.operators import compromise as M
from vhostwatch.operators import databases as DB
from vhostwatch.operators import http_audit as H
from vhostwatch.session import new_run_dir
from vhostwatch.sinks import backup_store
from vhostwatch.sinks import report as rep
from vhostwatch.sinks.tables import publish, run_dir, write_table
from vhostwatch.sources.tables import read_table, read_tables, unique_by_key


def export_snapshots(databases: DataFrame, tables: DataFrame, rows: DataFrame,
                     folder: str) -> DataFrame:
    """Copy the rows of every database in ``databases`` to ``folder`` and log the outcome.

    Returns one row per database: ``server, db_name, n_tables, n_rows, ok,
    error``. A database fails when a table holds fewer rows than reported, and
    none of its rows are copied; one without tables succeeds.
    """
    spark = databases.sparkSession
    run = backup_store.export_run(databases, tables, rows, folder)
    publish(spark, folder, {"run": run})
    return backup_store.run_log(spark, folder, run)


def export_db_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every user database to a new snapshot run and return its log."""
    catalog, tables, rows = read_tables(spark, data_dir, "db_catalog", "db_tables", "db_rows")
    return export_snapshots(DB.user_databases(catalog), tables, rows,
                            new_run_dir(spark, "export_db_snapshots"))


def nightly_export(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Add tonight's backup of all user databases to ``store``; returns its manifest.

    Only tables whose content the store lacks are written.
    """
    catalog, tables, rows = read_tables(spark, data_dir, "db_catalog", "db_tables", "db_rows")
    run = backup_store.export_run(DB.user_databases(catalog), tables, rows, store)
    return backup_store.manifest(spark, store, run)


def backup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: databases exported, succeeded and failed, and orphan dumps."""
    catalog, backups = read_tables(spark, data_dir, "db_catalog", "db_backups")
    return DB.backup_summary(export_db_snapshots(spark, data_dir),
                             DB.orphaned_backups(backups, catalog))


def mysql_backup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run: removal plan for orphan dumps, export, summary per server."""
    catalog, backups = read_tables(spark, data_dir, "db_catalog", "db_backups")
    plan = write_table(DB.orphaned_backups(backups, catalog),
                       f"{new_run_dir(spark, 'mysql_backup_run')}/orphan_plan")
    return DB.backup_summary(export_db_snapshots(spark, data_dir), plan)


def catalog_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the database list and the panel's domain and hosting tables of every
    server into one clean, server-tagged catalog; returns per-server counts.

    On a live fleet the same tables come from ``sources.catalog`` over JDBC.
    """
    folder = run_dir(spark, "catalog_load", out_dir)
    cat = write_table(read_table(spark, data_dir, "db_catalog").distinct(),
                      f"{folder}/databases")
    doms = write_table(unique_by_key(read_table(spark, data_dir, "domains"), "server", "id"),
                       f"{folder}/domains")
    host = write_table(unique_by_key(read_table(spark, data_dir, "hosting"), "server", "dom_id"),
                       f"{folder}/hosting")
    publish(spark, folder, {"tables": ["databases", "domains", "hosting"]})
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = (cat.select("server", one.alias("databases"), zero.alias("domains"),
                        zero.alias("hosting_rows"))
             .unionByName(doms.select("server", zero.alias("databases"), one.alias("domains"),
                                      zero.alias("hosting_rows")))
             .unionByName(host.select("server", zero.alias("databases"), zero.alias("domains"),
                                      one.alias("hosting_rows"))))
    return parts.groupBy("server").agg(*[F.sum(c).cast("bigint").alias(c)
                                         for c in ("databases", "domains", "hosting_rows")])


def audit_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        fmt: str = "text") -> DataFrame:
    """Verdicts with their evidence and all findings, with advice, ordered by site.

    ``fmt='text'`` writes plain-text lines in one folder per server (verdicts)
    and per audit (findings); any other Spark format writes tables. Returns
    both reports as one ordered table; each scan runs once.
    """
    folder = run_dir(spark, "audit_report_export", out_dir)
    facts = M.file_facts(read_table(spark, data_dir, "file_inventory"), deduplicate=False)
    sites = M.discover_sites(facts)
    found = write_table(M.compromise_indicators(facts, sites), f"{folder}/tables/indicators")
    verdicts = rep.verdict_report(M.site_verdicts(sites, found))
    findings = rep.findings_report(H.audit_findings(*read_tables(
        spark, data_dir, "targets", "http_captures", "script_bodies")))
    columns = ["part", "server", "site", "result", "advice", "line"]
    both = (verdicts.withColumn("part", F.lit("1 verdict"))
            .unionByName(rep.evidence_report(found).withColumn("part", F.lit("2 evidence")))
            .withColumnRenamed("status", "result").select(columns)
            .unionByName(findings.select(F.lit("3 finding").alias("part"),
                                         F.lit(None).cast("string").alias("server"), "site",
                                         F.col("severity").alias("result"), "advice", "line")))
    table = write_table(both, f"{folder}/tables/report")
    on_disk = F.col("server").isNotNull()
    rep.write_report(table.filter(on_disk), f"{folder}/verdicts", fmt=fmt, group="server")
    rep.write_report(table.filter(~on_disk), f"{folder}/findings", fmt=fmt)
    publish(spark, folder, {"reports": ["verdicts", "findings"], "format": fmt})
    return table.orderBy("site", "part", "line")


# Reference SQL (DuckDB) for the per-server catalog counts, used by the tests.
CATALOG_LOAD_SQL = """
WITH c AS (SELECT DISTINCT server, db_name FROM db_catalog),
d AS (SELECT DISTINCT ON (server, id) server, id FROM domains),
h AS (SELECT DISTINCT ON (server, dom_id) server, dom_id FROM hosting),
s AS (SELECT server FROM c UNION SELECT server FROM d UNION SELECT server FROM h)
SELECT s.server,
       (SELECT count(*) FROM c WHERE c.server = s.server) AS databases,
       (SELECT count(*) FROM d WHERE d.server = s.server) AS domains,
       (SELECT count(*) FROM h WHERE h.server = s.server) AS hosting_rows
FROM s
"""
