"""Fleet-wide jobs that join the results of several audit families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.operators import compromise as M
from vhostwatch.operators import databases as DB
from vhostwatch.operators import http_audit as H
from vhostwatch.operators import monitor as MO
from vhostwatch.operators import retention as RT
from vhostwatch.plans.retention_jobs import AS_OF
from vhostwatch.sources.tables import read_table


def _verdicts(spark, data_dir):
    facts = M.file_facts(read_table(spark, data_dir, "file_inventory"), deduplicate=False)
    sites = M.discover_sites(facts)
    return M.site_verdicts(sites, M.compromise_indicators(facts, sites))


def _scorecard(spark, data_dir):
    targets = read_table(spark, data_dir, "targets")
    f = H.audit_findings(targets, read_table(spark, data_dir, "http_captures"),
                         read_table(spark, data_dir, "script_bodies"))
    return H.scorecard(targets, f)


def compromised_noncompliant_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites compromised on disk whose public host also fails the HTTP audit.

    Joined on host name: the vhost folder on disk and the target's host.
    """
    bad = (_verdicts(spark, data_dir).filter(F.col("status") == "ACTIVELY COMPROMISED")
           .select("server", "site_dir", C.site_host("site_dir").alias("host")))
    failing = (_scorecard(spark, data_dir).filter(F.col("fail_count") > 0)
               .select("target", "fail_count", C.target_host("target").alias("host")))
    return bad.join(failing, "host").select("server", "site_dir", "target", "fail_count")


def audit_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """WordPress sites on disk whose host no HTTP audit target covers."""
    facts = M.file_facts(read_table(spark, data_dir, "file_inventory"), deduplicate=False)
    sites = M.discover_sites(facts).withColumn("host", C.site_host("site_dir"))
    hosts = read_table(spark, data_dir, "targets").select(
        C.target_host("target").alias("host")).distinct()
    return sites.join(hosts, "host", "left_anti").select("server", "site_dir", "host")


def fleet_risk_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk row per server: compromise, expired backups, orphans, open outages.

    Each family is reduced to per-server counts first; the small per-server
    results are then combined with one union and one aggregation instead of a
    chain of outer joins.
    """
    files = read_table(spark, data_dir, "file_inventory")
    catalog = read_table(spark, data_dir, "db_catalog")
    verdicts = _verdicts(spark, data_dir)
    plan = RT.expired_backups(files, AS_OF, 365)
    orphans = DB.orphaned_backups(read_table(spark, data_dir, "db_backups"), catalog)
    polls = MO.valid_polls(read_table(spark, data_dir, "observations"))
    outages = MO.open_outages(polls, MO.transitions(polls))

    def part(df, **cols):
        names = ["sites", "compromised", "expired_files", "expired_bytes", "orphans",
                 "open_outages"]
        return df.select("server", *[(cols[n] if n in cols else F.lit(0)).cast("bigint").alias(n)
                                     for n in names])

    parts = [
        part(files.select("server").distinct()),
        part(catalog.select("server").distinct()),
        part(verdicts, sites=F.lit(1), compromised=F.col("is_compromised").cast("int")),
        part(plan, expired_files=F.lit(1), expired_bytes=F.col("size_bytes")),
        part(orphans, orphans=F.lit(1)),
        part(outages, open_outages=F.lit(1)),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    # Aggregate first (map-side partial sums), then keep the servers of the
    # fleet: the semi-join sees one row per server, never a hot server's rows.
    per_server = allp.groupBy("server").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("sites", "compromised", "expired_files", "expired_bytes", "orphans", "open_outages")])
    servers = files.select("server").union(catalog.select("server")).distinct()
    return per_server.join(servers, "server", "left_semi")


def audit_coverage_gaps_sql() -> str:
    from vhostwatch.plans.compromise_jobs import DISCOVER_SITES_SQL
    return f"""
WITH s AS (SELECT server, site_dir, regexp_extract(site_dir, '^/var/www/vhosts/([^/]+)', 1) AS host
           FROM ({DISCOVER_SITES_SQL})),
t AS (SELECT DISTINCT lower(regexp_extract(target, '://([^/:]*)', 1)) AS host FROM targets)
SELECT server, site_dir, host FROM s WHERE host NOT IN (SELECT host FROM t)
"""


def fleet_risk_by_server_sql() -> str:
    from vhostwatch.plans.compromise_jobs import site_verdicts_sql
    from vhostwatch.plans.database_jobs import ORPHANED_BACKUPS_SQL
    from vhostwatch.plans.monitor_jobs import OPEN_SETTING_OUTAGES_SQL
    from vhostwatch.plans.retention_jobs import BACKUP_RETENTION_PLAN_SQL
    return f"""
WITH v AS ({site_verdicts_sql()}), p AS ({BACKUP_RETENTION_PLAN_SQL}),
o AS ({ORPHANED_BACKUPS_SQL}), u AS ({OPEN_SETTING_OUTAGES_SQL}),
s AS (SELECT server FROM file_inventory UNION SELECT server FROM db_catalog)
SELECT s.server,
       (SELECT count(*) FROM v WHERE v.server = s.server) AS sites,
       (SELECT count(*) FROM v WHERE v.server = s.server AND v.is_compromised) AS compromised,
       (SELECT count(*) FROM p WHERE p.server = s.server) AS expired_files,
       (SELECT coalesce(sum(size_bytes), 0) FROM p WHERE p.server = s.server) AS expired_bytes,
       (SELECT count(*) FROM o WHERE o.server = s.server) AS orphans,
       (SELECT count(*) FROM u WHERE u.server = s.server) AS open_outages
FROM s
"""
