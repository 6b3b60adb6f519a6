"""Incident-response jobs: each runs the compromise scan once and builds on its tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vhostwatch.operators import compromise as M
from vhostwatch.operators import deviations, incident, plugins
from vhostwatch.operators.retention import orphaned_folders
from vhostwatch.plans.compromise_jobs import indicator_sql, site_verdicts_sql
from vhostwatch.plans.retention_jobs import AS_OF, BACKUP_RETENTION_PLAN_SQL
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table
from vhostwatch.sources.tables import read_table

#: Backups from before this time hold no trace of the attack.
ATTACKED = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)


def _scan(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, ...]:
    """The inventory, and the scan's indicators and verdicts as written tables."""
    files = read_table(spark, data_dir, "file_inventory")
    facts = M.file_facts(files, deduplicate=False)
    sites = write_table(M.discover_sites(facts), f"{folder}/sites")
    indicators = write_table(M.compromise_indicators(facts, sites), f"{folder}/indicators")
    return files, indicators, M.site_verdicts(sites, indicators)


def compromise_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to restore, delete, replace or inspect on infected sites, in site order."""
    folder = new_run_dir(spark, "compromise_cleanup_plan")
    _, indicators, verdicts = _scan(spark, data_dir, folder)
    plan = incident.cleanup_plan(indicators, verdicts)
    order = ["server", "site_dir", "path", "action"]
    return write_table(plan.orderBy(*order), f"{folder}/plan").orderBy(*order)


def credential_rotation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database accounts exposed by compromised sites.

    Compromised sites whose account can't be read are written beside the plan.
    """
    folder = new_run_dir(spark, "credential_rotation_plan")
    files, _, verdicts = _scan(spark, data_dir, folder)
    accounts = write_table(incident.site_accounts(files, verdicts), f"{folder}/accounts")
    unread = accounts.filter("is_compromised AND db_user IS NULL").select("server", "site_dir")
    write_table(unread, f"{folder}/unreadable")
    return write_table(incident.exposed_accounts(accounts), f"{folder}/plan")


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infected sites and all sites that an attacker can reach from them, as incidents."""
    folder = new_run_dir(spark, "incident_clusters")
    files, indicators, verdicts = _scan(spark, data_dir, folder)
    accounts = write_table(incident.site_accounts(files, verdicts), f"{folder}/accounts")
    details = read_table(spark, data_dir, "file_details")
    links = plugins.resolve(details.select("server", "path").limit(0), details, f"{folder}/links")
    return incident.incident_clusters(
        accounts, incident.site_links(files, indicators, accounts, links), f"{folder}/groups")


def clean_restore_points(spark: SparkSession, data_dir: str, attacked: dt.datetime = ATTACKED,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """Newest backup from before the attack per compromised site, and whether it expires."""
    files, _, verdicts = _scan(spark, data_dir, new_run_dir(spark, "clean_restore_points"))
    return incident.clean_restore_points(verdicts, files, attacked, as_of)


def clean_database_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last database export from before each compromised site's infection."""
    files, indicators, verdicts = _scan(spark, data_dir, new_run_dir(spark, "clean_database_snapshots"))
    return incident.clean_database_snapshots(incident.site_accounts(files, verdicts), indicators, files,
                                             read_table(spark, data_dir, "snapshot_log"))


def payload_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHP files anywhere in the fleet with the text of a flagged file."""
    files, indicators, _ = _scan(spark, data_dir, new_run_dir(spark, "payload_copies"))
    return incident.payload_copies(files, indicators)


def plugin_inventory_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed version of every listed plugin, to tell patched from hijacked ones."""
    facts = M.file_facts(read_table(spark, data_dir, "file_inventory"), deduplicate=False)
    found = M.compromise_indicators(facts, indicators=["affected_plugin"])
    return plugins.plugin_versions(found, read_table(spark, data_dir, "file_details"))


def symlinked_plugin_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed plugins that sites load through symbolic links."""
    files = read_table(spark, data_dir, "file_inventory")
    sites = M.discover_sites(M.file_facts(files, deduplicate=False))
    return plugins.linked_plugins(sites, files, read_table(spark, data_dir, "file_details"),
                                  new_run_dir(spark, "symlinked_plugin_scan"))


def tampered_plugin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in which one copy of a plugin differs from most copies in the fleet."""
    files = read_table(spark, data_dir, "file_inventory")
    sites = M.discover_sites(M.file_facts(files, deduplicate=False))
    return deviations.tampered_plugin_files(deviations.plugin_files(files, sites),
                                            new_run_dir(spark, "tampered_plugin_files"))


def rare_site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHP files that hardly any site has, in folders that many sites have."""
    files = read_table(spark, data_dir, "file_inventory")
    return deviations.rare_site_files(files, M.discover_sites(M.file_facts(files, deduplicate=False)),
                                      new_run_dir(spark, "rare_site_files"))


def orphaned_vhost_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web folders left behind by removed domains, and whether they hold an infected site."""
    files, _, verdicts = _scan(spark, data_dir, new_run_dir(spark, "orphaned_vhost_folders"))
    return orphaned_folders(files, read_table(spark, data_dir, "domains"), verdicts)


# Reference SQL (DuckDB), used by the tests.
_SITES_SQL = """SELECT DISTINCT server, left(path, length(path) - 14) AS site_dir FROM file_inventory
    WHERE starts_with(path, '/var/www/vhosts/') AND ends_with(path, '/wp-config.php')
      AND NOT regexp_matches(path, '/(wp-admin|wp-includes|\\.cache|cache|backup[^/]*)/')"""

TAMPERED_PLUGIN_FILES_SQL = f"""
WITH s AS ({_SITES_SQL}),
e AS (SELECT DISTINCT s.server, s.site_dir, kind, content,
             string_split(substr(path, length(s.site_dir) + 21), '/') AS parts
      FROM file_inventory f JOIN s ON f.server = s.server
           AND starts_with(f.path, s.site_dir || '/wp-content/plugins/')),
p AS (SELECT server, site_dir, parts[1] AS slug, kind, content,
             array_to_string(parts[2:], '/') AS rel_path
      FROM e WHERE parts[1] <> '' AND (len(parts) > 1 OR kind = 'dir')),
c AS (SELECT server, site_dir, slug, count(*) OVER (PARTITION BY slug) AS copies
      FROM (SELECT DISTINCT server, site_dir, slug FROM p)),
f AS (SELECT * FROM p WHERE kind = 'file' AND rel_path <> ''),
n AS (SELECT slug, rel_path, count(*) AS holders FROM f GROUP BY ALL),
t AS (SELECT slug, rel_path, content, count(*) AS same FROM f WHERE content IS NOT NULL GROUP BY ALL),
d AS (SELECT c.*, n.rel_path, CASE
        WHEN f.rel_path IS NULL AND 2 * holders > copies THEN 'missing'
        WHEN f.rel_path IS NOT NULL AND 2 * (copies - holders) > copies THEN 'added'
        WHEN f.content <> t.content THEN 'changed' END AS deviation
      FROM c JOIN n USING (slug) LEFT JOIN f USING (server, site_dir, slug, rel_path)
      LEFT JOIN t ON t.slug = c.slug AND t.rel_path = n.rel_path AND 2 * same > copies)
SELECT server, site_dir, slug, rel_path, deviation, copies FROM d WHERE deviation IS NOT NULL
"""

RARE_SITE_FILES_SQL = f"""
WITH s AS ({_SITES_SQL}),
e AS (SELECT DISTINCT s.server, s.site_dir, path, kind, substr(path, length(s.site_dir) + 2) AS rel
      FROM file_inventory f JOIN s ON f.server = s.server AND starts_with(f.path, s.site_dir || '/')),
p AS (SELECT server, site_dir, path, rel,
             array_to_string(string_split(rel, '/')[:-2], '/') AS dir,
             count(*) OVER (PARTITION BY rel) AS holders
      FROM e WHERE kind = 'file' AND ends_with(rel, '.php')
                   AND NOT regexp_matches(rel, '(^|/)\\.?cache/')),
d AS (SELECT DISTINCT dir FROM p),
n AS (SELECT dir, count(DISTINCT (server, site_dir)) AS folder_sites
      FROM d JOIN e ON (e.kind = 'dir' AND rel = dir) OR starts_with(rel, dir || '/')
      WHERE dir <> '' GROUP BY dir UNION ALL SELECT '', count(*) FROM s)
SELECT server, site_dir, path, holders, folder_sites FROM p JOIN n USING (dir)
WHERE 100 * holders <= folder_sites
"""


def compromise_cleanup_plan_sql() -> str:
    return f"""
WITH i AS ({indicator_sql()}), v AS ({site_verdicts_sql()}),
plan AS (
    SELECT server, site_dir, site_dir || '/wp-config.php' AS path, 'restore' AS action
    FROM v WHERE is_compromised
    UNION
    SELECT server, site_dir, path, CASE
        WHEN is_compromised AND indicator = 'dropper' THEN 'delete'
        WHEN is_compromised AND indicator = 'affected_plugin' THEN 'replace'
        WHEN is_compromised AND indicator = 'c2_reference'
             AND path <> site_dir || '/wp-config.php' THEN 'inspect'
        WHEN is_compromised THEN NULL
        WHEN has_backdoor AND indicator = 'backdoor_module' THEN 'delete'
        WHEN has_backdoor THEN NULL
        WHEN indicator = 'affected_plugin' THEN 'check_version' END
    FROM i JOIN v USING (server, site_dir)
)
SELECT p.server, p.site_dir, p.path, p.action, coalesce((
    SELECT string_agg(DISTINCT indicator, ',' ORDER BY indicator) FROM i
    WHERE i.server = p.server AND i.site_dir = p.site_dir
      AND (i.path = p.path OR starts_with(i.path, p.path || '/'))), '') AS evidence
FROM plan p WHERE action IS NOT NULL
"""


def clean_restore_points_sql() -> str:
    return f"""
WITH v AS ({site_verdicts_sql()}), plan AS ({BACKUP_RETENTION_PLAN_SQL}),
b AS (
    SELECT DISTINCT server, path, size_bytes, mtime FROM file_inventory
    WHERE kind = 'file' AND mtime < TIMESTAMPTZ '2026-04-06 00:00:00+00'
      AND regexp_matches(path, '^/var/www/vhosts/[^/.][^/]*/wordpress-backups/')
), c AS (
    SELECT v.server, v.site_dir, b.path, b.size_bytes, b.mtime,
           count(b.path) OVER (PARTITION BY v.server, v.site_dir) AS candidates,
           row_number() OVER (PARTITION BY v.server, v.site_dir ORDER BY b.mtime DESC, b.path) AS n
    FROM v LEFT JOIN b ON b.server = v.server
         AND split_part(b.path, '/', 5) = split_part(v.site_dir, '/', 5)
    WHERE is_compromised
)
SELECT server, site_dir, candidates, path, size_bytes, mtime,
       CASE WHEN path IS NOT NULL THEN (server, path) IN (SELECT (server, path) FROM plan) END
           AS expires
FROM c WHERE n = 1
"""


def payload_copies_sql() -> str:
    return f"""
WITH i AS (SELECT DISTINCT server, path, indicator FROM ({indicator_sql()}) x
           WHERE indicator IN ('dropper', 'backdoor_class', 'signature')),
f AS (SELECT DISTINCT server, path, content FROM file_inventory
      WHERE kind = 'file' AND ends_with(path, '.php') AND content <> '')
SELECT c.server, c.path, count(DISTINCT (p.server, p.path)) AS matched_files,
       string_agg(DISTINCT i.indicator, ',' ORDER BY i.indicator) AS indicators
FROM f c JOIN f p ON p.content = c.content JOIN i ON i.server = p.server AND i.path = p.path
WHERE NOT EXISTS (SELECT 1 FROM i j WHERE j.server = c.server AND j.path = c.path)
GROUP BY c.server, c.path
"""


def orphaned_vhost_folders_sql() -> str:
    return f"""
WITH v AS ({site_verdicts_sql()}),
f AS (SELECT DISTINCT server, path, kind, size_bytes, mtime, string_split(path, '/') AS p FROM file_inventory
      WHERE starts_with(path, '/var/www/vhosts/')),
g AS (SELECT server, p[5] AS folder, count(*) FILTER (kind = 'file' AND len(p) > 5) AS files,
             coalesce(sum(size_bytes) FILTER (kind = 'file' AND len(p) > 5), 0)::BIGINT AS size_bytes,
             max(mtime) FILTER (kind = 'file' AND len(p) > 5) AS last_change
      FROM f WHERE p[5][1] <> '.' AND contains(p[5][2:], '.') AND (len(p) > 5 OR kind = 'dir') GROUP BY ALL)
SELECT *, EXISTS (FROM v WHERE is_compromised AND v.server = g.server
                  AND string_split(v.site_dir, '/')[5] = g.folder) AS infected
FROM g WHERE server IN (SELECT server FROM domains)
  AND NOT EXISTS (FROM domains d WHERE d.server = g.server AND lower(d.name) = lower(g.folder))
"""
