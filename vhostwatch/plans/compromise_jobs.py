"""Compromise-scan jobs over a folder of fleet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Jobs that persist results also take ``out_dir`` (a new run folder under the
session's checkpoint root when omitted) and return the tables read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vhostwatch.functions import rules as R
from vhostwatch.operators import compromise as M
from vhostwatch.sinks import report as rep
from vhostwatch.sinks.tables import publish, run_dir, write_table
from vhostwatch.sources.loaders import load_file_inventory
from vhostwatch.sources.tables import read_table


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory entries with their content reduced to flags, repeats included.

    Sites and indicators drop repeats themselves. Without a shuffle here, each
    job's scan reads only the columns that job uses.
    """
    return M.file_facts(read_table(spark, data_dir, "file_inventory"), deduplicate=False)


def _indicators(spark, data_dir, indicator_names=M.ALL_INDICATORS):
    return M.compromise_indicators(_facts(spark, data_dir), indicators=indicator_names)


def discover_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every WordPress installation: directories holding a wp-config.php."""
    return M.discover_sites(_facts(spark, data_dir))


def assign_files_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inventory entry paired with every site directory above it."""
    facts = _facts(spark, data_dir)
    entries = facts.select("server", "path", "kind").distinct()
    return M.assign_to_sites(entries, M.discover_sites(facts)).select(
        "server", "site_dir", "path", "rel_path", "kind")


def affected_plugins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed plugins that are on the hijacked-plugin list, per site."""
    return _indicators(spark, data_dir, ["affected_plugin"])


def backdoor_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backdoor module folders inside affected plugins, and their admin class file."""
    return _indicators(spark, data_dir, ["backdoor_module", "backdoor_class"])


def signature_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHP files inside backdoor modules that carry a known code signature."""
    return _indicators(spark, data_dir, ["signature"])


def dropper_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dropper wp-comments-posts.php directly in a site root."""
    return _indicators(spark, data_dir, ["dropper"])


def config_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four independent infection signs of a site's wp-config.php."""
    return _indicators(spark, data_dir,
                       ["config_size", "config_c2", "config_chain", "config_loader"])


def c2_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHP files outside plugin folders that name the attacker's command host."""
    return _indicators(spark, data_dir, ["c2_reference"])


def compromise_indicators(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """All indicator rows of the scan, written as the indicators table."""
    folder = run_dir(spark, "compromise_indicators", out_dir)
    out = write_table(_indicators(spark, data_dir), f"{folder}/indicators")
    publish(spark, folder, {"tables": ["indicators"]})
    return out


def site_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per site: three flags and the worst status."""
    facts = _facts(spark, data_dir)
    sites = M.discover_sites(facts)
    return M.site_verdicts(sites, M.compromise_indicators(facts, sites))


def plugin_compromise_scan(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The full scan: indicators, verdicts and a per-server report.

    Indicators are written first and the verdicts are computed from the
    written table, so the inventory is scanned once. The report is plain text,
    one folder per server, ordered by site.
    """
    folder = run_dir(spark, "plugin_compromise_scan", out_dir)
    facts = _facts(spark, data_dir)
    sites = write_table(M.discover_sites(facts), f"{folder}/sites")
    indicators = write_table(M.compromise_indicators(facts, sites), f"{folder}/indicators")
    verdicts = write_table(M.site_verdicts(sites, indicators), f"{folder}/verdicts")
    rep.write_report(rep.verdict_report(verdicts), f"{folder}/report", fmt="text", group="server")
    publish(spark, folder, {"tables": ["sites", "indicators", "verdicts", "report"]})
    return verdicts


def compromise_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: sites scanned, with a plugin, a backdoor, compromised; headline."""
    return M.compromise_summary(site_verdicts(spark, data_dir))


def affected_plugin_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed slug: sites carrying it, with its module, and compromised."""
    facts = _facts(spark, data_dir)
    sites = M.discover_sites(facts)
    ind = M.compromise_indicators(facts, sites)
    return M.slug_prevalence(ind, M.site_verdicts(sites, ind))


def signature_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code signature: distinct files and sites with a hit."""
    return M.signature_prevalence(_indicators(spark, data_dir, ["signature"]))


def approx_config_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: approximate p50, p90 and p99 of wp-config.php sizes."""
    facts = _facts(spark, data_dir)
    return M.config_size_quantiles(M.config_rows(facts, M.discover_sites(facts)))


def wp_config_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """wp-config.php files far above their server's usual size (robust z-score)."""
    facts = _facts(spark, data_dir)
    return M.config_size_outliers(M.config_rows(facts, M.discover_sites(facts)))


def file_inventory_load(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Clean files table from a raw listing; malformed rows quarantined with a reason."""
    folder = run_dir(spark, "file_inventory_load", out_dir)
    clean, bad = load_file_inventory(read_table(spark, data_dir, "file_inventory"))
    files = write_table(clean, f"{folder}/files")
    write_table(bad, f"{folder}/files_quarantine")
    publish(spark, folder, {"tables": ["files", "files_quarantine"]})
    return files


def indicator_sql() -> str:
    import os
    with open(os.path.join(os.path.dirname(__file__), "compromise_indicators.sql"),
              encoding="utf-8") as f:
        return f.read()


# Reference SQL (DuckDB) built on the indicator query, used by the tests.
_SITES_SQL = r"""
SELECT DISTINCT server, left(path, length(path) - 14) AS site_dir
FROM (SELECT DISTINCT server, path FROM file_inventory)
WHERE starts_with(path, '/var/www/vhosts/') AND ends_with(path, '/wp-config.php')
  AND NOT regexp_matches(path, '/(wp-admin|wp-includes|\.cache|cache|backup[^/]*)/')
"""
DISCOVER_SITES_SQL = _SITES_SQL


def site_verdicts_sql() -> str:
    return f"""
WITH sites AS ({_SITES_SQL}), ind AS ({indicator_sql()}),
flags AS (
    SELECT server, site_dir,
           bool_or(indicator = 'affected_plugin') AS has_plugin,
           bool_or(indicator = 'backdoor_module') AS has_backdoor,
           bool_or(indicator IN ('dropper', 'config_size', 'config_c2', 'config_chain',
                                 'config_loader', 'c2_reference')) AS is_compromised
    FROM ind GROUP BY server, site_dir
)
SELECT s.server, s.site_dir, coalesce(has_plugin, false) AS has_plugin,
       coalesce(has_backdoor, false) AS has_backdoor,
       coalesce(is_compromised, false) AS is_compromised,
       CASE WHEN coalesce(is_compromised, false) THEN 'ACTIVELY COMPROMISED'
            WHEN coalesce(has_backdoor, false) THEN 'BACKDOOR PRESENT'
            WHEN coalesce(has_plugin, false) THEN 'AFFECTED PLUGIN DETECTED'
            ELSE 'CLEAN' END AS status
FROM sites s LEFT JOIN flags f USING (server, site_dir)
"""


def compromise_fleet_summary_sql() -> str:
    return f"""
SELECT server, count(*) AS sites_scanned, count(*) FILTER (WHERE has_plugin) AS with_plugin,
       count(*) FILTER (WHERE has_backdoor) AS with_backdoor,
       count(*) FILTER (WHERE is_compromised) AS compromised,
       CASE WHEN count(*) FILTER (WHERE is_compromised) > 0 THEN 'CRITICAL'
            WHEN count(*) FILTER (WHERE has_backdoor) > 0 THEN 'WARNING'
            WHEN count(*) FILTER (WHERE has_plugin) > 0 THEN 'INFO' ELSE 'CLEAN' END AS headline
FROM ({site_verdicts_sql()}) v GROUP BY server
"""


def signature_prevalence_sql() -> str:
    return f"""
WITH sigs AS (SELECT unnest(['fetch_ver_info', 'version_info_clean', 'wpos_analytics_anl',
                             'Plugin Wpos Analytics Data Starts',
                             'analytics.essentialplugin.com']) AS signature),
hits AS (SELECT * FROM ({indicator_sql()}) i WHERE indicator = 'signature')
SELECT g.signature,
       (SELECT count(DISTINCT (server, path)) FROM hits WHERE detail = g.signature) AS files,
       (SELECT count(DISTINCT (server, site_dir)) FROM hits WHERE detail = g.signature) AS sites
FROM sigs g
"""


def wp_config_size_outliers_sql() -> str:
    return f"""
WITH sites AS ({_SITES_SQL}),
cfg AS (
    SELECT s.server, s.site_dir, f.size_bytes
    FROM sites s JOIN (SELECT DISTINCT server, path, size_bytes FROM file_inventory) f
      ON f.server = s.server AND f.path = s.site_dir || '/wp-config.php'
), m AS (SELECT server, median(size_bytes) AS baseline FROM cfg GROUP BY server),
d AS (SELECT c.*, m.baseline, abs(c.size_bytes - m.baseline) AS dev FROM cfg c JOIN m USING (server)),
mad AS (SELECT server, median(dev) AS mad FROM d GROUP BY server)
SELECT d.server, d.site_dir, d.size_bytes, CAST(d.baseline AS DOUBLE) AS baseline,
       (d.size_bytes - d.baseline) / greatest(mad.mad, 1.0) AS score,
       (d.size_bytes - d.baseline) / greatest(mad.mad, 1.0) > 5 AND d.size_bytes > 8000 AS outlier
FROM d JOIN mad USING (server)
"""


ASSIGN_FILES_TO_SITES_SQL = f"""
WITH sites AS ({_SITES_SQL}), f AS (SELECT DISTINCT server, path, kind FROM file_inventory)
SELECT s.server, s.site_dir, f.path, substr(f.path, length(s.site_dir) + 2) AS rel_path, f.kind
FROM sites s JOIN f ON f.server = s.server AND starts_with(f.path, s.site_dir || '/')
"""


def affected_plugin_prevalence_sql() -> str:
    return f"""
WITH ind AS ({indicator_sql()}), v AS ({site_verdicts_sql()}),
slugs AS (SELECT unnest([{", ".join("'" + x + "'" for x in R.SLUGS)}]) AS slug)
SELECT g.slug,
       (SELECT count(DISTINCT (server, site_dir)) FROM ind
          WHERE ind.slug = g.slug AND indicator = 'affected_plugin') AS sites,
       (SELECT count(DISTINCT (server, site_dir)) FROM ind
          WHERE ind.slug = g.slug AND indicator = 'backdoor_module') AS with_module,
       (SELECT count(DISTINCT (i.server, i.site_dir)) FROM ind i JOIN v USING (server, site_dir)
          WHERE i.slug = g.slug AND i.indicator = 'affected_plugin' AND v.is_compromised)
           AS compromised
FROM slugs g
"""
