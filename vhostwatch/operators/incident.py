"""After a compromise: what to clean, which passwords to change, what to restore.

All operators start from the scan's indicators and verdicts. File contents are
reduced to digests or to account names at the scan and never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.functions import rules as R
from vhostwatch.functions.graph import linked_groups
from vhostwatch.functions.sequence import latest_before
from vhostwatch.functions.skew import join_summary
from vhostwatch.operators.compromise import PLUGIN_INDICATORS, assign_to_sites
from vhostwatch.operators.retention import backup_files, expired_condition
from vhostwatch.sinks.tables import write_table

SITE = ["server", "site_dir"]
PAYLOAD_INDICATORS = ("dropper", "backdoor_class", "signature")
_CONFIG = "/wp-config.php"


def cleanup_plan(indicators: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per site, path and action, with the signs found at or below the path.

    Compromised sites get their config restored, droppers deleted, affected
    plugins replaced and other files naming the command host inspected. Where
    only a backdoor module or an affected plugin is present, the module is
    deleted or the plugin's version checked. Clean sites have no row.
    """
    status, ind = F.col("status"), F.col("indicator")
    config = F.concat("site_dir", F.lit(_CONFIG))
    compromised = status == "ACTIVELY COMPROMISED"
    action = (F.when(compromised & (ind == "dropper"), "delete")
              .when(compromised & (ind == "affected_plugin"), "replace")
              .when(compromised & (ind == "c2_reference") & (F.col("path") != config), "inspect")
              .when((status == "BACKDOOR PRESENT") & (ind == "backdoor_module"), "delete")
              .when((status == "AFFECTED PLUGIN DETECTED") & (ind == "affected_plugin"),
                    "check_version"))
    found = (indicators.join(verdicts.select(*SITE, "status"), SITE)
             .select(*SITE, "path", action.alias("action")).filter("action IS NOT NULL"))
    restored = verdicts.filter(compromised).select(
        *SITE, config.alias("path"), F.lit("restore").alias("action"))
    signs = indicators.select(*SITE, "indicator", F.explode(
        F.array_append(C.ancestors("path"), F.col("path"))).alias("path"))
    signs = signs.filter(F.length("path") > F.length("site_dir"))
    key = [*SITE, "path"]
    evidence = signs.groupBy(*key).agg(F.sort_array(F.collect_set("indicator")).alias("evidence"))
    return (found.unionByName(restored).distinct().join(evidence, key, "left")
            .withColumn("evidence", F.coalesce("evidence", F.array().cast("array<string>"))))


def _setting(name: str) -> Column:
    """Value of the first ``define('name', 'value')`` in a config, else null."""
    pattern = rf"""define\s*\(\s*(['"]){name}\1\s*,\s*(?:'([^']*)'|"([^"]*)")\s*\)"""
    content = F.col("content")
    value = F.concat(F.regexp_extract(content, pattern, 2), F.regexp_extract(content, pattern, 3))
    return F.when(content.rlike(pattern), value)


def site_accounts(files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each site's verdict with the database account its config names.

    Only user, host and database name are read, never the password.
    """
    configs = files.filter(F.col("path").endswith(_CONFIG)).select(
        "server", F.expr(f"left(path, length(path) - {len(_CONFIG)})").alias("site_dir"),
        _setting("DB_USER").alias("db_user"), _setting("DB_HOST").alias("db_host"),
        _setting("DB_NAME").alias("db_name")).distinct()
    return verdicts.select(*SITE, "is_compromised").join(configs, SITE, "left")


def exposed_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts used by a compromised site, and how many other sites share them."""
    return (accounts.filter("db_user IS NOT NULL").groupBy("server", "db_host", "db_user")
            .agg(F.count_if("is_compromised").alias("compromised_sites"),
                 F.count_if(~F.col("is_compromised")).alias("other_sites"),
                 F.sort_array(F.collect_set("db_name")).alias("db_names"))
            .filter("compromised_sites > 0"))


def clean_restore_points(verdicts: DataFrame, files: DataFrame, attacked: dt.datetime,
                         as_of: dt.datetime, days: int = R.DEFAULT_RETENTION_DAYS) -> DataFrame:
    """The newest backup from before ``attacked`` of every compromised site.

    ``expires`` tells that the retention plan at ``as_of`` would delete it.
    Sites in one vhost folder share its backups.
    """
    sites = verdicts.filter("is_compromised").select(
        *SITE, C.site_host("site_dir").alias("vhost"))
    old = backup_files(files).filter(F.col("mtime") < F.lit(attacked))
    best = F.struct((-F.unix_micros("mtime")).alias("age"), "path", "size_bytes", "mtime",
                    expired_condition(as_of, days).alias("expires"))
    points = old.groupBy("server", C.site_host("path").alias("vhost")).agg(
        F.count("*").alias("candidates"), F.min(best).alias("best"))
    return sites.join(points, ["server", "vhost"], "left").select(
        *SITE, F.coalesce("candidates", F.lit(0)).alias("candidates"), "best.path",
        "best.size_bytes", "best.mtime", "best.expires")


def clean_database_snapshots(accounts: DataFrame, indicators: DataFrame, files: DataFrame,
                             log: DataFrame) -> DataFrame:
    """The last database export from before each compromised site's infection.

    A site is infected from the earliest change of a file that marks it as
    compromised. ``run_at`` and ``size_bytes`` are null if no export is older,
    or if the site's database or the time of infection isn't known.
    """
    marks = indicators.filter(~F.col("indicator").isin(*PLUGIN_INDICATORS)).select(*SITE, "path").distinct()
    since = (marks.join(files.select("server", "path", "mtime"), ["server", "path"])
             .groupBy(*SITE).agg(F.min("mtime").alias("infected_at")))
    sites = (accounts.filter("is_compromised").select(*SITE, "db_name").join(since, SITE, "left")
             .withColumn("run_at", F.col("infected_at")))
    good = log.filter("status = 'success'").select("server", "db_name", "run_at", "size_bytes")
    return latest_before(sites, good, ["server", "db_name"], "run_at").select(
        *SITE, "db_name", "infected_at", "before.run_at", "before.size_bytes")


def _site_groups(kind: str, rows: DataFrame, *key: str) -> DataFrame:
    """Sites that share ``key``, as members of one group of this kind."""
    return rows.select(_node().alias("node"), F.to_json(F.struct(F.lit(kind).alias("kind"), *key)).alias("group"))


def _node() -> Column:
    """A site as one text that sorts by server, then folder."""
    return F.concat("server", F.lit("\0"), "site_dir")


def site_links(files: DataFrame, indicators: DataFrame, accounts: DataFrame,
               links: DataFrame) -> DataFrame:
    """Ways from one site to another, as ``(node, group)``: all sites of a group are linked.

    Sites are linked by a shared vhost folder, a shared database account, a
    payload with the same text, or a symbolic link below one that leads into
    the other. ``links`` holds resolved links (``server, path, real``).
    """
    sites = accounts.select(*SITE)
    folders = accounts.withColumn("vhost", C.site_host("site_dir")).filter("vhost <> ''")
    flagged = (indicators.filter(F.col("indicator").isin(*PAYLOAD_INDICATORS))
               .select("server", "path").distinct())
    payloads = assign_to_sites(_php_digests(files).join(flagged, ["server", "path"]), sites)
    # A trailing '/' makes the link's own target one of the folders above it.
    ends = links.select("server", F.col("path").alias("link"), F.explode(F.array(
        F.struct(F.lit("from").alias("side"), "path"),
        F.struct(F.lit("to").alias("side"), F.concat("real", F.lit("/")).alias("path")))).alias("end"))
    ends = assign_to_sites(ends.select("server", "link", "end.*"), sites)
    both = ends.groupBy("server", "link").agg(F.count_distinct("side").alias("sides")).filter("sides = 2")
    return (_site_groups("folder", folders, "server", "vhost")
            .unionByName(_site_groups("account", accounts.filter("db_user IS NOT NULL"),
                                      "server", "db_host", "db_user"))
            .unionByName(_site_groups("payload", payloads, "digest"))
            .unionByName(_site_groups("link", ends.join(both, ["server", "link"], "left_semi"),
                                      "server", "link")))


def incident_clusters(accounts: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Linked sites with at least one compromised site among them, one row per site.

    ``accounts`` lists every site with ``is_compromised``; ``links`` comes from
    ``site_links``. An incident is named after its first site.
    """
    roots = linked_groups(links, folder)
    sites = (accounts.select(*SITE, "is_compromised", _node().alias("node")).join(roots, "node", "left")
             .select(*SITE, "is_compromised", F.coalesce("root", "node").alias("root")))
    sites = write_table(sites, f"{folder}/sites")
    incidents = sites.groupBy("root").agg(
        F.count("*").alias("sites"), F.count_if("is_compromised").alias("infected_sites"))
    first = F.split("root", "\0")
    return join_summary(sites, incidents.filter("infected_sites > 0"), "root", "sites").select(
        *SITE, first[0].alias("incident_server"), first[1].alias("incident_site"), "is_compromised",
        "sites", "infected_sites")


def _php_digests(files: DataFrame) -> DataFrame:
    """Every PHP file that holds text, with its SHA-256."""
    php = F.col("path").endswith(".php") & (F.col("kind") == "file") & (F.col("content") != "")
    return files.filter(php).select(
        "server", "path", F.unhex(F.sha2("content", 256)).alias("digest")).distinct()


def payload_copies(files: DataFrame, indicators: DataFrame) -> DataFrame:
    """PHP files that are not flagged but hold exactly the text of a flagged one.

    Texts are compared by SHA-256, so only digests are shuffled.
    """
    php = _php_digests(files)
    flagged = (indicators.filter(F.col("indicator").isin(*PAYLOAD_INDICATORS))
               .groupBy("server", "path").agg(F.collect_set("indicator").alias("names")))
    payloads = php.join(flagged, ["server", "path"]).groupBy("digest").agg(
        F.count("*").alias("matched_files"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("names")))).alias("indicators"))
    return (php.join(payloads, "digest").join(flagged, ["server", "path"], "left_anti")
            .select("server", "path", "matched_files", "indicators"))
