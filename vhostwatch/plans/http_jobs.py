"""HTTP compliance jobs over a folder of fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch.functions import rules as R
from vhostwatch.operators import http_audit as H
from vhostwatch.operators.page_scripts import page_scripts
from vhostwatch.operators.script_policy import script_policy_findings
from vhostwatch.sinks import report as rep
from vhostwatch.sinks.tables import publish, run_dir, write_table
from vhostwatch.sources.loaders import load_http_captures
from vhostwatch.sources.tables import read_table, sites_from_targets

# Reference SQL (DuckDB) for the probe plan, used by the tests.
PROBE_PLAN_SQL = """
WITH s AS (
    SELECT regexp_replace(target, '/$', '') AS target, min(extra_paths) AS extra_paths
    FROM targets GROUP BY 1
), l AS (
    SELECT target, list_concat(['/', '/wp-login.php', '/wp-admin/', '/wp-admin/admin-ajax.php',
                                '/shop/', '/cart/', '/checkout/', '/my-account/'],
                               coalesce(extra_paths, [])) AS paths FROM s
), e AS (
    SELECT target, CAST(generate_subscripts(paths, 1) - 1 AS INTEGER) AS path_index,
           unnest(paths) AS path FROM l
)
SELECT target, 'HEAD' AS method, path_index, path,
       CASE WHEN path IN ('/', '/shop/') THEN 'public' ELSE 'sensitive' END AS category
FROM e WHERE path_index < 8
UNION ALL
SELECT target, 'GET', path_index, path,
       CASE WHEN path_index >= 8 THEN 'extra' WHEN path IN ('/', '/shop/') THEN 'public'
            ELSE 'sensitive' END FROM e
UNION ALL
SELECT target, 'POST', 3, '/wp-admin/admin-ajax.php', 'post' FROM s
"""

CAPTURE_FINAL_STATUS_SQL = r"""
WITH c AS (SELECT DISTINCT target, method, path, raw_headers FROM http_captures),
l AS (
    SELECT target, method, path,
           list_filter(string_split(coalesce(raw_headers, ''), chr(10)),
                       lambda x: starts_with(x, 'HTTP/')) AS st
    FROM c
)
SELECT target, method, path, CAST(len(st) AS INTEGER) AS hops,
       nullif(regexp_extract(st[-1], '^[^ \t]*[ \t]+([^ \t\r]+)', 1), '') AS final_status,
       len(st) > 1 AS redirected
FROM l
"""


def _inputs(spark, data_dir):
    return (read_table(spark, data_dir, "targets"), read_table(spark, data_dir, "http_captures"),
            read_table(spark, data_dir, "script_bodies"))


def _findings(spark, data_dir, rules=H.LINUX, families=H.FAMILIES):
    targets, captures, scripts = _inputs(spark, data_dir)
    return H.audit_findings(targets, captures, scripts, rules, families)


def probe_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered list of requests the audit needs for each site."""
    return H.probe_plan(sites_from_targets(read_table(spark, data_dir, "targets")))


def parse_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured header text split into numbered lines with name and value."""
    return H.parse_headers(read_table(spark, data_dir, "http_captures"))


def capture_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured response: redirect hops and the final status code."""
    return H.final_status(read_table(spark, data_dir, "http_captures"))


def pci_http_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audit under the Linux rule set: writes findings and scorecard."""
    folder = run_dir(spark, "pci_http_audit", out_dir)
    targets = read_table(spark, data_dir, "targets")
    findings = write_table(_findings(spark, data_dir), f"{folder}/findings")
    write_table(H.scorecard(targets, findings), f"{folder}/scorecard")
    rep.write_report(rep.findings_report(findings), f"{folder}/report")
    publish(spark, folder, {"tables": ["findings", "scorecard", "report"], "rules": "linux"})
    return findings


def pci_http_audit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit under the smaller Windows rule set (no client-side checks)."""
    return _findings(spark, data_dir, H.WINDOWS)


def pci_compliance_scorecard(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Per site: PASS, FAIL, WARN counts and compliance; written as a table."""
    folder = run_dir(spark, "pci_compliance_scorecard", out_dir)
    card = H.scorecard(read_table(spark, data_dir, "targets"), _findings(spark, data_dir))
    out = write_table(card, f"{folder}/scorecard")
    publish(spark, folder, {"tables": ["scorecard"]})
    return out


def reachability_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One PASS per site that answered."""
    sites = sites_from_targets(read_table(spark, data_dir, "targets"))
    return sites.filter(F.col("reachable")).select(
        "target", F.lit("reachable").alias("rule"), F.lit(None).cast("string").alias("method"),
        F.lit(None).cast("string").alias("path"), F.lit(0).alias("ordinal"),
        F.lit("PASS").alias("severity"), F.lit("site answered").alias("detail"))


def banner_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four banner-disclosure findings per reachable site."""
    return _findings(spark, data_dir, families=["banners"])


def cookie_attribute_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """HttpOnly / Secure / SameSite grading of every Set-Cookie line."""
    return _findings(spark, data_dir, families=["cookies"])


def cookie_absence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One WARN per reachable site that set no cookie on any GET."""
    return _findings(spark, data_dir, families=["no_cookies"])


def sensitive_cache_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitive pages must forbid caching."""
    return _findings(spark, data_dir, families=["sensitive_cache"])


def public_cache_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public pages should send Cache-Control."""
    return _findings(spark, data_dir, families=["public_cache"])


def security_header_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six recommended security headers on the home page."""
    return _findings(spark, data_dir, families=["security_headers"])


def js_cookie_write_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie writes in page scripts, graded for the Secure attribute."""
    return _findings(spark, data_dir, families=["js_writes"])


def sourcebuster_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sourcebuster tracker configured for secure cookies?"""
    return _findings(spark, data_dir, families=["sourcebuster"])


def wpforms_tracker_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """WPForms user-journey tracker cookie or script on the first page showing it."""
    return _findings(spark, data_dir, families=["wpforms"])


def client_side_absence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One WARN per reachable site without client-side cookie evidence."""
    return _findings(spark, data_dir, families=["no_client_side"])


def cookie_failures_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie names that most often lack HttpOnly, Secure or SameSite."""
    targets, captures, _ = _inputs(spark, data_dir)
    lines = H.cookie_lines(targets, captures)
    fails = lines.filter(~(F.col("httponly") & F.col("secure") & F.col("samesite")))
    return fails.groupBy("cookie_name").agg(
        F.count(F.lit(1)).alias("fail_count"),
        F.count_distinct("target").alias("site_count"),
        F.count_if(~F.col("httponly")).alias("missing_httponly"),
        F.count_if(~F.col("secure")).alias("missing_secure"),
        F.count_if(~F.col("samesite")).alias("missing_samesite"))


def missing_header_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recommended header: share of reachable sites that do not send it.

    Every audited site has exactly one finding per header, so the per-header
    row count is the number of audited sites.
    """
    f = _findings(spark, data_dir, families=["security_headers"])
    counts = f.groupBy(F.col("rule").alias("header")).agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(F.col("severity") == "WARN").alias("missing_sites"))
    headers = spark.createDataFrame([(h,) for h in R.RECOMMENDED_HEADERS], "header string")
    # counts holds at most one row per recommended header: bounded broadcast.
    out = headers.join(F.broadcast(counts), "header", "left")
    sites = F.coalesce(F.col("sites"), F.lit(0)).cast("bigint")
    missing = F.coalesce(F.col("missing_sites"), F.lit(0)).cast("bigint")
    return out.select("header", sites.alias("sites"), missing.alias("missing_sites"),
                      F.when(sites > 0, missing / sites).cast("double").alias("missing_share"))


def _server_values(spark, data_dir):
    """(site, Server value) pairs of reachable sites; null for sites without one."""
    targets, captures, _ = _inputs(spark, data_dir)
    sites = sites_from_targets(targets).filter(F.col("reachable")).select("target")
    head = H.capture_features(captures.filter((F.col("method") == "HEAD")
                                              & (F.col("path") == "/")), with_body=False)
    vals = F.transform(F.filter("lines", lambda l: H.header_name(l) == "server"), H.header_value)
    # Repeated captures give the same (site, value) pairs; the final distinct
    # removes them, so the header text is never de-duplicated itself.
    per = sites.join(head.select("target", vals.alias("vals")), "target", "left")
    exploded = per.select("target", F.explode_outer(
        F.when(F.size("vals") > 0, F.col("vals"))).alias("server_value"))
    return exploded.distinct()


def server_banner_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server banner values of reachable sites and whether each leaks details."""
    pairs = _server_values(spark, data_dir)
    leaks = F.when(F.col("server_value").isNotNull(),
                   F.concat(F.lit("Server: "), F.col("server_value")).rlike(R.SERVER_LEAK))
    return pairs.groupBy("server_value").agg(F.count(F.lit(1)).alias("site_count")) \
        .withColumn("leaks", leaks)


def approx_server_banner_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximately the ten most common Server values across reachable sites.

    A frequent-items sketch per partition, merged: memory is bounded by the
    number of tracked items, not by the number of distinct values.
    """
    pairs = _server_values(spark, data_dir).filter(F.col("server_value").isNotNull())
    top = pairs.agg(F.expr(f"approx_top_k(server_value, {int(k)}, 10000)").alias("t"))
    return top.select(F.explode("t").alias("e")).select(
        F.col("e.item").alias("server_value"), F.col("e.count").cast("bigint").alias("site_count"))


def findings_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide counts of findings per rule and severity."""
    return _findings(spark, data_dir).groupBy("rule", "severity").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("target").alias("sites"))


def http_capture_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean captures table; malformed rows quarantined with a reason."""
    folder = run_dir(spark, "http_capture_load", out_dir)
    clean, bad = load_http_captures(read_table(spark, data_dir, "http_captures"))
    out = write_table(clean, f"{folder}/captures")
    write_table(bad, f"{folder}/captures_quarantine")
    publish(spark, folder, {"tables": ["captures", "captures_quarantine"]})
    return out


def csp_script_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each site's Content-Security-Policy stops inline scripts, eval and foreign hosts."""
    return script_policy_findings(sites_from_targets(read_table(spark, data_dir, "targets")),
                                  read_table(spark, data_dir, "http_captures"))


def payment_page_scripts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every script on the payment pages; sites without a captured page are written beside it."""
    folder = run_dir(spark, "payment_page_scripts", out_dir)
    targets, captures, scripts = _inputs(spark, data_dir)
    found, uncaptured = page_scripts(sites_from_targets(targets), captures, scripts)
    write_table(uncaptured, f"{folder}/not_captured")
    found = write_table(found, f"{folder}/scripts")
    publish(spark, folder, {"tables": ["scripts", "not_captured"]})
    return found
