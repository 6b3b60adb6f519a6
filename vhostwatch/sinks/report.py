"""Audit report sink: results with remediation advice, ordered by site.

Advice is a small literal table (one row per rule or status), joined with a
broadcast that is bounded by the number of rules. Output is range-partitioned
on the ordering key and sorted within partitions, so one huge server is
spread over many writers while every file stays in site order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Remediation advice per compromise status and per HTTP rule.
STATUS_ADVICE = {
    "ACTIVELY COMPROMISED": "Isolate the site, restore clean files from a known-good backup, "
                            "rotate database and salt secrets, then remove affected plugins.",
    "BACKDOOR PRESENT": "Delete the plugin's analytics module and the plugin itself, then "
                        "reinstall a clean release and review admin accounts.",
    "AFFECTED PLUGIN DETECTED": "Update or remove the plugin; the installed copy is on the "
                                "list of hijacked releases.",
    "CLEAN": "No action needed.",
}
RULE_ADVICE = {
    "reachable": "No action needed.",
    "x_powered_by": "Remove the X-Powered-By header (expose_php = Off, or strip it at the proxy).",
    "server_banner": "Reduce the Server header to a product name without version or OS.",
    "aspnet_version": "Disable X-AspNet-Version and X-AspNetMvc-Version headers.",
    "x_generator": "Remove the X-Generator header.",
    "cookie_flags": "Set HttpOnly, Secure and SameSite on every cookie.",
    "no_cookies": "Check cookie flags manually; no cookie was set on the probed pages.",
    "sensitive_cache": "Send Cache-Control: no-store, no-cache, private on sensitive pages.",
    "public_cache": "Send an explicit Cache-Control header on public pages.",
    "js_cookie_write": "Add the Secure attribute to cookies written from scripts.",
    "sourcebuster": "Initialise Sourcebuster with secure: true.",
    "wpforms": "Enable secure cookies for the WPForms user-journey tracker.",
    "no_client_side": "Review client-side cookies manually; none were found.",
    "x-frame-options": "Send X-Frame-Options: SAMEORIGIN.",
    "x-content-type-options": "Send X-Content-Type-Options: nosniff.",
    "strict-transport-security": "Send Strict-Transport-Security with a long max-age.",
    "content-security-policy": "Define a Content-Security-Policy.",
    "referrer-policy": "Send a Referrer-Policy such as strict-origin-when-cross-origin.",
    "permissions-policy": "Send a Permissions-Policy limiting powerful features.",
}


def _advice(df: DataFrame, key: str, table: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    adv = spark.createDataFrame(list(table.items()), f"{key} string, advice string")
    return df.join(F.broadcast(adv), key, "left")


def verdict_report(verdicts: DataFrame) -> DataFrame:
    """Verdicts with advice, one line of text per site."""
    with_adv = _advice(verdicts, "status", STATUS_ADVICE)
    line = F.format_string("%s\t%s\t%s", F.col("site_dir"), F.col("status"),
                           F.coalesce(F.col("advice"), F.lit("")))
    return with_adv.select("server", F.col("site_dir").alias("site"), "status", "advice",
                           line.alias("line"))


def evidence_report(indicators: DataFrame) -> DataFrame:
    """What was found at each site, one indented line of text per plugin, module or file."""
    line = F.concat_ws("\t", F.lit(""), "site_dir", "indicator", "slug", "path", "detail")
    return indicators.select("server", F.col("site_dir").alias("site"),
                             F.col("indicator").alias("status"),
                             F.lit(None).cast("string").alias("advice"), line.alias("line"))


def findings_report(findings: DataFrame) -> DataFrame:
    """All findings, one line of text each, with advice for those that did not pass."""
    with_adv = _advice(findings, "rule", RULE_ADVICE).withColumn(
        "advice", F.when(F.col("severity") != "PASS", F.col("advice")))
    line = F.format_string("%s\t%s\t%s %s\t%s\t%s", F.col("target"), F.col("severity"),
                           F.coalesce(F.col("method"), F.lit("-")),
                           F.coalesce(F.col("path"), F.lit("-")), F.col("rule"),
                           F.coalesce(F.col("advice"), F.lit("")))
    return with_adv.select(F.col("target").alias("site"), "rule", "severity", "method", "path",
                           "ordinal", "detail", "advice", line.alias("line"))


def write_report(report: DataFrame, path: str, fmt: str = "parquet",
                 group: str | None = None) -> None:
    """Store a report ordered by site, then by ``part`` if it has that column.

    ``fmt='text'`` writes the ``line`` column as plain text, one folder per
    value of ``group`` (for example per server); other formats write the table.
    """
    order = [c for c in (group, "site", "part", "line") if c in report.columns]
    ordered = report.repartitionByRange(*order).sortWithinPartitions(*order)
    if fmt == "text":
        cols = [group, "line"] if group else ["line"]
        w = ordered.select(*cols).write.mode("errorifexists")
        if group:
            w = w.partitionBy(group)
        w.text(path)
    else:
        w = ordered.write.mode("errorifexists").format(fmt)
        if group:
            w = w.partitionBy(group)
        w.save(path)
