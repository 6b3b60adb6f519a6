"""Reports over repeated crawls: the same pages captured again and again.

Header text is reduced to severities or cookie flags at the scan. Only those
narrow values are shuffled, to drop repeated rows and to compare captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.operators import http_audit as H
from vhostwatch.sources.tables import sites_from_targets

_ABSOLUTE_URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://"
SEVERITIES = ("PASS", "WARN", "FAIL")


def _lines() -> Column:
    return C.header_lines(F.coalesce(F.col("raw_headers"), F.lit("")))


def _follow(lines: Column) -> Column:
    """Walk the redirect hops of an http request, line by line.

    Gives the scheme reached, whether any hop answered and whether the last
    one sends Strict-Transport-Security. A redirect counts by the first
    Location header of its hop; a relative one keeps the scheme.
    """
    start = F.struct(F.lit("http").alias("scheme"), F.lit(False).alias("answered"),
                     F.lit(False).alias("redirect"), F.lit(False).alias("hsts"))

    def step(state, line):
        new_hop = F.startswith(line, F.lit("HTTP/"))
        name = H.header_name(line)
        location = F.coalesce(~new_hop & (name == "location"), F.lit(False))
        scheme = F.lower(F.regexp_extract(H.header_value(line), _ABSOLUTE_URL, 1))
        redirect = F.coalesce(F.startswith(H.status_code(line), F.lit("3")), F.lit(False))
        return F.struct(
            F.when(location & state["redirect"] & (scheme != ""), scheme)
            .otherwise(state["scheme"]).alias("scheme"),
            (state["answered"] | new_hop).alias("answered"),
            F.when(new_hop, redirect).otherwise(state["redirect"] & ~location).alias("redirect"),
            F.when(new_hop, F.lit(False)).otherwise(
                state["hsts"] | F.coalesce(name == "strict-transport-security", F.lit(False)))
            .alias("hsts"))

    return F.aggregate(lines, start, step)


def tls_redirects(targets: DataFrame, captures: DataFrame) -> DataFrame:
    """Per reachable site: does plain http lead to https, and is HSTS sent.

    Judged on the site's latest HEAD request of ``http://<site>/``. A site
    without an answered request gets WARN for both rules.
    """
    sites = (sites_from_targets(targets).filter("reachable")
             .select("target", F.concat(F.lit("http://"), F.nullif(
                 F.regexp_extract("target", r"(?s)^.*?://(.*)\z", 1), F.lit(""))).alias("probe")))
    probes = (captures.filter((F.col("method") == "HEAD") & (F.col("path") == "/")
                              & F.col("target").startswith("http://"))
              .select(F.col("target").alias("probe"), "captured_at", _follow(_lines()).alias("end"))
              .groupBy("probe").agg(F.max(F.struct("captured_at", "end"))["end"].alias("end")))
    end = F.col("end")
    answered = F.coalesce(end["answered"], F.lit(False))
    rules = F.array(
        F.struct(F.lit("https_redirect").alias("rule"),
                 F.when(~answered, "WARN").when(end["scheme"] == "https", "PASS")
                 .otherwise("FAIL").alias("severity"),
                 F.when(~answered, "no answer over plain http")
                 .otherwise(F.concat(F.lit("ends at "), end["scheme"])).alias("detail")),
        F.struct(F.lit("hsts").alias("rule"),
                 F.when(answered & end["hsts"], "PASS").otherwise("WARN").alias("severity"),
                 F.when(~answered, "no answer over plain http")
                 .when(end["hsts"], "Strict-Transport-Security sent")
                 .otherwise("Strict-Transport-Security not sent").alias("detail")))
    return (sites.join(probes, "probe", "left")
            .select("target", F.explode(rules).alias("r"))
            .select("target", "r.rule", F.lit("HEAD").alias("method"), F.lit("/").alias("path"),
                    F.lit(0).alias("ordinal"), "r.severity", "r.detail"))


def cookie_flag_trend(captures: DataFrame) -> DataFrame:
    """Per cookie name and UTC capture date: cookies set and flags they lack."""
    def cookie(line):
        flags = [test.alias(name.lower()) for name, test in H.cookie_flags(line)]
        return F.struct(H.cookie_name(line).alias("cookie_name"), *flags)

    set_cookies = F.filter(_lines(), lambda line: H.header_name(line) == "set-cookie")
    cookies = (captures.filter(F.col("method").isin("GET", "POST"))
               .select("target", "captured_at", "method", "path",
                       F.transform(set_cookies, cookie).alias("cookies"))
               .filter(F.size("cookies") > 0).distinct()
               .select("target", F.to_date("captured_at").alias("capture_date"),
                       F.inline("cookies")))
    failing = ~(F.col("httponly") & F.col("secure") & F.col("samesite"))
    return cookies.groupBy("cookie_name", "capture_date").agg(
        F.count("*").alias("cookie_count"),
        F.count_if(failing).alias("fail_count"),
        F.count_distinct(F.when(failing, F.col("target"))).alias("site_count"),
        *[F.count_if(~F.col(flag)).alias(f"missing_{flag}")
          for flag in ("httponly", "secure", "samesite")])


def header_changes(captures: DataFrame) -> DataFrame:
    """Banner and security-header findings that changed since a site's last capture.

    Failed fetches are left out. A site's captures are compared in one
    window, which holds one narrow row per crawl.
    """
    graded = (captures.filter((F.col("method") == "HEAD") & (F.col("path") == "/")
                              & (F.col("raw_headers") != ""))
              .select("target", "captured_at", _lines().alias("lines"))
              .select("target", "captured_at", F.transform(
                  H.front_page_findings(), lambda f: F.struct(f["rule"], f["severity"]))
                  .alias("now"))
              .distinct())
    rank = F.array(*[F.lit(s) for s in SEVERITIES])
    before = F.lag("now").over(Window.partitionBy("target").orderBy("captured_at"))
    pairs = (graded.select("target", "captured_at", "now", before.alias("before"))
             .filter(F.col("before").isNotNull())
             .select("target", "captured_at", F.explode(F.arrays_zip("now", "before")).alias("z"))
             .select("target", F.col("z.now.rule").alias("rule"), "captured_at",
                     F.col("z.before.severity").alias("previous"),
                     F.col("z.now.severity").alias("severity")))
    worse = F.array_position(rank, F.col("severity")) > F.array_position(rank, F.col("previous"))
    return pairs.filter(F.col("previous") != F.col("severity")).withColumn(
        "change", F.when(worse, "worse").otherwise("better"))
