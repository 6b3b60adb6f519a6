"""Does a site's Content-Security-Policy really stop injected scripts?

A site may send several policies; a script must pass all of them, so one that
blocks is enough. The header is judged at the scan and reduced to three flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C

RULES = {"csp_inline": "inline scripts", "csp_eval": "eval", "csp_any_host": "scripts from any host"}
_HEADER = "content-security-policy:"
_BLANKS = r"[ \t\f\r\n]+"


def _last_hop(lines: Column) -> Column:
    """Header lines after the last status line: those of the page itself."""
    status = F.transform(lines, lambda l, i: F.when(F.startswith(l, F.lit("HTTP/")), i + 1).otherwise(0))
    return F.slice(lines, F.coalesce(F.array_max(status), F.lit(0)) + 1, F.size(lines) + 1)


def _blocked(policy: Column) -> Column:
    """Which of ``RULES`` one policy (lower case) enforces."""
    directives = F.transform(F.split(policy, ";"), lambda d: F.split(F.regexp_replace(
        d, rf"^{_BLANKS}|{_BLANKS}\z", ""), _BLANKS))

    def sources(*names: str) -> Column:
        """Sources of the first of these directives that the policy has, else null."""
        return F.coalesce(*[F.try_element_at(F.filter(directives, lambda d: d[0] == name), F.lit(1))
                            for name in names])

    def holds(listed: Column, pattern: str) -> Column:
        return F.exists(F.slice(listed, 2, F.size(listed)), lambda s: s.rlike(pattern))

    scripts = sources("script-src-elem", "script-src", "default-src")
    dynamic = holds(scripts, r"^'strict-dynamic'\z")
    inline = ~holds(scripts, r"^'unsafe-inline'\z") | holds(scripts, r"^'(nonce|sha256|sha384|sha512)-") | dynamic
    evals = ~holds(sources("script-src", "default-src"), r"^'unsafe-eval'\z")
    hosts = ~holds(scripts, r"^(\*|https?:|data:)\z") | dynamic
    return F.struct(*[F.coalesce(blocks, F.lit(False)).alias(rule)
                      for rule, blocks in zip(RULES, (inline, evals, hosts))])


def script_policy_findings(sites: DataFrame, captures: DataFrame) -> DataFrame:
    """Three findings per reachable site: PASS if a policy blocks, else WARN."""
    headers = F.filter(_last_hop(C.header_lines(F.coalesce("raw_headers", F.lit("")))),
                       lambda l: F.startswith(F.lower(l), F.lit(_HEADER)))
    policies = F.flatten(F.transform(headers, lambda l: F.split(F.lower(F.substring(l, len(_HEADER) + 1, 1 << 30)), ",")))
    front = captures.filter("method = 'HEAD' AND path = '/'").select(
        "target", F.transform(policies, _blocked).alias("policies"))
    judged = front.select("target", F.size("policies").alias("sent"), *[
        F.exists("policies", lambda p: p[rule]).alias(rule) for rule in RULES])
    per_site = judged.groupBy("target").agg(
        F.max("sent").alias("sent"), *[F.bool_or(rule).alias(rule) for rule in RULES])
    found = sites.filter("reachable").select("target").join(per_site, "target", "left")

    def finding(rule: str, what: str) -> Column:
        blocks = F.coalesce(rule, F.lit(False))
        detail = (F.when(blocks, f"policy blocks {what}").when(F.col("sent") > 0, f"policy allows {what}")
                  .otherwise("Content-Security-Policy not sent"))
        return F.struct(F.lit(rule).alias("rule"), F.lit("HEAD").alias("method"), F.lit("/").alias("path"),
                        F.lit(0).alias("ordinal"), F.when(blocks, "PASS").otherwise("WARN").alias("severity"),
                        detail.alias("detail"))

    return found.select("target", F.explode(F.array(*[finding(*r) for r in RULES.items()])).alias("f")).select(
        "target", "f.*")
