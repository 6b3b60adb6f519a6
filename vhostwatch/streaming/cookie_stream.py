"""Grade Set-Cookie headers while captures stream in from a crawl.

Repeated captures are dropped with streaming de-duplication on the capture
key (the state holds only the key), the planned cookie requests of reachable
sites are a static table joined without state, and every graded line is
appended once through the file sink's commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.operators import http_audit as H
from vhostwatch.sources.tables import sites_from_targets


def cookie_requests(targets: DataFrame, rules: H.RuleSet = H.LINUX) -> DataFrame:
    """Static (target, method, path) keys whose Set-Cookie lines are graded."""
    sites = sites_from_targets(targets).filter(F.col("reachable"))
    plan = H.probe_plan(sites).select("target", "method", "path").distinct()
    return plan.filter(H.is_cookie_request(rules))


def stream_cookie_findings(captures: DataFrame, targets: DataFrame,
                           rules: H.RuleSet = H.LINUX) -> DataFrame:
    """Streaming cookie findings from a stream of raw captures."""
    lines = C.header_lines(F.coalesce(F.col("raw_headers"), F.lit("")))
    caps = (captures.select("target", "method", "path", lines.alias("lines"))
            .dropDuplicates(["target", "method", "path"]))
    # The request plan grows with the fleet, so it is joined, not broadcast.
    joined = caps.join(cookie_requests(targets, rules), ["target", "method", "path"])
    return joined.select("target", F.explode(H.cookie_request_findings(rules)).alias("f")).select(
        "target", "f.rule", "f.method", "f.path", "f.ordinal", "f.severity", "f.detail")
