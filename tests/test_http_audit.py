"""The Spark HTTP audit equals a plain-Python model of the rules, site by site."""

import os
from collections import Counter

import pytest

from tests.conftest import data_dir
from tests.http_reference import audit
from vhostwatch.operators import http_audit as H
from vhostwatch.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_reference_model(spark, scale):
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    f = H.audit_findings(read_table(spark, d, "targets"), read_table(spark, d, "http_captures"),
                         read_table(spark, d, "script_bodies"))
    got = Counter((r.target, r.rule, r.method, r.path, r.ordinal, r.severity,
                   r.detail if r.rule == "js_cookie_write" else None) for r in f.collect())
    want = Counter(f[:6] + (f[6] if f[1] == "js_cookie_write" else None,) for f in audit(d))
    extra, missing = got - want, want - got
    assert not extra and not missing, (list(extra)[:10], list(missing)[:10])
    keys = Counter((t, r, m, p, o) for t, r, m, p, o, _, _ in got.elements())
    assert max(keys.values()) == 1


def _model(scale):
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    return d, audit(d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scorecard_and_rule_summary(spark, scale):
    from tests.http_reference import site_reachability
    from vhostwatch.plans import http_jobs as HJ
    d, found = _model(scale)
    want = {}
    for t, reach in site_reachability(d).items():
        rows = [f for f in found if f[0] == t]
        c = Counter(f[5] for f in rows)
        want[t] = (c["PASS"], c["FAIL"], c["WARN"], (c["FAIL"] == 0) if reach else None)
    got = {r.target: (r.pass_count, r.fail_count, r.warn_count, r.compliant)
           for r in HJ.pci_compliance_scorecard(spark, d).collect()}
    assert got == want
    summary = Counter((f[1], f[5]) for f in found)
    sites = {}
    for f in found:
        sites.setdefault((f[1], f[5]), set()).add(f[0])
    got = {(r.rule, r.severity): (r.findings, r.sites)
           for r in HJ.findings_rule_summary(spark, d).collect()}
    assert got == {k: (n, len(sites[k])) for k, n in summary.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_header_prevalence_and_cookie_failures(spark, scale):
    import re
    from vhostwatch.functions import rules as R
    from vhostwatch.plans import http_jobs as HJ
    d, found = _model(scale)
    audited = {f[0] for f in found if f[1] == "reachable"}
    got = {r.header: (r.sites, r.missing_sites) for r in HJ.missing_header_prevalence(spark, d).collect()}
    assert got == {h: (len(audited), sum(1 for f in found if f[1] == h and f[5] == "WARN"))
                   for h in R.RECOMMENDED_HEADERS}
    want = {}
    for f in found:
        if f[1] == "cookie_flags" and f[5] == "FAIL":
            line = f[6]
            name = line.split(":", 1)[1].split("=", 1)[0].strip(" \t")
            w = want.setdefault(name, [0, set(), 0, 0, 0])
            w[0] += 1
            w[1].add(f[0])
            w[2] += not re.search(R.COOKIE_HTTPONLY, line, re.ASCII)
            w[3] += not re.search(R.COOKIE_SECURE, line, re.ASCII)
            w[4] += not re.search(R.COOKIE_SAMESITE, line, re.ASCII)
    got = {r.cookie_name: (r.fail_count, r.site_count, r.missing_httponly, r.missing_secure,
                           r.missing_samesite) for r in HJ.cookie_failures_by_name(spark, d).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3], v[4]) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_server_banner_inventory(spark, scale):
    import re
    from tests.http_reference import server_values
    from vhostwatch.functions import rules as R
    from vhostwatch.plans import http_jobs as HJ
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    counts = Counter()
    for t, vals in server_values(d).items():
        for v in (vals or {None}):
            counts[v] += 1
    want = {v: (n, None if v is None else bool(re.search(R.SERVER_LEAK, "Server: " + v, re.ASCII)))
            for v, n in counts.items()}
    got = {r.server_value: (r.site_count, r.leaks) for r in HJ.server_banner_inventory(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_headers_matches_line_model(spark, scale):
    import pandas as pd
    from tests.http_reference import lines_of, name_of
    from vhostwatch.plans import http_jobs as HJ
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    caps = pd.read_parquet(os.path.join(d, "http_captures.parquet"))
    want = set()
    seen = set()
    for r in caps.itertuples(index=False):
        key = (r.target, r.method, r.path)
        if key in seen:
            continue
        seen.add(key)
        hop = -1
        for i, line in enumerate(lines_of(r.raw_headers)):
            if line.startswith("HTTP/"):
                hop += 1
                parts = line.replace("\t", " ").split()
                want.add((*key, i, hop, None, parts[1] if len(parts) > 1 else None, line))
            else:
                value = line.split(":", 1)[1].strip(" \t") if ":" in line else None
                want.add((*key, i, hop, name_of(line), value, line))
    got = {(r.target, r.method, r.path, r.line_no, r.hop, r.name, r.value, r.line)
           for r in HJ.parse_headers(spark, d).collect()}
    assert got == want


RULES_OF_FAMILY = {
    "reachable": {"reachable"},
    "banners": {"x_powered_by", "server_banner", "aspnet_version", "x_generator"},
    "security_headers": {"x-frame-options", "x-content-type-options", "strict-transport-security",
                         "content-security-policy", "referrer-policy", "permissions-policy"},
    "public_cache": {"public_cache"}, "sensitive_cache": {"sensitive_cache"},
    "cookies": {"cookie_flags"}, "no_cookies": {"no_cookies"},
    "js_writes": {"js_cookie_write"}, "sourcebuster": {"sourcebuster"}, "wpforms": {"wpforms"},
    "no_client_side": {"no_client_side"},
}


@pytest.mark.parametrize("family", sorted(RULES_OF_FAMILY))
def test_each_family_alone_equals_full_audit(spark, family):
    d = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.01")
    args = [read_table(spark, d, n) for n in ("targets", "http_captures", "script_bodies")]
    full = Counter(tuple(r) for r in H.audit_findings(*args).collect()
                   if r.rule in RULES_OF_FAMILY[family])
    alone = Counter(tuple(r) for r in H.audit_findings(*args, families=[family]).collect())
    assert alone == full
