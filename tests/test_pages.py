"""Content-Security-Policy grades and the script inventory of a page.

Headers and pages are made up for the tests.
"""

import hashlib
import random

import pytest

from vhostwatch import schemas
from vhostwatch.operators.page_scripts import page_scripts
from vhostwatch.operators.script_policy import script_policy_findings

CSP = "Content-Security-Policy: "


@pytest.mark.parametrize("headers, blocked", [
    ("", "---"),
    ("HTTP/1.1 200 OK\nX: 1", "---"),
    (CSP + "default-src 'self'", "iea"),
    (CSP + "img-src 'self'", "---"),
    (CSP + "Script-Src 'Unsafe-Inline' 'unsafe-eval' *", "---"),
    (CSP + "script-src 'unsafe-inline' 'nonce-r4nd' https:", "ie-"),
    (CSP + "script-src 'unsafe-inline' 'sha256-abc=' data:", "ie-"),
    (CSP + "script-src 'unsafe-inline' 'strict-dynamic' https: 'unsafe-eval'", "i-a"),
    (CSP + "default-src *; script-src 'self'; script-src *", "iea"),
    (CSP + "script-src-elem 'unsafe-inline' http:;default-src 'self'", "-e-"),
    (CSP + "script-src-elem 'self'", "i-a"),
    (CSP + "script-src", "iea"),
    (CSP + "default-src *, \t script-src 'self' 'unsafe-eval'", "iea"),
    (CSP + "script-src 'unsafe-eval' *\r\ncontent-security-policy:script-src 'unsafe-inline' 'unsafe-eval'", "i-a"),
    ("Content-Security-Policy-Report-Only: default-src 'self'", "---"),
    ("HTTP/1.1 301\n" + CSP + "default-src 'self'\nHTTP/1.1 200 OK\nX: 1", "---"),
    ("HTTP/1.1 301\nX: 1\nHTTP/1.1 200 OK\n" + CSP + "default-src 'none'", "iea"),
    (CSP + " ;; default-src https://cdn.example http://*.example", "iea"),
])
def test_policies_block_what_they_say(spark, headers, blocked):
    sites = spark.createDataFrame([("https://a", True), ("https://b", False)], "target string, reachable boolean")
    captures = spark.createDataFrame([("https://a", "HEAD", "/", headers, None)] * 2
                                     + [("https://a", "GET", "/", CSP + "default-src 'self'", None)], schemas.HTTP_CAPTURES)
    got = {(r.target, r.rule): r.severity for r in script_policy_findings(sites, captures).collect()}
    assert got == {("https://a", rule): "PASS" if flag in blocked else "WARN"
                   for rule, flag in (("csp_inline", "i"), ("csp_eval", "e"), ("csp_any_host", "a"))}


def plain_scripts(body):
    """Tag and text of every script, read character by character."""
    low, at, found = body.lower(), 0, []
    while (at := low.find("<script", at)) >= 0:
        if at + 7 >= len(body) or body[at + 7] not in " \t\n\r\f\v/>":
            at += 1
            continue
        end, quote = at + 7, None
        while end < len(body) and (quote or body[end] != ">"):
            if quote:
                quote = None if body[end] == quote else quote
            elif body[end] in "\"'":
                quote = body[end]
            end += 1
        close = low.find("</script", end + 1)
        close = len(body) if close < 0 else close
        found.append((body[at + 7:end], body[end + 1:close]))
        at = close
    return found


def test_script_texts_equal_a_plain_scan(spark):
    rng = random.Random(9)
    parts = ["<script", "<SCRIPT ", "</script", ">", '"', "'", " ", "/", "x", "<", "\n", "é", "<scripts>", "a=b"]
    bodies = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    sites = spark.createDataFrame([(f"https://{i}", True) for i in range(len(bodies))], "target string, reachable boolean")
    captures = spark.createDataFrame([(f"https://{i}", "GET", "/checkout/", None, b) for i, b in enumerate(bodies)],
                                     schemas.HTTP_CAPTURES)
    rows, _ = page_scripts(sites, captures, spark.createDataFrame([], schemas.SCRIPT_BODIES))
    want = {(f"https://{i}", n, hashlib.sha256(text.encode()).hexdigest())
            for i, body in enumerate(bodies) for n, (_, text) in enumerate(plain_scripts(body))}
    assert {(r.target, r.ordinal, r.sha256) for r in rows.collect()} == want


def test_script_addresses_and_attributes(spark):
    tags = ["", " src=/js/a.js", " SRC = '//cdn.example/b.js' integrity=sha256-x", " data-src='/no.js'",
            " title='a src=/no.js' src=\"https://A.example:8443/c.js\" integrity=''", " src=rel.js src=/second.js",
            " async src='http://other.example/d.js' INTEGRITY=\"y\"", " src=https://b.example.a.example"]
    body = "<p>" + "".join(f"<script{t}>t{i}</script>" for i, t in enumerate(tags))
    sites = spark.createDataFrame([("https://a.example", True), ("https://b.example", True), ("https://c.example", None)],
                                  "target string, reachable boolean")
    captures = spark.createDataFrame([("https://a.example", "GET", "/checkout/", None, body)] * 2
                                     + [("https://b.example", "GET", "/cart/", None, body)], schemas.HTTP_CAPTURES)
    scripts = spark.createDataFrame([("https://cdn.example/b.js", "lib")], schemas.SCRIPT_BODIES)
    rows, uncaptured = page_scripts(sites, captures, scripts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r)[1:] for r in sorted(rows.collect(), key=lambda r: r.ordinal)] == [
        (0, None, False, False, digest("t0")), (1, "https://a.example/js/a.js", False, False, None),
        (2, "https://cdn.example/b.js", True, True, digest("lib")), (3, None, False, False, digest("t3")),
        (4, "https://A.example:8443/c.js", False, False, None), (5, "rel.js", False, False, None),
        (6, "http://other.example/d.js", True, True, None), (7, "https://b.example.a.example", True, False, None)]
    assert [r.target for r in uncaptured.collect()] == ["https://b.example"]
