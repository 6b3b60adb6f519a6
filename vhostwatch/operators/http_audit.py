"""HTTP compliance audit from captured responses (PCI-DSS header, cookie and
cache rules, plus client-side cookie checks).

Plan shape:

* ``capture_features`` reduces each capture at the scan: header text becomes
  an array of lines and the body becomes a few flags, the first script
  sources and the first cookie writes. Bodies never reach a shuffle.
* The probe plan is generated per site row (no shuffle) and joined to the
  narrow capture features; the per-site rules are one aggregation keyed by
  ``target``. Repeated captures need no shuffle of their own, because every
  per-site aggregate ignores repeats.
* Every rule is evaluated in one pass: each planned request yields an array
  of findings, the per-site rules are added in the grouped step, and a single
  ``explode`` produces the findings table.

Rule sets are data (``LINUX`` and ``WINDOWS``); the operators are the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.functions import rules as R
from vhostwatch.sources.loaders import each_key_once
from vhostwatch.sources.tables import sites_from_targets

FINDING_COLUMNS = ["target", "rule", "method", "path", "ordinal", "severity", "detail"]


@dataclass(frozen=True)
class RuleSet:
    """Differences between the Linux (default) and Windows audits."""

    name: str
    count_reachable: bool
    header_at_line_start: bool      # X-Powered-By, X-Generator, Cache-Control
    server_leak: str
    server_fail_per_line: bool
    check_aspnet: bool
    cookie_paths: tuple[str, ...] | None   # None: every planned GET path
    cookie_on_post: bool
    cookie_secure: str
    cookie_name_any_position: bool  # Linux: header name test, Windows: line start
    sensitive_paths: tuple[str, ...]
    status_from_last_hop: bool      # Windows: any line with both '404' and 'HTTP'
    warn_on_403: bool
    client_side: bool
    # Limits of the client-side checks; None lifts one.
    min_page_chars: int | None = R.MIN_PAGE_CHARS
    max_js_writes: int | None = R.MAX_JS_WRITES
    js_detail_chars: int | None = R.JS_DETAIL_CHARS
    max_script_bytes: int | None = R.MAX_SCRIPT_BYTES


LINUX = RuleSet("linux", True, True, R.SERVER_LEAK, False, True, None, True, R.COOKIE_SECURE,
                True, R.SENSITIVE_PATHS, True, True, True)
WINDOWS = RuleSet("windows", False, False, R.WINDOWS_SERVER_LEAK, True, False,
                  R.WINDOWS_COOKIE_PATHS, False, R.WINDOWS_COOKIE_SECURE, False,
                  R.WINDOWS_SENSITIVE_PATHS, False, False, False)


# Rule families the audit can be limited to; all of them by default.
FAMILIES = ("reachable", "banners", "security_headers", "public_cache", "sensitive_cache",
            "cookies", "no_cookies", "js_writes", "sourcebuster", "wpforms", "no_client_side")
CLIENT_SIDE = {"js_writes", "sourcebuster", "wpforms", "no_client_side"}


# --- probe plan ------------------------------------------------------------

def _requests(distinct_gets: bool) -> Column:
    """Array of planned requests of one site (columns ``target``, ``extra_paths``).

    HEAD on each default path, GET on every entry of the path list (defaults
    then extra paths; with ``distinct_gets`` only the first entry of each
    distinct path), and the one POST. Built per row, so the plan needs no
    shuffle and the sites table is read once.
    """
    n = len(R.DEFAULT_PATHS)
    defaults = F.array(*[F.lit(p) for p in R.DEFAULT_PATHS])
    paths = F.concat(defaults, F.coalesce(F.col("extra_paths"), F.array().cast("array<string>")))

    def request(method, index, path):
        category = (F.when(index >= n, "extra").when(path.isin(*R.PUBLIC_PATHS), "public")
                    .otherwise("sensitive"))
        return F.struct(F.lit(method).alias("method"), index.cast("int").alias("path_index"),
                        path.alias("path"), category.alias("category"))

    heads = F.transform(defaults, lambda p, i: request("HEAD", i, p))
    if distinct_gets:
        gets = F.transform(F.array_distinct(paths),
                           lambda p: request("GET", F.array_position(paths, p) - 1, p))
    else:
        gets = F.transform(paths, lambda p, i: request("GET", i, p))
    post = F.array(F.struct(F.lit("POST").alias("method"),
                            F.lit(R.DEFAULT_PATHS.index(R.POST_PATH)).cast("int").alias("path_index"),
                            F.lit(R.POST_PATH).alias("path"), F.lit("post").alias("category")))
    return F.concat(heads, gets, post)


def probe_plan(sites: DataFrame) -> DataFrame:
    """Ordered requests per site: HEAD on each default path, GET on every path
    of the list (defaults then extra paths, repeats kept), one POST.
    """
    return sites.select("target", F.explode(_requests(False)).alias("r")).select(
        "target", "r.method", "r.path_index", "r.path", "r.category")


# --- header lines ----------------------------------------------------------

def _blank_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def header_name(line: Column) -> Column:
    """Text before the first ':', trimmed, lower case; null without ':'."""
    return F.when(F.contains(line, F.lit(":")),
                  F.lower(_blank_trim(F.substring_index(line, ":", 1))))


def header_value(line: Column) -> Column:
    """Text after the first ':', trimmed of blanks; null without ':'."""
    return F.when(F.contains(line, F.lit(":")),
                  _blank_trim(F.regexp_extract(line, r"(?s)^[^:]*:(.*)\z", 1)))


def _starts(line: Column, name: str) -> Column:
    return F.startswith(F.lower(line), F.lit(name + ":"))


def _has(line: Column, name: str, at_start: bool) -> Column:
    return _starts(line, name) if at_start else F.contains(F.lower(line), F.lit(name + ":"))


def status_code(line: Column) -> Column:
    """Second blank-separated word of a status line."""
    return F.nullif(F.regexp_extract(line, r"^[^ \t]*[ \t]+([^ \t]+)", 1), F.lit(""))


def _status_lines(lines: Column) -> Column:
    return F.filter(lines, lambda l: F.startswith(l, F.lit("HTTP/")))


def parse_headers(captures: DataFrame) -> DataFrame:
    """Numbered header lines of every distinct capture, across all hops."""
    distinct = each_key_once(captures.select("target", "method", "path", "raw_headers"),
                             "target", "method", "path")
    lines = C.header_lines(F.coalesce(F.col("raw_headers"), F.lit("")))
    is_status = F.startswith(F.col("line"), F.lit("HTTP/"))
    starts = F.filter(F.transform("lines", lambda l, i: F.when(F.startswith(l, F.lit("HTTP/")), i)),
                      lambda i: i.isNotNull())
    exploded = (distinct.select("target", "method", "path", lines.alias("lines"))
                .select("target", "method", "path", starts.alias("starts"),
                        F.posexplode("lines").alias("line_no", "line")))
    hop = F.size(F.filter("starts", lambda i: i <= F.col("line_no"))) - 1
    return exploded.select(
        "target", "method", "path", F.col("line_no").cast("int"), hop.cast("int").alias("hop"),
        F.when(is_status, F.lit(None).cast("string")).otherwise(header_name(F.col("line")))
        .alias("name"),
        F.when(is_status, status_code(F.col("line"))).otherwise(header_value(F.col("line")))
        .alias("value"),
        "line")


def final_status(captures: DataFrame) -> DataFrame:
    """Per distinct capture: redirect hop count and the final status code.

    The header text is reduced to these three values before repeats are
    dropped, so no text crosses the shuffle.
    """
    status = _status_lines(C.header_lines(F.coalesce(F.col("raw_headers"), F.lit(""))))
    hops = F.size(status)
    return captures.select(
        "target", "method", "path", hops.cast("int").alias("hops"),
        status_code(F.try_element_at(status, F.lit(-1))).alias("final_status"),
        (hops > 1).alias("redirected")).distinct()


# --- capture features ------------------------------------------------------

def capture_features(captures: DataFrame, rules: RuleSet = LINUX,
                     with_body: bool = True) -> DataFrame:
    """One narrow row per capture: header lines and body facts.

    Bodies are reduced here, at the scan, to: page eligibility, the first
    cookie writes, the tracker flags and the script sources that matter.
    With ``with_body=False`` (or a rule set without client-side checks) the
    body column is never read.
    """
    body = F.col("body")
    lines = C.header_lines(F.coalesce(F.col("raw_headers"), F.lit("")))
    if not (rules.client_side and with_body):
        return captures.select("target", "method", "path", lines.alias("lines"))
    # Body rules only look at eligible GET pages; every other body is
    # replaced by null before any regular expression runs. Cheap literal
    # tests guard the costlier patterns.
    trimmed_len = F.length(F.rtrim(body, F.lit("\r\n")))
    eligible = (F.col("method") == "GET") & F.coalesce(
        trimmed_len >= (rules.min_page_chars or 0), F.lit(False))
    page = F.when(eligible, body)
    sbjs = C.rlike(page, R.SBJS)
    writes = F.regexp_extract_all(page, F.lit(R.JS_WRITE), 0)
    if rules.max_js_writes is not None:
        writes = F.slice(writes, 1, rules.max_js_writes)
    want_srcs = sbjs | C.rlike(page, "(?i)" + R.WPF_SCRIPT)
    srcs = F.when(want_srcs, F.regexp_extract_all(page, F.lit(R.SCRIPT_SRC), 1))
    wpf_body = F.when(C.rlike(page, "(?i)" + R.WPF_COOKIE),
                      C.rlike(page, r"(?imd)^(?!.*(?:src=|/\*|<!--)).*" + R.WPF_COOKIE))
    return captures.select(
        "target", "method", "path", lines.alias("lines"),
        eligible.alias("eligible"),
        writes.alias("js_writes"),
        sbjs.alias("sbjs"),
        F.when(sbjs, F.try_element_at(F.filter(srcs, lambda s: s.rlike(R.SBJS)), F.lit(1)))
        .alias("sb_src"),
        (sbjs & C.rlike(page, R.SBJS_SECURE)).alias("sb_body_secure"),
        F.coalesce(F.exists(srcs, lambda s: F.contains(F.lower(s), F.lit(R.WPF_SCRIPT))),
                   F.lit(False)).alias("wpf_script"),
        F.coalesce(wpf_body, F.lit(False)).alias("wpf_body"),
    )


def script_flags(scripts: DataFrame, rules: RuleSet = LINUX) -> DataFrame:
    """Per script URL: do its first ``max_script_bytes`` configure secure cookies."""
    content = F.col("content")
    if rules.max_script_bytes is not None:
        content = C.utf8_prefix(content, rules.max_script_bytes)
    return scripts.select(F.col("url").alias("sb_url"),
                          C.rlike(content, R.SBJS_SECURE).alias("script_secure"))


# --- findings --------------------------------------------------------------

def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _finding(rule, method, path, ordinal, severity, detail) -> Column:
    return F.struct(_as_col(rule).cast("string").alias("rule"),
                    _as_col(method).cast("string").alias("method"),
                    _as_col(path).cast("string").alias("path"),
                    _as_col(ordinal).cast("int").alias("ordinal"),
                    _as_col(severity).cast("string").alias("severity"),
                    _as_col(detail).cast("string").alias("detail"))


def _none() -> Column:
    return F.array().cast(
        "array<struct<rule:string,method:string,path:string,ordinal:int,severity:string,"
        "detail:string>>")


def _cookie_lines(lines: Column, rules: RuleSet) -> Column:
    if rules.cookie_name_any_position:
        return F.filter(lines, lambda l: header_name(l) == "set-cookie")
    return F.filter(lines, lambda l: _starts(l, "set-cookie"))


def cookie_name(line: Column) -> Column:
    """Cookie name: after the header name and ':' up to the first '=', trimmed."""
    rest = F.regexp_extract(line, r"(?s)^[^:]*:(.*)\z", 1)
    return _blank_trim(F.substring_index(rest, "=", 1))


def cookie_flags(line: Column, rules: RuleSet = LINUX) -> list[tuple[str, Column]]:
    return [("HttpOnly", line.rlike(R.COOKIE_HTTPONLY)),
            ("Secure", line.rlike(rules.cookie_secure)),
            ("SameSite", line.rlike(R.COOKIE_SAMESITE))]


def cookie_request_findings(rules: RuleSet) -> Column:
    method, path = F.col("method"), F.col("path")

    def one(l, i):
        flags = cookie_flags(l, rules)
        ok = flags[0][1] & flags[1][1] & flags[2][1]
        detail = F.when(ok, F.concat(cookie_name(l), F.lit(": HttpOnly, Secure and SameSite set"))) \
            .otherwise(F.concat(cookie_name(l), F.lit(": missing "), C.missing_list(flags)))
        return _finding("cookie_flags", method, path, i, F.when(ok, "PASS").otherwise("FAIL"),
                        detail)
    return F.transform(_cookie_lines(F.col("lines"), rules), one)


def _banner_findings(rules: RuleSet) -> Column:
    lines = F.col("lines")
    at = rules.header_at_line_start

    def first(name):
        return F.try_element_at(F.filter(lines, lambda l: _has(l, name, at)), F.lit(1))

    xpb = first("x-powered-by")
    server_lines = F.filter(lines, lambda l: _starts(l, "server"))
    leaking = F.filter(server_lines, lambda l: l.rlike(rules.server_leak))
    xgen = first("x-generator")
    out = [_finding("x_powered_by", "HEAD", "/", 0, F.when(xpb.isNotNull(), "FAIL").otherwise("PASS"),
                    F.coalesce(xpb, F.lit("X-Powered-By not sent")))]
    if rules.server_fail_per_line:
        server = F.when(F.size(leaking) > 0, F.transform(
            leaking, lambda l, i: _finding("server_banner", "HEAD", "/", i, "FAIL", l)))
        server = server.otherwise(F.array(_finding(
            "server_banner", "HEAD", "/", 0,
            F.when(F.size(server_lines) > 0, "WARN").otherwise("PASS"),
            F.coalesce(F.try_element_at(server_lines, F.lit(1)), F.lit("Server not sent")))))
    else:
        server = F.array(_finding(
            "server_banner", "HEAD", "/", 0,
            F.when(F.size(leaking) > 0, "FAIL").when(F.size(server_lines) > 0, "WARN")
            .otherwise("PASS"),
            F.coalesce(F.try_element_at(leaking, F.lit(1)),
                       F.try_element_at(server_lines, F.lit(1)), F.lit("Server not sent"))))
    tail = []
    if rules.check_aspnet:
        asp = F.try_element_at(F.filter(lines, lambda l: _starts(l, "x-aspnet-version")
                                        | _starts(l, "x-aspnetmvc-version")), F.lit(1))
        tail.append(_finding("aspnet_version", "HEAD", "/", 0,
                             F.when(asp.isNotNull(), "FAIL").otherwise("PASS"),
                             F.coalesce(asp, F.lit("ASP.NET version headers not sent"))))
    tail.append(_finding("x_generator", "HEAD", "/", 0,
                         F.when(xgen.isNotNull(), "WARN").otherwise("PASS"),
                         F.coalesce(xgen, F.lit("X-Generator not sent"))))
    return F.concat(F.array(out[0]), server, F.array(*tail))


def _starts_with_header(name: str):
    return lambda line: _starts(line, name)


def _security_header_findings() -> Column:
    lines = F.col("lines")
    out = []
    for name in R.RECOMMENDED_HEADERS:
        line = F.try_element_at(F.filter(lines, _starts_with_header(name)), F.lit(1))
        out.append(_finding(name, "HEAD", "/", 0, F.when(line.isNotNull(), "PASS").otherwise("WARN"),
                            F.coalesce(line, F.lit(f"{name} not sent"))))
    return F.array(*out)


def front_page_findings(rules: RuleSet = LINUX) -> Column:
    """Banner and security-header findings of one HEAD response of '/' (column ``lines``)."""
    return F.concat(_banner_findings(rules), _security_header_findings())


def _cache_lines(rules: RuleSet) -> Column:
    return F.filter(F.col("lines"), lambda l: _has(l, "cache-control", rules.header_at_line_start))


def _public_cache_finding(rules: RuleSet) -> Column:
    first = F.try_element_at(_cache_lines(rules), F.lit(1))
    return F.array(_finding("public_cache", "HEAD", F.col("path"), 0,
                            F.when(first.isNotNull(), "PASS").otherwise("WARN"),
                            F.coalesce(first, F.lit("no Cache-Control"))))


def _sensitive_cache_finding(rules: RuleSet) -> Column:
    lines = F.col("lines")
    first = F.try_element_at(_cache_lines(rules), F.lit(1))
    tests = [(d, F.contains(F.lower(first), F.lit(d))) for d in R.NO_CACHE_DIRECTIVES]
    all_ok = tests[0][1] & tests[1][1] & tests[2][1]
    if rules.status_from_last_hop:
        status = status_code(F.try_element_at(_status_lines(lines), F.lit(-1)))
        skip = F.coalesce(status == "404", F.lit(False))
        forbidden = F.coalesce(status == "403", F.lit(False)) if rules.warn_on_403 else F.lit(False)
    else:
        skip = F.exists(lines, lambda l: F.contains(l, F.lit("404")) & F.contains(l, F.lit("HTTP")))
        forbidden = F.lit(False)
    finding = (F.when(forbidden, _finding("sensitive_cache", "HEAD", F.col("path"), 0, "WARN",
                                          "403 Forbidden"))
               .when(first.isNull(), _finding("sensitive_cache", "HEAD", F.col("path"), 0, "FAIL",
                                              "no Cache-Control"))
               .when(all_ok, _finding("sensitive_cache", "HEAD", F.col("path"), 0, "PASS", first))
               .otherwise(_finding("sensitive_cache", "HEAD", F.col("path"), 0, "FAIL",
                                   F.concat(F.lit("missing "), C.missing_list(tests)))))
    return F.when(skip, _none()).otherwise(F.array(finding))


def _js_write_findings(rules: RuleSet) -> Column:
    def detail(write):
        return write if rules.js_detail_chars is None else F.substring(
            write, 1, rules.js_detail_chars)

    return F.when(F.col("eligible"), F.transform(
        F.coalesce(F.col("js_writes"), F.array().cast("array<string>")),
        lambda m, i: _finding("js_cookie_write", "GET", F.col("path"), i,
                              F.when(F.contains(F.lower(m), F.lit("secure")), "PASS")
                              .otherwise("FAIL"),
                              detail(m)))).otherwise(_none())


def request_findings(rules: RuleSet, families=FAMILIES) -> Column:
    """Array of findings for one planned request joined to its capture."""
    method, path = F.col("method"), F.col("path")
    head = method == "HEAD"
    fam = set(families)
    parts = []
    if "banners" in fam:
        parts.append(F.when(head & (path == "/"), _banner_findings(rules)).otherwise(_none()))
    if "security_headers" in fam:
        parts.append(F.when(head & (path == "/"), _security_header_findings()).otherwise(_none()))
    if "public_cache" in fam:
        parts.append(F.when(head & path.isin(*R.PUBLIC_PATHS), _public_cache_finding(rules))
                     .otherwise(_none()))
    if "sensitive_cache" in fam:
        parts.append(F.when(head & path.isin(*rules.sensitive_paths),
                            _sensitive_cache_finding(rules)).otherwise(_none()))
    if "cookies" in fam:
        parts.append(F.when(is_cookie_request(rules), cookie_request_findings(rules))
                     .otherwise(_none()))
    if rules.client_side and "js_writes" in fam:
        parts.append(F.when(method == "GET", _js_write_findings(rules)).otherwise(_none()))
    return F.concat(*parts) if parts else _none()


def _needed_requests(rules: RuleSet, fam: set) -> Column:
    """The planned requests the selected families read (HEAD '/' always, so
    every audited site keeps at least one row)."""
    method, path = F.col("method"), F.col("path")
    head = method == "HEAD"
    need = head & (path == "/")
    if "public_cache" in fam:
        need = need | (head & path.isin(*R.PUBLIC_PATHS))
    if "sensitive_cache" in fam:
        need = need | (head & path.isin(*rules.sensitive_paths))
    if fam & {"cookies", "no_cookies"}:
        need = need | is_cookie_request(rules)
    if rules.client_side and fam & CLIENT_SIDE:
        need = need | (method == "GET")
    return need


def is_cookie_request(rules: RuleSet) -> Column:
    method, path = F.col("method"), F.col("path")
    get = method == "GET"
    if rules.cookie_paths is not None:
        get = get & path.isin(*rules.cookie_paths)
    if rules.cookie_on_post:
        return get | (method == "POST")
    return get


def planned_requests(sites: DataFrame, features: DataFrame) -> DataFrame:
    """Planned requests of audited sites joined to their captures.

    GET requests are kept once per distinct path, at its first position. A
    capture listed twice joins twice; callers aggregate duplicate-insensitively.
    """
    plan = sites.select("target", F.explode(_requests(True)).alias("r")).select(
        "target", "r.method", "r.path_index", "r.path", "r.category")
    return plan.join(features, ["target", "method", "path"], "left") \
        .withColumn("lines", F.coalesce(F.col("lines"), F.array().cast("array<string>")))


def audit_findings(targets: DataFrame, captures: DataFrame, scripts: DataFrame | None,
                   rules: RuleSet = LINUX, families=FAMILIES) -> DataFrame:
    """The findings table of the audit for every reachable site.

    ``families`` limits the audit to some rule families (see ``FAMILIES``):
    only the requests, body facts and per-site aggregates they need are
    computed, so a single-rule report does not pay for the whole audit.

    Repeated captures are not removed with a shuffle of their own: a repeat
    yields an identical array of findings, and the per-site step collects
    those arrays as a set, while its other aggregates ignore repeats anyway.
    Shuffles: the narrow capture features once for the plan join (or none
    when the runtime size allows a broadcast), and the per-request rows once
    on ``target``.
    """
    spark = targets.sparkSession
    fam = set(families)
    unknown = fam - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown rule families: {sorted(unknown)}")
    client = fam & CLIENT_SIDE if rules.client_side else set()
    need = _needed_requests(rules, fam)
    sites = sites_from_targets(targets).filter(F.col("reachable"))
    feats = capture_features(captures.filter(need), rules, with_body=bool(client))
    rows = planned_requests(sites, feats).filter(need) \
        .withColumn("_f", request_findings(rules, fam))

    aggs = [F.flatten(F.collect_set("_f")).alias("_req")]
    if "no_cookies" in fam:
        aggs.append(F.bool_or(is_cookie_request(rules) & (F.col("method") == "GET")
                              & (F.size(_cookie_lines(F.col("lines"), rules)) > 0))
                    .alias("_get_cookie"))
    if client:
        get_ok = (F.col("method") == "GET") & F.coalesce(F.col("eligible"), F.lit(False))
        sb_cond = get_ok & F.col("sbjs")
        cookie_lines = _cookie_lines(F.col("lines"), rules)
        wpf_lines = F.filter(cookie_lines, lambda l: F.contains(F.lower(l), F.lit(R.WPF_COOKIE)))
        has_a = F.size(wpf_lines) > 0
        wpf_cond = get_ok & (has_a | F.col("wpf_script") | F.col("wpf_body"))
        if client & {"js_writes", "no_client_side"}:
            aggs.append(F.bool_or(get_ok & (F.size(F.col("js_writes")) > 0)).alias("_js"))
        if client & {"sourcebuster", "no_client_side"}:
            aggs.append(F.min_by(F.when(sb_cond, F.struct("path", "sb_src", "sb_body_secure")),
                                 F.when(sb_cond, F.col("path_index"))).alias("_sb"))
        if client & {"wpforms", "no_client_side"}:
            aggs.append(F.min_by(F.when(wpf_cond, F.struct(
                "path", has_a.alias("a"),
                F.exists(wpf_lines, lambda l: l.rlike(R.COOKIE_SECURE)).alias("a_secure"))),
                F.when(wpf_cond, F.col("path_index"))).alias("_wpf"))
    per_site = rows.groupBy("target").agg(*aggs)

    site_rows = []
    if rules.count_reachable and "reachable" in fam:
        site_rows.append(F.array(_finding("reachable", None, None, 0, "PASS", "site answered")))
    if "no_cookies" in fam:
        site_rows.append(F.when(~F.coalesce(F.col("_get_cookie"), F.lit(False)), F.array(
            _finding("no_cookies", None, None, 0, "WARN", "no Set-Cookie on any GET response")))
            .otherwise(_none()))
    if "sourcebuster" in client:
        url = F.col("_sb.sb_src")
        resolved = (F.when(url.startswith("//"), F.concat(F.lit("https:"), url))
                    .when(url.startswith("/"), F.concat(F.col("target"), url))
                    .otherwise(url))
        flags = script_flags(scripts, rules) if scripts is not None else \
            spark.createDataFrame([], "sb_url string, script_secure boolean")
        # Scripts grow with the fleet: the join strategy is left to the
        # runtime size (adaptive execution broadcasts only a small side).
        # Most sites have no tracker script; their null key is replaced by
        # one that names the site and matches no URL, so they spread over
        # the cluster instead of meeting in one partition.
        key = F.coalesce(resolved, F.concat(F.lit("\u0000no-script "), F.col("target")))
        per_site = (per_site.withColumn("sb_url", resolved).withColumn("_sb_key", key)
                    .join(flags.withColumnRenamed("sb_url", "_sb_key"), "_sb_key", "left")
                    .drop("_sb_key"))
        secure = F.col("_sb.sb_body_secure") | F.coalesce(F.col("script_secure"), F.lit(False))
        site_rows.append(F.when(F.col("_sb").isNotNull(), F.array(_finding(
            "sourcebuster", "GET", F.col("_sb.path"), 0, F.when(secure, "PASS").otherwise("FAIL"),
            F.concat(F.lit("script "), F.coalesce(F.col("sb_url"), F.lit("inline"))))))
            .otherwise(_none()))
    if "wpforms" in client:
        wpf_sev = F.when(F.col("_wpf.a") & ~F.col("_wpf.a_secure"), "FAIL").otherwise("WARN")
        site_rows.append(F.when(F.col("_wpf").isNotNull(), F.array(_finding(
            "wpforms", "GET", F.col("_wpf.path"), 0, wpf_sev,
            F.when(F.col("_wpf.a"), "_wpfuuid cookie").otherwise("WPForms tracker on page"))))
            .otherwise(_none()))
    if "no_client_side" in client:
        none_found = (~F.coalesce(F.col("_js"), F.lit(False)) & F.col("_sb").isNull()
                      & F.col("_wpf").isNull())
        site_rows.append(F.when(none_found, F.array(_finding(
            "no_client_side", None, None, 0, "WARN", "no client-side cookie evidence")))
            .otherwise(_none()))
    all_findings = F.concat(F.col("_req"), *site_rows)
    return per_site.select("target", F.explode(all_findings).alias("f")).select(
        "target", "f.rule", "f.method", "f.path", "f.ordinal", "f.severity", "f.detail")


def cookie_lines(targets: DataFrame, captures: DataFrame, rules: RuleSet = LINUX) -> DataFrame:
    """Every graded Set-Cookie line of reachable sites with its name and flags."""
    sites = sites_from_targets(targets).filter(F.col("reachable"))
    feats = capture_features(captures.filter(is_cookie_request(rules)), rules, with_body=False)
    rows = planned_requests(sites, feats).filter(is_cookie_request(rules))
    out = rows.select("target", "method", "path",
                      F.posexplode(_cookie_lines(F.col("lines"), rules)).alias("ordinal", "line"))
    flags = cookie_flags(F.col("line"), rules)
    # A repeated capture repeats its lines exactly; each line is reduced to its
    # name and flags before the repeats are dropped.
    return out.select("target", "method", "path", F.col("ordinal").cast("int"),
                      cookie_name(F.col("line")).alias("cookie_name"),
                      flags[0][1].alias("httponly"), flags[1][1].alias("secure"),
                      flags[2][1].alias("samesite")).distinct()


def scorecard(targets: DataFrame, findings: DataFrame) -> DataFrame:
    """Per site: PASS, FAIL and WARN counts; ``compliant`` null when unreachable."""
    sites = sites_from_targets(targets)
    counts = findings.groupBy("target").agg(
        F.count_if(F.col("severity") == "PASS").alias("pass_count"),
        F.count_if(F.col("severity") == "FAIL").alias("fail_count"),
        F.count_if(F.col("severity") == "WARN").alias("warn_count"))
    out = sites.join(counts, "target", "left")
    reach = F.coalesce(F.col("reachable"), F.lit(False))
    cols = [F.when(reach, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
            for c in ("pass_count", "fail_count", "warn_count")]
    compliant = F.when(reach, F.coalesce(F.col("fail_count"), F.lit(0)) == 0)
    return out.select("target", *cols, compliant.alias("compliant"))


def audit_http(targets: DataFrame, captures: DataFrame, scripts: DataFrame | None = None,
               profile: str = "linux", families=FAMILIES) -> DataFrame:
    """The audit under the ``"linux"`` (default) or ``"windows"`` rule set."""
    rules = {"linux": LINUX, "windows": WINDOWS}.get(profile)
    if rules is None:
        raise ValueError(f"profile must be 'linux' or 'windows', got {profile!r}")
    return audit_findings(targets, captures, scripts, rules, families)
