"""Boundary cases of retention, database backups and HTTP rules on rows built here.

Hosts, paths, database names and header text below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vhostwatch import schemas
from vhostwatch.operators import databases as DB
from vhostwatch.operators import http_audit as H
from vhostwatch.operators import retention as RT

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def files(spark, rows):
    return spark.createDataFrame([(s, p, k, 100, m, None) for s, p, k, m in rows],
                                 schemas.FILE_INVENTORY)


def test_retention_boundaries(spark):
    b = "/var/www/vhosts/a.example/wordpress-backups/"
    rows = [
        ("s", b + "keep.tar.gz", "file", AS_OF - 366 * DAY + dt.timedelta(seconds=1)),
        ("s", b + "old.tar.gz", "file", AS_OF - 366 * DAY),
        ("s", b + "deep/old.zip", "file", AS_OF - 400 * DAY),
        ("s", b + "link.tar.gz", "symlink", AS_OF - 400 * DAY),
        ("s", "/var/www/vhosts/.hidden/wordpress-backups/x.tgz", "file", AS_OF - 400 * DAY),
        ("s", "/var/www/vhosts/a.example/httpdocs/wordpress-backups/x", "file", AS_OF - 400 * DAY),
        ("s", b + "unknown.tgz", "file", None),
        ("t", "/var/www/vhosts/b.example/httpdocs/index.php", "file", AS_OF - 900 * DAY),
        ("u", "/var/www/vhosts/c.example/wordpress-backups", "dir", AS_OF),
    ]
    f = files(spark, rows)
    plan = sorted((r.path, r.age_days) for r in RT.expired_backups(f, AS_OF, 365).collect())
    assert plan == [(b + "deep/old.zip", 400), (b + "old.tar.gz", 366)]
    assert RT.expired_backups(f, AS_OF, 0).count() >= RT.expired_backups(f, AS_OF, 365).count()
    assert [r.path for r in RT.unreadable_backups(f).collect()] == [b + "unknown.tgz"]
    summary = {r.server: (r.expired_count, r.status)
               for r in RT.retention_summary(f, AS_OF, 365).collect()}
    assert summary == {"s": (2, "files to delete"), "t": (0, "no backup directories"),
                       "u": (0, "nothing to delete")}
    what_if = {(r.server, r.days): r.expired_files for r in RT.retention_what_if(f, AS_OF).collect()}
    assert [what_if[("s", d)] for d in (30, 90, 180, 365, 730)] == [3, 3, 3, 2, 0]
    assert what_if[("t", 30)] == 0 and what_if[("u", 30)] == 0


@pytest.mark.parametrize("bad", [-1, 1.5, "365", True])
def test_retention_days_validated(bad):
    with pytest.raises(ValueError):
        RT.validate_days(bad)


def test_database_rules(spark):
    cat = spark.createDataFrame(
        [("s", n) for n in ["mysql", "mysql2", "my_phpmyadmin", "SYS", "Database1", "", "shop", "axb"]]
        + [("sysonly", "mysql"), ("sysonly", "information_schema")], schemas.DB_CATALOG)
    backups = spark.createDataFrame(
        [("s", f) for f in ["Shop.sql", "shop.sql", "a.b.sql", "axb.sql", "gone.SQL", "db_list.sql",
                            "mysql2.sql.gz", "notes.txt"]] + [("sysonly", "old.sql")],
        schemas.DB_BACKUPS)
    linux = {r.db_name for r in DB.user_databases(cat, DB.LINUX).collect()}
    windows = {r.db_name for r in DB.user_databases(cat, DB.WINDOWS).collect()}
    assert linux == {"mysql2", "SYS", "shop", "axb"}
    assert windows == {"mysql2", "my_phpmyadmin", "Database1", "shop", "axb"}
    orph_l = {r.file_name for r in DB.orphaned_backups(backups, cat, DB.LINUX).collect()}
    orph_w = {r.file_name for r in DB.orphaned_backups(backups, cat, DB.WINDOWS).collect()}
    assert orph_l == {"Shop.sql", "a.b.sql", "db_list.sql"}
    assert orph_w == {"a.b.sql", "gone.SQL"}
    missing = {r.db_name for r in DB.databases_without_backup(cat, backups).collect()}
    assert missing == {"mysql2", "SYS"}


def capture_rows(spark, target, caps, reachable=True, extra=None):
    t = spark.createDataFrame([(target, extra, reachable)], schemas.TARGETS)
    c = spark.createDataFrame([(target, m, p, h, b) for m, p, h, b in caps], schemas.HTTP_CAPTURES)
    s = spark.createDataFrame([], schemas.SCRIPT_BODIES)
    return t, c, s


def findings(spark, target, caps, rules=H.LINUX, **kw):
    t, c, s = capture_rows(spark, target, caps, **kw)
    return {(r.rule, r.method, r.path, r.ordinal): r.severity
            for r in H.audit_findings(t, c, s, rules).collect()}


def test_empty_captures_give_expected_counts(spark):
    f = findings(spark, "https://a.example", [])
    sev = [v for v in f.values()]
    assert (sev.count("PASS"), sev.count("FAIL"), sev.count("WARN")) == (5, 6, 10)


def test_redirect_first_cache_control_last_status(spark):
    hops = ("HTTP/1.1 302 Found\r\nCache-Control: max-age=60\r\nLocation: /x\r\n\r\n"
            "HTTP/2 200\r\nCache-Control: no-store, no-cache, private\r\n")
    caps = [("HEAD", "/wp-login.php", hops, None),
            ("HEAD", "/cart/", "HTTP/2 404\r\n", None),
            ("HEAD", "/checkout/", "HTTP/1.1 403 Forbidden\r\n", None)]
    f = findings(spark, "https://a.example", caps)
    assert f[("sensitive_cache", "HEAD", "/wp-login.php", 0)] == "FAIL"
    assert ("sensitive_cache", "HEAD", "/cart/", 0) not in f
    assert f[("sensitive_cache", "HEAD", "/checkout/", 0)] == "WARN"
    assert f[("sensitive_cache", "HEAD", "/my-account/", 0)] == "FAIL"


def test_cookie_rules_and_windows_profile(spark):
    get = ("HTTP/2 200\r\nSet-Cookie: a=1; Secure; HttpOnly; SameSite=None\r\n"
           "Set-Cookie: secure=1; HttpOnly; SameSite=Lax\r\nSET-COOKIE: b=1\r\n")
    caps = [("GET", "/wp-login.php", get, "x"),
            ("POST", "/wp-admin/admin-ajax.php", "HTTP/2 200\r\nSet-Cookie: p=1\r\n", None)]
    f = findings(spark, "https://a.example", caps)
    assert [f[("cookie_flags", "GET", "/wp-login.php", i)] for i in range(3)] == ["PASS", "FAIL", "FAIL"]
    assert f[("cookie_flags", "POST", "/wp-admin/admin-ajax.php", 0)] == "FAIL"
    assert ("no_cookies", None, None, 0) not in f
    w = findings(spark, "https://a.example", caps, rules=H.WINDOWS)
    assert [w[("cookie_flags", "GET", "/wp-login.php", i)] for i in range(3)] == ["PASS", "PASS", "FAIL"]
    assert ("reachable", None, None, 0) not in w
    only_post = findings(spark, "https://b.example", caps[1:])
    assert only_post[("no_cookies", None, None, 0)] == "WARN"


def test_banner_and_header_rules(spark):
    head = ("HTTP/2 200\r\nServer: nginx/1.24\r\nX-Generator: WP\r\n"
            "Content-Security-Policy-Report-Only: x\r\nx-frame-options: DENY\r\n")
    f = findings(spark, "https://a.example", [("HEAD", "/", head, None)])
    assert f[("server_banner", "HEAD", "/", 0)] == "FAIL"
    assert f[("x_generator", "HEAD", "/", 0)] == "WARN"
    assert f[("content-security-policy", "HEAD", "/", 0)] == "WARN"
    assert f[("x-frame-options", "HEAD", "/", 0)] == "PASS"
    minimal = findings(spark, "https://b.example", [("HEAD", "/", "HTTP/2 200\r\nServer: nginx\r\n", None)])
    assert minimal[("server_banner", "HEAD", "/", 0)] == "WARN"


def test_client_side_rules(spark):
    filler = "<p>" + "x" * 600 + "</p>\n"
    body1 = filler + "<script>document.cookie = \"a=1234; Secure\"</script>\n" * 21
    body2 = filler + '<script src="/js/sbjs.js"></script>\n<script>Sbjs.init({ secure: true })</script>'
    write = "document.cookie = 'zzzzzz'"
    short = write + "y" * (499 - len(write)) + "\r\n\r\n"
    caps = [("GET", "/", "HTTP/2 200\r\n", body1), ("GET", "/shop/", "HTTP/2 200\r\n", body2),
            ("GET", "/cart/", "HTTP/2 200\r\n", short)]
    f = findings(spark, "https://a.example", caps)
    writes = [k for k in f if k[0] == "js_cookie_write"]
    assert len(writes) == 20 and all(f[k] == "FAIL" for k in writes)
    assert all(k[2] == "/" for k in writes)
    assert f[("sourcebuster", "GET", "/shop/", 0)] == "PASS"
    assert ("no_client_side", None, None, 0) not in f


def test_parse_headers_lines(spark):
    raw = "HTTP/1.1 301 Moved\r\nLocation: /a\r\n\r\nHTTP/2 200\r\n X-A : b : c \r\nnocolon\r\n"
    caps = spark.createDataFrame([("t", "GET", "/", raw, None), ("t", "GET", "/", raw, None)],
                                 schemas.HTTP_CAPTURES)
    got = [(r.line_no, r.hop, r.name, r.value) for r in
           H.parse_headers(caps).orderBy("line_no").collect()]
    assert got == [(0, 0, None, "301"), (1, 0, "location", "/a"), (2, 1, None, "200"),
                   (3, 1, "x-a", "b : c"), (4, 1, None, None)]
    fs = H.final_status(caps).collect()[0]
    assert (fs.hops, fs.final_status, fs.redirected) == (2, "200", True)


def test_probe_plan_shape(spark):
    t = spark.createDataFrame([("https://a.example//", ["/x/", "/"], True),
                               ("https://a.example//", ["/x/", "/"], True)], schemas.TARGETS)
    from vhostwatch.sources.tables import sites_from_targets
    plan = H.probe_plan(sites_from_targets(t))
    assert plan.select("target").distinct().collect()[0][0] == "https://a.example/"
    counts = {m: n for m, n in plan.groupBy("method").count().collect()}
    assert counts == {"HEAD": 8, "GET": 10, "POST": 1}
    extra = plan.filter((F.col("method") == "GET") & (F.col("path_index") == 9)).collect()[0]
    assert (extra.path, extra.category) == ("/", "extra")


def test_windows_rule_set(spark):
    head = ("HTTP/1.1 200 OK\r\nServer: Microsoft-IIS/10.0\r\nServer: nginx/1.2\r\n"
            "Via: x X-Powered-By: ASP.NET\r\nX-AspNet-Version: 4.0\r\n")
    caps = [("HEAD", "/", head, None),
            ("HEAD", "/wp-login.php", "HTTP/1.1 200 OK\r\nX-Cache-Control: no-store, no-cache, private\r\n", None),
            ("HEAD", "/cart/", "HTTP/1.1 301 Moved\r\nX-Note: 404 page HTTP\r\n", None),
            ("HEAD", "/checkout/", "HTTP/1.1 403 Forbidden\r\n", None),
            ("GET", "/wp-login.php", "HTTP/1.1 200 OK\r\n", "<p>" + "x" * 700 + "document.cookie='abcdef'")]
    w = findings(spark, "https://a.example", caps, rules=H.WINDOWS)
    assert [w[("server_banner", "HEAD", "/", i)] for i in range(2)] == ["FAIL", "FAIL"]
    assert w[("x_powered_by", "HEAD", "/", 0)] == "FAIL"
    assert not any(k[0] == "aspnet_version" for k in w)
    assert w[("sensitive_cache", "HEAD", "/wp-login.php", 0)] == "PASS"
    assert ("sensitive_cache", "HEAD", "/cart/", 0) not in w
    assert w[("sensitive_cache", "HEAD", "/checkout/", 0)] == "FAIL"
    assert ("sensitive_cache", "HEAD", "/wp-admin/admin-ajax.php", 0) not in w
    assert not any(k[0] in ("js_cookie_write", "no_client_side", "reachable") for k in w)
    assert w[("no_cookies", None, None, 0)] == "WARN"
