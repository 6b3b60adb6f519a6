"""Small cases for incident response, plugin details and repeated crawls.

Sites, accounts, header text and file contents are made up for the tests.
"""

import datetime as dt

from vhostwatch import schemas
from vhostwatch.operators import crawls, incident, plugins

ROOT = "/var/www/vhosts/a.example"
PLUGINS = ROOT + "/wp-content/plugins"


def day(n):
    return dt.datetime(2026, 11, n, tzinfo=dt.timezone.utc)


def test_accounts_are_grouped_across_sites_and_unreadable_ones_kept(spark):
    def config(user, host="'h'", name="n"):
        return (f"<?php define( \"DB_USER\" ,\n '{user}' ); define('DB_USER', 'later');\n"
                + (f"define('DB_HOST', {host});" if host else "") + f"define('DB_NAME','{name}');")

    rows = [("a", config("u", name="n2")), ("b", config("u")), ("c", config("v")), ("d", None),
            ("e", config("w", host=None)), ("f", config("w", host=None))]
    files = spark.createDataFrame(
        [("s", f"/{site}/wp-config.php", "file", 1, None, text) for site, text in rows] * 2,
        schemas.FILE_INVENTORY)
    verdicts = spark.createDataFrame(
        [("s", f"/{site}", site in "ade") for site, _ in rows],
        "server string, site_dir string, is_compromised boolean")
    accounts = incident.site_accounts(files, verdicts)
    assert [r.site_dir for r in accounts.filter("db_user IS NULL").collect()] == ["/d"]
    got = {(*tuple(r)[1:5], tuple(r.db_names)) for r in incident.exposed_accounts(accounts).collect()}
    assert got == {("h", "u", 1, 1, ("n", "n2")), (None, "w", 1, 1, ("n",))}


def test_versions_compare_as_numbers(spark):
    cases = {"2.6.6": "before", "2.6.7": "hijacked", "2.6.9": "hijacked", "2.06.8": "hijacked",
             "2.6.7.0": "hijacked", "2.6.9.1": "patched", "2.6.9.1.0": "patched",
             "2.6.10": "patched", "3": "patched", "2": "before", "0": "before",
             "99999999999999999999999999999999999999999999.1": "patched",
             "v2.6.8": "unknown", "2.6.9-beta": "unknown", "2..6": "unknown", None: "unknown"}
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    assert {r.v: r.r for r in df.select("v", plugins.release(df.v).alias("r")).collect()} == cases


def test_plugin_versions_come_from_main_files(spark):
    folder = PLUGINS + "/sp-faq"
    found = spark.createDataFrame([("s", ROOT, "sp-faq", folder), ("s", ROOT, "x", PLUGINS + "/x")],
                                  "server string, site_dir string, slug string, path string")
    texts = {"/a.php": "<?php /* plugin name: FAQ\r\n * VERSION: 2.6.8 \r\n * Version: 9 */",
             "/b.php": "<?php\n// Plugin Name: B\n// Version: 2.6.9.1 ?> text",
             "/c.php": "<?php\n/*\nPlugin Name: C\nRequires Version: 3\nVersion: */",
             "/helper.php": "<?php // no header, Plugin Name: inside\n",
             "/sub/d.php": "/* Plugin Name: D */", "/e.txt": "Plugin Name: E"}
    details = spark.createDataFrame([("s", folder + k, None, v) for k, v in texts.items()],
                                    schemas.FILE_DETAILS)
    got = {(r.slug, r.path and r.path[len(folder):], r.version, r.release)
           for r in plugins.plugin_versions(found, details).collect()}
    assert got == {("sp-faq", "/a.php", "2.6.8", "hijacked"),
                   ("sp-faq", "/b.php", "2.6.9.1", "patched"),
                   ("sp-faq", "/c.php", None, "unknown"), ("x", None, None, "unknown")}


def test_links_resolve_like_a_file_system(spark, scratch):
    links = {"/a": "/b/../x", "/b": "c", "/c": "/real/x", "/l1": "l2", "/l2": "/l3/deep",
             "/l3": "l1", "/self": "self/more", "/real/x/up": "../y/./z//", "/gone": "/nowhere"}
    links |= {f"/n{i}": f"n{i + 1}" for i in range(6)} | {"/n6": "/end"}
    details = spark.createDataFrame([("s", k, v, None) for k, v in links.items()],
                                    schemas.FILE_DETAILS)
    paths = {"/a/q": "/real/x/q", "/a/up/f": "/real/y/z/f", "/a/../k": "/real/k", "/n0/e": "/end/e",
             "/plain//file": "/plain/file", "/../top": "/top", "/l1/q": None, "/self": None,
             "/gone/q": "/nowhere/q"}
    asked = spark.createDataFrame([("s", p) for p in paths] + [("t", "/a/q")],
                                  "server string, path string")
    got = {(r.server, r.path): r.real for r in
           plugins.resolve(asked, details, scratch + "/rounds").filter("NOT is_link").collect()}
    assert got == {("s", p): real for p, real in paths.items() if real} | {("t", "/a/q"): "/a/q"}


def test_plugins_behind_links(spark, scratch):
    other = "/var/www/vhosts/b.example/wp-content/plugins"
    sites = spark.createDataFrame([("s", ROOT), ("s", "/var/www/vhosts/c.example")],
                                  "server string, site_dir string")
    files = spark.createDataFrame(
        [("s", other + "/sp-faq/wpos-analytics/x.php", "file", 1, None, None),
         ("s", "/opt/ticker", "dir", 0, None, None), ("s", PLUGINS + "/sp-news-and-widget", "dir",
                                                      0, None, None)], schemas.FILE_INVENTORY)
    details = spark.createDataFrame(
        [("s", PLUGINS + "/sp-faq", other + "/sp-faq", None),
         ("s", PLUGINS + "/ticker-ultimate", "/opt/ticker", None),
         ("s", PLUGINS + "/hero-banner-ultimate", "hero-banner-ultimate", None),
         ("s", PLUGINS + "/popup-anything-on-click", "/opt/missing", None),
         ("s", "/var/www/vhosts/c.example/wp-content", "../b.example/wp-content", None)],
        schemas.FILE_DETAILS)
    got = {(r.site_dir[-9:], r.slug, r.real_path, r.has_module) for r in
           plugins.linked_plugins(sites, files, details, scratch + "/rounds").collect()}
    assert got == {("a.example", "sp-faq", other + "/sp-faq", True),
                   ("a.example", "ticker-ultimate", "/opt/ticker", False),
                   ("c.example", "sp-faq", other + "/sp-faq", True)}


def test_redirects_are_followed_hop_by_hop(spark):
    hop = "HTTP/1.1 {}\r\n{}\r\n\r\n"
    answers = {
        "moved": (hop.format(301, "location: HTTPS://x/") + hop.format(
            200, "strict-transport-security: max-age=1"), "PASS", "PASS"),
        "back": (hop.format(301, "Location: https://x/") + hop.format(302, "Location: http://x/")
                 + hop.format(200, "A: b"), "FAIL", "WARN"),
        "relative": (hop.format(301, "Location: //x/\r\nLocation: https://x/")
                     + hop.format(200, "A: b"), "FAIL", "WARN"),
        "not-moved": (hop.format(200, "Location: https://x/"), "FAIL", "WARN"),
        "silent": ("", "WARN", "WARN"), "missing": (None, "WARN", "WARN")}
    targets = spark.createDataFrame([(f"https://{k}/", None, True) for k in answers]
                                    + [("https://down", None, False)], schemas.TARGETS)
    captures = spark.createDataFrame(
        [(f"http://{k}", day(2), "HEAD", "/", v[0]) for k, v in answers.items() if k != "missing"]
        + [("http://moved", day(1), "HEAD", "/", hop.format(200, ""))], schemas.CRAWL_CAPTURES)
    got = {(r.target[8:], r.rule): r.severity
           for r in crawls.tls_redirects(targets, captures).collect()}
    assert got == {(k, rule): v[i] for k, v in answers.items()
                   for i, rule in ((1, "https_redirect"), (2, "hsts"))}


def test_cookie_trend_and_header_changes(spark):
    good = "HTTP/1.1 200\r\nSet-Cookie: a=1; HttpOnly; Secure; SameSite=Lax\r\n"
    rows = [("t", day(1), "GET", "/", good + "set-cookie: b=2; secure\r\n"),
            ("t", day(2), "GET", "/", good), ("t", day(2), "HEAD", "/", good + "Server: x\r\n"),
            ("t", day(3), "HEAD", "/", ""), ("t", day(4), "HEAD", "/", good + "Server: x/1.2\r\n"),
            ("t", day(5), "HEAD", "/", good), ("t", day(5), "GET", "/", None)]
    captures = spark.createDataFrame(rows * 2, schemas.CRAWL_CAPTURES)
    trend = {tuple(r) for r in crawls.cookie_flag_trend(captures).collect()}
    assert trend == {("a", dt.date(2026, 11, 1), 1, 0, 0, 0, 0, 0),
                     ("b", dt.date(2026, 11, 1), 1, 1, 1, 1, 0, 1),
                     ("a", dt.date(2026, 11, 2), 1, 0, 0, 0, 0, 0)}
    changes = [(r.rule, r.captured_at.day, r.previous, r.severity, r.change) for r in
               crawls.header_changes(captures).orderBy("captured_at").collect()]
    assert changes == [("server_banner", 4, "WARN", "FAIL", "worse"),
                       ("server_banner", 5, "FAIL", "PASS", "better")]
