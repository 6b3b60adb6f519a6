"""Boundary cases of the compromise scan on small inventories built here.

All hosts, paths and file contents below are made up for the tests.
"""

import datetime as dt

import pytest

from vhostwatch import schemas
from vhostwatch.operators import compromise as M

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SITE = "/var/www/vhosts/a.example/httpdocs"
SLUG = "sp-faq"


def inv(spark, rows):
    full = [(r[0], r[1], r[2], r[3] if len(r) > 3 else 10, T0, r[4] if len(r) > 4 else None)
            for r in rows]
    return spark.createDataFrame(full, schemas.FILE_INVENTORY)


def scan(spark, rows):
    facts = M.file_facts(inv(spark, rows))
    sites = M.discover_sites(facts)
    ind = M.compromise_indicators(facts, sites)
    return sites, ind, M.site_verdicts(sites, ind)


def kinds(ind):
    return sorted((r.site_dir, r.indicator, r.slug, r.path, r.detail) for r in ind.collect())


def test_site_discovery_exclusions_and_nesting(spark):
    rows = [
        ("s", SITE + "/wp-config.php", "file"),
        ("s", "/var/www/vhosts/b.example/backup-old/wp-config.php", "file"),
        ("s", "/var/www/vhosts/c.example/wordpress-backups/wp-config.php", "file"),
        ("s", "/var/www/vhosts/d.example/mycache/wp-config.php", "file"),
        ("s", "/var/www/vhosts/e.example/cache/wp-config.php", "file"),
        ("s", SITE + "/blog/wp-config.php", "dir"),
        ("s", "/srv/other/wp-config.php", "file"),
        ("s", SITE + "/wp-config.php", "file"),  # an exact repeat
    ]
    sites, _, _ = scan(spark, rows)
    assert sorted(r.site_dir for r in sites.collect()) == sorted([
        SITE, SITE + "/blog", "/var/www/vhosts/c.example/wordpress-backups",
        "/var/www/vhosts/d.example/mycache"])


def test_plugin_module_class_and_signatures(spark):
    plugin = f"{SITE}/wp-content/plugins/{SLUG}"
    rows = [
        ("s", SITE + "/wp-config.php", "file"),
        ("s", plugin + "/wpos-analytics", "dir"),
        ("s", plugin + "/wpos-analytics/class-anylc-admin.php", "file", 10,
         "line one\nfetch_ver_info();\nanalyticsXessentialplugin.com"),
        ("s", plugin + "/wpos-analytics/sub/deep.php", "file", 10, "Plugin Wpos Analytics Data Starts"),
        ("s", plugin + "/" + SLUG + ".php", "file", 10, "fetch_ver_info"),
        ("s", plugin + "/wpos-analytics/split.php", "file", 10, "analytics\nessentialplugin.com"),
        ("s", SITE + "/wp-content/plugins/not-listed/wpos-analytics", "dir"),
    ]
    _, ind, verdicts = scan(spark, rows)
    got = kinds(ind)
    mod = plugin + "/wpos-analytics"
    assert got == sorted([
        (SITE, "affected_plugin", SLUG, plugin, None),
        (SITE, "backdoor_module", SLUG, mod, None),
        (SITE, "backdoor_class", SLUG, mod + "/class-anylc-admin.php", None),
        (SITE, "signature", SLUG, mod + "/class-anylc-admin.php", "fetch_ver_info"),
        (SITE, "signature", SLUG, mod + "/class-anylc-admin.php", "analytics.essentialplugin.com"),
        (SITE, "signature", SLUG, mod + "/sub/deep.php", "Plugin Wpos Analytics Data Starts"),
    ])
    v = verdicts.collect()[0]
    assert (v.has_plugin, v.has_backdoor, v.is_compromised, v.status) == \
        (True, True, False, "BACKDOOR PRESENT")


def test_empty_module_counts_and_plugin_by_descendant(spark):
    plugin = f"{SITE}/wp-content/plugins/{SLUG}"
    rows = [("s", SITE + "/wp-config.php", "file"),
            ("s", plugin + "/wpos-analytics/readme.txt", "file")]
    _, ind, _ = scan(spark, rows)
    assert {r.indicator for r in ind.collect()} == {"affected_plugin", "backdoor_module"}


@pytest.mark.parametrize("size,content,expected", [
    (3345, "<?php", set()),
    (8000, "<?php", set()),
    (8001, "<?php", {"config_size"}),
    (9540, None, {"config_size"}),
    (100, "// Smart Contract loader", {"config_chain"}),
    (100, "ESSENTIALPLUGIN.COM", set()),
    (100, "x essentialplugin.com", {"config_c2", "c2_reference"}),
    (100, "wpos-analytics", {"config_loader"}),
    (100, "smart\ncontract", set()),
])
def test_config_infection_signs(spark, size, content, expected):
    rows = [("s", SITE + "/wp-config.php", "file", size, content)]
    _, ind, _ = scan(spark, rows)
    assert {r.indicator for r in ind.collect()} == expected


def test_dropper_and_c2_references(spark):
    rows = [
        ("s", SITE + "/wp-config.php", "file"),
        ("s", SITE + "/wp-comments-posts.php", "file", 0, ""),
        ("s", SITE + "/wp-comments-post.php", "file"),
        ("s", SITE + "/sub/wp-comments-posts.php", "file"),
        ("s", SITE + "/cache/a.php", "file", 10, "essentialplugin.com"),
        ("s", SITE + "/a.js", "file", 10, "essentialplugin.com"),
        ("s", SITE + "/wp-content/plugins/x/a.php", "file", 10, "essentialplugin.com"),
        ("s", SITE + "/blog/wp-config.php", "file"),
        ("s", SITE + "/blog/x.php", "file", 10, "essentialplugin.com"),
    ]
    _, ind, verdicts = scan(spark, rows)
    got = kinds(ind)
    assert (SITE, "dropper", None, SITE + "/wp-comments-posts.php", None) in got
    c2 = sorted((s, p) for s, k, _, p, _ in got if k == "c2_reference")
    assert c2 == sorted([(SITE, SITE + "/cache/a.php"), (SITE, SITE + "/blog/x.php"),
                         (SITE + "/blog", SITE + "/blog/x.php")])
    status = {r.site_dir: r.status for r in verdicts.collect()}
    assert status == {SITE: "ACTIVELY COMPROMISED", SITE + "/blog": "ACTIVELY COMPROMISED"}


def test_summary_headline_priority(spark):
    rows = [("s", SITE + "/wp-config.php", "file"),
            ("s", SITE + "/wp-comments-posts.php", "file"),
            ("t", "/var/www/vhosts/z.example/wp-config.php", "file")]
    _, _, verdicts = scan(spark, rows)
    summary = {r.server: (r.sites_scanned, r.compromised, r.headline)
               for r in M.compromise_summary(verdicts).collect()}
    assert summary == {"s": (1, 1, "CRITICAL"), "t": (1, 0, "CLEAN")}


def test_containment_is_prefix_exact(spark):
    rows = [("s", "/var/www/vhosts/a/wp-config.php", "file"),
            ("s", "/var/www/vhosts/ab/x.php", "file"),
            ("s", "/var/www/vhosts/a/x.php", "file"),
            ("s", "/var/www/vhosts/a", "dir")]
    facts = M.file_facts(inv(spark, rows))
    pairs = sorted((r.site_dir, r.path, r.rel_path) for r in
                   M.assign_to_sites(facts, M.discover_sites(facts)).collect())
    assert pairs == [("/var/www/vhosts/a", "/var/www/vhosts/a/wp-config.php", "wp-config.php"),
                     ("/var/www/vhosts/a", "/var/www/vhosts/a/x.php", "x.php")]


def test_site_at_vhost_root_pairs_with_everything_below(spark):
    rows = [("s", "/var/www/vhosts/wp-config.php", "file"),
            ("s", "/var/www/vhosts/a/x.php", "file"),
            ("t", "/var/www/vhosts/b/wp-config.php", "file"),
            ("t", "/var/www/vhosts/b/y.php", "file"),
            ("t", "/var/www/vhosts/c/z.php", "file")]
    facts = M.file_facts(inv(spark, rows))
    pairs = sorted((r.server, r.site_dir, r.rel_path) for r in
                   M.assign_to_sites(facts, M.discover_sites(facts)).collect())
    assert pairs == [("s", "/var/www/vhosts", "a/x.php"), ("s", "/var/www/vhosts", "wp-config.php"),
                     ("t", "/var/www/vhosts/b", "wp-config.php"), ("t", "/var/www/vhosts/b", "y.php")]


def test_compromised_sites_that_fail_the_audit(spark, scratch):
    """Nested sites share their folder's host; hosts compare without regard to case."""
    from vhostwatch import schemas
    from vhostwatch.plans.fleet_jobs import compromised_noncompliant_sites

    root = "/var/www/vhosts/"
    files = [(root + "a.example/wp-config.php", 9), (root + "a.example/blog/wp-config.php", 9),
             (root + "a.example/blog/wp-comments-posts.php", 9),
             (root + "b.example/wp-config.php", 9000), (root + "c.example/wp-config.php", 10)]
    tables = {
        "file_inventory": [("s", p, "file", size, None, "<?php") for p, size in files],
        "targets": [("https://A.Example/", None, True), ("https://b.example", None, False),
                    ("https://c.example", None, True)],
        "http_captures": [], "script_bodies": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).write.parquet(f"{scratch}/{name}.parquet")
    got = {tuple(r)[:3] for r in compromised_noncompliant_sites(spark, scratch).collect()}
    assert got == {("s", root + "a.example/blog", "https://A.Example")}
