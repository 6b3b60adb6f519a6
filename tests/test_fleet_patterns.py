"""Incidents, backups that keep content once, signature tables and polling gaps.

Sites, accounts, hosts and file contents are made up for the tests.
"""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from vhostwatch import schemas
from vhostwatch.functions import graph, skew
from vhostwatch.functions.sequence import latest_before
from vhostwatch.operators import incident, monitor, signatures
from vhostwatch.sinks import backup_store as store

VHOSTS = "/var/www/vhosts"


def plain_roots(pairs):
    """Smallest reachable node of every linked node, by union-find."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("heaviest", [1, 1000])
def test_linked_groups_equal_union_find(spark, scratch, monkeypatch, heaviest):
    monkeypatch.setattr(skew, "HEAVIEST", heaviest)
    rng = random.Random(heaviest)
    members = [(f"n{i:04d}", "shared") for i in range(600, 3600)]
    members += [(f"n{i:04d}", f"chain{i // 2}") for i in range(1, 80)] + [(f"n{i:04d}", f"link{(i + 1) // 2}") for i in range(80)]
    members += [(f"n{rng.randrange(600):04d}", f"g{rng.randrange(350)}") for _ in range(500)]
    members += [("alone", "own"), (None, "shared"), ("n0600", "shared")]
    groups = defaultdict(list)
    for node, group in members:
        if node:
            groups[group].append(node)
    want = plain_roots((nodes[0], n) for nodes in groups.values() for n in nodes[1:] if n != nodes[0])
    found = graph.linked_groups(spark.createDataFrame(members, "node string, group string"), f"{scratch}/a")
    assert {r.node: r.root for r in found.collect()} | {r: r for r in want.values()} == want


def test_incidents_follow_every_kind_of_link(spark, scratch):
    sites = {"a.example/web": ("u1", True), "a.example/web/blog": ("u2", False), "b.example": ("u1", False),
             "c.example": ("u3", True), "d.example": ("u4", False), "e.example": ("u5", False),
             "f.example": (None, False), "g.example": (None, False), "h.example": ("u9", True)}
    accounts = spark.createDataFrame(
        [("s", f"{VHOSTS}/{d}", bad, user, "h", "n") for d, (user, bad) in sites.items()]
        + [("t", f"{VHOSTS}/far.example", False, "u1", "h", "n")],
        "server string, site_dir string, is_compromised boolean, db_user string, db_host string, db_name string")
    dropped = [("s", f"{VHOSTS}/c.example/x.php", "evil"), ("t", f"{VHOSTS}/far.example/y.php", "evil"),
               ("s", f"{VHOSTS}/d.example/z.php", "other"), ("s", f"{VHOSTS}/e.example/no.php", "evil")]
    files = spark.createDataFrame([(s, p, "file", 1, None, text) for s, p, text in dropped], schemas.FILE_INVENTORY)
    flagged = spark.createDataFrame([(s, "", "dropper", None, p, None) for s, p, _ in dropped[:3]], schemas.INDICATORS)
    links = spark.createDataFrame([("s", f"{VHOSTS}/d.example/in/link", f"{VHOSTS}/b.example"),
                                   ("s", f"{VHOSTS}/e.example/link", "/srv/nothing"),
                                   ("s", f"{VHOSTS}/f.example/link", f"{VHOSTS}/g.example/deep/gone")],
                                  "server string, path string, real string")
    found = incident.site_links(files, flagged, accounts, links)
    rows = incident.incident_clusters(accounts, found, f"{scratch}/incidents").collect()
    incidents = defaultdict(set)
    for r in rows:
        incidents[r.incident_site.removeprefix(VHOSTS + "/"), r.sites, r.infected_sites].add(
            r.site_dir.removeprefix(VHOSTS + "/"))
    assert incidents == {("a.example/web", 4, 1): {"a.example/web", "a.example/web/blog", "b.example", "d.example"},
                         ("c.example", 2, 1): {"c.example", "far.example"}, ("h.example", 1, 1): {"h.example"}}


def backup(spark, folder, rows, tables, databases=("a", "b", "c")):
    rows = spark.createDataFrame([("s", *r) for r in rows], schemas.DB_ROWS).repartition(3)
    run = store.export_run(spark.createDataFrame([("s", d) for d in databases], schemas.DB_CATALOG),
                           spark.createDataFrame([("s", *t) for t in tables], schemas.DB_TABLES), rows, folder)
    return run, {(r.db_name, r.table_name): (r["rows"], r.written_rows)
                 for r in store.manifest(spark, folder, run).collect()}


def held(spark, folder, run):
    return Counter((r.db_name, r.table_name, r.row_id, None if r.cells is None else tuple(r.cells))
                   for r in store.restore(spark, folder, run).collect())


def test_backups_write_changes_only_and_restore_any_run(spark, scratch):
    tables = [("a", "x", 3), ("a", "y", 0), ("b", "x", 2)]
    first = [("a", "x", 1, None), ("a", "x", 2, []), ("a", "x", 3, [None]), ("b", "x", 4, ['q", "r\n']),
             ("b", "x", 5, ["q", "r"]), ("mysql", "u", 6, ["root"])]
    own = lambda rows: Counter((d, t, i, None if c is None else tuple(c)) for d, t, i, c in rows if d != "mysql")
    run1, manifest = backup(spark, scratch, first, tables)
    assert manifest == {("a", "x"): (3, 3), ("a", "y"): (0, 0), ("b", "x"): (2, 2), ("c", None): (0, 0)}
    # One null list became an empty one: a different content.
    second = [("a", "x", 1, []), *first[1:]]
    run2, manifest = backup(spark, scratch, second, tables)
    assert manifest == {("a", "x"): (3, 3), ("a", "y"): (0, 0), ("b", "x"): (2, 0), ("c", None): (0, 0)}
    run3, manifest = backup(spark, scratch, list(reversed(first)), tables)
    assert {written for _, written in manifest.values()} == {0}
    assert spark.read.parquet(f"{scratch}/rows/run={run3}").count() == 0
    run4, manifest = backup(spark, scratch, first[:3], tables)
    assert manifest == {("a", "x"): (3, 0), ("a", "y"): (0, 0), ("c", None): (0, 0)}
    log = {r.db_name: (r.ok, r.error) for r in store.run_log(spark, scratch, run4).collect()}
    assert log == {"a": (True, None), "b": (False, "x: 0 of 2 rows"), "c": (True, None)}
    assert held(spark, scratch, run1) == held(spark, scratch, run3) == own(first)
    assert held(spark, scratch, run2) == own(second) and held(spark, scratch, run4) == own(first[:3])
    assert store.runs(spark, scratch) == [run1, run2, run3, run4]


def test_an_unfinished_backup_is_never_used(spark, scratch):
    rows, tables = [("a", "x", 1, ["v"])], [("a", "x", 1)]
    run, _ = backup(spark, scratch, rows, tables, ["a"])
    os.remove(f"{scratch}/manifest/run={run}/_PUBLISHED")
    again, manifest = backup(spark, scratch, rows, tables, ["a"])
    assert manifest == {("a", "x"): (1, 1)} and store.runs(spark, scratch) == [again]


def test_failed_databases_have_no_rows_in_the_run(spark, scratch):
    rows = [("a", "x", 1, ["v"]), ("b", "x", 2, ["v"]), ("b", "y", 3, ["v"])]
    run, manifest = backup(spark, scratch, rows, [("a", "x", 1), ("b", "x", 1), ("b", "y", 2)], ["a", "b"])
    assert manifest == {("a", "x"): (1, 1)}
    assert [r.db_name for r in spark.read.parquet(f"{scratch}/rows/run={run}").collect()] == ["a"]


@pytest.mark.parametrize("per_scan", [signatures.RULES_PER_SCAN, 7])
def test_rule_tables_hit_like_single_searches(spark, scratch, monkeypatch, per_scan):
    monkeypatch.setattr(signatures, "RULES_PER_SCAN", per_scan)
    rng = random.Random(3)
    word = lambda n: "".join(rng.choices("ab.\n%é☕A", k=n))
    rules = {word(rng.randint(1, 4)) for _ in range(60)} | {"a", "a.a", "never there"}
    texts = {f"/{i}.php": word(rng.randint(0, 60)) for i in range(60)} | {"/x.txt": "a", "/y.PHP": "a", "/n.php": None}
    files = spark.createDataFrame([("s", p, "file", 1, None, t) for p, t in texts.items()] * 2
                                  + [("s", "/d.php", "dir", 1, None, "a")], schemas.FILE_INVENTORY)
    table = spark.createDataFrame([(r,) for r in [*rules, "a", "", None]], "rule string").repartition(3)
    want = Counter((r, p, t[:t.index(r)].count("\n") + 1) for p, t in texts.items()
                   if t and p.endswith(".php") for r in rules if r in t)
    found = signatures.signature_hits(files, table, f"{scratch}/hits")
    assert Counter((r.rule, r.path, r.line) for r in found.collect()) == want
    assert signatures.signature_hits(files, table.limit(0), f"{scratch}/none").count() == 0


def test_gap_boundaries(spark):
    start = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    seconds = [0, 1799, 1799 + 1800, 3599 + 2699, 6298 + 2700]
    polls = spark.createDataFrame([("s", start + dt.timedelta(seconds=s)) for s in seconds * 2],
                                  "server string, observed_at timestamp")
    gaps = monitor.monitoring_gaps(monitor.merge_sessions(monitor.polling_sessions(polls)))
    at = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp() - start.timestamp())
    assert sorted((at(r.gap_start), at(r.gap_end), r.missed_runs) for r in gaps.collect()) == [
        (1799, 3599, 1), (3599, 6298, 1), (6298, 8998, 2)]


def test_outages_that_touch_count_as_one_level(spark):
    day = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    hour = lambda h: None if h is None else day + dt.timedelta(hours=h)
    outages = [("a", 0, 2), ("b", 2, 5), ("c", 1, 9), ("d", 3, 3), ("e", 6, 7), ("f", 7, None)]
    table = spark.createDataFrame([("s", d, hour(a), hour(b)) for d, a, b in outages] + [("t", "x", hour(1), hour(1))],
                                  "server string, domain string, alert_at timestamp, resolved_at timestamp")
    rows = monitor.simultaneous_outages(table, table.select("server", "domain")).collect()
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    assert [(r.server, r.peak_domains, utc(r.peak_from), utc(r.peak_until), r.polled_domains) for r in rows] == [
        ("s", 2, hour(1), hour(5), 6)]


def test_latest_before_equals_a_plain_search(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 12, 1)
    when = lambda: rng.choice([None, *[start + dt.timedelta(hours=6 * rng.randrange(60))] * 20])
    history = [(rng.choice(["a", "b", None]), when(), i % 7) for i in range(400)]
    events = [(i, rng.choice(["a", "b", "c", None]), when()) for i in range(300)]
    got = latest_before(spark.createDataFrame(events, "id int, k string, t timestamp"),
                        spark.createDataFrame(history, "k string, t timestamp, v int"), ["k"], "t").collect()
    assert sorted(r.id for r in got) == list(range(300))
    for r in got:
        earlier = [(t, v) for k, t, v in history if k and k == r.k and t and r.t and t < r.t]
        assert (r.before and (r.before.t, r.before.v)) == max(earlier, default=None)


def test_clean_snapshots_are_older_than_the_infection(spark):
    at = lambda h: dt.datetime(2026, 12, 24) + dt.timedelta(hours=h)
    accounts = spark.createDataFrame([("s", "/a", True, "db"), ("s", "/b", True, "db"), ("s", "/c", True, None),
                                      ("s", "/d", False, "db")],
                                     "server string, site_dir string, is_compromised boolean, db_name string")
    marks = [("/a", "dropper", "/a/x.php"), ("/a", "config_c2", "/a/wp-config.php"), ("/b", "dropper", "/b/x.php"),
             ("/b", "affected_plugin", "/b/old"), ("/c", "dropper", "/c/x.php")]
    indicators = spark.createDataFrame([("s", d, i, None, p, None) for d, i, p in marks], schemas.INDICATORS)
    times = {"/a/x.php": 60, "/a/wp-config.php": 48, "/b/x.php": 24, "/b/old": 90, "/c/x.php": 60}
    files = spark.createDataFrame([("s", p, "file", 1, at(h), None) for p, h in times.items()], schemas.FILE_INVENTORY)
    log = spark.createDataFrame([("s", "db", at(24), "success", 1), ("s", "db", at(47), "success", 2),
                                 ("s", "db", at(47.5), "failed", None), ("s", "db", at(48), "success", 3),
                                 ("t", "db", at(1), "success", 4)], schemas.SNAPSHOT_LOG)
    rows = incident.clean_database_snapshots(accounts, indicators, files, log).collect()
    assert {(r.site_dir, r.infected_at, r.run_at, r.size_bytes) for r in rows} == {
        ("/a", at(48), at(47), 2), ("/b", at(24), None, None), ("/c", at(60), None, None)}
