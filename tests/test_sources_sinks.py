"""Round trips through real folders: the file-tree source, loaders, report
and snapshot sinks. File names and contents are made up for the tests."""

import os

import pyarrow as pa

from vhostwatch import schemas
from vhostwatch.plans import snapshot_jobs as S
from vhostwatch.sinks import report as rep
from vhostwatch.sources.loaders import load_file_inventory, load_observations


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(text)


def test_loaders_quarantine_with_reason(spark):
    raw = spark.createDataFrame(
        [("s", "/a", "file", 1, None, None), ("s", "/a", "file", 1, None, None),
         ("s", "rel/b", "file", 1, None, None), ("s", "/c", "socket", 1, None, None),
         ("s", "/d", "dir", -5, None, None)], schemas.FILE_INVENTORY)
    clean, bad = load_file_inventory(raw)
    assert [r.path for r in clean.collect()] == ["/a"]
    assert sorted(r.reason for r in bad.collect()) == ["invalid size", "path not absolute",
                                                       "unknown kind"]
    obs = spark.createDataFrame([("s", "d", None, 1, " TRUE"), ("s", "d", None, 1, " TRUE"),
                                 ("s", "d", None, 2, "true "), ("s", "d", None, 3, None)],
                                schemas.OBSERVATIONS)
    clean, bad = load_observations(obs)
    assert sorted((r.seq, r.status, r.valid) for r in clean.collect()) == \
        [(1, "enabled", True), (2, None, False), (3, None, False)]
    assert bad.count() == 2


def test_report_text_per_server_in_site_order(spark, scratch):
    verdicts = spark.createDataFrame(
        [("s1", "/var/www/vhosts/b", False, False, True, "ACTIVELY COMPROMISED"),
         ("s1", "/var/www/vhosts/a", False, False, False, "CLEAN"),
         ("s2", "/var/www/vhosts/c", True, False, False, "AFFECTED PLUGIN DETECTED")],
        "server string, site_dir string, has_plugin boolean, has_backdoor boolean, "
        "is_compromised boolean, status string")
    out = os.path.join(scratch, "report")
    rep.write_report(rep.verdict_report(verdicts), out, fmt="text", group="server")
    lines = spark.read.text(os.path.join(out, "server=s1")).collect()
    assert [x.value.split("\t")[0] for x in lines] == ["/var/www/vhosts/a", "/var/www/vhosts/b"]
    assert "Isolate the site" in lines[1].value


def test_snapshot_export_logs_failure_and_publishes_success(spark, scratch):
    from vhostwatch.sinks.tables import is_published
    dbs = spark.createDataFrame([("s", "good"), ("s", "bad"), ("t", "empty")],
                                "server string, db_name string")
    tables = spark.createDataFrame([("s", "good", "a$b", 2), ("s", "good", "a b", 0), ("s", "bad", "t", 3)],
                                   schemas.DB_TABLES)
    rows = spark.createDataFrame([("s", "good", "a$b", 1, ["x"]), ("s", "good", "a$b", 2, None),
                                  ("s", "bad", "t", 3, []), ("s", "mysql", "u", 4, ["root"])], schemas.DB_ROWS)
    folder = os.path.join(scratch, "run")
    log = {r.db_name: r for r in S.export_snapshots(dbs, tables, rows, folder).collect()}
    assert log["good"].ok and (log["good"].n_tables, log["good"].n_rows) == (2, 2)
    assert not log["bad"].ok and log["bad"].error == "t: 1 of 3 rows"
    assert log["empty"].ok and len(log) == 3
    assert is_published(spark, folder)
    assert spark.read.parquet(f"{folder}/rows").filter("db_name = 'mysql'").count() == 0


def test_batch_sink_writes_each_batch_once(spark, scratch):
    from vhostwatch.sinks.tables import read_batches, write_batch
    root = os.path.join(scratch, "sink")
    assert write_batch(spark.range(3), root, 0) is True
    assert write_batch(spark.range(5), root, 0) is False      # a replay of batch 0
    # A failed attempt leaves files but no publish marker.
    spark.range(100).write.parquet(os.path.join(root, "batch=1", "attempt=zzz"))
    assert write_batch(spark.range(2), root, 1) is True
    assert read_batches(spark, root, "id bigint").count() == 5
    assert read_batches(spark, root, "id bigint", below=1).count() == 3


def test_observation_load_appends_only_new_polls(spark, scratch):
    from tests.conftest import data_dir
    from vhostwatch.plans import monitor_jobs as MJ
    d = data_dir("sf0.001")
    n = MJ.observation_load(spark, d, out_dir=scratch).count()
    MJ.observation_load(spark, d, out_dir=scratch)
    assert spark.read.parquet(os.path.join(scratch, "observations_clean")).count() == n
    bad = spark.read.parquet(os.path.join(scratch, "observations_quarantine"))
    assert bad.filter("reason is null").count() == 0


def test_audit_report_is_ordered_and_complete(spark, scratch):
    from tests.conftest import data_dir
    from vhostwatch.plans import compromise_jobs as CJ
    from vhostwatch.plans import http_jobs as HJ
    d = data_dir("sf0.001")
    rows = S.audit_report_export(spark, d, out_dir=f"{scratch}/report").collect()
    assert [(r.site, r.part) for r in rows] == sorted((r.site, r.part) for r in rows)
    count = {p: sum(r.part == p for r in rows) for p in ("1 verdict", "2 evidence", "3 finding")}
    assert count == {"1 verdict": CJ.site_verdicts(spark, d).count(),
                     "2 evidence": CJ.compromise_indicators(spark, d).count(),
                     "3 finding": HJ.pci_http_audit(spark, d).count()}
    for server in {r.server for r in rows if r.server}:
        lines = [x.value for x in spark.read.text(f"{scratch}/report/verdicts/server={server}").collect()]
        assert sorted(lines) == sorted(r.line for r in rows if r.server == server)
