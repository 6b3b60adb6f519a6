"""Properties that must hold on any input."""

from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from vhostwatch.operators import compromise as M
from vhostwatch.operators import http_audit as H
from vhostwatch.plans import monitor_jobs as MJ
from vhostwatch.plans import retention_jobs as RJ
from vhostwatch.sources.tables import read_table


def test_transitions_alternate_starting_with_alert(spark):
    per = defaultdict(list)
    for r in MJ.setting_transitions(spark, data_dir("sf0.01")).collect():
        per[(r.server, r.domain)].append((r.observed_at, r.seq, r.alert_type))
    assert per
    for events in per.values():
        kinds = [k for _, _, k in sorted(events)]
        assert kinds[0] == "ALERT"
        assert all(a != b for a, b in zip(kinds, kinds[1:]))


def test_raising_days_never_adds_files(spark):
    d = data_dir("sf0.01")
    counts = [RJ.retention_what_if(spark, d).filter(f"days = {n}").groupBy().sum(
        "expired_files").collect()[0][0] for n in (30, 90, 180, 365, 730)]
    assert counts == sorted(counts, reverse=True)
    plan_365 = {r.path for r in RJ.backup_retention_plan(spark, d, days=365).collect()}
    plan_366 = {r.path for r in RJ.backup_retention_plan(spark, d, days=366).collect()}
    assert plan_366 <= plan_365


def test_one_verdict_per_site_and_fixed_finding_counts(spark):
    d = data_dir("sf0.01")
    facts = M.file_facts(read_table(spark, d, "file_inventory"))
    sites = M.discover_sites(facts)
    verdicts = M.site_verdicts(sites, M.compromise_indicators(facts, sites))
    keys = Counter((r.server, r.site_dir) for r in verdicts.collect())
    assert keys and max(keys.values()) == 1 and len(keys) == sites.count()
    f = H.audit_findings(read_table(spark, d, "targets"), read_table(spark, d, "http_captures"),
                         read_table(spark, d, "script_bodies"))
    per = Counter((r.target, r.rule) for r in f.collect())
    audited = {t for t, rule in per if rule == "reachable"}
    for t in audited:
        assert sum(per[(t, r)] for r in ("x_powered_by", "server_banner", "aspnet_version",
                                          "x_generator")) == 4
        assert sum(per[(t, r)] for r in ("x-frame-options", "x-content-type-options",
                                          "strict-transport-security", "content-security-policy",
                                          "referrer-policy", "permissions-policy")) == 6


@pytest.mark.parametrize("partitions", [1, 3, 23])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    d = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        facts = M.file_facts(read_table(spark, d, "file_inventory").repartition(partitions))
        ind = sorted(tuple(r) for r in M.compromise_indicators(facts).collect())
        trans = sorted(tuple(r) for r in MJ.setting_transitions(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    facts = M.file_facts(read_table(spark, d, "file_inventory"))
    assert ind == sorted(tuple(r) for r in M.compromise_indicators(facts).collect())
    assert trans == sorted(tuple(r) for r in MJ.setting_transitions(spark, d).collect())


@pytest.mark.parametrize("job,kinds", [
    ("affected_plugins", {"affected_plugin"}),
    ("backdoor_modules", {"backdoor_module", "backdoor_class"}),
    ("signature_hits", {"signature"}),
    ("dropper_files", {"dropper"}),
    ("config_infections", {"config_size", "config_c2", "config_chain", "config_loader"}),
    ("c2_references", {"c2_reference"}),
])
def test_indicator_jobs_equal_full_scan(spark, job, kinds):
    from vhostwatch.plans import compromise_jobs as CJ
    d = data_dir("sf0.01")
    full = sorted(tuple(r) for r in CJ._indicators(spark, d).collect() if r.indicator in kinds)
    alone = sorted(tuple(r) for r in getattr(CJ, job)(spark, d).collect())
    assert alone == full and alone
