"""Each query with reference SQL equals that SQL run by DuckDB on the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck_connect, rows_of_duck, rows_of_spark
from tests.conftest import data_dir
from vhostwatch.plans import database_jobs as DJ
from vhostwatch.plans import http_jobs as HJ
from vhostwatch.plans import incident_jobs as IJ
from vhostwatch.plans import monitor_jobs as MJ
from vhostwatch.plans import retention_jobs as RJ
from vhostwatch.plans import snapshot_jobs as SN
from vhostwatch.plans import streaming_jobs as SJ
from vhostwatch.plans import compromise_jobs as CJ
from vhostwatch.plans import fleet_jobs as FJ


def _sql(name):
    import vhostwatch.plans as plans
    with open(os.path.join(os.path.dirname(plans.__file__), name), encoding="utf-8") as f:
        return f.read()


def joined(job, column):
    """``job`` with an array column as comma-joined text, which both engines compare alike."""
    return lambda spark, folder: job(spark, folder).withColumn(column, F.array_join(column, ","))


VERDICT = ["server", "site_dir", "has_plugin", "has_backdoor", "is_compromised", "status"]

CASES = [
    ("compromise_indicators", lambda s, d: CJ._indicators(s, d), _sql("compromise_indicators.sql"),
     ["server", "site_dir", "indicator", "slug", "path", "detail"]),
    ("setting_transitions", MJ.setting_transitions, MJ.SETTING_TRANSITIONS_SQL,
     ["server", "domain", "observed_at", "seq", "previous", "status", "alert_type"]),
    ("backup_retention_plan", RJ.backup_retention_plan, RJ.BACKUP_RETENTION_PLAN_SQL,
     ["server", "path", "size_bytes", "mtime", "age_days"]),
    ("retention_server_summary", RJ.retention_server_summary, RJ.RETENTION_SERVER_SUMMARY_SQL,
     ["server", "expired_count", "status"]),
    ("orphaned_backups", DJ.orphaned_backups, DJ.ORPHANED_BACKUPS_SQL,
     ["server", "file_name", "db_name"]),
    ("orphaned_backups_windows", DJ.orphaned_backups_windows, DJ.ORPHANED_BACKUPS_WINDOWS_SQL,
     ["server", "file_name", "db_name"]),
    ("backup_coverage_summary", DJ.backup_coverage_summary, DJ.BACKUP_COVERAGE_SUMMARY_SQL,
     ["server", "user_dbs", "covered", "missing", "orphans", "ok"]),
    ("probe_plan", HJ.probe_plan, HJ.PROBE_PLAN_SQL,
     ["target", "method", "path_index", "path", "category"]),
    ("capture_final_status", HJ.capture_final_status, HJ.CAPTURE_FINAL_STATUS_SQL,
     ["target", "method", "path", "hops", "final_status", "redirected"]),
    ("simultaneous_outages", MJ.simultaneous_outages, MJ.SIMULTANEOUS_OUTAGES_SQL,
     ["server", "peak_domains", "peak_from", "peak_until", "polled_domains"]),
    ("monitoring_gaps", SJ.monitoring_gaps, MJ.MONITORING_GAPS_SQL,
     ["server", "gap_start", "gap_end", "missed_runs"]),
    ("tampered_plugin_files", IJ.tampered_plugin_files, IJ.TAMPERED_PLUGIN_FILES_SQL,
     ["server", "site_dir", "slug", "rel_path", "deviation", "copies"]),
    ("rare_site_files", IJ.rare_site_files, IJ.RARE_SITE_FILES_SQL,
     ["server", "site_dir", "path", "holders", "folder_sites"]),
    ("orphaned_vhost_folders", IJ.orphaned_vhost_folders, IJ.orphaned_vhost_folders_sql(),
     ["server", "folder", "files", "size_bytes", "last_change", "infected"]),
    ("discover_sites", CJ.discover_sites, CJ.DISCOVER_SITES_SQL, ["server", "site_dir"]),
    ("site_verdicts", CJ.site_verdicts, CJ.site_verdicts_sql(), VERDICT),
    ("plugin_compromise_scan", CJ.plugin_compromise_scan, CJ.site_verdicts_sql(), VERDICT),
    ("catalog_load", SN.catalog_load, SN.CATALOG_LOAD_SQL,
     ["server", "databases", "domains", "hosting_rows"]),
    ("compromise_fleet_summary", CJ.compromise_fleet_summary, CJ.compromise_fleet_summary_sql(),
     ["server", "sites_scanned", "with_plugin", "with_backdoor", "compromised", "headline"]),
    ("signature_prevalence", CJ.signature_prevalence, CJ.signature_prevalence_sql(),
     ["signature", "files", "sites"]),
    ("wp_config_size_outliers", CJ.wp_config_size_outliers, CJ.wp_config_size_outliers_sql(),
     ["server", "site_dir", "size_bytes", "baseline", "score", "outlier"]),
    ("current_settings", MJ.current_settings, MJ.CURRENT_SETTINGS_SQL,
     ["server", "domain", "dom_id", "raw_value", "status"]),
    ("unmonitored_watchlist", MJ.unmonitored_watchlist, MJ.UNMONITORED_WATCHLIST_SQL,
     ["server", "domain", "polls", "in_panel"]),
    ("setting_outage_durations", MJ.setting_outage_durations, MJ.SETTING_OUTAGE_DURATIONS_SQL,
     ["server", "domain", "alert_seq", "alert_at", "resolved_at", "duration_seconds"]),
    ("open_setting_outages", MJ.open_setting_outages, MJ.OPEN_SETTING_OUTAGES_SQL,
     ["server", "domain", "since", "last_seen"]),
    ("alert_outbox", MJ.alert_outbox, MJ.ALERT_OUTBOX_SQL,
     ["server", "domain", "observed_at", "seq", "alert_type", "recipient", "sender", "subject",
      "body"]),
    ("observation_load", MJ.observation_load, MJ.OBSERVATION_LOAD_SQL,
     ["server", "domain", "observed_at", "seq", "raw_value", "status", "valid"]),
    ("retention_what_if", RJ.retention_what_if, RJ.RETENTION_WHAT_IF_SQL,
     ["server", "days", "expired_files", "expired_bytes"]),
    ("expired_backup_bytes_by_site", RJ.expired_backup_bytes_by_site,
     RJ.EXPIRED_BACKUP_BYTES_BY_SITE_SQL, ["server", "vhost", "files", "bytes", "oldest"]),
    ("retention_unreadable_files", RJ.retention_unreadable_files,
     RJ.RETENTION_UNREADABLE_FILES_SQL, ["server", "path", "size_bytes"]),
    ("user_databases", DJ.user_databases, DJ.USER_DATABASES_SQL, ["server", "db_name"]),
    ("user_databases_windows", DJ.user_databases_windows, DJ.USER_DATABASES_WINDOWS_SQL,
     ["server", "db_name"]),
    ("databases_without_backup", DJ.databases_without_backup, DJ.DATABASES_WITHOUT_BACKUP_SQL,
     ["server", "db_name"]),
    ("assign_files_to_sites", CJ.assign_files_to_sites, CJ.ASSIGN_FILES_TO_SITES_SQL,
     ["server", "site_dir", "path", "rel_path", "kind"]),
    ("affected_plugin_prevalence", CJ.affected_plugin_prevalence,
     CJ.affected_plugin_prevalence_sql(), ["slug", "sites", "with_module", "compromised"]),
    ("audit_coverage_gaps", FJ.audit_coverage_gaps, FJ.audit_coverage_gaps_sql(),
     ["server", "site_dir", "host"]),
    ("fleet_risk_by_server", FJ.fleet_risk_by_server, FJ.fleet_risk_by_server_sql(),
     ["server", "sites", "compromised", "expired_files", "expired_bytes", "orphans",
      "open_outages"]),
    ("advance_setting_state", MJ.advance_setting_state, MJ.ADVANCE_SETTING_STATE_SQL,
     ["server", "domain", "status", "observed_at", "seq"]),
    ("stale_site_backups", RJ.stale_site_backups, RJ.STALE_SITE_BACKUPS_SQL,
     ["server", "vhost", "backup_files", "newest", "age_days", "stale"]),
    ("setting_flapping_domains", MJ.setting_flapping_domains, MJ.SETTING_FLAPPING_DOMAINS_SQL,
     ["server", "domain", "day", "transitions", "alerts"]),
    ("aspnet_setting_monitor", MJ.aspnet_setting_monitor, MJ.ASPNET_SETTING_MONITOR_SQL,
     ["server", "domain", "observed_at", "seq", "alert_type", "recipient", "sender", "subject",
      "body"]),
]

CASES += [
    ("current_good_snapshots", DJ.current_good_snapshots, DJ.CURRENT_GOOD_SNAPSHOTS_SQL,
     ["server", "db_name", "run_at", "size_bytes", "failed_since"]),
    ("compromise_cleanup_plan", joined(IJ.compromise_cleanup_plan, "evidence"),
     IJ.compromise_cleanup_plan_sql(), ["server", "site_dir", "path", "action", "evidence"]),
    ("clean_restore_points", IJ.clean_restore_points, IJ.clean_restore_points_sql(),
     ["server", "site_dir", "candidates", "path", "size_bytes", "mtime", "expires"]),
    ("payload_copies", joined(IJ.payload_copies, "indicators"), IJ.payload_copies_sql(),
     ["server", "path", "matched_files", "indicators"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, name, fn, sql, cols):
    d = data_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    got = rows_of_spark(fn(spark, d), cols)
    want = rows_of_duck(duck_connect(d), sql, cols)
    assert not diff(got, want), diff(got, want)
