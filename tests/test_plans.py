"""Plan shape: the physical plans keep text out of shuffles, avoid nested
loops and Cartesian products, and run batch operators without Python."""

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from vhostwatch.plans import compromise_jobs as CJ
from vhostwatch.plans import database_jobs as DJ
from vhostwatch.plans import http_jobs as HJ
from vhostwatch.plans import monitor_jobs as MJ
from vhostwatch.plans import retention_jobs as RJ


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def exchange_inputs(plan: str) -> list[str]:
    """Input columns of every Exchange of a formatted plan."""
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan)


BATCH = {
    "compromise_indicators": lambda s, d: CJ._indicators(s, d),
    "site_verdicts": CJ.site_verdicts,
    "assign_files_to_sites": CJ.assign_files_to_sites,
    "pci_findings": lambda s, d: HJ._findings(s, d),
    "cookie_failures_by_name": HJ.cookie_failures_by_name,
    "setting_transitions": MJ.setting_transitions,
    "open_setting_outages": MJ.open_setting_outages,
    "retention_what_if": RJ.retention_what_if,
    "retention_server_summary": RJ.retention_server_summary,
    "capture_final_status": HJ.capture_final_status,
    "server_banner_inventory": HJ.server_banner_inventory,
    "unmonitored_watchlist": MJ.unmonitored_watchlist,
    "orphaned_backups": DJ.orphaned_backups,
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_plans(spark, name):
    plan = formatted(BATCH[name](spark, data_dir("sf0.001")))
    for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                   "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert banned not in plan, banned
    for cols in exchange_inputs(plan):
        names = {c.split("#")[0].strip() for c in cols.split(",")}
        assert not names & {"content", "body", "raw_headers"}, (name, names)


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = formatted(RJ.retention_unreadable_files(spark, data_dir("sf0.001")))
    read_schema = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert read_schema and all("content" not in r for r in read_schema)
    assert "EqualTo(kind,file)" in plan
    from vhostwatch.operators import retention as RT
    from vhostwatch.sources.tables import read_table
    files = read_table(spark, data_dir("sf0.001"), "file_inventory")
    plan = formatted(RT.expired_backups(files, RJ.AS_OF, 365))
    assert "content" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(mtime,", plan)


@pytest.mark.parametrize("job,scans", [
    (CJ.site_verdicts, 1), (CJ.discover_sites, 0), (CJ.assign_files_to_sites, 0),
    (CJ.dropper_files, 0), (CJ.affected_plugins, 0), (CJ.approx_config_size_quantiles, 0),
    (CJ.wp_config_size_outliers, 0)], ids=lambda v: getattr(v, "__name__", str(v)))
def test_file_contents_are_read_once_or_not_at_all(spark, job, scans):
    plan = formatted(job(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and sum("content:" in s for s in schemas) == scans


def test_loading_shuffles_text_of_repeated_rows_only(spark):
    from vhostwatch.sources.loaders import load_file_inventory
    from vhostwatch.sources.tables import read_table
    clean, _ = load_file_inventory(read_table(spark, data_dir("sf0.001"), "file_inventory"))
    wide = [c for c in exchange_inputs(formatted(clean)) if "content" in c]
    assert len(wide) == 1  # grouping the repeated rows
