"""Streaming scans equal their batch forms for any split into micro-batches,
and a restart on the same output neither loses nor repeats rows."""

import os

import pandas as pd
import pytest

from tests.conftest import data_dir
from vhostwatch.plans import compromise_jobs as CJ
from vhostwatch.plans import http_jobs as HJ
from vhostwatch.plans import streaming_jobs as SJ
from vhostwatch.streaming import steps


def split_files(table: str, scale: str, folder: str, parts: int, reverse: bool = False):
    raw = pd.read_parquet(os.path.join(data_dir(scale), f"{table}.parquet"))
    if reverse:
        raw = raw.iloc[::-1]
    n = len(raw)
    chunks = [raw.iloc[i * n // parts:(i + 1) * n // parts] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    return chunks


def write_chunks(chunks, folder, start=0):
    for i, c in enumerate(chunks, start=start):
        c.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("reverse", [False, True])
def test_streaming_indicators_equal_batch(spark, scratch, reverse):
    d = data_dir("sf0.01")
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    chunks = split_files("file_inventory", "sf0.01", src, 5, reverse)
    write_chunks(chunks[:2], src)
    SJ.streaming_compromise_indicators(spark, d, out, source=src, files_per_batch=1)
    write_chunks(chunks[2:], src, start=2)
    got = SJ.streaming_compromise_indicators(spark, d, out, source=src, files_per_batch=1)
    cols = ["server", "site_dir", "indicator", "slug", "path", "detail"]
    got_rows = rows(got, cols)
    assert len(got_rows) == len(set(got_rows))
    assert got_rows == rows(CJ._indicators(spark, d), cols)


def test_streaming_cookie_findings_equal_batch(spark, scratch):
    d = data_dir("sf0.01")
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    chunks = split_files("http_captures", "sf0.01", src, 4)
    # Repeat one chunk later on: repeated captures must count once.
    write_chunks(chunks + [chunks[0]], src)
    got = SJ.streaming_cookie_findings(spark, d, out, source=src, files_per_batch=2)
    cols = ["target", "rule", "method", "path", "ordinal", "severity"]
    assert rows(got, cols) == rows(HJ.cookie_attribute_findings(spark, d), cols)


def test_stream_outbox_and_hourly_counts(spark, scratch):
    d = data_dir("sf0.001")
    trans = SJ.aspnet_setting_stream(spark, d, os.path.join(scratch, "t"))
    outbox = SJ.stream_alert_outbox(spark, d, os.path.join(scratch, "o"))
    hourly = SJ.setting_alerts_hourly_stream(spark, d, os.path.join(scratch, "h"))
    watched = {(r.server, r.domain) for r in
               spark.read.parquet(os.path.join(d, "watchlist.parquet")).collect()}
    expect = {(r.server, r.domain, r.seq) for r in trans.collect() if (r.server, r.domain) in watched}
    got = [(r.server, r.domain, r.seq) for r in outbox.collect()]
    assert len(got) == len(set(got)) and set(got) == expect
    n_alert = trans.filter("alert_type = 'ALERT'").count()
    n_res = trans.filter("alert_type = 'RESOLVED'").count()
    totals = hourly.groupBy().sum("alerts", "resolved").collect()[0]
    assert (totals[0], totals[1]) == (n_alert, n_res)


def test_hourly_counts_include_late_domains(spark, scratch):
    """A domain whose polls arrive days after the others' still counts."""
    src = os.path.join(scratch, "src")
    raw = pd.read_parquet(os.path.join(data_dir("sf0.001"), "observations.parquet"))
    late = raw.domain == raw.domain.value_counts().index[1]
    os.makedirs(src)
    write_chunks([raw[~late], raw[late]], src)
    folder = os.path.join(scratch, "out")
    hourly = SJ.setting_alerts_hourly_stream(spark, data_dir("sf0.001"), folder, source=src,
                                             files_per_batch=1)
    totals = hourly.groupBy().sum("alerts", "resolved").collect()[0]
    trans = SJ.aspnet_setting_stream(spark, data_dir("sf0.001"), os.path.join(scratch, "alone"),
                                     source=src, files_per_batch=2)
    assert sum(totals) == trans.count() > 0


@pytest.mark.parametrize("order", ["forward", "reverse", "shuffled"])
def test_monitoring_gaps_do_not_depend_on_arrival(spark, scratch, order, monkeypatch):
    """Late polls correct gaps found before; a restart continues where it stopped."""
    monkeypatch.setattr(steps, "FULL_EVERY", 3)
    d = data_dir("sf0.001")
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    chunks = split_files("observations", "sf0.001", src, 6, order == "reverse")
    if order == "shuffled":
        chunks = chunks[::3] + chunks[1::3] + chunks[2::3]
    write_chunks(chunks[:5], src)
    cols = ["server", "gap_start", "gap_end", "missed_runs"]
    SJ.monitoring_gaps(spark, d, out, source=src, files_per_batch=1)
    write_chunks(chunks[5:], src, start=5)
    got = SJ.monitoring_gaps(spark, d, out, source=src, files_per_batch=1)
    assert rows(got, cols) == rows(SJ.monitoring_gaps(spark, d), cols)
