"""Setting monitor: state machine, skew-safe lag, scheduled steps and the stream.

Domains, servers and poll values below are made up for the tests.
"""

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vhostwatch import schemas
from vhostwatch.functions.sequence import chunked_lag
from vhostwatch.operators import monitor as MO
from vhostwatch.plans import streaming_jobs as SJ

T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def polls(spark, rows):
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def test_golden_sequence(spark):
    vals = ["false", "false", "n/a", " \tfalse", "TRUE", "true", "false", "true ", None, ""]
    rows = [("s", "a.x", T0 + dt.timedelta(minutes=i), i + 1, v) for i, v in enumerate(vals)]
    got = [(r.seq, r.previous, r.status, r.alert_type) for r in
           MO.transitions(MO.valid_polls(polls(spark, rows))).orderBy("seq").collect()]
    assert got == [(1, None, "disabled", "ALERT"), (5, "disabled", "enabled", "RESOLVED"),
                   (7, "enabled", "disabled", "ALERT")]


def test_domains_are_compared_exactly(spark):
    rows = [("s", "a-b.x", T0, 1, "false"), ("s", "a.b.x", T0, 2, "true"),
            ("s", "a.b.x", T0 + dt.timedelta(seconds=1), 3, "false")]
    got = sorted((r.domain, r.seq, r.alert_type) for r in
                 MO.transitions(MO.valid_polls(polls(spark, rows))).collect())
    assert got == [("a-b.x", 1, "ALERT"), ("a.b.x", 3, "ALERT")]


def test_chunked_lag_equals_plain_lag(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        rows.append((key, T0 + dt.timedelta(seconds=rnd.randint(0, 86400 * 3)), i, rnd.choice("ab")))
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq long, v string") \
        .withColumn("b", F.floor(F.unix_seconds("ts") / 3600).cast("long"))
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = sorted(tuple(r) for r in df.select("seq", F.lag("v").over(w)).collect())
    got = sorted(tuple(r) for r in
                 chunked_lag(df, ["k"], "b", ["ts", "seq"], ["v"]).select("seq", "prev_v").collect())
    assert got == want


def test_advance_state_seed_and_ignore_older(spark):
    state = spark.createDataFrame(
        [("s", "a.x", "disabled", T0 + dt.timedelta(hours=1), 10),
         ("s", "quiet.x", "enabled", T0, 1)], schemas.SETTING_STATE)
    rows = [("s", "a.x", T0, 3, "true"),                          # older than the state
            ("s", "a.x", T0 + dt.timedelta(hours=1), 9, "true"),  # same time, lower seq
            ("s", "a.x", T0 + dt.timedelta(hours=2), 11, "true"),
            ("s", "new.x", T0, 12, "false")]
    new_state, trans = MO.advance_state(state, polls(spark, rows))
    assert sorted((r.domain, r.seq, r.previous, r.alert_type) for r in trans.collect()) == \
        [("a.x", 11, "disabled", "RESOLVED"), ("new.x", 12, None, "ALERT")]
    assert sorted((r.domain, r.status, r.seq) for r in new_state.collect()) == \
        [("a.x", "enabled", 11), ("new.x", "disabled", 12), ("quiet.x", "enabled", 1)]


def test_daily_replay_equals_one_run(spark):
    d = data_dir("sf0.001")
    from vhostwatch.plans import monitor_jobs as MJ
    from vhostwatch.sources.tables import read_table
    replay = MJ.daily_state_replay(spark, d)
    state, trans = MO.advance_state(read_table(spark, d, "setting_state"),
                                    read_table(spark, d, "observations"))
    cols = ["server", "domain", "observed_at", "seq", "previous", "status", "alert_type"]
    assert sorted(tuple(r) for r in replay.select(*cols).collect()) == \
        sorted(tuple(r) for r in trans.select(*cols).collect())
    assert replay.filter(F.col("day") != F.to_date("observed_at")).count() == 0


def brute_force_stream(df: pd.DataFrame) -> set:
    """Stream rules row by row, in seq order."""
    last = {}
    out = set()
    for r in df.sort_values("seq").itertuples(index=False):
        v = r.raw_value
        s = None
        if v is not None:
            v2 = v.lstrip(" \t").lower()
            s = "enabled" if v2 == "true" else ("disabled" if v2 == "false" else None)
        if s is None:
            continue
        key = (r.server, r.domain)
        prev = last.get(key)
        at = pd.Timestamp(r.observed_at)
        if prev is not None and (r.seq <= prev[2] or at < prev[1]):
            continue
        p = prev[0] if prev else None
        if s == "disabled" and p in (None, "enabled"):
            out.add((r.server, r.domain, r.seq, p, s, "ALERT"))
        elif s == "enabled" and p == "disabled":
            out.add((r.server, r.domain, r.seq, p, s, "RESOLVED"))
        last[key] = (s, at, r.seq)
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_equals_brute_force_across_batches_and_restart(spark, scratch, parts):
    d = data_dir("sf0.001")
    raw = pd.read_parquet(os.path.join(d, "observations.parquet"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    chunks = [raw.iloc[i::1] for i in range(1)] if parts == 1 else \
        [raw.iloc[i * len(raw) // parts:(i + 1) * len(raw) // parts] for i in range(parts)]
    out = os.path.join(scratch, "out")
    # First run sees the first half of the files; the restart sees the rest.
    half = max(1, len(chunks) // 2)
    for i, c in enumerate(chunks[:half]):
        c.to_parquet(os.path.join(src, f"part-{i:03d}.parquet"))
    SJ.aspnet_setting_stream(spark, d, out, source=src, files_per_batch=1)
    for i, c in enumerate(chunks[half:], start=half):
        c.to_parquet(os.path.join(src, f"part-{i:03d}.parquet"))
    got = SJ.aspnet_setting_stream(spark, d, out, source=src, files_per_batch=1)
    rows = [(r.server, r.domain, r.seq, r.previous, r.status, r.alert_type) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_force_stream(raw)


def test_stored_step_continues_from_its_own_state(spark, scratch):
    """Two half histories in one folder end in the state of one whole run."""
    import shutil

    from vhostwatch.plans import monitor_jobs as MJ
    d = data_dir("sf0.001")
    raw = pd.read_parquet(os.path.join(d, "observations.parquet")).sort_values("observed_at")
    out, half = os.path.join(scratch, "out"), len(raw) // 2
    for i, part in enumerate((raw.iloc[:half], raw.iloc[half:])):
        folder = os.path.join(scratch, f"half-{i}")
        os.makedirs(folder)
        shutil.copy(os.path.join(d, "setting_state.parquet"), folder)
        part.to_parquet(os.path.join(folder, "observations.parquet"))
        got = MJ.advance_setting_state(spark, folder, out)
    whole = MJ.advance_setting_state(spark, d)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_results_do_not_depend_on_session_time_zone(spark):
    from vhostwatch.plans import monitor_jobs as MJ
    d = data_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = sorted((r.window_start, r.domains) for r in
                     MJ.approx_polled_domains_hourly(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = sorted((r.window_start, r.domains) for r in
                  MJ.approx_polled_domains_hourly(spark, d).collect())
    assert got == want


def test_monitor_rerun_adds_no_message(spark, scratch):
    import glob
    from vhostwatch.plans import monitor_jobs as MJ
    d = data_dir("sf0.001")
    first = MJ.aspnet_setting_monitor(spark, d, out_dir=scratch).count()
    outbox = os.path.join(scratch, "outbox")
    held = spark.read.parquet(outbox).count()
    assert held == first > 0
    MJ.aspnet_setting_monitor(spark, d, out_dir=scratch)
    assert spark.read.parquet(outbox).count() == held
    states = glob.glob(os.path.join(scratch, "setting_state", "*", "_PUBLISHED"))
    assert len(states) == 2


def test_unmonitored_watchlist_small(spark):
    # Made-up domains: one silent with repeated and invalid polls, one healthy,
    # one watched but never polled and not in the panel.
    watch = spark.createDataFrame([("s", "quiet.x", "a@x", None), ("s", "ok.x", "b@x", None),
                                   ("s", "gone.x", "c@x", None)], schemas.WATCHLIST)
    obs = polls(spark, [("s", "quiet.x", T0, 1, "n/a"), ("s", "quiet.x", T0, 1, "n/a"),
                        ("s", "quiet.x", T0, 2, "true "), ("s", "ok.x", T0, 3, "TRUE")])
    doms = spark.createDataFrame([("s", 1, "quiet.x"), ("s", 2, "ok.x")], schemas.DOMAINS)
    got = sorted(tuple(r) for r in MO.unmonitored_watchlist(watch, obs, doms).collect())
    assert got == [("s", "gone.x", 0, False), ("s", "quiet.x", 2, True)]


def test_monitor_continues_from_its_own_state(spark, scratch):
    """Two runs over half the polls each give the messages of one run."""
    import os
    import pandas as pd
    from vhostwatch.plans import monitor_jobs as MJ
    d = data_dir("sf0.001")
    polls = pd.read_parquet(os.path.join(d, "observations.parquet"))
    halves = polls.observed_at < polls.observed_at.median()
    once = MJ.aspnet_setting_monitor(spark, d, out_dir=f"{scratch}/once").select("seq").collect()
    found = []
    for name, part in (("first", polls[halves]), ("second", polls[~halves])):
        folder = f"{scratch}/{name}"
        os.makedirs(folder)
        for table in ("setting_state", "watchlist"):
            os.symlink(os.path.join(d, f"{table}.parquet"), f"{folder}/{table}.parquet")
        part.to_parquet(f"{folder}/observations.parquet")
        found += MJ.aspnet_setting_monitor(spark, folder, out_dir=f"{scratch}/twice").select("seq").collect()
    assert sorted(found) == sorted(once)
