"""Setting-monitor jobs (batch) over a folder of fleet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch import schemas
from vhostwatch.operators import monitor as MO
from vhostwatch.sinks.tables import append_new, latest_published, publish, run_dir, write_table
from vhostwatch.sources.loaders import load_observations
from vhostwatch.sources.tables import read_table

OUTBOX_KEY = ["server", "domain", "observed_at", "seq"]

# Reference SQL (DuckDB) for the transitions of the whole history.
SETTING_TRANSITIONS_SQL = r"""
WITH p AS (
    SELECT server, domain, observed_at, seq,
           CASE lower(regexp_replace(raw_value, '^[ \t]+', ''))
                WHEN 'true' THEN 'enabled' WHEN 'false' THEN 'disabled' END AS status
    FROM (SELECT DISTINCT * FROM observations)
), v AS (
    SELECT *, lag(status) OVER (PARTITION BY server, domain ORDER BY observed_at, seq) AS previous
    FROM p WHERE status IS NOT NULL
)
SELECT server, domain, observed_at, seq, previous, status,
       CASE WHEN status = 'disabled' AND (previous IS NULL OR previous = 'enabled') THEN 'ALERT'
            WHEN status = 'enabled' AND previous = 'disabled' THEN 'RESOLVED' END AS alert_type
FROM v
WHERE (status = 'disabled' AND (previous IS NULL OR previous = 'enabled'))
   OR (status = 'enabled' AND previous = 'disabled')
"""


def _obs(spark, data_dir):
    return read_table(spark, data_dir, "observations")


def current_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ASP.NET setting of every watched domain from the panel tables."""
    domains, hosting, watch = (read_table(spark, data_dir, n)
                               for n in ("domains", "hosting", "watchlist"))
    return MO.current_settings(domains, hosting, watch)


def setting_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage (ALERT) and recovery (RESOLVED) in the whole poll history."""
    return MO.transitions(MO.valid_polls(_obs(spark, data_dir)))


def advance_setting_state(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """One scheduled step: stored state plus new polls gives the next state.

    The state is the latest one published in ``out_dir``, at first the
    ``setting_state`` table. The transitions are written as a side output; the
    new state is published only after both were written, so a failed run
    leaves the previous state in force.
    """
    folder, stamp = run_dir(spark, "advance_setting_state", out_dir), _stamp()
    new_state, trans = MO.advance_state(_held_state(spark, data_dir, folder), _obs(spark, data_dir))
    write_table(trans, f"{folder}/transitions/{stamp}")
    state_dir = f"{folder}/setting_state/{stamp}"
    out = write_table(new_state, state_dir)
    publish(spark, state_dir, {"transitions": f"{folder}/transitions/{stamp}"})
    return out


def _held_state(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The state that the last successful run in ``folder`` published, else the given one."""
    held = latest_published(spark, f"{folder}/setting_state")
    return (spark.read.schema(schemas.SETTING_STATE).parquet(held) if held
            else read_table(spark, data_dir, "setting_state"))


def alert_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Notification messages for every transition of a watched domain.

    Messages are appended to a durable outbox keyed by server, domain,
    observed_at and seq; keys already present are not added again.
    """
    folder = run_dir(spark, "alert_outbox", out_dir)
    msgs = MO.alert_outbox(setting_transitions(spark, data_dir),
                           read_table(spark, data_dir, "watchlist"))
    append_new(msgs, f"{folder}/outbox", OUTBOX_KEY)
    return spark.read.parquet(f"{folder}/outbox")


def aspnet_setting_monitor(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Scheduled monitor run: stored state + new polls -> messages + next state.

    The state is the latest one that a run published in ``out_dir``; the first
    run starts from the ``setting_state`` table.
    Messages for watched domains are appended to the outbox (a re-run adds
    none), then the next state is written and published. Returns this run's
    messages.
    """
    folder = run_dir(spark, "aspnet_setting_monitor", out_dir)
    stamp = _stamp()
    new_state, trans = MO.advance_state(_held_state(spark, data_dir, folder), _obs(spark, data_dir))
    trans = write_table(trans, f"{folder}/transitions/{stamp}")
    msgs = MO.alert_outbox(trans, read_table(spark, data_dir, "watchlist"))
    append_new(msgs, f"{folder}/outbox", OUTBOX_KEY)
    state_dir = f"{folder}/setting_state/{stamp}"
    write_table(new_state, state_dir)
    publish(spark, state_dir, {"transitions": f"{folder}/transitions/{stamp}"})
    return msgs


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def setting_outage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each outage lasted, from its ALERT to the next RESOLVED."""
    return MO.outage_durations(setting_transitions(spark, data_dir))


def open_setting_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains disabled right now, with the start of the outage."""
    polls = MO.valid_polls(_obs(spark, data_dir))
    return MO.open_outages(polls, MO.transitions(polls))


def simultaneous_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many domains of a server were disabled at the same time at most, and when."""
    polls = MO.valid_polls(_obs(spark, data_dir))
    outages = MO.outage_durations(MO.transitions(polls))
    return MO.simultaneous_outages(outages, polls)


def unmonitored_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched domains that never produced a usable poll."""
    return MO.unmonitored_watchlist(read_table(spark, data_dir, "watchlist"),
                                    _obs(spark, data_dir), read_table(spark, data_dir, "domains"))


def approx_polled_domains_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct domains polled per UTC hour."""
    return MO.polled_domains_hourly(_obs(spark, data_dir))


def observation_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, normalised polls; invalid ones also quarantined with their raw value.

    Both tables are appended to, keyed by ``seq``: loading the same polls
    again, or a later export that repeats some, adds only polls not held yet.
    Returns this input's distinct polls with their status.
    """
    folder = run_dir(spark, "observation_load", out_dir)
    clean, bad = load_observations(_obs(spark, data_dir))
    append_new(clean, f"{folder}/observations_clean", ["seq"])
    append_new(bad, f"{folder}/observations_quarantine", ["seq"])
    return clean


def daily_state_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       first_day: dt.date | None = None,
                       last_day: dt.date | None = None) -> DataFrame:
    """Replay the history one UTC day at a time through the scheduled state step.

    Each day's state is written as a table in the run folder (under the
    shared checkpoint folder unless ``out_dir`` is given) and read back,
    which cuts the lineage: step N never re-runs steps 1..N-1, and a lost
    executor only recomputes the current step. Each step's transitions are
    stored in the same table as its state (column ``part``), so a step is one
    Spark job. The days default to the span of the polls.
    """
    folder = run_dir(spark, "daily_state_replay", out_dir)
    obs = _obs(spark, data_dir)
    if first_day is None or last_day is None:
        span = obs.agg(F.min(F.to_date("observed_at")).alias("a"),
                       F.max(F.to_date("observed_at")).alias("b")).first()
        first_day = first_day or span["a"]
        last_day = last_day or span["b"]
    state = read_table(spark, data_dir, "setting_state")
    state_cols = ["server", "domain", "status", "observed_at", "seq"]
    steps = []
    day = first_day
    while first_day is not None and day <= last_day:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        todays = obs.filter((F.col("observed_at") >= F.lit(start))
                            & (F.col("observed_at") < F.lit(start + dt.timedelta(days=1))))
        new_state, trans = MO.advance_state(state, todays, state_is_unique=bool(steps))
        # One table per step holds both outputs, so each step is one job.
        step = (trans.select(F.lit("transition").alias("part"), *MO.TRANSITION_COLUMNS)
                .unionByName(new_state.select(F.lit("state").alias("part"), *state_cols),
                             allowMissingColumns=True)
                .withColumn("day", F.lit(day)))
        path = f"{folder}/steps/{day.isoformat()}"
        step.write.mode("errorifexists").parquet(path)
        steps.append(path)
        state = (spark.read.schema(step.schema).parquet(path)
                 .filter(F.col("part") == "state").select(*state_cols))
        day += dt.timedelta(days=1)
    if not steps:
        return spark.createDataFrame([], "day date, server string, domain string, "
                                         "observed_at timestamp, seq bigint, previous string, "
                                         "status string, alert_type string")
    publish(spark, folder, {"steps": len(steps), "final_state": steps[-1]})
    return (spark.read.schema(step.schema).parquet(*steps)
            .filter(F.col("part") == "transition")
            .select("day", *MO.TRANSITION_COLUMNS))


# Reference SQL (DuckDB) for the derived monitor queries, used by the tests.
_NORMALISE = r"""CASE lower(regexp_replace({v}, '^[ \t]+', ''))
                     WHEN 'true' THEN 'enabled' WHEN 'false' THEN 'disabled' END"""

CURRENT_SETTINGS_SQL = f"""
WITH w AS (SELECT DISTINCT server, domain FROM watchlist),
d AS (SELECT DISTINCT server, name, id FROM domains),
h AS (SELECT DISTINCT server, dom_id, asp_dot_net FROM hosting)
SELECT w.server, w.domain, d.id AS dom_id, h.asp_dot_net AS raw_value,
       {_NORMALISE.format(v="h.asp_dot_net")} AS status
FROM w LEFT JOIN d ON d.server = w.server AND d.name = w.domain
LEFT JOIN h ON h.server = w.server AND h.dom_id = d.id
"""

UNMONITORED_WATCHLIST_SQL = f"""
WITH w AS (SELECT DISTINCT server, domain FROM watchlist),
o AS (SELECT DISTINCT * FROM observations)
SELECT w.server, w.domain,
       (SELECT count(*) FROM o WHERE o.server = w.server AND o.domain = w.domain) AS polls,
       EXISTS (SELECT 1 FROM domains d WHERE d.server = w.server AND d.name = w.domain) AS in_panel
FROM w
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.server = w.server AND o.domain = w.domain
                  AND {_NORMALISE.format(v="o.raw_value")} IS NOT NULL)
"""

SETTING_OUTAGE_DURATIONS_SQL = f"""
WITH t AS ({SETTING_TRANSITIONS_SQL}),
n AS (SELECT *, lead(observed_at) OVER (PARTITION BY server, domain ORDER BY observed_at, seq)
                AS next_at FROM t)
SELECT server, domain, seq AS alert_seq, observed_at AS alert_at, next_at AS resolved_at,
       CAST(floor(date_diff('microsecond', observed_at, next_at) / 1e6) AS BIGINT)
           AS duration_seconds
FROM n WHERE alert_type = 'ALERT'
"""

SIMULTANEOUS_OUTAGES_SQL = f"""
WITH o AS (SELECT * FROM ({SETTING_OUTAGE_DURATIONS_SQL}) x WHERE resolved_at IS NULL OR resolved_at > alert_at),
e AS (SELECT server, alert_at AS t FROM o UNION SELECT server, resolved_at FROM o WHERE resolved_at IS NOT NULL),
n AS (SELECT e.server, e.t, count(o.server) AS open
      FROM e LEFT JOIN o ON o.server = e.server AND o.alert_at <= e.t
           AND (o.resolved_at IS NULL OR o.resolved_at > e.t) GROUP BY ALL),
p AS (SELECT server, max(open) AS peak, arg_max(t, (open, -epoch_us(t))) AS since FROM n GROUP BY server),
d AS (SELECT server, count(DISTINCT domain) AS polled FROM observations
      WHERE {_NORMALISE.format(v="raw_value")} IS NOT NULL GROUP BY server)
SELECT p.server, p.peak AS peak_domains, p.since AS peak_from,
       (SELECT min(n.t) FROM n WHERE n.server = p.server AND n.t > p.since AND n.open < p.peak) AS peak_until,
       d.polled AS polled_domains
FROM p JOIN d USING (server)
"""

MONITORING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT server, observed_at AS gap_end FROM observations),
g AS (SELECT server, lag(gap_end) OVER (PARTITION BY server ORDER BY gap_end) AS gap_start, gap_end FROM t)
SELECT *, CAST(floor(date_diff('microsecond', gap_start, gap_end) / 9e8) AS BIGINT) - 1 AS missed_runs
FROM g WHERE date_diff('microsecond', gap_start, gap_end) >= 1800000000
"""

OPEN_SETTING_OUTAGES_SQL = f"""
WITH p AS (
    SELECT server, domain, observed_at, seq, {_NORMALISE.format(v="raw_value")} AS status
    FROM (SELECT DISTINCT * FROM observations)
), v AS (SELECT * FROM p WHERE status IS NOT NULL),
last AS (SELECT server, domain, arg_max(status, (observed_at, seq)) AS status,
                max(observed_at) AS last_seen FROM v GROUP BY server, domain),
t AS ({SETTING_TRANSITIONS_SQL})
SELECT l.server, l.domain,
       (SELECT max(observed_at) FROM t WHERE t.server = l.server AND t.domain = l.domain
          AND t.alert_type = 'ALERT') AS since,
       l.last_seen
FROM last l WHERE l.status = 'disabled'
"""

ALERT_OUTBOX_SQL = f"""
WITH t AS ({SETTING_TRANSITIONS_SQL}),
w AS (SELECT DISTINCT ON (server, domain) * FROM watchlist)
SELECT t.server, t.domain, t.observed_at, t.seq, t.alert_type, w.recipient,
       coalesce(w.sender, 'aspnet-monitor@' || t.domain) AS sender,
       CASE WHEN t.alert_type = 'ALERT'
            THEN 'ALERT: ASP.NET disabled on ' || t.domain || ' [' || t.server || ']'
            ELSE 'RESOLVED: ASP.NET re-enabled on ' || t.domain || ' [' || t.server || ']' END
           AS subject,
       CASE WHEN t.alert_type = 'ALERT'
            THEN 'ASP.NET support was found disabled for ' || t.domain || ' on server '
                 || t.server || ' at ' || strftime(t.observed_at, '%Y-%m-%d %H:%M:%S') || ' UTC.'
            ELSE 'ASP.NET support is enabled again for ' || t.domain || ' on server '
                 || t.server || ' since ' || strftime(t.observed_at, '%Y-%m-%d %H:%M:%S')
                 || ' UTC.' END AS body
FROM t JOIN w ON w.server = t.server AND w.domain = t.domain
"""

OBSERVATION_LOAD_SQL = f"""
SELECT server, domain, observed_at, seq, raw_value,
       {_NORMALISE.format(v="raw_value")} AS status,
       {_NORMALISE.format(v="raw_value")} IS NOT NULL AS valid
FROM (SELECT DISTINCT * FROM observations)
"""


_SEEDED = f"""
st AS (SELECT DISTINCT server, domain, status, observed_at, seq FROM setting_state),
p AS (
    SELECT server, domain, observed_at, seq, {_NORMALISE.format(v="raw_value")} AS status
    FROM (SELECT DISTINCT * FROM observations)
),
later AS (
    SELECT p.* FROM p LEFT JOIN st USING (server, domain)
    WHERE p.status IS NOT NULL AND (st.seq IS NULL OR p.observed_at > st.observed_at
          OR (p.observed_at = st.observed_at AND p.seq > st.seq))
),
chain AS (
    SELECT server, domain, observed_at, seq, status, 0 AS seed FROM later
    UNION ALL SELECT server, domain, observed_at, seq, status, 1 FROM st
),
v AS (
    SELECT *, lag(status) OVER (PARTITION BY server, domain
                                ORDER BY seed DESC, observed_at, seq) AS previous
    FROM chain
),
t AS (
    SELECT server, domain, observed_at, seq, previous, status,
           CASE WHEN status = 'disabled' AND (previous IS NULL OR previous = 'enabled')
                THEN 'ALERT' ELSE 'RESOLVED' END AS alert_type
    FROM v WHERE seed = 0 AND ((status = 'disabled' AND (previous IS NULL OR previous = 'enabled'))
                               OR (status = 'enabled' AND previous = 'disabled'))
)"""


ADVANCE_SETTING_STATE_SQL = f"""
WITH {_SEEDED},
newest AS (SELECT server, domain, arg_max(status, (observed_at, seq)) AS status,
                  arg_max(observed_at, (observed_at, seq)) AS observed_at,
                  arg_max(seq, (observed_at, seq)) AS seq
           FROM later GROUP BY server, domain)
SELECT coalesce(n.server, st.server) AS server, coalesce(n.domain, st.domain) AS domain,
       coalesce(n.status, st.status) AS status,
       CASE WHEN n.seq IS NOT NULL THEN n.observed_at ELSE st.observed_at END AS observed_at,
       coalesce(n.seq, st.seq) AS seq
FROM newest n FULL OUTER JOIN st ON n.server = st.server AND n.domain = st.domain
"""

ASPNET_SETTING_MONITOR_SQL = ALERT_OUTBOX_SQL.replace(
    f"WITH t AS ({SETTING_TRANSITIONS_SQL}),", f"WITH {_SEEDED},")


def setting_flapping_domains(spark: SparkSession, data_dir: str,
                             min_transitions: int = 4) -> DataFrame:
    """Domains whose ASP.NET setting flipped at least ``min_transitions`` times a day."""
    return MO.flapping_domains(setting_transitions(spark, data_dir), min_transitions)


SETTING_FLAPPING_DOMAINS_SQL = f"""
SELECT server, domain, CAST(observed_at AS DATE) AS day, count(*) AS transitions,
       count(*) FILTER (WHERE alert_type = 'ALERT') AS alerts
FROM ({SETTING_TRANSITIONS_SQL}) t GROUP BY 1, 2, 3 HAVING count(*) >= 4
"""
