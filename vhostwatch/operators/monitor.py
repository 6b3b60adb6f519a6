"""Setting monitor: when did a domain's ASP.NET setting go off, and come back?

State machine, per (server, domain), over valid polls in (observed_at, seq)
order, starting from the stored status or none:

=============== ========== ========== ==========
previous        current    emits      new state
=============== ========== ========== ==========
none / enabled  disabled   ALERT      disabled
disabled        disabled   nothing    disabled
disabled        enabled    RESOLVED   enabled
none / enabled  enabled    nothing    enabled
any             invalid    nothing    unchanged
=============== ========== ========== ==========

Invalid polls are dropped before the comparison, so they never break a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.functions import rules as R
from vhostwatch.functions.sequence import chunked_lag, hour_bucket
from vhostwatch.functions.skew import join_summary
from vhostwatch.sources.tables import unique_by_key

KEY = ["server", "domain"]
TRANSITION_COLUMNS = ["server", "domain", "observed_at", "seq", "previous", "status",
                      "alert_type"]
OUTBOX_COLUMNS = ["server", "domain", "observed_at", "seq", "alert_type", "recipient",
                  "sender", "subject", "body"]
MONITOR_INTERVAL = 15 * 60  # seconds between two runs of a server's monitor
MONITOR_SILENCE = 2 * MONITOR_INTERVAL


def valid_polls(observations: DataFrame) -> DataFrame:
    """Polls with a valid value, normalised to 'enabled' / 'disabled'.

    Exact repeats are kept: they cannot change any result built on this.
    A repeat sorts next to its twin, so its previous status is its own and it
    never emits a transition; latest-status aggregates and joins on the key
    ignore it too. This saves a shuffle of every poll.
    """
    return (observations.select("server", "domain", "observed_at", "seq",
                                C.setting_status("raw_value").alias("status"))
            .filter(F.col("status").isNotNull()))


def alert_type(previous, status):
    prev, cur = C.col_or(previous), C.col_or(status)
    return (F.when((cur == R.DISABLED) & (prev.isNull() | (prev == R.ENABLED)), F.lit(R.ALERT))
            .when((cur == R.ENABLED) & (prev == R.DISABLED), F.lit(R.RESOLVED)))


def transitions(polls: DataFrame, seed: DataFrame | None = None,
                bucket_seconds: int = 3600) -> DataFrame:
    """Every ALERT and RESOLVED in a set of valid polls.

    ``seed`` holds a starting status per (server, domain) (columns server,
    domain, status); only polls later than the seed should be passed.
    The previous status comes from ``chunked_lag``, so one very busy domain is
    spread over many tasks (one per clock hour by default).
    """
    with_bucket = polls.withColumn("_bucket", hour_bucket("observed_at", bucket_seconds))
    prev = chunked_lag(with_bucket, KEY, "_bucket", ["observed_at", "seq"], ["status"],
                       prefix="previous_", seed=seed)
    return _alerts(prev)


def _alerts(polls: DataFrame) -> DataFrame:
    """The transitions among polls that carry their ``previous_status``."""
    return (polls.withColumnRenamed("previous_status", "previous")
            .withColumn("alert_type", alert_type("previous", "status"))
            .filter(F.col("alert_type").isNotNull())
            .select(*TRANSITION_COLUMNS))


def later_than_state(polls: DataFrame, state: DataFrame) -> DataFrame:
    """Polls strictly later, in (observed_at, seq) order, than their stored state."""
    st = state.select(*KEY, F.col("observed_at").alias("_s_at"), F.col("seq").alias("_s_seq"))
    joined = polls.join(st, KEY, "left")
    later = (F.col("_s_at").isNull()
             | (F.col("observed_at") > F.col("_s_at"))
             | ((F.col("observed_at") == F.col("_s_at")) & (F.col("seq") > F.col("_s_seq"))))
    return joined.filter(later).drop("_s_at", "_s_seq")


def latest_status(polls: DataFrame) -> DataFrame:
    """Latest valid poll per (server, domain): an aggregate, merged map-side."""
    last = F.max_by(F.struct("status", "observed_at", "seq"), F.struct("observed_at", "seq"))
    return polls.groupBy(*KEY).agg(last.alias("s")).select(
        *KEY, "s.status", "s.observed_at", "s.seq")


def advance_state(state: DataFrame, observations: DataFrame,
                  bucket_seconds: int = 3600,
                  state_is_unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fold new polls into the stored status: returns (new_state, transitions).

    Polls not later than a domain's stored row are ignored; domains with no
    valid later poll keep their stored row. ``state_is_unique`` skips the
    de-duplication of a state this package wrote itself (one row per domain).
    """
    state = state.select(*KEY, "status", "observed_at", "seq")
    if not state_is_unique:
        state = unique_by_key(state, *KEY)
    polls = later_than_state(valid_polls(observations), state)
    trans = transitions(polls, seed=state.select(*KEY, "status"), bucket_seconds=bucket_seconds)
    return _newer_state(state, latest_status(polls)), trans


def advance_in_sequence(state: DataFrame, observations: DataFrame,
                        chunk: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Fold polls that arrive in ``seq`` order into the state: (changed_state, transitions).

    Only domains with an accepted poll have a row in the changed state.

    A poll whose ``seq`` is not above the stored one was seen before. A poll
    older than an earlier accepted one of its domain is late and dropped.
    ``state`` has one row per (server, domain). Histories are cut into chunks
    of ``seq``, so a busy domain is spread over many tasks.
    """
    held = state.select(*KEY, F.col("observed_at").alias("_s_at"), F.col("seq").alias("_s_seq"))
    polls = (valid_polls(observations).join(held, KEY, "left")
             .where("_s_seq is null or seq > _s_seq")
             .withColumn("_bucket", F.floor(F.col("seq") / F.lit(chunk)).cast("long")))
    # Late polls are lower than the running maximum, so it may include them.
    earlier = Window.partitionBy(*KEY, "_bucket").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks_before = Window.partitionBy(*KEY).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (polls.groupBy(*KEY, "_bucket").agg(F.max("observed_at").alias("_top"))
             .select(*KEY, "_bucket", F.max("_top").over(chunks_before).alias("_carry")))
    reached = F.greatest("_inner", "_carry", "_s_at")
    accepted = (polls.withColumn("_inner", F.max("observed_at").over(earlier))
                .join(carry, [*KEY, "_bucket"])
                .where(reached.isNull() | (F.col("observed_at") >= reached))
                .select(*KEY, "observed_at", "seq", "status", "_bucket"))
    trans = _alerts(chunked_lag(accepted, KEY, "_bucket", ["seq"], ["status"], prefix="previous_",
                                seed=state.select(*KEY, "status")))
    return latest_status(accepted), trans


def _newer_state(state: DataFrame, newest: DataFrame) -> DataFrame:
    """``newest`` where a domain has a row there, else its row of ``state``."""
    merged = state.join(newest.select(*KEY, *[F.col(c).alias(f"n_{c}")
                                             for c in ("status", "observed_at", "seq")]),
                        KEY, "full_outer")
    has_new = F.col("n_seq").isNotNull()
    return merged.select(
        *KEY, *[F.when(has_new, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
                for c in ("status", "observed_at", "seq")])


def current_settings(domains: DataFrame, hosting: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Current setting of each watched domain from the control-panel tables.

    Watched pairs without a matching domain give one row with null ``dom_id``;
    a domain without a hosting row has null value and status.
    """
    watch = watchlist.select("server", "domain").distinct()
    doms = domains.select("server", F.col("name").alias("domain"), F.col("id").alias("dom_id")) \
        .distinct()
    host = unique_by_key(hosting.select("server", "dom_id", "asp_dot_net"), "server", "dom_id") \
        .select("server", F.col("dom_id").cast("string").alias("_key"), "asp_dot_net")
    # Watched names missing from the panel have no id; a key naming the domain
    # (never a valid id) keeps them from all meeting in one partition.
    key = F.coalesce(F.col("dom_id").cast("string"), F.concat(F.lit("\u0000"), F.col("domain")))
    return (watch.join(doms, ["server", "domain"], "left")
            .withColumn("_key", key)
            .join(host, ["server", "_key"], "left")
            .select("server", "domain", "dom_id", F.col("asp_dot_net").alias("raw_value"),
                    C.setting_status("asp_dot_net").alias("status")))


def alert_outbox(trans: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One notification row per transition of a watched domain.

    The sender defaults to the monitor mailbox at the watched domain. Rows are
    keyed by (server, domain, observed_at, seq) so a sink can skip messages it
    already holds and retry the ones it failed to send.
    """
    watch = unique_by_key(watchlist.select("server", "domain", "recipient", "sender"), *KEY)
    j = trans.join(watch, KEY)
    when = F.date_format("observed_at", "yyyy-MM-dd HH:mm:ss")
    subject = F.when(
        F.col("alert_type") == R.ALERT,
        F.format_string("ALERT: ASP.NET disabled on %s [%s]", "domain", "server"),
    ).otherwise(F.format_string("RESOLVED: ASP.NET re-enabled on %s [%s]", "domain", "server"))
    body = F.when(
        F.col("alert_type") == R.ALERT,
        F.format_string("ASP.NET support was found disabled for %s on server %s at %s UTC.",
                        F.col("domain"), F.col("server"), when),
    ).otherwise(F.format_string("ASP.NET support is enabled again for %s on server %s "
                                "since %s UTC.", F.col("domain"), F.col("server"), when))
    sender = F.coalesce(F.col("sender"),
                        F.concat(F.lit(R.MONITOR_MAILBOX + "@"), F.col("domain")))
    return j.select("server", "domain", "observed_at", "seq", "alert_type", "recipient",
                    sender.alias("sender"), subject.alias("subject"), body.alias("body"))


def outage_durations(trans: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Each ALERT with the time of the next transition of its domain (a RESOLVED).

    "Next" is a ``chunked_lag`` in reverse order, so a flapping domain is
    still split over many tasks.
    """
    rev = trans.select(*KEY, "observed_at", "seq", "alert_type",
                       (-F.unix_micros("observed_at")).alias("_neg_at"),
                       (-F.col("seq")).alias("_neg_seq"),
                       (-hour_bucket("observed_at", bucket_seconds)).alias("_bucket"))
    nxt = chunked_lag(rev, KEY, "_bucket", ["_neg_at", "_neg_seq"], ["observed_at"],
                      prefix="next_")
    alerts = nxt.filter(F.col("alert_type") == R.ALERT)
    secs = (F.unix_micros("next_observed_at") - F.unix_micros("observed_at")) / F.lit(1_000_000)
    return alerts.select(
        *KEY, F.col("seq").alias("alert_seq"), F.col("observed_at").alias("alert_at"),
        F.col("next_observed_at").alias("resolved_at"),
        F.floor(secs).cast("bigint").alias("duration_seconds"))


def open_outages(polls: DataFrame, trans: DataFrame) -> DataFrame:
    """Domains whose latest valid poll is disabled, with the start of the outage."""
    latest = latest_status(polls).filter(F.col("status") == R.DISABLED).select(
        *KEY, F.col("observed_at").alias("last_seen"))
    since = (trans.filter(F.col("alert_type") == R.ALERT).groupBy(*KEY)
             .agg(F.max_by("observed_at", F.struct("observed_at", "seq")).alias("since")))
    return latest.join(since, KEY, "left").select(*KEY, "since", "last_seen")


def unmonitored_watchlist(watchlist: DataFrame, observations: DataFrame,
                          domains: DataFrame) -> DataFrame:
    """Watched domains that never produced a valid poll, with their poll count.

    Validity is an "any" aggregate, which repeats cannot change, so no poll is
    de-duplicated for it; distinct polls are counted only for the watched
    domains found silent, after a semi-join keeps just their polls.
    """
    watch = watchlist.select(*KEY).distinct()
    validity = observations.groupBy(*KEY).agg(
        F.bool_or(C.setting_status("raw_value").isNotNull()).alias("any_valid"))
    silent = (watch.join(validity, KEY, "left")
              .filter(~F.coalesce(F.col("any_valid"), F.lit(False))).select(*KEY))
    counts = (observations.select(*KEY, "seq").join(silent, KEY, "left_semi")
              .groupBy(*KEY).agg(F.count_distinct("seq").alias("polls")))
    panel = domains.select("server", F.col("name").alias("domain")).distinct() \
        .withColumn("in_panel", F.lit(True))
    out = silent.join(counts, KEY, "left").join(panel, KEY, "left")
    return out.select(*KEY, F.coalesce(F.col("polls"), F.lit(0)).cast("bigint").alias("polls"),
                      F.coalesce(F.col("in_panel"), F.lit(False)).alias("in_panel"))


def polled_domains_hourly(observations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct (server, domain) pairs polled per UTC hour.

    A mergeable HLL sketch per hour: partial sketches are built map-side and
    merged, so the cost does not grow with the number of polls per hour. The
    sketch keeps exact coupon lists at small counts.
    """
    pair = F.concat_ws("\u0000", "server", "domain")
    hour = F.date_trunc("hour", "observed_at")
    return (observations.groupBy(hour.alias("window_start"))
            .agg(F.hll_sketch_agg(pair, lg_config_k).alias("sk"))
            .select("window_start", F.hll_sketch_estimate("sk").cast("bigint").alias("domains")))


def flapping_domains(trans: DataFrame, min_transitions: int = 4) -> DataFrame:
    """Domains whose setting changed at least ``min_transitions`` times in one
    UTC day: a noisy check or an unstable host, worth a look before paging.

    A grouped count over the (much smaller) transitions, merged map-side.
    """
    day = F.to_date("observed_at")
    per = trans.groupBy(*KEY, day.alias("day")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_if(F.col("alert_type") == R.ALERT).alias("alerts"))
    return per.filter(F.col("transitions") >= min_transitions)


def simultaneous_outages(outages: DataFrame, polls: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per server the largest number of domains that were disabled at once, and when.

    Starts and ends of outages are added up per instant, then over time. A busy
    server's history is summed within hours first, so only one row per hour
    meets in one task. ``peak_until`` is null while the peak lasts.
    """
    ever = outages.filter("resolved_at IS NULL OR resolved_at > alert_at")
    steps = (ever.select("server", F.explode(F.array(
        F.struct(F.col("alert_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("resolved_at").alias("at"), F.lit(-1).alias("step")))).alias("s"))
        .filter("s.at IS NOT NULL").groupBy("server", F.col("s.at").alias("at"))
        .agg(F.sum("s.step").alias("step")).filter("step <> 0")
        .withColumn("bucket", hour_bucket("at", bucket_seconds)))
    before = Window.partitionBy("server").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (steps.groupBy("server", "bucket").agg(F.sum("step").alias("total"))
             .select("server", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carry")))
    inside = Window.partitionBy("server", "bucket").orderBy("at")
    open_at = (steps.withColumn("open", F.sum("step").over(inside)).join(carry, ["server", "bucket"])
               .select("server", "at", (F.col("open") + F.col("carry")).alias("open")))
    # With one row per instant and level, the first instant at the top has the largest key.
    peaks = open_at.groupBy("server").agg(
        F.max(F.struct("open", (-F.unix_micros("at")).alias("_"), "at")).alias("peak"), F.count("*").alias("n"))
    later = join_summary(open_at, peaks, "server", "n").filter(
        (F.col("at") > F.col("peak.at")) & (F.col("open") < F.col("peak.open")))
    domains = polls.select(*KEY).distinct().groupBy("server").agg(F.count("*").alias("polled_domains"))
    return (peaks.join(later.groupBy("server").agg(F.min("at").alias("peak_until")), "server", "left")
            .join(domains, "server")
            .select("server", F.col("peak.open").alias("peak_domains"), F.col("peak.at").alias("peak_from"),
                    "peak_until", "polled_domains"))


def polling_sessions(polls: DataFrame, silence: int = MONITOR_SILENCE) -> DataFrame:
    """Stretches ``first_poll`` to ``last_poll`` in which a server was never silent.

    ``silence`` is the number of seconds between polls that ends a stretch. All
    polls of a server count, and repeats change nothing.
    """
    times = (polls.select("server", "observed_at").distinct()
             .withColumn("_bucket", hour_bucket("observed_at")))
    lagged = chunked_lag(times, ["server"], "_bucket", ["observed_at"], ["observed_at"])
    silent = (F.unix_micros("observed_at") - F.unix_micros("prev_observed_at")) >= silence * 1_000_000
    # A stretch runs from the end of one silence to the start of the next.
    edges = lagged.filter(F.col("prev_observed_at").isNull() | silent)
    ends = polls.groupBy("server").agg(F.max("observed_at").alias("end"))
    following = F.lead("prev_observed_at").over(Window.partitionBy("server").orderBy("observed_at"))
    return (edges.withColumn("until", following).join(ends, "server")
            .select("server", F.col("observed_at").alias("first_poll"),
                    F.coalesce("until", "end").alias("last_poll")))


def merge_sessions(sessions: DataFrame, silence: int = MONITOR_SILENCE) -> DataFrame:
    """Join stretches of one server that overlap or lie less than ``silence`` apart."""
    by_start = Window.partitionBy("server").orderBy("first_poll", "last_poll")
    reached = F.max("last_poll").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first_poll") - F.unix_micros("_reached") >= silence * 1_000_000
    numbered = sessions.withColumn("_reached", reached).withColumn(
        "_no", F.sum(F.when(apart, 1).otherwise(0)).over(by_start))
    return numbered.groupBy("server", "_no").agg(
        F.min("first_poll").alias("first_poll"), F.max("last_poll").alias("last_poll")).drop("_no")


def monitoring_gaps(sessions: DataFrame, interval: int = MONITOR_INTERVAL) -> DataFrame:
    """The silences between a server's merged stretches, and how many runs they lack."""
    before = F.lag("last_poll").over(Window.partitionBy("server").orderBy("first_poll"))
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (sessions.select("server", before.alias("gap_start"), F.col("first_poll").alias("gap_end"))
            .filter("gap_start IS NOT NULL")
            .withColumn("missed_runs", F.floor(length / F.lit(interval * 1_000_000)).cast("bigint") - 1))
