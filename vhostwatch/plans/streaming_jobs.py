"""Streaming jobs: each runs its query over what the source holds now
(``availableNow``), then returns the sink read back as a batch table.

``source`` may name another folder of Parquet files to stream from (one or
many files, read in file order); by default the table file in ``data_dir`` is
streamed. ``files_per_batch`` splits a many-file source into micro-batches.
Every job checkpoints under its run folder, so starting it again on the same
``out_dir`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch import schemas
from vhostwatch.functions import rules as R
from vhostwatch.operators import monitor as MO
from vhostwatch.session import configure
from vhostwatch.sinks.tables import read_batches, run_dir, write_batch
from vhostwatch.sources.tables import read_table
from vhostwatch.streaming import runner
from vhostwatch.streaming.cookie_stream import stream_cookie_findings
from vhostwatch.streaming.gap_stream import gap_batch_writer, read_gaps
from vhostwatch.streaming.indicator_stream import (indicator_batch_writer, narrow_facts,
                                                   read_indicators)
from vhostwatch.streaming.monitor_stream import read_transitions, setting_batch_writer

HOURLY_SCHEMA = "window_start timestamp, alerts bigint, resolved bigint"


def _source(spark, data_dir, name, source, files_per_batch):
    folder, only = (source, None) if source else (data_dir, name)
    return runner.read_stream(spark, folder, schemas.INPUTS[name], only, files_per_batch)


def _follow_settings(spark, data_dir, folder, source, files_per_batch, then=None):
    """Fold all polls the source holds into the steps under ``folder``/settings."""
    configure(spark)
    polls = _source(spark, data_dir, "observations", source, files_per_batch)
    runner.run(runner.to_batches(polls, setting_batch_writer(f"{folder}/settings", then),
                                 f"{folder}/_checkpoints/settings"))


def aspnet_setting_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Transitions of the ASP.NET setting from the stream of polls, each once."""
    folder = run_dir(spark, "aspnet_setting_stream", out_dir)
    _follow_settings(spark, data_dir, folder, source, files_per_batch)
    return read_transitions(spark, f"{folder}/settings")


def stream_alert_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Notification outbox filled from the streamed transitions, each message once.

    Each micro-batch's messages are published once, for the watchlist as it is then.
    """
    folder = run_dir(spark, "stream_alert_outbox", out_dir)

    def write(trans: DataFrame, batch_id: int) -> None:
        watchlist = read_table(trans.sparkSession, data_dir, "watchlist")
        write_batch(MO.alert_outbox(trans, watchlist), f"{folder}/outbox", batch_id)

    _follow_settings(spark, data_dir, folder, source, files_per_batch, write)
    return read_batches(spark, f"{folder}/outbox", schemas.OUTBOX)


def setting_alerts_hourly_stream(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None, source: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Hourly ALERT and RESOLVED counts, kept current from the stream of polls.

    Each micro-batch publishes the counts of its own transitions once, and an
    hour's value is their sum, so a transition counts however late its polls
    arrive.
    """
    folder = run_dir(spark, "setting_alerts_hourly_stream", out_dir)

    def write(trans: DataFrame, batch_id: int) -> None:
        hourly = trans.groupBy(F.window("observed_at", "1 hour").start.alias("window_start")).agg(
            F.count_if(F.col("alert_type") == R.ALERT).alias("alerts"),
            F.count_if(F.col("alert_type") == R.RESOLVED).alias("resolved"))
        write_batch(hourly, f"{folder}/hourly", batch_id)

    _follow_settings(spark, data_dir, folder, source, files_per_batch, write)
    return read_batches(spark, f"{folder}/hourly", HOURLY_SCHEMA).groupBy("window_start").agg(
        F.sum("alerts").alias("alerts"), F.sum("resolved").alias("resolved"))


def monitoring_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Times without any poll of a server, kept right however late its polls arrive."""
    configure(spark)
    folder = run_dir(spark, "monitoring_gaps", out_dir)
    polls = _source(spark, data_dir, "observations", source, files_per_batch)
    runner.run(runner.to_batches(polls, gap_batch_writer(f"{folder}/stretches"),
                                 f"{folder}/_checkpoints/gaps"))
    return read_gaps(spark, f"{folder}/stretches")


def streaming_cookie_findings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Set-Cookie grading as captures arrive; targets are a static table."""
    folder = run_dir(spark, "streaming_cookie_findings", out_dir)
    caps = _source(spark, data_dir, "http_captures", source, files_per_batch)
    found = stream_cookie_findings(caps, read_table(spark, data_dir, "targets"))
    runner.run(runner.to_files(found, f"{folder}/findings", f"{folder}/_checkpoints/findings"))
    return spark.read.schema(schemas.FINDINGS).parquet(f"{folder}/findings")


def streaming_compromise_indicators(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None, source: str | None = None,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Compromise indicators kept current while inventory listings stream in."""
    folder = run_dir(spark, "streaming_compromise_indicators", out_dir)
    files = _source(spark, data_dir, "file_inventory", source, files_per_batch)
    runner.run(runner.to_batches(narrow_facts(files), indicator_batch_writer(folder),
                                 f"{folder}/_checkpoints/indicators"))
    return read_indicators(spark, folder)
