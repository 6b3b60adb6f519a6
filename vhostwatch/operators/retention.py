"""Backup retention: which site backup archives are past their retention period.

The age test is written as a plain ``mtime`` bound so Parquet row-group
statistics can skip old-free files at the scan; the regex on the path is
evaluated after it. Per-server results are conditional aggregates computed in
one pass, with map-side partial aggregation, so a server holding a large share
of all files still reduces in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions import columns as C
from vhostwatch.functions import rules as R
from vhostwatch.sources.tables import unique_by_key

DAY_MICROS = 86_400_000_000


def validate_days(days) -> int:
    """Retention days must be a whole number of 0 or more."""
    if isinstance(days, bool) or not isinstance(days, int) or days < 0:
        raise ValueError(f"days must be a whole number of 0 or more, got {days!r}")
    return days


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def age_days(as_of: dt.datetime, ts: str = "mtime") -> Column:
    """Whole days between column ``ts`` and ``as_of`` (a fraction of a day is dropped)."""
    as_of_us = int(_utc(as_of).timestamp() * 1_000_000)
    return F.floor((F.lit(as_of_us) - F.unix_micros(ts)) / F.lit(DAY_MICROS)).cast("bigint")


def expired_condition(as_of: dt.datetime, days: int) -> Column:
    """``age_days > days`` as a pushable bound: mtime <= as_of - (days + 1) days."""
    cutoff = _utc(as_of) - dt.timedelta(days=days + 1)
    return F.col("mtime").isNotNull() & (F.col("mtime") <= F.lit(cutoff))


def backup_files(files: DataFrame) -> DataFrame:
    """Distinct regular files below some site's wordpress-backups folder."""
    narrow = files.select("server", "path", "kind", "size_bytes", "mtime")
    return unique_by_key(
        narrow.filter((F.col("kind") == "file") & F.col("path").rlike(R.BACKUP_PATH)),
        "server", "path")


def expired_backups(files: DataFrame, as_of: dt.datetime,
                    days: int = R.DEFAULT_RETENTION_DAYS) -> DataFrame:
    """The deletion plan: expired backup files with size, mtime and age."""
    validate_days(days)
    narrow = files.select("server", "path", "kind", "size_bytes", "mtime")
    plan = narrow.filter(expired_condition(as_of, days)
                         & (F.col("kind") == "file") & F.col("path").rlike(R.BACKUP_PATH))
    return unique_by_key(plan, "server", "path").select(
        "server", "path", "size_bytes", "mtime", age_days(as_of).alias("age_days"))


def unreadable_backups(files: DataFrame) -> DataFrame:
    """Backup files whose mtime is unknown: reported as errors, never as kept."""
    return backup_files(files).filter(F.col("mtime").isNull()).select(
        "server", "path", "size_bytes")


def _server_rows(files: DataFrame) -> DataFrame:
    """One narrow row per distinct entry with the flags the summaries need."""
    narrow = unique_by_key(files.select("server", "path", "kind", "size_bytes", "mtime"),
                           "server", "path")
    return narrow.select(
        "server", "path", "size_bytes", "mtime",
        ((F.col("kind") == "file") & F.col("path").rlike(R.BACKUP_PATH)).alias("is_backup"),
        F.col("path").rlike(R.BACKUP_DIR).alias("in_backup_dir"))


def _servers(files: DataFrame) -> DataFrame:
    """Every server of the inventory and whether it has a backup folder.

    Both are "any" facts that repeated rows cannot change, so they come from
    an aggregate with a map-side partial step and no de-duplication.
    """
    return files.groupBy("server").agg(
        F.bool_or(F.col("path").rlike(R.BACKUP_DIR)).alias("has_dir"))


def retention_summary(files: DataFrame, as_of: dt.datetime,
                      days: int = R.DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Per server: expired file count and a one-phrase status.

    Only the expired backup files are de-duplicated and counted; the rest of
    the inventory is read once for the server list.
    """
    validate_days(days)
    counts = expired_backups(files, as_of, days).groupBy("server").agg(
        F.count(F.lit(1)).alias("expired_count"))
    agg = _servers(files).join(counts, "server", "left").withColumn(
        "expired_count", F.coalesce(F.col("expired_count"), F.lit(0)).cast("bigint"))
    status = (F.when(~F.col("has_dir"), "no backup directories")
              .when(F.col("expired_count") == 0, "nothing to delete")
              .otherwise("files to delete"))
    return agg.select("server", "expired_count", status.alias("status"))


def retention_what_if(files: DataFrame, as_of: dt.datetime,
                      days_list=R.WHAT_IF_DAYS) -> DataFrame:
    """Per server and retention period: files and bytes that would expire.

    Backup files older than the shortest period are de-duplicated once; all
    periods are then counted in one aggregation and unpivoted.
    """
    for d in days_list:
        validate_days(d)
    shortest = min(days_list)
    candidates = expired_backups(files, as_of, shortest)
    aggs = []
    for d in days_list:
        hit = expired_condition(as_of, d)
        aggs += [F.count_if(hit).alias(f"f{d}"),
                 F.sum(F.when(hit, F.col("size_bytes")).otherwise(F.lit(0))).alias(f"b{d}")]
    wide = _servers(files).select("server").join(
        candidates.groupBy("server").agg(*aggs), "server", "left")
    stack = ", ".join(f"{d}, f{d}, b{d}" for d in days_list)
    return wide.select("server", F.expr(
        f"stack({len(days_list)}, {stack}) as (days, expired_files, expired_bytes)")) \
        .select("server", F.col("days").cast("int"),
                F.coalesce(F.col("expired_files"), F.lit(0)).cast("bigint").alias("expired_files"),
                F.coalesce(F.col("expired_bytes"), F.lit(0)).cast("bigint").alias("expired_bytes"))


def expired_bytes_by_vhost(plan: DataFrame) -> DataFrame:
    """Per server and vhost folder: expired files, bytes and the oldest mtime."""
    vhost = F.regexp_extract("path", r"^/var/www/vhosts/([^/]+)/", 1)
    return plan.groupBy("server", vhost.alias("vhost")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
        F.min("mtime").alias("oldest"))


def stale_backups(files: DataFrame, as_of: dt.datetime, max_age_days: int = 7) -> DataFrame:
    """Per site folder with a wordpress-backups directory: its archive count,
    the newest archive time and age, and ``stale`` when that archive is older
    than ``max_age_days`` or there is none with a known time.

    The opposite failure of the retention plan: a site whose backups stopped.
    One aggregation per (server, vhost) with a map-side partial step.
    """
    validate_days(max_age_days)
    vhost = F.regexp_extract("path", r"^/var/www/vhosts/([^/]+)", 1)
    per = (_server_rows(files).filter("in_backup_dir")
           .groupBy("server", vhost.alias("vhost"))
           .agg(F.count_if("is_backup").alias("backup_files"),
                F.max(F.when(F.col("is_backup"), F.col("mtime"))).alias("newest")))
    age = age_days(as_of, "newest")
    return per.select("server", "vhost", "backup_files", "newest", age.alias("age_days"),
                      F.coalesce(age > max_age_days, F.lit(True)).alias("stale"))


def orphaned_folders(files: DataFrame, domains: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Web folders whose domain the control panel no longer has, with what they hold.

    A folder named like a domain counts if its server has any domain at all.
    Repeated listings count once.
    """
    vhost = C.site_host("path")
    entry = files.select("server", "path", "kind", "size_bytes", "mtime", vhost.alias("folder")).filter(
        F.col("folder").rlike(r"^[^.].*\."))
    below = F.length("path") > F.length("folder") + len(R.VHOSTS_ROOT) + 1
    is_file = below & (F.col("kind") == "file")
    held = (entry.distinct().filter(below | (F.col("kind") == "dir")).groupBy("server", "folder").agg(
        F.count_if(is_file).alias("files"), F.coalesce(F.sum(F.when(is_file, F.col("size_bytes"))), F.lit(0))
        .alias("size_bytes"), F.max(F.when(is_file, F.col("mtime"))).alias("last_change")))
    names = domains.select("server", F.lower("name").alias("name")).distinct()
    infected = verdicts.filter("is_compromised").select(
        "server", C.site_host("site_dir").alias("folder"), F.lit(True).alias("infected")).distinct()
    return (held.withColumn("name", F.lower("folder")).join(names, ["server", "name"], "left_anti")
            .join(names.select("server").distinct(), "server", "left_semi")
            .join(infected, ["server", "folder"], "left")
            .select("server", "folder", "files", "size_bytes", "last_change",
                    F.coalesce("infected", F.lit(False)).alias("infected")))
