"""Retention jobs: deletion plans for old site backup archives.

The defaults reproduce a fixed audit date so results are repeatable; a
scheduled run passes the real ``as_of``. Operators never read the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vhostwatch.functions import rules as R
from vhostwatch.operators import retention as RT
from vhostwatch.sinks.tables import publish, run_dir, write_table
from vhostwatch.sources.tables import read_table

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

# Reference SQL (DuckDB) for the deletion plan, used by the tests.
BACKUP_RETENTION_PLAN_SQL = """
SELECT DISTINCT server, path, size_bytes, mtime,
       CAST(floor(date_diff('microsecond', mtime, TIMESTAMPTZ '2027-01-01 00:00:00+00')
                  / 86400000000.0) AS BIGINT) AS age_days
FROM file_inventory
WHERE kind = 'file' AND regexp_matches(path, '^/var/www/vhosts/[^/.][^/]*/wordpress-backups/')
  AND mtime IS NOT NULL
  AND floor(date_diff('microsecond', mtime, TIMESTAMPTZ '2027-01-01 00:00:00+00')
            / 86400000000.0) > 365
"""

RETENTION_SERVER_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT server, path, kind, mtime FROM file_inventory)
SELECT server,
       count(*) FILTER (WHERE kind = 'file'
           AND regexp_matches(path, '^/var/www/vhosts/[^/.][^/]*/wordpress-backups/')
           AND mtime IS NOT NULL
           AND mtime <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 366 DAY) AS expired_count,
       CASE WHEN NOT bool_or(regexp_matches(path,
                 '^/var/www/vhosts/[^/.][^/]*/wordpress-backups(/|$)'))
            THEN 'no backup directories'
            WHEN expired_count = 0 THEN 'nothing to delete'
            ELSE 'files to delete' END AS status
FROM f GROUP BY server
"""


def _files(spark, data_dir):
    return read_table(spark, data_dir, "file_inventory")


def backup_retention_plan(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                          days: int = R.DEFAULT_RETENTION_DAYS,
                          out_dir: str | None = None) -> DataFrame:
    """Write the deletion plan and the unknown-age error list; return the plan."""
    RT.validate_days(days)
    folder = run_dir(spark, "backup_retention_plan", out_dir)
    files = _files(spark, data_dir)
    plan = write_table(RT.expired_backups(files, as_of, days), f"{folder}/deletion_plan")
    write_table(RT.unreadable_backups(files), f"{folder}/errors")
    publish(spark, folder, {"tables": ["deletion_plan", "errors"], "days": days,
                            "as_of": as_of.isoformat()})
    return plan


def retention_server_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                             days: int = R.DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Per server: files the plan would remove and a one-phrase status."""
    return RT.retention_summary(_files(spark, data_dir), as_of, days)


def retention_what_if(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per server: files and bytes expiring at 30, 90, 180, 365 and 730 days."""
    return RT.retention_what_if(_files(spark, data_dir), as_of)


def expired_backup_bytes_by_site(spark: SparkSession, data_dir: str,
                                 as_of: dt.datetime = AS_OF,
                                 days: int = R.DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Per vhost folder: disk held by expired backup archives."""
    return RT.expired_bytes_by_vhost(RT.expired_backups(_files(spark, data_dir), as_of, days))


def retention_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup files with unknown modification time, as errors."""
    return RT.unreadable_backups(_files(spark, data_dir))


RETENTION_WHAT_IF_SQL = """
WITH f AS (SELECT DISTINCT server, path, kind, size_bytes, mtime FROM file_inventory),
b AS (SELECT * FROM f WHERE kind = 'file'
      AND regexp_matches(path, '^/var/www/vhosts/[^/.][^/]*/wordpress-backups/')
      AND mtime IS NOT NULL),
s AS (SELECT DISTINCT server FROM f),
d AS (SELECT unnest([30, 90, 180, 365, 730]) AS days)
SELECT s.server, CAST(d.days AS INTEGER) AS days,
       (SELECT count(*) FROM b WHERE b.server = s.server
          AND b.mtime <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - (d.days + 1) * INTERVAL 1 DAY)
           AS expired_files,
       (SELECT coalesce(sum(size_bytes), 0) FROM b WHERE b.server = s.server
          AND b.mtime <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - (d.days + 1) * INTERVAL 1 DAY)
           AS expired_bytes
FROM s CROSS JOIN d
"""

EXPIRED_BACKUP_BYTES_BY_SITE_SQL = f"""
SELECT server, regexp_extract(path, '^/var/www/vhosts/([^/]+)/', 1) AS vhost,
       count(*) AS files, sum(size_bytes) AS bytes, min(mtime) AS oldest
FROM ({BACKUP_RETENTION_PLAN_SQL}) p GROUP BY 1, 2
"""

RETENTION_UNREADABLE_FILES_SQL = """
SELECT DISTINCT server, path, size_bytes FROM file_inventory
WHERE kind = 'file' AND regexp_matches(path, '^/var/www/vhosts/[^/.][^/]*/wordpress-backups/')
  AND mtime IS NULL
"""


def stale_site_backups(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       max_age_days: int = 7) -> DataFrame:
    """Sites whose newest backup archive is older than ``max_age_days`` or missing."""
    return RT.stale_backups(_files(spark, data_dir), as_of, max_age_days)


STALE_SITE_BACKUPS_SQL = """
WITH f AS (SELECT DISTINCT server, path, kind, mtime FROM file_inventory),
d AS (SELECT server, regexp_extract(path, '^/var/www/vhosts/([^/]+)', 1) AS vhost,
             kind = 'file' AND regexp_matches(path, '^/var/www/vhosts/[^/.][^/]*/wordpress-backups/')
                 AS is_backup, mtime
      FROM f WHERE regexp_matches(path, '^/var/www/vhosts/[^/.][^/]*/wordpress-backups(/|$)')),
g AS (SELECT server, vhost, count(*) FILTER (WHERE is_backup) AS backup_files,
             max(mtime) FILTER (WHERE is_backup) AS newest FROM d GROUP BY 1, 2)
SELECT server, vhost, backup_files, newest,
       CAST(floor(date_diff('microsecond', newest, TIMESTAMPTZ '2027-01-01 00:00:00+00')
                  / 86400000000.0) AS BIGINT) AS age_days,
       coalesce(floor(date_diff('microsecond', newest, TIMESTAMPTZ '2027-01-01 00:00:00+00')
                      / 86400000000.0) > 7, true) AS stale
FROM g
"""
