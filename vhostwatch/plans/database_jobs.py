"""Database backup jobs: user databases, orphan dumps and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vhostwatch.operators import databases as DB
from vhostwatch.sources.tables import read_table

# Reference SQL (DuckDB) for the Linux orphan plan, used by the tests.
ORPHANED_BACKUPS_SQL = """
WITH users AS (
    SELECT DISTINCT server, db_name FROM db_catalog
    WHERE db_name <> ''
      AND NOT regexp_matches(db_name,
          '^Database|information_schema|performance_schema|phpmyadmin|^mysql$|^sys$')
), d AS (
    SELECT DISTINCT server, file_name, left(file_name, length(file_name) - 4) AS db_name
    FROM db_backups WHERE ends_with(file_name, '.sql')
)
SELECT d.server, d.file_name, d.db_name FROM d
WHERE d.server IN (SELECT server FROM users)
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.server = d.server AND u.db_name = d.db_name)
"""

ORPHANED_BACKUPS_WINDOWS_SQL = """
WITH users AS (
    SELECT DISTINCT server, db_name FROM db_catalog
    WHERE db_name <> '' AND lower(db_name) NOT IN
        ('information_schema', 'performance_schema', 'phpmyadmin', 'mysql', 'sys')
), d AS (
    SELECT DISTINCT server, file_name, left(file_name, length(file_name) - 4) AS db_name
    FROM db_backups WHERE ends_with(lower(file_name), '.sql')
)
SELECT d.server, d.file_name, d.db_name FROM d
WHERE d.server IN (SELECT server FROM users) AND lower(d.db_name) <> 'db_list'
  AND NOT EXISTS (SELECT 1 FROM db_catalog c
                  WHERE c.server = d.server AND lower(c.db_name) = lower(d.db_name))
"""

BACKUP_COVERAGE_SUMMARY_SQL = """
WITH users AS (
    SELECT DISTINCT server, db_name FROM db_catalog
    WHERE db_name <> ''
      AND NOT regexp_matches(db_name,
          '^Database|information_schema|performance_schema|phpmyadmin|^mysql$|^sys$')
), missing AS (
    SELECT u.server, u.db_name FROM users u
    WHERE NOT EXISTS (SELECT 1 FROM db_backups b
                      WHERE b.server = u.server AND b.file_name = u.db_name || '.sql')
), d AS (
    SELECT DISTINCT server, file_name, left(file_name, length(file_name) - 4) AS db_name
    FROM db_backups WHERE ends_with(file_name, '.sql')
), orphans AS (
    SELECT d.server, d.file_name FROM d
    WHERE d.server IN (SELECT server FROM users)
      AND NOT EXISTS (SELECT 1 FROM users u WHERE u.server = d.server AND u.db_name = d.db_name)
), servers AS (
    SELECT server FROM db_catalog UNION SELECT server FROM db_backups
)
SELECT s.server,
       (SELECT count(*) FROM users u WHERE u.server = s.server) AS user_dbs,
       (SELECT count(*) FROM users u WHERE u.server = s.server)
         - (SELECT count(*) FROM missing m WHERE m.server = s.server) AS covered,
       (SELECT count(*) FROM missing m WHERE m.server = s.server) AS missing,
       (SELECT count(*) FROM orphans o WHERE o.server = s.server) AS orphans,
       (SELECT count(*) FROM missing m WHERE m.server = s.server) = 0
         AND (SELECT count(*) FROM orphans o WHERE o.server = s.server) = 0 AS ok
FROM servers s
"""


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "db_catalog")


def _backups(spark, data_dir):
    return read_table(spark, data_dir, "db_backups")


def user_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases each server must back up (Linux rules)."""
    return DB.user_databases(_catalog(spark, data_dir), DB.LINUX)


def user_databases_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases each server must back up (Windows rules)."""
    return DB.user_databases(_catalog(spark, data_dir), DB.WINDOWS)


def orphaned_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump files of databases that no longer exist (Linux rules)."""
    return DB.orphaned_backups(_backups(spark, data_dir), _catalog(spark, data_dir), DB.LINUX)


def orphaned_backups_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump files of databases that no longer exist (Windows rules)."""
    return DB.orphaned_backups(_backups(spark, data_dir), _catalog(spark, data_dir), DB.WINDOWS)


def databases_without_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """User databases with no dump file on their server."""
    return DB.databases_without_backup(_catalog(spark, data_dir), _backups(spark, data_dir))


def current_good_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user database: the snapshot run to restore from, and failures since."""
    return DB.current_good_snapshots(user_databases(spark, data_dir),
                                     read_table(spark, data_dir, "snapshot_log"))


def backup_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: user databases, with and without a dump, and orphan dumps."""
    return DB.backup_coverage(_catalog(spark, data_dir), _backups(spark, data_dir))


USER_DATABASES_SQL = """
SELECT DISTINCT server, db_name FROM db_catalog
WHERE db_name <> ''
  AND NOT regexp_matches(db_name,
      '^Database|information_schema|performance_schema|phpmyadmin|^mysql$|^sys$')
"""

USER_DATABASES_WINDOWS_SQL = """
SELECT DISTINCT server, db_name FROM db_catalog
WHERE db_name <> '' AND lower(db_name) NOT IN
    ('information_schema', 'performance_schema', 'phpmyadmin', 'mysql', 'sys')
"""

DATABASES_WITHOUT_BACKUP_SQL = f"""
SELECT u.server, u.db_name FROM ({USER_DATABASES_SQL}) u
WHERE NOT EXISTS (SELECT 1 FROM db_backups b
                  WHERE b.server = u.server AND b.file_name = u.db_name || '.sql')
"""

CURRENT_GOOD_SNAPSHOTS_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM snapshot_log),
good AS (SELECT server, db_name, max(run_at) AS run_at, arg_max_null(size_bytes, run_at) AS size_bytes
         FROM log WHERE status = 'success' GROUP BY server, db_name)
SELECT u.server, u.db_name, g.run_at, g.size_bytes,
       (SELECT count(*) FROM log l WHERE l.server = u.server AND l.db_name = u.db_name
          AND (g.run_at IS NULL OR l.run_at > g.run_at)) AS failed_since
FROM ({USER_DATABASES_SQL}) u LEFT JOIN good g USING (server, db_name)
"""
