"""Database snapshots: what must be backed up, and which dumps are orphans.

Orphans are an anti-join on ``(server, name)`` after a semi-join that keeps
only servers with at least one user database; both are hash joins on the
server and name, never the nested loop of comparing every dump with every
database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vhostwatch.functions import rules as R

LINUX, WINDOWS = "linux", "windows"


def _check(profile: str) -> str:
    if profile not in (LINUX, WINDOWS):
        raise ValueError(f"profile must be 'linux' or 'windows', got {profile!r}")
    return profile


def user_databases(catalog: DataFrame, profile: str = LINUX) -> DataFrame:
    """Databases a server must back up, system databases left out.

    Linux: case-sensitive pattern, partly substrings (``my_phpmyadmin`` is
    dropped, ``SYS`` kept). Windows: five exact names in any case.
    """
    name = F.col("db_name")
    if _check(profile) == LINUX:
        keep = ~name.rlike(R.SYSTEM_DB)
    else:
        keep = ~F.lower(name).isin(*R.WINDOWS_SYSTEM_DBS)
    return catalog.filter(name.isNotNull() & (name != "") & keep) \
        .select("server", "db_name").distinct()


def dumps(backups: DataFrame, profile: str = LINUX) -> DataFrame:
    """Dump files and the database name each one is for."""
    f = F.col("file_name")
    if _check(profile) == LINUX:
        is_dump = f.endswith(R.DUMP_SUFFIX)
    else:
        is_dump = F.lower(f).endswith(R.DUMP_SUFFIX)
    return backups.filter(is_dump).select(
        "server", "file_name",
        F.expr("substring(file_name, 1, length(file_name) - 4)").alias("db_name")).distinct()


def orphaned_backups(backups: DataFrame, catalog: DataFrame, profile: str = LINUX) -> DataFrame:
    """Dumps whose database no longer exists: the removal plan.

    A server without any user database yields no orphans. Linux compares with
    the user databases exactly; Windows with every catalog name ignoring case
    and never reports its own ``db_list`` file.
    """
    users = user_databases(catalog, profile)
    d = dumps(backups, profile).join(users.select("server").distinct(), "server", "left_semi")
    if profile == LINUX:
        return d.join(users, ["server", "db_name"], "left_anti") \
            .select("server", "file_name", "db_name")
    names = catalog.select("server", F.lower("db_name").alias("key")).distinct()
    return (d.filter(F.lower("db_name") != R.WINDOWS_DB_LIST)
            .withColumn("key", F.lower("db_name"))
            .join(names, ["server", "key"], "left_anti")
            .select("server", "file_name", "db_name"))


def databases_without_backup(catalog: DataFrame, backups: DataFrame) -> DataFrame:
    """User databases (Linux rules) with no exact ``<db>.sql`` dump on their server."""
    have = backups.select("server", F.col("file_name").alias("dump")).distinct()
    users = user_databases(catalog, LINUX).withColumn(
        "dump", F.concat("db_name", F.lit(R.DUMP_SUFFIX)))
    return users.join(have, ["server", "dump"], "left_anti").select("server", "db_name")


def backup_coverage(catalog: DataFrame, backups: DataFrame) -> DataFrame:
    """Per server: user databases, covered, missing, orphans, and ``ok``."""
    users = user_databases(catalog, LINUX)
    missing = databases_without_backup(catalog, backups)
    orphans = orphaned_backups(backups, catalog, LINUX)
    per = (users.select("server", F.lit(1).alias("u"), F.lit(0).alias("m"), F.lit(0).alias("o"))
           .unionByName(missing.select("server", F.lit(0).alias("u"), F.lit(1).alias("m"),
                                       F.lit(0).alias("o")))
           .unionByName(orphans.select("server", F.lit(0).alias("u"), F.lit(0).alias("m"),
                                       F.lit(1).alias("o")))
           .unionByName(catalog.select("server", F.lit(0).alias("u"), F.lit(0).alias("m"),
                                       F.lit(0).alias("o")))
           .unionByName(backups.select("server", F.lit(0).alias("u"), F.lit(0).alias("m"),
                                       F.lit(0).alias("o"))))
    agg = per.groupBy("server").agg(F.sum("u").cast("bigint").alias("user_dbs"),
                                    F.sum("m").cast("bigint").alias("missing"),
                                    F.sum("o").cast("bigint").alias("orphans"))
    return agg.select("server", "user_dbs", (F.col("user_dbs") - F.col("missing")).alias("covered"),
                      "missing", "orphans",
                      ((F.col("missing") == 0) & (F.col("orphans") == 0)).alias("ok"))


def backup_summary(snapshot_log: DataFrame, orphans: DataFrame) -> DataFrame:
    """Per server: databases processed, succeeded, failed, orphan dumps; ``ok``."""
    runs = snapshot_log.groupBy("server").agg(
        F.count(F.lit(1)).alias("processed"), F.count_if("ok").alias("succeeded"),
        F.count_if(~F.col("ok")).alias("failed"))
    orph = orphans.groupBy("server").agg(F.count(F.lit(1)).alias("orphans"))
    out = runs.join(orph, "server", "full_outer")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("processed", "succeeded", "failed", "orphans")]
    return out.select("server", *cols).withColumn("ok", F.col("failed") == 0)


def current_good_snapshots(databases: DataFrame, log: DataFrame) -> DataFrame:
    """Per database: its latest successful run, and the attempts that failed since.

    Any status but 'success' is a failure, an interrupted run's null included.
    The window holds one row per run of a database.
    """
    good = F.coalesce(F.col("status") == "success", F.lit(False))
    latest = F.max(F.when(good, F.struct("run_at", "size_bytes"))).over(
        Window.partitionBy("server", "db_name"))
    failed = F.col("latest").isNull() | (F.col("run_at") > F.col("latest.run_at"))
    runs = (log.distinct().withColumn("latest", latest).groupBy("server", "db_name")
            .agg(F.first("latest").alias("latest"), F.count_if(failed).alias("failed_since")))
    return databases.join(runs, ["server", "db_name"], "left").select(
        "server", "db_name", "latest.run_at", "latest.size_bytes",
        F.coalesce("failed_since", F.lit(0)).alias("failed_since"))
