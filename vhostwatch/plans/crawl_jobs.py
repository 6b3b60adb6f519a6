"""Jobs over repeated crawls of the fleet's sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vhostwatch.operators import crawls
from vhostwatch.sources.tables import read_table


def tls_redirect_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each reachable site moves plain http to https and sends HSTS."""
    return crawls.tls_redirects(read_table(spark, data_dir, "targets"),
                                read_table(spark, data_dir, "crawl_captures"))


def cookie_flag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies lacking HttpOnly, Secure or SameSite, by name and day, to see fixes land."""
    return crawls.cookie_flag_trend(read_table(spark, data_dir, "crawl_captures"))


def header_finding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header findings that got worse or better between two captures of a site."""
    return crawls.header_changes(read_table(spark, data_dir, "crawl_captures"))
