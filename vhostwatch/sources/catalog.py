"""Control-panel and database catalogs read over JDBC, tagged by server.

Every server exposes the same tables; each read is tagged with the server's
name and the reads are combined with ``unionByName``. Filters on the result
are pushed into the JDBC query by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_catalog(spark: SparkSession, url: str, table: str, server: str,
                 properties: dict | None = None) -> DataFrame:
    """One table (or ``(SELECT ...) t`` query) from one server, tagged by server."""
    df = spark.read.jdbc(url=url, table=table, properties=properties or {})
    return df.select(F.lit(server).alias("server"), *df.columns)


def read_fleet_catalog(spark: SparkSession, servers: Iterable[tuple[str, str]], table: str,
                       properties: dict | None = None) -> DataFrame | None:
    """The same table from every ``(server, url)``, as one DataFrame."""
    out = None
    for server, url in servers:
        df = read_catalog(spark, url, table, server, properties)
        out = df if out is None else out.unionByName(df)
    return out
