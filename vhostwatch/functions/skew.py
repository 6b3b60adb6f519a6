"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVIEST = 1000


def join_summary(rows: DataFrame, summary: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` to a table with one row per ``key`` and its row count ``size``.

    The ``HEAVIEST`` keys are broadcast, so their rows stay where they are. Any
    other key holds at most one in ``HEAVIEST`` of all rows and is safe to shuffle.
    """
    heavy = F.broadcast(summary.orderBy(F.desc(size), key).limit(HEAVIEST))
    rest = rows.join(heavy.select(key), key, "left_anti").join(summary, key)
    return rows.join(heavy, key).unionByName(rest)
