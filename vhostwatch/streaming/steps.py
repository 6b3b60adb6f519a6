"""Keyed state that a stream carries from one micro-batch to the next.

Each micro-batch publishes one table: its results, and the new state of the
keys it changed. Every ``FULL_EVERY`` batches the whole state is written, so a
reader needs that step and the few after it, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch.sinks.tables import published_batches

FULL_EVERY = 16


def held_state(spark: SparkSession, folder: str, schema: str, key: list[str], batch_id: int) -> DataFrame:
    """Rows of ``part`` 'state' as the batches before ``batch_id`` left them.

    ``schema`` has the columns ``part`` and ``step`` (the batch id); of every
    key the rows of its latest step count.
    """
    steps = {i: path for i, path in published_batches(spark, folder).items() if i < batch_id}
    if not steps:
        return spark.createDataFrame([], schema)
    full = max(steps) - max(steps) % FULL_EVERY
    rows = (spark.read.schema(schema).parquet(*[path for i, path in sorted(steps.items()) if i >= full])
            .filter("part = 'state'"))
    latest = rows.groupBy(*key).agg(F.max("step").alias("step"))
    return rows.join(latest, [*key, "step"], "left_semi")


def next_state(held: DataFrame, changed: DataFrame, key: list[str], batch_id: int) -> DataFrame:
    """What this batch must store: ``changed``, and in a full step all other keys as well."""
    if batch_id % FULL_EVERY:
        return changed
    return changed.unionByName(held.select(*changed.columns).join(changed, key, "left_anti"))
