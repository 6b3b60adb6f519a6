"""The setting monitor as a Structured Streaming job.

Each micro-batch of polls is folded into the state of the batch before it, in
built-in functions that split a busy domain over many tasks. The new state of
the domains it changed (which never expires) and the batch's transitions are
published together as one table. A batch replayed after a
restart finds its table and changes nothing, so each transition is kept once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch.operators import monitor as MO
from vhostwatch.sinks.tables import published_batches, read_batches, write_batch
from vhostwatch.streaming.steps import held_state, next_state

STATE_COLUMNS = ["server", "domain", "status", "observed_at", "seq"]
STEP_SCHEMA = ("part string, server string, domain string, observed_at timestamp, seq bigint, "
               "previous string, status string, alert_type string, step bigint")


def setting_batch_writer(folder: str, then: Callable[[DataFrame, int], object] | None = None):
    """A ``foreachBatch`` function that keeps the steps under ``folder``.

    ``then`` gets each batch's published transitions and the batch id, to
    write what follows from them; it is called again when a batch is replayed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = held_state(spark, folder, STEP_SCHEMA, MO.KEY, batch_id).select(*STATE_COLUMNS)
        changed, trans = MO.advance_in_sequence(held, batch)
        state = next_state(held, changed, MO.KEY, batch_id)
        step = (trans.select(F.lit("transition").alias("part"), *MO.TRANSITION_COLUMNS)
                .unionByName(state.select(F.lit("state").alias("part"), *STATE_COLUMNS),
                             allowMissingColumns=True))
        write_batch(step.withColumn("step", F.lit(batch_id).cast("bigint")), folder, batch_id)
        if then:
            step = spark.read.schema(STEP_SCHEMA).parquet(published_batches(spark, folder)[batch_id])
            then(step.where("part = 'transition'").select(*MO.TRANSITION_COLUMNS), batch_id)

    return write


def read_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """All transitions of the steps published under ``folder``."""
    return (read_batches(spark, folder, STEP_SCHEMA).where("part = 'transition'")
            .select(*MO.TRANSITION_COLUMNS))
