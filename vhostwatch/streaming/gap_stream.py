"""Find the times in which a server's setting monitor was silent, from the stream of polls.

The state of a server is its list of stretches without silence. A late poll
lengthens a stretch, joins two or starts one, so the gaps between stretches
are right whatever order the polls arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch.operators import monitor as MO
from vhostwatch.sinks.tables import write_batch
from vhostwatch.streaming.steps import held_state, next_state

_SCHEMA = "part string, step bigint, server string, first_poll timestamp, last_poll timestamp"
_SESSION = ["server", "first_poll", "last_poll"]
_LAST = 1 << 62


def gap_batch_writer(folder: str):
    """A ``foreachBatch`` function that keeps every server's stretches under ``folder``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        held = held_state(batch.sparkSession, folder, _SCHEMA, ["server"], batch_id).select(*_SESSION)
        new = MO.polling_sessions(batch)
        known = held.join(new.select("server").distinct(), "server", "left_semi")
        changed = MO.merge_sessions(known.unionByName(new))
        state = next_state(held, changed, ["server"], batch_id)
        write_batch(state.select(F.lit("state").alias("part"), F.lit(batch_id).cast("bigint").alias("step"),
                                 *_SESSION), folder, batch_id)

    return write


def read_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """All gaps as they stand after the last micro-batch."""
    return MO.monitoring_gaps(held_state(spark, folder, _SCHEMA, ["server"], _LAST))
