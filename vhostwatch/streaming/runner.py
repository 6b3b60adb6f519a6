"""Sources and sinks for the streaming jobs.

Streams read a folder of Parquet files in file order. Sinks are either the
built-in file sink (exactly-once through its commit log) or ``foreachBatch``
writers that overwrite a folder named by the batch id, which makes a replayed
batch after a restart idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


DEFAULT_BATCH_BYTES = 256 * 1024 * 1024


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                name: str | None = None, files_per_batch: int | None = None,
                bytes_per_batch: int = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of ``folder`` (only ``<name>.parquet`` if given).

    Micro-batches are capped at ``files_per_batch`` files when given, else at
    about ``bytes_per_batch`` of input (whole files). The cap also bounds how
    many rows of one key a stateful step sees at once, however hot the key.
    """
    r = spark.readStream.schema(schema)
    if name:
        r = r.option("pathGlobFilter", f"{name}.parquet")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    else:
        r = r.option("maxBytesPerTrigger", bytes_per_batch)
    return r.parquet(folder)


def to_files(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
             available_now: bool = True) -> StreamingQuery:
    """Start a file-sink query; ``available_now`` processes what exists, then stops."""
    w = (df.writeStream.format("parquet").outputMode(mode)
         .option("checkpointLocation", checkpoint).option("path", path))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def to_batches(df: DataFrame, fn, checkpoint: str, mode: str = "append",
               available_now: bool = True) -> StreamingQuery:
    """Start a ``foreachBatch`` query calling ``fn(batch_df, batch_id)``."""
    w = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(fn))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
