"""Skew-safe "previous row" over very long ordered groups.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task. When one key holds a large share of all rows (a monitored domain
polled far more often than the rest), that task holds and sorts that share
alone. ``chunked_lag`` splits each key's history into ordered buckets (for
example clock hours), takes ``lag`` inside each (key, bucket) partition, and
repairs each bucket's first row with the last row of the previous non-empty
bucket. That repair runs over a summary with one row per (key, bucket), which
is small even for the hottest key. The result equals a per-key ``lag``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunked_lag(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                values: list[str], prefix: str = "prev_",
                seed: DataFrame | None = None) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: its value on the previous
    row of the same key in (bucket, *order) order, or null on the first row.

    ``bucket`` must be non-decreasing along ``order`` within a key. ``seed``
    (columns ``keys + values``) gives a value that precedes every row of its
    key, as if it were one more row before the first bucket.
    """
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order)
    tagged = df.select(
        "*",
        *[F.lag(v).over(w_in).alias(f"_lag_{v}") for v in values],
        (F.row_number().over(w_in) == 1).alias("_first"),
    )
    # Last row of each (key, bucket), taken by an aggregate over the input
    # (partial step map-side) instead of a second pass over the window output,
    # which Spark would recompute. The per-key window below sees one row per
    # bucket, so even the hottest key stays small there.
    last = F.max_by(F.struct(*values), F.struct(*order))
    last_rows = df.groupBy(*keys, bucket).agg(last.alias("_last")).select(
        *keys, bucket, *[F.col(f"_last.{v}").alias(v) for v in values])
    if seed is not None:
        lowest = F.lit(-(1 << 62)).cast("long")
        last_rows = last_rows.unionByName(seed.select(*keys, lowest.alias(bucket), *values))
    w_b = Window.partitionBy(*keys).orderBy(bucket)
    carry = last_rows.select(*keys, bucket,
                             *[F.lag(v).over(w_b).alias(f"_carry_{v}") for v in values])
    out = tagged.join(carry, [*keys, bucket], "left")
    return out.select(
        *df.columns,
        *[F.when(F.col("_first"), F.col(f"_carry_{v}")).otherwise(F.col(f"_lag_{v}"))
          .alias(prefix + v) for v in values])


def hour_bucket(ts_col: str, seconds: int = 3600):
    """Time bucket number of a timestamp column (whole ``seconds`` since epoch)."""
    return F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(seconds)).cast("long")


def latest_before(events: DataFrame, history: DataFrame, keys: list[str], at: str,
                  bucket_seconds: int = 86400) -> DataFrame:
    """Each event with ``before``: the latest row of ``history`` with its keys and an earlier time.

    Both tables have the columns ``keys`` and ``at``; of history rows with equal
    times the largest counts. ``before`` is null if there is none, or if a key
    or the event's time is null. Long histories are split by day: within a day
    the rows are walked in order, and only its last row is passed on.
    """
    kind = history.schema.simpleString()
    rows = (events.select(*keys, at, F.struct(*events.columns).alias("event"), F.lit(None).cast(kind).alias("row"))
            .unionByName(history.dropna(subset=[*keys, at]).select(
                *keys, at, F.lit(None).cast(events.schema.simpleString()).alias("event"),
                F.struct(*history.columns).alias("row")))
            .withColumn("_bucket", hour_bucket(at, bucket_seconds)))
    # At equal times events sort first, so they see earlier rows only.
    so_far = (Window.partitionBy(*keys, "_bucket").orderBy(at, F.col("row").isNotNull(), "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    days_before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("row").isNotNull(), F.struct(at, "row"))).alias("_last")
    carry = rows.groupBy(*keys, "_bucket").agg(last).select(
        *keys, "_bucket", F.last("_last", ignorenulls=True).over(days_before)["row"].alias("_carry"))
    found = rows.withColumn("_inner", F.last("row", ignorenulls=True).over(so_far)).filter("event IS NOT NULL")
    return found.join(carry, [*keys, "_bucket"], "left").select(
        "event.*", F.coalesce("_inner", "_carry").alias("before"))
