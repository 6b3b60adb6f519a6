"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node: ``(node, root)`` for edges ``(a, b)``.

    Alternating star steps: a large-star step hangs each node's larger
    neighbours on its smallest one, a small-star step does so with the smaller
    ones, until all edges point at roots. Each pass is written to shared
    storage, so plans stay short and a lost executor repeats one pass at most.
    Nodes without an edge do not appear.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = write_table(edges, f"{folder}/pass-0")
    step, before = 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, "b > a")
        edges = _star(edges, "true")
        step += 1
        edges = write_table(edges, f"{folder}/pass-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _star(pairs: DataFrame, which: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that satisfy ``which`` to a's smallest one."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = pairs.where(which).join(least, "a").select(F.col("b").alias("x"), "low")
    own = least.select(F.col("a").alias("x"), "low")
    return (moved.unionByName(own).where("x <> low")
            .select(F.col("x").alias("a"), F.col("low").alias("b")).distinct())
