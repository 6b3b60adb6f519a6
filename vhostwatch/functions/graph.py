"""Which things belong together, given the groups that they are members of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.functions.skew import join_summary
from vhostwatch.sinks.tables import write_table


def linked_groups(members: DataFrame, folder: str) -> DataFrame:
    """Smallest node that each node reaches, as ``(node, root)``.

    ``members`` holds ``(node, group)``; the nodes of a group are linked, and
    links chain to any length. A node linked to no other is left out. A group
    becomes one edge per member to its smallest one, so a group of n nodes
    costs n rows, not n * n. Then every node passes its smallest neighbour on
    to the others until nothing changes. Steps are written below ``folder``.
    """
    members = write_table(members.filter("node IS NOT NULL").distinct(), f"{folder}/members")
    lowest = members.groupBy("group").agg(F.min("node").alias("low"), F.count("*").alias("n"))
    edges = _tidy(join_summary(members, lowest.filter("n > 1"), "group", "n"))
    edges, step, before = write_table(edges, f"{folder}/links-0"), 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        step += 1
        up = write_table(_pass_on(both, "low > node"), f"{folder}/up-{step}")
        edges = write_table(_pass_on(up, "true"), f"{folder}/links-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("low").alias("root"))
        before = state


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.select("node", "low").filter("node <> low").distinct()


def _pass_on(edges: DataFrame, which: str) -> DataFrame:
    """Link each node, and its neighbours that satisfy ``which``, to the smallest among them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"), F.count("*").alias("n"))
    least = least.withColumn("least", F.least("least", "node"))
    moved = join_summary(edges.filter(which), least, "node", "n")
    return _tidy(moved.select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .unionByName(least.select("node", F.col("least").alias("low"))))
