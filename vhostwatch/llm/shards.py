"""Deal documents into shards of equal count that keep linked documents together.

Balanced label propagation with built-in functions only. Every document starts
with a shard as its label, and in each round linked documents take the label
that most of them have. A shard's free places are its quota: it takes what asks
for it until they are used up, and the others ask again where room is left.
The few groups that fill a good part of a shard are placed first. Groups enter
as counts, never as pairs, so a group of any size is cheap.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

ROWS_PER_BUCKET = 50_000
LARGE_SHARE = 64  # a group is large from this fraction of a shard; there are few such groups


def numbered(df: DataFrame, group: list[str], order: Column, total: int, name: str,
             tie: str = "doc_id") -> DataFrame:
    """Add gapless numbers from 0 within each group, ordered by a 64-bit hash.

    Rows are numbered inside buckets of the hash and shifted by the sizes of
    the buckets before, so no group has to fit in one task.
    """
    buckets = total // ROWS_PER_BUCKET + 1
    rows = df.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sizes = rows.groupBy(*group, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0))
                          .alias("_shift"))
    inside = Window.partitionBy(*group, "_bucket").orderBy("_order", tie)
    return (rows.withColumn("_nth", F.row_number().over(inside))
            .join(shifts, [*group, "_bucket"])
            .withColumn(name, F.col("_shift") + F.col("_nth") - 1)
            .drop("_order", "_bucket", "_nth", "_shift"))


def propagate(groups: DataFrame, room: list[int], total: int, folder: str) -> tuple[DataFrame | None, list[int]]:
    """Let groups take the label of most of their members while the shards have room.

    ``groups`` has ``g1, g2, n`` and ``votes``, the members per shard, most
    first. A group asks for the first of these with room for all of it, else
    for any shard with room. Each round grants every shard's wishes up to its
    free places, larger groups first. Returned are the placed groups with their
    ``shard``, and the room left; a group is missing if no shard could hold it.
    """
    waiting, paths, buckets = groups, [], total // ROWS_PER_BUCKET + 1
    while True:
        places = F.array(*[F.lit(r).cast("long") for r in room])
        fits = F.filter("votes", lambda v: F.get(places, v["shard"]) >= F.col("n"))
        roomy = F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), lambda s: F.get(places, s) >= F.col("n"))
        other = F.get(roomy, F.pmod(F.xxhash64("g1", "g2", F.lit(len(paths))), F.greatest(F.size(roomy), F.lit(1))).cast("int"))
        asked = (waiting.withColumn("shard", F.coalesce(F.get(fits, F.lit(0))["shard"], other))
                 .where("shard is not null").withColumn("_bucket", (64 - F.floor(F.log2("n"))) * buckets
                                                        + F.pmod(F.xxhash64("g1", "g2"), F.lit(buckets))))
        before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        earlier = asked.groupBy("shard", "_bucket").agg(F.sum("n").alias("_sum")).select(
            "shard", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
        inside = Window.partitionBy("shard", "_bucket").orderBy(F.desc("n"), "g1", "g2")
        reached = asked.withColumn("_sum", F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        granted = F.col("_before") + F.col("_sum") <= F.get(places, F.col("shard"))
        answers = write_table(reached.join(earlier, ["shard", "_bucket"]).select(
            "g1", "g2", "n", "votes", "shard", granted.alias("granted")), f"{folder}/round-{len(paths)}")
        taken = answers.where("granted").groupBy("shard").agg(F.sum("n").alias("n")).collect()
        if not taken:
            placed = groups.sparkSession.read.schema(answers.schema).parquet(*paths) if paths else None
            return placed and placed.where("granted").select("g1", "g2", "shard"), room
        room = list(room)
        for r in taken:
            room[r["shard"]] -= r["n"]
        paths.append(f"{folder}/round-{len(paths)}")
        waiting = answers.where("not granted").drop("shard", "granted")


def grant(wishes: dict[tuple[int, int], int], capacity: list[int], follow: bool = True):
    """Give every large group its places.

    ``wishes`` counts the groups by size and wished shard. The members of such
    a class stand in one row, group after group. Returned are each class's
    ``(end, shard)`` pieces of that row, the number of its first group that is
    split, the room left in each shard, and how many groups are split although
    a shard could hold them. Without ``follow``, groups go where they fit most
    tightly, whatever they wish.
    """
    room, pieces, first_split = list(capacity), defaultdict(list), {}
    waiting, late, broken = [], [], 0

    def take(key, at, amount, shard):
        room[shard] -= amount
        pieces[key].append((at + amount, shard))
        return at + amount

    for (n, wish), count in sorted(wishes.items(), reverse=True):
        if n <= max(capacity):
            waiting.append((n, (n, wish), 0, count))
            continue
        first_split[n, wish] = 0
        for end in range(n, n * count + 1, n):  # larger than a shard: whole shards, then the rest
            at = end - n
            while end - at > max(capacity):
                shard = max(range(len(room)), key=room.__getitem__)
                at = take((n, wish), at, room[shard], shard)
            waiting.append((end - at, (n, wish), at, 1))
    for size, key, at, count in sorted(waiting, key=lambda x: (-x[0], x[1:])):
        while count and max(room) >= size:
            shard = key[1] if follow and room[key[1]] >= size else min(
                (s for s in range(len(room)) if room[s] >= size), key=room.__getitem__)
            some = min(count, room[shard] // size)
            at, count = take(key, at, some * size, shard), count - some
        if count:
            late.append((key, at, at + count * size))
            first_split.setdefault(key, at // key[0])
            broken += count
    for key, at, end in late:
        while at < end:
            shard = max(range(len(room)), key=room.__getitem__)
            at = take(key, at, min(end - at, room[shard]), shard)
    return pieces, first_split, room, broken


def balanced_shards(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, shard, slot``.

    Shards hold equal numbers of documents, at most one apart. Documents with
    equal texts are linked and end in one shard. Only a group larger than a
    shard is split, over as few shards as have room for it, and a group for
    which no shard has enough room left. ``size`` is the text's UTF-8 bytes
    plus 8, a null text counts as empty, and ``slot`` numbers each shard's
    documents from 0 without gaps. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    facts = write_table(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("g1"),
        F.xxhash64(F.lit(1), text).alias("g2")), f"{folder}/facts")
    total = facts.count()
    capacity = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    start = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
    votes = facts.groupBy("g1", "g2", start.alias("shard")).agg(F.count("*").alias("votes"))
    groups = write_table(votes.groupBy("g1", "g2").agg(
        F.sum("votes").alias("n"), F.sort_array(F.collect_list(F.struct(
            "votes", F.xxhash64("g1", "shard").alias("tie"), "shard")), asc=False).alias("votes"))
        .where("n > 1").withColumn("wish", F.col("votes")[0]["shard"]), f"{folder}/groups")
    large = groups.where(F.col("n") > max(capacity) // LARGE_SHARE)

    wishes = {(r["n"], r["wish"]): r["count"] for r in large.groupBy("n", "wish").count().collect()}
    granted = grant(wishes, capacity)
    if granted[-1]:
        granted = min(granted, grant(wishes, capacity, follow=False), key=lambda x: x[-1])
    pieces, first_split, room, _ = granted
    plan = [{"n": n, "wish": wish, "first_split": first_split.get((n, wish), count),
             "pieces": [{"end": end, "shard": shard} for end, shard in sorted(pieces[n, wish])]}
            for (n, wish), count in wishes.items()]
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), (
        "array<struct<n: long, wish: int, first_split: long, pieces: array<struct<end: long, shard: int>>>>"))))
    large = numbered(large.drop("votes"), ["n", "wish"], F.xxhash64("g1", "g2"), total, "nr", "g1").join(
        F.broadcast(plan), ["n", "wish"])
    small, room = propagate(groups.where(F.col("n") <= max(capacity) // LARGE_SHARE).drop("wish"), room, total,
                            f"{folder}/rounds")
    labels = large.withColumn("label", F.lit(None).cast("int"))
    if small:
        labels = labels.unionByName(small.withColumnRenamed("shard", "label"), allowMissingColumns=True)
    placed = write_table(facts.join(labels, ["g1", "g2"], "left"), f"{folder}/placed")
    whole = placed.where("nr < first_split").withColumn("member", F.lit(0))
    split = numbered(placed.where("nr >= first_split"), ["g1", "g2"], F.xxhash64("doc_id"), total, "member")
    linked = whole.unionByName(split).withColumn("shard", F.filter(
        "pieces", lambda x: x["end"] > F.col("nr") * F.col("n") + F.col("member"))[0]["shard"])

    limits = [sum(room[:s + 1]) for s in range(n_shards)]
    reached = F.filter(F.array(*[F.lit(x).cast("long") for x in limits]), lambda x: x <= F.col("nth"))
    moved = placed.where("label is not null").withColumn("shard", F.col("label"))
    single = numbered(placed.where("nr is null and label is null"), [], F.xxhash64("doc_id"), total, "nth").withColumn(
        "shard", F.size(reached))
    columns = ["doc_id", "size", "text_crc32", "shard"]
    final = write_table(linked.select(columns).unionByName(moved.select(columns)).unionByName(single.select(columns)), f"{folder}/final")
    return numbered(final, ["shard"], F.xxhash64("doc_id"), total, "slot").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")


def shard_report(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """``balanced_shards`` with the law it keeps: equal row counts."""
    return balanced_shards(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
