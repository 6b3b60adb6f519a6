"""Approximate nearest neighbours by inner product over sharded graphs.

Vectors are dealt into shards of bounded size. In each shard a directed graph
is grown point by point: a greedy beam search proposes neighbours, and relaxed
distance pruning keeps only those not already covered by a closer one, so
edges point in diverse directions. Queries run a beam search in every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

SHARD_ROWS = 8192
QUERY_BLOCK = 20_000
DEGREE = 32
RELAX = 1.2
ENTRIES = 8


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows ``a`` (m, d) and their own lists ``b`` (m, k, d)."""
    return np.maximum((a * a).sum(-1)[:, None] + (b * b).sum(-1)
                      - 2 * np.matmul(b, a[:, :, None])[:, :, 0], 0)


def prune(x: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours for each row of ``own`` out of ``near``.

    The closest candidate stays and removes those that lie closer to it, even
    after ``RELAX``, than to the point itself; -1 marks an empty place.
    """
    out = np.full((len(own), DEGREE), -1, np.int32)
    for low in range(0, len(own), 512):
        p, c = own[low:low + 512], near[low:low + 512]
        away = np.where((c < 0) | (c == p[:, None]), np.inf, squared(x[p], x[c]))
        order = np.argsort(away, axis=1)
        c, away = np.take_along_axis(c, order, 1), np.take_along_axis(away, order, 1)
        points = x[c]
        norm = (points * points).sum(-1)
        between = norm[:, :, None] + norm[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
        live, rows = np.isfinite(away), np.arange(len(p))
        for k in range(DEGREE):
            best = live.argmax(axis=1)
            has = live[rows, best]
            if not has.any():
                break
            out[low:low + 512][has, k] = c[has, best[has]]
            live &= RELAX ** 2 * between[rows, best] > away
            live[rows, best] = False
    return out


def beam_search(x: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray,
                beam: int) -> np.ndarray:
    """The ``beam`` closest points that greedy search reaches, nearest first, -1 if fewer."""
    found = np.full((len(queries), beam), -1, np.int32)
    for low in range(0, len(queries), 512):
        q = queries[low:low + 512]
        start = entries[:beam]
        ids = np.full((len(q), beam), -1, np.int32)
        away = np.full((len(q), beam), np.inf, np.float32)
        ids[:, :len(start)] = start
        away[:, :len(start)] = squared(q, np.broadcast_to(x[start], (len(q), *x[start].shape)))
        done = np.zeros(ids.shape, bool)
        while True:
            ahead = np.where(done, np.inf, away)
            at = ahead.argmin(axis=1)
            rows = np.flatnonzero(np.isfinite(ahead[np.arange(len(q)), at]))
            if not len(rows):
                break
            done[rows, at[rows]] = True
            more = graph[ids[rows, at[rows]]]
            far = squared(q[rows], x[more])
            far[(more < 0) | (more[:, :, None] == ids[rows][:, None, :]).any(-1)] = np.inf
            ids_, away_, done_ = (np.concatenate(pair, axis=1) for pair in (
                (ids[rows], more), (away[rows], far), (done[rows], np.zeros(more.shape, bool))))
            keep = np.argpartition(away_, beam - 1, axis=1)[:, :beam]
            ids[rows], away[rows], done[rows] = (np.take_along_axis(v, keep, 1)
                                                 for v in (ids_, away_, done_))
        ids[~np.isfinite(away)] = -1
        found[low:low + 512] = np.take_along_axis(ids, np.argsort(away, axis=1), 1)
    return found


def build_graph(x: np.ndarray, beam: int):
    """Out-edges of every point, and the points from which searches start."""
    n = len(x)
    order = np.random.default_rng(n).permutation(n).astype(np.int32)
    centre = ((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin()
    order = np.concatenate([[centre], order[order != centre]]).astype(np.int32)
    entries, graph = order[:ENTRIES], np.full((n, DEGREE), -1, np.int32)
    done = min(n, 2 * DEGREE)
    graph[order[:done]] = prune(x, order[:done], np.tile(order[:done], (done, 1)))
    while done < n:
        new = order[done:done + min(done, 2048)]
        graph[new] = prune(x, new, beam_search(x, graph, entries, x[new], beam))
        source, target = np.repeat(new, DEGREE), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        away = ((x[source] - x[target]) ** 2).sum(axis=1)
        by = np.lexsort((away, target))
        source, target = source[by], target[by]
        points, first = np.unique(target, return_index=True)
        nth = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        back = np.full((len(points), 2 * DEGREE), -1, np.int32)
        back[:, :DEGREE] = graph[points]
        some = nth < DEGREE
        back[np.searchsorted(points, target[some]), DEGREE + nth[some]] = source[some]
        graph[points] = prune(x, points, back)
        done += len(new)
    return graph, entries


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` as doubles: finite, not zero, and of the usual length."""
    v = F.col("embedding").cast("array<double>")
    whole = vectors.select("vec_id", v.alias("v")).where(
        "v is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) "
        "and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    usual = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("v") == (usual["n"] if usual else 0))


def index_vectors(vectors: DataFrame, beam: int = 64) -> DataFrame:
    """One row per shard: distinct vectors, their ids, and the graph over them.

    ``vectors`` comes from ``usable_vectors``. Equal vectors are one point, so
    a vector that fills a third of the table cannot clog the graph. An extra
    coordinate gives all points one length: the closest is then the one with
    the largest inner product.
    """
    shards = vectors.count() // SHARD_ROWS + 1

    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("vec_id").to_numpy()
        v = np.array(rows.column("v").combine_chunks().flatten()).reshape(len(ids), -1)
        points, which = np.unique(v, axis=0, return_inverse=True)
        norm = (points ** 2).sum(axis=1)
        x = np.column_stack([points, np.sqrt(norm.max() - norm)]).astype(np.float32)
        graph, entries = build_graph(x, beam)
        return pa.table({
            "shard": rows.column("shard")[:1].cast(pa.int32()), "ids": [ids.astype("<i8").tobytes()],
            "which": [which.astype("<i4").tobytes()], "points": [points.astype("<f8").tobytes()],
            "x": [x.tobytes()], "graph": [graph.tobytes()], "entries": [entries.tobytes()]})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(
        run, "shard int, ids binary, which binary, points binary, x binary, graph binary, entries binary")


def search(index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 96) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` found for each query row.

    A query never finds its own id. ``score`` is the inner product of the
    original vectors in double precision; ties go to the smaller id. Queries
    travel to every shard in blocks of about ``QUERY_BLOCK``.
    """
    blocks = queries.count() // QUERY_BLOCK + 1
    shards = index.select("shard")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    last = shards.agg(F.max("shard")).first()[0] or 0
    sent = queries.withColumn("block", block).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def run(asked: pa.Table, shard: pa.Table) -> pa.Table:
        out = [[], [], []]
        if asked.num_rows and shard.num_rows:
            load = lambda name, kind: np.frombuffer(shard.column(name)[0].as_py(), kind)
            ids, which = load("ids", "<i8"), load("which", "<i4")
            query_ids = asked.column("vec_id").to_numpy()
            q = np.array(asked.column("v").combine_chunks().flatten()).reshape(len(query_ids), -1)
            points = load("points", "<f8").reshape(-1, q.shape[1])
            x = load("x", "<f4").reshape(len(points), -1)
            order = np.lexsort((ids, which))
            first = np.searchsorted(which[order], np.arange(len(points) + 1))
            near = beam_search(x, load("graph", "<i4").reshape(len(points), -1), load("entries", "<i4"),
                               np.column_stack([q, np.zeros(len(q))]).astype(np.float32), max(beam, k + 1))
            for own, vector, found in zip(query_ids, q, near):
                found = found[found >= 0]
                score = (points[found] * vector).sum(axis=1)
                # Every point that ties with the last place stays: ids decide later.
                best = np.flatnonzero(score >= np.sort(score)[-min(k + 1, len(score))])
                members = [order[first[p]:first[p + 1]][:k + 1] for p in found[best]]
                value = np.repeat(score[best], [len(m) for m in members])
                members = ids[np.concatenate(members)]
                value, members = value[members != own], members[members != own]
                top = np.lexsort((members, -value))[:k]
                for column, part in zip(out, (np.full(len(top), own), members[top], value[top])):
                    column.append(part)
        none = np.zeros(0, np.int64)
        return pa.table({"query_id": np.concatenate(out[0] or [none]), "vec_id": np.concatenate(out[1] or [none]),
                         "score": np.concatenate(out[2] or [none.astype(float)])})

    found = sent.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(
        run, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of every row whose id is divisible by ``every``.

    All usable rows are indexed; vectors of another length than most are left
    out. An empty table, or one vector alone, gives no rows; columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    folder = new_run_dir(vectors.sparkSession, "neighbours")
    usable = usable_vectors(vectors)
    index = write_table(index_vectors(usable), f"{folder}/index")
    return search(index, usable.where(F.col("vec_id") % every == 0), k)
