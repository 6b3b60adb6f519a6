"""Near-duplicate documents by SimHash fingerprints.

Candidates come from a generalised pigeonhole search: correlated bits are
grouped into parts, dynamic programming gives each part its own distance
threshold so that the estimated number of candidates is smallest, and every
pair of fingerprints within the total distance agrees on at least one part
within that part's threshold. Each part is probed and candidates are verified
on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.llm.components import connected_components
from vhostwatch.llm.text import byte_table, find_words, lower_table, text_slices
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

BLANKS = [(0x20, 0x20), (0x09, 0x0D)]
SAMPLE = 4096
PARTS = 4  # fewer parts mean more probes but far fewer false candidates
PROBE_COST = 4.0
BLOCK_ROWS = 50_000  # fingerprints of one bucket that one task compares with as many others


# --- fingerprints ------------------------------------------------------------

def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, fp``: the 64-bit SimHash of every whole text, as a signed long.

    Words are runs of non-blank characters after lower-casing A-Z; shingles
    of ``shingle`` words count as often as they occur. A text of fewer words
    is one shingle; a null, empty or blank text has fingerprint zero.
    """
    def run(batches):
        is_word, lower = byte_table(BLANKS), lower_table()
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            out = np.zeros(batch.num_rows, np.uint64)
            for first, last, data, offsets in text_slices(batch):
                data = lower[data]
                starts, ends, word_at = find_words(data, offsets, is_word)
                # words joined by single spaces, so that shingles are plain slices
                length = ends - starts + 1
                place = np.concatenate([[0], np.cumsum(length)])
                keep = is_word[data]
                joined = np.full(place[-1], 32, np.uint8)
                source = np.flatnonzero(keep)
                joined[source - np.repeat(starts - place[:-1], length - 1)] = data[source]
                text = joined.tobytes()
                count = np.diff(word_at)
                shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
                at = np.concatenate([[0], np.cumsum(shingles)])
                begin = (np.arange(at[-1]) - np.repeat(at[:-1], shingles)
                         + np.repeat(word_at[:-1], shingles))
                end = np.minimum(begin + shingle, np.repeat(word_at[1:], shingles))
                hashes = np.fromiter(
                    (digest(text[a:b], seed) for a, b in
                     zip(place[begin].tolist(), (place[end] - 1).tolist())),
                    np.uint64, len(begin))
                out[first:last] = majority(hashes, at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fp bigint")


def majority(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bits set in over half the hashes of each group ``at[i]:at[i + 1]``."""
    out = np.zeros(len(at) - 1, np.uint64)
    count = np.diff(at)
    if not len(hashes):
        return out
    full = np.flatnonzero(count)
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), at[:-1][full])
        out[full] |= (2 * ones > count[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


# --- parts and thresholds ------------------------------------------------------

def correlated_parts(sample: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the 64 bits into equal parts, most correlated bits together."""
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    spread = bits - bits.mean(axis=0)
    norm = np.sqrt((spread ** 2).sum(axis=0))
    norm[norm == 0] = 1
    alike = np.abs((spread / norm).T @ (spread / norm))
    left, parts = set(range(64)), []
    for i in range(n_parts):
        size = len(left) // (n_parts - i)
        part = [min(left)]
        left.discard(part[0])
        while len(part) < size:
            best = max(sorted(left), key=lambda b: alike[b, part].sum())
            part.append(best)
            left.discard(best)
        parts.append(sorted(part))
    return parts


def allocate(sample: np.ndarray, parts: list[list[int]], distance: int,
             total: int) -> tuple[float, list[int]]:
    """Thresholds per part with the least estimated cost, by dynamic programming.

    Thresholds plus one must add up to ``distance + 1``; -1 leaves a part out.
    The cost of a threshold is its number of probes plus the candidate pairs
    it lets through, estimated from the pairs of a sample.
    """
    pairs = np.random.default_rng(7).integers(0, len(sample), (2, 200_000))
    apart = sample[pairs[0]] ^ sample[pairs[1]]
    apart = apart[apart != 0]
    best = {0: (0.0, [])}
    for part in parts:
        mask = np.uint64(sum(1 << b for b in part))
        differ = np.bitwise_count(apart & mask)
        cost = [0.0]
        for t in range(distance + 1):
            probes = sum(_choose(len(part), k) for k in range(t + 1))
            chance = max((differ <= t).mean() if len(apart) else 0.0, probes / 2.0 ** len(part))
            cost.append(PROBE_COST * total * probes + chance * total * total / 2)
        step = {}
        for used, (value, chosen) in best.items():
            for plus in range(distance + 2 - used):
                if used + plus not in step or value + cost[plus] < step[used + plus][0]:
                    step[used + plus] = (value + cost[plus], chosen + [plus - 1])
        best = step
    return best[distance + 1]


def _choose(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


def plan_search(sample: np.ndarray, distance: int, total: int,
                n_parts: int) -> list[tuple[int, list[int]]]:
    """Per part its bit mask and the changes to probe."""
    parts = correlated_parts(sample, n_parts)
    _, thresholds = allocate(sample, parts, distance, total)
    return [(sum(1 << b for b in part),
             [sum(1 << b for b in flip) for k in range(t + 1) for flip in combinations(part, k)])
            for part, t in zip(parts, thresholds) if t >= 0]


# --- linking -------------------------------------------------------------------

def bucket_roots(fps: np.ndarray, bucket: np.ndarray, distance: int) -> np.ndarray:
    """First linked position of every fingerprint inside its own bucket.

    ``bucket`` is sorted. Small buckets are compared pairwise, all at once;
    in large ones a linked group is peeled off by breadth-first search, so a
    dense group costs one scan of what is left for each of its members.
    """
    n = len(fps)
    root = np.arange(n)
    new = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    size = np.diff(np.append(new, n))
    small = np.repeat(size <= 16, size)
    left, right = [], []
    at = np.flatnonzero(small)
    for gap in range(1, 16):
        at = at[at + gap < n]
        at = at[bucket[at] == bucket[at + gap]]
        if not len(at):
            break
        near = at[np.bitwise_count(fps[at] ^ fps[at + gap]) <= distance]
        left.append(near)
        right.append(near + gap)
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == low).all() and (root[b] == low).all():
                break
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
    for begin, count in zip(new[size > 16], size[size > 16]):
        rest = np.arange(begin, begin + count)
        while len(rest):
            first, rest = rest[0], rest[1:]
            queue = [first]
            while queue and len(rest):
                near = np.bitwise_count(fps[rest] ^ fps[queue.pop()]) <= distance
                root[rest[near]] = first
                queue.extend(rest[near])
                rest = rest[~near]
    return root


def links(distinct: DataFrame, distance: int, n_parts: int = PARTS) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``distance`` bits.

    ``distinct`` holds each fingerprint once. Not every close pair is listed,
    but every close pair is connected through listed ones.
    """
    total = distinct.count()
    sample = np.array([r["fp"] for r in distinct.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()],
                      np.int64).view(np.uint64)
    schema = "a bigint, b bigint"
    if total < 2:
        return distinct.sparkSession.createDataFrame([], schema)
    plan = plan_search(sample, distance, total, n_parts)

    def probe(batches):
        for batch in batches:
            fps = batch.column("fp").to_numpy(zero_copy_only=False)
            for part, (mask, flips) in enumerate(plan):
                value = fps.view(np.uint64) & np.uint64(mask)
                for low in range(0, len(flips), 64):
                    some = np.array(flips[low:low + 64], np.uint64)
                    keys = (value[:, None] ^ some).ravel().view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), part, np.int32)), pa.array(keys),
                         pa.array(np.repeat(fps, len(some)))], ["part", "value", "fp"])

    def verify(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            value, part = (held.column(c).to_numpy(zero_copy_only=False) for c in ("value", "part"))
            last = np.flatnonzero((value != value[-1]) | (part != part[-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut >= 1:
                yield from found(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield from found(held)

    def found(rows):
        part, value, fps = (rows.column(c).to_numpy(zero_copy_only=False)
                            for c in ("part", "value", "fp"))
        changed = (value[1:] != value[:-1]) | (part[1:] != part[:-1])
        bucket = np.concatenate([[0], np.cumsum(changed)])
        root = bucket_roots(fps.view(np.uint64), bucket, distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        if len(linked):
            pairs = np.unique(np.stack([fps[linked], fps[root[linked]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    probes = distinct.select("fp").mapInArrow(probe, "part int, value bigint, fp bigint")
    return (split_buckets(probes).repartition("part", "value").sortWithinPartitions("part", "value")
            .mapInArrow(verify, schema))


def split_buckets(probes: DataFrame) -> DataFrame:
    """Cut buckets of more than ``BLOCK_ROWS`` rows into blocks, and pair the blocks.

    Every two blocks of a bucket meet in a bucket of their own, so all its
    close pairs are still found while no task holds more than two blocks.
    """
    folder = new_run_dir(probes.sparkSession, "simhash-buckets")
    large = write_table(probes.groupBy("part", "value").count().where(F.col("count") > BLOCK_ROWS)
                        .select("part", "value", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")),
                        f"{folder}/large")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other"))
    return (probes.join(large, ["part", "value"], "left")
            .select("part", "value", "fp", "blocks", own.alias("own"), other.alias("other"))
            .select("part", F.when(F.col("blocks").isNull(), F.col("value")).otherwise(pair)
                    .alias("value"), "fp"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    seed: int = 42, parts: int = PARTS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included. Documents without words share
    fingerprint zero and are linked like any others. Other columns are
    ignored; an empty table gives an empty result. ``parts`` changes only the
    cost: with fewer parts, buckets stay small for billions of documents.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    prints = write_table(fingerprints(docs, shingle, seed), f"{folder}/fingerprints")
    classes = write_table(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                          f"{folder}/classes")
    roots = connected_components(links(classes, distance, parts))
    labelled = classes.join(roots, classes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = write_table(labelled.join(smallest, "root").select("fp", "component_id"),
                            f"{folder}/components")
    return prints.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Of a repeated id one row stays; only such rows are shuffled with their text.
    """
    found = near_duplicates(docs, shingle, distance).where("doc_id = component_id")
    kept = found.groupBy("doc_id").agg(F.count("*").alias("copies"))
    kept = write_table(kept, f"{new_run_dir(docs.sparkSession, 'simhash-kept')}/ids")
    again = docs.join(kept.where("copies > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(kept.where("copies = 1"), "doc_id", "left_semi").unionByName(again)
