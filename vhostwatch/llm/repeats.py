"""Remove long passages that occurred earlier in the corpus, byte by byte.

Every string of ``length`` bytes is anchored at the smallest hash among the
short grams inside it, so equal strings always share their anchor. Neighbouring
strings with one anchor form a cell; only cells are indexed, about one for
every 40 bytes. A sparse suffix array holds the cells in the order of their
hashed contents. Arrays form a logarithmic family: each new batch gets an
array, is merge-scanned against existing levels for long matches, and levels
of equal size merge, first inside a task and then across the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.llm.text import SpanHasher, mix, text_slices
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

GRAM = 24
CHUNK = 1 << 22
WIDE = 20_000
CELLS = "kind string, h bigint, g bigint, doc_id bigint, start bigint, windows bigint"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def find_cells(data: np.ndarray, offsets: np.ndarray, length: int, hasher: SpanHasher):
    """Cells of some texts: anchor hash, content hash, text number, start, windows."""
    gram = min(GRAM, length)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    sums = hasher.prefix(data)
    at = np.arange(len(data) - gram + 1)
    grams = mix(hasher.spans(sums, at, at + gram))
    place = np.uint64((1 << 24) - 1)
    anchor = (sliding_min((grams & ~place) | at.astype(np.uint64), length - gram + 1)
              & place).astype(np.int64)
    size = np.diff(offsets)
    long = np.flatnonzero(size >= length)
    inside = np.zeros(len(anchor) + 1, np.int8)
    inside[offsets[long]] += 1
    inside[offsets[long] + size[long] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[offsets[long]] = True
    starts = np.flatnonzero(new & inside)
    last = np.ones(len(anchor), bool)
    last[:-1] = new[1:] | ~inside[1:]
    windows = np.flatnonzero(last & inside) + 1 - starts
    text = np.searchsorted(offsets, starts, side="right") - 1
    return (grams[anchor[starts]], mix(hasher.spans(sums, starts, starts + windows + length - 1)),
            text, starts - offsets[text], windows)


def merge_runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Union of byte ranges per document, as disjoint ranges that do not touch."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    fresh = np.concatenate([[True], doc[1:] != doc[:-1]])
    lane = (np.cumsum(fresh) - 1) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + lane)
    new = fresh.copy()
    new[1:] |= (start + lane)[1:] > reach[:-1]
    first = np.flatnonzero(new)
    final = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], (reach - lane)[final]


class Levels:
    """A family of sorted arrays whose sizes grow geometrically.

    ``add`` merges a batch through the levels it fills up; every cell that has
    an earlier equal is reported once, and only first occurrences stay.
    """

    def __init__(self):
        self.levels: dict[int, list[np.ndarray]] = {}

    def add(self, cells: list[np.ndarray]) -> list[list[np.ndarray]]:
        cells, later = self.merge(cells)
        removed, level = [later], 0
        while level in self.levels:
            cells, later = self.merge([np.concatenate(c) for c in zip(self.levels.pop(level), cells)])
            removed.append(later)
            level += 1
        self.levels[level] = cells
        return removed

    def close(self):
        """All levels merged into one, and what that removed."""
        merged, removed = None, []
        for level in sorted(self.levels):
            merged, later = self.merge([np.concatenate(c) for c in zip(merged, self.levels[level])]
                                       if merged else self.levels[level])
            removed.append(later)
        return merged, removed

    @staticmethod
    def merge(cells):
        h, g, doc, start, _ = cells
        order = np.lexsort((start, doc, g ^ (h * np.uint64(0x9E3779B97F4A7C15))))
        cells = [c[order] for c in cells]
        h, g = cells[:2]
        again = np.zeros(len(h), bool)
        again[1:] = (h[1:] == h[:-1]) & (g[1:] == g[:-1])
        return [c[~again] for c in cells], [c[again] for c in cells]


def runs_batch(doc, start, end):
    doc, start, end = merge_runs(doc, start, end)
    return table_batch("run", np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64),
                       doc, start, end)


def table_batch(kind, h, g, doc, start, windows):
    return pa.RecordBatch.from_arrays(
        [pa.array([kind]).take(pa.array(np.zeros(len(doc), np.int32))),
         *[pa.array(x.view(np.int64)) for x in (h, g, doc, start, windows)]],
        ["kind", "h", "g", "doc_id", "start", "windows"])


def whole_groups(batches, keys: list[str]):
    """Regroup sorted batches so that rows with equal keys are never apart."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        same = np.ones(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            same &= column == column[-1]
        other = np.flatnonzero(~same)
        starts_new = held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)
        if starts_new:
            yield pa.concat_batches(held)
            held = []
        if len(other):
            yield pa.concat_batches([*held, batch.slice(0, other[-1] + 1)])
            held = []
            batch = batch.slice(other[-1] + 1)
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def indexed_cells(docs: DataFrame, length: int) -> DataFrame:
    """First occurrences per task as cells, and the ranges already known to repeat."""
    def run(batches):
        hasher, index = SpanHasher(), Levels()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            removed = []
            for first, last, data, offsets in text_slices(batch):
                for low in range(0, max(len(data) - length + 1, 1), CHUNK):
                    part = data[low:low + CHUNK + length - 1] if last - first == 1 else data
                    bounds = np.array([0, len(part)]) if last - first == 1 else offsets
                    h, g, text, start, windows = find_cells(part, bounds, length, hasher)
                    if len(h):
                        removed += index.add([h, g, ids[first + text], start + low, windows])
                    if last - first > 1:
                        break
            doc, start, windows = (np.concatenate([r[i] for r in removed] or [ids[:0]])
                                   for i in (2, 3, 4))
            yield runs_batch(doc, start, start + windows + length - 1)
        cells, removed = index.close()
        if cells:
            doc, start, windows = (np.concatenate([r[i] for r in removed]) for i in (2, 3, 4))
            yield runs_batch(doc, start, start + windows + length - 1)
            for low in range(0, len(cells[0]), 100_000):
                yield table_batch("cell", *[c[low:low + 100_000] for c in cells])

    return docs.select("doc_id", "text").mapInArrow(run, CELLS)


def merged_cells(cells: DataFrame, length: int) -> DataFrame:
    """Merge the tasks' arrays: repeated ranges, and cells that may repeat in part.

    A cell equal to an earlier one repeats as a whole. First occurrences that
    share their anchor with different first occurrences stay ``open``. One
    sorted pass with one pending cell, however many cells share an anchor.
    """
    def run(batches):
        before, pending, pending_open = None, None, False
        for rows in batches:
            is_run = pa.compute.equal(rows.column("kind"), "run")
            known, rows = rows.filter(is_run), rows.filter(pa.compute.invert(is_run))
            if known.num_rows:
                yield known
            if not rows.num_rows:
                continue
            h, g, doc, start, windows = columns = [
                rows.column(c).to_numpy(zero_copy_only=False)
                for c in ("h", "g", "doc_id", "start", "windows")]
            again = np.zeros(len(h), bool)
            again[0] = before == (h[0], g[0])
            again[1:] = (h[1:] == h[:-1]) & (g[1:] == g[:-1])
            before = (h[-1], g[-1])
            yield runs_batch(doc[again], start[again], (start + windows)[again] + length - 1)
            firsts = [c[~again] for c in columns]
            if pending:
                firsts = [np.concatenate(c) for c in zip(pending, firsts)]
            same = firsts[0][1:] == firsts[0][:-1]
            shared = np.zeros(len(firsts[0]), bool)
            shared[0] = pending_open
            shared[1:] |= same
            shared[:-1] |= same
            yield table_batch("open", *[c[:-1][shared[:-1]] for c in firsts])
            pending, pending_open = [c[-1:] for c in firsts], shared[-1]
        if pending_open:
            yield table_batch("open", *pending)

    spread = F.when(F.col("kind") == "run", F.xxhash64("doc_id", "start")).otherwise(F.col("h"))
    return (cells.withColumn("h", spread).repartition("h")
            .sortWithinPartitions("h", "g", "doc_id", "start").mapInArrow(run, CELLS))


def compared_windows(docs: DataFrame, open_cells: DataFrame, length: int) -> DataFrame:
    """Compare open cells string by string: ``doc_id, start, end`` of what repeats.

    Cells travel with their few bytes of text, to the task of their anchor.
    Where more than ``WIDE`` cells share an anchor, their single strings
    travel instead, spread by their own hash, repeats inside a task left out.
    """
    ranges = "doc_id bigint, start bigint, end bigint"
    wide = open_cells.groupBy("h").count().where(F.col("count") > WIDE).select("h", F.lit(True).alias("wide"))
    wanted = (open_cells.join(wide, "h", "left")
              .groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.collect_list(F.struct("h", "start", "windows",
                                           F.coalesce("wide", F.lit(False)).alias("wide"))).alias("cells")))

    def cut(batches):
        hasher = SpanHasher()
        for batch in batches:
            out = []
            for doc, text, cells in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "cells"))):
                for c in cells:
                    piece = text[c["start"]:c["start"] + c["windows"] + length - 1]
                    if not c["wide"]:
                        out.append((c["h"], doc, c["start"], piece, None))
                        continue
                    sums = hasher.prefix(np.frombuffer(piece, np.uint8))
                    at = np.arange(c["windows"])
                    keys = mix(hasher.spans(sums, at, at + length)).view(np.int64).tolist()
                    out += [(k, doc, c["start"] + i, piece[i:i + length], True) for i, k in enumerate(keys)]
            out.sort(key=lambda r: (r[0], r[1], r[2]))
            first = [i for i, r in enumerate(out)
                     if not (r[4] and i and out[i - 1][4] and out[i - 1][0] == r[0])]
            kept = set(first)
            gone = [r for i, r in enumerate(out) if i not in kept]
            out = [out[i] for i in first] + [(r[0], r[1], r[2], None, None) for r in gone]
            for low in range(0, len(out), 20_000):
                key, doc, start, piece, _ = zip(*out[low:low + 20_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                     pa.array(piece, pa.binary())], ["h", "doc_id", "start", "piece"])

    def compare(batches):
        hasher = SpanHasher()
        for rows in whole_groups(batches, ["h"]):
            h, doc, start = (rows.column(c).to_numpy(zero_copy_only=False)
                             for c in ("h", "doc_id", "start"))
            known = rows.column("piece").is_null().to_numpy(zero_copy_only=False)
            size = pa.compute.binary_length(rows.column("piece")).fill_null(0).to_numpy(
                zero_copy_only=False).astype(np.int64)
            data = np.frombuffer(b"".join(rows.column("piece").drop_null().to_pylist()), np.uint8)
            windows = np.maximum(size - length + 1, 0)
            cell = np.repeat(np.arange(len(h)), windows)
            inner = np.arange(len(cell)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = (np.cumsum(size) - size)[cell] + inner
            keys = mix(hasher.spans(hasher.prefix(data), at, at + length)
                       + mix(h.view(np.uint64))[cell])
            order = np.argsort(keys, kind="stable")
            again = order[1:][keys[order[1:]] == keys[order[:-1]]]
            doc_id, low, high = merge_runs(
                np.concatenate([doc[cell[again]], doc[known]]),
                np.concatenate([start[cell[again]] + inner[again], start[known]]),
                np.concatenate([start[cell[again]] + inner[again], start[known]]) + length)
            yield pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(low), pa.array(high)],
                                             ["doc_id", "start", "end"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (texts.join(wanted, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "cells")
            .mapInArrow(cut, "h bigint, doc_id bigint, start bigint, piece binary")
            .withColumn("h", F.when(F.col("piece").isNull(), F.xxhash64("doc_id", "start"))
                        .otherwise(F.col("h")))  # known repeats need no partner: spread them
            .repartition("h").sortWithinPartitions("h", "doc_id", "start")
            .mapInArrow(compare, ranges))


def repeated_ranges(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start earlier too.

    Returns ``doc_id, runs`` with an array of ``(start, end)`` for documents
    that have any. Earlier means a smaller ``doc_id``, or the same document
    and a smaller offset; matches never cross documents, and ranges may
    overlap. ``doc_id`` must be unique. Null texts are empty.
    """
    folder = new_run_dir(docs.sparkSession, "repeats")
    merged = write_table(merged_cells(indexed_cells(docs, length), length), f"{folder}/merged")
    partial = compared_windows(docs, merged.where("kind = 'open'").drop("kind"), length)
    whole = merged.where("kind = 'run'").select("doc_id", "start", F.col("windows").alias("end"))
    return (write_table(whole.unionByName(partial), f"{folder}/ranges")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs")))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every document.

    ``kept`` holds the remaining bytes, which may cut a character in two.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                text = text or b""
                start, end = (np.array([r[k] for r in runs or []], np.int64) for k in ("start", "end"))
                _, start, end = merge_runs(np.zeros(len(start), np.int64), start, end)
                edges = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((kept, len(text), len(text) - len(kept), len(start)))
            kept, size, removed, spans = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(size, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    runs = repeated_ranges(docs, length).select(F.col("doc_id").alias("_doc"), "runs")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (texts.join(runs, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "runs")
            .mapInArrow(run, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, "
                             "n_spans bigint"))


def repeat_report(docs: DataFrame, length: int = 100) -> DataFrame:
    """``remove_repeats`` with a digest in place of the remaining bytes."""
    return remove_repeats(docs, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
