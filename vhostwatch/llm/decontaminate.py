"""Find benchmark passages inside training documents.

Wu-Manber multi-pattern search over words: a shift table over blocks of two
words tells how far the search may jump, a bucket keyed by a hash of a
pattern's last words selects the test strings that can end at a position, and
a direct comparison of the words confirms each occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.llm.text import (SpanHasher, byte_table, find_words, lower_table, mix,
                                 text_slices)
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

NOT_WORD = [(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)]
TABLE_BITS = 20
LANE = 64
ITEMS_PER_BLOCK = 20_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text after lower-casing A-Z alone."""
    raw = (text or "").encode("utf-8")
    return re.findall(rb"[0-9a-z\x80-\xff]+", raw.translate(bytes(lower_table())))


def windows_of(items: list[tuple], window: int) -> dict[tuple, set[str]]:
    """Every window of consecutive item words, with the items that hold it.

    An item with fewer words than the window is one window of its own length.
    """
    found = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found[tuple(words[i:i + window])].add(None if item_id is None else str(item_id))
    return dict(found)


class PatternGroup:
    """Search tables for all patterns of one length in words."""

    def __init__(self, patterns: list[tuple], hasher: SpanHasher):
        self.size = m = len(patterns[0])
        self.patterns = patterns
        text = np.frombuffer(b"".join(b"".join(p) for p in patterns), np.uint8)
        ends = np.cumsum([len(w) for p in patterns for w in p])
        starts = np.concatenate([[0], ends[:-1]])
        hashes = hasher.words(text, starts, ends).reshape(-1, m)
        self.block = min(2, m)
        self.suffix = min(4, m)
        longest = m - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, min(longest, 255), np.uint8)
        for end in range(self.block - 1, m):
            slot = self.slots(hashes[:, end], hashes[:, end - 1] if self.block == 2 else None)
            np.minimum.at(self.shift, slot, np.uint8(min(m - 1 - end, 255)))
        keys = self.suffix_hash(hashes, np.full(len(patterns), m - 1), np.arange(len(patterns)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.members = keys[order], order

    def slots(self, last, before):
        value = last if before is None else last + mix(before)
        return (mix(value) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def suffix_hash(self, hashes, ends, rows=None):
        total = np.zeros(len(ends), np.uint64)
        for back in range(self.suffix):
            word = hashes[ends - back] if rows is None else hashes[rows, ends - back]
            total = mix(total + word)
        return total

    def search(self, hashes: np.ndarray, first_word: np.ndarray):
        """Pairs (end position, pattern) whose last words agree.

        Many lanes of ``LANE`` positions advance together, each by its own
        shift. ``first_word`` is where the row of each position begins.
        """
        n = len(hashes)
        if n < self.size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before = np.concatenate([hashes[:1], hashes[:-1]]) if self.block == 2 else None
        slots = self.slots(hashes, before)
        at = np.arange(self.size - 1, n, LANE)
        stop = np.minimum(at + LANE, n)
        found = []
        while len(at):
            jump = self.shift[slots[at]]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        ends = np.concatenate(found)
        ends = ends[ends - self.size + 1 >= first_word[ends]]
        keys = self.suffix_hash(hashes, ends)
        low = np.searchsorted(self.keys, keys, side="left")
        count = np.searchsorted(self.keys, keys, side="right") - low
        ends = np.repeat(ends, count)
        inner = np.arange(len(ends)) - np.repeat(np.cumsum(count) - count, count)
        return ends, self.members[np.repeat(low, count) + inner]


class Scanner:
    """Searches the texts of Arrow batches for the windows of one block of items."""

    def __init__(self, items: list[tuple], window: int):
        self.is_word, self.lower, self.hasher = byte_table(NOT_WORD), lower_table(), SpanHasher()
        self.patterns = windows_of(items, window)
        by_size = defaultdict(list)
        for pattern in self.patterns:
            by_size[len(pattern)].append(pattern)
        self.groups = [PatternGroup(p, self.hasher) for p in by_size.values()]

    def scan(self, batch: pa.RecordBatch):
        """Per row: number of words, runs ``(begin, end)`` of hit words, matching item ids."""
        n_words = np.zeros(batch.num_rows, np.int64)
        runs: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
        items: list[list[str]] = [[] for _ in range(batch.num_rows)]
        for first, last, data, offsets in text_slices(batch):
            data = self.lower[data]
            starts, ends, word_at = find_words(data, offsets, self.is_word)
            n_words[first:last] = np.diff(word_at)
            row = np.repeat(np.arange(last - first), np.diff(word_at))
            hashes = self.hasher.words(data, starts, ends)
            edges = np.zeros(len(starts) + 1, np.int64)
            matched = defaultdict(set)
            for group in self.groups:
                for end, k in zip(*group.search(hashes, word_at[row])):
                    begin, pattern = end - group.size + 1, group.patterns[k]
                    if all(data[starts[begin + i]:ends[begin + i]].tobytes() == word
                           for i, word in enumerate(pattern)):
                        edges[begin] += 1
                        edges[end + 1] -= 1
                        matched[row[end]] |= self.patterns[pattern]
            hit = np.cumsum(edges) > 0
            for r, ids in matched.items():
                mine = hit[word_at[r]:word_at[r + 1]]
                turns = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]])))
                runs[first + r] = list(zip(turns[::2].tolist(), turns[1::2].tolist()))
                items[first + r] = sorted(i for i in ids if i is not None)
        return n_words, runs, items


def item_blocks(benchmark: DataFrame):
    """The benchmark's items in blocks of at most ``ITEMS_PER_BLOCK``, read one at a time."""
    held = []
    for item in benchmark.select("item_id", "text").toLocalIterator():
        held.append((item["item_id"], item["text"]))
        if len(held) == ITEMS_PER_BLOCK:
            yield held
            held = []
    if held:
        yield held


def scan_block(docs: DataFrame, items: list[tuple], window: int) -> DataFrame:
    """``doc_id, n_words, runs, items``: what one block of items finds in every document."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        scanner = Scanner(shared.value, window)
        for batch in batches:
            n_words, runs, found = scanner.scan(batch)
            runs = [[{"begin": b, "end": e} for b, e in r] for r in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words),
                 pa.array(runs, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                 pa.array(found, pa.list_(pa.string()))], ["doc_id", "n_words", "runs", "items"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, runs array<struct<begin: bigint, end: bigint>>, items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items``.

    ``items`` are the benchmark ids, sorted as strings, that share a window
    of ``window`` words with the document; ``n_hit`` counts the document's
    words inside any such occurrence. A null or empty text has no words, an
    item without words matches nothing, an item without an id hits words but
    is not listed, and repeated rows of an item count once. Other columns of
    either table are ignored. An empty benchmark leaves every document clean.

    The documents are searched for one block of items at a time, so neither
    the driver nor a worker ever holds more than one block.
    """
    blocks = item_blocks(benchmark)
    found, more = scan_block(docs, next(blocks, []), window), next(blocks, None)
    if more:
        folder, paths = new_run_dir(docs.sparkSession, "contamination"), []
        found = write_table(found, f"{folder}/block-0")
        while more:
            paths.append(f"{folder}/block-{len(paths) + 1}")
            write_table(scan_block(docs, more, window).where("size(runs) > 0"), paths[-1])
            more = next(blocks, None)
        others = docs.sparkSession.read.schema(found.schema).parquet(*paths).groupBy("doc_id").agg(
            F.flatten(F.collect_set("runs")).alias("more_runs"), F.flatten(F.collect_set("items")).alias("more_items"))
        found = found.join(others, "doc_id", "left").select(
            "doc_id", "n_words", F.concat("runs", F.coalesce("more_runs", F.array())).alias("runs"),
            F.array_sort(F.array_union("items", F.coalesce("more_items", F.array()))).alias("items"))
    hit = F.expr("aggregate(array_sort(runs), struct(0L AS n, 0L AS upto), (a, r) -> struct("
                 "a.n + greatest(r.end - greatest(r.begin, a.upto), 0L) AS n, greatest(a.upto, r.end) AS upto), a -> a.n)")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "items")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``contamination`` with the item list as a count and a digest."""
    return contamination(docs, benchmark, window).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window with the benchmark, all columns kept.

    Each block of items takes out its own matches before the next one is read.
    """
    folder, blocks = new_run_dir(docs.sparkSession, "decontaminated"), item_blocks(benchmark)
    items, step = next(blocks, []), 0
    while True:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches, shared=shared):
            scanner = Scanner(shared.value, window)
            for batch in batches:
                yield batch.filter(pa.array([not r for r in scanner.scan(batch)[1]], pa.bool_()))

        docs, items = docs.mapInArrow(run, docs.schema), next(blocks, None)
        if not items:
            return docs
        docs, step = write_table(docs, f"{folder}/block-{step}"), step + 1
