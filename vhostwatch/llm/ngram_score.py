"""Score documents with a stupid-backoff language model of the whole corpus.

Texts become token ids of a public vocabulary once, so an n-gram is one 64-bit
key and the table of single tokens has a fixed size. N-grams are dealt to hash
ranges by their last two tokens: there an n-gram meets all the shorter ones it
backs off to. The number of ranges grows with the text. The n-grams of all
documents meet the table in their own range only, and the scores are summed per
document.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.llm.text import text_slices
from vhostwatch.llm.tokens import WordTokenizer, tokenizer_file
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

GROUP_BYTES = 24 << 20
SLICE_BYTES = 2 << 20
MIN_RANGES = 32
FLUSH = 4_000_000


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers compressed, all lowest bytes first; the length stands before them."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: pa.Scalar | bytes) -> np.ndarray:
    data = data.as_py() if isinstance(data, pa.Scalar) else data
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def token_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs, n, tokens``: per slice of texts, document ids, tokens per document, and all token ids."""
    def run(batches):
        words = WordTokenizer(tokenizer)
        for batch in batches:
            column = batch.column("text").fill_null("")
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, last, _, _ in text_slices(batch, max_bytes=SLICE_BYTES):
                tokens = words.encode(column.slice(first, last - first).to_pylist())
                flat = np.frombuffer(b"".join(tokens), "<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pack(x)]) for x in (ids[first:last], np.array([len(t) // 4 for t in tokens]), flat)],
                    ["docs", "n", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "docs binary, n binary, tokens binary")


def ngrams(batches, vocabulary: int, order: int):
    """Per slice of texts: document ids, n-grams per document, and all their keys.

    A key holds the last ``order`` tokens up to each token as digits, the
    latest lowest. Before a text stand start marks, the id just above the
    vocabulary.
    """
    base = vocabulary + 1
    for batch in batches:
        for ids, count, flat in zip(*(batch.column(c) for c in ("docs", "n", "tokens"))):
            ids, count, flat = unpack(ids), unpack(count), unpack(flat)
            place = np.arange(len(flat)) - np.repeat(np.cumsum(count) - count, count)
            keys = flat.copy()
            for k in range(1, order):
                before = np.roll(flat, k)
                before[place < k] = vocabulary
                keys += before * base ** k
            yield ids, count, keys


def by_shard(keys: np.ndarray, base: int, shards: int):
    """Order of ``keys`` by the shard of their last two tokens, and where each shard begins."""
    pairs = (keys % base ** 2).astype(np.uint64)
    shard = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(shards)
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def count_ranges(text_bytes: int) -> int:
    """In how many hash ranges n-grams are counted and scored: in proportion to the text."""
    return max(MIN_RANGES, text_bytes // GROUP_BYTES + 1)


def summed(keys: np.ndarray, counts: np.ndarray):
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def count_table(tokens: DataFrame, vocabulary: int, order: int, min_count: int, shards: int) -> DataFrame:
    """``shard, size, keys, counts``: one row per shard and n-gram size, keys ascending.

    Single tokens are all there, with the number of texts as the count of the
    start mark; longer n-grams if they occur at least ``min_count`` times.
    Keys are stored as steps from one to the next.
    """
    base = vocabulary + 1

    def partial(batches):
        held, size = [], 0

        def flush():
            keys, counts = summed(*(np.concatenate(x) for x in zip(*held)))
            by, at = by_shard(keys, base, shards)
            for s in range(shards):
                some = by[at[s]:at[s + 1]]
                if len(some):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s], pa.int32()), pa.array([pack(np.diff(keys[some], prepend=0))]),
                         pa.array([pack(counts[some])])], ["shard", "keys", "counts"])

        for _, _, keys in ngrams(batches, vocabulary, order):
            held.append(np.unique(keys, return_counts=True))
            size += len(held[-1][0])
            if size > FLUSH:
                yield from flush()
                held, size = [], 0
        if size:
            yield from flush()

    def total(rows: pa.Table) -> pa.Table:
        keys, counts = summed(np.concatenate([np.cumsum(unpack(x)) for x in rows.column("keys")]),
                              np.concatenate([unpack(x) for x in rows.column("counts")]))
        found = []
        for size in range(order, 1, -1):
            if size < order:
                keys, counts = summed(keys % base ** size, counts)
            found.append((size, keys[counts >= min_count], counts[counts >= min_count]))
        texts = counts[keys // base == vocabulary].sum()
        keys, counts = summed(keys % base, counts)
        found.append((1, np.append(keys, vocabulary), np.append(counts, texts)))
        return pa.table({"shard": pa.array([rows.column("shard")[0].as_py()] * order, pa.int32()),
                         "size": pa.array([x[0] for x in found], pa.int32()),
                         "keys": [pack(np.diff(x[1], prepend=0)) for x in found],
                         "counts": [pack(x[2]) for x in found]})

    return (tokens.mapInArrow(partial, "shard int, keys binary, counts binary")
            .groupBy("shard").applyInArrow(total, "shard int, size int, keys binary, counts binary"))


def single_counts(table: DataFrame, vocabulary: int) -> np.ndarray:
    """Occurrences of every token, and last the number of texts."""
    total = np.zeros(vocabulary + 1, np.int64)
    for row in table.where("size = 1").select("keys", "counts").toLocalIterator():
        total[np.cumsum(unpack(row["keys"]))] += unpack(row["counts"])
    return total


def value_table(table: DataFrame, single, vocabulary: int, ranges: int) -> DataFrame:
    """``shard, size, keys, logs``: ``ln(count(n-gram) / count(n-gram without its last token))``.

    The shorter n-gram may lie in another of the table's ranges, so the longer
    ones visit it there before they go to the shard that scores with them.
    """
    base = vocabulary + 1

    def ask(batches):
        held, n = defaultdict(list), 0

        def flush():
            for size, some in held.items():
                keys, counts = (np.concatenate(x) for x in zip(*some))
                by, at = by_shard(keys // base, base, ranges)
                for r in np.flatnonzero(np.diff(at)):
                    some = by[at[r]:at[r + 1]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r], pa.int32()), pa.array([size], pa.int32()),
                         pa.array([pack(np.diff(keys[some], prepend=0))]), pa.array([pack(counts[some])])],
                        ["at", "size", "keys", "counts"])

        for batch in batches:
            for size, keys, counts in zip(*(batch.column(c) for c in ("size", "keys", "counts"))):
                held[size.as_py()].append((np.cumsum(unpack(keys)), unpack(counts)))
                n += len(held[size.as_py()][-1][0])
                if n > FLUSH:
                    yield from flush()
                    held, n = defaultdict(list), 0
        yield from flush()

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        known = {size.as_py(): (np.cumsum(unpack(keys)), np.append(unpack(counts), 0)) for size, keys, counts in
                 zip(*(table.column(c) for c in ("size", "keys", "counts")))}
        parts, found = defaultdict(list), []
        for size, keys, counts in zip(*(asked.column(c) for c in ("size", "keys", "counts"))):
            parts[size.as_py()].append((np.cumsum(unpack(keys)), unpack(counts)))
        for size, some in parts.items():
            keys, counts = summed(*(np.concatenate(x) for x in zip(*some)))
            before = keys // base
            if size == 2:
                n = single.value[before]
            else:
                shorter, times = known.get(size - 1, (np.zeros(0, np.int64), np.zeros(1, np.int64)))
                n = np.where(before % base == vocabulary, single.value[vocabulary],
                             times[np.searchsorted(shorter, before)])
            logs = np.log(counts / n).astype("<f8")
            by, at = by_shard(keys, base, ranges)
            found += [(s, size, pack(np.diff(keys[by[at[s]:at[s + 1]]], prepend=0)),
                       logs[by[at[s]:at[s + 1]]].tobytes()) for s in np.flatnonzero(np.diff(at))]
        kinds = {"shard": pa.int32(), "size": pa.int32(), "keys": pa.binary(), "logs": pa.binary()}
        return pa.table({c: pa.array([x[i] for x in found], kind) for i, (c, kind) in enumerate(kinds.items())})

    longer = table.where("size > 1")
    asked = longer.mapInArrow(ask, "at int, size int, keys binary, counts binary")
    return asked.groupBy("at").cogroup(longer.groupBy("shard")).applyInArrow(
        answer, "shard int, size int, keys binary, logs binary")


def score_documents(docs: DataFrame, tokenizer: str | None = None, backoff: float = 0.4,
                    min_count: int = 2, order: int = 3) -> DataFrame:
    """``doc_id, n_tokens, log_score, mean_log_score`` for every document.

    Each token adds ``ln(count(n-gram) / count(n-gram without the token))`` for
    the longest n-gram of up to ``order`` tokens ending there that the corpus
    holds at least ``min_count`` times, plus ``ln(backoff)`` for every token
    that it is shorter than ``order``; a single token counts as its share of
    all tokens. An n-gram seen once is only in the scored document itself.
    Texts follow start marks. Counts cover the whole table. A text without
    tokens scores 0, with a null mean. Repeated rows are counted as often as
    they occur, and each is scored like one document.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    vocabulary = WordTokenizer(tokenizer).vocabulary
    base = vocabulary + 1
    if order < 2 or base ** order >= 1 << 63:
        raise ValueError(f"order {order} is below 2 or too long for 64-bit keys of {vocabulary} tokens")
    folder = new_run_dir(docs.sparkSession, "ngrams")
    size = docs.agg(F.sum(F.octet_length("text")), F.count("text")).first()
    ranges = count_ranges(size[0] or 0)
    texts = write_table(token_table(docs, tokenizer), f"{folder}/tokens")
    table = write_table(count_table(texts, vocabulary, order, min_count, ranges), f"{folder}/counts")
    single = single_counts(table, vocabulary)
    tokens = int(single[:-1].sum())
    starts = docs.sparkSession.sparkContext.broadcast(single)
    values = write_table(value_table(table, starts, vocabulary, ranges), f"{folder}/values")

    def explode(batches):
        for ids, count, keys in ngrams(batches, vocabulary, order):
            owner = np.repeat(np.arange(len(ids)), count)
            by, at = by_shard(keys, base, ranges)
            for s in np.flatnonzero(np.diff(at)):
                some = by[at[s]:at[s + 1]]
                mine, rows = np.unique(owner[some], return_inverse=True)
                pairs, heads = keys[some] % base ** 2, keys[some] // base ** 2
                near = np.argsort(pairs * base ** (order - 2) + heads)  # neighbours alike compress well
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s], pa.int32()), pa.array([pack(ids[mine])]), pa.array([pack(rows[near])]),
                     pa.array([pack(np.diff(pairs[near], prepend=0))]), pa.array([pack(heads[near])])],
                    ["shard", "docs", "owners", "pairs", "heads"])

    def score(rows: pa.Table, table: pa.Table) -> pa.Table:
        parts = defaultdict(list)
        for size, keys, logs in zip(*(table.column(c) for c in ("size", "keys", "logs"))):
            parts[size.as_py()].append((np.cumsum(unpack(keys)), np.frombuffer(logs.as_py(), "<f8")))
        known = []
        for size in sorted(parts):
            keys, logs = (np.concatenate(x) for x in zip(*parts[size]))
            by = np.argsort(keys)
            known.append((size, np.append(keys[by], -1), logs[by] + (order - size) * np.log(backoff)))
        with np.errstate(divide="ignore"):
            alone = np.log(starts.value / tokens) + (order - 1) * np.log(backoff)
        ids, n, total = [], [], []
        for doc, owner, pairs, heads in zip(*(rows.column(c) for c in ("docs", "owners", "pairs", "heads"))):
            doc, owner, keys = unpack(doc), unpack(owner), unpack(heads) * base ** 2 + np.cumsum(unpack(pairs))
            if len(keys):
                own = alone[keys % base]
                left = np.arange(len(keys))  # an n-gram can only be known if the shorter one is
                for size, some, logs in known:
                    ends = keys[left] % base ** size
                    at = np.searchsorted(some[:-1], ends)
                    hit = some[at] == ends
                    left = left[hit]
                    own[left] = logs[at[hit]]
                count = np.bincount(owner, minlength=len(doc))
                ids.append(doc[count > 0])
                n.append(count[count > 0])
                total.append(np.bincount(owner, own, minlength=len(doc))[count > 0])
        none = [np.zeros(0, np.int64)]
        return pa.table({"doc_id": np.concatenate(ids or none), "n": np.concatenate(n or none),
                         "total": np.concatenate(total or [np.zeros(0)])})

    exploded = texts.mapInArrow(explode, "shard int, docs binary, owners binary, pairs binary, heads binary")
    parts = exploded.groupBy("shard").cogroup(values.groupBy("shard")).applyInArrow(
        score, "doc_id bigint, n bigint, total double")
    sums = parts.groupBy(F.col("doc_id").alias("_doc")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    copies = docs.groupBy(F.col("doc_id").alias("_doc")).agg(F.count("*").alias("copies"))
    sums = sums.join(copies, "_doc").select("_doc", F.expr("n div copies").alias("n"),
                                            (F.col("total") / F.col("copies")).alias("total"))
    return docs.select("doc_id").join(sums, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).alias("n_tokens"),
        F.coalesce("total", F.lit(0.0)).alias("log_score"), (F.col("total") / F.col("n")).alias("mean_log_score"))
