"""Pack tokenised documents into as few training sequences as possible.

A grouping genetic algorithm packs blocks of pieces: crossover injects whole
well-filled sequences of one solution into another, drops the sequences that
now hold repeats, and places the displaced pieces by best fit. Every block is
solved on several islands, each a Spark task of its own, which pass their
elites on between rounds.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.llm.text import text_slices
from vhostwatch.llm.tokens import WordTokenizer, tokenizer_file
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

PIECES_PER_BLOCK = 20_000
MEMBERS = 3
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
STATE = "block long, island int, fitness double, lengths binary, bins binary"


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Token pieces of every document: only longer ones are cut, at ``capacity``.

    A document's ids end with ``end_id``; a null or empty text is that id alone.
    """
    def run(batches):
        words, end, step = WordTokenizer(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            column = batch.column("text").fill_null("")
            ids = batch.column("doc_id").to_pylist()
            for first, last, _, _ in text_slices(batch):
                rows = []
                for doc, tokens in zip(ids[first:last],
                                       words.encode(column.slice(first, last - first).to_pylist())):
                    tokens += end
                    for k, at in enumerate(range(0, len(tokens), step)):
                        part = tokens[at:at + step]
                        rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
                doc, k, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(k, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Place ``items``, in order, where the least room is left; ``bins`` is -1 for them."""
    placed = bins >= 0
    n_bins = int(bins.max(initial=-1)) + 1
    room = capacity - np.bincount(bins[placed], lengths[placed], minlength=n_bins).astype(np.int64)
    free = sorted((int(r) << 32) | b for b, r in enumerate(room) if r > 0)
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        at = bisect_left(free, length << 32)
        if at < len(free):
            left, where = divmod(free.pop(at), 1 << 32)
        else:
            left, where, n_bins = capacity, n_bins, n_bins + 1
        bins[item] = where
        if left > length:
            insort(free, ((left - length) << 32) | where)
    return bins


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Fewer sequences first; among equals, fuller ones."""
    if not len(bins):
        return 0.0
    fill = np.bincount(bins, lengths) / capacity
    return float((fill ** 2).mean() - len(fill))


def crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng) -> np.ndarray:
    """Solution ``a`` with some of the best-filled sequences of ``b``."""
    fill = np.bincount(b, lengths)
    good = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    given = np.zeros(len(fill), bool)
    given[good[rng.random(len(good)) < 0.5]] = True
    taken = given[b]
    broken = np.zeros(int(a.max()) + 1, bool)
    broken[a[taken]] = True
    loose = np.flatnonzero(broken[a] & ~taken)
    child = np.where(taken, b + len(broken), a)
    child[loose] = -1
    keep = child >= 0
    child[keep] = np.unique(child[keep], return_inverse=True)[1]
    return best_fit(lengths, loose[np.argsort(-lengths[loose], kind="stable")], child, capacity)


def state(block, island, lengths, solutions, capacity):
    return pd.DataFrame([(block, island, fitness(lengths, s, capacity), lengths.astype("<i4").tobytes(),
                          s.astype("<i4").tobytes()) for s in solutions],
                        columns=["block", "island", "fitness", "lengths", "bins"])


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, islands: int = 2,
         rounds: int = 2) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Pieces lie in their sequence without gaps from offset 0. ``tokenizer`` is
    a tokenizer file (default: the 49k word vocabulary in ``TOKENIZER_DIR``).
    Null texts are packed as empty ones; an empty table gives no rows. Blocks
    hold about ``PIECES_PER_BLOCK`` pieces at random, whatever their document.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    folder = new_run_dir(docs.sparkSession, "packing")
    parts = write_table(pieces(docs, tokenizer, capacity), f"{folder}/pieces")
    blocks = parts.count() // PIECES_PER_BLOCK + 1
    parts = parts.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))

    def order(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["length", "doc_id", "piece", "ids_crc32"],
                                ascending=[False, True, True, True], ignore_index=True)

    def seed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = order(rows)["length"].to_numpy()
        out = []
        for island in range(islands):
            rng, solutions = np.random.default_rng([island, int(key[0])]), []
            for member in range(MEMBERS):
                noise = rng.random(len(lengths)) * capacity * 0.05 * (member + island > 0)
                items = np.argsort(-(lengths + noise), kind="stable")
                solutions.append(best_fit(lengths, items, np.full(len(lengths), -1), capacity))
            out.append(state(key[0], island, lengths, solutions, capacity))
        return pd.concat(out)

    def evolve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, island = int(key[0]), int(key[1])
        rng = np.random.default_rng([block, island, len(rows)])
        rows = rows.sort_values(["fitness", "bins"], ascending=False)
        lengths = np.frombuffer(rows["lengths"].iloc[0], "<i4").astype(np.int64)
        members = [np.frombuffer(b, "<i4").astype(np.int64) for b in rows["bins"]]
        for _ in range(MEMBERS):
            a, b = rng.permutation(len(members))[:2] if len(members) > 1 else (0, 0)
            members.append(crossover(members[a], members[b], lengths, capacity, rng))
        members.sort(key=lambda s: -fitness(lengths, s, capacity))
        own = state(block, island, lengths, members[:MEMBERS], capacity)
        elite = state(block, (island + 1) % islands, lengths, members[:1], capacity)
        return pd.concat([own, elite]) if islands > 1 else own

    def place(key: tuple, rows: pd.DataFrame, solved: pd.DataFrame) -> pd.DataFrame:
        rows = order(rows)
        best = solved.sort_values(["fitness", "bins"], ascending=False)["bins"].iloc[0]
        rows["sequence_id"] = np.frombuffer(best, "<i4").astype(np.int64) + (int(key[0]) << 32)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="block")

    population = parts.groupBy("block").applyInPandas(seed, STATE)
    for _ in range(rounds):
        population = population.groupBy("block", "island").applyInPandas(evolve, STATE)
    population = write_table(population, f"{folder}/population")
    return parts.groupBy("block").cogroup(population.groupBy("block")).applyInPandas(
        place, PIECES + ", sequence_id bigint, offset bigint")
