"""Language identification with interpolated Kneser-Ney character models.

One model per language is fitted on a bounded sample of labelled texts. The
models are merged into sorted hash arrays: for every n-gram that any language
has seen, one row of log-probabilities, one per language. A text goes to the
language with the lowest cross-entropy per character, and is rejected when
even that is far above what labelled texts of the language need.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vhostwatch.llm.text import text_slices

ORDER = 4
SAMPLE_PER_LANGUAGE = 600
SPARE = 8  # texts looked at for each one wanted, as hashes don't fall evenly
UNSEEN = 1 / 1000
SPACE = 32
STEP = 0x9E3779B97F4A7C15


def fold_table() -> np.ndarray:
    """Code point to symbol: letters in lower case, everything else a space."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else SPACE
                     for i in range(0x30000)], np.uint32)


def symbols(texts: list[str], fold: np.ndarray):
    """Symbols of all texts, each after ``ORDER - 1`` spaces, and where each text begins.

    Runs of other characters become one space. The positions returned are
    those to be predicted, so a text's score never depends on its neighbours.
    """
    lead = " " * (ORDER - 1)
    codes = np.frombuffer((lead + lead.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = fold[np.minimum(codes, len(fold) - 1)]
    size = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(size + ORDER - 1) - size
    own = np.ones(len(codes), bool)
    own[(begin[:, None] - np.arange(1, ORDER)).ravel()] = False
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE) | ~own[1:]
    place = np.concatenate([[0], np.cumsum(keep & own)])
    end = np.minimum(begin + size, len(codes))
    return codes[keep], own[keep], np.append(place[begin], place[end[-1]] if len(end) else 0)


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 0..ORDER the hash of the n symbols that end at each position."""
    out = [np.zeros(len(codes), np.uint64)]
    power = 1
    for n in range(1, ORDER + 1):
        step = out[-1].copy()
        step[n - 1:] += (codes[:len(codes) - n + 1].astype(np.uint64) + np.uint64(1)) * np.uint64(power)
        out.append(step)
        power = power * STEP % (1 << 64)
    return out


def fit(texts: list[str]) -> dict:
    """Kneser-Ney probabilities of one language, per order: keys, contexts and values."""
    codes, own, _ = symbols(texts, fold_table())
    hashes, at = gram_hashes(codes), np.flatnonzero(own)
    seen = []
    for n in range(1, ORDER + 1):
        keys, first, count = np.unique(hashes[n][at], return_index=True, return_counts=True)
        spot = at[first]
        context = hashes[n - 1][spot - 1] if n > 1 else np.zeros(len(keys), np.uint64)
        seen.append([keys, context, hashes[n - 1][spot], count])
    for n in range(1, ORDER):  # lower orders count distinct left neighbours instead
        keys, count = np.unique(seen[n][2], return_counts=True)
        slot = np.searchsorted(keys, seen[n - 1][0])
        slot[slot == len(keys)] = 0
        seen[n - 1][3] = np.where(keys[slot] == seen[n - 1][0], count[slot], 1)
    model, lower_keys, lower = {}, np.zeros(1, np.uint64), np.array([UNSEEN])
    for n, (keys, context, suffix, count) in enumerate(seen, 1):
        ones, twos = (count == 1).sum(), (count == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        contexts, which = np.unique(context, return_inverse=True)
        total = np.bincount(which, count)
        weight = discount * np.bincount(which) / total
        value = (count - discount) / total[which] + weight[which] * lower[
            np.searchsorted(lower_keys, suffix)]
        model[n] = {"keys": keys, "context": context, "suffix": suffix, "value": np.log2(value),
                    "contexts": contexts, "weight": np.log2(weight)}
        lower_keys, lower = keys, value
    return model


class LanguageModels:
    """All languages' models in shared sorted hash arrays."""

    def __init__(self, languages: list[str], models: list[dict]):
        self.languages, self.tables, self.weights = languages, {}, {}
        for n in range(1, ORDER + 1):
            contexts = np.unique(np.concatenate([m[n]["contexts"] for m in models]))
            weight = np.zeros((len(contexts), len(models)), np.float32)
            for k, m in enumerate(models):
                weight[np.searchsorted(contexts, m[n]["contexts"]), k] = m[n]["weight"]
            self.weights[n] = contexts, weight
            keys, first = np.unique(np.concatenate([m[n]["keys"] for m in models]), return_index=True)
            context, suffix = (np.concatenate([m[n][c] for m in models])[first]
                               for c in ("context", "suffix"))
            value = self.backed_off(n, context, lambda rows: (
                self.lookup(n - 1, suffix[rows], None)))
            for k, m in enumerate(models):
                value[np.searchsorted(keys, m[n]["keys"]), k] = m[n]["value"]
            self.tables[n] = keys, value

    def backed_off(self, n, context, lower):
        value = lower(np.arange(len(context)))
        contexts, weight = self.weights[n]
        slot = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        found = contexts[slot] == context
        value[found] += weight[slot[found]]
        return value

    def lookup(self, n: int, keys: np.ndarray, at, hashes=None) -> np.ndarray:
        """Log-probabilities per language of the n-grams that end at ``at``."""
        if n == 0:
            return np.full((len(keys), len(self.languages)), np.log2(UNSEEN), np.float32)
        known, table = self.tables[n]
        slot = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        value = table[slot]
        missing = np.flatnonzero(known[slot] != keys)
        if len(missing):
            spot = at[missing]
            value[missing] = self.backed_off(n, hashes[n - 1][spot - 1] if n > 1 else np.zeros(
                len(spot), np.uint64), lambda rows: self.lookup(
                    n - 1, hashes[n - 1][spot[rows]], spot[rows], hashes))
        return value

    def cross_entropy(self, texts: list[str], fold: np.ndarray):
        """Bits per symbol of every text under every language, and its symbols."""
        codes, own, begin = symbols(texts, fold)
        at, hashes = np.flatnonzero(own), gram_hashes(codes)
        size = np.diff(begin)
        total = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(size)
        if len(full):
            value = self.lookup(ORDER, hashes[ORDER][at], at, hashes)
            total[full] = np.add.reduceat(value, begin[:-1][full], axis=0, dtype=np.float64)
        return -total / np.maximum(size, 1)[:, None], size


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE):
    """Fit all languages of ``labelled(doc_id, text, lang)``; None without usable rows.

    At most ``per_language`` texts of each language are read, chosen by a hash
    of their id; every fifth of them only calibrates the language's own limit
    of rejection.
    """
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "text", "lang")
    counts = usable.groupBy("lang").count().collect()
    if not counts:
        return None
    # Low hashes alone can be among the first; the rest never leaves its task.
    reach = F.create_map(*[F.lit(x) for r in counts
                           for x in (r["lang"], SPARE * per_language / r["count"])])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    sample = (usable.where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= reach[F.col("lang")])
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("nth")
        held = (rows["nth"] % 5 == 0).to_numpy()
        return pd.DataFrame({"lang": [key[0]],
                             "model": [pickle.dumps(fit(rows["text"][~held].tolist()))],
                             "held": [rows["text"][held].tolist()]})

    fitted = sorted(sample.groupBy("lang").applyInPandas(
        run, "lang string, model binary, held array<string>").collect(), key=lambda r: r["lang"])
    if not fitted:
        return None
    models = LanguageModels([r["lang"] for r in fitted], [pickle.loads(r["model"]) for r in fitted])
    fold, models.limit = fold_table(), np.ones(len(fitted))
    for k, r in enumerate(fitted):
        if r["held"]:
            bits, size = models.cross_entropy(r["held"], fold)
            models.limit[k] += max(0.0, float((bits[:, k] - slack(size)).max()))
    return models


def slack(size: np.ndarray) -> np.ndarray:
    """Bits per symbol that a short text may need beyond a long one."""
    return 12 / np.sqrt(np.maximum(size, 1))


def identify(docs: DataFrame, models) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every document.

    A null text or one without a letter is ``und`` with score 0 and rejected,
    as is everything when there are no models. ``score`` is the chosen
    language's share of the likelihood over at most 64 symbols. Other texts
    always get a learned language; ``rejected`` marks those that no language
    explains. Whole texts are read; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(models))

    def run(batches):
        fold, known = fold_table(), pickle.loads(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *predict(batch, known, fold)],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, rejected boolean")


def predict(batch: pa.RecordBatch, known, fold: np.ndarray) -> list[pa.Array]:
    names, scores, rejected = [], [], []
    column = batch.column("text").fill_null("")
    for first, last, _, _ in text_slices(batch):
        texts = column.slice(first, last - first).to_pylist()
        if known is None:
            bits, size = np.zeros((len(texts), 1)), np.zeros(len(texts))
        else:
            bits, size = known.cross_entropy(texts, fold)
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        share = 1 / np.exp2((least[:, None] - bits) * np.minimum(size, 64)[:, None]).sum(axis=1)
        letters = np.array([known is not None and any(map(str.isalpha, t)) for t in texts], bool)
        names += [known.languages[b] if ok else "und" for b, ok in zip(best, letters)]
        scores.append(np.where(letters, share, 0.0))
        rejected.append(~letters | (least - slack(size) > (known.limit[best] if known else 0)))
    return [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)])),
            pa.array(np.concatenate(rejected or [np.zeros(0, bool)]))]


def is_held_out(doc_id: str = "doc_id"):
    """A third of all documents, by a checksum of the id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def language_report(docs: DataFrame) -> DataFrame:
    """Predict every document's language from models of the documents not held out."""
    found = identify(docs, train(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")


def drop_unidentified(docs: DataFrame, models) -> DataFrame:
    """The documents whose language is known, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(models))

    def run(batches):
        fold, known = fold_table(), pickle.loads(shared.value)
        for batch in batches:
            yield batch.filter(pa.compute.invert(predict(batch, known, fold)[2]))

    return docs.mapInArrow(run, docs.schema)
