"""Packing, scoring, chat format and vector search, on small made-up tables."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vhostwatch.llm import chat_format, neighbours, ngram_score, packing
from vhostwatch.llm.tokens import WordTokenizer, tokenizer_file

FILE = tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = "The cat's RUN été ß 42 -- don't, naïve 中文 Σ x² end.".split()
    found = [None, "", " \n", "word " * 9000] + [" ".join(rng.choices(words, k=rng.randint(1, 1500))) for _ in range(80)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 5, 6) for i, t in texts.items()],
                                 "doc_id long, text string, block int, n int").repartition(3)


def ids_of(text) -> list[int]:
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_the_tokenizers():
    rng = random.Random(1)
    parts = ["a", "B", "'s", "'", "É", "ß", "µ", "²", "1", "_", "\xa0", "\x85", "\x1c", "Σ", "é", "\n", " ", "<"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["a<|endoftext|> B", "<|startoftext|>", "x <|EndOfText|> y", "<|endoftext |>é"]
    want = [np.array(e.ids, "<u4").tobytes()
            for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
    assert WordTokenizer(FILE).encode(texts) == want


def test_packing_loses_nothing_and_fills_sequences(docs, texts):
    rows = packing.pack(docs).collect()
    per_doc, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        per_doc[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = ids_of(text) + [1]
        assert sorted(per_doc[i]) == [
            (k, at, len(ids[at:at + 4096]), zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes()))
            for k, at in enumerate(range(0, len(ids), 4096))]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 4096) + 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_crossover_keeps_every_piece_in_a_valid_sequence():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 100, 300)
    a, b = (packing.best_fit(lengths, rng.permutation(300), np.full(300, -1), 100) for _ in range(2))
    for _ in range(20):
        a = packing.crossover(a, b, lengths, 100, rng)
        assert a.min() == 0 and np.bincount(a, lengths).max() <= 100


def test_count_ranges_grow_with_the_text():
    for size in (0, 10 ** 9, 10 ** 11, 10 ** 13):
        assert ngram_score.count_ranges(size) * ngram_score.GROUP_BYTES >= size


@pytest.mark.parametrize("order, group_bytes", [(2, ngram_score.GROUP_BYTES), (3, ngram_score.GROUP_BYTES),
                                                (4, ngram_score.GROUP_BYTES), (3, 4000)])
def test_scores_equal_plain_stupid_backoff(docs, texts, order, group_bytes, monkeypatch):
    monkeypatch.setattr(ngram_score, "GROUP_BYTES", group_bytes)
    ids = {i: ids_of(t) for i, t in texts.items()}
    marked = {i: (-1,) * (order - 1) + tuple(x) for i, x in ids.items()}
    seen = Counter(x[i - k:i] for x in marked.values() for i in range(order, len(x) + 1) for k in range(1, order + 1))
    starts, total = sum(map(bool, ids.values())), sum(map(len, ids.values()))

    def log_share(gram):
        if len(gram) == 1:
            return math.log(seen[gram] / total)
        if seen[gram] >= 2:
            return math.log(seen[gram] / (starts if gram[-2] == -1 else seen[gram[:-1]]))
        return math.log(0.4) + log_share(gram[1:])

    for r in ngram_score.score_documents(docs, order=order).collect():
        x = marked[r.doc_id]
        want = sum(log_share(x[i - order:i]) for i in range(order, len(x) + 1))
        assert r.n_tokens == len(ids[r.doc_id]) and math.isclose(r.log_score, want, rel_tol=1e-9, abs_tol=1e-9)
    assert ngram_score.score_documents(docs.limit(0), order=order).count() == 0


def test_repeated_rows_score_like_one(spark):
    lines = [(1, "a b c"), (2, "a b c d"), (2, "a b c d"), (3, None)]
    rows = ngram_score.score_documents(spark.createDataFrame(lines, "doc_id long, text string"), min_count=1).collect()
    found = sorted((r.doc_id, r.n_tokens) for r in rows)
    assert found == [(1, 3), (2, 4), (2, 4), (3, 0)]
    c_d = 2 * math.log(1.0) + math.log(2 / 3)  # all texts start with a b c, two of three go on
    assert all(math.isclose(r.log_score, c_d, abs_tol=1e-9) for r in rows if r.doc_id == 2)


def test_word_order_beyond_pairs_counts(spark):
    lines = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    score = {r.doc_id: r.log_score for r in ngram_score.score_documents(docs).collect()}
    assert score[4] < score[0] and score[4] < score[2]


def test_chat_text_reads_back_exactly(spark):
    """Made-up turns full of control strings, escapes, line breaks and nulls."""
    rng = random.Random(2)
    parts = ["a", "\\", "\n", "<", "|", "<|im_end|>", "<|im_start|>", "n", "é"]
    mess = lambda: "".join(rng.choices(parts, k=rng.randint(0, 7)))
    for _ in range(3000):
        role, text = mess(), mess()
        formatted, begin = chat_format.render(role, text)
        assert chat_format.parse(formatted * 2) == [(role, text)] * 2
        assert "<|" not in formatted[begin:-len(chat_format.END) - 1]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice([mess(), None]), 1)
            for c in range(20) for t in range(rng.randint(1, 6))] + [(99, None, "assistant", "x", 1)] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in chat_format.format_report(table.repartition(4)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == (
            len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.format_report(table.limit(0)).count() == 0


def test_vector_search_recall_and_scores(spark, monkeypatch):
    """Vectors of different lengths, many copies of one, and unusable rows."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    rng = np.random.default_rng(5)
    v = rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, (2000, 1))
    v[rng.random(2000) < 0.3] = v[7]
    rows = [(i, [float(x) for x in r], 1) for i, r in enumerate(v)]
    rows += [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [None] + [1.0] * 15, 1), (5060, [float("nan")] * 16, 1), (5080, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard int").repartition(4)
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(table).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert got.keys() == set(range(0, 2000, 20))
    hits = 0
    for q, found in got.items():
        score = (v * v[q]).sum(axis=1)
        want = np.lexsort((np.arange(2000), -score))
        want = want[want != q][:20]
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21)) and q not in {i for _, i, _ in found}
        assert all(math.isclose(s, score[i], rel_tol=1e-12) for _, i, s in found)
        assert found == sorted(found, key=lambda x: (-x[2], x[1]))
        hits += len({i for _, i, _ in found} & set(want.tolist()))
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest_neighbours(table.limit(0)).count() == 0
    assert neighbours.nearest_neighbours(table.where("vec_id = 0")).count() == 0


def test_equal_scores_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(8)
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [0.5, *(rng.permutation([3.0, float(i)]) / 64).tolist()]) for i in range(1, 61)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=100)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == list(range(1, 21))
