"""Whitening, vector codes and quality rules, on small made-up tables."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from vhostwatch.llm import quality_rules, vector_codes, whitening


@pytest.fixture(scope="module")
def vectors():
    """Vectors with hot copies, near-equal variances and unusable rows."""
    rng = np.random.default_rng(4)
    v = rng.normal(size=(900, 32)) * np.concatenate([[1.0, 1.0, 0.9, 0.5], np.full(28, 0.1)])
    v[rng.random(900) < 0.3] = v[5]
    rows = [(i + 40, [float(c) for c in r], i % 3 or None, 1) for i, r in enumerate(v)]
    rows += [(1, None, 1, 1), (2, [None] * 32, 1, 1), (3, [float("nan")] * 32, 1, 1),
             (4, [float("inf")] + [0.0] * 31, 1, 1), (41, rows[1][1], 1, 1)]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int, x int").repartition(4)


def integers(vectors):
    return [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label, _ in vectors if i >= 40]


def test_eigenvectors_equal_a_library_solver():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 30):
        q = np.linalg.qr(rng.normal(size=(n, n)))[0]
        for values in (np.arange(n) + 1.0, np.ones(n), np.r_[np.zeros(n - 1), 5.0], np.r_[np.ones(n - 1), 1 + 1e-13]):
            a = q @ np.diag(values) @ q.T
            k = min(n, 4)
            found, v = whitening.leading_components((a + a.T) / 2, k)
            assert np.allclose(found, np.sort(values)[::-1][:k], atol=1e-12)
            assert np.allclose(v.T @ v, np.eye(k), atol=1e-12) and np.allclose(a @ v, v * found, atol=1e-11)


def test_whitened_components_equal_plain_arithmetic(table, vectors):
    kept = integers(vectors)
    x = np.unique([v for _, v, _ in kept], axis=0)
    total, n = x.sum(axis=0), len(x)
    cov = np.cov(x.T, bias=True)
    values, components = np.linalg.eigh(cov)
    rows = whitening.whitened_components(table).collect()
    assert Counter(r.vec_id for r in rows) == Counter({i: 4 * c for i, c in Counter(i for i, _, _ in kept).items()})
    own = {i: v for i, v, _ in kept}
    signs = {}
    for r in rows:
        v, e = own[r.vec_id], values[-r.component]
        y = (v - total / n) @ components[:, -r.component] / np.sqrt(e)
        sign = signs.setdefault(r.component, np.sign(y * r.whitened))
        assert abs(r.whitened - sign * y) < 1e-7 and r.n == n
        assert int(r.deviation) == int(((n * v - total) ** 2).sum())
        assert abs(r.explained / (e / np.trace(cov)) - 1) < 1e-9 and r.identity_error < 1e-9


def test_whitening_without_variance(table):
    assert whitening.whitened_components(table.limit(0)).count() == 0
    alone = whitening.whitened_components(table.where("vec_id = 45")).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in alone] == [(1, 0, None)] * 4


def test_codes_equal_plain_clustering(table, vectors):
    parts, entries = 8, 16
    kept = integers(vectors)
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    first = {}
    for (i, _, _), v in zip(kept, x):
        first.setdefault(i, v)
    books = np.array([first[i] for i in sorted(first)[:entries]]).transpose(1, 0, 2)
    for step in range(3):
        away = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        code, error = away.argmin(axis=2), away.min(axis=2).sum(axis=1)
        if step < 2:
            for p in range(parts):
                for e in set(code[:, p]):
                    mine = x[code[:, p] == e, p]
                    books[p, e] = mine.sum(axis=0) // len(mine)
    labels = Counter()
    for (_, _, label), e in zip(kept, error):
        labels[label] += int(e)
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
    want = Counter((i, "".join(f"{c:02x}" for c in row), int(e), labels[label], digest)
                   for (i, _, label), row, e in zip(kept, code, error))
    got = vector_codes.vector_codes(table, parts=parts, entries=entries).collect()
    assert Counter((r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in got) == want
    assert vector_codes.vector_codes(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.vector_codes(table, parts=7)


def test_pivots_spare_most_comparisons():
    rng = np.random.default_rng(2)
    x, entries = rng.integers(-300, 300, (2000, 4)), rng.integers(-300, 300, (64, 4))
    entries[9] = entries[3]
    pivots = entries[:4]
    stored = vector_codes.distances(x, pivots).astype(np.float32).astype(float)
    chosen, best, compared = vector_codes.nearest_entries(x, stored, entries, pivots)
    away = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (chosen == away.argmin(axis=1)).all() and (best == away.min(axis=1)).all()
    assert compared < 0.3 * away.size


TEXTS = [None, "", " \n\t", "a b c a b c\na b c", "x x x x", "é ß q\r\nÉ", "one\ntwo\n one\none\n\none",
         "$$ | <b> & a_b", "A B C D " * 30, "w " * 5000, "a\x0bb\x0cc\x1cd", "a b c d a b"]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_capitals": sum(c.isupper() for c in text or ""),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again)}


def test_ledger_holds_plain_measurements_and_bits(spark):
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1, 2, 3)],
                                 "doc_id long, text string, words int, lines int, failures int")
    rows = quality_rules.rule_ledger(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(TEXTS)), 3])
    for r in rows:
        want = plain_measures(TEXTS[r.doc_id])
        assert {k: r[k] for k in quality_rules.MEASURES} == want
        bits = sum(1 << i for i, (_, fails) in enumerate(quality_rules.RULES)
                   if eval(fails.replace("OR", "or"), {}, want))
        assert r.failures == bits
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablations_use_only_the_bits(spark):
    masks = [0, 1, 2, 3, 4, 4, 5, 8, 32]
    ledger = spark.createDataFrame(list(enumerate(masks)), "doc_id long, failures long")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.apply_policy(ledger, 2).collect()}
    assert got == {i: (m & 3 > 0, m & 31 == 0) for i, m in enumerate(masks)}
    found = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(ledger, 2).collect()}
    assert found == {"few_words": (3, 1), "repeated_windows": (2, 1), "symbols": (3, 2),
                     "repeated_lines": (1, 1), "capitals": (0, 0)}
