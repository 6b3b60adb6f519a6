"""Document operators against brute force, on small made-up tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from vhostwatch.llm import decontaminate, language, line_dedup, repeats, shards, simhash

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, count int, h string, pos int, item_id int"


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared lines, blanks, nulls and a long one."""
    rng = random.Random(4)
    words = ["Alpha", "beta", "Ünal", "x", "42", "naïve", "of", "the", "ROW", "été", "delta", "echo"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = ["\n".join(line(rng.randint(0, 14)) for _ in range(rng.randint(1, 9))) for _ in range(30)]
    found = [None, "", " \t\n ", "!!", "a", "é" * 130, "ab" * 400, "\n".join(base)]
    for _ in range(150):
        a, b = rng.choice(base), rng.choice(base)
        found.append(rng.choice([a, a[:60] + b[40:], a + "\n  Shared LINE \n" + b[:9], a.replace("of", "or", 1)]))
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns clash with names that the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "h", 2, 3) for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("items_per_block", [2, 20_000])
def test_contamination_equals_brute_force(spark, docs, texts, empty, items_per_block, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_BLOCK", items_per_block)
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    items = [(1, texts[9]), (2, texts[20]), (2, texts[20]), (10, "Été delta"), (11, "?"), (12, None), (None, texts[30])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = find((text or "").translate(UPPER))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    got = {r.doc_id: r for r in decontaminate.contamination(docs, bench).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        w, hit, held = find((text or "").translate(UPPER)), set(), set()
        for size in {len(k) for k in windows}:
            for a in range(len(w) - size + 1):
                if tuple(w[a:a + size]) in windows:
                    hit |= set(range(a, a + size))
                    held |= windows[tuple(w[a:a + size])]
        want = (len(w), len(hit), sorted(str(x) for x in held if x is not None))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == want, text
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in got.items() if not r.n_hit}
    assert decontaminate.contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination_report(empty, bench).count() == 0


@pytest.mark.parametrize("block_rows", [3, 50_000])
def test_near_duplicates_equal_brute_force(docs, texts, empty, block_rows, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for i, text in texts.items():
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(UPPER))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3) if w else 0)]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    root = {i: i for i in texts}
    for _ in texts:
        step = {i: min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if step == root:
            break
        root = step
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", root[i]) for i in texts}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_bucket_search_links_all_close_fingerprints():
    """Dense and sparse groups, small and large, connect exactly the close pairs."""
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2 ** 63, 6, dtype=np.uint64)
    fps = np.array([c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for c in centres
                    for a, b in rng.integers(0, 64, (20, 2))])
    bucket = np.repeat([0, 1, 2], [100, 12, 8])
    root = simhash.bucket_roots(fps, bucket, 4)
    for b in range(3):
        part = np.flatnonzero(bucket == b)
        near = np.bitwise_count(fps[part][:, None] ^ fps[part]) <= 4
        reach = np.linalg.matrix_power(near.astype(float), 64) > 0
        same = root[part][:, None] == root[part]
        assert (reach == same).all()


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup_equals_brute_force(docs, texts, empty, keep_first):
    key = lambda x: x.translate(UPPER).strip(" \t\n\x0b\x0c\r")
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    seen = Counter(k for x in lines.values() for k in {key(v) for v in x})
    bitmaps = line_dedup.line_keep_bitmaps(docs, 10, keep_first=keep_first)
    got = {r.doc_id: r for r in line_dedup.apply_keep(docs, bitmaps).collect()}
    used = set()
    for i in sorted(lines):
        kept = []
        for x in lines[i]:
            frequent = key(x) and seen[key(x)] >= 10
            if not frequent or keep_first and key(x) not in used:
                kept.append(x)
            used.add(key(x))
        assert (got[i].kept, got[i].n_lines, got[i].n_dropped) == (
            "\n".join(kept), len(lines[i]), len(lines[i]) - len(kept))
    assert line_dedup.line_dedup_report(empty).count() == 0


@pytest.mark.parametrize("wide", [3, 20_000])
def test_repeated_passages_equal_brute_force(docs, texts, empty, wide, monkeypatch):
    monkeypatch.setattr(repeats, "WIDE", wide)
    got = {r.doc_id: r for r in repeats.repeat_report(docs).collect()}
    seen = set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(x for x, g in zip(raw, gone) if not g)
        assert tuple(got[i])[1:] == (len(raw), sum(gone), spans, sha(kept)), i
    assert repeats.repeat_report(empty).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, texts, empty):
    rows = shards.shard_report(docs, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 8, zlib.crc32(raw), "rows")
        slots[r.shard].append(r.slot)
        groups[raw].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shared = [g for t, g in groups.items() if sum((x or "").encode() == t for x in texts.values()) > 1]
    assert sum(len(g) == 1 for g in shared) >= 0.9 * len(shared)
    assert shards.shard_report(empty).count() == 0


def test_one_group_larger_than_a_shard_is_split_evenly(spark):
    docs = spark.createDataFrame([(i, "same") for i in range(50)], "doc_id long, text string")
    assert sorted(r["count"] for r in shards.balanced_shards(docs, 4).groupBy("shard").count().collect()) == [
        12, 12, 13, 13]


def test_small_groups_stay_whole_beside_a_group_of_a_third(spark):
    texts = ["same"] * 800 + [f"pair {i // 2}" for i in range(1000)] + [f"single {i}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows, where = shards.balanced_shards(docs, 24).collect(), defaultdict(set)
    for r in rows:
        where[texts[r.doc_id]].add(r.shard)
    assert len(rows) == 2400 and set(Counter(r.shard for r in rows).values()) == {100}
    assert len(where.pop("same")) == 8 and all(len(s) == 1 for s in where.values())


def test_groups_ask_again_until_all_that_fit_are_placed():
    def splits(wishes, capacity, **how):
        pieces, first_split, room, broken = shards.grant(wishes, capacity, **how)
        assert sum(room) == sum(capacity) - sum(n * count for (n, _), count in wishes.items()) and min(room) >= 0
        assert all(max(pieces[k])[0] == k[0] * count for k, count in wishes.items())
        return broken, first_split

    assert splits({(2, 0): 10, (3, 0): 4}, [11, 11, 11]) == (0, {})
    assert splits({(50, 0): 1, (50, 1): 1, (34, 0): 1, (33, 0): 2}, [100, 100], follow=False) == (0, {})
    assert splits({(2, 0): 3}, [3, 3]) == (1, {(2, 0): 2})
    assert splits({(25, 1): 2, (5, 1): 2}, [20, 20, 20]) == (0, {(25, 1): 0})


def test_labels_spread_until_no_group_finds_room(spark, scratch):
    """Groups keep the label of most members, within the quotas; larger ones go first."""
    votes = lambda *shards: [(len(shards) - i, 0, s) for i, s in enumerate(shards)]
    rows = [(1, 1, 6, votes(0, 1)), (2, 1, 5, votes(0, 1)), (3, 1, 4, votes(0)), (4, 1, 3, votes(1)), (5, 1, 9, votes(2))]
    groups = spark.createDataFrame(rows, "g1 long, g2 long, n long, votes array<struct<votes: long, tie: long, shard: int>>")
    placed, room = shards.propagate(groups, [10, 9, 8], 27, f"{scratch}/rounds")
    where = {r.g1: r.shard for r in placed.collect()}
    used = Counter()
    for g1, _, n, _ in rows:
        if g1 in where:
            used[where[g1]] += n
    assert [c - used[s] for s, c in enumerate([10, 9, 8])] == room and min(room) >= 0
    left = [n for g1, _, n, _ in rows if g1 not in where]
    assert all(n > max(room) for n in left)
    assert shards.propagate(groups.limit(0), [3, 3], 6, f"{scratch}/none") == (None, [3, 3])


def test_many_small_groups_stay_whole(spark):
    texts = [f"group {i // 3}" for i in range(3000)] + [f"single {i}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where = defaultdict(set)
    rows = shards.balanced_shards(docs, 5).collect()
    for r in rows:
        where[texts[r.doc_id]].add(r.shard)
    assert len(rows) == 3300 and set(Counter(r.shard for r in rows).values()) == {660}
    assert all(len(s) == 1 for s in where.values())


def plain_kneser_ney(texts, asked):
    """Bits per symbol of ``asked`` under an interpolated model of four letters."""
    clean = lambda t: "   " + re.sub(" +", " ", "".join(c.lower() if c.isalpha() else " " for c in t)).lstrip(" ")
    seen = {n: Counter(c[i - n + 1:i + 1] for c in map(clean, texts) for i in range(3, len(c))) for n in (1, 2, 3, 4)}
    count = {4: seen[4]} | {n: {g: len({h[0] for h in seen[n + 1] if h[1:] == g}) for g in seen[n]} for n in (1, 2, 3)}
    discount, context = {}, {n: defaultdict(list) for n in count}
    for n, grams in count.items():
        ones, twos = (sum(c == k for c in grams.values()) for k in (1, 2))
        discount[n] = ones / (ones + 2 * twos) if ones and twos else 0.5
        for g, c in grams.items():
            context[n][g[:-1]].append(c)

    def chance(g):
        if not g:
            return 1 / 1000
        n, before = len(g), context[len(g)].get(g[:-1])
        if not before:
            return chance(g[1:])
        own = max(count[n].get(g, 0) - discount[n], 0)
        return (own + discount[n] * len(before) * chance(g[1:])) / sum(before)

    asked = clean(asked)
    return -sum(math.log2(chance(asked[i - 3:i + 1])) for i in range(3, len(asked))) / max(len(asked) - 3, 1)


def test_models_equal_plain_kneser_ney():
    rng = random.Random(7)
    text = lambda: "".join(rng.choices("aabcÄé .1", k=rng.randint(0, 60)))
    one, two = ([text() for _ in range(20)] for _ in range(2))
    models = language.LanguageModels(["x", "y"], [language.fit(one), language.fit(two)])
    asked = [text() for _ in range(40)] + ["", "zzz", " a"]
    bits, _ = models.cross_entropy(asked, language.fold_table())
    for t, (x, y) in zip(asked, bits):
        assert math.isclose(x, plain_kneser_ney(one, t), abs_tol=1e-4), t
        assert math.isclose(y, plain_kneser_ney(two, t), abs_tol=1e-4), t


def test_held_out_documents_are_recognised(spark):
    """The report learns from two thirds of the ids only, and from languages with few letters too."""
    rng = random.Random(3)
    parts = {"aa": "ka lo mi tu", "bb": "sch wur ost end"}
    rows = [(i, " ".join(rng.choices(parts[lang].split(), k=40)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(1000 + i, "12 34" if i % 50 else "qq xx qq", "cc") for i in range(3000)]
    found = language.language_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == len(rows) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    lang = {i: ("und" if text == "12 34" else lang) for i, text, lang in rows}
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.95 * len(held)


def test_language_of_unseen_texts(spark, empty):
    """Invented languages with their own syllables; held-out texts are recognised."""
    rng = random.Random(8)
    parts = {"aa": "ka lo mi tu ren", "bb": "sch öst eik wur ünd", "cc": "eaux ille çon près oui"}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang].split(), k=rng.randint(1, 4))) for _ in range(n))
    learn = [(i, text(lang, 60), lang) for i, lang in enumerate(list(parts) * 40)]
    models = language.train(spark.createDataFrame(
        learn + [(900, None, "aa"), (901, "12 !", "bb"), (902, "kalo", None)], "doc_id long, text string, lang string"))
    asked = [(i, text(lang, 1 + i % 30), lang) for i, lang in enumerate(list(parts) * 60)]
    odd = [(-1, None, ""), (-2, "", ""), (-3, "42 -- !!", ""), (-4, "字" * 5000, "")]
    docs = spark.createDataFrame(asked + odd, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.identify(docs, models).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in asked) >= 0.95 * len(asked)
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0.0, True) for i in (-1, -2, -3))
    assert got[-4].lang_pred in parts and got[-4].rejected
    assert all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].rejected for i, _, _ in asked) == 0
    kept = language.drop_unidentified(docs, models)
    assert kept.columns == docs.columns and kept.count() == len(asked)
    assert language.train(empty.selectExpr("doc_id", "text", "h as lang")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
