"""Phrase mining and vector operators against plain versions of the same rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from acbflow.llm import phrases, vector_codes, vector_links
from tests.llm.conftest import prose


def plain_collocations(rows, minimum, longest=5):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= minimum}
    held = {(lang, p[i : i + k]) for (lang, p), b in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if b >= found[lang, p[i : i + k]]}
    scored = []
    for (lang, p), a in found.items():
        if (lang, p) not in held:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            scored.append((lang, -score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n[lang]))
    rank = Counter()
    for lang, score, a, p, l, r, words in sorted(scored):
        rank[lang] += 1
        yield lang, rank[lang], p.decode(), -a, l, r, words, -score


@pytest.mark.parametrize("group", [100_000, 3])
def test_collocations(spark, monkeypatch, group):
    pick = random.Random(4)
    words = ["a", "B", "é", "ab", "a\x01", "\x00", "the", "of", "#"]
    rows = [(i % 3 and "en" or None, " ".join(pick.choice(words) + pick.choice(["", "", "", ",", "\t", "\n"]) for _ in range(pick.randint(0, 60)))) for i in range(150)]
    rows += [("en", None), (None, ""), ("en", "x y z " * 400), ("en", "x y z " * 400), ("de", " ,. ")]
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)  # small groups are cut by longer prefixes
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "lang string, text string, n long, prefix string").repartition(3)
    found = phrases.collocations(docs, minimum=8).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == list(plain_collocations(rows, 8))
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_across_parts_of_a_long_text(monkeypatch):
    monkeypatch.setattr(phrases, "TEXT_BYTES_AT_ONCE", 50)
    texts = [prose(1, 200), "", "one two", prose(2, 30)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 4), pa.array(texts)], ["lang", "text"])
    for ahead in (0, 1, 4):
        read = [(w, numbers) for _, w, numbers in phrases._read(iter([batch]), ahead)]
        assert len(read) > 10
        starts = np.concatenate([numbers[: len(numbers) - ahead] for _, numbers in read])
        assert b" ".join(read[0][0].names[i] for i in starts) == b" \xff ".join(t.encode() for t in texts).replace(b"  ", b" ") + b" \xff"


def test_scores_beyond_64_bits(spark):
    q = spark.sql("select cast(1000 * cast(a as decimal(18,0)) * cast(n as decimal(16,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) s from values (999999999999L, 9999999999999L, 1000000000001L, 1000000000007L) t(a, n, l, r)")
    assert q.first()[0] == 1000 * 999999999999 * 9999999999999 // (1000000000001 * 1000000000007)


def test_near_vectors(spark, monkeypatch):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(120, 9))
    near = base[:60] + pick.normal(size=(60, 9)) * pick.uniform(0.01, 0.3, (60, 1))
    tight = base[0] * 5 + pick.normal(size=(80, 9)) * 0.02  # one large group of near copies
    vectors = [*base, *near, *tight, base[1], base[1], base[2] * 1e-200, base[3] * 1e200, -base[4], np.zeros(9)]
    rows = [(i, [float(x) for x in v], "k") for i, v in enumerate(vectors)]
    rows += [(900, None, "k"), (901, [1.0, None], "k"), (902, [math.nan] * 9, "k"), (903, [math.inf] * 9, "k"), (904, [], "k"), (905, [1.0, 2.0], "k"), (906, [2.0, 4.0], "k"), (1, rows[1][1], "k"), (None, rows[5][1], "k")]

    def unit(v):
        ok = v and None not in v and all(map(math.isfinite, v)) and any(v)
        top = max(map(abs, v)) if ok else 0
        return np.array(v) / top / np.linalg.norm(np.array(v) / top) if ok else None

    units = [unit(r[1]) for r in rows]
    linked = [[j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.95] for i, a in enumerate(units)]
    root = [math.inf if r[0] is None else r[0] for r in rows]
    for _ in rows:
        root = [min([root[i], *(root[j] for j in linked[i])]) for i in range(len(rows))]
    want = Counter((r[0], len(linked[i]), root[i] if root[i] < math.inf else None) for i, r in enumerate(rows))
    monkeypatch.setattr(vector_links, "LEAST_ROWS", 20)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, digest string").repartition(3)
    assert Counter(map(tuple, vector_links.near_vectors(table).collect())) == want
    assert vector_links.near_vectors(table.limit(0)).count() == 0


def test_rounding_bounds_hold():
    pick = np.random.default_rng(8)
    a, b = (vector_links.Vectors(pick.normal(size=(300, 2100)) * pick.choice([0.01, 1], (1, 2100))) for _ in range(2))
    exact = (a.rows / a.norms[:, None]) @ (b.rows / b.norms[:, None]).T
    rounded = (a.small.astype(int) @ b.small.astype(int).T) * a.step[:, None] * b.step
    assert (abs(exact - rounded) <= a.error[:, None] + (1 + a.error[:, None]) * b.error + 1e-12).all()
    assert (vector_links._products(a.small, b.small) == a.small.astype(int) @ b.small.astype(int).T).all()


def test_vector_codes(spark, monkeypatch):
    pick = np.random.default_rng(5)
    vectors = np.round(pick.normal(size=(300, 8)), 2).astype(np.float32)
    vectors[50:90, :3] = vectors[0, :3]  # shared beginnings
    vectors[200:240] = vectors[7]
    rows = [(1000 - i, [float(x) for x in v], None if i % 7 == 0 else i % 5, "k") for i, v in enumerate(vectors)]
    odd = [(1, None, 1, "k"), (2, [None] * 8, 1, "k"), (3, [math.nan] * 8, 1, "k"), (4, [math.inf] * 8, 1, "k"), (5, [], 1, "k")]
    numbers = {r[0]: [math.floor(1024 * x) for x in r[1]] for r in rows}
    first = sorted(numbers)[:16]
    books = [[numbers[i][p * 2 : p * 2 + 2] for i in first] for p in range(4)]
    nearest = lambda v, book: min((sum((x - y) ** 2 for x, y in zip(v, entry)), k) for k, entry in enumerate(book))
    for _ in range(3):
        for p in range(4):
            found = defaultdict(list)
            for v in numbers.values():
                found[nearest(v[p * 2 : p * 2 + 2], books[p])[1]].append(v[p * 2 : p * 2 + 2])
            for k, members in found.items():
                books[p][k] = [sum(x) // len(members) for x in zip(*members)]
    want = {i: [nearest(v[p * 2 : p * 2 + 2], books[p]) for p in range(4)] for i, v in numbers.items()}
    by_label = Counter()
    for r in rows:
        by_label[r[2]] += sum(d for d, _ in want[r[0]])
    monkeypatch.setattr(vector_codes, "LEAVES", 8)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, n string").repartition(3)
    coded, learned = vector_codes.encode_vectors(table, entries=16, rounds=3)
    result = vector_codes.with_label_error(coded).collect()
    assert learned.tolist() == books and len(result) == 300
    for r in result:
        assert r["entries"] == [k for _, k in want[r["vec_id"]]] and r["error"] == sum(d for d, _ in want[r["vec_id"]]) and r["label_error"] == by_label[r["label"]]
    assert vector_codes.with_label_error(vector_codes.encode_vectors(table.limit(0))[0]).count() == 0


def test_nearest_entries_by_subtrees(monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 4)
    pick = np.random.default_rng(6)
    parts, book = pick.integers(-3, 3, (500, 5)), pick.integers(-3, 3, (20, 5))
    distances = ((parts[:, None] - book) ** 2).sum(axis=2)
    entry, distance = vector_codes.nearest(parts, book)
    assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
