"""Fingerprints, spelling variants and ranked search against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from adtally.llm import fingerprints, ranked_search, spelling

rng = random.Random(8)
VOCABULARY = ["".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


ODD_TEXTS = [None, "", " \t\n", "One", "é" * 40_000, "ab" * 30_000, "\x00 - ,", "日本語 " * 50]


def phrase_names(text: str) -> set[int]:
    """All phrase names of a text that go into its sketch."""
    names, heads, found, level = np.frombuffer(text.encode(), np.uint8).astype(np.uint64), np.array([0]), set(), 0
    while level < fingerprints.LEVEL or len(names) > 1:
        names, heads = fingerprints._joined_runs(names, heads)
        starts = fingerprints._phrase_starts(names, heads)
        lengths = np.diff(starts, append=len(names))
        assert lengths.max() <= 5 and (lengths[1:] >= 2).all()
        names, level = fingerprints._named(names, starts), level + 1
        if level >= fingerprints.LEVEL:
            found |= set(names.tolist())
    return found


def test_likeness_is_the_share_of_common_phrases():
    base = prose(900)
    for share in (0, 0.1, 0.4, 0.8, 1):
        cut = int(len(base) * share)
        other = prose(40) + base[:cut] + prose(300)
        a, b = phrase_names(base), phrase_names(other)
        assert abs(fingerprints.likeness(*fingerprints.fingerprints([base, other])) - 2 * len(a & b) / (len(a) + len(b))) < 0.13


def test_a_passage_has_the_same_phrases_at_any_offset():
    passage = prose(200)
    inside = phrase_names(passage)
    for offset in range(1, 9):
        assert len(inside & phrase_names("x" * 3 + prose(9)[:offset] + passage + prose(5))) > 0.85 * len(inside)


def test_fingerprints_do_not_depend_on_neighbouring_texts():
    texts = [t or "" for t in ODD_TEXTS] + [prose(n) for n in (1, 2, 3, 50, 2000)]
    together = fingerprints.fingerprints(texts)
    assert together == [fingerprints.fingerprints([t])[0] for t in texts]
    assert len(set(together)) == len(set(texts))


def test_fingerprint_columns(spark):
    rows = [(i, t, t, prose(30), "kept") for i, t in enumerate([*ODD_TEXTS, "One"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string, new string, fingerprint string")
    found = fingerprints.fingerprint_texts(docs, "text", ["same", "new"]).orderBy("doc_id").collect()
    assert found[0].asDict().keys() == {"doc_id", "fingerprint", "same_fingerprint", "new_fingerprint", "near_same", "near_new"}
    assert all(r.near_same == 1 and r.near_new < 0.2 and r.fingerprint == r.same_fingerprint for r in found)
    assert found[3].fingerprint == found[-1].fingerprint and found[0].fingerprint == found[1].fingerprint
    assert fingerprints.fingerprint_texts(docs.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    words = ["lending", "Lending", "lendingg", "llending", "lendin", "ending", "lendigns", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa",
             "àéîõü×÷", "àéîõü×÷ß", "À" * 7, "à" * 7, "y" * 3000, "y" * 3001, "y" * 1500 + "x" + "y" * 1500]
    words += ["".join(rng.choices("ab", k=rng.randint(7, 9))) for _ in range(250)]
    texts = [" ".join([w] * rng.choice([1, 2, 3, 25, 400])) for w in words] + ODD_TEXTS[:4]
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, n int").withColumn("word", F.lit("clash"))
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and root(w) != form[w] for w in counts)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def ranked(texts: dict[int, str | None], items: dict[int, str | None]) -> set[tuple]:
    terms = {d: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
             for d, t in texts.items()}
    n_docs, length = sum(bool(c) for c in terms.values()), sum(c.total() for c in terms.values())
    held = Counter(t for c in terms.values() for t in c)
    out = set()
    for item, text in items.items():
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower()))
        scores = []
        for d, c in terms.items():
            m = 10 + 90 * c.total() * n_docs // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t]), d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:10], 1) if s < 0}
    return out


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    texts = dict(enumerate(ODD_TEXTS))
    texts |= {20 + i: prose(rng.choice([1, 5, 40, 300])) for i in range(400)}
    texts |= {1000 + i: texts[25 + i % 3].upper() for i in range(60)}
    items = {1: prose(12), 2: prose(40), 3: "One", 4: None, 5: "", 6: "日本語 nowhere", 7: texts[25], 8: prose(3), 9: "unknownword"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n", F.lit("clash")).repartition(3)
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string").withColumn("rank", F.lit(0))
    expected = ranked(texts, items)
    for shard, queries in ((20_000, 5000), (30, 3)):
        monkeypatch.setattr(ranked_search, "SHARD", shard)
        monkeypatch.setattr(ranked_search, "QUERIES", queries)
        assert {tuple(r) for r in ranked_search.ranked_search(docs, bench).collect()} == expected
    assert ranked_search.ranked_search(docs.limit(0), bench).count() == 0
    assert ranked_search.ranked_search(docs, bench.limit(0)).count() == 0


def test_pair_bounds_are_tight_and_skip_lists():
    numbers = np.random.default_rng(2)
    owners = np.concatenate([np.sort(numbers.choice(5000, 2000, replace=False)) for _ in range(6)])
    terms, scores = np.repeat(np.arange(6), 2000), numbers.integers(1, 1000, 12_000)
    shard = ranked_search.Shard(owners, terms, scores, 5000, 7)
    total = np.zeros((2, 5000), np.int64)
    np.add.at(total, (terms % 2, owners), np.where(terms < 2, scores, 0))
    assert shard.highest((0, 1)) == total.sum(0).max() <= shard.highest((0,)) + shard.highest((1,))
    everything = np.bincount(owners, scores, 5000).astype(np.int64)
    docs, found = shard.best([(0, 1), (2, 3), (4, 5), (6,)])
    expected = np.lexsort((np.arange(5000), -everything))[:10]
    assert docs.tolist() == expected.tolist() and found.tolist() == everything[expected].tolist()
