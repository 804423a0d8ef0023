"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtally.llm import chat_format, decontaminate, language_id, mixing, quality, toxicity, url_filter, warc

DOCS = "doc_id long, text string, lang string, source string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> list[str]:
    return rng.choices(VOCABULARY, k=n)


def edited(words: list[str], n: int) -> list[str]:
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = "changed"
    return words


ODD = [(900, None, None, None), (901, "", "en", None), (902, " \t\n", None, "s"), (903, "One", "en", "s"),
       (904, "é" * 40_000, "fr", "s"), (905, "A b\x0bC d", "en", "s"), (906, "a B c\nD", "en", "s")]


def test_the_mix_drops_copies_with_a_fifth_appended(spark):
    base = [f"w{i}" for i in range(1000)]
    grown = lambda n: " ".join(base + [f"x{n}-{i}" for i in range(n)])
    # Similarities to the first: 996 / 1211 = 0.82 and 996 / 1296 = 0.77.
    docs = spark.createDataFrame([(1, grown(0), "en", "s"), (2, grown(215), "en", "s"), (3, grown(300), "en", "s")], DOCS)
    assert {r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()} == {1, 3}


def test_leaks_are_found_with_edits_and_clean_documents_are_not(spark):
    items = [prose(n) for n in (12, 25, 40, 60)] + [["too", "short"]]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    rows = [(i, " ".join(prose(80) + item + prose(5)), "en", "s") for i, item in enumerate(items[:4])]
    rows += [(10 + i, ", ".join(prose(80) + edited(item, len(item) // 10)).upper(), "en", "s") for i, item in enumerate(items[:4])]
    rows += [(100 + i, " ".join(prose(200)), "en", "s") for i in range(30)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    for block_chars in (10_000, 300):
        got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench, block_chars).collect()}
        assert got == {(i, i) for i in range(4)} | {(10 + i, i) for i in range(4)}


def leaks_of(items: list[list[str]], docs: list[list[str]]) -> set[tuple[int, int, int]]:
    """Document, item and edits of every leak."""
    bench = decontaminate.Benchmark([(i, " ".join(words)) for i, words in enumerate(items)])
    numbered = [np.array([bench.numbers.get(w, 0) for w in words], np.int64) for words in docs]
    return {(d, i, edits) for d, i, _, _, edits in bench.leaks(numbered)}


def test_leaks_are_found_at_any_offset_and_length_up_to_the_limit(monkeypatch):
    items = [prose(n) for n in (15, 24, 59, 300, 1000)]
    items += [items[2][:40] + prose(10) for _ in range(4)]
    docs = [prose(offset) + edited(item, int(len(item) * share)) + prose(30)
            for item in items for offset, share in ((0, 0), (41, 0), (125, 0.2), (207, 0.1))]
    found = leaks_of(items, docs)
    assert {(d, d // 4) for d in range(len(docs))} <= {(d, i) for d, i, _ in found}
    assert {(len(docs) - 1 - d, i, edits) for d, i, edits in leaks_of(items, docs[::-1])} == found
    monkeypatch.setattr(decontaminate, "COMMON", 2)
    monkeypatch.setattr(decontaminate, "PAIRS", 50)
    assert leaks_of(items, docs) == found


def test_short_items_and_scripts_without_blanks():
    items = [prose(n) for n in (1, 2, 3, 7)]
    docs = [["before"] + item + ["after"] for item in items] + [items[3][:3] + ["x"] + items[3][4:], items[1][:1], []]
    assert leaks_of(items, docs) == {(i, i, 0) for i in range(4)}
    assert leaks_of(items[:1], docs) == {(0, 0, 0)}
    chinese = "今天天气很好我们一起去公园散步然后回家吃饭"
    words = decontaminate.words_of("Say: " + chinese.replace("公园", "学校") + "。")
    assert leaks_of([decontaminate.words_of(chinese)], [words]) == {(0, 0, 2)}


def test_leaks_are_found_with_all_edits_in_one_half():
    items = [prose(59) for _ in range(40)]
    docs = [prose(30) + edited(item[:29], 11) + item[29:] + prose(30) for item in items]
    docs += [prose(30) + item[:29] + edited(item[29:], 11) + prose(30) for item in items]
    assert {(d, i) for d, i, _ in leaks_of(items, docs)} == {(d, d % 40) for d in range(80)}


def test_an_item_that_stands_alone_with_words_missing_is_a_leak():
    items = [prose(n) for n in (15, 40, 300)]
    shorter = [item[1:-1] for item in items] + [item[:9] + item[10:] for item in items]
    assert leaks_of(items, shorter) == {(d, d % 3, 2 if d < 3 else 1) for d in range(6)}


def test_archives_round_trip_and_lookup(spark, tmp_path):
    pages = [(i, f"https://{h}.example.org/{i % 7}", t) for i, (h, t) in enumerate(
        (rng.choice(["a", "B", "c.d"]), rng.choice([None, "", "<p>x</p>", "é\r\n\r\n" * 9, str(rng.random())])) for _ in range(60))]
    pages += [(100, None, "x"), (101, "no scheme\r\nat all", "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path)
    index = warc.build_index(warc.write_archives(frame, folder), folder, block_lines=4)
    got = {r.page_id: r for r in warc.read_records(warc.find_captures(frame, folder, index), folder).collect()}
    largest = {t or "": p for p, _, t in pages}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        owner = largest[html or ""]
        assert (got[page_id].payload_bytes, got[page_id].refers_to) == (
            len((html or "").encode()), None if owner == page_id else owner)
        assert got[page_id].payload_digest == got[owner].payload_digest
    one = spark.createDataFrame([(pages[3][1],), ("https://nowhere.example/",)], "url string")
    found = {r.page_id for r in warc.find_captures(one, folder, index).collect()}
    assert found == {p for p, u, _ in pages if warc.capture_key(u) == warc.capture_key(pages[3][1])}


def test_url_rules_match_a_plain_reading(spark):
    rules = url_filter.RULES + [(f"h{i}.example.edu", "/x", "block") for i in range(40)]
    urls = [None, "", "no scheme", "http://", "HTTP://A.NET", "http://a.net/", "ftp://x.example.NET/en/1?q://z", "http://anet/"]
    urls += [f"https://{rng.choice(['', 'm.'])}h{i}.example.edu/{rng.choice('xy')}{i}" for i in range(80)]
    urls += ["http://example.com/de/#a", "http://example.com/de", "http://org/fr/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.judge_urls(frame, rules).collect():
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[1:] if fits else (None, "allow")), urls[row.page_id]


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(i, None, None, rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)], DOCS)
    rows = mixing.mix(docs, F.pmod(F.xxhash64("doc_id"), F.lit(50))).collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert r.size == 0 and r.taken == 0 or r.taken % r.size == 0 and r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
        assert r.target <= 3 * r.source_size + 1e-6
    assert all(abs(taken[s] - t) <= 100 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.mix(docs.limit(0), F.lit(1)).count() == 0


def test_quality_statistics_and_outliers(spark):
    rows = [(i, " ".join(prose(120)), rng.choice(["en", None]), "s") for i in range(400)]
    rows += [(500 + i, " ".join(w + "$$$" for w in prose(120)), "en", "s") for i in range(5)]
    rows += [(600, "a b c d a b c\n\nx\nx\n \n", "en", "s")] + ODD
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    assert tuple(got[600])[1:6] == (9, 9, 0, 1, 6)
    assert all(got[i].kept for i in range(400)) and not any(got[500 + i].kept for i in range(5))
    assert not any(got[d].kept for d, *_ in ODD)


def test_chat_examples_round_trip():
    for text in ("<|im_end|>", "<\\|", "<", "|", "<<\\\\|im_start|>\n", ""):
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert "<|" not in chat_format.escape(text)


def test_chat_examples_cover_each_reply_once(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a<|im_end|>"), (1, 2, None, None), (1, 3, "assistant", "b"),
             (1, 4, "user\nx", "bye"), (2, 0, "user", "alone")]
    rows = chat_format.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    masked = [chat_format.unescape(r.text[r.loss_start:r.loss_end]) for r in sorted(rows, key=lambda r: (r.conv_id, r.example))]
    assert masked == ["a<|im_end|>", "b", "", ""]
    last = max((r for r in rows if r.conv_id == 1), key=lambda r: r.example)
    assert chat_format.parse_turns(last.text) == [(r or "", t or "") for c, _, r, t in turns if c == 1]


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    letters = {"en": "thewasing", "de": "schündeit", "fr": "leauxéque", "es": "ciónllosa"}
    text = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, text(lang, 40), lang, "s") for i, lang in enumerate(rng.choices(list(letters), k=400))]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.fit_languages(docs.where("doc_id < 200"))
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs.where("doc_id >= 200"), model).collect()}
    assert sum(found[i] == lang for i, _, lang, _ in rows[200:]) >= 195
    assert model.predict("123 !") == model.predict(None) == ("und", 0.0)


def test_toxic_documents_score_higher(spark):
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        words = prose(60)
        for at in rng.sample(range(60), 3 if toxic else 0):
            words[at] = rng.choice(["zzquux", "wyrmvile", "vyxscorn"])  # stand-ins for insults
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[200:])
    assert right >= 190
    empty = toxicity.fit_toxicity(docs.limit(0))
    assert all(r.score < 0.01 for r in toxicity.toxicity_scores(spark.createDataFrame(ODD, DOCS), empty).collect())


def test_toxicity_does_not_depend_on_other_texts():
    words = b" ".join([b"wyrmvile", *(w.encode() for w in VOCABULARY[:400])])  # a stand-in for an insult
    compressors = [toxicity._compressor(words[9:]), toxicity._compressor(words)]
    texts = [" ".join(prose(n) + ["wyrmvile"] * (n % 3)) for n in range(1, 60)] + ["", None, "x" * 500, " a"]
    together = toxicity.top_gains(texts, compressors)
    assert together.max() > 0
    assert (toxicity.top_gains(texts[::-1], compressors)[::-1] == together).all()
    assert all((toxicity.top_gains([t], compressors)[0] == g).all() for t, g in zip(texts, together))


def test_pipeline_stages_keep_one_row_a_document_and_ignore_short_items(spark, tmp_path):
    texts = [" ".join(prose(80)) for _ in range(30)]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)] * 2 + [(900, None, None, None), (901, "", "en", None)] * 2
    docs = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit(7))
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(r.doc_id for r in once.collect()) == [*range(30), 900, 901] and once.columns == docs.columns
    items = [(1, texts[3][:3]), (2, texts[4].split()[0]), (3, " ".join(texts[5].split()[10:30]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_leaks(spark, once, str(tmp_path)).collect()} == {*range(30), 900, 901} - {5}


def test_documents_of_small_groups_are_compared_with_all(spark):
    rows = [(i, " ".join(prose(120)), "en", "s") for i in range(400)]
    rows += [(1000 + i, " ".join(prose(120)), f"rare{i}", "t") for i in range(5)]
    rows += [(2000 + i, " ".join(w + "#$%&|<>" * 3 for w in prose(120)), f"rare{i}", "t") for i in range(5)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(kept[1000 + i] and not kept[2000 + i] for i in range(5)) and sum(kept[i] for i in range(400)) > 380
