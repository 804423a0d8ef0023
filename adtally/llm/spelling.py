"""Spelling variants: words one edit apart, grouped under the form that is written most.

All words form a trie whose edges are a distributed table. A search is a table of states (word, position,
node, edits) that moves down the trie by joins. A word's own way down needs no search: wherever another
word branches off, one edit is spent, and from there the rest must match edge by edge until a word ends.

Two words one edit apart agree in their first or in their last half. The trie of words and that of reversed
words therefore both start at half the word's length, where few words share a node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.common import small_batches, staged

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_TIMES = 7, 2
# A form occurs at least so many times as often as its variant.
RATIO = 10
# Ends every word in the trie; not a letter.
END = "$"
# Different words counted before a task passes its counts on.
COUNTED = 200_000
BASE = 0x9E3779B97F4A7C15 | 1


def lower_ascii(text: str) -> str:
    """``text`` with only A-Z in lower case."""
    return text.encode().lower().decode()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of long words, of many documents at a time."""
    runs = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}")
    total = Counter()
    record = lambda: pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])
    for batch in small_batches(batches):
        for text in batch.column("text").to_pylist():
            total.update(runs.findall(lower_ascii(text or "")))
        if len(total) > COUNTED:
            yield record()
            total.clear()
    yield record()


def occurring_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough."""
    return (docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_TIMES))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each node of the trie on a word's way from half its length on: depth, node and the next two letters."""
    letters = np.random.default_rng(3).integers(1, 2**63, 256).astype(np.uint64)
    for batch in small_batches(batches, 5000):
        texts = batch.column("text").to_pylist()
        if not texts:
            continue
        codes = np.frombuffer("".join(t + END for t in texts).encode("utf-32-le"), np.uint32)
        powers, inverses = (np.concatenate([np.ones(1, np.uint64), np.full(len(codes), b, np.uint64)]).cumprod(dtype=np.uint64)
                            for b in (BASE, pow(BASE, -1, 2**64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[codes] * powers[:len(codes)], dtype=np.uint64)])
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths + 1) - lengths - 1
        least = (lengths - 1) // 2
        rows = lengths + 1 - least
        text = np.repeat(np.arange(len(texts)), rows)
        depth = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows - least, rows)
        at = starts[text] + depth
        node = (sums[at] - sums[starts[text]]) * inverses[starts[text]]
        node = (node ^ (node >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + depth.astype(np.uint64)
        # Nodes of the two tries are apart.
        turned = np.array(batch.column("turned").to_pylist())[text]
        yield pa.RecordBatch.from_arrays(
            [batch.column("text").take(pa.array(text)), batch.column("n").take(pa.array(text)), pa.array(turned),
             pa.array(depth, pa.int32()), pa.array((node ^ turned.astype(np.uint64) << np.uint64(63)).view(np.int64)),
             pa.array(codes[at].astype(np.int32)), pa.array(np.append(codes[1:], 0)[at].astype(np.int32))],
            names=["text", "n", "turned", "depth", "node", "letter", "after"])


def _rest(text: str | Column, start: Column, length: Column) -> Column:
    """So many characters of a text and its end mark from ``start`` (0 is the first)."""
    return F.substr(F.concat(text, F.lit(END)), start + 1, length)


def _bit(letter: Column) -> Column:
    """One of 64 bits for each letter; those of a-z differ."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(letter, F.lit(64)))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for all words of ``words`` (``word``, ``n``; no word twice) that differ by one
    inserted, deleted or replaced code point. Both words of a pair get a row."""
    both = words.select("n", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"), "word").select(
        F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")).alias("text"), "n", "turned")
    node = Window.partitionBy("node")
    way = Window.partitionBy("text", "turned").orderBy("depth")
    # Only where words part is there anything to decide; the letters between such nodes form one edge.
    rows = "text string, n long, turned boolean, depth int, node long, letter int, after int"
    forks = (both.mapInArrow(_prefixes, rows)
             .withColumn("_low", F.min("letter").over(node)).withColumn("_high", F.max("letter").over(node))
             .where("_low != _high").drop("_low", "_high"))
    places = staged(forks.select("*", *[F.lead(c).over(way).alias(new) for c, new in (
        ("node", "child"), ("depth", "_next"), ("letter", "_letter"))]), "forks")
    label, depth = F.char_length("label"), F.col("depth")
    ended = F.col("child").isNull()
    # A node has at most one edge for each letter, so edges spread evenly and need not be sorted to be joined.
    # Which letters can follow an edge, and which its first letter: most states end there, before they are written.
    second = F.when(label > 1, _bit(F.ascii(F.substr("label", F.lit(2), F.lit(1))))).otherwise(F.col("follow"))
    edges = staged(places.select(
        "node", F.col("letter").alias("first"), "child", "_letter",
        _rest("text", depth, F.coalesce("_next", F.char_length("text") + 1) - depth).alias("label"),
        F.when(ended, F.col("text")).alias("other"), F.when(ended, F.col("n")).alias("other_n"))
        .groupBy("node", "first", "child", "label", "other", "other_n").agg(F.bit_or(_bit(F.col("_letter"))).alias("follow"))
        .withColumn("second", second), "edges").hint("shuffle_hash")

    same = lambda start, skipped: _rest("text", start, label - skipped) == F.substr("label", F.lit(skipped + 1), label)
    goes_on = lambda letter, letters: _bit(letter).bitwiseAND(F.col(letters)) != 0
    at = F.ascii(_rest("text", F.col("position"), F.lit(1)))
    alive = F.col("child").isNull() | goes_on(at, "follow")
    state = ["text", "n", "turned", "depth", "child", "other", "other_n", "longer", "position"]
    # An inserted letter of the other word, or a replaced one; each pair is found from its shorter or smaller word.
    smaller = (F.col("letter") != ord(END)) & (F.col("letter") < F.col("first")) & goes_on(F.col("after"), "second")
    inserted = F.when(goes_on(F.col("letter"), "second") & same(depth, 1),
                      F.struct(F.lit(True).alias("longer"), (depth + label - 1).alias("position")))
    replaced = F.when(smaller & same(depth + 1, 1), F.struct(F.lit(False).alias("longer"), (depth + label).alias("position")))
    states = (places.drop("child", "_next", "_letter").join(edges.where(F.col("first") != ord(END)), "node")
              .where((F.col("letter") != F.col("first")) & (goes_on(F.col("letter"), "second") | smaller))
              .withColumn("_edit", F.explode(F.array_compact(F.array(inserted, replaced))))
              .select("*", "_edit.*").where(alive).select(state))
    found = None
    while True:
        states = staged(states, "states")
        ends = states.where("child is null").drop("child", "position")
        found = ends if found is None else found.unionByName(ends)
        states = states.where("child is not null")
        if states.isEmpty():
            break
        states = (states.drop("other", "other_n").withColumnRenamed("child", "node").withColumn("first", at)
                  .join(edges, ["node", "first"]).where(same(F.col("position"), 0))
                  .withColumn("position", F.col("position") + label).where(alive).select(state))
    # Equal hashes of two nodes must not make a pair.
    joined = F.concat(F.left("text", depth), F.substr("other", depth + 1, F.lit(1)),
                      F.substr("text", depth + F.when(F.col("longer"), 1).otherwise(2), F.char_length("text")))
    half = F.floor((F.char_length("other") - 1) / 2).cast("int")
    pairs = found.where((joined == F.col("other")) & (depth >= half)
                        # Pairs that agree in their first half are found there.
                        & (~F.col("turned") | (F.right("text", half) != F.right("other", half))))
    word = lambda c: F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c))
    one, two = F.struct(word("text").alias("word"), "n"), F.struct(word("other").alias("word"), F.col("other_n").alias("n"))
    return pairs.select(F.inline(F.array(F.struct(one.alias("a"), two.alias("b")), F.struct(two.alias("a"), one.alias("b"))))
                        ).select("a.word", F.col("b.word").alias("other"), F.col("b.n").alias("other_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` ends, for each row of ``forms`` (``word``, ``form``).

    Each round doubles the steps taken. A form occurs far more often than its variant, so ways are short and
    never lead back."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = staged(roots.join(further, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of ``docs`` (``text``) with its more usual spelling.

    Words are runs of Latin letters, A-Z in lower case, of at least ``LEAST_LETTERS`` letters and ``LEAST_TIMES``
    occurrences ``n``. ``n_near`` counts the words one edit apart. ``form`` is the one of them that occurs most (ties:
    the smallest), if that is at least ``RATIO`` times as often (``form_n``), else null. ``root`` is reached from
    the word by following forms. A null text has no words; repeated rows count each time. Other columns are ignored.
    """
    words = staged(occurring_words(docs), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("_best"))
    usual = -F.col("_best.less") >= RATIO * F.col("n")
    known = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("_best.other")).alias("form"),
        F.when(usual, -F.col("_best.less")).alias("form_n")), "forms")
    return known.join(last_forms(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
