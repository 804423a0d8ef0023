"""Benchmark passages inside documents, found by edit distance in words.

An edit breaks at most three triples of neighbouring words. A stretch of text near an item therefore shares
a known number of triples with it, within few words of each other. Lists of the items that hold each triple
lead to all places where this is so, and an exact edit distance decides. No passage within the limit is
missed, and what a document holds doesn't depend on other documents. The benchmark goes to every task, in
blocks of bounded size.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.common import small_batches, table

TOKEN = re.compile(r"\w+")
# Thai to Lao, Burmese, Khmer, kana and Chinese characters: written without blanks, each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
# Edits allowed, as a share of an item's words, and the fewest words an item must have for that; shorter ones
# are only found word for word.
EDITS = 0.2
LEAST_WORDS = 8
# Triples that more items hold are left out where the item's other triples suffice to find it.
COMMON = 1000
# Characters of benchmark text that tasks hold at once, and words of documents they search at once.
BLOCK_CHARS = 50_000_000
CHUNK_WORDS = 400_000
# Pairs of a triple in a document and an item that holds it, compared at once.
PAIRS = 5_000_000
LEAKS = "doc_id long, item_id long, first_word long, item_words long, edits long"


def words_of(text: str | None) -> list[str]:
    return TOKEN.findall(UNSPACED.sub(r" \g<0> ", (text or "").lower()))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _triples(words: np.ndarray) -> np.ndarray:
    """A hash for each three neighbouring words; equal hashes by mistake only cost time."""
    words = words.astype(np.uint64)
    return _mixed(_mixed(_mixed(words[:-2]) + words[1:-1]) + words[2:])


def _last_row(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Fewest edits between ``item`` and a stretch of ``text``, by where the stretch ends."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return row


def nearest_stretch(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Edit distance in words between ``item`` and the nearest stretch of ``text``, and where that starts."""
    row = _last_row(item, text)
    end = int(row.argmin())
    back = _last_row(item[::-1], text[:end][::-1])
    return int(row[end]), end - int(back.argmin())


class Benchmark:
    """Distinct items with their words numbered, and which of them hold each triple of words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        ids: dict[bytes, list[int]] = defaultdict(list)
        for item_id, text in items:
            numbered = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if numbered:
                ids[np.array(numbered, np.int64).tobytes()].append(item_id)
        self.items, self.ids = [np.frombuffer(i, np.int64) for i in ids], list(ids.values())
        sizes = np.array([len(i) for i in self.items], np.int64)
        self.allowed = np.where(sizes < LEAST_WORDS, 0, EDITS * sizes).astype(np.int64)
        # Items without a triple, by their words.
        self.tiny = {tuple(item.tolist()): i for i, item in enumerate(self.items) if len(item) < 3}
        # Triples that a stretch near the item shares with it at least, and how far apart the first and last can be.
        self.shared = sizes - 2 - 3 * self.allowed
        self.apart = sizes + self.allowed - 3
        triples = [_triples(i) if len(i) > 2 else np.zeros(0, np.uint64) for i in self.items]
        held, n_items = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, triples)]), return_counts=True)
        for i, mine in enumerate(triples):
            frequency = n_items[np.searchsorted(held, mine)]
            order = np.argsort(-frequency, kind="stable")
            left_out = max(0, min(int((frequency > COMMON).sum()), int(self.shared[i]) - 1))
            self.shared[i] -= left_out
            triples[i] = np.unique(mine[order[left_out:]])
        keys = np.concatenate([np.zeros(0, np.uint64), *triples])
        order = np.argsort(keys, kind="stable")
        self.holders = np.repeat(np.arange(len(triples)), [len(t) for t in triples])[order]
        self.keys, self.first, self.n_holders = np.unique(keys[order], return_index=True, return_counts=True)

    def _near(self, places: np.ndarray, listed: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, first and last place of each run of places that share enough triples with the item.

        ``places`` ascend and hold the triples ``listed``, by their number in ``keys``.
        """
        n = self.n_holders[listed]
        item = self.holders[np.repeat(self.first[listed] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        order = np.argsort(item, kind="stable")
        item, place = item[order], np.repeat(places, n)[order]
        last = np.arange(len(item)) + self.shared[item] - 1
        start = np.flatnonzero(last < len(item))
        last = last[start]
        near = (item[last] == item[start]) & (place[last] - place[start] <= self.apart[item[start]])
        return zip(item[start[near]].tolist(), place[start[near]].tolist(), place[last[near]].tolist())

    def _tiny_stretches(self, words: np.ndarray, firsts: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """Where each document first holds an item of one or two words, by document and item."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        if not self.tiny:
            return found
        begins = np.zeros(len(self.numbers) + 1, bool)
        begins[[item[0] for item in self.tiny]] = True
        at = np.flatnonzero(begins[words])
        for place, doc in zip(at.tolist(), (np.searchsorted(firsts, at, "right") - 1).tolist()):
            one, two = int(words[place]), int(words[place + 1])
            for item in ((one,), (one, two)):
                if item in self.tiny:
                    found.setdefault((doc, self.tiny[item]), (place, place))
        return found

    def leaks(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
        """Document index, item, first word, item words and edits, once per document and item."""
        if not docs or not self.items:
            return
        # Unknown words lie between documents, so that no triple reaches into the next and no run does.
        words = np.concatenate([part for d in docs for part in (d, np.zeros(2, np.int64))])
        sizes = np.array([len(d) for d in docs])
        firsts = np.cumsum(sizes + 2) - sizes - 2
        stretches = self._tiny_stretches(words, firsts)
        at = np.flatnonzero((words[:-2] > 0) & (words[1:-1] > 0) & (words[2:] > 0))
        triples = _triples(words)[at]
        listed = np.searchsorted(self.keys, triples)
        known = np.append(self.keys, np.uint64(0))[listed] == triples
        known &= listed < len(self.keys)
        at, listed = at[known], listed[known]
        doc = np.searchsorted(firsts, at, "right") - 1
        gap = max(0, int(self.apart.max())) + 1
        # Whole documents are taken together until they make enough pairs.
        pairs = np.concatenate([[0], np.cumsum(self.n_holders[listed])])
        part = pairs[np.searchsorted(doc, doc)] // PAIRS
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            for item, lo, hi in self._near(at[some] + doc[some] * gap, listed[some]):
                d = int(np.searchsorted(firsts + np.arange(len(docs)) * gap, lo, "right")) - 1
                before = stretches.get((d, item), (lo - d * gap, 0))
                stretches[d, item] = before[0], max(before[1], hi - d * gap)
        for (d, i), (lo, hi) in sorted(stretches.items()):
            item, first = self.items[i], int(firsts[d])
            reach = len(item) + int(self.allowed[i])
            lo, hi = max(first, lo - reach), min(first + len(docs[d]), hi + reach)
            edits, start = nearest_stretch(item, words[lo:hi])
            if edits <= self.allowed[i]:
                for item_id in self.ids[i]:
                    yield d, item_id, lo + start - first, len(item), edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) it holds.

    A document holds an item if some stretch of it is within ``EDITS`` times the item's words in edit
    distance; case and punctuation don't count. Returns ``doc_id``, ``item_id``, ``first_word`` (where the
    nearest stretch starts, counted from 0), ``item_words`` and ``edits``. Null and empty texts hold nothing; items of
    fewer than ``LEAST_WORDS`` words must occur word for word. Repeated items count once, under each of their ids.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars) or 1
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items = [tuple(r) for r in rows]

        def searched(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            bench, ids, held, size = Benchmark(items), [], [], 0

            def leaks() -> pa.RecordBatch:
                rows = [(ids[d], *rest) for d, *rest in bench.leaks(held)]
                columns = list(zip(*rows)) or [[]] * 5
                return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                  names=["doc_id", "item_id", "first_word", "item_words", "edits"])

            for batch in small_batches(batches):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    words = words_of(text)
                    ids.append(doc_id)
                    held.append(np.fromiter(map(bench.numbers.get, words, repeat(0)), np.int64, len(words)))
                    size += len(words)
                    if size >= CHUNK_WORDS:
                        yield leaks()
                        ids, held, size = [], [], 0
            yield leaks()

        part = docs.select("doc_id", "text").mapInArrow(searched, LEAKS)
        found = part if found is None else found.unionByName(part)
    return found


def leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that hold items of the stored benchmark."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
