"""Ranked lexical search of a stated set of queries over all documents.

A document's score is the sum of the weighted, length-adjusted frequencies of a query's terms, in whole
numbers. Documents are read once into postings of the queries' terms. Shards of postings are searched by
themselves, and each query's best documents of all tasks are ranked in the end.

Inside a shard, MaxScore skips what can't reach the best scores found so far. A query's terms are paired, the most
frequent with each other, and for each pair the documents with both give the highest score that the two reach
together. It is mostly lower than the sum of their two maxima, so more lists can be left unread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.common import small_batches, staged, table

TOP = 10
# Length adjustment: of a document of average length, and for how much of it the length counts, in percent.
NORM, BY_LENGTH = 100, 90
# Queries searched for at a time; further ones take another pass over the documents.
QUERIES = 5_000
# Documents in a shard.
SHARD = 20_000
# ASCII characters other than letters and digits part terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def term_postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the ``terms`` it has of ``numbers`` with their frequencies ``tfs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lengths, ends, terms, tfs = [], [0], [], []
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                held = Counter(found)
                known = held.keys() & numbers.keys()
                lengths.append(len(found))
                terms += [numbers[t] for t in known]
                tfs += [held[t] for t in known]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, tfs)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "n", "terms", "tfs"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n long, terms array<int>, tfs array<int>")


class Shard:
    """Inverted lists of some documents, ``docs`` by ascending id: documents and scores of each term."""

    def __init__(self, owners: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.owners, self.scores, self.n_docs = owners[order], scores[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.joint: dict[tuple[int, ...], int] = {}

    def listed(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.owners[part], self.scores[part]

    def highest(self, unit: tuple[int, ...]) -> int:
        """The most that a document can score by a term, or by the two terms of a pair."""
        if unit not in self.joint:
            lists = [self.listed(t) for t in unit]
            best = max((int(s.max()) for _, s in lists if len(s)), default=0)
            if len(unit) == 2:
                _, one, two = np.intersect1d(lists[0][0], lists[1][0], assume_unique=True, return_indices=True)
                if len(one):
                    best = max(best, int((lists[0][1][one] + lists[1][1][two]).max()))
            self.joint[unit] = best
        return self.joint[unit]

    def best(self, units: list[tuple[int, ...]], least: int = 1, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``top`` best of at least ``least``; equal scores by document."""
        bounds = sorted(((self.highest(u), u) for u in units), reverse=True)
        # What the units from here on can still add.
        rest = np.cumsum([0] + [b for b, _ in reversed(bounds)])[::-1].tolist()
        scores = np.zeros(self.n_docs, np.int64)

        def raised(found: np.ndarray) -> int:
            return max(least, int(np.partition(found, -top)[-top])) if len(found) >= top else least

        done = 0
        while done < len(bounds) and rest[done] >= least:
            # A document not seen yet could still be among the best: read whole lists.
            for term in bounds[done][1]:
                docs, gains = self.listed(term)
                scores[docs] += gains
            done += 1
            least = raised(scores)
        near = np.flatnonzero((scores > 0) & (scores + rest[done] >= least))
        for at in range(done, len(bounds)):
            for term in bounds[at][1]:
                docs, gains = self.listed(term)
                if len(docs):
                    place = np.minimum(np.searchsorted(docs, near), len(docs) - 1)
                    scores[near] += np.where(docs[place] == near, gains[place], 0)
            least = raised(scores[near])
            near = near[scores[near] + rest[at + 1] >= least]
        near = near[scores[near] >= least]
        near = near[np.lexsort((near, -scores[near]))][:top]
        return near, scores[near]


def _paired(terms: set[int], frequency: np.ndarray) -> list[tuple[int, ...]]:
    """A query's terms in pairs, the most frequent ones together; an odd one out stays alone."""
    order = sorted(terms, key=lambda t: (-frequency[t], t))
    return [tuple(order[i:i + 2]) for i in range(0, len(order), 2)]


def _search(postings: DataFrame, queries: dict[int, set[int]], n_terms: int) -> DataFrame:
    """Best documents of each task for each query: ``query``, ``doc_id``, ``score``."""
    n_docs, length = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # One row for each term of the queries.
    frequency = np.zeros(n_terms, np.int64)
    for term, held in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(f) + 1))) for f in frequency], np.int64)
    units = {q: _paired(terms, frequency) for q, terms in queries.items()}

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in units}

        def search(parts: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(parts).filter(pc.field("doc_id").is_valid()).sort_by("doc_id")
            ids, lengths = (rows.column(c).to_numpy() for c in ("doc_id", "n"))
            lists = rows.column("terms").combine_chunks()
            owners = np.repeat(np.arange(len(ids)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            terms = lists.flatten().to_numpy()
            tfs = rows.column("tfs").combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = NORM - BY_LENGTH + BY_LENGTH * lengths * n_docs // max(1, length)
            scores = weights[terms] * (1_000_000_000 * tfs // (1000 * tfs + 8 * norm[owners]))
            shard = Shard(owners, terms, scores, len(ids), n_terms)
            for query, pairs in units.items():
                old_ids, old = best[query]
                # What an earlier shard reached need not be reached again by less.
                docs, new = shard.best(pairs, int(old[-1]) if len(old) == TOP else 1)
                all_ids, all_scores = np.concatenate([old_ids, ids[docs]]), np.concatenate([old, new])
                order = np.lexsort((all_ids, -all_scores))[:TOP]
                best[query] = all_ids[order], all_scores[order]

        parts, size = [], 0
        for batch in batches:
            parts.append(batch)
            size += len(batch)
            if size >= SHARD:
                search(parts)
                parts, size = [], 0
        if size:
            search(parts)
        for query, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)],
                                             names=["query", "doc_id", "score"])

    return postings.mapInArrow(searched, "query int, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``TOP`` best documents of ``docs`` (``doc_id``, ``text``) for each item of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, above 0; equal scores by ascending ``doc_id``. Terms are
    runs of ASCII letters, digits and all characters beyond ASCII, each counted once in an item. A null text has
    none, and an item without terms finds nothing. Rows that repeat an ``item_id`` are one item with the terms of all.
    Rows that repeat a ``doc_id`` are separate documents; those without one count as documents but are not returned.
    Other columns are ignored.
    """
    items = staged(items.select("item_id", "text"), "items")
    passes = max(1, math.ceil(items.count() / QUERIES))
    out = None
    for i in range(passes):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        ids, numbers, queries = {}, {}, {}
        for item_id, text in texts:
            query = ids.setdefault(item_id, len(ids))
            queries.setdefault(query, set()).update(numbers.setdefault(t, len(numbers)) for t in terms_of(text))
        names = docs.sparkSession.createDataFrame([(q, item) for item, q in ids.items()],
                                                  f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _search(staged(term_postings(docs, numbers), "postings"), queries, len(numbers))
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP).join(names, "query")
        ranked = ranked.select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def ranked_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that are most like each item of the stored benchmark."""
    return ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"))
