"""URL block and allow rules held in a cascade of Bloom filters.

A rule is a host and a path. It fits the host and all its subdomains, for paths that
start with the rule's. Every URL therefore has a bounded set of keys that could be rules:
each suffix of its host with each prefix of its path of a length that rules have.

The first filter of a cascade encodes the listed keys, the second those unlisted keys of
the corpus that pass the first, the third the listed keys that pass the second, and so on
until nothing passes by mistake. Walking down the levels then tells exactly, for every
key of the corpus, whether it is listed. URLs are judged where they are read: there is no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.common import staged, table

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# An even number of levels can follow for any input; more would mean equal 128-bit hashes.
MAX_LEVELS = 200


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit, as ``host || path``, longest first (of equals, the longer host)."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(lengths, lambda n: F.struct(
        (F.length(s) + n).alias("length"), F.length(s).alias("host_length"),
        F.concat(s, F.substring(path, F.lit(1), n)).alias("key")))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sort_array(keys, asc=False), lambda k: k["key"]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed(keys: np.ndarray | pd.DataFrame) -> np.ndarray:
    """Two 64-bit hashes per key as unsigned integers, one row each."""
    return np.asarray(keys, dtype=np.int64).reshape(-1, 2).view(np.uint64)


@dataclass
class BloomLevel:
    """A Bloom filter over pairs of 64-bit hashes, hashed anew for each level."""

    bits: np.ndarray
    hashes: int
    level: int

    @classmethod
    def of(cls, keys: np.ndarray, rate: float, level: int) -> BloomLevel:
        size = max(64, math.ceil(len(keys) * math.log2(1 / rate) / math.log(2)))
        made = cls(np.zeros(size, dtype=bool), max(1, round(math.log2(1 / rate))), level)
        for slots in made._slots(keys):
            made.bits[slots] = True
        return made

    def _slots(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(self.hashes):
            salt = np.uint64((self.level * 64 + i + 1) * 0x9E3779B97F4A7C15 % 2**64)
            yield _mixed(keys[:, 0] ^ _mixed(keys[:, 1] + salt)) % np.uint64(len(self.bits))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.bits[slots] for slots in self._slots(keys)])


@dataclass
class BloomCascade:
    """Exact membership for every key of the universe the cascade was built over."""

    levels: list[BloomLevel]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """A key is listed if the first level without it has an odd number, or none is without it and the last is even."""
        listed = np.zeros(len(keys), dtype=bool)
        left = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            passed = level.holds(keys[left])
            listed[left[~passed]] = i % 2 == 1
            left = left[passed]
        listed[left] = len(self.levels) % 2 == 1
        return listed


def _hash_pair(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(F.lit(1), key)]


def build_cascade(universe: DataFrame, listed: np.ndarray) -> BloomCascade:
    """A cascade that tells the ``listed`` hash pairs from all others in ``universe``.

    ``universe`` has two columns of hashes and may repeat or hold listed keys. The first filter's
    false positive rate is the ratio of listed to other keys, so what passes it by mistake, and is
    gathered on the driver for the next levels, is about as much as the list itself.
    """
    if not len(listed):
        return BloomCascade([BloomLevel.of(listed, 0.5, 0)])
    first = BloomLevel.of(listed, min(0.5, len(listed) / max(1, universe.count())), 0)
    known = {tuple(k) for k in listed.tolist()}

    def passing(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[first.holds(hashed(frame))]

    passed = hashed(universe.mapInPandas(passing, universe.schema).toPandas())
    others = np.array([k for k in passed.tolist() if tuple(k) not in known], dtype=np.uint64).reshape(-1, 2)
    levels, encoded, rest = [first], listed, others
    while len(rest):
        if len(levels) > MAX_LEVELS:
            raise ValueError("a listed and an unlisted key have equal hashes")
        levels.append(BloomLevel.of(rest, 0.5, len(levels)))
        encoded, rest = rest, encoded[levels[-1].holds(encoded)]
    return BloomCascade(levels)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): the longest rule that fits and its verdict.

    ``rules`` holds host, path and ``block`` or ``allow``; of rules with one host and path the last
    counts. Returns ``page_id``, ``host``, ``path``, ``rule`` (``host || path``, else null) and
    ``verdict``; a URL that no rule fits is allowed. A null URL, or one without ``://``, has an empty
    host and path, which no rule fits.
    """
    verdicts = {host + path: verdict for host, path, verdict in rules}
    lengths = sorted({len(path) for _, path, _ in rules})
    spark = pages.sparkSession
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths))
    universe = staged(judged.select(F.explode("keys").alias("key")).distinct()
                      .select(*[h.alias(f"h{i}") for i, h in enumerate(_hash_pair(F.col("key")))]), "url-keys")
    named = spark.createDataFrame([*verdicts.items()], "key string, verdict string")
    rule_hashes = named.select(*_hash_pair(F.col("key")), "verdict").toPandas()
    listed = hashed(rule_hashes.iloc[:, :2])
    blocked = hashed(rule_hashes[rule_hashes.verdict == "block"].iloc[:, :2])
    is_rule = build_cascade(universe, listed)
    # Which of the rules block is asked of listed keys only, so the list is the universe here.
    is_block = build_cascade(spark.createDataFrame(pd.DataFrame(listed.view(np.int64), columns=["h0", "h1"])), blocked)

    @F.pandas_udf("at int, blocked boolean")
    def first_rule(h0: pd.Series, h1: pd.Series) -> pd.DataFrame:
        counts = h0.map(len).to_numpy()
        if not counts.sum():
            return pd.DataFrame({"at": np.zeros(len(h0), int), "blocked": False})
        keys = hashed(np.column_stack([np.concatenate(h0.to_numpy()), np.concatenate(h1.to_numpy())]))
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
        hits = np.flatnonzero(is_rule.holds(keys))
        rows, first = np.unique(row[hits], return_index=True)
        at, block = np.zeros(len(counts), int), np.zeros(len(counts), bool)
        at[rows] = place[hits[first]] + 1
        block[rows] = is_block.holds(keys[hits[first]])
        return pd.DataFrame({"at": at, "blocked": block})

    hashes = [F.transform("keys", lambda k: _hash_pair(k)[0]), F.transform("keys", lambda k: _hash_pair(k)[1])]
    return (judged.withColumn("found", first_rule(*hashes))
            .select("page_id", "host", "path",
                    F.when(F.col("found.at") > 0, F.get("keys", F.col("found.at") - 1)).alias("rule"),
                    F.when(F.col("found.blocked"), "block").otherwise("allow").alias("verdict")))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored page's URL judged by the default rules."""
    return judge_urls(table(spark, root, "pages"))
