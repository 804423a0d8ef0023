"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled documents: one of what recurs in ordinary
text, and one that also holds what recurs in toxic text but not in ordinary text. A short
window that compresses better with the second is likely toxic. A document is judged by its
two most telling windows, through thresholds calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.common import BLANKS, in_fold, small_batches, staged, table

# Labelled documents of each class that a classifier is made from, about.
SAMPLE_ROWS = 4000
WINDOW_BYTES = 24
# Blanks after each window give zstandard something to compress, so that it never stores a window as it is.
PADDING = 24
# Bytes of text a task compresses at a time; longer texts are cut into pieces.
PIECE_BYTES = 2_000_000
# Word beginnings: shortest and longest, and contexts in which one must recur to enter a dictionary.
STEM, LONGEST_STEM, LEAST_CONTEXTS = 4, 12, 5
ORDINARY_WORDS = 1000


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
        write_checksum=False, window_log=15, hash_log=14, chain_log=14, search_log=5, min_match=4,
        target_length=64, strategy=zstandard.STRATEGY_LAZY2)
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=params)


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of about ``PIECE_BYTES``, longer ones cut."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        data = (text or "").lower().encode()
        for start in range(0, len(data), PIECE_BYTES):
            rows.append(row)
            held.append(data[start:start + PIECE_BYTES])
            size += len(held[-1])
            if size >= PIECE_BYTES:
                yield rows, held
                rows, held, size = [], [], 0
    if held:
        yield rows, held


def _window_gains(pieces: list[bytes], compressors: list) -> tuple[np.ndarray, np.ndarray]:
    """For windows of about ``WINDOW_BYTES`` from one blank to another: their piece, and how many
    bytes fewer the second compressor needs. Windows are counted from the start of their piece, so
    they don't depend on the texts before it."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    blanks = np.flatnonzero(data <= 32)
    begins = np.concatenate([[0], ends[:-1]])
    at = np.searchsorted(ends, blanks, side="right")
    step = (blanks - begins[at]) // WINDOW_BYTES
    firsts = blanks[(np.diff(at << 32 | step, prepend=-1) != 0) & (step > 0)]
    starts = np.unique(np.concatenate([begins, firsts]))
    lengths = np.diff(starts, append=len(data))
    padded = np.full(len(data) + PADDING * len(starts), 32, np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(len(starts)) * PADDING, lengths)] = data
    segments = np.column_stack([starts + np.arange(len(starts)) * PADDING, lengths + PADDING]).astype(np.uint64)
    given = zstandard.BufferWithSegments(padded.tobytes(), segments.tobytes())
    ordinary, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(given, threads=1)), int, len(starts))
                       for c in compressors)
    return np.searchsorted(ends, starts, side="right"), ordinary - toxic


def top_gains(texts: list[str | None], compressors: list) -> np.ndarray:
    """The two largest window gains of every text, 0 at least."""
    best = np.zeros((len(texts), 2))
    for rows, pieces in _pieces(texts):
        piece, gains = _window_gains(pieces, compressors)
        order = np.lexsort((-gains, piece))
        piece, gains = piece[order], gains[order]
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        second = first + 1
        has = second < len(piece)
        has[has] = piece[second[has]] == piece[first[has]]
        for i, p in enumerate(piece[first]):
            found = [best[rows[p], 0], best[rows[p], 1], gains[first[i]], gains[second[i]] if has[i] else 0]
            best[rows[p]] = sorted(found)[:-3:-1]
    return best


def _with_gains(docs: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    """``keep`` (``doc_id``, or the label) with the score of every row's text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(model.ordinary), _compressor(model.toxic)]
        for batch in small_batches(batches):
            gains = top_gains(batch.column("text").to_pylist(), compressors)
            yield pa.RecordBatch.from_arrays([batch.column(keep).cast(pa.int64()), pa.array(gains[:, 0]),
                                              pa.array(gains[:, 1])], names=[keep, "gain", "next_gain"])

    return docs.select(keep, "text").mapInArrow(scored, f"{keep} long, gain double, next_gain double")


def _dictionaries(sample: DataFrame, toxic_rows: int) -> tuple[bytes, bytes]:
    """Dictionary contents from labelled texts (``text``, ``toxic``), ``toxic_rows`` of them toxic.

    Word beginnings count once for each pair of a word and the word before it, so copies and shared
    passages count once. Toxic ones must be ten times as frequent in toxic text.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), BLANKS, " ")), " ")
    pairs = (sample.select("toxic", words.alias("w"))
             .select("toxic", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "w").alias("before"),
                                                     F.col("w").alias("word"))).alias("p"))
             .select("toxic", "p.before", "p.word").where("word != ''").distinct())
    stems = (pairs.select("toxic", "word", F.explode(F.concat(
        F.array(F.lit(0)), F.when(F.length("word") >= STEM, F.sequence(
            F.lit(STEM), F.least(F.length("word"), F.lit(LONGEST_STEM)))).otherwise(F.array().cast("array<int>"))))
        .alias("n"))
        .groupBy(F.when(F.col("n") == 0, F.col("word")).otherwise(F.expr("left(word, n)")).alias("stem"),
                 (F.col("n") == 0).alias("whole"))
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_ordinary")))
    stems = staged(stems.where((F.col("in_toxic") + F.col("in_ordinary") >= LEAST_CONTEXTS)), "stems")
    totals = stems.where("whole").agg(F.sum("in_toxic"), F.sum("in_ordinary")).first()
    n_toxic, n_ordinary = (max(1, t or 0) for t in totals)
    common = [r.stem for r in stems.where("whole").orderBy(F.desc("in_ordinary"), "stem").limit(ORDINARY_WORDS).collect()]
    telling = stems.where(~F.col("whole") & (F.col("in_toxic") >= max(LEAST_CONTEXTS, toxic_rows // 50)) & (
        F.col("in_toxic") / n_toxic >= 10 * (F.col("in_ordinary") + 1) / n_ordinary))
    counts = {r.stem: r.in_toxic for r in telling.orderBy(F.desc("in_toxic"), "stem").limit(2000).collect()}
    # A beginning that nearly always goes on in one way is covered by the longer one.
    longer = {s[:-1] for s, n in counts.items() if n >= 0.8 * counts.get(s[:-1], 1e18)}
    kept = sorted((n, s) for s, n in counts.items() if s not in longer)
    ordinary = " ".join(["", *reversed(common), ""]).encode()
    return ordinary, ordinary + " ".join(["", *(s for _, s in kept)]).encode() + b" " * 8


def _calibrated(gains: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the two gains, by Newton's method."""
    x = np.column_stack([np.ones(len(gains)), gains / 10])
    w, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ w)
    return float(w[0]), float(w[1] / 10), float(w[2] / 10)


def fit_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1; nulls are left out).

    About ``sample_rows`` rows of each class are used, chosen by a hash of ``doc_id``. The thresholds are
    calibrated on half of them with dictionaries made from the other half; the final dictionaries use all. Without rows of one class every score is 0.
    """
    known = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select("doc_id", "toxic", "text")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(b" " * 8, b" " * 8, (-30.0, 0.0, 0.0))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, sample_rows / counts[1]).otherwise(sample_rows / counts[0])
    sample = staged(known.where(place < share).withColumn("_half", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2))),
                    "toxicity-sample")
    toxic_rows = min(counts[1], sample_rows)
    half = ToxicityModel(*_dictionaries(sample.where("_half = 0"), toxic_rows // 2), (0.0, 0.0, 0.0))
    unseen = _with_gains(sample.where("_half = 1"), half, "toxic").toPandas()
    weights = _calibrated(unseen[["gain", "next_gain"]].to_numpy(), unseen["toxic"].to_numpy())
    return ToxicityModel(*_dictionaries(sample, toxic_rows), weights)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) for every row of ``docs``.

    The whole text counts, however long. A null, empty or blank text scores as one without a toxic window.
    """
    base, gain, next_gain = (F.lit(float(w)) for w in model.weights)
    z = base + gain * F.col("gain") + next_gain * F.col("next_gain")
    return _with_gains(docs, model, "doc_id").select("doc_id", (1 / (1 + F.exp(-z))).alias("score"))


def corpus_model(spark: SparkSession, root: str) -> ToxicityModel:
    """A model from the stored labels, without the third of documents that is held out."""
    labels = table(spark, root, "labels").select("doc_id", "toxic").where(~in_fold(F.col("doc_id"), 3, 1))
    return fit_toxicity(table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_job(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, and whether its label could have been learnt."""
    docs = table(spark, root, "documents")
    return toxicity_scores(docs, corpus_model(spark, root)).select(
        "doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
