"""Language identification in two steps: the language family, then the language within it.

Both steps use linear support vector machines over hashed character trigrams: one per family
against all others, then one for every pair of languages of the chosen family, which vote.
Features are shares of a text's trigrams, so a text of any length is scored by averaging weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.common import in_fold, small_batches, table

# Languages by family, as ISO 639-1 codes. A language that is missing here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa si ur",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
# Labelled documents that the machines are fitted on, about, over all languages.
SAMPLE_ROWS = 3000
FEATURES = 4096
# Characters a task scores at a time; longer texts are summed over pieces.
PIECE_CHARS = 1_000_000
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


def trigram_slots(text: str) -> np.ndarray:
    """The feature of each character trigram of a lower-cased text with a blank at both ends."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    mixed = (chars[:-2] * np.uint32(0x9E3779B1) ^ chars[1:-1] * np.uint32(0x85EBCA77)
             ^ chars[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return mixed >> np.uint32(32 - 12)


def _pieces(text: str) -> Iterator[str]:
    """Cut a very long text; trigrams across a cut are counted with the piece before it."""
    for start in range(0, len(text), PIECE_CHARS):
        yield text[start:start + PIECE_CHARS + 2]


def trigram_shares(text: str) -> np.ndarray:
    counts = sum(np.bincount(trigram_slots(p), minlength=FEATURES) for p in _pieces(text))
    return (counts / counts.sum()).astype(np.float32)


@dataclass
class LanguageModel:
    """Weights (a column per machine) and biases; the first columns are families, the others pairs."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure the deciding machines are of it."""
        if not text or not self.families or not LETTER.search(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(self.weights.shape[1]), 0
        for piece in _pieces(text):
            slots = trigram_slots(piece)
            total += self.weights[slots].sum(axis=0)
            n += len(slots)
        margins = total / n + self.biases
        family = int(np.argmax(margins[:len(self.families)]))
        langs = self.families[family]
        sure = 1.0 if len(self.families) == 1 else _sigmoid(margins[family])
        votes = {lang: [0, 0.0, np.inf] for lang in langs}
        for (a, b), margin in zip(self.pairs, margins[len(self.families):]):
            for lang, m in ((a, margin), (b, -margin)):
                if lang in votes:
                    won, summed, least = votes[lang]
                    votes[lang] = [won + (m > 0), summed + m, min(least, m)]
        lang = max(langs, key=lambda x: (votes[x][:2], x))
        return lang, float(sure * (_sigmoid(votes[lang][2]) if len(langs) > 1 else 1.0))


def _sigmoid(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(2 * margin, -30, 30))))


def _support_vector_machine(x: np.ndarray, y: np.ndarray, rounds: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise hinge loss plus an L2 penalty, both classes weighing the same."""
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w, mean = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for i in range(1, rounds + 1):
        inside = (x @ w) * y < 1
        w = w - (penalty * w - (balance * y * inside) @ x) / (penalty * (i + 100))
        mean += (w - mean) / i
    return mean


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from rows of ``doc_id``, ``text`` and ``lang``; rows without a letter or a ``lang`` are left out.

    About ``sample_rows`` rows are used, equally many of each language, chosen by a hash of ``doc_id``.
    The driver receives one fixed-size vector for each of them, never a text.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], [], np.zeros((FEATURES, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, sample_rows / len(counts) / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shares = [trigram_shares(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(shares, pa.binary())],
                                             names=["lang", "shares"])

    sample = (known.where(place < F.element_at(share, F.col("lang"))).select("lang", "text")
              .mapInArrow(vectors, "lang string, shares binary").toPandas())
    x, lang = np.stack([np.frombuffer(b, np.float32) for b in sample["shares"]]), sample["lang"].to_numpy()
    # Rare trigrams count as much as common ones; the scale is folded into the weights below.
    scale = 1 / (x.std(axis=0) + 1e-4) / np.sqrt(x.shape[1])
    centre = x.mean(axis=0)
    x = np.column_stack([(x - centre) * scale, np.ones(len(x))]).astype(np.float32)
    found = sorted(set(lang))
    grouped: dict[str, list[str]] = {}
    for name in found:
        grouped.setdefault(FAMILY_OF.get(name, name), []).append(name)
    families = list(grouped.values())
    pairs = [pair for family in families for pair in combinations(family, 2)]
    machines = [_support_vector_machine(x, np.where(np.isin(lang, family), 1, -1)) for family in families]
    for a, b in pairs:
        rows = np.isin(lang, [a, b])
        machines.append(_support_vector_machine(x[rows], np.where(lang[rows] == a, 1, -1)))
    w = np.stack(machines, axis=1)
    weights = w[:-1] * scale[:, None]
    return LanguageModel(families, pairs, weights, w[-1] - centre @ weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``, from its whole text.

    A text that is null or has no letter is ``und`` with score 0.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            langs, scores = zip(*map(model.predict, batch.column("text").to_pylist())) if len(batch) else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the four fifths that are not held out."""
    docs = table(spark, root, "documents")
    model = fit_languages(docs.where(~in_fold(F.col("doc_id"), 5, 0)))
    return identify_languages(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score")
