"""From stored documents to a training mix, stage by stage.

``STAGES`` names the stages in order. Each takes the session, the documents its predecessor kept and
the folder of stored tables, and returns documents; the last one adds how many copies of each the mix takes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.common import n_words, staged, table
from adtally.llm.decontaminate import find_leaks
from adtally.llm.mixing import mix
from adtally.llm.quality import judge_quality
from adtally.llm.similar_docs import similar_documents
from adtally.llm.toxicity import corpus_model, toxicity_scores

TOXIC = 0.7
# Documents count as copies from this Jaccard similarity in percent, of their sets of runs of so many words.
COPY_PERCENT = 80
COPY_WORDS = 5
# Items of fewer words, such as a single common word, are no reason to drop a document.
LEAK_WORDS = 8


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``rejected``, in all their columns."""
    return docs.join(staged(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``, of several the smallest. Only rows of repeated ids are shuffled."""
    again = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    rows = docs.join(again, "doc_id", "left_semi").select(docs.columns)
    return _without(docs, again).unionByName(
        rows.groupBy("doc_id").agg(F.min(F.struct(docs.columns)).alias("_row")).select("_row.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the stored labels doesn't take for toxic."""
    scores = toxicity_scores(docs, corpus_model(spark, root))
    return _without(docs, scores.where(F.col("score") >= TOXIC))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents within the quality limits and not far from others of their language and source."""
    return _without(docs, judge_quality(docs).where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones, once. Documents without text all stay."""
    return _without(_once(docs), similar_documents(docs, COPY_WORDS, COPY_PERCENT).where("component_id != doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the stored benchmark of at least ``LEAK_WORDS`` words; shorter ones are logged."""
    leaks = staged(find_leaks(docs, table(spark, root, "benchmark")), "leaks")
    short = leaks.where(F.col("item_words") < LEAK_WORDS).agg(F.countDistinct("item_id"), F.countDistinct("doc_id")).first()
    if short[0]:
        logging.getLogger(__name__).warning("%d short benchmark items occur in %d documents, which are kept", *short)
    return _without(docs, leaks.where(F.col("item_words") >= LEAK_WORDS))


def take_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the mix of sources takes, with ``copies``: how often."""
    taken = mix(docs, n_words(F.col("text"))).where("taken > 0")
    copies = taken.groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return docs.drop("copies").join(copies, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("mixing to target weights", take_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
