"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue up in shuffled order, each source up to three times over.
A document's virtual finish time is the size its source has queued up to and including
it, divided by the source's target. All documents are then range-sorted by that time
and taken until the total budget is used up, so every source advances towards its target
at the same pace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.common import n_words, running_total, staged, table

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, weigh ``weights``, repeating, and share the sum
    of all sizes. No target exceeds ``max_repeats`` times its source's size; what is left
    over is shared again by weight among the sources below that.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_last", F.col("source").isNull()).withColumn("_one", F.lit(1)))
    ranked = running_total(sources, ["_last", "source"], "_one", "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = staged(ranked.withColumn("_weight", weight)
                    .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats))), "sources")
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    # The share of one unit of weight rises until no more sources reach their cap.
    share, full = 0.0, -1
    while True:
        capped = F.col("_cap") <= F.lit(share) * F.col("_weight")
        n, used, weights_left = ranked.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, F.col("_cap")).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("_weight")))).first()
        if n == full or not weights_left:
            break
        full, share = n, (total - used) / weights_left
    return ranked.select("source", "source_size",
                         F.least(F.col("_cap"), F.lit(share) * F.col("_weight")).alias("target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS,
        max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``source``): how much of it the mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and ``taken``,
    the size times the number of copies taken (0 to ``max_repeats``). Documents are taken
    whole, so a source may end one document away from its target. The order depends on
    ``seed`` and ``doc_id`` alone, so reruns agree; repeated ids are told apart by size.
    A document of size 0 is never taken. An empty table gives no rows.
    """
    sizes = staged(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, max_repeats), "targets")
    known = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("d.doc_id", "d.source", "d.size", "t.source_size", "t.target")
             .withColumn("_shuffled", F.xxhash64(F.lit(seed), "doc_id")))
    order = ["source", "_shuffled", "doc_id", "size"]
    queued = staged(running_total(known, order, "size", "_queued", group="source"), "queued")
    copies = (queued.where((F.col("size") > 0) & (F.col("target") > 0))
              .withColumn("_round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("_finish", (F.col("_round") * F.col("source_size") + F.col("_queued")) / F.col("target"))
              .select("_finish", "source", "doc_id", "_queued", "_round", "size"))
    served = running_total(copies, ["_finish", "source", "doc_id", "_queued", "_round"], "size", "_served")
    budget = int(sizes.agg(F.sum("size")).first()[0] or 0)
    taken = (served.where(F.col("_served") <= budget).groupBy("doc_id", "_queued")
             .agg(F.sum("size").alias("taken")))
    return (queued.join(taken, ["doc_id", "_queued"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by words, sources weighing 1, 2 and 3 in turn."""
    return mix(table(spark, root, "documents"), n_words(F.col("text")))
