"""Words and short phrases in search terms on which money is spent without conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import sum_money
from adtally.sources.ingest import search_terms_micros
from adtally.sources.tables import Tables


def _runs(n: int) -> Column:
    """All runs of ``n`` neighbouring ``_words``."""
    return F.transform(F.sequence(F.lit(1), F.size("_words") - (n - 1)), lambda at: F.struct(
        F.array_join(F.slice("_words", at, n), " ").alias("phrase"), F.lit(n).alias("words")))


def search_term_phrases(terms: DataFrame, longest: int = 3) -> DataFrame:
    """Spend per client and phrase of one to ``longest`` neighbouring words.

    Terms that differ in case or white space only are one term. A term counts once for each of its
    phrases. ``wasted_cost`` is the cost of the terms that have no conversion in total.
    """
    words = F.array_remove(F.split(F.lower("search_term"), r"(?U)\s+"), "")
    totals = (terms.withColumn("_words", words).where(F.size("_words") > 0).groupBy("client_id", "_words")
              .agg(*[F.sum(c).alias(c) for c in ("clicks", "cost_micros", "conversions")]))
    none = F.array().cast("array<struct<phrase:string,words:int>>")
    phrases = F.flatten(F.array(*[F.when(F.size("_words") >= n, _runs(n)).otherwise(none) for n in range(1, longest + 1)]))
    wasted = F.when(F.coalesce("conversions", F.lit(0.0)) == 0, F.col("cost_micros")).otherwise(0)
    return (totals.withColumn("_wasted", wasted)
            .select("client_id", "clicks", "cost_micros", "conversions", "_wasted", F.inline(F.array_distinct(phrases)))
            .groupBy("client_id", "phrase", "words")
            .agg(F.count("*").alias("terms"), F.sum("clicks").alias("clicks"), sum_money("cost_micros").alias("cost"),
                 F.sum("conversions").alias("conversions"), sum_money("_wasted").alias("wasted_cost")))


def search_term_phrases_job(spark: SparkSession, root: str) -> DataFrame:
    return search_term_phrases(search_terms_micros(Tables(spark, root).search_term_report))
