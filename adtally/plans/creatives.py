"""Review of ads: which ones are weak, wear out or lose against others in their ad group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import ratio
from adtally.sources.settings import normalize_creatives
from adtally.sources.tables import Tables


def creative_review(creatives: DataFrame, least_clicks: int = 50, drop: float = 0.25, gap: float = 2.0) -> DataFrame:
    """One row per ad and ``finding``, with the ``value`` that led to it.

    - ``poor_strength``: the ad's latest strength is POOR; no value.
    - ``worn_out``: its click-through rate in its latest seven days is more than ``drop`` below that of its
      first seven; the value is the drop as a share. Ads shown for less than two weeks are left out.
    - ``outperformed``: the best ad of the ad group converts clicks more than ``gap`` times as well as this, the
      worst one; the value is the ratio, NULL if this one never converts. Ads with fewer than ``least_clicks`` clicks don't take part.
    """
    ad = ["client_id", "ad_group_id", "ad_id"]
    spans = creatives.groupBy(*ad).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    early, late = F.col("date") < F.date_add("_first", 7), F.col("date") > F.date_sub("_last", 7)
    part = lambda c, when: F.sum(F.when(when, F.col(c)))
    ads = creatives.join(spans, ad).groupBy(*ad).agg(
        F.max_by(F.struct("campaign_id", "campaign_name", "ad_group_name", "ad_strength"), "date").alias("_now"),
        F.date_diff(F.max("_last"), F.max("_first")).alias("_days"),
        ratio(part("clicks", early), part("impressions", early)).alias("_early"),
        ratio(part("clicks", late), part("impressions", late)).alias("_late"),
        F.sum("clicks").alias("_clicks"), ratio(F.sum("conversions"), F.sum("clicks")).alias("_rate"))
    rate = F.when(F.col("_clicks") >= least_clicks, F.col("_rate"))
    groups = ads.groupBy("client_id", "ad_group_id").agg(F.max(rate).alias("_best"), F.min(rate).alias("_worst"))
    finding = lambda when, name, value: F.when(when, F.struct(F.lit(name).alias("finding"), value.cast("double").alias("value")))
    findings = F.array_compact(F.array(
        finding(F.col("_now.ad_strength") == "POOR", "poor_strength", F.lit(None)),
        finding((F.col("_days") >= 13) & (F.col("_late") < (1 - drop) * F.col("_early")), "worn_out",
                1 - F.col("_late") / F.nullif(F.col("_early"), F.lit(0.0))),
        finding((rate == F.col("_worst")) & (F.col("_best") > gap * F.col("_worst")), "outperformed",
                F.col("_best") / F.nullif(F.col("_worst"), F.lit(0.0)))))
    return ads.join(groups, ["client_id", "ad_group_id"]).select(
        "client_id", "_now.campaign_id", "_now.campaign_name", "ad_group_id", "_now.ad_group_name", "ad_id",
        F.inline(findings))


def creative_review_job(spark: SparkSession, root: str) -> DataFrame:
    return creative_review(normalize_creatives(Tables(spark, root).ad_report))
