"""Keyword criteria snapshot jobs: quality scores and negative keyword lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import month_key, round_half_up
from adtally.functions.joins import small_side
from adtally.functions.windows import position_in_group
from adtally.sources.ingest import CAMPAIGN_DEVICE_RECORDS_SQL, campaign_daily_micros
from adtally.sources.tables import Tables


def _unset(c: str):
    return F.when(F.col(c) != "UNSPECIFIED", F.col(c))


def keyword_quality_scores(criteria: DataFrame) -> DataFrame:
    """Enabled positive keywords of enabled campaigns; a 0 score and unset ratings are NULL."""
    rows = criteria.where(~F.col("negative") & (F.col("status") == "ENABLED")
                          & (F.col("campaign_status") == "ENABLED"))
    return rows.select(
        "resource_name", "client_id", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
        "keyword", "match_type",
        F.when(F.col("quality_score") != 0, F.col("quality_score")).alias("quality_score"),
        _unset("creative_quality").alias("creative_quality"),
        _unset("landing_page_quality").alias("landing_page_quality"),
        _unset("expected_ctr").alias("expected_ctr"))


def campaign_quality_scores(criteria: DataFrame) -> DataFrame:
    """Per enabled campaign: mean quality score of scored keywords (1 place) and their count."""
    keys = ["client_id", "campaign_id", "campaign_name"]
    campaigns = criteria.where(F.col("campaign_status") == "ENABLED").select(*keys).distinct()
    scores = (keyword_quality_scores(criteria).groupBy(*keys)
              .agg(F.avg("quality_score").alias("_avg"), F.count("quality_score").alias("_n")))
    return (campaigns.join(scores, keys, "left")
            .select(*keys, round_half_up("_avg", 1).alias("avg_quality_score"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("scored_keywords")))


def negative_keyword_list(criteria: DataFrame) -> DataFrame:
    """Enabled negatives at ad-group and campaign level; campaign-level rows get the
    ad group ``(Campaign level)``. ``rank`` gives the report order within the client."""
    rows = criteria.where(F.col("negative") & (F.col("status") == "ENABLED"))
    campaign_level = F.col("ad_group_id").isNull()
    rows = rows.select(
        "resource_name", "client_id", "campaign_id", "campaign_name",
        F.when(campaign_level, F.lit("")).otherwise(F.col("ad_group_id")).alias("ad_group_id"),
        F.when(campaign_level, F.lit("(Campaign level)")).otherwise(F.col("ad_group_name")).alias("ad_group_name"),
        "keyword", "match_type")
    return position_in_group(rows, ["client_id"], ["campaign_name"], ["ad_group_name", "keyword", "resource_name"],
                             "rank")


def negatives_by_month(negatives: DataFrame, campaign_daily: DataFrame, as_of: str = "2026-03-31") -> DataFrame:
    """The negative snapshot repeated for each month the client has daily data, or for
    the month of ``as_of`` when it has none."""
    months = campaign_daily.select("client_id", month_key("date").alias("_m")).distinct()
    # (client, month) pairs, broadcast when within the bound: a join shuffled on the
    # client alone would put a large client's negatives in one task
    return (negatives.join(small_side(months, "negative_months"), "client_id", "left")
            .select(F.coalesce("_m", F.lit(as_of[:7])).alias("month"), "resource_name", "client_id",
                    "campaign_id", "ad_group_id", "keyword", "match_type"))


def keyword_quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_quality_scores(Tables(spark, root).keyword_criteria)


def campaign_quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_quality_scores(Tables(spark, root).keyword_criteria)


def negative_keyword_list_job(spark: SparkSession, root: str) -> DataFrame:
    return negative_keyword_list(Tables(spark, root).keyword_criteria)


def negatives_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return negatives_by_month(negative_keyword_list(t.keyword_criteria),
                              campaign_daily_micros(t.campaign_report, t.account_registry))


# ---------------------------------------------------------------- reference SQL (DuckDB)

KEYWORD_QUALITY_SCORES_SQL = """
SELECT resource_name, client_id, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword, match_type,
       nullif(quality_score, 0) AS quality_score, nullif(creative_quality, 'UNSPECIFIED') AS creative_quality,
       nullif(landing_page_quality, 'UNSPECIFIED') AS landing_page_quality,
       nullif(expected_ctr, 'UNSPECIFIED') AS expected_ctr
FROM keyword_criteria WHERE NOT negative AND status = 'ENABLED' AND campaign_status = 'ENABLED'"""

CAMPAIGN_QUALITY_SCORES_SQL = "WITH q AS (" + KEYWORD_QUALITY_SCORES_SQL + """)
SELECT c.client_id, c.campaign_id, c.campaign_name,
       round(avg(q.quality_score)::DECIMAL(38, 12), 1)::DOUBLE AS avg_quality_score,
       count(q.quality_score)::BIGINT AS scored_keywords
FROM (SELECT DISTINCT client_id, campaign_id, campaign_name FROM keyword_criteria WHERE campaign_status = 'ENABLED') c
LEFT JOIN q ON q.client_id = c.client_id AND q.campaign_id = c.campaign_id AND q.campaign_name = c.campaign_name
GROUP BY ALL"""

NEGATIVE_LIST_CTE = """
negatives AS (
    SELECT resource_name, client_id, campaign_id, campaign_name,
           CASE WHEN ad_group_id IS NULL THEN '' ELSE ad_group_id END AS ad_group_id,
           CASE WHEN ad_group_id IS NULL THEN '(Campaign level)' ELSE ad_group_name END AS ad_group_name,
           keyword, match_type
    FROM keyword_criteria WHERE negative AND status = 'ENABLED')"""

NEGATIVE_KEYWORD_LIST_SQL = "WITH " + NEGATIVE_LIST_CTE + """
SELECT *, CAST(row_number() OVER (PARTITION BY client_id
                                  ORDER BY campaign_name, ad_group_name, keyword, resource_name) AS INT) AS rank
FROM negatives"""

NEGATIVES_BY_MONTH_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + "," + NEGATIVE_LIST_CTE + """,
months AS (SELECT DISTINCT client_id, strftime(date, '%Y-%m') AS m FROM campaign_daily)
SELECT coalesce(m.m, '2026-03') AS month, n.resource_name, n.client_id, n.campaign_id, n.ad_group_id, n.keyword,
       n.match_type
FROM negatives n LEFT JOIN months m USING (client_id)"""
