"""The periods in which a campaign kept one name and status, for reports over renamed campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.sources.ingest import CAMPAIGN_DEVICE_RECORDS_SQL, campaign_daily_micros
from adtally.sources.tables import Tables


def campaign_history(campaign_daily: DataFrame) -> DataFrame:
    """One row per unbroken run of a campaign's days with equal name and status.

    ``valid_to`` is the day before the next run, NULL for the last. Days without a row break no run.
    """
    series = Window.partitionBy("client_id", "campaign_id").orderBy("date")
    named = F.struct("campaign_name", "campaign_status")
    runs = campaign_daily.select("client_id", "campaign_id", "date", "campaign_name", "campaign_status",
                                 (~named.eqNullSafe(F.lag(named).over(series))).cast("int").alias("_new"))
    runs = runs.withColumn("_run", F.sum("_new").over(series))
    periods = runs.groupBy("client_id", "campaign_id", "_run", "campaign_name", "campaign_status").agg(
        F.min("date").alias("valid_from"), F.count("*").alias("days"))
    following = F.lead("valid_from").over(Window.partitionBy("client_id", "campaign_id").orderBy("valid_from"))
    return periods.select("client_id", "campaign_id", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                          "campaign_name", "campaign_status", "days")


def campaign_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return campaign_history(campaign_daily_micros(t.campaign_report, t.account_registry))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CAMPAIGN_HISTORY_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY client_id, campaign_id ORDER BY date)
              - row_number() OVER (PARTITION BY client_id, campaign_id, campaign_name, campaign_status ORDER BY date) AS run
      FROM campaign_daily),
p AS (SELECT client_id, campaign_id, campaign_name, campaign_status, min(date) AS valid_from, count(*) AS days
      FROM r GROUP BY client_id, campaign_id, campaign_name, campaign_status, run)
SELECT client_id, campaign_id, valid_from,
       lead(valid_from) OVER (PARTITION BY client_id, campaign_id ORDER BY valid_from) - 1 AS valid_to,
       campaign_name, campaign_status, days
FROM p"""
