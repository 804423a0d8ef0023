"""Streaming click attribution: clicks and applications arrive as append-only
streams and are matched with a stream-stream inner join.

An application matches a click row of the same client and click id when its
completion lies in ``[first instant of the click's month, + lookahead months)``.
That condition is month-anchored, which Spark cannot use to evict join state, so
the join also carries the looser event-time bounds ``click - 31 days`` to
``click + 31 * lookahead days`` that imply nothing extra but let the watermarks
drop old state. Rows later than the allowed lateness may be dropped; the batch
restatement stays the source of truth.

Matches go to an exactly-once file sink; the daily totals are an aggregation
over the stored matches, so a restart from the checkpoint never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.exprs import as_int_flag
from adtally.session import new_run_folder
from adtally.sources.schemas import SCHEMAS
from adtally.sources.tables import table_glob


def match_streams(clicks: DataFrame, apps: DataFrame, lookahead: int = 2, lateness_days: int = 62) -> DataFrame:
    """Streaming DataFrame of (click row, application) matches."""
    c = (clicks.select("client_id", "gclid", "date", F.to_timestamp("date").alias("click_ts"))
         .withWatermark("click_ts", f"{lateness_days} days").alias("c"))
    a = (apps.where(F.col("click_id").isNotNull() & (F.col("click_id") != ""))
         .select(F.col("client_id").alias("a_client"), "click_id", "application_id", "approved", "funded",
                 "lifetime_value", F.col("report_completion_timestamp").alias("done_ts"))
         .withWatermark("done_ts", f"{lateness_days} days").alias("a"))
    month_start = F.to_timestamp(F.trunc(F.col("c.date"), "month"))
    cond = ((F.col("c.client_id") == F.col("a.a_client"))
            & (F.col("c.gclid") == F.col("a.click_id"))
            & (F.col("a.done_ts") >= month_start)
            & (F.col("a.done_ts") < F.to_timestamp(F.add_months(F.trunc(F.col("c.date"), "month"), lookahead)))
            & (F.col("a.done_ts") >= F.col("c.click_ts") - F.expr("INTERVAL 31 DAYS"))
            & (F.col("a.done_ts") <= F.col("c.click_ts") + F.expr(f"INTERVAL {31 * lookahead} DAYS")))
    return c.join(a, cond, "inner").select(
        F.col("c.client_id").alias("client_id"), F.col("c.date").alias("date"), "application_id",
        as_int_flag("approved").alias("approved"), as_int_flag("funded").alias("funded"),
        F.coalesce("lifetime_value", F.lit(0.0)).alias("value"))


def start_streaming_attribution(clicks: DataFrame, apps: DataFrame, matches_path: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    writer = (match_streams(clicks, apps).writeStream.format("parquet")
              .option("path", matches_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_totals(matches: DataFrame) -> DataFrame:
    """Daily attributed totals per client from stored matches."""
    return matches.groupBy("client_id", "date").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("approved").cast("bigint").alias("approved"),
        F.sum("funded").cast("bigint").alias("funded"), F.sum("value").alias("value"))


def read_daily_totals(spark: SparkSession, matches_path: str) -> DataFrame:
    schema = "client_id STRING, date DATE, application_id BIGINT, approved INT, funded INT, value DOUBLE"
    return daily_totals(spark.read.schema(schema).parquet(matches_path))


def streaming_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the attribution stream over the stored clicks and applications until caught
    up and return the daily totals of the stored matches."""
    run = new_run_folder(spark, "streaming_attribution")
    clicks = spark.readStream.schema(SCHEMAS["ad_clicks"]).parquet(table_glob(root, "ad_clicks"))
    apps = spark.readStream.schema(SCHEMAS["loan_applications"]).parquet(table_glob(root, "loan_applications"))
    matches = os.path.join(run, "matches")
    query = start_streaming_attribution(clicks, apps, matches, os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return read_daily_totals(spark, matches)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAMING_ATTRIBUTION_SQL = """
SELECT c.client_id, c.date, count(*)::BIGINT AS apps, count(*) FILTER (WHERE a.approved)::BIGINT AS approved,
       count(*) FILTER (WHERE a.funded)::BIGINT AS funded, sum(coalesce(a.lifetime_value, 0.0)) AS value
FROM ad_clicks c JOIN loan_applications a ON a.client_id = c.client_id AND a.click_id = c.gclid
 AND a.report_completion_timestamp >= CAST(date_trunc('month', c.date) AS TIMESTAMP) AT TIME ZONE 'UTC'
 AND a.report_completion_timestamp < CAST(date_trunc('month', c.date) + INTERVAL 2 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY c.client_id, c.date"""
