"""Funded applications as conversions that the ad platform can import, so that its bidding learns which clicks pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.joins import small_side
from adtally.session import new_run_folder
from adtally.sources.sinks import stage
from adtally.sources.tables import Tables


def upload_actions(actions: DataFrame, registry: DataFrame, listing: DataFrame) -> DataFrame:
    """The conversion action that a client's uploads go to: of the enabled ones on its current accounts the oldest id."""
    accounts = registry.where(F.col("removed_at").isNull() & F.col("client_id").isNotNull()).select("client_id", "customer_id")
    open_ = actions.where((F.col("type") == "UPLOAD_CLICKS") & (F.col("status") == "ENABLED")).select(
        "customer_id", "conversion_action_id", F.col("name").alias("conversion_name"), "counting_type", "default_value",
        F.coalesce("always_use_default_value", F.lit(False)).alias("always_default"), "click_through_lookback_days")
    chosen = open_.join(accounts, "customer_id").groupBy("client_id").agg(
        F.min_by(F.struct(*open_.columns), "conversion_action_id").alias("_action")).select("client_id", "_action.*")
    return chosen.join(listing.select("customer_id", "currency_code"), "customer_id", "left")


def conversions_to_upload(apps: DataFrame, clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Funded applications completed within the look-back of their click, one row each; ``actions`` as :func:`upload_actions`.

    A click delivered or stored several times counts from its first day. Where the action counts one conversion per click,
    the first completion stays.
    """
    funded = apps.where(F.col("funded") & (F.col("click_id") != "")).withColumnRenamed("click_id", "gclid")
    # Only clicks that a funded application names are grouped.
    named = clicks.join(funded.select("client_id", "gclid"), ["client_id", "gclid"], "left_semi")
    first_day = named.groupBy("client_id", "gclid").agg(F.min("date").alias("_clicked"))
    days = F.datediff(F.to_date("report_completion_timestamp"), "_clicked")
    rows = (funded.join(first_day, ["client_id", "gclid"]).join(small_side(actions, "upload_actions"), "client_id")
            .where(days.between(0, F.col("click_through_lookback_days"))))
    value = F.when(F.col("always_default") | F.col("lifetime_value").isNull(), F.col("default_value")).otherwise(
        F.col("lifetime_value"))
    rows = rows.select("application_id", "client_id", "customer_id", "gclid", "conversion_name",
                       F.col("report_completion_timestamp").alias("conversion_time"), value.alias("conversion_value"),
                       "currency_code", "counting_type")
    single = F.col("counting_type") == "ONE_PER_CLICK"
    first = rows.where(single).groupBy("client_id", "gclid").agg(
        F.min_by(F.struct(*rows.columns), F.struct("conversion_time", "application_id")).alias("_row")).select("_row.*")
    return rows.where(~single).unionByName(first).drop("counting_type")


def write_uploads(conversions: DataFrame, path: str) -> None:
    """One CSV file per account, as the platform takes them, with the times in UTC."""
    columns = {"gclid": "Google Click ID", "conversion_name": "Conversion Name", "conversion_time": "Conversion Time",
               "conversion_value": "Conversion Value", "currency_code": "Conversion Currency"}
    time = F.date_format("conversion_time", "yyyy-MM-dd HH:mm:ss'+00:00'")
    (conversions.withColumn("conversion_time", time).repartition("customer_id")
     .select("customer_id", *[F.col(c).alias(name) for c, name in columns.items()])
     .write.partitionBy("customer_id").options(header=True, escape='"').csv(path))


def offline_conversion_upload_job(spark: SparkSession, root: str) -> DataFrame:
    """The conversions to upload, also written as one file per account in a new folder under the checkpoint directory."""
    t = Tables(spark, root)
    actions = upload_actions(t.conversion_actions, t.account_registry, t.account_listing)
    out = stage(spark, conversions_to_upload(t.loan_applications, t.ad_clicks, actions), "conversion_upload")
    write_uploads(out, new_run_folder(spark, "conversion_upload_files"))
    return out


OFFLINE_CONVERSION_UPLOAD_SQL = """
WITH actions AS (
    SELECT DISTINCT ON (r.client_id) r.client_id, a.*
    FROM conversion_actions a JOIN account_registry r USING (customer_id)
    WHERE a.type = 'UPLOAD_CLICKS' AND a.status = 'ENABLED' AND r.removed_at IS NULL AND r.client_id IS NOT NULL
    ORDER BY r.client_id, a.conversion_action_id),
first_clicks AS (SELECT client_id, gclid, min(date) AS clicked FROM ad_clicks GROUP BY ALL),
found AS (
    SELECT p.*, c.gclid, a.customer_id, a.name, a.default_value, a.always_use_default_value, a.counting_type,
           row_number() OVER (PARTITION BY p.client_id, c.gclid ORDER BY p.report_completion_timestamp, p.application_id) AS nth
    FROM loan_applications p JOIN first_clicks c ON c.client_id = p.client_id AND c.gclid = p.click_id
    JOIN actions a ON a.client_id = p.client_id
    WHERE p.funded AND p.click_id <> ''
      AND date_diff('day', c.clicked, p.report_completion_timestamp::DATE) BETWEEN 0 AND a.click_through_lookback_days)
SELECT application_id, client_id, customer_id, gclid, name AS conversion_name, report_completion_timestamp AS conversion_time,
       CASE WHEN always_use_default_value OR lifetime_value IS NULL THEN default_value ELSE lifetime_value END AS conversion_value,
       (SELECT max(currency_code) FROM account_listing l WHERE l.customer_id = found.customer_id) AS currency_code
FROM found WHERE counting_type <> 'ONE_PER_CLICK' OR nth = 1"""
