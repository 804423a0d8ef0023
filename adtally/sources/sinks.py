"""Writing results: partitioned Parquet tables, the registered keyword fact, the
spend feed text file, per-client JSON report documents and the action log.

Partitioned writes use dynamic partition overwrite: only the partitions present
in the written rows are replaced, so an empty result leaves what is stored, and a
re-delivered day or a rerun month replaces exactly its own partitions. Where a
restatement must also empty partitions that no longer have rows, those are
overwritten with no rows through the table, never removed by hand.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import month_key
from adtally.session import new_run_folder
from adtally.sources.ingest import CAMPAIGN_DEVICE_RECORDS_SQL, campaign_daily_micros, in_month
from adtally.sources.schemas import KEYWORD_FACT_SCHEMA
from adtally.sources.tables import Tables


# Bytes below which the tasks that write a partitioned table are merged.
SMALLEST_TASK = "16k"


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str] | None = None,
                     files: int | None = None) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; others are kept.

    By default rows are rebalanced on the partition columns: adaptive execution
    sizes the write tasks, so small partitions are written whole by few tasks, and
    a large client's partition is split over several tasks instead of one. Each
    file is sorted by ``sort_cols`` for row-group skipping. ``files=1`` gives exactly
    one file per partition, for aggregated outputs whose readers expect one. Thousands of small
    partitions take time to create rather than to fill, so even little data is left to as many
    tasks as can run at once.
    """
    out = df
    if files == 1:
        out = out.repartition(*[F.col(c) for c in partition_cols])
    else:
        out = out.hint("rebalance", *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    conf, least = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = conf.get(least)
    conf.set(least, SMALLEST_TASK)
    try:
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(path))
    finally:
        conf.set(least, before)


def stage(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint directory and read it
    back: the result no longer depends on its lineage, so a lost executor costs a
    re-read, not a recomputation, and later steps can use it twice."""
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _place(location: str) -> str:
    """A location to compare: ``file:/a``, ``file:///a/`` and ``/a`` are one place."""
    return re.sub(r"^file:/*", "/", location.rstrip("/"))


def register_table(spark: SparkSession, name: str, path: str, schema_ddl: str, partition_cols: list[str]) -> None:
    """Declare the external Parquet table over ``path`` and discover partitions written since.

    A table of that name at another location is left alone and raises ``ValueError``."""
    if spark.catalog.tableExists(name):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        if location is None or _place(location["data_type"]) != _place(path):
            raise ValueError(f"table {name} already exists at another location than {path}")
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_sql_text(path)}")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


FACT_COLUMNS = [c.split()[0] for c in KEYWORD_FACT_SCHEMA.split(", ")]


def write_keyword_fact(spark: SparkSession, fact: DataFrame, path: str, month: str,
                       table: str = "keyword_fact") -> DataFrame:
    """Store one month of the keyword fact in the declared schema, partitioned by client
    and month, register the table and return the stored month.

    A rerun of the month replaces exactly its partitions; a client that no longer has
    rows in the month gets its partition overwritten with no rows.
    """
    rows = fact.select(*[F.col(c).cast(t) for c, t in (x.split() for x in KEYWORD_FACT_SCHEMA.split(", "))],
                       F.lit(month).alias("month"))
    return replace_months(spark, rows, path, [month], table).select(*FACT_COLUMNS)


def replace_months(spark: SparkSession, rows: DataFrame, path: str, months: list[str], table: str) -> DataFrame:
    """Make the stored (client, month) partitions of ``months`` equal ``rows``.

    ``rows`` carry ``client_id`` and ``month`` last, in table order. They are staged
    once; present partitions are replaced by dynamic overwrite; stored partitions of
    those months without rows now are overwritten with no rows. Reruns give the same
    table, and other months are untouched. Returns the rows from their staged copy, which stays
    readable when a later run replaces the months again.
    """
    staged = stage(spark, rows, "replace_months")
    data_cols = [c for c in staged.columns if c not in ("client_id", "month")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in staged.schema.fields
                       if f.name not in ("client_id", "month"))
    register_table(spark, table, path, schema + ", client_id string, month string", ["client_id", "month"])
    staged.select(*data_cols, "client_id", "month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").insertInto(table)
    # partition metadata only: bounded by clients x months
    present = {(r["client_id"], r["month"]) for r in staged.select("client_id", "month").distinct().collect()}
    no_rows = ("SELECT * FROM (SELECT " + ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in staged.schema.fields
        if f.name not in ("client_id", "month")) + ") WHERE false")
    for spec in [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]:
        parts = dict((k, unquote(v)) for k, v in (p.split("=", 1) for p in spec.split("/")))
        key = (parts["client_id"], parts["month"])
        if key[1] in months and key not in present:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (client_id = {_sql_text(key[0])}, "
                      f"month = {_sql_text(key[1])}) {no_rows}")
    return staged


def default_warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder, where tables last from run to run."""
    return spark.conf.get("spark.sql.warehouse.dir")


SPEND_FEED_HEADER = "Campaign ID,Ad group,Day,Clicks,Cost,Conversions"


def spend_feed(campaign_daily: DataFrame, registry: DataFrame, month: str) -> DataFrame:
    """A month of daily campaign spend for accounts not removed from the registry; the
    ``ad_group`` column holds the campaign name, as the partner's format expects."""
    live = registry.where(F.col("removed_at").isNull()).select("customer_id").distinct()
    rows = campaign_daily.where(month_key("date") == month).join(live, "customer_id", "left_semi")
    return rows.select("client_id", "campaign_id", F.col("campaign_name").alias("ad_group"),
                       F.col("date").alias("day"), F.col("clicks").cast("bigint").alias("clicks"),
                       (F.col("cost_micros").cast("decimal(38,0)") / F.lit(1_000_000)).cast("double").alias("cost"),
                       "conversions")


def write_spend_feed(feed: DataFrame, path: str, month: str) -> str:
    """Write the feed as one CSV text file for the month: two blank lines, the header,
    then one line per row. The month of campaign-level rows (campaigns x days) is
    gathered into a single writer because the partner takes one file."""
    # Decimal notation however small the number, without closing zeros.
    plain = lambda c: F.regexp_replace(F.col(c).cast("decimal(38,6)").cast("string"), r"(\.\d+?)0+$", "$1")
    name = F.concat(F.lit('"'), F.regexp_replace("ad_group", '"', '""'), F.lit('"'))
    body = feed.select(F.lit(3).alias("_part"), "client_id", "campaign_id", "day",
                       F.concat_ws(",", F.col("campaign_id"), name, F.col("day").cast("string"),
                                   F.col("clicks").cast("string"), plain("cost"), plain("conversions")).alias("value"))
    spark = feed.sparkSession
    head = spark.createDataFrame([(0, ""), (1, ""), (2, SPEND_FEED_HEADER)], "_part int, value string").select(
        "_part", F.lit(None).cast("string").alias("client_id"), F.lit(None).cast("string").alias("campaign_id"),
        F.lit(None).cast("date").alias("day"), "value")
    target = os.path.join(path, f"month={month}")
    (head.unionByName(body).repartition(1).sortWithinPartitions("_part", "client_id", "campaign_id", "day")
     .select("value").write.mode("overwrite").text(target))
    return target


def write_report(docs: DataFrame, path: str) -> None:
    """One nested JSON document per client (``client_id`` partition folders)."""
    docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("client_id").json(path)


def append_action_log(entries: DataFrame, path: str) -> None:
    """Append action log entries (timestamp, action type, JSON details) as JSON lines."""
    entries.write.mode("append").json(path)


def spend_feed_export_job(spark: SparkSession, root: str, month: str = "2026-02", out: str | None = None) -> DataFrame:
    """The month's spend feed, also written as the partner's file under ``out`` (a new
    folder under the checkpoint directory by default)."""
    t = Tables(spark, root)
    daily = campaign_daily_micros(in_month(t.campaign_report, month), t.account_registry)
    feed = stage(spark, spend_feed(daily, t.account_registry, month), "spend_feed")
    write_spend_feed(feed, out or new_run_folder(spark, "spend_feed"), month)
    return feed


# ---------------------------------------------------------------- reference SQL (DuckDB)

SPEND_FEED_EXPORT_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + """,
daily AS (
    SELECT client_id, date, campaign_id, min(customer_id) AS customer_id,
           arg_max(campaign_name, (landed_at, campaign_name)) AS campaign_name,
           sum(clicks)::BIGINT AS clicks, sum(cost_micros) AS cost_micros, sum(conversions) AS conversions
    FROM device_records GROUP BY client_id, date, campaign_id)
SELECT client_id, campaign_id, campaign_name AS ad_group, date AS day, clicks, cost_micros / 1e6 AS cost, conversions
FROM daily
WHERE strftime(date, '%Y-%m') = '2026-02'
  AND customer_id IN (SELECT customer_id FROM account_registry WHERE removed_at IS NULL)"""
