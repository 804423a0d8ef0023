"""Logs of account changes, kept as JSON lines per client and day, combined into one table.

Logs lie in ``client_id=<client>/log=<day>`` folders, and in ``log=combined`` once an import has put them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.windows import position_in_group
from adtally.sources.sinks import stage

ENTRY = ("action_id bigint, logged_at timestamp, dry_run boolean, action string, entity_type string, entity_id string, "
         "campaign_id string, old_value double, new_value double")
LOG_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
COMBINED = "combined"


def import_change_logs(spark: SparkSession, root: str, out: str) -> DataFrame:
    """All entries of the logs below ``root`` with ``seq``, their place among the client's entries in time order.

    Entries without a time come last. A log with an unreadable line is damaged and gives no rows at all. The new folder
    ``out`` gets the list of damaged logs (``damaged``) and a combined log for each client (``combined``), whose files are
    in time order by name.
    """
    lines = spark.read.schema(f"{ENTRY}, _unread string, client_id string, log string").options(
        columnNameOfCorruptRecord="_unread", timestampFormat=LOG_TIME).json(root).where(F.col("log") != COMBINED)
    lines = stage(spark, lines.withColumn("_file", F.col("_metadata.file_path")), "change_logs")
    lines.where("_unread is not null").select("client_id", F.col("_file").alias("path")).distinct().write.parquet(f"{out}/damaged")
    entries = lines.join(spark.read.parquet(f"{out}/damaged").select(F.col("path").alias("_file")), "_file", "left_anti")
    entries = entries.withColumn("_day", F.coalesce(F.to_date("logged_at"), F.lit("9999-12-31").cast("date")))
    order = ["logged_at", "action_id", "action", "entity_type", "entity_id"]
    log = stage(spark, position_in_group(entries, ["client_id"], ["_day"], order, "seq").select(
        "action_id", "client_id", F.col("seq").cast("bigint").alias("seq"), "logged_at", "dry_run", "action", "entity_type",
        "entity_id", "campaign_id", "old_value", "new_value"), "change_log")
    (log.repartitionByRange("client_id", "seq").sortWithinPartitions("client_id", "seq").drop("seq")
     .write.option("timestampFormat", LOG_TIME).partitionBy("client_id").json(f"{out}/{COMBINED}"))
    return log
