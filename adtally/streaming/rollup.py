"""Incremental monthly keyword rollup from newly landed keyword report deliveries.

Each micro-batch (``foreachBatch``):

1. appends the delivered rows to the delivery store, partitioned by month (the
   source of truth; appending a batch twice after a retry is harmless because
   deliveries are collapsed to the latest one per row);
2. finds the days of each client that the batch touches, recomputes only those
   from the delivery store and replaces their partitions of the daily table, which
   has one per client and day;
3. sums the touched months anew from the daily table and replaces their partitions
   of the monthly table.

Joins on the partition columns let dynamic partition pruning skip all other days and months.

Zero-impression rows are stored with a ``kept`` count of 0 and filtered on read,
so a touched partition is never empty and is always replaced: a re-delivery
that zeroes a row removes it from the rollup instead of leaving it stale.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.exprs import KW6, month_key
from adtally.functions.joins import small_side
from adtally.sources.ingest import with_cost
from adtally.session import new_run_folder
from adtally.sources.sinks import write_partitions
from adtally.sources.schemas import SCHEMAS
from adtally.sources.tables import table_glob


def _paths(state_root: str) -> dict[str, str]:
    return {name: os.path.join(state_root, name) for name in ("deliveries", "keyword_daily", "keyword_monthly")}


def _latest_daily(deliveries: DataFrame) -> DataFrame:
    keys = ["client_id", "date", *KW6]
    latest = deliveries.groupBy(*keys).agg(
        F.max(F.struct("landed_at", "clicks", "cost_micros", "impressions", "conversions")).alias("r"))
    return latest.select(*keys, "r.impressions", "r.clicks", "r.cost_micros", "r.conversions",
                         F.col("r.landed_at").alias("landed_at"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with its partition columns as text, so that a client ``007`` stays ``007``."""
    schema = spark.read.parquet(path).schema
    types = {"client_id": StringType(), "month": StringType(), "date": DateType()}
    return spark.read.schema(StructType([StructField(f.name, types.get(f.name, f.dataType)) for f in schema])).parquet(path)


def refresh_days(spark: SparkSession, batch: DataFrame, state_root: str) -> None:
    """Store one batch of deliveries and rebuild the client's days and months that it touches."""
    paths = _paths(state_root)
    batch = batch.withColumn("month", month_key("date"))
    batch.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(paths["deliveries"])
    # days of each client in one batch: broadcast when within the bound
    touched = small_side(batch.select("client_id", "month", "date").distinct(), "rollup_touched")
    rows = _stored(spark, paths["deliveries"]).join(touched, ["client_id", "month", "date"], "left_semi").drop("month")
    write_partitions(_latest_daily(rows), paths["keyword_daily"], ["client_id", "date"], ["campaign_id"])
    # the monthly rollup reads the stored days of each touched month instead of recomputing them
    first = F.to_date(F.concat("month", F.lit("-01")))
    days = touched.select("client_id", "month").distinct().select(
        "client_id", "month", F.explode(F.sequence(first, F.last_day(first))).alias("date"))
    daily = _stored(spark, paths["keyword_daily"]).join(small_side(days, "rollup_month_days"), ["client_id", "date"])
    nonzero = F.col("impressions") != 0
    monthly = daily.groupBy("client_id", "month", *KW6).agg(
        F.count_if(nonzero).alias("kept"),
        F.sum(F.when(nonzero, F.col("impressions"))).alias("impressions"),
        F.sum(F.when(nonzero, F.col("clicks"))).alias("clicks"),
        F.sum(F.when(nonzero, F.col("cost_micros"))).alias("cost_micros"),
        F.sum(F.when(nonzero, F.col("conversions"))).alias("conversions"))
    write_partitions(monthly, paths["keyword_monthly"], ["client_id", "month"], ["campaign_id"])


def start_incremental_rollup(spark: SparkSession, source_path: str, state_root: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over landed keyword report files (Parquet) under ``source_path``."""
    reader = spark.readStream.schema(SCHEMAS["keyword_report"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _id: refresh_days(spark, batch, state_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_rollup(spark: SparkSession, state_root: str) -> DataFrame:
    """The current monthly keyword rollup kept by the stream."""
    monthly = _stored(spark, _paths(state_root)["keyword_monthly"]).where(F.col("kept") > 0)
    return with_cost(monthly.select("client_id", "month", *KW6, "impressions", "clicks", "cost_micros",
                                    "conversions"))


def read_daily(spark: SparkSession, state_root: str) -> DataFrame:
    """The current daily keyword table kept by the stream (zero-impression rows removed)."""
    daily = _stored(spark, _paths(state_root)["keyword_daily"]).where(F.col("impressions") != 0)
    return with_cost(daily.select("client_id", "date", *KW6, "impressions", "clicks", "cost_micros",
                                  "conversions"))


def incremental_rollup_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the stored keyword report until it has caught up and return
    the rollup it maintains (state and checkpoint in a new folder under the session's
    checkpoint directory)."""
    run = new_run_folder(spark, "incremental_rollup")
    query = start_incremental_rollup(spark, table_glob(root, "keyword_report"), os.path.join(run, "state"),
                                     os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return read_monthly_rollup(spark, os.path.join(run, "state"))
