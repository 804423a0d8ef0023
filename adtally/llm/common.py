"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtally.session import new_run_folder

# A word is a run of characters other than the blank and the five ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    What follows starts from the files, so a lost executor costs a re-read.
    """
    path = new_run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to at most ``rows`` rows, so that a task holds few texts as Python objects."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def n_words(text: Column) -> Column:
    """Words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in a fold, by the CRC-32 of its id as text."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds == fold


def running_total(df: DataFrame, order: list[str], value: str, name: str,
                  group: str | None = None) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` up to and including each row.

    Rows run in ``order``, which must be unique, within each ``group`` (a column that
    leads ``order``) or over the whole table. The rows are range-partitioned, every
    partition is summed by itself and then shifted by the totals of the partitions
    before it, so neither a large group nor the whole table is sorted in one task.
    """
    keys = [group] if group else []
    parts = staged(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    # One row for each range partition (and group in it), whatever the number of rows.
    sums = parts.groupBy(*keys, "_part").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_at"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    same = F.col("_part") == F.col("_at")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("_inside", F.sum(value).over(inside))
            .join(shifts, same)
            .withColumn(name, F.col("_inside") + F.col("_shift"))
            .drop("_part", "_at", "_shift", "_inside", *[f"_{k}" for k in keys]))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links``.

    Labels spread to neighbours and then jump to the label of their label, so a chain takes about the
    logarithm of its length in rounds. Each round reads the labels the last one wrote; nothing is collected.
    """
    links = staged(links.select(F.col(a).alias("id"), F.col(b).alias("other"))
                   .union(links.select(F.col(b), F.col(a))).where("id != other").distinct(), "links")
    labels = staged(links.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        near = (links.join(labels.select(F.col("id").alias("other"), F.col("component").alias("_near")), "other")
                .groupBy("id").agg(F.min("_near").alias("_near")))
        spread = labels.join(near, "id").select("id", F.col("component").alias("_old"),
                                                F.least("component", "_near").alias("_new"))
        jumps = labels.select(F.col("id").alias("_new"), F.col("component").alias("_jump"))
        labels = staged(spread.join(jumps, "_new", "left").select(
            "id", F.least("_new", "_jump").alias("component"), "_old"), "labels")
        if labels.where("component != _old").isEmpty():
            return labels.drop("_old")
