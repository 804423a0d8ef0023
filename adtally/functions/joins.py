"""Broadcasting a join side only once its size is known.

Several joins are keyed on the client alone (per-client CPA, actions used today,
the client-months a batch touches). Shuffled on that key, one large client would
put all of its rows into a single task, so these sides are broadcast instead. The
bound that makes that safe is the number of clients (or clients x months), which
the data does not promise; ``small_side`` therefore checks it. The side is written
to the shared checkpoint folder and counted (a Parquet footer read). Within the
bound it is hinted for broadcast; beyond it the join stays a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.session import new_run_folder

# Rows a side may have and still be broadcast to every executor: a few narrow
# columns per row, so tens of megabytes at most.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, job: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` materialised once and hinted for broadcast if it has at most ``max_rows`` rows."""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    staged = spark.read.parquet(path)
    return F.broadcast(staged) if staged.count() <= max_rows else staged
