"""Reading the stored tables under a root folder.

Each table is one Parquet dataset ``{root}/{name}.parquet``; a folder of
part files works the same way. The declared schema is applied on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """The table's path as a glob pattern, as file stream sources take it: they read
    a folder or a pattern (a single Parquet file works through the pattern)."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).ad_clicks`` reads ``ad_clicks``.

    The stored timestamps are UTC and the jobs cut days and months in UTC, so the
    session time zone is set to UTC when it is anything else.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        if spark.conf.get("spark.sql.session.timeZone", "UTC") not in ("UTC", "Etc/UTC", "GMT", "Z"):
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
