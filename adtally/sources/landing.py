"""Daily files from a landing folder, loaded into a table as they arrive.

Files lie in ``client_id=<client>/day=<yyyy-MM-dd>`` folders. A load takes the folders that have a new or changed
file since earlier loads, and their rows take the place of what the folders held before.

Each load writes its rows to a new folder of the store, and after them the list of files that it took. A load counts
once that list is complete, so one that stopped halfway leaves nothing behind but unused files and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.joins import small_side
from adtally.sources.partner_files import folder_value
from adtally.sources.sinks import stage

CAMPAIGN_FILE = ("date date, campaign_id string, campaign_name string, campaign_status string, impressions bigint, "
                 "clicks bigint, cost double, conversions double")
FILE_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}
SLOT = ["client_id", "day"]


def finished_loads(spark: SparkSession, store: str) -> list[str]:
    """Folders of the loads whose list of files is complete, oldest first. One short path for each load."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/*/files/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().getParent().toString() for f in found or [])


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV file below ``root`` with its ``client_id``, ``day``, ``path``, time of change and ``length``; none is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(root)
            .select(folder_value("client_id").alias("client_id"), folder_value("day").alias("day"),
                    "path", "modificationTime", "length"))


def load_new_files(spark: SparkSession, root: str, store: str, columns: str = CAMPAIGN_FILE) -> bool:
    """Load what has landed below ``root`` since the last load; false if there was nothing new.

    ``columns`` declares the files' columns in order. Texts come back exactly: a quoted empty field is an empty text, a
    field with nothing in it is NULL.
    """
    loads = finished_loads(spark, store)
    files = landed_files(spark, root)
    if loads:
        taken = spark.read.parquet(*[f"{load}/files" for load in loads]).select("path", "modificationTime", "length")
        slots = files.join(taken, ["path", "modificationTime", "length"], "left_anti").select(SLOT).distinct()
        files = files.join(slots, SLOT)
    files = stage(spark, files, "landed_files")
    if files.isEmpty():
        return False
    load_no = len(loads) + 1
    load = f"{store}/{load_no:06d}-{uuid.uuid4().hex}"
    # The filter on length lets Spark skip all folders without a new file.
    slots = small_side(files.groupBy(SLOT).agg(F.sum("length").alias("length")), "landed_folders").where("length > 0")
    # No text equals this value, so only fields with nothing in them are read as NULL.
    nothing = uuid.uuid4().hex
    rows = spark.read.options(**FILE_FORMAT, multiLine=True, nullValue=nothing).schema(
        f"{columns}, client_id string, day string").csv(root)
    rows.join(slots.select(SLOT), SLOT).withColumn("load_no", F.lit(load_no)).write.parquet(f"{load}/rows")
    files.withColumn("load_no", F.lit(load_no)).write.parquet(f"{load}/files")
    return True


def loaded_rows(spark: SparkSession, store: str) -> DataFrame:
    """The table: of every client's day the rows of the last load that took it, with that load's ``load_no``."""
    loads = finished_loads(spark, store)
    if not loads:
        raise ValueError(f"nothing has been loaded into {store}")
    last = spark.read.parquet(*[f"{load}/files" for load in loads]).groupBy(SLOT).agg(F.max("load_no").alias("load_no"))
    rows = spark.read.parquet(*[f"{load}/rows" for load in loads])
    data = [c for c in rows.columns if c not in (*SLOT, "load_no")]
    return rows.join(small_side(last, "last_loads"), [*SLOT, "load_no"]).select("client_id", *data, "load_no")
