"""Readers for landed files that are not the stored Parquet tables: daily and monthly
CSV exports laid out by client and dataset, client-partitioned outcome Parquet,
semicolon-delimited keyword research reports, JSON documents keyed by id, and the
per-action JSON log, and per-client funnel reports whose header differs by client.
Plus the small table helpers used with them: a union of report tables, keeping one
row per key, report orders, and SQL over named tables.

Every reader takes a declared schema (or the measures it must find), never
inferred types, and derives the client, date or month from the file path with
``_metadata.file_path`` so no per-file Python loop runs on the driver.
"""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from adtally.functions.exprs import campaign_id_from_path, to_number
from adtally.functions.joins import small_side


def _schema(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def _empty(spark: SparkSession, schema: StructType, extra: str) -> DataFrame:
    return spark.createDataFrame([], StructType(schema.fields + _schema(extra).fields))


def read_daily(spark: SparkSession, root: str, dataset: str, schema_ddl: str,
               clients: list[str] | None = None, months: list[str] | None = None) -> DataFrame:
    """Daily CSV exports at ``{root}/{client}/{dataset}/{yyyy-MM-dd}.csv`` as one table
    with ``client_id`` and ``date`` from the path. ``clients`` and ``months`` narrow the
    files read (a glob, so other files are never listed twice). No files: no rows."""
    schema = _schema(schema_ddl)
    client_glob = "{" + ",".join(clients) + "}" if clients else "*"
    file_glob = "{" + ",".join(f"{m}-*" for m in months) + "}.csv" if months else "*.csv"
    path = f"{root.rstrip('/')}/{client_glob}/{dataset}/{file_glob}"
    try:
        df = spark.read.schema(schema).option("header", True).csv(path).select("*", "_metadata.file_path")
    except Exception as exc:  # a pattern matching no file is an empty day range, not an error
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return _empty(spark, schema, "client_id string, date date")
        raise
    parts = F.split("file_path", "/")
    return df.select(*schema.fieldNames(),
                     F.element_at(parts, -3).alias("client_id"),
                     F.to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})\.csv$", 1)).alias("date"))


def read_monthly(spark: SparkSession, root: str, dataset: str, schema_ddl: str,
                 clients: list[str] | None = None) -> DataFrame:
    """Monthly CSV exports at ``{root}/{client}/{dataset}/{yyyy-MM}[_{variant}].csv`` with
    ``client_id``, ``month`` and ``variant`` ('' when absent, e.g. 'gclid', 'linear')
    from the path."""
    schema = _schema(schema_ddl)
    client_glob = "{" + ",".join(clients) + "}" if clients else "*"
    path = f"{root.rstrip('/')}/{client_glob}/{dataset}/*.csv"
    df = spark.read.schema(schema).option("header", True).csv(path).select("*", "_metadata.file_path")
    name = F.element_at(F.split("file_path", "/"), -1)
    return df.select(*schema.fieldNames(),
                     F.element_at(F.split("file_path", "/"), -3).alias("client_id"),
                     F.regexp_extract(name, r"^(\d{4}-\d{2})", 1).alias("month"),
                     F.regexp_extract(name, r"^\d{4}-\d{2}_?([^.]*)\.csv$", 1).alias("variant"))


def read_outcomes(spark: SparkSession, root: str, aliases: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Client-partitioned outcome Parquet (``{root}/client={alias}/...``, with a ``month``
    or date column) with lower-cased column names. ``aliases`` (client_id, alias,
    priority) lists the names a client may be stored under; per client and month the
    alias with the smallest priority that has rows wins. The alias table is one row
    per client and alias, so it is broadcast when within the bound."""
    raw = spark.read.option("basePath", root).parquet(root)
    df = raw.toDF(*[c.lower() for c in raw.columns])
    if "month" not in df.columns:
        date_col = next(c for c in ("day", "date") if c in df.columns)
        df = df.withColumn("month", F.date_format(date_col, "yyyy-MM"))
    if months:
        df = df.where(F.col("month").isin(months))
    j = df.withColumnRenamed("client", "alias").join(small_side(aliases, "outcome_aliases"), "alias", "inner")
    best = j.groupBy("client_id", "month").agg(F.min("priority").alias("_best"))
    out = j.join(best, ["client_id", "month"]).where(F.col("priority") == F.col("_best"))
    return out.drop("_best", "priority")


def read_market_report(spark: SparkSession, path: str, kind: str, columns: dict[str, str]) -> DataFrame:
    """A semicolon-delimited keyword research report. ``columns`` maps the output column
    to its header in the file. Absent numeric columns are 0, unparsable numbers are
    NULL; a file whose first line starts with ``ERROR`` gives no rows; ``related`` rows
    need relevance of at least 0.1."""
    text = spark.read.text(path, wholetext=True).select(
        F.col("value"), F.col("_metadata.file_path").alias("file_path"))
    good = text.where(~F.col("value").startswith("ERROR")).select("file_path")
    raw = spark.read.option("sep", ";").option("header", True).csv(path).select("*", "_metadata.file_path")
    raw = raw.join(good, "file_path", "left_semi")
    present = set(raw.columns)
    cols = []
    for out, header in columns.items():
        if header in present:
            cols.append(F.col(f"`{header}`").alias(out))
        else:
            cols.append(F.lit(0).alias(out))
    df = raw.select(*cols).withColumn("kind", F.lit(kind))
    for numeric in ("volume", "cpc", "competition", "relevance", "position", "traffic_pct"):
        if numeric in df.columns:
            df = df.withColumn(numeric, F.col(numeric).cast("string").try_cast("double"))
    if kind == "related" and "relevance" in df.columns:
        df = df.where(F.col("relevance") >= 0.1)
    return df


def read_keyed_json(spark: SparkSession, path: str, value_ddl: str, key: str = "id") -> DataFrame:
    """A JSON document holding either an object keyed by id (``{"123": {...}}``) or an
    array of objects, as one row per entry with the key as column ``key``. A missing
    file gives no rows."""
    value = _schema(value_ddl)
    try:
        doc = spark.read.text(path, wholetext=True)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return _empty(spark, StructType([]), f"{key} string, {value_ddl}")
        raise
    text = F.trim("value")
    as_map = F.from_json(text, f"map<string, {value.simpleString()}>")
    as_list = F.from_json(text, f"array<{value.simpleString()}>")
    keyed = doc.where(text.startswith("{")).select(F.explode(as_map).alias(key, "v")).select(key, "v.*")
    listed = doc.where(text.startswith("[")).select(F.explode(as_list).alias("v")).select("v.*")
    if key in value.fieldNames():
        return keyed.drop(key).select(*value.fieldNames()).unionByName(listed)
    return keyed.unionByName(listed.withColumn(key, F.lit(None).cast("string")))


def read_action_log(spark: SparkSession, root: str, combined_name: str = "combined_log.json") -> DataFrame:
    """Per-action JSON files (one object each) in file-name order, which is time order.
    Unreadable files and the combined log itself are skipped."""
    docs = spark.read.text(root, wholetext=True).select(
        "value", F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file_name"))
    parsed = docs.where(F.col("file_name") != combined_name).select(
        "file_name", F.from_json("value", "timestamp string, action_type string, details string",
                                 {"mode": "PERMISSIVE"}).alias("e"), "value")
    ok = parsed.where(F.col("e.action_type").isNotNull())
    return ok.select("file_name", F.to_timestamp("e.timestamp").alias("timestamp"), "e.action_type",
                     F.coalesce(F.get_json_object("value", "$.details"), F.col("e.details")).alias("details"))


# Funnel reports. The file names a client's report may have, tried in this order
# ("{base}" is the client id without "_cu"): the first that exists is read.
FUNNEL_REPORT_NAMES = ["{base}_digital_performance_ranking.csv", "digital_performance_ranking.csv",
                       "{client}_dpr.csv"]
# Columns the month may come from when there is no "month" column, first present wins.
FUNNEL_DATE_COLUMNS = ["funded_date", "date", "created_date", "loan_date"]
# Columns holding the attribution path the campaign id is parsed from, first present wins.
FUNNEL_PATH_COLUMNS = ["full_attribution", "attribution", "campaign_path", "utm_content"]
# Report header -> output measure; measures a layout lacks are 0, and a layout with
# none of them counts each row as one funded loan.
FUNNEL_MEASURES = {"Application Starts": "apps", "Approved": "approved", "Funded": "funded",
                   "Production": "production", "Lifetime Value": "value"}
# Date layouts tried in order when the month comes from a date column.
FUNNEL_DATE_FORMATS = [None, "M/d/yyyy", "M/d/yyyy H:mm", "M/d/yy"]


def funnel_report_candidates(folder: str, client: str) -> list[str]:
    """The paths a client's funnel report may have in ``folder``, in the order tried."""
    base = client.replace("_cu", "")
    return [f"{folder.rstrip('/')}/" + name.format(base=base, client=client) for name in FUNNEL_REPORT_NAMES]


def tag_funnel_rows(report: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Funnel report rows of one header layout (all-text columns plus ``client_id``) as
    ``client_id, month, campaign_id`` and the five measures.

    The month is the ``month`` column, else that of the first date column present,
    and ``months`` keeps only those months. A layout with neither has no month of its
    own: its rows count in every month of ``months`` (NULL month without ``months``).
    The campaign id is parsed from the first attribution path column present; rows
    without one, and layouts without such a column, give nothing. Unparsable numbers
    are 0.
    """
    present = set(report.columns)
    path_col = next((c for c in FUNNEL_PATH_COLUMNS if c in present), None)
    if path_col is None:
        return report.sparkSession.createDataFrame(
            [], "client_id string, month string, campaign_id string, apps double, approved double, "
                "funded double, production double, value double")
    date_col = next((c for c in FUNNEL_DATE_COLUMNS if c in present), None)
    if "month" in present:
        month = F.trim("month")
    elif date_col is not None:
        text = F.trim(F.col(f"`{date_col}`"))
        parsed = F.coalesce(*[F.try_to_timestamp(text) if fmt is None else F.try_to_timestamp(text, F.lit(fmt))
                              for fmt in FUNNEL_DATE_FORMATS])
        month = F.date_format(parsed, "yyyy-MM")
    else:
        month = F.explode(F.array(*[F.lit(m) for m in months])) if months else F.lit(None).cast("string")
    has_any = any(h in present for h in FUNNEL_MEASURES)
    measures = []
    for header, name in FUNNEL_MEASURES.items():
        if header in present:
            measures.append(to_number(F.col(f"`{header}`")).alias(name))
        elif name == "funded" and not has_any:
            measures.append(F.lit(1.0).alias(name))
        else:
            measures.append(F.lit(0.0).alias(name))
    rows = report.select("client_id", month.alias("month"),
                         campaign_id_from_path(F.col(f"`{path_col}`")).alias("campaign_id"), *measures)
    rows = rows.where(F.col("campaign_id").isNotNull())
    if months and ("month" in present or date_col is not None):
        rows = rows.where(F.col("month").isin(months))
    return rows


def _hadoop_file(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    jvm, fs, p = _hadoop_file(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return tuple(next(csv.reader([line.lstrip("\ufeff")]), []))


def read_funnel_report(spark: SparkSession, candidates: dict[str, list[str]],
                       months: list[str] | None = None) -> DataFrame:
    """Each client's funnel report, from the first of its candidate CSV paths that
    exists, tagged by :func:`tag_funnel_rows`. Clients without a report give no rows.

    The header differs between clients, so files are grouped by header: one all-text
    CSV scan per layout, whose rows get their client from ``_metadata.file_path``. Only
    file existence and each file's first line are read on the driver.
    """
    chosen: dict[str, str] = {}
    for client, paths in candidates.items():
        for path in paths:
            _, fs, p = _hadoop_file(spark, path)
            if fs.exists(p) and fs.getFileStatus(p).isFile():
                chosen[client] = fs.makeQualified(p).toString()
                break
    layouts: dict[tuple[str, ...], list[tuple[str, str]]] = defaultdict(list)
    for client, path in chosen.items():
        layouts[_header(spark, path)].append((client, path))
    out = None
    for header, files in layouts.items():
        if not header:
            continue
        owners = spark.createDataFrame(files, "client_id string, file_path string")
        raw = (spark.read.option("header", True).csv(sorted({p for _, p in files}))
               .select("*", F.col("_metadata.file_path").alias("_file")))
        # the owner table comes from the argument, one row per client
        raw = raw.join(F.broadcast(owners).withColumnRenamed("file_path", "_file"), "_file").drop("_file")
        tagged = tag_funnel_rows(raw, months)
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        return tag_funnel_rows(spark.createDataFrame([], "client_id string"), months)
    return out


def read_report(spark: SparkSession, path: str, schema_ddl: str, date_field: str, start: str, end: str) -> DataFrame:
    """Landed nested report records (Parquet) of ``[start, end]`` by a text date field
    such as ``segments.date``; the comparison on ISO text reaches the scan."""
    df = spark.read.schema(schema_ddl).parquet(path)
    field = F.col(date_field)
    return df.where((field >= F.lit(start)) & (field <= F.lit(end)))


def query(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | list | None = None) -> DataFrame:
    """Run SQL with named or positional parameters over DataFrames registered as
    temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


def union_reports(frames: list[DataFrame], measures: list[str]) -> DataFrame:
    """Union all (duplicates kept) by column name; a measure column missing from a frame is 0."""
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    present = [m for m in measures if m in out.columns]
    return out.fillna(0, subset=present)


def keep_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key by ``order`` (which should be total), as a row number
    within the key; the keys are fine-grained (a keyword, a campaign), never a client."""
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


# Report orders: (column, descending) pairs a stored or displayed report is sorted by;
# "|z_score|" means the absolute z-score.
REPORT_ORDERS = {
    "daily_timeseries": [("date", False), ("campaign_name", False)],
    "monthly_campaigns": [("clicks", True)],
    "monthly_keywords": [("clicks", True)],
    "search_term_performance": [("clicks", True)],
    "keyword_attribution": [("date", False), ("campaign_id", False), ("keyword", False)],
    "campaign_roi": [("cost", True)],
    "keyword_performance": [("cost", True)],
    "ltv_by_source": [("total_ltv", True)],
    "campaign_anomalies": [("date", True), ("|z_score|", True)],
    "keyword_anomalies": [("|z_score|", True)],
    "negative_keyword_list": [("campaign_name", False), ("ad_group_name", False), ("keyword", False)],
}


def _order_columns(report: str) -> list[Column]:
    cols = []
    for name, desc in REPORT_ORDERS[report]:
        c = F.abs(name.strip("|")) if name.startswith("|") else F.col(name)
        cols.append(c.desc() if desc else c.asc())
    return cols


def ordered(df: DataFrame, report: str, within_client: bool = True) -> DataFrame:
    """Apply a report's order: within each task's rows, by client first, as a sink writing
    per-client partitions needs it (no shuffle, no global sort), or as a global
    ``orderBy`` for display when ``within_client`` is false."""
    order = _order_columns(report)
    if within_client:
        return df.sortWithinPartitions("client_id", *order)
    return df.orderBy(*order)
