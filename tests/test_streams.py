"""The streams restart cleanly: rows landed in two drops, with a stop and restart
between them and a restart with nothing new, give the batch result of all rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adtally.operators.rollups import monthly_keywords_job
from adtally.sources.schemas import SCHEMAS
from adtally.sources.tables import read_table
from adtally.streaming.attribution import STREAMING_ATTRIBUTION_SQL, read_daily_totals, start_streaming_attribution
from adtally.streaming.rollup import read_monthly_rollup, start_incremental_rollup
from tests.conftest import assert_same_rows


def test_rollup_stream_survives_a_restart(spark, data_root):
    rows = read_table(spark, data_root, "keyword_report")
    cut = rows.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    folder = tempfile.mkdtemp(prefix="landing-")
    state, checkpoint = os.path.join(folder, "state"), os.path.join(folder, "checkpoint")
    source = os.path.join(folder, "landed")
    rows.where(F.col("landed_at") <= cut).write.parquet(os.path.join(source, "drop=1"))

    start_incremental_rollup(spark, source + "/*", state, checkpoint).awaitTermination()
    first = read_monthly_rollup(spark, state).count()
    assert first > 0

    # second drop lands after the stop; the restart picks up only the new files
    rows.where(F.col("landed_at") > cut).write.parquet(os.path.join(source, "drop=2"))
    start_incremental_rollup(spark, source + "/*", state, checkpoint).awaitTermination()
    # a restart with nothing new changes nothing
    start_incremental_rollup(spark, source + "/*", state, checkpoint).awaitTermination()

    expected = monthly_keywords_job(spark, data_root)
    got = read_monthly_rollup(spark, state).select(*expected.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_attribution_stream_survives_a_restart(spark, data_root, duck):
    clicks = read_table(spark, data_root, "ad_clicks")
    apps = read_table(spark, data_root, "loan_applications")
    cut = clicks.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    folder = tempfile.mkdtemp(prefix="landing-")
    c_src, a_src = os.path.join(folder, "clicks"), os.path.join(folder, "apps")
    matches, checkpoint = os.path.join(folder, "matches"), os.path.join(folder, "checkpoint")
    clicks.where(F.col("landed_at") <= cut).write.parquet(os.path.join(c_src, "drop=1"))
    apps.where(F.col("report_completion_timestamp") <= cut).write.parquet(os.path.join(a_src, "drop=1"))

    def run():
        c = spark.readStream.schema(SCHEMAS["ad_clicks"]).parquet(c_src + "/*")
        a = spark.readStream.schema(SCHEMAS["loan_applications"]).parquet(a_src + "/*")
        start_streaming_attribution(c, a, matches, checkpoint).awaitTermination()

    run()
    clicks.where(F.col("landed_at") > cut).write.parquet(os.path.join(c_src, "drop=2"))
    apps.where(F.col("report_completion_timestamp") > cut).write.parquet(os.path.join(a_src, "drop=2"))
    run()
    run()
    assert_same_rows(read_daily_totals(spark, matches), duck.sql(STREAMING_ATTRIBUTION_SQL))


def test_rollup_rewrites_only_the_days_that_a_delivery_touches(spark, data_root, tmp_path):
    from adtally.streaming.rollup import read_daily

    report = spark.read.parquet(f"{data_root}/keyword_report.parquet").where("date between '2026-01-30' and '2026-02-02'")
    client = report.select("client_id").orderBy("client_id").first()[0]
    source, state = str(tmp_path / "landed"), str(tmp_path / "state")
    run = lambda: start_incremental_rollup(spark, source + "/*", state, str(tmp_path / "checkpoint")).awaitTermination()
    files = lambda: {p.relative_to(state).parent: p.name for p in (tmp_path / "state/keyword_daily").rglob("*.parquet")}
    report.write.parquet(source + "/one")
    run()
    before = files()
    again = report.where((report.client_id == client) & (report.date == "2026-02-01"))
    again.selectExpr("* except (clicks, landed_at)", "clicks + 1 as clicks", "landed_at + interval 30 days as landed_at").select(
        report.columns).write.parquet(source + "/two")
    run()
    changed = {str(folder) for folder, name in files().items() if before.get(folder) != name}
    assert changed == {f"keyword_daily/client_id={client}/date=2026-02-01"} and len(before) > 20
    clicks = lambda df: df.selectExpr("sum(clicks)").first()[0]
    assert clicks(read_daily(spark, state)) == clicks(read_monthly_rollup(spark, state))
