"""Site visits: stitching click ids onto form submissions and multi-touch credit.

Neither job joins every view to every submission. Stitching is an as-of lookup
split by time bucket: the latest tagged view inside the submission's bucket, else
the latest of the earlier buckets carried forward. Multi-touch credit puts a
visitor's touches and submissions into one ordered stream (window partitioned by
client and visitor) and reads the views inside a submission's look-back as range
frames over the event time in microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.exprs import url_param
from adtally.sources.ingest import ingest_click_records
from adtally.sources.sinks import stage
from adtally.sources.tables import Tables

DAY_MICROS = 86_400 * 1_000_000


def tagged_views(visits: DataFrame) -> DataFrame:
    """Page views whose URL carries a non-empty ``gclid`` parameter, percent-decoded."""
    views = visits.where(F.col("kind") == "view").withColumn("gclid", url_param("url", "gclid"))
    return views.where(F.col("gclid").isNotNull() & (F.col("gclid") != ""))


def stitch_click_ids(visits: DataFrame, ttl_days: int = 90, bucket_seconds: int = 60) -> DataFrame:
    """Each submission with the visitor's latest tagged click id of the previous ``ttl_days``.

    The latest tagged view at or before a submission is found in two parts, so no task
    holds all of one visitor's events: inside the submission's time bucket, a window
    over that visitor-bucket; before it, each bucket's latest view (a grouped max) carried
    forward over the visitor's buckets. A visitor then has one row per active bucket
    in the second step, bounded by elapsed time rather than by its number of events.
    """
    view_type = "struct<ts:timestamp,event_id:bigint,gclid:string>"
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000))
    views = tagged_views(visits).select(
        "client_id", "visitor_id", "ts", "event_id", F.lit(0).alias("_order"),
        F.struct("ts", "event_id", "gclid").alias("_view")).withColumn("_b", bucket)
    subs = visits.where(F.col("kind") == "submit").select(
        "client_id", "visitor_id", "ts", "event_id", F.lit(1).alias("_order"),
        F.lit(None).cast(view_type).alias("_view")).withColumn("_b", bucket)
    key = ["client_id", "visitor_id"]
    upto = (Window.partitionBy(*key, "_b").orderBy("ts", "_order", "event_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (views.unionByName(subs).withColumn("_in", F.last("_view", ignorenulls=True).over(upto))
              .where(F.col("_order") == 1))
    # structs compare by (ts, event_id), so a bucket's max is its latest view
    view_buckets = views.groupBy(*key, "_b").agg(F.max("_view").alias("_bl"))
    sub_buckets = subs.select(*key, "_b").distinct().withColumn("_bl", F.lit(None).cast(view_type))
    before = Window.partitionBy(*key).orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carried = (view_buckets.unionByName(sub_buckets)
               .groupBy(*key, "_b").agg(F.max("_bl").alias("_bl"))
               .withColumn("_prev", F.max("_bl").over(before))
               .select(*key, "_b", "_prev"))
    rows = within.join(carried, [*key, "_b"], "left").withColumn("_last", F.coalesce("_in", "_prev"))
    fresh = F.col("_last.ts") >= F.col("ts") - F.expr(f"INTERVAL {ttl_days} DAYS")
    return rows.select("event_id", "client_id", "visitor_id", "ts", F.when(fresh, F.col("_last.gclid")).alias("gclid"))


def multi_touch(visits: DataFrame, click_records: DataFrame, ttl_days: int = 90) -> DataFrame:
    """Credit submissions to the campaigns of the visitor's tagged clicks in the
    previous ``ttl_days`` by first-touch, last-touch and linear rules.

    Touches are tagged views whose click id matches a stored click of the client.
    All counts run along a visitor's time line, so twice the events take about twice the time. The look-back of a
    submission is marked by a row where it opens: what has been counted there is taken off what has been counted at
    the submission. A touch's linear credit is what open look-backs share out at that moment.
    Touches are few next to the clicks they are found in, and each count needs them, so they are staged.
    """
    span = ttl_days * DAY_MICROS
    who = ["client_id", "visitor_id"]
    clicks = click_records.select("client_id", "gclid", F.col("campaign_id").alias("_campaign"))
    # At one moment look-backs open first, then come touches, then submissions, then look-aheads close.
    opens, touched, sent, closes = 0, 1, 2, 3
    touches = stage(visits.sparkSession, tagged_views(visits).join(clicks, ["client_id", "gclid"], "inner").select(
        *who, F.unix_micros("ts").alias("_t"), F.lit(touched).alias("_at"), "event_id", "_campaign"), "touches")
    subs = visits.where(F.col("kind") == "submit").select(
        *who, F.unix_micros("ts").alias("_t"), F.lit(sent).alias("_at"), "event_id")
    starts = lambda rows: rows.withColumns({"_t": F.col("_t") - span, "_at": F.lit(opens)})
    order = ["_t", "_at", "event_id"]
    so_far = Window.partitionBy(*who).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy(*who).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, 0)

    marks = touches.unionByName(subs.unionByName(starts(subs)), allowMissingColumns=True).withColumns({
        "_n": F.count("_campaign").over(so_far),
        "_last": F.last("_campaign", ignorenulls=True).over(so_far),
        "_first": F.last("_campaign", ignorenulls=True).over(from_here)})
    at = lambda kind, c: F.max(F.when(F.col("_at") == kind, F.col(c)))
    subs_done = marks.where(F.col("_at") != touched).groupBy(*who, "event_id").agg(
        at(sent, "_t").alias("_t"), (at(sent, "_n") - at(opens, "_n")).alias("_n"), at(opens, "_first").alias("_first"),
        at(sent, "_last").alias("_last")).where(F.col("_n") > 0)
    first, last = (subs_done.groupBy("client_id", F.col(c).alias("campaign_id")).agg(
        F.count(F.lit(1)).cast("double").alias("credit"), F.count_distinct("event_id").alias("submissions"))
        for c in ("_first", "_last"))

    shares = subs_done.select(*who, "_t", F.lit(sent).alias("_at"), "event_id", (-1 / F.col("_n")).alias("_share"))
    shares = shares.unionByName(starts(shares).withColumn("_share", -F.col("_share")))
    linear_credit = (touches.unionByName(shares, allowMissingColumns=True)
                     .withColumn("_credit", F.sum("_share").over(so_far)).where(F.col("_at") == touched)
                     .groupBy("client_id", F.col("_campaign").alias("campaign_id")).agg(F.sum("_credit").alias("credit")))
    # A submission counts once for a campaign: with the campaign's latest touch before it.
    again = F.lead("_t").over(Window.partitionBy(*who, "_campaign").orderBy(*order))
    held = touches.withColumn("_next", again)
    replaced = F.col("_next") <= F.col("_t") + span
    ends = held.withColumns({"_t": F.when(replaced, F.col("_next")).otherwise(F.col("_t") + span),
                             "_at": F.when(replaced, touched).otherwise(closes), "_sign": F.lit(1)})
    linear_subs = (held.withColumn("_sign", F.lit(-1)).unionByName(ends).drop("_next")
                   .unionByName(subs.withColumn("_sub", F.lit(1)), allowMissingColumns=True)
                   .withColumn("_n", F.count("_sub").over(so_far)).where(F.col("_sign").isNotNull())
                   .groupBy("client_id", F.col("_campaign").alias("campaign_id"))
                   .agg(F.sum(F.col("_sign") * F.col("_n")).alias("submissions")).where(F.col("submissions") > 0))
    linear = linear_credit.join(linear_subs, ["client_id", "campaign_id"], "inner")
    return (first.select(F.lit("first").alias("model"), "*")
            .unionByName(last.select(F.lit("last").alias("model"), "*"))
            .unionByName(linear.select(F.lit("linear").alias("model"), "client_id", "campaign_id", "credit",
                                       "submissions")))


def stitch_click_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return stitch_click_ids(Tables(spark, root).site_visits)


def multi_touch_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return multi_touch(t.site_visits, ingest_click_records(t.ad_clicks))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STITCH_CLICK_IDS_SQL = r"""
WITH views AS (
    SELECT client_id, visitor_id, ts, event_id,
           url_decode(regexp_extract(url, '[?&]gclid=([^&#]*)', 1)) AS gclid
    FROM site_visits WHERE kind = 'view'),
tagged AS (SELECT * FROM views WHERE gclid IS NOT NULL AND gclid <> ''),
subs AS (SELECT event_id, client_id, visitor_id, ts FROM site_visits WHERE kind = 'submit')
SELECT s.event_id, s.client_id, s.visitor_id, s.ts,
       (SELECT arg_max(v.gclid, (v.ts, v.event_id)) FROM tagged v
        WHERE v.client_id = s.client_id AND v.visitor_id = s.visitor_id
          AND v.ts <= s.ts AND v.ts >= s.ts - INTERVAL 90 DAY) AS gclid
FROM subs s"""

MULTI_TOUCH_ATTRIBUTION_SQL = r"""
WITH views AS (
    SELECT client_id, visitor_id, ts, event_id,
           url_decode(regexp_extract(url, '[?&]gclid=([^&#]*)', 1)) AS gclid
    FROM site_visits WHERE kind = 'view'),
clicks AS (SELECT DISTINCT ON (client_id, gclid) client_id, gclid, campaign_id FROM ad_clicks
           ORDER BY client_id, gclid, landed_at DESC),
touches AS (
    SELECT v.client_id, v.visitor_id, v.ts, v.event_id, c.campaign_id
    FROM views v JOIN clicks c ON c.client_id = v.client_id AND c.gclid = v.gclid
    WHERE v.gclid IS NOT NULL AND v.gclid <> ''),
subs AS (SELECT event_id, client_id, visitor_id, ts FROM site_visits WHERE kind = 'submit'),
st AS (
    SELECT s.event_id AS sid, s.client_id, t.campaign_id,
           row_number() OVER (PARTITION BY s.event_id ORDER BY t.ts, t.event_id) AS rn,
           count(*) OVER (PARTITION BY s.event_id) AS n
    FROM subs s JOIN touches t ON t.client_id = s.client_id AND t.visitor_id = s.visitor_id
     AND t.ts <= s.ts AND t.ts >= s.ts - INTERVAL 90 DAY)
SELECT 'first' AS model, client_id, campaign_id, count(*)::DOUBLE AS credit, count(DISTINCT sid)::BIGINT AS submissions
FROM st WHERE rn = 1 GROUP BY ALL
UNION ALL
SELECT 'last', client_id, campaign_id, count(*)::DOUBLE, count(DISTINCT sid)::BIGINT FROM st WHERE rn = n GROUP BY ALL
UNION ALL
SELECT 'linear', client_id, campaign_id, sum(1.0 / n)::DOUBLE, count(DISTINCT sid)::BIGINT FROM st GROUP BY ALL"""
