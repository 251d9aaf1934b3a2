"""Watermark audits and late-click reports over the arrival-ordered click log."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import trim_ws
from clickpulse.operators import lateness, scan
from clickpulse.operators.clean import floor_to
from clickpulse.operators.windows import HOUR_MS
from clickpulse.plans.common import CLEAN_CLICKS_CTE, clicks, sql_floor, sql_trim, sql_ts
from clickpulse.sources import tables

RPB = scan.DEFAULT_ROWS_PER_BUCKET


def watermark_audit(spark: SparkSession, base_dir: str, delay_ms: int = 5000,
                    rows_per_bucket: int = RPB) -> DataFrame:
    """For every click in arrival order, the bounded-disorder watermark it met and
    whether it is behind it."""
    df = tables.page_clicks(spark, base_dir, "seq", "ts_ms")
    return lateness.watermark_audit(df, delay_ms, rows_per_bucket=rows_per_bucket) \
        .select("seq", "ts_ms", "watermark_ms", "behind")


WATERMARK_AUDIT_SQL = """
WITH m AS (SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - 5001 AS watermark_ms FROM page_clicks)
SELECT seq, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS behind FROM m
"""


def marker_watermark_audit(spark: SparkSession, base_dir: str, marker: str = "guest",
                           rows_per_bucket: int = RPB) -> DataFrame:
    """Watermark advanced only by the marker user's clicks, per click in arrival order."""
    df = tables.page_clicks(spark, base_dir, "seq", "user_name", "ts_ms")
    out = lateness.marker_watermark_audit(df, trim_ws("user_name") == F.lit(marker),
                                          rows_per_bucket=rows_per_bucket)
    return out.select("seq", "user_name", "ts_ms", "watermark_ms", "behind")


MARKER_WATERMARK_AUDIT_SQL = f"""
WITH m AS (SELECT seq, user_name, ts_ms,
                  max(CASE WHEN {sql_trim('user_name')} = 'guest' THEN ts_ms - 1 END)
                  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
           FROM page_clicks)
SELECT seq, user_name, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS behind FROM m
"""


def union_watermark_audit(spark: SparkSession, base_dir: str, marker: str = "guest",
                          delay_a_ms: int = 2000, delay_b_ms: int = 5000,
                          rows_per_bucket: int = RPB) -> DataFrame:
    """Watermark of two merged inputs (the marker user's clicks, everyone else's), each
    with its own delay; the slower input decides."""
    df = tables.page_clicks(spark, base_dir, "seq", "user_name", "ts_ms")
    tagged = df.withColumn("input", F.when(trim_ws("user_name") == F.lit(marker), "a").otherwise("b"))
    out = lateness.union_watermark_audit(tagged, "input", {"a": delay_a_ms, "b": delay_b_ms},
                                         rows_per_bucket=rows_per_bucket)
    return out.select("seq", "input", "ts_ms", "watermark_ms")


UNION_WATERMARK_AUDIT_SQL = f"""
WITH t AS (SELECT seq, ts_ms, CASE WHEN {sql_trim('user_name')} = 'guest' THEN 'a' ELSE 'b' END AS input
           FROM page_clicks),
m AS (SELECT seq, input, ts_ms,
             max(CASE WHEN input = 'a' THEN ts_ms - 2001 END) OVER w AS wa,
             max(CASE WHEN input = 'b' THEN ts_ms - 5001 END) OVER w AS wb
      FROM t WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, input, ts_ms, CASE WHEN wa IS NOT NULL AND wb IS NOT NULL THEN least(wa, wb) END AS watermark_ms FROM m
"""

# A 10 s window, 2 s of tolerated disorder and one minute of allowed lateness.
SIZE_MS, DELAY_MS, LATENESS_MS = 10_000, 2_000, 60_000


def classified_clicks(spark: SparkSession, base_dir: str, size_ms: int = SIZE_MS, delay_ms: int = DELAY_MS,
                      lateness_ms: int = LATENESS_MS, rows_per_bucket: int = RPB,
                      width: int | None = None) -> DataFrame:
    c = clicks(spark, base_dir, with_ts=False)
    w = width if width is not None else scan.bucket_width(c, "seq", rows_per_bucket)
    return lateness.late_classes(c, size_ms, delay_ms, lateness_ms, width=w)


def late_click_classes(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Each click classified as on time, allowed late or too late for its 10 s window."""
    return classified_clicks(spark, base_dir, rows_per_bucket=rows_per_bucket).select(
        "seq", "user_name", "url", "ts_ms", F.timestamp_millis("window_start_ms").alias("window_start"),
        "watermark_ms", "lateness")


_CLASSES_CTE = f"""
{CLEAN_CLICKS_CTE},
m AS (SELECT *, {sql_floor('ts_ms', 10000)} AS s,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS watermark_ms
      FROM clicks),
k AS (SELECT *, CASE WHEN watermark_ms IS NULL OR watermark_ms < s + 9999 THEN 'on_time'
                     WHEN watermark_ms < s + 9999 + 60000 THEN 'allowed' ELSE 'too_late' END AS lateness FROM m)
"""

LATE_CLICK_CLASSES_SQL = f"""
WITH {_CLASSES_CTE}
SELECT seq, user_name, url, ts_ms, {sql_ts('s')} AS window_start, watermark_ms, lateness FROM k
"""


def backfilled_counts(published: DataFrame, late: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per url and window: clicks counted live, too-late clicks merged in afterwards, and their sum.

    Both inputs have url and window_start_ms; ``published`` may hold several counts of one window.
    """
    zero = F.lit(0).cast("long")
    both = published.select("url", "window_start_ms", "published", zero.alias("backfilled")).union(late.select("url", "window_start_ms", zero, "backfilled"))
    sums = both.groupBy("url", "window_start_ms").agg(F.sum("published").alias("published"), F.sum("backfilled").alias("backfilled"))
    return _backfilled(sums, size_ms)


def _backfilled(sums: DataFrame, size_ms: int) -> DataFrame:
    return sums.select("url", F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis(F.col("window_start_ms") + size_ms).alias("window_end"),
                       "published", "backfilled", (F.col("published") + F.col("backfilled")).alias("cnt"))


def late_click_backfill(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Views per url and 10 s window as a live job publishes them, and what clicks that came too late add.

    The live job is :func:`clickpulse.streaming.late.publish_with_late_output`.
    """
    late = F.col("lateness") == "too_late"
    counts = classified_clicks(spark, base_dir, rows_per_bucket=rows_per_bucket).groupBy("url", "window_start_ms").agg(
        F.count_if(~late).alias("published"), F.count_if(late).alias("backfilled"))
    return _backfilled(counts, 10_000)


LATE_CLICK_BACKFILL_SQL = f"""
WITH {_CLASSES_CTE}
SELECT url, {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, count(*) FILTER (WHERE lateness <> 'too_late') AS published,
       count(*) FILTER (WHERE lateness = 'too_late') AS backfilled, count(*) AS cnt
FROM k GROUP BY url, s
"""


def _late_rates(classified: DataFrame, *keys: str) -> DataFrame:
    agg = classified.groupBy(*keys, floor_to("ts_ms", HOUR_MS).alias("_h")).agg(
        *[F.count(F.when(F.col("lateness") == c, 1)).alias(c) for c in ("on_time", "allowed", "too_late")])
    return agg.select(
        *keys, F.timestamp_millis("_h").alias("window_start"), "on_time", "allowed", "too_late",
        (F.col("too_late").cast("double") / (F.col("on_time") + F.col("allowed") + F.col("too_late")))
        .alias("too_late_share"))


def late_click_rate_hourly(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per hour of event time: on-time, allowed and too-late clicks and the too-late share."""
    return _late_rates(classified_clicks(spark, base_dir, rows_per_bucket=rows_per_bucket))


def late_click_rate_by_url(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """The same per url, to find pages whose trackers deliver late."""
    return _late_rates(classified_clicks(spark, base_dir, rows_per_bucket=rows_per_bucket), "url")


LATE_CLICK_RATE_HOURLY_SQL = f"""
WITH {_CLASSES_CTE}
SELECT {sql_ts(sql_floor('ts_ms', 3600000))} AS window_start,
       count(*) FILTER (WHERE lateness = 'on_time') AS on_time,
       count(*) FILTER (WHERE lateness = 'allowed') AS allowed,
       count(*) FILTER (WHERE lateness = 'too_late') AS too_late,
       count(*) FILTER (WHERE lateness = 'too_late') / count(*) AS too_late_share
FROM k GROUP BY 1
"""

LATE_CLICK_RATE_BY_URL_SQL = LATE_CLICK_RATE_HOURLY_SQL.replace("SELECT make", "SELECT url, make").replace("FROM k GROUP BY 1", "FROM k GROUP BY 1, 2")


def late_window_updates(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per url, 10 s window counts when the watermark passes, then one correction per
    allowed late click."""
    # Stats of all clicks: their count bounds the allowed-late rows, so no extra pass is needed.
    stats = scan.bucket_stats(clicks(spark, base_dir, with_ts=False), "seq", rows_per_bucket)
    k = classified_clicks(spark, base_dir, width=stats[0])
    return lateness.late_window_updates(k, ["url"], SIZE_MS, rows_per_bucket=rows_per_bucket, stats=stats)


LATE_WINDOW_UPDATES_SQL = f"""
WITH {_CLASSES_CTE},
o AS (SELECT url, s, count(*) AS n FROM k WHERE lateness = 'on_time' GROUP BY url, s),
a AS (SELECT url, s, seq, count(*) OVER (PARTITION BY url, s ORDER BY seq) AS r FROM k WHERE lateness = 'allowed')
SELECT url, {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, 'on_time' AS kind,
       CAST(NULL AS BIGINT) AS seq, n AS cnt FROM o
UNION ALL
SELECT a.url, {sql_ts('a.s')}, {sql_ts('a.s + 10000')}, 'late', a.seq, coalesce(o.n, 0) + a.r
FROM a LEFT JOIN o ON a.url = o.url AND a.s = o.s
"""


def streaming_url_counts_dropping_late(spark: SparkSession, base_dir: str, delay_ms: int = DELAY_MS,
                                       rows_per_bucket: int = RPB) -> DataFrame:
    """Per-url 10 s window counts as a live stream with a 2 s watermark and no allowed
    lateness reports them: clicks arriving after their window fired are dropped.

    This is the batch replay over the arrival order; the live form is
    :func:`clickpulse.streaming.jobs.url_counts_dropping_late`.
    """
    k = classified_clicks(spark, base_dir, delay_ms=delay_ms, lateness_ms=0, rows_per_bucket=rows_per_bucket)
    return (k.where(F.col("lateness") == "on_time").groupBy("url", "window_start_ms")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("url", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("window_start_ms") + SIZE_MS).alias("window_end"), "cnt"))


STREAMING_URL_COUNTS_DROPPING_LATE_SQL = f"""
WITH {_CLASSES_CTE}
SELECT url, {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, count(*) AS cnt
FROM m WHERE watermark_ms IS NULL OR watermark_ms < s + 9999 GROUP BY url, s
"""


KEEP_PERCENT = ("50", "90", "95", "99", "99.9", "99.99", "100")


def watermark_delay_choice(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """The delay a live job needs to keep a given percentage of all clicks, and the clicks it then loses.

    A click's disorder is how far it lies behind the newest click before it. Clicks are counted per disorder,
    and the counts added up in buckets of a minute of disorder.
    """
    arrived = tables.page_clicks(spark, base_dir, "seq", "ts_ms")
    rows = arrived.count()
    met = lateness.watermark_audit(arrived, 0, rows_per_bucket=rows_per_bucket)
    counts = met.groupBy(F.greatest(F.col("watermark_ms") + 1 - F.col("ts_ms"), F.lit(0)).alias("delay_ms")).agg(F.count("*").alias("n"))
    kept = scan.running(counts, [], ["delay_ms"], {"kept": ("sum", F.col("n"))}, 60_000)
    choices = []
    for percent in KEEP_PERCENT:
        enough = F.col("kept") * 10_000 >= int(Decimal(percent) * 100) * rows
        choices.append(F.struct(F.lit(percent).cast("decimal(5,2)").alias("keep_percent"), F.min(F.when(enough, F.col("delay_ms"))).alias("delay_ms"),
                                (rows - F.min(F.when(enough, F.col("kept")))).alias("lost")))
    return kept.agg(F.array(*choices).alias("choices")).select(F.inline("choices")).where("delay_ms IS NOT NULL")


WATERMARK_DELAY_CHOICE_SQL = f"""
WITH d AS (SELECT greatest(coalesce(max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms, 0), 0) AS d FROM page_clicks),
k AS (SELECT d, sum(count(*)) OVER (ORDER BY d) AS kept, sum(count(*)) OVER () AS n FROM d GROUP BY d)
SELECT CAST(p AS DECIMAL(5,2)) AS keep_percent, min(d) AS delay_ms, CAST(max(n) - min(kept) AS BIGINT) AS lost
FROM k JOIN (VALUES {', '.join(f'({p})' for p in KEEP_PERCENT)}) t(p) ON kept * 100 >= p * n GROUP BY p
"""
