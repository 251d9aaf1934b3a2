"""Windowed click metrics: page views, unique visitors, rankings and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators import ranking, windows
from clickpulse.operators.clean import floor_to
from clickpulse.plans.common import CLEAN_CLICKS_CTE, clicks, sql_floor, sql_ts


def tumbling_url_counts(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Clicks per url in tumbling windows."""
    return windows.tumbling_count(clicks(spark, base_dir), ["url"], size)


TUMBLING_URL_COUNTS_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT url, {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, count(*) AS cnt
FROM (SELECT url, {sql_floor('ts_ms', 10000)} AS s FROM clicks) GROUP BY url, s
"""


def tumbling_user_clicks(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Clicks per user in tumbling windows; every click counts however late."""
    return windows.tumbling_count(clicks(spark, base_dir), ["user_name"], size)


TUMBLING_USER_CLICKS_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT user_name, {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, count(*) AS cnt
FROM (SELECT user_name, {sql_floor('ts_ms', 10000)} AS s FROM clicks) GROUP BY user_name, s
"""


def window_user_click_sum(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Each user's clicks folded per tumbling window as a sum of ones."""
    return windows.window_reduce_sum(clicks(spark, base_dir), ["user_name"], size, F.lit(1).cast("long"),
                                     name="clicks")


WINDOW_USER_CLICK_SUM_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT user_name, {sql_ts('s')} AS window_start, {sql_ts('s + 5000')} AS window_end, count(*) AS clicks
FROM (SELECT user_name, {sql_floor('ts_ms', 5000)} AS s FROM clicks) GROUP BY user_name, s
"""


def _sliding_sql(key: str, size_ms: int, slide_ms: int) -> str:
    # Each click lies in the windows starting at floor(ts, slide) - k * slide, k = 0..size/slide-1.
    n = size_ms // slide_ms
    return f"""
WITH {CLEAN_CLICKS_CTE},
w AS (SELECT {key}, {sql_floor('ts_ms', slide_ms)} - k * {slide_ms} AS s
      FROM clicks, range(0, {n}) t(k))
SELECT {key}, {sql_ts('s')} AS window_start, {sql_ts(f's + {size_ms}')} AS window_end, count(*) AS cnt
FROM w GROUP BY {key}, s
"""


def url_view_counts_sliding(spark: SparkSession, base_dir: str, size: str = "10 seconds",
                            slide: str = "5 seconds") -> DataFrame:
    """Page views per url in sliding windows."""
    return windows.sliding_count(clicks(spark, base_dir), ["url"], size, slide)


URL_VIEW_COUNTS_SLIDING_SQL = _sliding_sql("url", 10000, 5000)


def top_urls_sliding(spark: SparkSession, base_dir: str, n: int = 2, size: str = "10 seconds",
                     slide: str = "5 seconds") -> DataFrame:
    """The ``n`` most viewed urls per sliding window; ties go to the smaller url."""
    counts = windows.sliding_count(clicks(spark, base_dir), ["url"], size, slide)
    return ranking.top_items_per_window(counts, "url", n) \
        .select("window_start", "window_end", "rnk", "url", "cnt")


TOP_URLS_SLIDING_SQL = f"""
WITH c AS ({_sliding_sql('url', 10000, 5000)})
SELECT window_start, window_end, rnk, url, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS INTEGER) AS rnk
  FROM c) WHERE rnk <= 2
"""


def window_uv(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Exact distinct users per tumbling window."""
    return windows.window_uv(clicks(spark, base_dir), "user_name", size)


WINDOW_UV_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, count(DISTINCT user_name) AS uv
FROM (SELECT user_name, {sql_floor('ts_ms', 10000)} AS s FROM clicks) GROUP BY s
"""


def pv_per_uv(spark: SparkSession, base_dir: str, size: str = "10 seconds", slide: str = "2 seconds") -> DataFrame:
    """Clicks per distinct user in each sliding window."""
    return windows.pv_per_uv(clicks(spark, base_dir), "user_name", size, slide)


PV_PER_UV_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
w AS (SELECT user_name, {sql_floor('ts_ms', 2000)} - k * 2000 AS s FROM clicks, range(0, 5) t(k))
SELECT {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, count(*) AS pv,
       count(DISTINCT user_name) AS uv, count(*) / count(DISTINCT user_name) AS pv_per_uv
FROM w GROUP BY s
"""

def sliding_window_uv(spark: SparkSession, base_dir: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Exact distinct users per sliding window."""
    return windows.window_uv(clicks(spark, base_dir), "user_name", size, slide)


SLIDING_WINDOW_UV_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
w AS (SELECT user_name, {sql_floor('ts_ms', 5000)} - k * 5000 AS s FROM clicks, range(0, 2) t(k))
SELECT {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, count(DISTINCT user_name) AS uv
FROM w GROUP BY s
"""


def trending_urls_hourly(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pages of each hour whose views rose most against the hour before."""
    return rising_urls(clicks(spark, base_dir, with_ts=False).groupBy("url", floor_to("ts_ms", windows.HOUR_MS).alias("start_ms")).agg(F.count(F.lit(1)).alias("cnt")), n)


def rising_urls(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ranking of :func:`trending_urls_hourly` from counts (url, start_ms, cnt); those of one hour are added up."""
    hour = windows.HOUR_MS
    counts = counts.withColumnRenamed("start_ms", "h")
    # Each count also stands as the next hour's earlier count, so one more aggregate pairs them.
    both = counts.select("url", F.explode(F.array(F.struct("h", "cnt", F.lit(0).cast("long").alias("prev_cnt")),
                                                  F.struct((F.col("h") + hour).alias("h"), F.lit(0).cast("long").alias("cnt"), F.col("cnt").alias("prev_cnt")))).alias("x"))
    gains = (both.groupBy("url", "x.h").agg(F.sum("x.cnt").alias("cnt"), F.sum("x.prev_cnt").alias("prev_cnt"))
             .withColumn("gain", F.col("cnt") - F.col("prev_cnt")).where("cnt > 0 AND gain > 0"))
    rank = F.row_number().over(Window.partitionBy("h").orderBy(F.desc("gain"), "url"))
    return gains.withColumn("rnk", rank).where(F.col("rnk") <= n).select(F.timestamp_millis("h").alias("window_start"), "rnk", "url", "cnt", "prev_cnt", "gain")


TRENDING_URLS_HOURLY_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
c AS (SELECT url, {sql_floor('ts_ms', 3600000)} AS h, count(*) AS cnt FROM clicks GROUP BY 1, 2),
g AS (SELECT c.url, c.h, c.cnt, coalesce(p.cnt, 0) AS prev_cnt FROM c LEFT JOIN c p ON p.url = c.url AND p.h = c.h - 3600000)
SELECT {sql_ts('h')} AS window_start, CAST(row_number() OVER (PARTITION BY h ORDER BY cnt - prev_cnt DESC, url) AS INTEGER) AS rnk,
       url, cnt, prev_cnt, cnt - prev_cnt AS gain
FROM g WHERE cnt > prev_cnt QUALIFY rnk <= 10
"""


def day_traffic_so_far(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and exact unique visitors since midnight, at every full hour of the day."""
    return day_traffic(clicks(spark, base_dir, with_ts=False).groupBy("user_name", floor_to("ts_ms", windows.HOUR_MS).alias("start_ms")).agg(F.count(F.lit(1)).alias("cnt")))


def day_traffic(counts: DataFrame) -> DataFrame:
    """The report of :func:`day_traffic_so_far` from counts (user_name, start_ms of the hour, cnt); those of one hour are added up.

    A user counts from their first hour of a day on, so hours are added up and no set of users is kept.
    """
    hour, day = windows.HOUR_MS, 24 * windows.HOUR_MS
    firsts = counts.groupBy("user_name", floor_to("start_ms", day).alias("day")).agg(F.min("start_ms").alias("start_ms"))
    steps = counts.select("start_ms", F.col("cnt").alias("pv"), F.lit(0).alias("uv")).union(firsts.select("start_ms", F.lit(0), F.lit(1)))
    per_hour = steps.groupBy("start_ms").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")).withColumn("day", floor_to("start_ms", day))
    ends = per_hour.withColumn("end", F.explode(F.sequence(F.col("start_ms") + hour, F.col("day") + day, F.lit(hour))))
    return (ends.groupBy("day", "end").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
            .select(F.timestamp_millis("day").alias("window_start"), F.timestamp_millis("end").alias("window_end"), "pv", "uv", (F.col("pv") / F.col("uv")).alias("pv_per_uv")))


DAY_TRAFFIC_SO_FAR_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
d AS (SELECT user_name, ts_ms, {sql_floor('ts_ms', 86400000)} AS day FROM clicks),
w AS (SELECT DISTINCT day, day + k * 3600000 AS e FROM d, range(1, 25) t(k) WHERE day + k * 3600000 > ts_ms)
SELECT {sql_ts('w.day')} AS window_start, {sql_ts('w.e')} AS window_end, count(*) AS pv, count(DISTINCT user_name) AS uv,
       count(*) / count(DISTINCT user_name) AS pv_per_uv
FROM w JOIN d ON d.day = w.day AND d.ts_ms < w.e GROUP BY w.day, w.e
"""

# Registered view the SQL jobs query.
CLICK_VIEW = "clicks"

HOURLY_USER_CLICKS_QUERY = f"""
SELECT user_name, window(ts, '1 hour').end AS window_end, count(*) AS cnt
FROM {CLICK_VIEW}
GROUP BY user_name, window(ts, '1 hour')
"""


def hourly_user_clicks_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user per tumbling hour, as SQL over a registered click view with event time."""
    clicks(spark, base_dir).withWatermark("ts", "2 seconds").createOrReplaceTempView(CLICK_VIEW)
    return spark.sql(HOURLY_USER_CLICKS_QUERY)


HOURLY_USER_CLICKS_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT user_name, {sql_ts('s + 3600000')} AS window_end, count(*) AS cnt
FROM (SELECT user_name, {sql_floor('ts_ms', 3600000)} AS s FROM clicks) GROUP BY user_name, s
"""

SLIDING_USER_CLICKS_QUERY = f"""
SELECT user_name, w.start AS window_start, w.end AS window_end, count(*) AS cnt
FROM (SELECT user_name, window(ts, '10 seconds', '5 seconds') AS w FROM {CLICK_VIEW})
GROUP BY user_name, w
"""


def sliding_user_clicks_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in hopping windows (10 s long, every 5 s), written in SQL."""
    clicks(spark, base_dir).createOrReplaceTempView(CLICK_VIEW)
    return spark.sql(SLIDING_USER_CLICKS_QUERY)


SLIDING_USER_CLICKS_SQL = _sliding_sql("user_name", 10000, 5000)

HOURLY_TOP_USERS_QUERY = f"""
SELECT window_start, window_end, user_name, cnt, rnk FROM (
  SELECT window_start, window_end, user_name, cnt,
         row_number() OVER (PARTITION BY window_start, window_end ORDER BY cnt DESC, user_name) AS rnk
  FROM (
    SELECT window(ts, '1 hour').start AS window_start, window(ts, '1 hour').end AS window_end,
           user_name, count(*) AS cnt
    FROM {CLICK_VIEW}
    GROUP BY window(ts, '1 hour'), user_name))
WHERE rnk <= 2
"""


def hourly_top_users_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two most active users per tumbling hour by a SQL row-number ranking."""
    clicks(spark, base_dir).createOrReplaceTempView(CLICK_VIEW)
    return spark.sql(HOURLY_TOP_USERS_QUERY)


HOURLY_TOP_USERS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
c AS (SELECT s, user_name, count(*) AS cnt
      FROM (SELECT user_name, {sql_floor('ts_ms', 3600000)} AS s FROM clicks) GROUP BY s, user_name)
SELECT {sql_ts('s')} AS window_start, {sql_ts('s + 3600000')} AS window_end, user_name, cnt, rnk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY cnt DESC, user_name) AS INTEGER) AS rnk FROM c)
WHERE rnk <= 2
"""


def cumulative_user_clicks(spark: SparkSession, base_dir: str, step_ms: int = 1_800_000,
                           size_ms: int = 3_600_000) -> DataFrame:
    """Per user, clicks in windows growing by ``step_ms`` within each period of ``size_ms``."""
    return windows.cumulate_count(clicks(spark, base_dir, with_ts=False), ["user_name"], step_ms, size_ms)


CUMULATIVE_USER_CLICKS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
e AS (SELECT user_name, {sql_floor('ts_ms', 3600000)} AS p, ts_ms FROM clicks),
w AS (SELECT user_name, p, p + k * 1800000 AS e FROM e, range(1, 3) t(k) WHERE p + k * 1800000 > ts_ms)
SELECT user_name, {sql_ts('p')} AS window_start, {sql_ts('e')} AS window_end, count(*) AS cnt
FROM w GROUP BY user_name, p, e
"""


def early_window_counts(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                        every_ms: int = 1_000) -> DataFrame:
    """Per url and window, the count so far at every tick of the window."""
    return windows.early_window_counts(clicks(spark, base_dir, with_ts=False), ["url"], size_ms, every_ms)


EARLY_WINDOW_COUNTS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
e AS (SELECT url, {sql_floor('ts_ms', 10000)} AS s, ts_ms FROM clicks),
wins AS (SELECT DISTINCT url, s FROM e),
ticks AS (SELECT url, s, CASE WHEN k = 10 THEN s + 9999 ELSE s + k * 1000 END AS tick_ms
          FROM wins, range(0, 11) t(k)),
c AS (SELECT t.url, t.s, t.tick_ms, count(*) AS cnt FROM ticks t JOIN e ON e.url = t.url AND e.s = t.s
      AND e.ts_ms <= t.tick_ms GROUP BY t.url, t.s, t.tick_ms)
SELECT url, {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, tick_ms, cnt FROM c
"""


def top2_user_counts_per_window(spark: SparkSession, base_dir: str, n: int = 2,
                                size: str = "10 seconds") -> DataFrame:
    """The two largest per-user click counts per tumbling window, as values with ranks."""
    counts = windows.tumbling_count(clicks(spark, base_dir), ["user_name"], size)
    return ranking.top_values_per_window(counts, n).select("window_start", "window_end", "rnk", "cnt")


TOP2_USER_COUNTS_PER_WINDOW_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
c AS (SELECT s, user_name, count(*) AS cnt
      FROM (SELECT user_name, {sql_floor('ts_ms', 10000)} AS s FROM clicks) GROUP BY s, user_name)
SELECT {sql_ts('s')} AS window_start, {sql_ts('s + 10000')} AS window_end, rnk, cnt FROM (
  SELECT s, cnt, CAST(row_number() OVER (PARTITION BY s ORDER BY cnt DESC) AS INTEGER) AS rnk FROM c)
WHERE rnk <= 2
"""


def hourly_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: page views, unique visitors, views per visitor and the most viewed url."""
    c = clicks(spark, base_dir, with_ts=False).withColumn("_h", floor_to("ts_ms", windows.HOUR_MS))
    totals = c.groupBy("_h").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv"))
    # Highest count first, then the smallest url: the minimum of (-count, url).
    top = (c.groupBy("_h", "url").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy("_h").agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("url"))).alias("_top")))
    return totals.join(top, "_h").select(
        F.timestamp_millis("_h").alias("window_start"),
        F.timestamp_millis(F.col("_h") + windows.HOUR_MS).alias("window_end"),
        "pv", "uv", (F.col("pv").cast("double") / F.col("uv")).alias("pv_per_uv"),
        F.col("_top.url").alias("top_url"), (-F.col("_top.neg")).alias("top_url_cnt"))


HOURLY_TRAFFIC_SUMMARY_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
e AS (SELECT user_name, url, {sql_floor('ts_ms', 3600000)} AS h FROM clicks),
t AS (SELECT h, count(*) AS pv, count(DISTINCT user_name) AS uv FROM e GROUP BY h),
u AS (SELECT h, url, count(*) AS n FROM e GROUP BY h, url),
top AS (SELECT h, url, n FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n DESC, url) AS r FROM u)
        WHERE r = 1)
SELECT {sql_ts('t.h')} AS window_start, {sql_ts('t.h + 3600000')} AS window_end, pv, uv,
       pv / uv AS pv_per_uv, top.url AS top_url, top.n AS top_url_cnt
FROM t JOIN top ON t.h = top.h
"""


def approx_hourly_uv(spark: SparkSession, base_dir: str, rsd: float = 0.03) -> DataFrame:
    """Approximate distinct users per url and hour (HyperLogLog++), with exact page views.

    The sketch keeps a fixed-size state per (url, hour) group, so memory does not grow
    with the audience.
    """
    c = clicks(spark, base_dir, with_ts=False).withColumn("_h", floor_to("ts_ms", windows.HOUR_MS))
    return (c.groupBy("url", "_h")
            .agg(F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("user_name", rsd).alias("uv_est"))
            .select("url", F.timestamp_millis("_h").alias("window_start"), "pv",
                    F.greatest(F.col("uv_est"), F.lit(1)).alias("uv_est")))
