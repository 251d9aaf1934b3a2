"""Per-user running metrics, totals and latest values over the click log.

Running metrics follow arrival order (``seq``) unless a job says otherwise. They use the
bucketed scans of :mod:`clickpulse.operators.scan`; ``rows_per_bucket`` sets how many
rows one scan bucket holds, i.e. the most rows any task scans for one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.aggregates import weighted_mean
from clickpulse.functions.text import trim_ws
from clickpulse.operators import running, scan
from clickpulse.plans.common import CLEAN_CLICKS_CTE, clicks, sql_trim
from clickpulse.sources import tables

RPB = scan.DEFAULT_ROWS_PER_BUCKET


def running_user_click_count(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """After each click, how many clicks its user has made so far."""
    c = clicks(spark, base_dir, with_ts=False)
    return running.running_count(c, "user_name", rows_per_bucket=rows_per_bucket) \
        .select("seq", "user_name", "cnt")


RUNNING_USER_CLICK_COUNT_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq) AS cnt FROM clicks
"""


def running_leader(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """After each click, the most active user so far over the whole stream, and their count."""
    c = clicks(spark, base_dir, with_ts=False)
    stats = scan.bucket_stats(c, "seq", rows_per_bucket, keys=["user_name"])
    counted = running.running_count(c, "user_name", rows_per_bucket=rows_per_bucket, stats=stats)
    return running.running_leader(counted, "user_name", stats=stats) \
        .select("seq", "leader", F.col("leader_cnt").alias("cnt"))


RUNNING_LEADER_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
c AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq) AS cnt FROM clicks),
b AS (SELECT seq, max({{'cnt': cnt, 'at': seq, 'u': user_name}}) OVER (ORDER BY seq) AS best FROM c)
SELECT seq, best.u AS leader, best.cnt AS cnt FROM b
"""


def user_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trimmed user (nulls form one group), the number of clicks with a url."""
    df = tables.page_clicks(spark, base_dir, "user_name", "url")
    return df.groupBy(trim_ws("user_name").alias("user_name")).agg(F.count("url").alias("cnt"))


USER_CLICK_COUNTS_SQL = f"""
SELECT {sql_trim('user_name')} AS user_name, count(url) AS cnt FROM page_clicks GROUP BY 1
"""


def user_count_changelog(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per-user click counts as a change feed of +I, -U and +U rows."""
    c = clicks(spark, base_dir, with_ts=False)
    counted = running.running_count(c, "user_name", rows_per_bucket=rows_per_bucket)
    return running.count_changelog(counted).select("seq", "op", "user_name", "cnt")


USER_COUNT_CHANGELOG_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
c AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq) AS cnt FROM clicks)
SELECT seq, '+I' AS op, user_name, cnt FROM c WHERE cnt = 1
UNION ALL SELECT seq, '-U', user_name, cnt - 1 FROM c WHERE cnt > 1
UNION ALL SELECT seq, '+U', user_name, cnt FROM c WHERE cnt > 1
"""


def running_click_ts_sum(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per user in arrival order, the exact running sum of event times and the first url."""
    c = clicks(spark, base_dir, with_ts=False)
    out = running.running_first_and_sum(c, "user_name", "ts_ms", "url", rows_per_bucket=rows_per_bucket)
    return out.select("seq", "user_name", F.col("first_url").alias("url"),
                      F.col("running_sum").alias("ts_sum"))


RUNNING_CLICK_TS_SUM_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT seq, user_name, first_value(url) OVER (PARTITION BY user_name ORDER BY seq) AS url,
       CAST(sum(CAST(ts_ms AS HUGEINT)) OVER (PARTITION BY user_name ORDER BY seq) AS DECIMAL(38,0)) AS ts_sum
FROM clicks
"""


def running_max_ts(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per user in arrival order, running max and min event time and the first url."""
    c = clicks(spark, base_dir, with_ts=False)
    out = running.running_min_max(c, "user_name", "ts_ms", "url", rows_per_bucket=rows_per_bucket)
    return out.select("seq", "user_name", F.col("first_url").alias("url"),
                      F.col("running_max").alias("max_ts_ms"), F.col("running_min").alias("min_ts_ms"))


RUNNING_MAX_TS_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT seq, user_name, first_value(url) OVER (PARTITION BY user_name ORDER BY seq) AS url,
       max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq) AS max_ts_ms,
       min(ts_ms) OVER (PARTITION BY user_name ORDER BY seq) AS min_ts_ms
FROM clicks
"""


def running_max_by_ts(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per user in arrival order, the whole click holding the latest event time so far."""
    c = clicks(spark, base_dir, with_ts=False)
    out = running.running_max_by(c, "user_name", "ts_ms", ["url"], rows_per_bucket=rows_per_bucket)
    return out.select("seq", "user_name", (-F.col("holder.neg_order")).alias("max_seq"),
                      F.col("holder.url").alias("max_url"), F.col("holder.value").alias("max_ts_ms"))


RUNNING_MAX_BY_TS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
h AS (SELECT seq, user_name,
             max({{'v': ts_ms, 'n': -seq, 'url': url}}) OVER (PARTITION BY user_name ORDER BY seq) AS m
      FROM clicks)
SELECT seq, user_name, -m.n AS max_seq, m.url AS max_url, m.v AS max_ts_ms FROM h
"""


def running_min_by_ts(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per user in arrival order, the whole click holding the earliest event time so far."""
    c = clicks(spark, base_dir, with_ts=False)
    out = running.running_min_by(c, "user_name", "ts_ms", ["url"], rows_per_bucket=rows_per_bucket)
    return out.select("seq", "user_name", F.col("holder.order").alias("min_seq"), F.col("holder.url").alias("min_url"), F.col("holder.value").alias("min_ts_ms"))


RUNNING_MIN_BY_TS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
h AS (SELECT seq, user_name, min({{'v': ts_ms, 'n': seq, 'url': url}}) OVER (PARTITION BY user_name ORDER BY seq) AS m FROM clicks)
SELECT seq, user_name, m.n AS min_seq, m.url AS min_url, m.v AS min_ts_ms FROM h
"""


def every_fifth_click_avg_ts(spark: SparkSession, base_dir: str, n: int = 5,
                             rows_per_bucket: int = RPB) -> DataFrame:
    """On each user's n-th, 2n-th, ... click, the integer mean event time of all clicks so far."""
    c = clicks(spark, base_dir, with_ts=False)
    out = running.every_nth_mean(c, "user_name", "ts_ms", n, rows_per_bucket=rows_per_bucket)
    return out.select("user_name", "seq", "n", F.col("avg").alias("avg_ts"))


EVERY_FIFTH_CLICK_AVG_TS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
r AS (SELECT user_name, seq, count(*) OVER w AS n, sum(CAST(ts_ms AS HUGEINT)) OVER w AS s
      FROM clicks WINDOW w AS (PARTITION BY user_name ORDER BY seq))
SELECT user_name, seq, n, CAST(s // n AS BIGINT) AS avg_ts FROM r WHERE n % 5 = 0
"""


def user_moving_avg_ts(spark: SparkSession, base_dir: str, preceding: int = 3,
                       rows_per_bucket: int = RPB) -> DataFrame:
    """Per user, the integer mean event time of each click and up to three before it,
    in event-time order (ties by arrival)."""
    c = clicks(spark, base_dir, with_ts=False)
    out = running.moving_mean(c, "user_name", "ts_ms", ["ts_ms", "seq"], preceding,
                              rows_per_bucket=rows_per_bucket, name="avg_ts")
    return out.select("seq", "user_name", "ts_ms", "avg_ts")


USER_MOVING_AVG_TS_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT seq, user_name, ts_ms,
       CAST(sum(CAST(ts_ms AS HUGEINT)) OVER w // count(*) OVER w AS BIGINT) AS avg_ts
FROM clicks WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def weighted_avg_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the integer weighted mean of click event times with weight 1, in SQL."""
    c = clicks(spark, base_dir, with_ts=False).withColumn("weight", F.lit(1))
    return c.groupBy("user_name").agg(weighted_mean(F.col("ts_ms"), F.col("weight")).alias("avg_ts"))


WEIGHTED_AVG_TS_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT user_name, CAST(sum(CAST(ts_ms AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts FROM clicks GROUP BY 1
"""


def latest_url_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's most recently arrived url (largest seq), whatever its event time."""
    c = clicks(spark, base_dir, with_ts=False)
    return c.groupBy("user_name").agg(F.max(F.struct("seq", "url")).alias("_m")) \
        .select("user_name", F.col("_m.url").alias("url"), F.col("_m.seq").alias("seq"))


LATEST_URL_PER_USER_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT user_name, arg_max(url, seq) AS url, max(seq) AS seq FROM clicks GROUP BY 1
"""


def user_click_totals_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the click total and last seq: the state a merge of all batches leaves."""
    c = clicks(spark, base_dir, with_ts=False)
    return c.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"), F.max("seq").alias("last_seq"))


USER_CLICK_TOTALS_MERGE_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT user_name, count(*) AS cnt, max(seq) AS last_seq FROM clicks GROUP BY 1
"""


def dedup_redelivered_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct (user_name, url, ts_ms) as stored: the first arrival plus its copy count."""
    df = tables.page_clicks(spark, base_dir, "seq", "user_name", "url", "ts_ms", "ingest_ts")
    return (df.groupBy("user_name", "url", "ts_ms")
            .agg(F.min(F.struct("seq", "ingest_ts")).alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_first.seq").alias("seq"), "user_name", "url", "ts_ms",
                    F.col("_first.ingest_ts").alias("ingest_ts"), "copies"))


DEDUP_REDELIVERED_CLICKS_SQL = """
SELECT min(seq) AS seq, user_name, url, ts_ms, arg_min(ingest_ts, seq) AS ingest_ts, count(*) AS copies
FROM page_clicks GROUP BY user_name, url, ts_ms
"""
