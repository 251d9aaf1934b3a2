"""How visitors move through the shop: visits, next pages, searches, ways to an order, returning users, carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.text import trim_ws
from clickpulse.operators import scan, visits
from clickpulse.plans.common import CLEAN_CLICKS_CTE, clicks, sql_trim
from clickpulse.sources import tables

RPB = scan.DEFAULT_ROWS_PER_BUCKET
DAY_MS = 86_400_000
STEPS = ("browse", "cart", "pay", "buy")


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.shop_orders(spark, base_dir, "order_id", "user_name", "ts_ms").dropDuplicates(["order_id"])


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.user_actions(spark, base_dir, "seq", "user_name", "action", "ts_ms").withColumn("action", F.lower(trim_ws("action")))


def _moves(spark: SparkSession, base_dir: str, rows_per_bucket: int) -> DataFrame:
    """Clicks with the page the user opened next. Clicks delivered more than once count once, as the first of them to arrive."""
    return visits.with_next(clicks(spark, base_dir, with_ts=False), "url", rows_per_bucket=rows_per_bucket, once=True)


def _utc_date(day: Column) -> Column:
    return F.date_from_unix_date(day.cast("int"))


def user_sessions(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Visits of each user: how long they lasted, where they began and ended, and the orders they led to."""
    return visits.sessions(clicks(spark, base_dir, with_ts=False), _orders(spark, base_dir), rows_per_bucket=rows_per_bucket)


USER_SESSIONS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS fresh FROM clicks WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)),
n AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g),
s AS (SELECT user_name, min(ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms, count(*) AS clicks, count(DISTINCT url) AS urls,
             first(url ORDER BY ts_ms, seq) AS entry_url, last(url ORDER BY ts_ms, seq) AS exit_url FROM n GROUP BY user_name, visit)
SELECT s.*, (SELECT count(DISTINCT order_id) FROM shop_orders o
             WHERE o.user_name = s.user_name AND o.ts_ms BETWEEN s.start_ts_ms AND s.end_ts_ms + 1800000) AS orders
FROM s
"""


def order_journeys(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """For every order, the buyer's clicks since their order before it, and the pages where this way began and ended."""
    return visits.journeys(clicks(spark, base_dir, with_ts=False), _orders(spark, base_dir), rows_per_bucket)


ORDER_JOURNEYS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
o AS (SELECT DISTINCT order_id, user_name, ts_ms FROM shop_orders),
t AS (SELECT user_name, ts_ms, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) AS before FROM (SELECT DISTINCT user_name, ts_ms FROM o)),
j AS (SELECT o.order_id, o.user_name, o.ts_ms AS order_ts_ms, c.seq, c.url, c.ts_ms FROM o JOIN t USING (user_name, ts_ms)
      LEFT JOIN clicks c ON c.user_name = o.user_name AND c.ts_ms <= o.ts_ms AND (t.before IS NULL OR c.ts_ms > t.before))
SELECT order_id, user_name, order_ts_ms, count(seq) AS clicks, count(DISTINCT url) AS urls, first(url ORDER BY ts_ms, seq) AS first_url, min(ts_ms) AS first_ts_ms,
       last(url ORDER BY ts_ms, seq) AS last_url, max(ts_ms) AS last_ts_ms
FROM j GROUP BY 1, 2, 3
"""


def next_page_flows(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per page, where visitors go next within half an hour; a null next page stands for those who leave."""
    moves = _moves(spark, base_dir, rows_per_bucket)
    flows = moves.groupBy("url", F.col("next").alias("next_url")).agg(F.count("*").alias("moves"))
    return flows.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("url")))


_NEXT_CLICK_CTE = f"""
{CLEAN_CLICKS_CTE},
d AS (SELECT user_name, url, ts_ms, min(seq) AS seq FROM clicks GROUP BY 1, 2, 3),
n AS (SELECT *, CASE WHEN lead(ts_ms) OVER w - ts_ms <= 1800000 THEN lead(url) OVER w END AS next_url
      FROM d WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq))
"""

NEXT_PAGE_FLOWS_SQL = f"""
WITH {_NEXT_CLICK_CTE}
SELECT url, next_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY url) AS share FROM n GROUP BY url, next_url
"""


def search_term(url: Column) -> Column:
    """The term of a search url, decoded, in lower case and with single spaces.

    A term stays as it is written if a ``%`` lacks its two hex digits or the bytes are no UTF-8.
    """
    raw = F.regexp_extract(url, r"(?is)^\./search\?q=([^&]*)", 1)
    broken = raw.rlike("%(?![0-9A-Fa-f]{2})")
    # decoding marks wrong bytes by U+FFFD; those that the term itself holds are taken out before looking for it
    wrong = F.try_url_decode(F.regexp_replace(raw, "(?i)%EF%BF%BD|�", "x")).contains("�")
    decoded = F.when(broken | wrong, raw).otherwise(F.try_url_decode(raw))
    return F.trim(F.regexp_replace(F.lower(decoded), " +", " "))


def search_terms(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per search term: searches, users, and how often a product page was opened next."""
    moves = _moves(spark, base_dir, rows_per_bucket)
    hit = F.coalesce(F.lower("next").startswith("./prod?id="), F.lit(False))
    return (moves.where(F.lower("url").startswith("./search?q=")).groupBy(search_term(F.col("url")).alias("term"))
            .agg(F.count("*").alias("searches"), F.count_distinct("user_name").alias("users"), F.count_if(hit).alias("hits"))
            .withColumn("hit_share", F.col("hits") / F.col("searches")))


# DuckDB keeps what it can't decode, and the tables hold no '%' without two digits beside good ones.
SEARCH_TERMS_SQL = f"""
WITH {_NEXT_CLICK_CTE},
t AS (SELECT *, trim(regexp_replace(lower(url_decode(replace(regexp_extract(url, '(?i)^\\./search\\?q=([^&]*)', 1), '+', ' '))), ' +', ' ', 'g')) AS term
      FROM n WHERE lower(url) LIKE './search?q=%')
SELECT term, count(*) AS searches, count(DISTINCT user_name) AS users, count(*) FILTER (WHERE lower(next_url) LIKE './prod?id=%') AS hits,
       count(*) FILTER (WHERE lower(next_url) LIKE './prod?id=%') / count(*) AS hit_share
FROM t GROUP BY term
"""


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users who first came on a given day, how many came back one, two and more days later."""
    return retention(user_days(clicks(spark, base_dir, with_ts=False)))


def user_days(clean: DataFrame) -> DataFrame:
    """The UTC days, counted from 1970, on which each user clicked."""
    return clean.select("user_name", F.floor(F.col("ts_ms") / DAY_MS).alias("day")).distinct()


def retention(days: DataFrame) -> DataFrame:
    """The report of :func:`visitor_retention` from (user_name, day), where repeats don't matter."""
    since = days.select("user_name", "day").distinct().withColumn("first", F.min("day").over(Window.partitionBy("user_name")))
    users = since.groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("days_later")).agg(F.count("*").alias("users"))
    # all users of a first day clicked on it, and no later day has more
    every = F.max("users").over(Window.partitionBy("first"))
    return users.select(_utc_date(F.col("first")).alias("first_day"), "days_later", "users", every.alias("first_day_users"), (F.col("users") / every).alias("share"))


VISITOR_RETENTION_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
d AS (SELECT DISTINCT user_name, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM clicks),
f AS (SELECT user_name, min(day) AS first_day FROM d GROUP BY 1),
s AS (SELECT first_day, count(*) AS first_day_users FROM f GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users, first_day_users, count(*) / first_day_users AS share
FROM d JOIN f USING (user_name) JOIN s USING (first_day) GROUP BY first_day, day, first_day_users
"""


def daily_purchase_funnel(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Per day, the users who browsed, then filled a cart, then paid, then bought."""
    actions = _actions(spark, base_dir).withColumn("day", _utc_date(F.floor(F.col("ts_ms") / DAY_MS)))
    reached = visits.steps_reached(actions, ["user_name", "day"], STEPS, rows_per_bucket)
    counts = reached.groupBy("day").agg(F.count("*").alias("browsing"), F.array(*(
        F.struct(F.lit(step).alias("step"), F.count_if(F.col("reached") >= n).alias("users")) for n, step in enumerate(STEPS, start=1))).alias("steps"))
    return counts.select("day", "browsing", F.inline("steps")).select("day", "step", "users", (F.col("users") / F.col("browsing")).alias("share"))


_ACTIONS_CTE = f"a AS (SELECT seq, user_name, lower({sql_trim('action')}) AS action, ts_ms FROM user_actions)"

DAILY_PURCHASE_FUNNEL_SQL = f"""
WITH {_ACTIONS_CTE},
d AS (SELECT user_name, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, action, (ts_ms, seq) AS pos FROM a),
s1 AS (SELECT user_name, day, min(pos) AS pos FROM d WHERE action = 'browse' GROUP BY 1, 2),
s2 AS (SELECT user_name, day, min(d.pos) AS pos FROM d JOIN s1 USING (user_name, day) WHERE action = 'cart' AND d.pos > s1.pos GROUP BY 1, 2),
s3 AS (SELECT user_name, day, min(d.pos) AS pos FROM d JOIN s2 USING (user_name, day) WHERE action = 'pay' AND d.pos > s2.pos GROUP BY 1, 2),
s4 AS (SELECT user_name, day, min(d.pos) AS pos FROM d JOIN s3 USING (user_name, day) WHERE action = 'buy' AND d.pos > s3.pos GROUP BY 1, 2),
s AS (SELECT day, 'browse' AS step FROM s1 UNION ALL SELECT day, 'cart' FROM s2 UNION ALL SELECT day, 'pay' FROM s3 UNION ALL SELECT day, 'buy' FROM s4),
b AS (SELECT day, count(*) AS browsing FROM s1 GROUP BY 1)
SELECT b.day, t.step, count(s.step) AS users, count(s.step) / browsing AS share
FROM b CROSS JOIN (VALUES ('browse'), ('cart'), ('pay'), ('buy')) t(step) LEFT JOIN s ON s.day = b.day AND s.step = t.step GROUP BY b.day, t.step, browsing
"""


def abandoned_carts(spark: SparkSession, base_dir: str, rows_per_bucket: int = RPB) -> DataFrame:
    """Carts left for half an hour without a purchase, with the time at which to remind their user.

    :func:`clickpulse.streaming.keyed.cart_reminders` gives the same rows live.
    """
    return visits.abandoned_carts(_actions(spark, base_dir), rows_per_bucket=rows_per_bucket)


ABANDONED_CARTS_SQL = f"""
WITH {_ACTIONS_CTE},
m AS (SELECT *, lead(ts_ms) OVER w AS next_ms, count(*) FILTER (WHERE action = 'buy') OVER (w ROWS UNBOUNDED PRECEDING) AS bought
      FROM a WHERE action IN ('cart', 'buy') WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)),
i AS (SELECT *, count(*) FILTER (WHERE action = 'cart') OVER (PARTITION BY user_name, bought ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS items FROM m)
SELECT seq, user_name, ts_ms AS cart_ts_ms, ts_ms + 1800000 AS remind_ts_ms, items
FROM i WHERE action = 'cart' AND (next_ms IS NULL OR next_ms - ts_ms > 1800000)
"""
