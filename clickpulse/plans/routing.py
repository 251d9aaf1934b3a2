"""Per-row jobs: projections, filters, flat maps, branching, SQL views, unions and
registered functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.hashing import register_string_hash
from clickpulse.functions.lateral import register_split_parts
from clickpulse.functions.task_map import map_with_setup
from clickpulse.functions.text import trim_ws
from clickpulse.plans.common import sql_trim
from clickpulse.plans.feeds import CLICK_LOG_INGEST_SQL, click_log_ingest
from clickpulse.sources import tables

COLS = ("seq", "user_name", "url", "ts_ms")


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.page_clicks(spark, base_dir, *COLS)


def project_click_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click mapped to its user name as stored."""
    return tables.page_clicks(spark, base_dir, "seq", "user_name")


PROJECT_CLICK_USERS_SQL = "SELECT seq, user_name FROM page_clicks"


def filter_user_clicks(spark: SparkSession, base_dir: str, user: str = "guest") -> DataFrame:
    """Only the clicks whose trimmed user name equals ``user``."""
    return _raw(spark, base_dir).withColumn("user_name", trim_ws("user_name")) \
        .where(F.col("user_name") == F.lit(user))


FILTER_USER_CLICKS_SQL = f"""
SELECT seq, {sql_trim('user_name')} AS user_name, url, ts_ms FROM page_clicks
WHERE {sql_trim('user_name')} = 'guest'
"""


def flat_map_click_fields(spark: SparkSession, base_dir: str, user: str = "guest") -> DataFrame:
    """``user``'s clicks give three strings (user, url, time); other clicks the user only."""
    df = _raw(spark, base_dir).withColumn("user_name", trim_ws("user_name")).where(F.col("user_name").isNotNull())
    values = F.when(F.col("user_name") == F.lit(user),
                    F.array(F.col("user_name"), F.col("url"), F.col("ts_ms").cast("string"))) \
        .otherwise(F.array(F.col("user_name")))
    return df.select("seq", F.posexplode(values).alias("pos", "value"))


FLAT_MAP_CLICK_FIELDS_SQL = f"""
WITH t AS (SELECT seq, {sql_trim('user_name')} AS u, url, ts_ms FROM page_clicks WHERE user_name IS NOT NULL)
SELECT seq, 0 AS pos, u AS value FROM t
UNION ALL SELECT seq, 1, url FROM t WHERE u = 'guest'
UNION ALL SELECT seq, 2, CAST(ts_ms AS VARCHAR) FROM t WHERE u = 'guest'
"""


def conditional_repeat_users(spark: SparkSession, base_dir: str, once_user: str = "Mary",
                             twice_user: str = "guest") -> DataFrame:
    """A click's user emitted once for ``once_user``, twice for ``twice_user``, never otherwise."""
    u = trim_ws("user_name")
    times = F.when(u == F.lit(once_user), 1).when(u == F.lit(twice_user), 2).otherwise(0)
    return _raw(spark, base_dir).select(
        "seq", F.posexplode(F.array_repeat(u, times)).alias("copy", "user_name"))


CONDITIONAL_REPEAT_USERS_SQL = f"""
WITH t AS (SELECT seq, {sql_trim('user_name')} AS u FROM page_clicks)
SELECT seq, 0 AS copy, u AS user_name FROM t WHERE u IN ('Mary', 'guest')
UNION ALL SELECT seq, 1, u FROM t WHERE u = 'guest'
"""


def split_clicks_by_filter(spark: SparkSession, base_dir: str, user_a: str = "guest",
                           user_b: str = "Mary") -> DataFrame:
    """Branches 'a', 'b' and 'rest' from independent filters; a row may sit in several."""
    df = _raw(spark, base_dir)
    u = trim_ws("user_name")
    in_a, in_b = F.coalesce(u == F.lit(user_a), F.lit(False)), F.coalesce(u == F.lit(user_b), F.lit(False))
    branches = F.filter(F.array(F.when(in_a, F.lit("a")), F.when(in_b, F.lit("b")),
                                F.when(~in_a & ~in_b, F.lit("rest"))), lambda b: b.isNotNull())
    return df.select(F.explode(branches).alias("branch"), *COLS)


SPLIT_CLICKS_BY_FILTER_SQL = f"""
WITH t AS (SELECT *, coalesce({sql_trim('user_name')} = 'guest', false) AS a,
                     coalesce({sql_trim('user_name')} = 'Mary', false) AS b FROM page_clicks)
SELECT 'a' AS branch, seq, user_name, url, ts_ms FROM t WHERE a
UNION ALL SELECT 'b', seq, user_name, url, ts_ms FROM t WHERE b
UNION ALL SELECT 'rest', seq, user_name, url, ts_ms FROM t WHERE NOT a AND NOT b
"""


def route_clicks_side_outputs(spark: SparkSession, base_dir: str, user_a: str = "guest",
                              user_b: str = "Mary") -> DataFrame:
    """One route per click in one pass: 'a', else 'b', else 'main'.

    :func:`clickpulse.sinks.files.write_parquet` with ``partition_by=["route"]`` writes
    each route to its own folder in a single pass.
    """
    u = trim_ws("user_name")
    route = F.when(u == F.lit(user_a), "a").when(u == F.lit(user_b), "b").otherwise("main")
    return _raw(spark, base_dir).select(route.alias("route"), *COLS)


ROUTE_CLICKS_SIDE_OUTPUTS_SQL = f"""
SELECT CASE WHEN {sql_trim('user_name')} = 'guest' THEN 'a' WHEN {sql_trim('user_name')} = 'Mary' THEN 'b'
            ELSE 'main' END AS route, seq, user_name, url, ts_ms FROM page_clicks
"""

RAW_CLICK_VIEW = "page_clicks_view"
USER_URLS_QUERY = f"""
SELECT seq, btrim(user_name, :ws) AS user_name, url, ts_ms FROM {RAW_CLICK_VIEW}
WHERE btrim(user_name, :ws) = :user
"""


def sql_over_click_view(spark: SparkSession, base_dir: str, user: str = "guest") -> DataFrame:
    """The click table registered as a view, one user's urls selected with parameterized SQL."""
    from clickpulse.functions.text import CONTROL_AND_SPACE
    _raw(spark, base_dir).createOrReplaceTempView(RAW_CLICK_VIEW)
    return spark.sql(USER_URLS_QUERY, args={"user": user, "ws": CONTROL_AND_SPACE})


SQL_OVER_CLICK_VIEW_SQL = f"""
SELECT seq, {sql_trim('user_name')} AS user_name, url, ts_ms FROM page_clicks
WHERE {sql_trim('user_name')} = 'guest'
"""


def union_click_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click log and the valid lines of the click feed as one click stream, duplicates kept."""
    log = _raw(spark, base_dir).select(F.lit("log").alias("source"), F.col("seq").alias("id"),
                                       "user_name", "url", "ts_ms")
    feed = click_log_ingest(spark, base_dir).select(F.lit("feed").alias("source"), F.col("line_id").alias("id"),
                                                    "user_name", "url", "ts_ms")
    return log.unionByName(feed)


def co_map_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """An integer stream (click times) and a string stream (feed lines), each mapped by its
    own function into one labelled string stream."""
    left = tables.page_clicks(spark, base_dir, "seq", "ts_ms").select(
        F.lit("left").alias("side"), F.col("seq").alias("id"),
        F.concat(F.lit("Integer: "), F.col("ts_ms").cast("string")).alias("value"))
    right = tables.click_lines(spark, base_dir, "line_id", "line").select(
        F.lit("right").alias("side"), F.col("line_id").alias("id"),
        F.concat(F.lit("String: "), F.col("line")).alias("value"))
    return left.unionByName(right)


CO_MAP_STREAMS_SQL = """
SELECT 'left' AS side, seq AS id, 'Integer: ' || CAST(ts_ms AS VARCHAR) AS value FROM page_clicks
UNION ALL SELECT 'right', line_id, 'String: ' || line FROM click_lines
"""


def url_string_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with the registered ``string_hash`` of its url, computed in SQL."""
    name = register_string_hash(spark)
    _raw(spark, base_dir).createOrReplaceTempView(RAW_CLICK_VIEW)
    return spark.sql(f"SELECT seq, url, {name}(url) AS url_hash FROM {RAW_CLICK_VIEW}")


def url_split_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per '?'-separated part of each click's url, via a lateral table function."""
    name = register_split_parts(spark)
    _raw(spark, base_dir).createOrReplaceTempView(RAW_CLICK_VIEW)
    return spark.sql(f"SELECT c.seq, c.url, p.pos, p.word, p.len FROM {RAW_CLICK_VIEW} c, "
                     f"LATERAL {name}(c.url, '?') p")


def map_with_task_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click mapped to its event time with the index of the task that mapped it.

    Shows the hooks: setup opens a per-task resource, teardown closes it.
    """
    def to_event_time(batch: pd.DataFrame, task_index: int, resource) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "ts_ms": batch["ts_ms"],
                             "task_index": pd.Series([task_index] * len(batch), dtype="int32")})

    return map_with_setup(tables.page_clicks(spark, base_dir, "seq", "ts_ms"), to_event_time,
                          "seq long, ts_ms long, task_index int",
                          setup=lambda index: {"task": index}, teardown=lambda resource: None)


UNION_CLICK_STREAMS_SQL = f"""
SELECT 'log' AS source, seq AS id, user_name, url, ts_ms FROM page_clicks
UNION ALL SELECT 'feed', line_id, user_name, url, ts_ms FROM ({CLICK_LOG_INGEST_SQL})
"""

URL_SPLIT_LATERAL_SQL = """
WITH t AS (SELECT seq, url, regexp_replace(url, '\\?+$', '') AS s FROM page_clicks WHERE url IS NOT NULL),
a AS (SELECT seq, url, CASE WHEN url = '' THEN [''] WHEN s = '' THEN [] ELSE string_split(s, '?') END AS parts FROM t),
e AS (SELECT seq, url, parts, unnest(generate_series(1, len(parts))) AS i FROM a WHERE len(parts) > 0)
SELECT seq, url, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word,
       CAST(length(parts[i]) + length(regexp_replace(parts[i], '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS len
FROM e
"""
