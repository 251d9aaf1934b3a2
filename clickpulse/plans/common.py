"""Inputs shared by the jobs: cleaned clicks and SQL fragments for the checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.clean import clean_clicks, event_time
from clickpulse.sources import tables

# DuckDB expression trimming code points U+0000..U+0020 from both ends of a column.
def sql_trim(col: str) -> str:
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


# Clicks with trimmed user and url, rows with a null or empty one dropped.
CLEAN_CLICKS_CTE = f"""
clicks AS (
  SELECT * FROM (
    SELECT seq, {sql_trim('user_name')} AS user_name, {sql_trim('url')} AS url, ts_ms, ingest_ts
    FROM page_clicks) c
  WHERE user_name IS NOT NULL AND user_name <> '' AND url IS NOT NULL AND url <> '')
"""


def sql_ts(ms_expr: str) -> str:
    """DuckDB timestamp (UTC, no zone) of an epoch-millisecond expression."""
    return f"make_timestamp(CAST({ms_expr} AS BIGINT) * 1000)"


def sql_floor(ms_expr: str, size_ms: int) -> str:
    """DuckDB start of the epoch-aligned window of ``size_ms`` holding ``ms_expr``."""
    return f"(CAST(floor(({ms_expr}) / {size_ms}.0) AS BIGINT) * {size_ms})"


def clicks(spark: SparkSession, base_dir: str, *extra: str, with_ts: bool = True) -> DataFrame:
    """Cleaned clicks: seq, user_name, url, ts_ms (+ ``extra`` columns, + ts)."""
    df = clean_clicks(tables.page_clicks(spark, base_dir, "seq", "user_name", "url", "ts_ms", *extra))
    return df.withColumn("ts", event_time("ts_ms")) if with_ts else df
