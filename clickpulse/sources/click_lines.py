"""Parsing and validating raw click log lines of the form ``user, url, epoch_ms``.

A line is valid when splitting it on commas gives exactly three fields and, after
trimming each field of white space and control characters, user and url are non-empty
and the time is an optional sign followed by decimal digits that fits a bigint. Tabs
are not separators. Invalid lines get the first failing reason: ``field_count``,
``empty_field`` or ``bad_time``. A valid time beyond
the range of timestamps gives a null ``ts``. Everything is a built-in expression, so parsing runs
inside whole-stage codegen and works the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import trim_ws

TIME_PATTERN = r"^[+-]?[0-9]+$"
#: Timestamps count microseconds in 64 bits, so larger times in milliseconds have none.
LARGEST_TIMESTAMP_MS = ((1 << 63) - 1) // 1000


def parse_click_lines(df: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Add user_name, url, ts_ms, ts and ``reason`` (null when the line is valid)."""
    fields = F.split(F.col(line_col), sep, -1)
    user = trim_ws(F.try_element_at(fields, F.lit(1)))
    url = trim_ws(F.try_element_at(fields, F.lit(2)))
    raw_time = trim_ws(F.try_element_at(fields, F.lit(3)))
    ts_ms = F.when(raw_time.rlike(TIME_PATTERN), raw_time.try_cast("bigint"))
    reason = (F.when(F.size(fields) != 3, F.lit("field_count"))
              .when((user == "") | (url == ""), F.lit("empty_field"))
              .when(ts_ms.isNull(), F.lit("bad_time")))
    return (df.withColumn("reason", reason)
            .withColumn("user_name", F.when(F.col("reason").isNull(), user))
            .withColumn("url", F.when(F.col("reason").isNull(), url))
            .withColumn("ts_ms", F.when(F.col("reason").isNull(), ts_ms))
            .withColumn("ts", F.when(F.abs(F.col("ts_ms").cast("decimal(20,0)")) <= LARGEST_TIMESTAMP_MS, F.timestamp_millis("ts_ms"))))


def valid_clicks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())
