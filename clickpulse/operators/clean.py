"""Cleaning clicks and declaring event time: the common start of windowed jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import trim_ws


def clean_clicks(df: DataFrame, user_col: str = "user_name", url_col: str = "url") -> DataFrame:
    """Trim user and url; drop rows where either is then null or empty. Repeats stay."""
    return (
        df.withColumn(user_col, trim_ws(user_col))
        .withColumn(url_col, trim_ws(url_col))
        .where(F.col(user_col).isNotNull() & (F.col(user_col) != "")
               & F.col(url_col).isNotNull() & (F.col(url_col) != ""))
    )


def event_time(ms_col: str = "ts_ms"):
    """UTC timestamp of an epoch-millisecond column, millisecond precision."""
    return F.timestamp_millis(F.col(ms_col))


def with_event_time(df: DataFrame, ms_col: str = "ts_ms", ts_col: str = "ts",
                    delay: str | None = "2 seconds") -> DataFrame:
    """Add ``ts`` from epoch milliseconds and declare it as event time.

    The watermark ``delay`` bounds the disorder a streaming consumer tolerates; on a
    batch DataFrame it changes nothing.
    """
    out = df.withColumn(ts_col, event_time(ms_col))
    return out.withWatermark(ts_col, delay) if delay else out


def floor_to(ms_col: Column | str, size_ms: int):
    """Start, in epoch milliseconds, of the epoch-aligned window of ``size_ms`` holding a row."""
    ms = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    return ms - F.pmod(ms, F.lit(size_ms))
