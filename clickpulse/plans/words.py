"""Word counts over text lines, and the common event-time start of windowed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import scan, words
from clickpulse.operators.clean import clean_clicks, with_event_time
from clickpulse.plans.common import CLEAN_CLICKS_CTE, sql_ts
from clickpulse.sources import tables


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each word over all lines, split on single spaces.

    For a folder of text files, feed :func:`clickpulse.sources.text.text_scan` (column
    ``value``) to :func:`clickpulse.operators.words.word_count`.
    """
    return words.word_count(tables.word_lines(spark, base_dir, "line"))


_TOKENS_CTE = """
t AS (SELECT line_id, line, regexp_replace(line, ' +$', '') AS s FROM word_lines),
a AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN s = '' THEN [] ELSE string_split(s, ' ') END AS parts FROM t),
e AS (SELECT line_id, parts, unnest(generate_series(1, len(parts))) AS i FROM a WHERE len(parts) > 0),
w AS (SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word FROM e)
"""

BATCH_WORD_COUNT_SQL = f"WITH {_TOKENS_CTE} SELECT word, count(*) AS cnt FROM w GROUP BY word"


def running_word_count(spark: SparkSession, base_dir: str,
                       rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For every word occurrence (by line_id, then position), the count of that word so far."""
    out = words.running_word_count(tables.word_lines(spark, base_dir, "line_id", "line"), "line_id",
                                   rows_per_bucket=rows_per_bucket)
    return out.select("line_id", "pos", "word", "cnt")


RUNNING_WORD_COUNT_SQL = f"""
WITH {_TOKENS_CTE}
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt FROM w
"""


def clicks_with_event_time(spark: SparkSession, base_dir: str, delay: str = "2 seconds") -> DataFrame:
    """Cleaned clicks with ``ts`` declared as event time under a bounded disorder."""
    c = clean_clicks(tables.page_clicks(spark, base_dir, "seq", "user_name", "url", "ts_ms"))
    return with_event_time(c, "ts_ms", "ts", delay)


CLICKS_WITH_EVENT_TIME_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT seq, user_name, url, ts_ms, {sql_ts('ts_ms')} AS ts FROM clicks
"""
