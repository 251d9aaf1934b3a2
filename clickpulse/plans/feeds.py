"""Jobs over the raw click feed and the click log's outputs: ingest, quarantine, CSV
counts, text archive, message publishing, JDBC export and chunked delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import trim_ws
from clickpulse.sinks.delivery import with_chunk_ids
from clickpulse.sources import click_lines as lines
from clickpulse.sources import tables, text
from clickpulse.plans.common import CLEAN_CLICKS_CTE, clicks, sql_trim
from clickpulse.streaming import jobs


def parsed_click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines.parse_click_lines(tables.click_lines(spark, base_dir, "line_id", "file_name", "line"))


def click_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid click lines as typed clicks: line_id, file_name, user_name, url, ts_ms, ts.

    The streaming job (:func:`clickpulse.streaming.jobs.ingest_click_lines`) writes these
    rows to a date-partitioned Parquet table and the rest to a quarantine folder.
    """
    return lines.valid_clicks(parsed_click_lines(spark, base_dir)).select(
        "line_id", "file_name", "user_name", "url", "ts_ms", "ts")


_PARSE_CTE = f"""
f AS (SELECT line_id, file_name, line, string_split(line, ',') AS parts FROM click_lines),
p AS (SELECT line_id, file_name, line, len(parts) AS n,
             {sql_trim('parts[1]')} AS u, {sql_trim('parts[2]')} AS r, {sql_trim('parts[3]')} AS t FROM f),
v AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ms FROM p),
k AS (SELECT *, CASE WHEN n <> 3 THEN 'field_count' WHEN u = '' OR r = '' THEN 'empty_field'
                     WHEN ms IS NULL THEN 'bad_time' END AS reason FROM v)
"""

CLICK_LOG_INGEST_SQL = f"""
WITH {_PARSE_CTE}
SELECT line_id, file_name, u AS user_name, r AS url, ms AS ts_ms, make_timestamp(ms * 1000) AS ts
FROM k WHERE reason IS NULL
"""


def invalid_click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw click lines failing validation, with the first failing reason."""
    return lines.invalid_lines(parsed_click_lines(spark, base_dir)).select(
        "line_id", "file_name", "line", "reason")


INVALID_CLICK_LINES_SQL = f"""
WITH {_PARSE_CTE}
SELECT line_id, file_name, line, reason FROM k WHERE reason IS NOT NULL
"""


def csv_user_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines of the click feed, read as a CSV table of (user_name, url, ts_ms), counted per user.

    :func:`clickpulse.sinks.files.write_csv` writes the result as headerless CSV.
    """
    rows = text.csv_lines(tables.click_lines(spark, base_dir, "line"), "line", "user_name string, url string, ts_ms string")
    user, url, time = (trim_ws(c) for c in ("user_name", "url", "ts_ms"))
    valid = (user != "") & (url != "") & time.rlike(lines.TIME_PATTERN) & time.try_cast("bigint").isNotNull()
    return rows.where(valid).groupBy(user.alias("user_name")).agg(F.count(F.lit(1)).alias("cnt"))


CSV_USER_CLICK_COUNTS_SQL = f"""
WITH {_PARSE_CTE}
SELECT u AS user_name, count(*) AS cnt FROM k WHERE reason IS NULL GROUP BY 1
"""


def _pad(col, n: int):
    return F.lpad(col.cast("string"), n, "0")


def event_line(user_col: str = "user_name", url_col: str = "url", ms_col: str = "ts_ms"):
    """``Event{user='U', url='R', timestamp=T}``, T in UTC as ``yyyy-MM-dd HH:mm:ss.f``
    with the milliseconds as a fraction without trailing zeros (at least one digit).
    Built from epoch arithmetic, so the session time zone does not matter."""
    ms = F.col(ms_col)
    day = F.floor(ms / 86_400_000)
    in_day = ms - day * 86_400_000
    secs = F.floor(in_day / 1000)
    frac = F.pmod(ms, F.lit(1000))
    stamp = F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "),
                     _pad(F.floor(secs / 3600), 2), F.lit(":"), _pad(F.floor(F.pmod(secs, 3600) / 60), 2),
                     F.lit(":"), _pad(F.pmod(secs, F.lit(60)), 2), F.lit("."),
                     F.when(frac == 0, F.lit("0")).otherwise(F.regexp_replace(_pad(frac, 3), "0+$", "")))
    text = lambda c: F.coalesce(F.col(c), F.lit("null"))
    return F.concat(F.lit("Event{user='"), text(user_col), F.lit("', url='"), text(url_col),
                    F.lit("', timestamp="), stamp, F.lit("}"))


def click_text_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click as one text line; :func:`clickpulse.sinks.files.write_text_lines` rolls them into files."""
    df = tables.page_clicks(spark, base_dir, "seq", "user_name", "url", "ts_ms")
    return df.select("seq", event_line().alias("line"))


CLICK_TEXT_ARCHIVE_SQL = """
SELECT seq, 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timestamp=' || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.'
       || CASE WHEN ts_ms % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST(ts_ms % 1000 AS VARCHAR), 3, '0'), '0') END
       || '}' AS line
FROM page_clicks
"""


def click_message_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw click line as an unkeyed message value, unchanged, with its line_id.

    :func:`clickpulse.sources.kafka.kafka_sink` publishes the ``value`` column.
    """
    return tables.click_lines(spark, base_dir, "line_id", "line").select("line_id", F.col("line").alias("value"))


CLICK_MESSAGE_PUBLISH_SQL = "SELECT line_id, line AS value FROM click_lines"


def click_jdbc_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click's user and url as stored: the rows :func:`clickpulse.sinks.jdbc.jdbc_append` inserts."""
    return tables.page_clicks(spark, base_dir, "user_name", "url")


CLICK_JDBC_EXPORT_SQL = "SELECT user_name, url FROM page_clicks"


def buffered_click_delivery(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Every click with the id of the chunk of ``size`` rows that delivers it; see
    :func:`clickpulse.sinks.delivery.deliver_in_chunks`."""
    df = tables.page_clicks(spark, base_dir, "seq", "user_name", "url", "ts_ms")
    return with_chunk_ids(df, size)


def clean_click_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click of the click log and the raw feed once, with the number of rows of either that delivered it.

    :func:`load_clean_clicks` writes it by day, and the rejected rows to a quarantine.
    """
    log = clicks(spark, base_dir, with_ts=False).select("user_name", "url", "ts_ms", F.lit(1).alias("log"), F.lit(0).alias("feed"))
    feed = lines.valid_clicks(parsed_click_lines(spark, base_dir)).select("user_name", "url", "ts_ms", F.lit(0), F.lit(1))
    return log.union(feed).groupBy("user_name", "url", "ts_ms").agg(F.sum("log").alias("log_rows"), F.sum("feed").alias("feed_rows"))


def rejected_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of both feeds that are no clicks: feed, id and reason."""
    log = tables.page_clicks(spark, base_dir, "seq", "user_name", "url")
    missing = F.coalesce(trim_ws("user_name") == "", F.lit(True)) | F.coalesce(trim_ws("url") == "", F.lit(True))
    bad = lines.invalid_lines(parsed_click_lines(spark, base_dir))
    return log.where(missing).select(F.lit("log").alias("feed"), F.col("seq").alias("id"), F.lit("empty_field").alias("reason")).union(
        bad.select(F.lit("feed"), "line_id", "reason"))


def load_clean_clicks(spark: SparkSession, base_dir: str, table_path: str, quarantine_path: str, load_id: int) -> None:
    """Write one load of :func:`clean_click_table`, partitioned by UTC date, and of :func:`rejected_clicks`.

    A load that is already complete is left as it is, so a repeated run changes nothing. Read either with
    :func:`clickpulse.streaming.jobs.read_batches`, where ``batch_id`` is the load.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int"))
    in_years = F.col("ts_ms").between(-62_135_596_800_000, 253_402_300_799_999)  # the years 1 to 9999; other times have a null date
    jobs.write_batch_once(clean_click_table(spark, base_dir).withColumn("date", F.when(in_years, day)), table_path, load_id, partition_by=["date"])
    jobs.write_batch_once(rejected_clicks(spark, base_dir), quarantine_path, load_id)


CLEAN_CLICK_TABLE_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
b AS (SELECT user_name, url, ts_ms, 1 AS l, 0 AS f FROM clicks UNION ALL SELECT user_name, url, ts_ms, 0, 1 FROM ({CLICK_LOG_INGEST_SQL}))
SELECT user_name, url, ts_ms, CAST(sum(l) AS BIGINT) AS log_rows, CAST(sum(f) AS BIGINT) AS feed_rows FROM b GROUP BY 1, 2, 3
"""
