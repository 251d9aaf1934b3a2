"""Watermark audits and late-data handling over an arrival-ordered click table.

A streaming engine's watermark after a row depends on every row that arrived before
it. Given the arrival position (``seq``) we compute, for each row, the watermark it
met -- a prefix maximum over earlier rows -- with the bucketed scan of
:mod:`clickpulse.operators.scan`, which never needs a single partition. From that we
classify rows as on time, allowed late or too late, exactly as a windowed stream with
allowed lateness would treat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators import scan
from clickpulse.operators.clean import floor_to


def _width(df, order_col, width, rows_per_bucket):
    return width if width is not None else scan.bucket_width(df, order_col, rows_per_bucket)


def watermark_audit(df: DataFrame, delay_ms: int, ms_col: str = "ts_ms", order_col: str = "seq",
                    width: int | None = None,
                    rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET, latest_before: int | None = None) -> DataFrame:
    """Bounded-disorder watermark each row met: max earlier time - delay - 1 ms.

    Adds ``watermark_ms`` (null for the first row) and ``behind`` (time at or below it). Where the
    rows continue earlier ones, ``latest_before`` is the largest time of those.
    """
    w = _width(df, order_col, width, rows_per_bucket)
    out = scan.running(df, [], [order_col], {"_max_before": ("max", F.col(ms_col))}, w, inclusive=False, totals_from_input=True)
    wm = F.greatest("_max_before", F.lit(latest_before).cast("long")) - delay_ms - 1
    return out.withColumn("watermark_ms", wm).drop("_max_before") \
        .withColumn("behind", F.coalesce(F.col(ms_col) <= F.col("watermark_ms"), F.lit(False)))


def marker_watermark_audit(df: DataFrame, is_marker: Column, ms_col: str = "ts_ms",
                           order_col: str = "seq", width: int | None = None,
                           rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Punctuated watermark: advanced only by earlier marker rows, to their time - 1 ms."""
    w = _width(df, order_col, width, rows_per_bucket)
    out = scan.running(df, [], [order_col],
                       {"watermark_ms": ("max", F.when(is_marker, F.col(ms_col) - 1))}, w, inclusive=False, totals_from_input=True)
    return out.withColumn("behind", F.coalesce(F.col(ms_col) <= F.col("watermark_ms"), F.lit(False)))


def union_watermark_audit(df: DataFrame, input_col: str, delays_ms: dict[str, int],
                          ms_col: str = "ts_ms", order_col: str = "seq", width: int | None = None,
                          rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Watermark of merged inputs: the smallest of the per-input watermarks.

    Each input's watermark is its largest earlier time minus its delay minus 1 ms; the
    merged one is null until every input has had a row.
    """
    w = _width(df, order_col, width, rows_per_bucket)
    aggs = {f"_m_{i}": ("max", F.when(F.col(input_col) == name, F.col(ms_col) - delay - 1))
            for i, (name, delay) in enumerate(delays_ms.items())}
    out = scan.running(df, [], [order_col], aggs, w, inclusive=False, totals_from_input=True)
    parts = [F.col(c) for c in aggs]
    all_seen = F.lit(True)
    for p in parts:
        all_seen = all_seen & p.isNotNull()
    merged = F.least(*parts) if len(parts) > 1 else parts[0]
    return out.withColumn("watermark_ms", F.when(all_seen, merged)).drop(*aggs)


def late_classes(df: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int,
                 ms_col: str = "ts_ms", order_col: str = "seq", width: int | None = None,
                 rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET, latest_before: int | None = None) -> DataFrame:
    """Classify rows as on_time, allowed or too_late for their tumbling window.

    The watermark a row meets is the largest earlier time minus ``delay_ms`` minus 1 ms.
    A window fires when the watermark reaches ``end - 1``; rows arriving after that but
    before ``end - 1 + lateness`` correct the window, later ones are too late. Lateness
    is judged on the row's window, not its own time. Adds window_start_ms,
    watermark_ms and lateness.
    """
    audited = watermark_audit(df, delay_ms, ms_col, order_col, width, rows_per_bucket, latest_before).drop("behind")
    start = floor_to(ms_col, size_ms)
    fire = start + size_ms - 1
    wm = F.col("watermark_ms")
    cls = (F.when(wm.isNull() | (wm < fire), F.lit("on_time"))
           .when(wm < fire + lateness_ms, F.lit("allowed"))
           .otherwise(F.lit("too_late")))
    return audited.withColumn("window_start_ms", start).withColumn("lateness", cls)


def late_window_updates(classified: DataFrame, keys: list[str], size_ms: int,
                        order_col: str = "seq", width: int | None = None,
                        rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET,
                        stats: tuple[int, int] | None = None) -> DataFrame:
    """Window counts as a stream with allowed lateness emits them.

    One ``on_time`` row per key and window with on-time rows (order null, the on-time
    count), then one ``late`` row per allowed row: the on-time count plus the allowed
    rows of the window up to this one. Too-late rows are dropped. Input comes from
    :func:`late_classes`. The running count of allowed rows per key and window is a
    bucketed scan, so even a window holding a huge share of late rows is spread out.
    """
    part = keys + ["window_start_ms"]
    on_time = (classified.where(F.col("lateness") == "on_time")
               .groupBy(*part).agg(F.count(F.lit(1)).alias("_on_time")))
    allowed = classified.where(F.col("lateness") == "allowed").select(*part, order_col)
    if width is not None:
        args = {"width": width}
    else:
        w, n = stats if stats is not None else scan.bucket_stats(allowed, order_col, rows_per_bucket)
        args = {"width": w, "hot_rows": rows_per_bucket, "rows": n}
    late = (scan.running(allowed, part, [order_col], {"_late_so_far": ("count", F.lit(1))}, **args)
            .join(on_time, on=part, how="left")
            .select(*part, F.lit("late").alias("kind"), F.col(order_col),
                    (F.coalesce("_on_time", F.lit(0)) + F.col("_late_so_far")).alias("cnt")))
    fired = on_time.select(*part, F.lit("on_time").alias("kind"),
                           F.lit(None).cast("long").alias(order_col), F.col("_on_time").alias("cnt"))
    return fired.unionByName(late).select(
        *keys, F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + size_ms).alias("window_end"),
        "kind", order_col, "cnt")
