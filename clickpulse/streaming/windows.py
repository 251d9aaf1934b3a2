"""Windowed streams: visitors, rankings, windows that grow, and joins within a window.

A window's rows appear when the watermark passes its end. All jobs append to a Parquet folder except
the rankings, which are stored per micro-batch (see :func:`clickpulse.streaming.jobs.read_batches`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import ranking
from clickpulse.operators.clean import clean_clicks, floor_to
from clickpulse.streaming import jobs

def _bounds() -> list[Column]:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def window_visitors(clicks: DataFrame, path: str, checkpoint: str, size: str = "10 seconds", slide: str | None = None,
                    delay: str = jobs.ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Append each window's clicks (pv), exact distinct users (uv) and clicks per user.

    State holds one row per window and user, which a second aggregate counts when the window
    closes, so that no set of users sits in one row.
    """
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    users = jobs.click_events(clicks, delay).groupBy(window.alias("w"), "user_name").agg(F.count("*").alias("cnt"))
    visits = users.groupBy("w").agg(F.sum("cnt").alias("pv"), F.count("*").alias("uv"))
    return jobs.start_append(visits.select(*_bounds(), "pv", "uv", (F.col("pv") / F.col("uv")).alias("pv_per_uv")), path, checkpoint, trigger)


def top_per_window(clicks: DataFrame, item: str, table_path: str, checkpoint: str, n: int = 2, size: str = "10 seconds", slide: str | None = None,
                   delay: str = jobs.ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Store the ``n`` values of ``item`` (url, user_name) with most clicks in each window, ties by value.

    The counts of a window all come in the micro-batch that closes it, so they are ranked there: every task
    keeps its own first ``n`` of a window and only these meet.
    """
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = jobs.click_events(clicks, delay).groupBy(window.alias("w"), item).agg(F.count("*").alias("cnt")).select(*_bounds(), item, "cnt")

    def write(batch: DataFrame, batch_id: int) -> None:
        jobs.write_batch_once(ranking.top_items_per_window(batch, item, n), table_path, batch_id, checkpoint)

    return jobs.start_batches(counts, write, checkpoint, trigger)


def growing_windows(clicks: DataFrame, key: str, path: str, checkpoint: str, step_ms: int = 1_800_000, size_ms: int = 3_600_000,
                    delay: str = jobs.ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Append, per key, the clicks in windows that grow by ``step_ms`` within each period of ``size_ms``.

    A window's row appears when the watermark passes the window's own end, not that of the period.
    """
    start, first = floor_to("ts_ms", size_ms), floor_to("ts_ms", step_ms) + step_ms
    counts = _counts_at(clicks, key, start, F.sequence(first, start + size_ms, F.lit(step_ms)), size_ms, delay)
    return jobs.start_append(counts.select(key, F.timestamp_millis("start_ms").alias("window_start"), F.col("at").alias("window_end"), "cnt"), path, checkpoint, trigger)


def early_counts(clicks: DataFrame, key: str, path: str, checkpoint: str, size_ms: int = 10_000, every_ms: int = 1_000,
                 delay: str = jobs.ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Append, per key and window, the count so far at each tick while the window is still open.

    Ticks come every ``every_ms`` from the window's start and 1 ms before its end; each is reported as
    soon as the watermark passes it.
    """
    start = floor_to("ts_ms", size_ms)
    ticks = F.sequence(start + F.ceil((F.col("ts_ms") - start) / every_ms) * every_ms, start + size_ms + every_ms - 1, F.lit(every_ms))
    ticks = F.array_distinct(F.transform(ticks, lambda t: F.least(t, start + size_ms - 1)))
    counts = _counts_at(clicks, key, start, ticks, size_ms, delay)
    return jobs.start_append(counts.select(key, F.timestamp_millis("start_ms").alias("window_start"), F.timestamp_millis(F.col("start_ms") + size_ms).alias("window_end"),
                                           F.unix_millis("at").alias("tick_ms"), "cnt"), path, checkpoint, trigger)


def _counts_at(clicks: DataFrame, key: str, start: Column, instants: Column, size_ms: int, delay: str) -> DataFrame:
    """Clicks per key, period and instant (``at``); each click counts at all ``instants``, which serve as event times.

    An instant is at most a period after its click, so the watermark waits that much longer.
    """
    at = clean_clicks(clicks).select(key, start.alias("start_ms"), F.explode(instants).alias("at_ms")).withColumn("at", F.timestamp_millis("at_ms"))
    return at.withWatermark("at", jobs.add_durations(delay, f"{size_ms} milliseconds")).groupBy(key, "start_ms", "at").agg(F.count("*").alias("cnt"))


def _orders_and_clicks(orders: DataFrame, clicks: DataFrame, size: str, delay: str) -> tuple[DataFrame, DataFrame]:
    ordered = orders.select("order_id", "user_name", F.col("ts_ms").alias("order_ts_ms"), F.timestamp_millis("ts_ms").alias("ts")).withWatermark("ts", delay)
    clicked = jobs.click_events(clicks, delay).select(F.col("seq").alias("click_seq"), "user_name", F.col("ts_ms").alias("click_ts_ms"), "ts")
    return tuple(df.withColumn("w", F.window("ts", size)).drop("ts") for df in (ordered, clicked))


def window_join(orders: DataFrame, clicks: DataFrame, path: str, checkpoint: str, size: str = "5 seconds",
                delay: str = jobs.ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Append each order with each click of its buyer in the same window, as soon as both are there."""
    ordered, clicked = _orders_and_clicks(orders, clicks, size, delay)
    pairs = ordered.join(clicked, ["user_name", "w"])
    return jobs.start_append(pairs.select("order_id", "user_name", "order_ts_ms", "click_seq", "click_ts_ms", F.col("w.start").alias("window_start")), path, checkpoint, trigger)


def window_cogroup(orders: DataFrame, clicks: DataFrame, path: str, checkpoint: str, size: str = "5 seconds",
                   delay: str = jobs.ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Append, per user and window, the times of the user's orders and clicks side by side; either may be empty."""
    ordered, clicked = _orders_and_clicks(orders, clicks, size, delay)
    both = ordered.select("user_name", "w", "order_ts_ms", F.lit(None).cast("long").alias("click_ts_ms")).union(
        clicked.select("user_name", "w", F.lit(None).cast("long").alias("order_ts_ms"), "click_ts_ms"))
    times = [F.sort_array(F.collect_list(c)).alias(n) for c, n in (("order_ts_ms", "order_ts"), ("click_ts_ms", "click_ts"))]
    return jobs.start_append(both.groupBy("user_name", "w").agg(*times).select("user_name", *_bounds(), "order_ts", "click_ts"), path, checkpoint, trigger)
