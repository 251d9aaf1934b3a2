"""Time-window aggregations: tumbling, sliding, cumulative and early-firing windows.

Windows are epoch-aligned and half-open, ``[start, end)``; empty windows give no row.
All of them are hash aggregates with partial aggregation before the shuffle, so a hot
key only ever contributes one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators import scan
from clickpulse.operators.clean import floor_to

HOUR_MS = 3_600_000
# Length, in windows, of the blocks of time in which a user's clicks are put in order.
BLOCK_WINDOWS = 60


def _window_cols(w: str = "w"):
    return F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")


def tumbling_count(df: DataFrame, keys: Sequence[str], size: str, ts_col: str = "ts",
                   cnt: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window: keys, window_start, window_end, cnt."""
    return (df.groupBy(F.window(ts_col, size).alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias(cnt))
            .select(*keys, *_window_cols(), cnt))


def _milliseconds(text: str) -> int:
    n, unit = text.split()
    return int(n) * {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": HOUR_MS, "day": 24 * HOUR_MS}[unit.rstrip("s")]


def _sliding(size: str, slide: str) -> tuple[int, int]:
    size_ms, slide_ms = _milliseconds(size), _milliseconds(slide)
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    return size_ms, slide_ms


def slide_step_counts(df: DataFrame, keys: Sequence[str], size: str, slide: str, ts_col: str = "ts", cnt: str = "cnt") -> DataFrame:
    """Keys, window_start, window_end and ``cnt``: the rows of each slide step, once for each sliding
    window that covers the step.

    Rows are counted per step first, so the copies for overlapping windows are of counts. ``size``
    must be a multiple of ``slide``. Sum ``cnt`` per window for its total.
    """
    size_ms, slide_ms = _sliding(size, slide)
    steps = df.groupBy(floor_to(F.unix_millis(ts_col), slide_ms).alias("_step"), *keys).agg(F.count(F.lit(1)).alias(cnt))
    starts = F.explode(F.array(*[F.col("_step") - k * slide_ms for k in range(size_ms // slide_ms)]))
    spread = steps.select(*keys, starts.alias("_start"), cnt)
    return spread.select(*keys, F.timestamp_millis("_start").alias("window_start"), F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"), cnt)


def sliding_count(df: DataFrame, keys: Sequence[str], size: str, slide: str,
                  ts_col: str = "ts", cnt: str = "cnt") -> DataFrame:
    """Rows per key and sliding window; each row lands in size/slide windows."""
    steps = slide_step_counts(df, keys, size, slide, ts_col, cnt)
    return steps.groupBy(*keys, "window_start", "window_end").agg(F.sum(cnt).alias(cnt))


def window_reduce_sum(df: DataFrame, keys: Sequence[str], size: str, value,
                      ts_col: str = "ts", name: str = "total") -> DataFrame:
    """Fold values per key and tumbling window by plain addition (n ones give n)."""
    return (df.groupBy(F.window(ts_col, size).alias("w"), *keys)
            .agg(F.sum(value).alias(name))
            .select(*keys, *_window_cols(), name))


def window_uv(df: DataFrame, user_col: str, size: str, slide: str | None = None,
              ts_col: str = "ts") -> DataFrame:
    """Exact distinct users per window.

    Spark plans the distinct of tumbling windows as a two-level aggregate (window and user, then
    window), so no window's user set is ever held in one row. For sliding ones see :func:`pv_per_uv`.
    """
    if slide:
        return pv_per_uv(df, user_col, size, slide, ts_col).select("window_start", "window_end", "uv")
    return (df.groupBy(F.window(ts_col, size).alias("w"))
            .agg(F.count_distinct(user_col).alias("uv"))
            .select(*_window_cols(), "uv"))


def pv_per_uv(df: DataFrame, user_col: str, size: str, slide: str, ts_col: str = "ts") -> DataFrame:
    """Clicks, distinct users and clicks per user in each sliding window.

    A click brings its user to those windows that hold it and not the user's click before it. So rows are
    put in order once and never copied for each window; only counts per slide step are. Users are
    cut into blocks of time, and each block also sees the clicks of one window length before it.
    ``size`` must be a multiple of ``slide``. Rows without a user count as clicks only.
    """
    size_ms, slide_ms = _sliding(size, slide)
    n, block_ms = F.lit(size_ms // slide_ms), BLOCK_WINDOWS * size_ms
    step, block = floor_to(F.unix_millis(ts_col), slide_ms), F.floor(F.col("_step") / block_ms)
    ahead = F.floor((F.col("_step") + size_ms) / block_ms)
    rows = (df.select(F.col(user_col).alias("_user"), step.alias("_step"))
            .select("_user", "_step", F.explode(F.when(ahead > block, F.array(block, ahead)).otherwise(F.array(block))).alias("_block"))
            .repartition(scan.tasks_for(df.count()), "_user", "_block"))
    before = F.lag("_step").over(Window.partitionBy("_user", "_block").orderBy("_step"))
    new_in = F.when(F.col("_user").isNull(), 0).otherwise(F.least(F.coalesce((F.col("_step") - before) / slide_ms, n), n)).cast("int")
    steps = (rows.withColumn("_new_in", new_in).where(block == F.col("_block"))
             .groupBy("_step", "_new_in").agg(F.count(F.lit(1)).alias("_n")))
    spread = steps.select("_step", "_new_in", "_n", F.explode(F.sequence(F.lit(0), n - 1)).alias("_k"))
    return (spread.groupBy((F.col("_step") - F.col("_k") * slide_ms).alias("_start"))
            .agg(F.sum("_n").alias("pv"), F.coalesce(F.sum(F.when(F.col("_k") < F.col("_new_in"), F.col("_n"))), F.lit(0)).alias("uv"))
            .select(F.timestamp_millis("_start").alias("window_start"), F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
                    "pv", "uv", (F.col("pv").cast("double") / F.col("uv")).alias("pv_per_uv")))


def cumulate_count(df: DataFrame, keys: Sequence[str], step_ms: int, size_ms: int,
                   ms_col: str = "ts_ms") -> DataFrame:
    """Counts in cumulative windows: within each period of ``size_ms``, windows
    ``[P, P + step)``, ``[P, P + 2 step)``, ... ``[P, P + size)``.

    A row counts in every window of its period whose end is after its time. Rows are
    first counted per key and step, then each step count is spread over the windows
    that contain it, so the expansion works on aggregates, not on raw rows.
    """
    per_step = (df.select(*keys, floor_to(ms_col, size_ms).alias("_p"),
                          (floor_to(ms_col, step_ms) + step_ms).alias("_first_end"))
                .groupBy(*keys, "_p", "_first_end").agg(F.count(F.lit(1)).alias("_n")))
    spread = per_step.select(
        *keys, "_p", "_n",
        F.explode(F.sequence(F.col("_first_end"), F.col("_p") + size_ms, F.lit(step_ms))).alias("_end"))
    return (spread.groupBy(*keys, "_p", "_end").agg(F.sum("_n").alias("cnt"))
            .select(*keys, F.timestamp_millis("_p").alias("window_start"),
                    F.timestamp_millis("_end").alias("window_end"), "cnt"))


def early_window_counts(df: DataFrame, keys: Sequence[str], size_ms: int, every_ms: int,
                        ms_col: str = "ts_ms") -> DataFrame:
    """Count so far at every tick of a window, as an early-firing trigger reports it.

    Ticks are ``start + i * every`` inside the window plus ``end - 1 ms``; at tick ``t``
    the count covers rows with time ``<= t``. Rows are counted per first tick they
    reach, then each partial count is spread to the later ticks of its window; ticks
    with a zero count give no row.
    """
    start = floor_to(ms_col, size_ms)
    n_ticks = -(-size_ms // every_ms)  # ticks strictly inside the window
    offset = F.col(ms_col) - start
    first_tick = F.least(F.ceil(offset / F.lit(every_ms)), F.lit(n_ticks))
    per_tick = (df.select(*keys, start.alias("_s"), first_tick.cast("int").alias("_k"))
                .groupBy(*keys, "_s", "_k").agg(F.count(F.lit(1)).alias("_n")))
    spread = per_tick.select(*keys, "_s", "_n",
                             F.explode(F.sequence(F.col("_k"), F.lit(n_ticks))).alias("_t"))
    tick_ms = F.when(F.col("_t") == n_ticks, F.col("_s") + size_ms - 1) \
        .otherwise(F.col("_s") + F.col("_t") * every_ms)
    return (spread.groupBy(*keys, "_s", "_t").agg(F.sum("_n").alias("cnt"))
            .select(*keys, F.timestamp_millis("_s").alias("window_start"),
                    F.timestamp_millis(F.col("_s") + size_ms).alias("window_end"),
                    tick_ms.alias("tick_ms"), "cnt"))
