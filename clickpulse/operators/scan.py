"""Ordered scans that never put a whole key, or the whole input, into one task.

Running aggregates ("the count so far", "the largest time so far") are prefix scans
over an order. A plain ``Window.partitionBy(key)`` sends every row of a key to one
task, and an arrival-order scan over the whole stream would need a single partition.
Here the order column is cut into buckets of roughly ``rows_per_bucket`` rows. Each
(key, bucket) is scanned by a window on its own; the bucket totals -- one row per
(key, bucket), a small table -- are scanned per key to give the carry from earlier
buckets, which is joined back and combined. A key holding a third of all rows is then
spread over many tasks, and no task ever sees more than one bucket of rows.

Combining works for associative aggregates: sum, count, min and max (also of structs).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
# The hot-key list is broadcast only while its proven size bound stays below this.
MAX_BROADCAST_HOT_KEYS = 1_000_000
# Rows of one task where they are sorted or grouped whole, so that its memory stays the same as tables grow.
ROWS_PER_TASK = 500_000
# Quantiles of the order column that tell how wide a bucket may be.
QUANTILES = 64

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
BUCKET = "_scan_bucket"
# The bucket of keys that are not cut.
WHOLE = -(1 << 62)


def tasks_for(rows: int) -> int:
    """How many tasks to spread ``rows`` over."""
    return rows // ROWS_PER_TASK + 1


def bucket_stats(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 min_buckets: int | None = None, keys: Sequence[str] = (),
                 list_hot: bool = False) -> tuple[int, int] | tuple[int, int, int] | tuple[int, int, list[Row]]:
    """``(width, rows)``: the bucket width of :func:`bucket_width` and the input row count.

    With ``keys``, also the largest number of rows any key holds, as a third element;
    counting per key first keeps it to one job. Runs one small aggregate.

    With ``list_hot``, the third element lists the keys that hold more than ``rows_per_bucket`` rows
    instead. There is at most one for so many rows. The input is then read once, hot keys or not, and the
    width comes from the ends of the order column alone: a stray value makes it too large.
    """
    steps = F.percentile_approx(order_col, [i / QUANTILES for i in range(QUANTILES + 1)])
    if keys:
        per_key = df.groupBy(*keys).agg(F.count(order_col).alias("_n"), F.min(order_col).alias("_lo"),
                                        F.max(order_col).alias("_hi"))
        ends = F.min("_lo"), F.max("_hi"), F.sum("_n")
        if list_hot:
            lo, hi, n, top = per_key.agg(*ends, F.collect_list(F.when(F.col("_n") > rows_per_bucket, F.struct(*keys)))).first()
        else:
            lo, hi, n, top = per_key.agg(*ends, F.max("_n")).first()
        # without a hot key no key is cut, and the ends of the order column will do
        points = df.agg(steps).first()[0] if n and not list_hot and top > rows_per_bucket else [lo, hi]
    else:
        n, points = df.agg(F.count(order_col), steps).first()
        top = n
    if min_buckets is None:
        min_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism
    buckets = max(min_buckets, math.ceil((n or 0) / max(1, rows_per_bucket)))
    width = _dense_width(points, buckets) if n else 1
    return (width, n or 0, 0 if top is None else top) if keys else (width, n or 0)


def _dense_width(points: Sequence[int], buckets: int) -> int:
    """Width at which a busy stretch of the order column has its share of rows in each bucket.

    ``points`` are evenly spaced quantiles. A stray value far from all others lengthens one gap between
    them and so leaves the width as it is.
    """
    gaps = sorted(b - a for a, b in zip(points, points[1:]))
    return max(1, math.ceil((gaps[len(gaps) // 4] * len(gaps) + 1) / buckets))


def bucket_width(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 min_buckets: int | None = None) -> int:
    """Width of order-column buckets holding at most about ``rows_per_bucket`` rows on average.

    There are at least ``min_buckets`` buckets (default: four per core of the cluster),
    so a scan over the whole input still spreads over every core.
    """
    return bucket_stats(df, order_col, rows_per_bucket, min_buckets)[0]


def with_buckets(df: DataFrame, keys: list[str], order_col: str, width: int, hot_rows: int | None,
              rows: int | None) -> DataFrame:
    """Add the scan bucket. Without ``hot_rows`` every key (or the whole input) is cut into
    order buckets. With it, only keys holding more than ``hot_rows`` rows are cut; all
    other keys keep one bucket (``WHOLE``), so they need no carry. At most ``rows / hot_rows``
    keys can be hot, which bounds the broadcast of the hot-key list. Rows with a null key
    always keep one bucket, so every carry join is a plain equi-join."""
    cut = F.floor(F.col(order_col) / F.lit(width))
    if not keys:
        return df.withColumn(BUCKET, cut)
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    if hot_rows is None:
        return df.withColumn(BUCKET, F.when(keyed, cut).otherwise(F.lit(WHOLE)))
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_scan_n")).where(F.col("_scan_n") > hot_rows)
           .select(*keys, F.lit(True).alias("_scan_hot")))
    if rows is not None and rows // (hot_rows + 1) <= MAX_BROADCAST_HOT_KEYS:
        hot = F.broadcast(hot)
    tagged = df.join(hot, on=keys, how="left")
    return tagged.withColumn(BUCKET, F.when(keyed & F.col("_scan_hot"), cut).otherwise(F.lit(WHOLE))) \
        .drop("_scan_hot")


def _combine(kind: str, carry: Column, within: Column) -> Column:
    """Merge the carry from earlier buckets with the scan inside the bucket."""
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + within
    if kind == "sum":
        return F.when(carry.isNull(), within).when(within.isNull(), carry).otherwise(carry + within)
    if kind == "max":
        return F.greatest(carry, within)
    return F.least(carry, within)


def running(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
            aggs: dict[str, tuple[str, Column]], width: int,
            inclusive: bool = True, hot_rows: int | None = None, rows: int | None = None,
            max_key_rows: int | None = None, totals_from_input: bool = False) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order_cols`` order.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind one of sum, count,
    max, min. With ``inclusive`` the current row counts; otherwise only earlier rows do
    (null, or 0 for count, when there are none). ``width`` buckets the first order column
    (see :func:`bucket_width`); ``keys`` may be empty for a scan over the whole input.
    With ``hot_rows``, only keys with more rows than that are cut into buckets (``rows``,
    the input size, bounds how many keys can be hot). When ``max_key_rows`` shows that no
    key is hot, the scan is a plain keyed window: every key fits one task.

    The input is shuffled once, on (keys, bucket). The window over each (key, bucket)
    gives the in-bucket running values; its last row per bucket is the bucket total, so
    the totals need no second pass over the input. Totals are scanned per key (one row
    per key and bucket) and joined back to the windowed rows, which are already
    partitioned on the join key.

    With ``totals_from_input``, an aggregate over the input gives the totals instead. It reads only the
    columns it needs and combines rows before they move, which suits inputs read straight from
    a table with more columns; the sorted rows are then needed once only.
    """
    keys = list(keys)
    order = [F.col(c) for c in order_cols]
    if keys and hot_rows is not None and max_key_rows is not None and max_key_rows <= hot_rows:
        w = Window.partitionBy(*keys).orderBy(*order)
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return df.select("*", *[(F.coalesce(_AGG[k](e).over(frame), F.lit(0)) if k == "count"
                                 else _AGG[k](e).over(frame)).alias(n) for n, (k, e) in aggs.items()])
    d = with_buckets(df, keys, order_cols[0], width, hot_rows, rows)
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    src = "_i_" if inclusive else "_x_"
    in_bucket = {"_i_": upto, "_x_": before} if not (inclusive or totals_from_input) else {src: upto if inclusive else before}
    win = d.select("*", *[_AGG[k](e).over(frame).alias(f"{p}{n}") for p, frame in in_bucket.items() for n, (k, e) in aggs.items()],
                   *([] if totals_from_input else [F.lead(F.lit(1)).over(w).isNull().alias("_scan_last")]))

    if totals_from_input:
        totals = d.groupBy(*part).agg(*[_AGG[k](e).alias(f"_t_{n}") for n, (k, e) in aggs.items()])
    else:
        totals = win.where("_scan_last").select(*part, *[F.col(f"_i_{n}").alias(f"_t_{n}") for n in aggs])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[
        (F.sum if k == "count" else _AGG[k])(F.col(f"_t_{n}")).over(earlier).alias(f"_c_{n}")
        for n, (k, _) in aggs.items()
    ])
    # Both sides are keyed on exactly the window's partition columns: no new shuffle of rows.
    joined = win.join(carry, on=part, how="left")
    return joined.select(
        *[c for c in df.columns],
        *[_combine(k, F.col(f"_c_{n}"), F.col(f"{src}{n}")).alias(n) for n, (k, _) in aggs.items()],
    )


def previous_rows(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  value: Column, k: int, width: int, name: str = "prev",
                  hot_rows: int | None = None, rows: int | None = None,
                  max_key_rows: int | None = None) -> DataFrame:
    """Add ``name``: the values of up to ``k`` previous rows per key, oldest first.

    Rows of a key are bucketed on the first order column. Inside a bucket, ``k`` lags
    give the previous rows; the first rows of a bucket take the tail of the key's
    earlier buckets -- the last ``k`` rows of each of the previous ``k`` non-empty buckets,
    which always hold enough rows. Only the last ``k`` rows of each bucket feed the tail
    table, so it stays small. Null values are kept as null elements. ``hot_rows`` and
    ``rows`` limit the cutting to hot keys, as in :func:`running`.
    """
    keys = list(keys)
    order = [F.col(c) for c in order_cols]
    if keys and hot_rows is not None and max_key_rows is not None and max_key_rows <= hot_rows:
        # No hot key: lags over a plain keyed window give the previous rows.
        w = Window.partitionBy(*keys).orderBy(*order)
        v = F.struct(value.alias("v"))
        lags = F.filter(F.array(*[F.lag(v, j).over(w) for j in range(k, 0, -1)]), lambda x: x.isNotNull())
        return df.select("*", F.transform(lags, lambda x: x["v"]).alias(name))
    d = with_buckets(df, keys, order_cols[0], width, hot_rows, rows).withColumn("_scan_v", F.struct(value.alias("v")))
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    # Lags hold struct(v), so a missing row (null) differs from a null value (struct(null)).
    win = d.select("*", *[F.lag("_scan_v", j).over(w).alias(f"_scan_lag{j}") for j in range(1, k + 1)],
                   F.lead(F.lit(1), k).over(w).isNull().alias("_scan_tail_row"))

    tails = (win.where("_scan_tail_row")
             .groupBy(*part).agg(F.sort_array(F.collect_list(F.struct(*order, F.col("_scan_v")))).alias("_t"))
             .select(*part, F.transform("_t", lambda e: e["_scan_v"]).alias("_scan_tail")))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(-k, -1)
    carry = tails.select(*part, F.flatten(F.collect_list("_scan_tail").over(before)).alias("_scan_carry"))
    joined = win.join(carry, on=part, how="left")

    own = F.filter(F.array(*[F.col(f"_scan_lag{j}") for j in range(k, 0, -1)]), lambda x: x.isNotNull())
    merged = F.concat(F.coalesce("_scan_carry", F.array()), own)
    return joined.select(
        *[c for c in df.columns],
        F.transform(F.slice(merged, F.greatest(F.size(merged) - k + 1, F.lit(1)), k),
                    lambda s: s["v"]).alias(name),
    )
