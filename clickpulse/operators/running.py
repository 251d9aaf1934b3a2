"""Running ("so far") aggregates: one output row per input row.

All of them are prefix scans in an explicit order column (arrival ``seq`` unless said
otherwise), computed by :mod:`clickpulse.operators.scan` so that neither a hot key nor
a whole-stream scan lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators import scan


def _scan_args(df: DataFrame, order_col: str, width: int | None, rows_per_bucket: int,
               stats: tuple | None = None, key: str | None = None) -> dict:
    """Bucketing for a keyed scan. An explicit ``width`` cuts every key into buckets;
    otherwise the width and row count come from ``stats`` (see
    :func:`clickpulse.operators.scan.bucket_stats`) or one small aggregate, and only keys
    holding more than ``rows_per_bucket`` rows are cut."""
    if width is not None:
        return {"width": width}
    if stats is None:
        stats = scan.bucket_stats(df, order_col, rows_per_bucket, keys=[key] if key else ())
    args = {"width": stats[0], "hot_rows": rows_per_bucket, "rows": stats[1]}
    if len(stats) > 2:
        args["max_key_rows"] = stats[2]
    return args


def running_count(df: DataFrame, key: str, order_col: str = "seq", name: str = "cnt",
                  width: int | None = None,
                  rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET,
                  stats: tuple | None = None) -> DataFrame:
    """Rows of the key up to and including this one."""
    args = _scan_args(df, order_col, width, rows_per_bucket, stats, key)
    return scan.running(df, [key], [order_col], {name: ("count", F.lit(1))}, **args)


def running_first_and_sum(df: DataFrame, key: str, value: str, keep: str, order_col: str = "seq",
                          width: int | None = None,
                          rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET,
                  stats: tuple | None = None) -> DataFrame:
    """Exact running sum of ``value`` (as decimal(38,0), which cannot overflow for
    longs) plus ``keep`` taken from the key's first row in order."""
    args = _scan_args(df, order_col, width, rows_per_bucket, stats, key)
    out = scan.running(df, [key], [order_col], {
        "_first": ("min", F.struct(F.col(order_col), F.col(keep))),
        "running_sum": ("sum", F.col(value).cast("decimal(38,0)")),
    }, **args)
    return out.withColumn(f"first_{keep}", F.col(f"_first.{keep}")).drop("_first")


def running_min_max(df: DataFrame, key: str, value: str, keep: str, order_col: str = "seq",
                    width: int | None = None,
                    rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET,
                  stats: tuple | None = None) -> DataFrame:
    """Running maximum and minimum of ``value``, plus ``keep`` from the key's first row."""
    args = _scan_args(df, order_col, width, rows_per_bucket, stats, key)
    out = scan.running(df, [key], [order_col], {
        "_first": ("min", F.struct(F.col(order_col), F.col(keep))),
        "running_max": ("max", F.col(value)),
        "running_min": ("min", F.col(value)),
    }, **args)
    return out.withColumn(f"first_{keep}", F.col(f"_first.{keep}")).drop("_first")


def running_max_by(df: DataFrame, key: str, value: str, payload: list[str], order_col: str = "seq",
                   width: int | None = None,
                   rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET,
                  stats: tuple | None = None) -> DataFrame:
    """The whole row holding the largest ``value`` so far; the earlier row wins ties.

    Adds ``holder``: a struct of value, negated order and the payload columns.
    """
    args = _scan_args(df, order_col, width, rows_per_bucket, stats, key)
    holder = F.struct(F.col(value).alias("value"), (-F.col(order_col)).alias("neg_order"),
                      *[F.col(c) for c in payload])
    return scan.running(df, [key], [order_col], {"holder": ("max", holder)}, **args)


def running_min_by(df: DataFrame, key: str, value: str, payload: list[str], order_col: str = "seq",
                   width: int | None = None,
                   rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET,
                   stats: tuple | None = None) -> DataFrame:
    """The whole row holding the smallest ``value`` so far; the earlier row wins ties.

    Adds ``holder``: a struct of value, order and the payload columns.
    """
    args = _scan_args(df, order_col, width, rows_per_bucket, stats, key)
    holder = F.struct(F.col(value).alias("value"), F.col(order_col).alias("order"), *[F.col(c) for c in payload])
    return scan.running(df, [key], [order_col], {"holder": ("min", holder)}, **args)


def running_leader(counted: DataFrame, key: str, cnt_col: str = "cnt", order_col: str = "seq",
                   width: int | None = None,
                   rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET,
                   stats: tuple | None = None) -> DataFrame:
    """After each row, the key with the highest running count over the whole input.

    Counts only grow, so the leader is the prefix maximum of (count, order, key): among
    keys tied at the top count, the one that reached it last wins. Input must carry a
    running count per key (see :func:`running_count`).
    """
    w = width if width is not None else (stats[0] if stats is not None
                                         else scan.bucket_width(counted, order_col, rows_per_bucket))
    best = F.struct(F.col(cnt_col).alias("cnt"), F.col(order_col).alias("at"), F.col(key).alias("key"))
    return scan.running(counted, [], [order_col], {"_best": ("max", best)}, w) \
        .withColumn("leader", F.col("_best.key")).withColumn("leader_cnt", F.col("_best.cnt")).drop("_best")


def count_changelog(counted: DataFrame, cnt_col: str = "cnt") -> DataFrame:
    """Turn running counts into a change feed.

    A key's first row gives ``+I`` with count 1; each later row with count ``c`` gives
    ``-U`` with ``c - 1`` then ``+U`` with ``c``.
    """
    c = F.col(cnt_col)
    changes = F.when(c == 1, F.array(F.struct(F.lit("+I").alias("op"), c.alias("value")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), (c - 1).alias("value")),
                F.struct(F.lit("+U").alias("op"), c.alias("value"))))
    return counted.withColumn("_chg", F.explode(changes)) \
        .withColumn("op", F.col("_chg.op")).withColumn(cnt_col, F.col("_chg.value")).drop("_chg")


def every_nth_mean(df: DataFrame, key: str, value: str, n: int, order_col: str = "seq",
                   width: int | None = None,
                   rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET,
                  stats: tuple | None = None) -> DataFrame:
    """On each key's n-th, 2n-th, ... row, the truncated integer mean of all its values so far."""
    args = _scan_args(df, order_col, width, rows_per_bucket, stats, key)
    out = scan.running(df, [key], [order_col], {
        "n": ("count", F.lit(1)),
        "_sum": ("sum", F.col(value).cast("decimal(38,0)")),
    }, **args)
    return out.where(F.col("n") % n == 0) \
        .withColumn("avg", F.expr("_sum div n")).drop("_sum")


def moving_mean(df: DataFrame, key: str, value: str, order_cols: list[str], preceding: int,
                width: int | None = None,
                rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET, name: str = "avg",
                stats: tuple | None = None) -> DataFrame:
    """Truncated integer mean of the current row and up to ``preceding`` earlier rows per key."""
    args = _scan_args(df, order_cols[0], width, rows_per_bucket, stats, key)
    prev = scan.previous_rows(df, [key], order_cols, F.col(value), preceding, name="_prev", **args)
    total = F.aggregate("_prev", F.col(value).cast("decimal(38,0)"), lambda acc, x: acc + x)
    return prev.withColumn("_total", total) \
        .withColumn(name, F.expr("_total div (size(_prev) + 1)")).drop("_prev", "_total")
