"""Word counts over lines split on single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import split_drop_trailing
from clickpulse.operators import scan


def tokens(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """One row per token with its 0-based ``pos``: split at every ``sep``, trailing empty
    tokens dropped, leading and inner ones kept as the empty word."""
    return lines.select("*", F.posexplode(split_drop_trailing(line_col, sep)).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_count(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """Occurrences per distinct word (case-sensitive); partial counts before the shuffle."""
    words = lines.select(F.explode(split_drop_trailing(line_col, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(lines: DataFrame, order_col: str, line_col: str = "line", sep: str = " ",
                       width: int | None = None,
                       rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For every occurrence, the count of the same word so far, in (line order, position) order.

    Frequent words are hot keys; the bucketed scan spreads each over many tasks.
    """
    t = tokens(lines.select(order_col, line_col), line_col, sep).select(order_col, "pos", "word")
    if width is not None:
        args = {"width": width}
    else:
        w, n, top = scan.bucket_stats(t, order_col, rows_per_bucket, keys=["word"])
        args = {"width": w, "hot_rows": rows_per_bucket, "rows": n, "max_key_rows": top}
    return scan.running(t, ["word"], [order_col, "pos"], {"cnt": ("count", F.lit(1))}, **args)
