"""Top-k per window and bounded moving averages.

Rankings run after the counting aggregate, over one row per (window, item); a rank
filter on ``row_number`` lets Spark insert a per-partition group limit before the
exchange, so only k candidates per window and task travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence, n: int, rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` (a total order), numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_items_per_window(counts: DataFrame, item_col: str, n: int, cnt_col: str = "cnt") -> DataFrame:
    """The ``n`` items with the highest count in each window; ties go to the smaller item."""
    return top_n(counts, ["window_start", "window_end"],
                 [F.col(cnt_col).desc(), F.col(item_col).asc()], n)


def top_values_per_window(counts: DataFrame, n: int, cnt_col: str = "cnt") -> DataFrame:
    """The ``n`` largest count values per window; equal values take separate ranks."""
    return top_n(counts, ["window_start", "window_end"], [F.col(cnt_col).desc()], n)
