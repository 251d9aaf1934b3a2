"""Aggregate functions: the integer weighted mean, native and registered for SQL."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def weighted_mean(value: Column, weight: Column) -> Column:
    """Truncated integer quotient of sum(value * weight) and sum(weight); null for weight 0.

    Sums run in decimal(38,0), so epoch-millisecond sums over billions of rows cannot
    overflow. Both sums aggregate partially before the shuffle.
    """
    num = F.sum(value.cast("decimal(38,0)") * weight.cast("decimal(38,0)"))
    den = F.sum(weight.cast("decimal(38,0)"))
    return F.when(den == 0, F.lit(None)).otherwise(F.call_function("div", num, den)).cast("long")


WEIGHTED_AVG_FUNCTION = "weighted_avg"


def register_weighted_avg(spark: SparkSession, name: str = WEIGHTED_AVG_FUNCTION) -> str:
    """Register ``name(value, weight)`` as a grouped-aggregate function callable from SQL.

    It is a vectorized (Arrow) pandas aggregate. Spark cannot partially aggregate it,
    so each group's values meet in one task: use it for bounded groups. Native SQL
    ``sum(v * w) div sum(w)`` -- what :func:`weighted_mean` builds -- scales to any group.
    """
    @F.pandas_udf("long")
    def weighted_avg(value: pd.Series, weight: pd.Series) -> int:
        total_weight = int(weight.astype("int64").sum())
        if total_weight == 0:
            return None
        # Python integers: the weighted sum cannot overflow.
        total = int((value.astype(object) * weight.astype(object)).sum())
        q = abs(total) // abs(total_weight)
        return q if (total >= 0) == (total_weight > 0) else -q

    spark.udf.register(name, weighted_avg)
    return name
