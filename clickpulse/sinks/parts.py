"""Parts of a batch that stay the same when the batch is sent again, however its rows are partitioned then."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Equal rows are counted and travel in stacks of at most so many.
STACK = 1000


def content_parts(df: DataFrame, rows_per_part: int) -> tuple[DataFrame, int]:
    """Store ``df`` in parts of about ``rows_per_part`` rows; returns the stored table and the number of parts.

    The table has the columns of ``df``, ``_copies`` (how often the row occurs) and ``_part``. What a row
    holds decides its part, and equal rows are dealt out in stacks, so that the same batch always has the same
    parts and rows that occur very often don't fill one. The table lies in the session's checkpoint folder.
    """
    shared = df.sparkSession.sparkContext.getCheckpointDir()
    if shared is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    columns = [F.col(f"`{c}`") for c in df.columns]
    whole = F.col("_n") - F.col("_stack") * STACK
    stacks = (df.groupBy(*columns).agg(F.count("*").alias("_n")).withColumn("_stack", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / STACK))))
              .withColumn("_copies", F.least(whole, F.lit(STACK)).cast("int"))).persist()
    parts = max(1, -(-(stacks.agg(F.sum("_copies")).first()[0] or 0) // rows_per_part))
    folder = f"{shared}/parts-{uuid.uuid4().hex}"
    dealt = stacks.withColumn("_part", F.pmod(F.xxhash64(*columns, "_stack"), F.lit(parts)).cast("int")).drop("_n", "_stack")
    dealt.repartition(parts, "_part").write.partitionBy("_part").parquet(folder)
    stacks.unpersist()
    return df.sparkSession.read.schema(dealt.schema).parquet(folder), parts


def unstacked(rows: DataFrame) -> DataFrame:
    """The rows of a part, each as often as it occurs."""
    return rows.withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies", "_part")
