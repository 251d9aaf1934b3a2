"""A map with per-task setup and teardown hooks, over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_with_setup(df: DataFrame, fn: Callable[[pd.DataFrame, int, object], pd.DataFrame], schema: str,
                   setup: Callable[[int], object] | None = None,
                   teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Apply ``fn(batch, task_index, resource)`` to each Arrow batch of each task.

    ``setup(task_index)`` runs once per task before its first batch and returns a
    resource (a connection, a model); ``teardown(resource)`` runs once after the last
    batch, also when a batch fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        index = TaskContext.get().partitionId()
        resource = setup(index) if setup else None
        try:
            for batch in batches:
                yield fn(batch, index, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)
