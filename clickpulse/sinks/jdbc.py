"""Appending to a relational table over JDBC, in batches, with retries."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.sinks import markers
from clickpulse.sinks.parts import content_parts, unstacked

MAX_BATCH_ROWS = 1000
MAX_RETRIES = 5
ROWS_PER_PART = 200_000
CONNECTIONS = 8


def append_parts(df: DataFrame, insert: Callable[[DataFrame], None], rows_per_part: int = ROWS_PER_PART, connections: int = CONNECTIONS, retries: int = MAX_RETRIES,
                 backoff_s: float = 0.2, done: Callable[[int], bool] = lambda part: False, finish: Callable[[int], None] = lambda part: None) -> None:
    """Call ``insert`` once for each part of ``df``, and again only for parts that fail.

    A part is one task and so one transaction: it is there wholly or not at all. There are as many parts as the
    rows need, each is read on its own, and the same rows always make the same parts. Parts for which
    ``done`` holds are left out. At most ``connections`` are sent at once.
    """
    stored, parts = content_parts(df, rows_per_part)

    def send(part: int) -> None:
        for attempt in range(retries + 1):
            try:
                insert(unstacked(stored.where(F.col("_part") == part)).coalesce(1))
                return finish(part)
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(backoff_s * (attempt + 1))

    with ThreadPoolExecutor(connections) as pool:
        list(pool.map(send, [part for part in range(parts) if not done(part)]))


def _insert(url: str, table: str, properties: dict[str, str] | None, batch_rows: int) -> Callable[[DataFrame], None]:
    return lambda rows: rows.write.mode("append").options(batchsize=str(batch_rows), **(properties or {})).jdbc(url, table)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_rows: int = MAX_BATCH_ROWS, retries: int = MAX_RETRIES, rows_per_part: int = ROWS_PER_PART) -> None:
    """Insert the rows of ``df`` into ``table``; connection settings come from the caller.

    Rows go in parallel transactions of about ``rows_per_part`` rows, as ``INSERT`` batches of at most ``batch_rows`` rows;
    one that fails is tried again up to ``retries`` times, the others are not repeated. The
    session needs a checkpoint folder.
    """
    append_parts(df, _insert(url, table, properties, batch_rows), rows_per_part, retries=retries)


def jdbc_append_stream(df: DataFrame, url: str, table: str, checkpoint: str,
                       properties: dict[str, str] | None = None, batch_rows: int = MAX_BATCH_ROWS,
                       retries: int = MAX_RETRIES, rows_per_part: int = ROWS_PER_PART):
    """Streaming form: markers beside the checkpoint tell which parts of a batch are in the table,
    so a replayed batch only sends the rest, also if its rows are partitioned differently then. Only a crash between a commit and its marker
    repeats one part."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{checkpoint.rstrip('/')}/inserted/{batch_id}-"
        append_parts(batch, _insert(url, table, properties, batch_rows), rows_per_part, retries=retries,
                     done=lambda part: bool(markers.matching(spark, f"{name}{part}")), finish=lambda part: markers.mark(spark, f"{name}{part}"))

    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()
