"""Chunked delivery to a caller-supplied writer, and key-value upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickpulse.sinks.parts import content_parts, unstacked

ROWS_PER_PART = 200_000


def with_chunk_ids(df: DataFrame, size: int = 10) -> DataFrame:
    """Add ``chunk_id``: each task's rows in their order, cut into chunks of ``size``.

    All chunks of a task hold exactly ``size`` rows except at most its last. The id is
    ``<partition>-<chunk index>``, derived from the row's position in its partition, so
    it is the same when a task is retried over the same input partitioning.
    """
    pid = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return df.withColumn("chunk_id", F.concat_ws("-", pid.cast("string"),
                                                 F.floor(pos / size).cast("string")))


def deliver_in_chunks(df: DataFrame, writer_factory: Callable[[], Callable[[str, list[Row]], None]],
                      size: int = 10, batch_id: int | None = None) -> None:
    """Hand each task's rows to a writer in chunks of ``size``, flushing the last partial chunk.

    ``writer_factory`` runs once per task and returns ``write(chunk_id, rows)``. With a
    ``batch_id`` (streaming), chunk ids are prefixed with it, and what the rows hold decides
    their chunks, so that the writer can ignore a chunk it has already stored when a batch is
    replayed after a restart, however the rows are partitioned then. That needs a checkpoint
    folder and columns that can be sorted.
    """
    prefix = "" if batch_id is None else f"{batch_id}:"
    if batch_id is not None:
        stored, parts = content_parts(df, ROWS_PER_PART)
        dealt = stored.repartitionById(parts, F.col("_part"))
        df = unstacked(dealt.sortWithinPartitions(*(F.col(f"`{c}`") for c in df.columns)))

    def run(rows: Iterable[Row]) -> None:
        from pyspark import TaskContext
        write = writer_factory()
        part = TaskContext.get().partitionId()
        buf: list[Row] = []
        index = 0
        for row in rows:
            buf.append(row)
            if len(buf) == size:
                write(f"{prefix}{part}-{index}", buf)
                buf, index = [], index + 1
        if buf:
            write(f"{prefix}{part}-{index}", buf)

    df.foreachPartition(run)


def deliver_stream_in_chunks(df: DataFrame, writer_factory, checkpoint: str, size: int = 10):
    """Streaming form of :func:`deliver_in_chunks`: one delivery per micro-batch, idempotent by batch id."""
    return df.writeStream.foreachBatch(
        lambda batch, batch_id: deliver_in_chunks(batch, writer_factory, size, batch_id)
    ).option("checkpointLocation", checkpoint).start()


def upsert_latest(df: DataFrame, key: str, value: str, order: str,
                  client_factory: Callable[[], Callable[[str, object, int], None]]) -> None:
    """Upsert each key's value with the largest ``order`` into a key-value store.

    The latest row per key is found first (a partial aggregate), then each task sends
    its keys through ``client_factory()`` -> ``put(key, value, order)``; the store should
    keep the larger order so that replays and restarts never move a key backwards.
    """
    latest = df.groupBy(key).agg(F.max(F.struct(order, value)).alias("_m")) \
        .select(key, F.col(f"_m.{value}").alias(value), F.col(f"_m.{order}").alias(order))

    def run(rows: Iterable[Row]) -> None:
        put = client_factory()
        for r in rows:
            put(r[key], r[value], r[order])

    latest.foreachPartition(run)
