"""File sinks: rolling UTF-8 text, headerless CSV, Parquet partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS_PER_FILE = 5_000_000


def write_text_lines(df: DataFrame, line_col: str, path: str, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
                     writers: int | None = None, checkpoint: str | None = None, trigger: dict | None = None):
    """Write one UTF-8 line per row into files under ``path``.

    Files roll at ``max_rows_per_file`` rows (Spark writers roll by rows, not bytes; size
    the row count so a file stays under the byte budget). ``writers`` sets the number of
    parallel writers. A stream appends new files per micro-batch and resumes from
    ``checkpoint`` without duplicate lines (the file sink commits through its own log).
    """
    out = df.select(F.col(line_col).cast("string").alias("value"))
    if writers:
        out = out.repartition(writers)
    if df.isStreaming:
        w = (out.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
             .option("maxRecordsPerFile", max_rows_per_file))
        return (w.trigger(**trigger) if trigger else w).start()
    out.write.mode("append").option("maxRecordsPerFile", max_rows_per_file).text(path)
    return None


def write_csv(df: DataFrame, path: str, run_id: str | None = None) -> str:
    """Write ``df`` as headerless CSV into a new run folder ``path/run=<run_id>``.

    Each run replaces the earlier output for readers (:func:`read_latest_csv` reads the
    newest run) without deleting anything. ``run_id`` defaults to a UTC time stamp,
    which sorts in time order. Returns the run folder.
    """
    import datetime
    import uuid
    run = run_id or datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + \
        "-" + uuid.uuid4().hex[:8]
    folder = f"{path.rstrip('/')}/run={run}"
    df.write.mode("errorifexists").option("header", "false").csv(folder)
    return folder


def read_latest_csv(spark, path: str, schema: str) -> DataFrame:
    """The newest run written by :func:`write_csv` under ``path``, with ``schema``."""
    runs = spark.read.schema(f"{schema}, run string").option("header", "false").csv(path)
    latest = runs.agg(F.max("run").alias("run"))
    return runs.join(F.broadcast(latest), "run").drop("run")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "append"):
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
