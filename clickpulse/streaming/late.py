"""Clicks that come too late for a live job, and tables of partial results that take them in afterwards.

Two ways to deal with lateness. :func:`publish_with_late_output` counts like a live job: clicks that are
too late for their window go to a side output, and the published counts are repaired from it.
:func:`keep_partials` has no such clicks: each micro-batch stores its own partial aggregates, readers add them
up, and so results are there at once and are right again after every late click.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import lateness, running
from clickpulse.operators.clean import clean_clicks, floor_to
from clickpulse.plans.lateness import backfilled_counts
from clickpulse.streaming import jobs


def carried(batch: DataFrame, values: list, path: str, batch_id: int, checkpoint: str):
    """The row of ``values`` (maxima) over all earlier micro-batches, null ones at first.

    Stores the row that goes on to the next micro-batch under ``path``, so that only one row is read.
    """
    names = [f"v{i}" for i in range(len(values))]
    own = batch.agg(*(F.max(v).alias(n) for v, n in zip(values, names)))
    spark = batch.sparkSession
    earlier = jobs.read_batch(spark, path, batch_id - 1, own.schema) if batch_id else spark.createDataFrame([], own.schema)
    jobs.write_batch_once(own.union(earlier).agg(*(F.max(n).alias(n) for n in names)), path, batch_id, checkpoint)
    return earlier.agg(*(F.max(n).alias(n) for n in names)).first()


def publish_with_late_output(clicks: DataFrame, counts_path: str, late_path: str, checkpoint: str, size_ms: int = 10_000, delay_ms: int = 2000,
                             lateness_ms: int = 60_000, trigger: dict | None = None) -> StreamingQuery:
    """Publish clicks per url and window as they arrive; clicks too late for their window go to ``late_path``.

    A click meets the watermark that all clicks before it have set, those of earlier micro-batches
    included: the largest time, less ``delay_ms`` and 1 ms. It is too late if that is ``lateness_ms`` past the
    end of its window. Clicks must arrive in the order of ``seq`` across micro-batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        latest = carried(batch, [F.col("ts_ms")], f"{counts_path}-watermark", batch_id, checkpoint)[0]
        classes = lateness.late_classes(batch, size_ms, delay_ms, lateness_ms, latest_before=latest).persist()
        counts = classes.where("lateness <> 'too_late'").groupBy("url", "window_start_ms").agg(F.count("*").alias("published"))
        jobs.write_batch_once(counts, counts_path, batch_id, checkpoint)
        jobs.write_batch_once(classes.where("lateness = 'too_late'"), late_path, batch_id, checkpoint)
        classes.unpersist()
        batch.unpersist()

    return jobs.start_batches(clean_clicks(clicks), write, checkpoint, trigger)


def read_backfilled(spark: SparkSession, counts_path: str, late_path: str, size_ms: int = 10_000) -> DataFrame:
    """The published counts with the too-late clicks merged in. Nothing is stored, so a repeated repair adds nothing twice."""
    late = jobs.read_batches(spark, late_path).groupBy("url", "window_start_ms").agg(F.count("*").alias("backfilled"))
    return backfilled_counts(jobs.read_batches(spark, counts_path), late, size_ms)


def keep_partials(clicks: DataFrame, partial: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store ``partial(clean clicks)`` of every micro-batch once; a reader merges what :func:`jobs.read_batches` gives."""
    return keep_partials_of(clean_clicks(clicks), partial, table_path, checkpoint, trigger)


def keep_partials_of(rows: DataFrame, partial: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The same for orders, payments or other rows, which are taken as they are."""
    return jobs.start_batches(rows, lambda batch, batch_id: jobs.write_batch_once(partial(batch), table_path, batch_id, checkpoint), checkpoint, trigger)


def clicks_per(*keys: str, step_ms: int) -> Callable[[DataFrame], DataFrame]:
    """Partial result: clicks (``cnt``) per key and time step that starts at ``step_ms``."""
    return lambda clicks: clicks.groupBy(*keys, floor_to("ts_ms", step_ms).alias("start_ms")).agg(F.count("*").alias("cnt"))


def first_clicks(clicks: DataFrame) -> DataFrame:
    """Partial result: each user's earliest click."""
    return clicks.groupBy("user_name").agg(F.min(F.struct("ts_ms", "seq", "url")).alias("first"))


def leaders(counted: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After each click, the most active user so far over the whole stream.

    ``counted`` is a stream of (seq, user_name, cnt) with each user's count so far, in order of ``seq``
    across micro-batches. Within one, the leader is a bucketed prefix maximum; the best so far is carried on.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        best = carried(batch, [F.struct("cnt", "seq", "user_name")], f"{table_path}-best", batch_id, checkpoint)[0]
        led = running.running_leader(batch, "user_name")
        if best is not None:
            ahead = F.col("leader_cnt") < best["cnt"]
            led = led.withColumn("leader", F.when(ahead, best["user_name"]).otherwise(F.col("leader"))).withColumn("leader_cnt", F.greatest("leader_cnt", F.lit(best["cnt"])))
        jobs.write_batch_once(led.select("seq", "leader", F.col("leader_cnt").alias("cnt")), table_path, batch_id, checkpoint)
        batch.unpersist()

    return jobs.start_batches(counted, write, checkpoint, trigger)
