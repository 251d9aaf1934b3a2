"""Message-topic source and sink through Spark's Kafka connector.

The connector is a separate package (``spark-sql-kafka``); these functions only build
the reader or writer, so they work wherever the package is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_source(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 streaming: bool = True) -> DataFrame:
    """Message values as strings, with topic, partition and offset; a stream starts from
    the latest offset when its checkpoint holds none."""
    reader = (spark.readStream if streaming else spark.read).format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if streaming:
        reader = reader.option("startingOffsets", starting_offsets)
    return reader.load().select(F.col("value").cast("string").alias("value"), "topic", "partition", "offset")


def as_messages(df: DataFrame, value_col: str) -> DataFrame:
    """Unkeyed messages: one ``value`` per row, the text unchanged."""
    return df.select(F.col(value_col).cast("string").alias("value"))


def kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``value`` rows to a topic: a batch write, or a started streaming query
    (at-least-once, resuming from ``checkpoint``)."""
    if df.isStreaming:
        return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def kafka_click_lines(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Raw click lines from a topic in the shape the ingest job reads: ``line_id`` (the
    partition in the high bits, the offset in the low 40 bits: unique and increasing per
    partition), ``file_name`` (``topic-partition``) and ``line`` (the message text)."""
    src = kafka_source(spark, servers, topic, starting_offsets)
    return src.select(
        (F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")).alias("line_id"),
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string")).alias("file_name"),
        F.col("value").alias("line"))
