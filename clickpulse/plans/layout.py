"""Layout jobs on the click log: key-partitioned, round-robin, seeded random and
expression-chosen placement. Each returns the rows with their ``part``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import layout
from clickpulse.sources import tables

COLS = ("seq", "user_name", "url", "ts_ms")


def partition_clicks_by_user(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    """All clicks of a user in the same partition."""
    return layout.partition_by_key(tables.page_clicks(spark, base_dir, *COLS), "user_name", n)


def rebalance_clicks(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """Clicks spread round robin over ``n`` partitions."""
    return layout.rebalance(tables.page_clicks(spark, base_dir, *COLS), n)


def shuffle_clicks(spark: SparkSession, base_dir: str, n: int = 4, seed: int = 42) -> DataFrame:
    """Clicks spread over ``n`` partitions at random, repeatably for a seed."""
    return layout.random_partition(tables.page_clicks(spark, base_dir, *COLS), n, seed, "seq")


def parity_partition_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Even and odd arrival positions in partitions 0 and 1, by a user expression."""
    return layout.custom_partition(tables.page_clicks(spark, base_dir, *COLS), F.pmod(F.col("seq"), F.lit(2)), 2)


PARITY_PARTITION_CLICKS_SQL = """
SELECT seq, user_name, url, ts_ms, CAST(((seq % 2) + 2) % 2 AS INTEGER) AS part FROM page_clicks
"""
