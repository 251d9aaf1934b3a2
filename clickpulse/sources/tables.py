"""Typed access to the clickstream tables stored as one Parquet dataset per table.

Each reader selects only the columns the caller asks for so Parquet column pruning
reaches the scan; filters placed on the result are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "page_clicks", "click_lines", "word_lines", "shop_orders", "app_payments",
    "provider_payments", "user_actions", "action_rules",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table; with ``columns`` only those columns are read."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def page_clicks(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "page_clicks", *columns)


def click_lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "click_lines", *columns)


def word_lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines", *columns)


def shop_orders(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders", *columns)


def app_payments(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "app_payments", *columns)


def provider_payments(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "provider_payments", *columns)


def user_actions(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "user_actions", *columns)


def action_rules(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "action_rules", *columns)
