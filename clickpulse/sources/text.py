"""Plain text and CSV inputs, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One string row (``value``) per line of the text files under ``path``, with
    ``file_name``. Streaming picks up new files as they land."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumn("file_name", F.col("_metadata.file_name"))


def csv_table_scan(spark: SparkSession, path: str, schema: str, streaming: bool = False) -> DataFrame:
    """A headerless CSV table with a declared schema; white space around fields trimmed."""
    reader = (spark.readStream if streaming else spark.read).schema(schema) \
        .option("header", "false").option("ignoreLeadingWhiteSpace", "true") \
        .option("ignoreTrailingWhiteSpace", "true").option("mode", "PERMISSIVE")
    return reader.csv(path)


def csv_lines(df: DataFrame, line_col: str, schema: str, sep: str = ",") -> DataFrame:
    """Lines that a column holds as a headerless CSV table with the declared ``schema``.

    Leading spaces are trimmed. Lines with more or fewer fields than the schema are left out.
    """
    options = {"sep": sep, "quote": "", "ignoreLeadingWhiteSpace": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
    row = F.from_csv(F.col(line_col), f"{schema}, _broken string", options)
    return df.select(row.alias("row")).select("row.*").where("_broken IS NULL").drop("_broken")
