"""Small files beside stored data: markers that tell complete writes from broken ones, and notes."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _file(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path itself."""
    name = spark._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark._jsc.hadoopConfiguration()), name


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full names of the files that match a glob pattern; none if its folder doesn't exist."""
    fs, name = _file(spark, pattern)
    return [f.getPath().toString() for f in fs.globStatus(name) or []]


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; one that exists stays."""
    fs, name = _file(spark, path)
    if not fs.exists(name):
        fs.create(name, False).close()


def store(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; one that exists stays."""
    fs, name = _file(spark, path)
    if not fs.exists(name):
        out = fs.create(name, False)
        out.write(bytearray(text.encode()))
        out.close()


def text(spark: SparkSession, path: str) -> str:
    fs, name = _file(spark, path)
    stream = fs.open(name)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming checkpoint gives its query; a new checkpoint folder has a new one."""
    lines = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").collect()
    return json.loads(lines[0][0])["id"]
