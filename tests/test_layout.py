"""Layout jobs checked by their laws: rows kept, keys together, sizes even, repeatable."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.task_map import map_with_setup
from clickpulse.plans import layout
from conftest import data_root


@pytest.fixture
def tables_dir():
    return os.path.join(data_root(), "sf0.01")


def _same_rows(df, tables_dir, spark):
    src = spark.read.parquet(f"{tables_dir}/page_clicks.parquet").select("seq", "user_name", "url", "ts_ms")
    assert df.drop("part").exceptAll(src).count() == 0 and src.exceptAll(df.drop("part")).count() == 0


def test_partition_by_user(spark, tables_dir):
    df = layout.partition_clicks_by_user(spark, tables_dir)
    _same_rows(df, tables_dir, spark)
    per_user = df.groupBy("user_name").agg(F.count_distinct("part").alias("n"))
    assert per_user.where("n > 1").count() == 0


def test_rebalance(spark, tables_dir):
    df = layout.rebalance_clicks(spark, tables_dir, 4)
    _same_rows(df, tables_dir, spark)
    sizes = [r["count"] for r in df.groupBy("part").count().collect()]
    inputs = spark.read.parquet(f"{tables_dir}/page_clicks.parquet").rdd.getNumPartitions()
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= inputs


def test_shuffle_repeatable_and_even(spark, tables_dir):
    a = layout.shuffle_clicks(spark, tables_dir, 4, seed=11)
    b = layout.shuffle_clicks(spark, tables_dir, 4, seed=11)
    _same_rows(a, tables_dir, spark)
    assert a.select("seq", "part").exceptAll(b.select("seq", "part")).count() == 0
    sizes = [r["count"] for r in a.groupBy("part").count().collect()]
    total = sum(sizes)
    assert len(sizes) == 4 and all(abs(s - total / 4) <= 0.05 * total / 4 for s in sizes)


def test_parity(spark, tables_dir):
    df = layout.parity_partition_clicks(spark, tables_dir)
    assert df.where("part <> pmod(seq, 2)").count() == 0


def test_task_map_calls_its_hooks_once_per_task(spark, scratch_dir):
    def note(what):
        with open(tempfile.mkstemp(prefix=what, dir=scratch_dir)[1], "w"):
            return what

    def calls(what):
        return sum(f.startswith(what) for f in os.listdir(scratch_dir))

    def fail(batch, task, resource):
        raise ValueError("made up for the test")

    rows = spark.range(30_000, numPartitions=2)
    hooks = {"setup": lambda task: note("setup"), "teardown": lambda resource: note("teardown")}
    assert map_with_setup(rows, lambda batch, task, resource: batch, "id long", **hooks).distinct().count() == 30_000
    assert (calls("setup"), calls("teardown")) == (2, 2)
    with pytest.raises(Exception, match="made up for the test"):
        map_with_setup(rows.coalesce(1), fail, "id long", **hooks).collect()
    assert (calls("setup"), calls("teardown")) == (3, 3)
