"""What a task holds and how often rows move, on made-up rows."""

import re

from pyspark.sql import functions as F

from clickpulse.operators import  scan, visits, windows
from clickpulse.plans import timers
from clickpulse.plans.visits import search_terms



def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _clicks(spark, n=200):
    return spark.range(0, n, 1, 1).select(F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, "guest").otherwise(F.concat(F.lit("u"), F.col("id") % 7)).alias("user_name"),
                                 F.concat(F.lit("./p"), F.col("id") % 5).alias("url"), (F.col("id") * 3_333).alias("ts_ms"))


def test_visits_of_a_busy_user_move_few_rows(spark):
    orders = spark.createDataFrame([("o1", "guest", 5_000)], "order_id string, user_name string, ts_ms long")
    found, plain = visits.sessions(_clicks(spark), orders, 20_000, rows_per_bucket=50), visits.sessions(_clicks(spark), orders, 20_000)
    assert _plan(found).count("Exchange hashpartitioning") <= 12
    assert sorted(found.collect()) == sorted(plain.collect())


def test_visits_of_busy_users_read_clicks_three_times(spark):
    # made-up clicks, some without a user and all delivered twice; three readings are for ordinary users, times and visits of busy ones
    clicks = _clicks(spark).withColumn("user_name", F.when(F.col("seq") % 4 != 1, F.col("user_name")))
    clicks = clicks.select(F.explode(F.array(F.lit(0), F.lit(1000))).alias("copy"), "*").withColumn("seq", F.col("seq") + F.col("copy")).drop("copy")
    orders = spark.createDataFrame([("o1", "guest", 5_000), ("o2", "u3", 1)], "order_id string, user_name string, ts_ms long")
    found, plain = (visits.sessions(clicks, orders, 5_000, rows_per_bucket=n) for n in (50, 1_000_000))
    assert _plan(found).count("Range (") == 3
    assert sorted(found.collect(), key=str) == sorted(plain.collect(), key=str)


def test_hot_keys_come_with_the_count(spark):
    _, n, hot = scan.bucket_stats(_clicks(spark), "ts_ms", 50, keys=["user_name"], list_hot=True)
    assert (n, [r.user_name for r in hot]) == (200, ["guest"])
    assert scan.bucket_stats(_clicks(spark, 0), "ts_ms", 50, keys=["user_name"], list_hot=True)[1:] == (0, [])


def _check_tasks(placed, n, most, apart):
    tasks = placed.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.count_distinct("part").alias("parts")).collect()
    parts = [r["count"] for r in placed.groupBy("part").count().collect()]
    assert len(tasks) > n and max(r.rows for r in tasks) <= most and {r.parts for r in tasks} == {1}
    assert len(parts) == n and sum(parts) == 200 and max(parts) - min(parts) <= apart


def test_next_pages_of_clicks_delivered_twice_move_rows_once(spark):
    clicks = _clicks(spark).unionByName(_clicks(spark).withColumn("seq", F.col("seq") + 1000))
    found, cut = (visits.with_next(clicks, "url", 10_000, rows_per_bucket=n, once=True) for n in (1_000_000, 50))
    assert _plan(found).count("Exchange") == 1
    columns = ["seq", "user_name", "url", "ts_ms", "next"]
    assert found.count() == 200 and sorted(found.select(columns).collect(), key=str) == sorted(cut.select(columns).collect(), key=str)


def test_next_pages_of_busy_users_read_clicks_twice(spark):
    # made-up clicks, some without a user, and one at a stray time far before all others
    clicks = _clicks(spark).withColumn("user_name", F.when(F.col("seq") % 4 != 1, F.col("user_name"))).withColumn("ts_ms", F.when(F.col("seq") == 0, -10**12).otherwise(F.col("ts_ms")))
    for once in (False, True):
        found, plain = (visits.with_next(clicks, "url", 10_000, rows_per_bucket=n, once=once) for n in (50, 1_000_000))
        assert _plan(found).count("Range (") == 2
        columns = ["seq", "user_name", "url", "ts_ms", "next"]
        assert found.count() == 200 and sorted(found.select(columns).collect(), key=str) == sorted(plain.select(columns).collect(), key=str)


def test_search_terms_move_clicks_once(spark, scratch_dir):
    _clicks(spark).withColumn("url", F.when(F.col("seq") % 5 == 0, "./search?q=Shoe").otherwise("./prod?id=1")).write.parquet(f"{scratch_dir}/page_clicks.parquet")
    terms = search_terms(spark, scratch_dir)
    assert _plan(terms).count("Exchange") == 1
    assert [(r.term, r.searches) for r in terms.collect()] == [("shoe", 40)]


def _tasks(df) -> list[int]:
    return [int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", _plan(df))]


def test_views_per_visitor_spread_over_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 10)
    clicks = _clicks(spark).withColumn("ts", F.timestamp_millis("ts_ms"))
    found = windows.pv_per_uv(clicks, "user_name", "10 seconds", "2 seconds")
    assert _tasks(found) == [21]
    # blocks of time end every 600 s, within these clicks
    plain = (clicks.groupBy(F.window("ts", "10 seconds", "2 seconds").alias("w")).agg(F.count("*").alias("pv"), F.count_distinct("user_name").alias("uv")).select("w.start", "pv", "uv"))
    assert sorted(found.select("window_start", "pv", "uv").collect()) == sorted(plain.collect())


def test_sliding_visitors_spread_over_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 10)
    assert _tasks(windows.window_uv(_clicks(spark).withColumn("ts", F.timestamp_millis("ts_ms")), "user_name", "10 seconds", "5 seconds")) == [21]


def test_periodic_reports_spread_over_more_tasks_as_rows_grow(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 10)
    _clicks(spark).write.parquet(f"{scratch_dir}/page_clicks.parquet")
    assert _tasks(timers.periodic_user_pv(spark, scratch_dir)) == [21]
