"""Small inputs with hand-derived results: the reference's demo inputs and edge cases."""

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.hashing import register_string_hash, string_hash
from clickpulse.functions.text import split_drop_trailing
from clickpulse.operators import lateness, ranking, running, windows, words
from clickpulse.operators.clean import event_time
from clickpulse.plans.timers import _periodic_reports, followups

CLICKS = [("Mary", "./home", 1000), ("Alice", "./cart", 2000), ("Bob", "./prod?id=100", 3000),
          ("Bob", "./cart", 4000), ("Bob", "./home", 5000), ("Mary", "./home", 6000), ("Bob", "./home", 7000),
          ("Bob", "./home", 8000), ("Bob", "./prod?id=10", 9000), ("Mary", "./home", 11000),
          ("Bob", "./cart", 13000), ("Bob", "./cart", 15000)]


@pytest.fixture
def clicks(spark):
    rows = [(i, u, r, t) for i, (u, r, t) in enumerate(CLICKS)]
    return spark.createDataFrame(rows, "seq long, user_name string, url string, ts_ms long") \
        .withColumn("ts", event_time("ts_ms"))


def _by(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_group_count(clicks):
    got = clicks.groupBy("user_name").agg(F.count("url").alias("cnt"))
    assert _by(got, "user_name", "cnt") == [("Alice", 1), ("Bob", 8), ("Mary", 3)]


def test_running_leader(clicks):
    counted = running.running_count(clicks, "user_name", width=3)
    got = running.running_leader(counted, "user_name", width=3).orderBy("seq").collect()
    assert [(r.leader, r.leader_cnt) for r in got] == [
        ("Mary", 1), ("Alice", 1), ("Bob", 1), ("Bob", 2), ("Bob", 3), ("Bob", 3), ("Bob", 4),
        ("Bob", 5), ("Bob", 6), ("Bob", 6), ("Bob", 7), ("Bob", 8)]


def test_tumbling_and_sliding(clicks):
    t = windows.tumbling_count(clicks, ["user_name"], "10 seconds")
    assert _by(t.withColumn("e", F.unix_millis("window_end")), "e", "user_name", "cnt") == [
        (10000, "Alice", 1), (10000, "Bob", 6), (10000, "Mary", 2), (20000, "Bob", 2), (20000, "Mary", 1)]
    s = windows.sliding_count(clicks, ["user_name"], "10 seconds", "5 seconds")
    assert _by(s.withColumn("e", F.unix_millis("window_end")), "e", "user_name", "cnt") == [
        (5000, "Alice", 1), (5000, "Bob", 2), (5000, "Mary", 1), (10000, "Alice", 1), (10000, "Bob", 6),
        (10000, "Mary", 2), (15000, "Bob", 5), (15000, "Mary", 2), (20000, "Bob", 2), (20000, "Mary", 1),
        (25000, "Bob", 1)]


def test_window_uv_and_pv_per_uv(clicks):
    uv = windows.window_uv(clicks, "user_name", "10 seconds").withColumn("e", F.unix_millis("window_end"))
    assert _by(uv, "e", "uv") == [(10000, 3), (20000, 2)]
    p = windows.pv_per_uv(clicks, "user_name", "10 seconds", "2 seconds").withColumn("e", F.unix_millis("window_end"))
    assert _by(p, "e", "pv", "uv") == [
        (2000, 1, 1), (4000, 3, 3), (6000, 5, 3), (8000, 7, 3), (10000, 9, 3), (12000, 9, 3), (14000, 8, 2),
        (16000, 7, 2), (18000, 5, 2), (20000, 3, 2), (22000, 2, 1), (24000, 1, 1)]


def test_cumulate(clicks):
    c = windows.cumulate_count(clicks, ["user_name"], 5000, 10000).withColumn("e", F.unix_millis("window_end"))
    assert _by(c, "e", "user_name", "cnt") == [
        (5000, "Alice", 1), (5000, "Bob", 2), (5000, "Mary", 1), (10000, "Alice", 1), (10000, "Bob", 6),
        (10000, "Mary", 2), (15000, "Bob", 1), (15000, "Mary", 1), (20000, "Bob", 2), (20000, "Mary", 1)]


def test_moving_mean(clicks):
    m = running.moving_mean(clicks, "user_name", "ts_ms", ["ts_ms", "seq"], 3, width=4000)
    got = {u: [r.avg for r in sorted(m.where(F.col("user_name") == u).collect(), key=lambda r: r.ts_ms)]
           for u in ("Alice", "Mary", "Bob")}
    assert got == {"Alice": [2000], "Mary": [1000, 3500, 6000],
                   "Bob": [3000, 3500, 4000, 4750, 6000, 7250, 9250, 11250]}


def test_top_urls(clicks):
    counts = windows.sliding_count(clicks.withColumn("url", F.regexp_replace("url", r"\?.*", "")), ["url"],
                                   "10 seconds", "5 seconds")
    top = ranking.top_items_per_window(counts, "url", 2).withColumn("e", F.unix_millis("window_end"))
    assert _by(top, "e", "rnk", "url", "cnt") == [
        (5000, 1, "./cart", 2), (5000, 2, "./home", 1), (10000, 1, "./home", 5), (10000, 2, "./cart", 2),
        (15000, 1, "./home", 5), (15000, 2, "./cart", 1), (20000, 1, "./cart", 2), (20000, 2, "./home", 1),
        (25000, 1, "./cart", 1)]


def test_top_values_ties(spark, clicks):
    counts = windows.tumbling_count(clicks, ["user_name"], "10 seconds")
    top = ranking.top_values_per_window(counts, 2).withColumn("e", F.unix_millis("window_end"))
    assert _by(top, "e", "rnk", "cnt") == [(10000, 1, 6), (10000, 2, 2), (20000, 1, 2), (20000, 2, 1)]
    tied = spark.createDataFrame([(0, 0, 5), (0, 0, 5), (0, 0, 3)], "window_start int, window_end int, cnt int")
    assert _by(ranking.top_values_per_window(tied, 2), "rnk", "cnt") == [(1, 5), (2, 5)]


def test_every_nth_mean(spark, clicks):
    got = running.every_nth_mean(clicks, "user_name", "ts_ms", 5, width=5).collect()
    assert [(r.user_name, r.avg) for r in got] == [("Bob", 5400)]
    ten = spark.createDataFrame([(i, "k", i) for i in range(1, 11)], "seq long, user_name string, v long")
    got = running.every_nth_mean(ten, "user_name", "v", 5, width=3).orderBy("seq").collect()
    assert [r.avg for r in got] == [3, 5]


def test_periodic_reports(clicks):
    pdf = clicks.groupBy("user_name", "ts_ms").agg(F.count(F.lit(1)).alias("n")).toPandas()
    out = {u: [tuple(x) for x in _periodic_reports(g, 10000)[["report_ts_ms", "cnt"]].values.tolist()]
           for u, g in pdf.groupby("user_name")}
    assert out == {"Mary": [(11000, 3)], "Alice": [(12000, 1)], "Bob": [(13000, 7), (25000, 8)]}


def test_latest_value(clicks):
    got = clicks.groupBy("user_name").agg(F.max(F.struct("seq", "url")).alias("m")).select("user_name", "m.url")
    assert _by(got, "user_name", "url") == [("Alice", "./cart"), ("Bob", "./cart"), ("Mary", "./home")]


def test_word_tokens(spark):
    lines = spark.createDataFrame([(0, "a  b  "), (1, ""), (2, "  "), (3, " a")], "line_id long, line string")
    got = {r.line_id: r.t for r in lines.select("line_id", split_drop_trailing("line", " ").alias("t")).collect()}
    assert got == {0: ["a", "", "b"], 1: [""], 2: [], 3: ["", "a"]}
    hello = spark.createDataFrame([(0, "hello world"), (1, "hello flink"), (2, "hello java")], "line_id long, line string")
    assert _by(words.word_count(hello), "word", "cnt") == [("flink", 1), ("hello", 3), ("java", 1), ("world", 1)]
    rc = words.running_word_count(hello, "line_id", width=1).where("word = 'hello'").orderBy("line_id")
    assert [r.cnt for r in rc.collect()] == [1, 2, 3]


def test_changelog(spark):
    users = ["Alice", "Bob", "Alice", "Cary", "Bob", "Alice"]
    df = spark.createDataFrame(list(enumerate(users)), "seq long, user_name string")
    feed = running.count_changelog(running.running_count(df, "user_name", width=2)).orderBy("seq", F.col("op").desc())
    assert [(r.op, r.user_name, r.cnt) for r in feed.collect()] == [
        ("+I", "Alice", 1), ("+I", "Bob", 1), ("-U", "Alice", 1), ("+U", "Alice", 2), ("+I", "Cary", 1),
        ("-U", "Bob", 1), ("+U", "Bob", 2), ("-U", "Alice", 2), ("+U", "Alice", 3)]


def test_running_sum_and_extremes(spark):
    df = spark.createDataFrame([(0, "a", 1), (1, "a", 3), (2, "b", 3), (3, "b", 4)], "seq long, k string, v long")
    s = running.running_first_and_sum(df, "k", "v", "v", width=1).orderBy("seq")
    assert [int(r.running_sum) for r in s.collect()] == [1, 4, 3, 7]
    m = running.running_min_max(df, "k", "v", "v", width=1).orderBy("seq").collect()
    assert [r.running_max for r in m] == [1, 3, 3, 4] and [r.running_min for r in m] == [1, 1, 3, 3]
    pojo = spark.createDataFrame([(0, "Mary", "./home", 1000), (1, "Bob", "./cart", 2000), (2, "Mary", "./home", 3000),
                                  (3, "Bob", "./home", 4000)], "seq long, user_name string, url string, ts_ms long")
    by = running.running_max_by(pojo, "user_name", "ts_ms", ["url"], width=2).where("seq = 3").first()
    assert (by.holder.url, by.holder.value) == ("./home", 4000)


def test_followups(spark):
    df = spark.createDataFrame([(0, "k", 1000), (1, "k", 11000), (2, "k", 11000), (3, "k", 11001)],
                               "seq long, user_name string, ts_ms long")
    f = followups(df, "user_name", "ts_ms", 10000)
    assert f.where("kind = 'arrival'").count() == 4
    assert sorted(r.ts_ms for r in f.where("kind = 'followup'").collect()) == [11000, 21000, 21001]


def test_watermark_audit(spark):
    times = [1000, 2000, 3000, 3500, 2500, 3600, 2300, 3300]
    df = spark.createDataFrame(list(enumerate(times)), "seq long, ts_ms long")
    got = lateness.watermark_audit(df, 2000, width=3).orderBy("seq").collect()
    assert [r.watermark_ms for r in got] == [None, -1001, -1, 999, 1499, 1499, 1599, 1599]
    assert not any(r.behind for r in got)
    zero = lateness.watermark_audit(df, 0, width=2).where("behind").collect()
    assert sorted(r.ts_ms for r in zero) == [2300, 2500, 3300]


def test_late_classes(spark):
    df = spark.createDataFrame(list(enumerate([1000, 12000, 9000, 72000, 8000])), "seq long, ts_ms long") \
        .withColumn("url", F.lit("./home"))
    k = lateness.late_classes(df, 10000, 2000, 60000, width=2)
    assert {r.ts_ms: r.lateness for r in k.collect()} == {
        1000: "on_time", 12000: "on_time", 9000: "allowed", 72000: "on_time", 8000: "too_late"}
    upd = lateness.late_window_updates(k, ["url"], 10000).where("window_start = timestamp_millis(0)")
    assert _by(upd, "kind", "cnt") == [("late", 2), ("on_time", 1)]


def test_string_hash(spark):
    df = spark.createDataFrame([("Mary",), ("Bob",), ("",), ("./prod?id=100",), ("\U0001F600",), (None,)], "s string")
    assert [r.h for r in df.select(string_hash("s").alias("h")).collect()] == [
        2390779, 66965, 0, -855647850, 1772899, None]
    name = register_string_hash(spark)
    assert spark.sql(f"SELECT {name}('Mary') AS h").first().h == 2390779


def test_window_reduce_sums_ones(spark):
    df = spark.createDataFrame([("u", 1000), ("u", 2000), ("u", 3000)], "user_name string, ts_ms long") \
        .withColumn("ts", event_time("ts_ms"))
    got = windows.window_reduce_sum(df, ["user_name"], "5 seconds", F.lit(1)).first()
    assert got.total == 3


def test_periodic_reports_across_small_batches(spark):
    import os
    from clickpulse.plans import timers
    from conftest import data_root
    tables_dir = os.path.join(data_root(), "odd")
    expected = timers.periodic_user_pv(spark, tables_dir).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = timers.periodic_user_pv(spark, tables_dir).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got) == sorted(expected) and len(got) > 1000


def test_registered_weighted_avg_matches_native(spark):
    import os
    from clickpulse.functions.aggregates import register_weighted_avg
    from clickpulse.plans import per_user
    from conftest import data_root
    tables_dir = os.path.join(data_root(), "sf0.001")
    name = register_weighted_avg(spark)
    per_user.clicks(spark, tables_dir, with_ts=False).createOrReplaceTempView("weighted_clicks")
    via_sql = spark.sql(f"SELECT user_name, {name}(ts_ms, 1) AS avg_ts FROM weighted_clicks GROUP BY user_name")
    native = per_user.weighted_avg_ts(spark, tables_dir)
    assert via_sql.exceptAll(native).count() == 0 and native.exceptAll(via_sql).count() == 0
    df = spark.createDataFrame([("a", -7, 2), ("a", 2, 1), ("b", 5, 0)], "k string, v long, w long")
    df.createOrReplaceTempView("weighted_small")
    got = {r.k: r.m for r in spark.sql(f"SELECT k, {name}(v, w) AS m FROM weighted_small GROUP BY k").collect()}
    assert got == {"a": -4, "b": None}  # (-14 + 2) div 3 truncates toward zero; weight 0 gives null


def test_final_line_terminator_is_a_token(spark):
    from clickpulse.functions.lateral import register_split_parts
    from clickpulse.functions.text import split_drop_trailing
    rows = spark.createDataFrame([("a \r",), ("a  ",)], "s string")
    assert [r[0] for r in rows.select(split_drop_trailing("s", " ")).collect()] == [["a", "\r"], ["a"]]
    name = register_split_parts(spark)
    assert [r[0] for r in spark.sql(f"SELECT word FROM {name}(concat('a?', chr(13)), '?') ORDER BY pos").collect()] == ["a", "\r"]


def test_weighted_mean_truncates_exactly(spark):
    from pyspark.sql import functions as F
    from clickpulse.functions.aggregates import weighted_mean
    rows = spark.createDataFrame([(1, 2_999_999), (0, 1)], "v long, w long")
    assert rows.select(weighted_mean(F.col("v"), F.col("w"))).first()[0] == 0
    assert rows.select(weighted_mean(-F.col("v"), F.col("w"))).first()[0] == 0
