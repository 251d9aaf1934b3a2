"""Bucketed scans against brute force on random inputs; whole-table jobs against
brute-force Python where no SQL states them."""

import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.operators import lateness, running, scan
from clickpulse.plans import routing, windowed
from conftest import data_root

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "hot"]), st.integers(0, 40), st.integers(-5, 5)),
    min_size=1, max_size=60)


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def _largest_key(data):
    from collections import Counter
    return max(Counter(row[1] for row in data).values())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 25), hot=st.sampled_from([None, 0, 3, 10, 100]))
def test_running_scan_matches_brute_force(spark, rows, width, hot):
    # seq is unique; ts may tie and values may be null-free negatives.
    data = [(i * 3 + 1, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, t long, v long")
    # hot=None cuts every key into buckets; otherwise only keys with more than hot rows.
    out = scan.running(df, ["k"], ["seq"], {"s": ("sum", F.col("v")), "n": ("count", F.lit(1)),
                                            "mx": ("max", F.col("t")), "mn": ("min", F.col("t"))}, width,
                       hot_rows=hot, rows=len(data), max_key_rows=_largest_key(data))
    got = {r.seq: (r.s, r.n, r.mx, r.mn) for r in out.collect()}
    for seq, k, _, _ in data:
        prefix = [(t, v) for s2, k2, t, v in data if k2 == k and s2 <= seq]
        assert got[seq] == (sum(v for _, v in prefix), len(prefix), max(t for t, _ in prefix),
                            min(t for t, _ in prefix))
    prev = scan.running(df, [], ["seq"], {"mx": ("max", F.col("t"))}, width, inclusive=False)
    got_prev = {r.seq: r.mx for r in prev.collect()}
    for seq, _, _, _ in data:
        before = [t for s2, _, t, _ in data if s2 < seq]
        assert got_prev[seq] == (max(before) if before else None)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 25), k=st.integers(1, 4), hot=st.sampled_from([None, 0, 5, 100]))
def test_previous_rows_matches_brute_force(spark, rows, width, k, hot):
    data = [(i, key, t, None if v == 0 else v) for i, (key, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, t long, v long")
    out = scan.previous_rows(df, ["k"], ["t", "seq"], F.col("v"), k, width, hot_rows=hot, rows=len(data),
                             max_key_rows=_largest_key(data))
    got = {r.seq: r.prev for r in out.collect()}
    for seq, key, t, _ in data:
        ordered = sorted((t2, s2, v2) for s2, k2, t2, v2 in data if k2 == key and (t2, s2) < (t, seq))
        assert got[seq] == [v2 for _, _, v2 in ordered[-k:]]


def test_leader_and_audits_do_not_depend_on_bucket_width(spark):
    rnd = random.Random(7)
    data = [(i, rnd.choice(["a", "b", "hot", "hot"]), rnd.randint(0, 10_000)) for i in range(400)]
    df = spark.createDataFrame(data, "seq long, user_name string, ts_ms long")
    results = []
    for width in (1, 37, 10_000):
        counted = running.running_count(df, "user_name", width=width)
        lead = running.running_leader(counted, "user_name", width=width)
        audit = lateness.watermark_audit(df, 50, width=width)
        results.append((sorted(map(tuple, lead.select("seq", "leader", "leader_cnt").collect())),
                        sorted(map(tuple, audit.select("seq", "watermark_ms", "behind").collect()))))
    assert results[0] == results[1] == results[2]


def test_bucket_width_spreads_rows(spark):
    df = spark.range(0, 10_000).withColumnRenamed("id", "seq")
    w = scan.bucket_width(df, "seq", 1000)
    sizes = df.groupBy(F.floor(F.col("seq") / w)).count().collect()
    assert len(sizes) >= 10 and max(r["count"] for r in sizes) <= 1000


def test_url_string_hash_matches_brute_force(spark):
    tables_dir = os.path.join(data_root(), "odd")
    got = routing.url_string_hash(spark, tables_dir).collect()
    assert got
    for r in got:
        assert r.url_hash == (None if r.url is None else _java_hash(r.url))


def test_approx_hourly_uv_within_error(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    approx = windowed.approx_hourly_uv(spark, tables_dir).alias("a")
    exact = (windowed.clicks(spark, tables_dir, with_ts=False)
             .groupBy("url", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))).alias("h"))
             .agg(F.count_distinct("user_name").alias("uv"), F.count(F.lit(1)).alias("pv_exact"))
             .withColumn("window_start", F.timestamp_millis("h")))
    j = approx.join(exact, ["url", "window_start"], "full_outer").collect()
    assert all(r.uv_est is not None and r.uv is not None and r.uv_est >= 1 for r in j)
    assert all(r.pv == r.pv_exact for r in j)
    good = sum(1 for r in j if abs(r.uv_est - r.uv) <= max(0.1 * r.uv, 1))
    assert good >= 0.95 * len(j)


def test_one_stray_time_leaves_buckets_near_their_size(spark):
    # Made-up times: a busy hour, and one value decades later.
    df = spark.range(100_000).select((F.col("id") * 36).alias("at")).union(spark.sql("SELECT 4102444800000L"))
    width = scan.bucket_width(df, "at", 1000, min_buckets=1)
    largest = df.groupBy(F.floor(F.col("at") / width)).count().agg(F.max("count")).first()[0]
    assert 500 <= largest <= 2000


@pytest.mark.parametrize("rows_per_bucket", [300, 20])
def test_periodic_reports_of_a_hot_user_are_linked(spark, rows_per_bucket):
    from clickpulse.plans import timers
    tables_dir = os.path.join(data_root(), "sf0.001")
    whole, cut = timers.periodic_user_pv(spark, tables_dir), timers.periodic_user_pv(spark, tables_dir, rows_per_bucket=rows_per_bucket)
    assert cut.count() == whole.count() and cut.exceptAll(whole).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_linked_stretches_give_the_chain_of_one_walk(seed):
    import numpy as np
    import pandas as pd
    from clickpulse.plans import timers
    rng = np.random.default_rng(seed)
    times = np.unique(np.cumsum(rng.choice([1, 3, 20, 90], 300)))
    clicks = pd.DataFrame({"user_name": "guest", "ts_ms": times, "n": rng.integers(1, 4, len(times)), "bucket": times // [7, 40, 500, 3000][seed]})
    links = timers._link(pd.concat([timers._bucket_links(b, 50) for _, b in clicks.groupby("bucket")]))
    found = pd.concat([timers._bucket_reports(b, 50) for _, b in clicks.merge(links, on=["user_name", "bucket"]).groupby("bucket")])
    expected = timers._periodic_reports(clicks, 50)
    assert found[["report_ts_ms", "cnt"]].values.tolist() == expected[["report_ts_ms", "cnt"]].values.tolist()
