"""Live jobs fed file by file give the results of their batch jobs, also when stopped in between."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.plans import lateness, per_user, windowed
from clickpulse.streaming import jobs, keyed, late, windows
from conftest import data_root
from test_streaming import AVAILABLE_NOW, _far_future_click, run, split_table

DELAY = "12 hours"


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def clicks_dir(tables_dir, tmp_path_factory):
    return split_table(f"{tables_dir}/page_clicks.parquet", str(tmp_path_factory.mktemp("clicks")), "seq", 3, _far_future_click())


def same(found, expected):
    expected = expected.persist()
    assert found.count() == expected.count() > 0
    assert found.select(expected.columns).exceptAll(expected).count() == 0


def in_two_runs(spark, clicks_dir, scratch_dir, start):
    """Run a job over the first files, then again from its checkpoint when the others are there."""
    names = sorted(os.listdir(clicks_dir))
    folder = f"{scratch_dir}/feed-{time.time_ns()}"
    os.makedirs(folder)
    for part in (names[:2], names[2:], []):
        for name in part:
            os.link(f"{clicks_dir}/{name}", f"{folder}/{name}")
        run(start(jobs.read_stream(spark, folder, jobs.CLICK_SCHEMA, 1)))


@pytest.mark.parametrize("size, slide, batch", [("10 seconds", None, windowed.window_uv), ("10 seconds", "5 seconds", windowed.sliding_window_uv), ("10 seconds", "2 seconds", windowed.pv_per_uv)])
def test_visitors(spark, tables_dir, clicks_dir, scratch_dir, size, slide, batch):
    out = f"{scratch_dir}/out"
    in_two_runs(spark, clicks_dir, scratch_dir, lambda clicks: windows.window_visitors(clicks, out, f"{scratch_dir}/ck", size, slide, DELAY, AVAILABLE_NOW))
    same(spark.read.parquet(out).where("window_start < '2090-01-01'"), batch(spark, tables_dir))


@pytest.mark.parametrize("item, size, slide, batch", [("url", "10 seconds", "5 seconds", windowed.top_urls_sliding), ("user_name", "1 hour", None, windowed.hourly_top_users_sql),
                                                      ("user_name", "10 seconds", None, windowed.top2_user_counts_per_window)])
def test_top_items(spark, tables_dir, clicks_dir, scratch_dir, item, size, slide, batch):
    out = f"{scratch_dir}/out"
    in_two_runs(spark, clicks_dir, scratch_dir, lambda clicks: windows.top_per_window(clicks, item, out, f"{scratch_dir}/ck", 2, size, slide, DELAY, AVAILABLE_NOW))
    same(jobs.read_batches(spark, out).where("window_start < '2090-01-01'"), batch(spark, tables_dir))


def test_growing_windows_and_early_counts(spark, tables_dir, clicks_dir, scratch_dir):
    out = f"{scratch_dir}/out"
    in_two_runs(spark, clicks_dir, scratch_dir, lambda clicks: windows.growing_windows(clicks, "user_name", out, f"{scratch_dir}/ck", delay=DELAY, trigger=AVAILABLE_NOW))
    same(spark.read.parquet(out).where("user_name <> 'closer'"), windowed.cumulative_user_clicks(spark, tables_dir))
    run(windows.early_counts(jobs.read_stream(spark, clicks_dir, jobs.CLICK_SCHEMA, 1), "url", f"{scratch_dir}/early", f"{scratch_dir}/ck2", delay=DELAY, trigger=AVAILABLE_NOW))
    same(spark.read.parquet(f"{scratch_dir}/early").where("url <> './closer'"), windowed.early_window_counts(spark, tables_dir))


def test_early_counts_come_while_the_window_is_open(spark, scratch_dir):
    # Made-up clicks; the second one moves the watermark into the first one's window.
    for i, click in enumerate([(1, "ann", "./a", 1_000), (2, "bob", "./b", 15_500), (3, "bob", "./b", 15_600)]):
        spark.createDataFrame([(*click, None)], jobs.CLICK_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/clicks/{i}")
    run(windows.early_counts(jobs.read_stream(spark, f"{scratch_dir}/clicks/*", jobs.CLICK_SCHEMA, 1), "url", f"{scratch_dir}/out", f"{scratch_dir}/ck", delay="0 seconds", trigger=AVAILABLE_NOW))
    ticks = sorted(r.tick_ms for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert ticks == [1_000, 2_000, 3_000, 4_000, 5_000, 6_000, 7_000, 8_000, 9_000, 9_999]


def test_too_late_clicks_are_put_aside_and_merged_in(spark, tables_dir, clicks_dir, scratch_dir):
    counts, aside = f"{scratch_dir}/counts", f"{scratch_dir}/late"
    in_two_runs(spark, clicks_dir, scratch_dir, lambda clicks: late.publish_with_late_output(clicks, counts, aside, f"{scratch_dir}/ck", trigger=AVAILABLE_NOW))
    classes = lateness.late_click_classes(spark, tables_dir)
    same(jobs.read_batches(spark, aside).select("seq", "user_name", "url", "ts_ms", "watermark_ms"), classes.where("lateness = 'too_late'").select("seq", "user_name", "url", "ts_ms", "watermark_ms"))
    same(late.read_backfilled(spark, counts, aside).where("url <> './closer'"), lateness.late_click_backfill(spark, tables_dir))


def test_running_aggregates_and_leader(spark, tables_dir, clicks_dir, scratch_dir):
    out = f"{scratch_dir}/out"
    in_two_runs(spark, clicks_dir, scratch_dir, lambda clicks: keyed.write_running_aggregates(clicks, out, f"{scratch_dir}/ck", AVAILABLE_NOW))
    found = spark.read.parquet(out).where("user_name <> 'closer'").persist()
    for batch in (per_user.running_user_click_count, per_user.running_click_ts_sum, per_user.running_max_ts, per_user.running_max_by_ts, per_user.running_min_by_ts):
        same(found, batch(spark, tables_dir))
    same(keyed.every_nth_mean(found), per_user.every_fifth_click_avg_ts(spark, tables_dir))
    leaders = f"{scratch_dir}/leaders"
    in_two_runs(spark, clicks_dir, scratch_dir, lambda clicks: late.leaders(keyed.running_aggregates(clicks).select("seq", "user_name", "cnt"), leaders, f"{scratch_dir}/ck2", AVAILABLE_NOW))
    same(jobs.read_batches(spark, leaders).where(F.col("seq") < 10 ** 15), per_user.running_leader(spark, tables_dir))


def test_moving_means(spark, tables_dir, clicks_dir, scratch_dir):
    out = f"{scratch_dir}/out"
    in_two_runs(spark, clicks_dir, scratch_dir, lambda clicks: keyed.moving_means(clicks, out, f"{scratch_dir}/ck", delay=DELAY, trigger=AVAILABLE_NOW))
    same(spark.read.parquet(out).where("user_name <> 'closer'"), per_user.user_moving_avg_ts(spark, tables_dir))


def test_wall_clock_followups_come_after_their_time(spark, scratch_dir):
    clicks = [(i, f"user{i % 3}", "./a", 1_000, None) for i in range(9)]  # made up
    spark.createDataFrame(clicks, jobs.CLICK_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/clicks")
    query = keyed.wall_clock_followups(jobs.read_stream(spark, f"{scratch_dir}/clicks", jobs.CLICK_SCHEMA), f"{scratch_dir}/out", f"{scratch_dir}/ck", 2_000, {"processingTime": "500 milliseconds"})
    rows, end = [], time.time() + 120
    while sum(r.kind == "followup" for r in rows) < 3 and time.time() < end and query.isActive:
        time.sleep(1)
        if os.path.exists(f"{scratch_dir}/out/_spark_metadata/0"):
            rows = spark.read.schema("kind string, user_name string, at_ms long, seq long").parquet(f"{scratch_dir}/out").collect()
    query.stop()
    arrivals = [r for r in rows if r.kind == "arrival"]
    assert sorted(r.seq for r in arrivals) == list(range(9))
    assert sorted((r.user_name, r.at_ms) for r in rows if r.kind == "followup") == sorted({(r.user_name, r.at_ms + 2_000) for r in arrivals})
