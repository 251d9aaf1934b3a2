"""Streaming jobs fed file by file give the batch jobs' results, and resume from their
checkpoints without repeating rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.plans import feeds, payments, per_user, windowed, words
from clickpulse.streaming import jobs
from conftest import data_root

AVAILABLE_NOW = {"availableNow": True}


@pytest.fixture
def tables_dir():
    return os.path.join(data_root(), "sf0.001")


def split_table(src: str, dest: str, order: str, parts: int, extra_rows=None) -> str:
    """Copy a table into ``parts`` files, each a consecutive range of ``order``."""
    import time
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    paths = []
    for i in range(parts):
        paths.append(f"{dest}/part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), paths[-1])
    if extra_rows is not None:
        paths.append(f"{dest}/part-{parts:03d}.parquet")
        pq.write_table(extra_rows.cast(t.schema), paths[-1])
    # The file source takes files in modification-time order: make that the range order.
    start = time.time() - 10 * len(paths)
    for i, path in enumerate(paths):
        os.utime(path, (start + 10 * i, start + 10 * i))
    return dest


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def _far_future_click():
    import pyarrow as pa
    # A made-up click far after the data, closing every open window at the end of input.
    return pa.table({"seq": [10**15], "user_name": ["closer"], "url": ["./closer"], "ts_ms": [4_102_444_800_000],
                     "ingest_ts": pa.array([4_102_444_800_000_000], pa.timestamp("us", tz="UTC"))})


def test_ingest_equals_batch_and_resumes(spark, tables_dir, scratch_dir):
    src = split_table(f"{tables_dir}/click_lines.parquet", f"{scratch_dir}/lines", "line_id", 3)
    table, quarantine, ck = f"{scratch_dir}/table", f"{scratch_dir}/quarantine", f"{scratch_dir}/ck"
    for _ in range(2):  # the second run restarts from the checkpoint and must add nothing
        run(jobs.ingest_click_lines(jobs.read_stream(spark, src, jobs.CLICK_LINE_SCHEMA, 1), table, quarantine, ck, AVAILABLE_NOW))
    valid = jobs.read_batches(spark, table).drop("date", "batch_id")
    batch = feeds.click_log_ingest(spark, tables_dir)
    assert valid.count() == batch.count()
    assert valid.exceptAll(batch).count() == 0
    bad = jobs.read_batches(spark, quarantine).drop("batch_id")
    assert bad.exceptAll(feeds.invalid_click_lines(spark, tables_dir)).count() == 0
    assert bad.count() + valid.count() == spark.read.parquet(f"{tables_dir}/click_lines.parquet").count()


def test_window_counts_equal_batch(spark, tables_dir, scratch_dir):
    src = split_table(f"{tables_dir}/page_clicks.parquet", f"{scratch_dir}/clicks", "seq", 3, _far_future_click())
    out = f"{scratch_dir}/out"
    run(jobs.window_counts(jobs.read_stream(spark, src, jobs.CLICK_SCHEMA, 1), ["user_name"], out,
                           f"{scratch_dir}/ck", trigger=AVAILABLE_NOW))
    got = spark.read.parquet(out).where("user_name <> 'closer'")
    batch = windowed.tumbling_user_clicks(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


def test_merge_tables_equal_batch_and_replay(spark, tables_dir, scratch_dir):
    src = split_table(f"{tables_dir}/page_clicks.parquet", f"{scratch_dir}/clicks", "seq", 3)
    totals, latest = f"{scratch_dir}/totals", f"{scratch_dir}/latest"
    for _ in range(2):
        run(jobs.merge_user_totals(jobs.read_stream(spark, src, jobs.CLICK_SCHEMA, 1), totals,
                                   f"{scratch_dir}/ck1", AVAILABLE_NOW))
        run(jobs.upsert_latest_urls(jobs.read_stream(spark, src, jobs.CLICK_SCHEMA, 1), latest,
                                    f"{scratch_dir}/ck2", AVAILABLE_NOW))
    got = jobs.read_user_totals(spark, totals)
    batch = per_user.user_click_totals_merge(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0
    got = jobs.read_latest_urls(spark, latest)
    batch = per_user.latest_url_per_user(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


def test_keyed_state_jobs_equal_batch(spark, tables_dir, scratch_dir):
    lines = split_table(f"{tables_dir}/word_lines.parquet", f"{scratch_dir}/lines", "line_id", 3)
    run(jobs.running_word_counts(jobs.read_stream(spark, lines, jobs.WORD_LINE_SCHEMA, 1), f"{scratch_dir}/wc",
                                 f"{scratch_dir}/ck1", AVAILABLE_NOW))
    got = spark.read.parquet(f"{scratch_dir}/wc")
    batch = words.running_word_count(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0

    clicks = split_table(f"{tables_dir}/page_clicks.parquet", f"{scratch_dir}/clicks", "seq", 3)
    run(jobs.user_count_changelog(jobs.read_stream(spark, clicks, jobs.CLICK_SCHEMA, 1), f"{scratch_dir}/cl",
                                  f"{scratch_dir}/ck2", AVAILABLE_NOW))
    got = spark.read.parquet(f"{scratch_dir}/cl")
    batch = per_user.user_count_changelog(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


def test_late_action_is_matched_in_time_order(spark, scratch_dir):
    # Made-up actions; that of second 2 arrives a micro-batch after that of second 3.
    for i, rows in enumerate([[(1, "ann", "login", 1000), (2, "ann", "pay", 3000)], [(3, "ann", "order", 2000)], [(9, "z", "z", 4_102_444_800_000)]]):
        spark.createDataFrame(rows, jobs.ACTION_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/actions/{i}")
    rule = spark.createDataFrame([(1, "order", "pay", 0)], "rule_id long, action1 string, action2 string, effective_ms long")
    run(jobs.match_rules(jobs.read_stream(spark, f"{scratch_dir}/actions/*", jobs.ACTION_SCHEMA, 1), rule, f"{scratch_dir}/rm", f"{scratch_dir}/ck", trigger=AVAILABLE_NOW))
    assert [(r.seq, r.prev_action) for r in spark.read.parquet(f"{scratch_dir}/rm").collect()] == [(2, "order")]


def test_reconcile_stream_equals_batch_with_repeated_orders(spark, tables_dir, scratch_dir):
    import pyarrow as pa
    # Made-up far-future payments that move both watermarks past every real row.
    far = 4_102_444_800_000
    sources = []
    for name, closer in (("app_payments", {"order_id": ["closer"], "channel": ["app"], "ts_ms": [far]}),
                         ("provider_payments", {"order_id": ["closer"], "channel": ["card"], "status": ["success"], "ts_ms": [far]})):
        schema = pq.read_schema(f"{tables_dir}/{name}.parquet")
        row = pa.table({f.name: pa.array(closer[f.name]) if f.name in closer else pa.nulls(1, f.type) for f in schema})
        sources.append(split_table(f"{tables_dir}/{name}.parquet", f"{scratch_dir}/{name}", "ts_ms", 2, row))
    run(jobs.reconcile_payments(jobs.read_stream(spark, sources[0], jobs.APP_PAYMENT_SCHEMA), jobs.read_stream(spark, sources[1], jobs.PROVIDER_PAYMENT_SCHEMA),
                                f"{scratch_dir}/matched", f"{scratch_dir}/alerts", f"{scratch_dir}/ck", delay="10 hours", trigger=AVAILABLE_NOW))
    got = jobs.read_batches(spark, f"{scratch_dir}/matched").unionByName(jobs.read_batches(spark, f"{scratch_dir}/alerts")).where("order_id <> 'closer'")
    batch = payments.payment_reconciliation(spark, tables_dir)
    assert got.count() == batch.count()
    assert got.select(batch.columns).exceptAll(batch).count() == 0


def test_timer_jobs_equal_batch(spark, tables_dir, scratch_dir):
    from clickpulse.plans import timers
    src = split_table(f"{tables_dir}/page_clicks.parquet", f"{scratch_dir}/clicks", "seq", 3, _far_future_click())
    run(jobs.event_time_followups_stream(jobs.read_stream(spark, src, jobs.CLICK_SCHEMA, 1), f"{scratch_dir}/fu",
                                         f"{scratch_dir}/ck1", delay="12 hours", trigger=AVAILABLE_NOW))
    got = spark.read.parquet(f"{scratch_dir}/fu").where("user_name <> 'closer'")
    batch = timers.event_time_followups(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0

    run(jobs.periodic_user_pv_stream(jobs.read_stream(spark, src, jobs.CLICK_SCHEMA, 1), f"{scratch_dir}/pv",
                                     f"{scratch_dir}/ck2", delay="12 hours", trigger=AVAILABLE_NOW))
    got = spark.read.parquet(f"{scratch_dir}/pv").where("user_name <> 'closer'")
    batch = timers.periodic_user_pv(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


def test_update_and_changelog_sinks(spark, tables_dir, scratch_dir):
    src = split_table(f"{tables_dir}/page_clicks.parquet", f"{scratch_dir}/clicks", "seq", 3, _far_future_click())
    run(jobs.late_window_updates_stream(jobs.read_stream(spark, src, jobs.CLICK_SCHEMA, 1), f"{scratch_dir}/upd",
                                        f"{scratch_dir}/ck1", delay="12 hours", trigger=AVAILABLE_NOW))
    got = jobs.read_window_updates(spark, f"{scratch_dir}/upd").where("url <> './closer'")
    batch = windowed.tumbling_url_counts(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0

    feed_out, ck = f"{scratch_dir}/feed", f"{scratch_dir}/ck2"
    run(jobs.user_count_changelog(jobs.read_stream(spark, src, jobs.CLICK_SCHEMA, 1), feed_out, ck, AVAILABLE_NOW))
    run(jobs.apply_changelog(jobs.read_stream(spark, feed_out, "seq long, op string, user_name string, cnt long"),
                             f"{scratch_dir}/applied", f"{scratch_dir}/ck3", trigger=AVAILABLE_NOW))
    got = jobs.read_changelog_table(spark, f"{scratch_dir}/applied").where("user_name <> 'closer'")
    totals = per_user.user_click_totals_merge(spark, tables_dir).select("user_name", "cnt")
    assert got.count() == totals.count() and got.exceptAll(totals).count() == 0


def test_sql_over_stream_and_side_outputs(spark, tables_dir, scratch_dir):
    from clickpulse.functions.text import CONTROL_AND_SPACE
    from clickpulse.plans import lateness, routing
    src = split_table(f"{tables_dir}/page_clicks.parquet", f"{scratch_dir}/clicks", "seq", 2)
    stream = jobs.read_stream(spark, src, jobs.CLICK_SCHEMA)
    guest = jobs.sql_over_view(stream, "click_stream", "SELECT seq, btrim(user_name, :ws) AS user_name, url, ts_ms "
                               "FROM click_stream WHERE btrim(user_name, :ws) = :user", user="guest", ws=CONTROL_AND_SPACE)
    assert guest.isStreaming
    run(guest.writeStream.format("parquet").option("path", f"{scratch_dir}/guest")
        .option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start())
    got = spark.read.parquet(f"{scratch_dir}/guest")
    batch = routing.sql_over_click_view(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0

    classes = lateness.late_click_classes(spark, tables_dir)
    jobs.write_route_outputs(classes, "lateness", f"{scratch_dir}/classes")
    too_late = spark.read.parquet(f"{scratch_dir}/classes/lateness=too_late")
    assert too_late.count() == classes.where("lateness = 'too_late'").count()


def test_write_batch_once_skips_a_replayed_batch(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    rows = spark.range(5)
    jobs.write_batch_once(rows, path, 3)
    jobs.write_batch_once(rows, path, 3)  # the same batch delivered again after a restart
    jobs.write_batch_once(spark.range(2), path, 4)
    back = jobs.read_batches(spark, path)
    assert back.count() == 7
    assert sorted((r.batch_id, r.n) for r in back.groupBy("batch_id").agg(F.count("*").alias("n")).collect()) == \
        [(3, 5), (4, 2)]


def test_half_written_batch_is_written_again(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    # What a crash leaves: files of one attempt without the marker of a finished write.
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch_id=0/attempt=broken")
    jobs.write_batch_once(spark.range(10), path, 0)
    assert sorted(r.id for r in jobs.read_batches(spark, path).collect()) == list(range(10))


def test_new_checkpoint_needs_a_new_table(spark, tables_dir, scratch_dir):
    src = split_table(f"{tables_dir}/page_clicks.parquet", f"{scratch_dir}/clicks", "seq", 1)
    stream = jobs.read_stream(spark, src, jobs.CLICK_SCHEMA)
    run(jobs.merge_user_totals(stream, f"{scratch_dir}/totals", f"{scratch_dir}/ck1", AVAILABLE_NOW))
    with pytest.raises(Exception, match="another checkpoint"):
        jobs.merge_user_totals(stream, f"{scratch_dir}/totals", f"{scratch_dir}/ck2", AVAILABLE_NOW).awaitTermination()


def test_snapshot_counts_with_later_batches(spark, scratch_dir):
    table = f"{scratch_dir}/totals"
    for batch_id, n in ((0, 3), (1, 2)):
        jobs.write_batch_once(spark.createDataFrame([("ann", n, batch_id)], "user_name string, cnt long, last_seq long"), table, batch_id)
    jobs.compact_user_totals(spark, table, f"{scratch_dir}/snapshot")
    jobs.write_batch_once(spark.createDataFrame([("ann", 1, 9), ("bob", 1, 8)], "user_name string, cnt long, last_seq long"), table, 2)
    for snapshot in (None, f"{scratch_dir}/snapshot"):
        assert sorted(map(tuple, jobs.read_user_totals(spark, table, snapshot).collect())) == [("ann", 6, 9), ("bob", 1, 8)]


def test_very_large_time_does_not_stop_the_ingest(spark, scratch_dir):
    # Made-up log lines; the first time is valid but has no timestamp.
    lines = spark.createDataFrame([(1, "f", "ann, ./home, 9223372036854775807"), (2, "f", "bob, ./home, 253402300800000"), (3, "f", "x")], jobs.CLICK_LINE_SCHEMA)
    lines.write.parquet(f"{scratch_dir}/lines")
    run(jobs.ingest_click_lines(jobs.read_stream(spark, f"{scratch_dir}/lines", jobs.CLICK_LINE_SCHEMA), f"{scratch_dir}/t", f"{scratch_dir}/q", f"{scratch_dir}/ck", AVAILABLE_NOW))
    valid = {r.line_id: r.ts for r in jobs.read_batches(spark, f"{scratch_dir}/t").selectExpr("line_id", "string(ts) ts").collect()}
    assert valid.keys() == {1, 2} and valid[1] is None and valid[2] is not None
    assert jobs.read_batches(spark, f"{scratch_dir}/q").count() == 1


def test_dedup_keeps_the_smallest_seq_in_any_order(spark, scratch_dir):
    # Made-up clicks; the redelivery with seq 9 arrives before seq 2.
    for i, rows in enumerate([[(9, "ann", "./a", 1000)], [(2, "ann", "./a", 1000), (3, "ann", "./b", 1000)], [(99, "z", "./z", 4_102_444_800_000)]]):
        spark.createDataFrame([(*r, None) for r in rows], jobs.CLICK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/clicks/{i}")
        os.utime(f"{scratch_dir}/clicks/{i}")
    stream = jobs.read_stream(spark, f"{scratch_dir}/clicks/*", jobs.CLICK_SCHEMA, 1)
    run(jobs.dedup_clicks(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger=AVAILABLE_NOW))
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch_dir}/out").where("seq < 99").collect()) == [2, 3]


def _payments(spark, folder, rows, schema):
    """Made-up payments, one file and so one micro-batch each."""
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{folder}/{i:03d}")
        os.utime(next(os.path.join(f"{folder}/{i:03d}", f) for f in os.listdir(f"{folder}/{i:03d}") if f.endswith(".parquet")), (1_000 + i, 1_000 + i))
    return jobs.read_stream(spark, f"{folder}/*", schema, 1)


def test_payment_alert_comes_after_five_seconds_and_once(spark, scratch_dir):
    # Order a has no provider row; clock rows move the watermark. The repeat comes two hours later.
    app = [("a", "app", 10_000), ("clock1", "app", 15_000), ("clock2", "app", 15_002), ("a", "app", 7_210_000), ("clock3", "app", 9_000_000)]
    provider = [("clock1", "card", "success", ts) for _, _, ts in app]
    alerts = []
    for known in (2, 3, 5):
        folder = f"{scratch_dir}/{known}"
        run(jobs.reconcile_payments(_payments(spark, f"{folder}/app", app[:known], jobs.APP_PAYMENT_SCHEMA), _payments(spark, f"{folder}/provider", provider[:known], jobs.PROVIDER_PAYMENT_SCHEMA),
                                    f"{folder}/matched", f"{folder}/alerts", f"{folder}/ck", delay="0 seconds", trigger=AVAILABLE_NOW))
        alerts.append([r.app_ts_ms for r in jobs.read_batches(spark, f"{folder}/alerts").where("order_id = 'a'").collect()])
    assert alerts == [[], [10_000], [10_000]]


def test_compaction_counts_a_batch_that_lands_meanwhile_once(spark, scratch_dir, monkeypatch):
    table, schema = f"{scratch_dir}/totals", "user_name string, cnt long, last_seq long"
    jobs.write_batch_once(spark.createDataFrame([("ann", 5, 1)], schema), table, 0)
    read = jobs.read_batches

    def read_then_land(spark, path):
        rows = read(spark, path)
        jobs.write_batch_once(spark.createDataFrame([("ann", 1, 2)], schema), table, 1)
        return rows

    monkeypatch.setattr(jobs, "read_batches", read_then_land)
    jobs.compact_user_totals(spark, table, f"{scratch_dir}/snapshot")
    monkeypatch.undo()
    assert [r.cnt for r in jobs.read_user_totals(spark, table, f"{scratch_dir}/snapshot").collect()] == [6]


def test_table_of_a_feed_with_only_invalid_lines_is_empty(spark, scratch_dir):
    spark.createDataFrame([(1, "f", "no click")], jobs.CLICK_LINE_SCHEMA).write.parquet(f"{scratch_dir}/lines")  # made up
    run(jobs.ingest_click_lines(jobs.read_stream(spark, f"{scratch_dir}/lines", jobs.CLICK_LINE_SCHEMA), f"{scratch_dir}/t", f"{scratch_dir}/q", f"{scratch_dir}/ck", AVAILABLE_NOW))
    valid = jobs.read_batches(spark, f"{scratch_dir}/t")
    assert valid.count() == 0 and {"line_id", "user_name", "ts_ms", "date", "batch_id"} <= set(valid.columns)
