"""Visits, carts and settlements: odd values, live forms and what is written."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.operators import visits as operators
from clickpulse.plans import feeds, payments, visits
from clickpulse.sources import tables
from clickpulse.streaming import jobs, keyed, late
from conftest import assert_same_rows, data_root
from test_live import clicks_dir, in_two_runs, same, tables_dir
from test_streaming import AVAILABLE_NOW, run, split_table

ORDER_SCHEMA = "order_id string, user_name string, ts_ms long"


@pytest.mark.parametrize("query, term", [
    ("Red+Shoes", "red shoes"), ("a%20%20b&page=2", "a b"), ("", ""), ("+", ""), ("caf%C3%A9", "caf\u00e9"), ("%E2%82%AC", "\u20ac"),
    ("50%", "50%"), ("a+%zz", "a+%zz"), ("%+1", "%+1"), ("A%C3", "a%c3"), ("%EF%BF%BD", "\ufffd"), ("%E2%EF%BF%BD%82", "%e2%ef%bf%bd%82"), ("x%26y", "x&y")])
def test_search_terms_are_decoded_or_left_alone(spark, query, term):
    url = spark.createDataFrame([(f"./Search?q={query}",)], "url string")
    assert url.select(visits.search_term(F.col("url"))).first()[0] == term


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    half_hour = 1_800_000  # the rows below are made up
    clicks = spark.createDataFrame([(1, "ann", "./a", 0), (2, "ann", "./b", half_hour), (3, "ann", "./c", 2 * half_hour + 1)], "seq long, user_name string, url string, ts_ms long")
    orders = spark.createDataFrame([("o1", "ann", -1), ("o2", "ann", half_hour), ("o3", "ann", 2 * half_hour), ("o4", "ann", 3 * half_hour + 2), ("o5", "bob", 5)], ORDER_SCHEMA)
    found = sorted((r.start_ts_ms, r.end_ts_ms, r.clicks, r.exit_url, r.orders) for r in operators.sessions(clicks, orders).collect())
    assert found == [(0, half_hour, 2, "./b", 2), (2 * half_hour + 1, 2 * half_hour + 1, 1, "./c", 0)]


def test_operators_on_empty_tables(spark):
    clicks = spark.createDataFrame([], "seq long, user_name string, url string, ts_ms long")
    orders, actions = spark.createDataFrame([], ORDER_SCHEMA), spark.createDataFrame([], jobs.ACTION_SCHEMA)
    for empty in (operators.sessions(clicks, orders), operators.journeys(clicks, orders), operators.with_next(clicks, "url"), operators.abandoned_carts(actions),
                  operators.steps_reached(actions, ["user_name"], visits.STEPS)):
        assert empty.count() == 0


def _actions(tables_dir, folder):
    """The actions in files, and a made-up one far after them that lets the watermark pass all others."""
    schema = pq.read_schema(f"{tables_dir}/user_actions.parquet")
    closer = {"seq": [10**15], "user_name": ["closer"], "action": ["buy"], "ts_ms": [4_102_444_800_000]}
    return split_table(f"{tables_dir}/user_actions.parquet", folder, "seq", 3, pa.table({f.name: closer[f.name] for f in schema}))


def test_live_cart_reminders(spark, tables_dir, scratch_dir):
    folder = _actions(tables_dir, f"{scratch_dir}/actions")
    for _ in range(2):  # the second run goes on from the checkpoint and must repeat nothing
        run(keyed.cart_reminders(jobs.read_stream(spark, folder, jobs.ACTION_SCHEMA, 1), f"{scratch_dir}/out", f"{scratch_dir}/ck", delay="12 hours", trigger=AVAILABLE_NOW))
    same(spark.read.parquet(f"{scratch_dir}/out"), visits.abandoned_carts(spark, tables_dir))


def test_reminder_comes_as_soon_as_its_time_has_passed(spark, scratch_dir):
    # Made-up actions: bob's tell that half an hour has passed since ann's.
    for i, action in enumerate([(1, "ann", "Cart ", 5_000), (2, "bob", "buy", 1_805_000), (3, "bob", "buy", 1_806_000)]):
        spark.createDataFrame([action], jobs.ACTION_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/actions/{i}")
        run(keyed.cart_reminders(jobs.read_stream(spark, f"{scratch_dir}/actions/*", jobs.ACTION_SCHEMA), f"{scratch_dir}/out", f"{scratch_dir}/ck", delay="0 seconds", trigger=AVAILABLE_NOW))
        reminders = [tuple(r) for r in spark.read.schema("seq long, remind_ts_ms long").parquet(f"{scratch_dir}/out").collect()]
        assert reminders == ([(1, 1_805_000)] if i == 2 else [])


def test_returning_visitors_and_journeys_are_right_after_late_clicks(spark, tables_dir, clicks_dir, scratch_dir):
    days, clicks, orders = (f"{scratch_dir}/{t}" for t in ("days", "clicks", "orders"))
    in_two_runs(spark, clicks_dir, scratch_dir, lambda stream: late.keep_partials(stream, visits.user_days, days, f"{scratch_dir}/ck1", AVAILABLE_NOW))
    same(visits.retention(jobs.read_batches(spark, days)).where("first_day < '2090-01-01'"), visits.visitor_retention(spark, tables_dir))
    in_two_runs(spark, clicks_dir, scratch_dir, lambda stream: late.keep_partials(stream, lambda rows: rows.drop("ingest_ts"), clicks, f"{scratch_dir}/ck2", AVAILABLE_NOW))
    feed = jobs.read_stream(spark, split_table(f"{tables_dir}/shop_orders.parquet", f"{scratch_dir}/feed", "ts_ms", 2), ORDER_SCHEMA, 1)
    run(late.keep_partials_of(feed, lambda rows: rows, orders, f"{scratch_dir}/ck3", AVAILABLE_NOW))
    live = operators.journeys(jobs.read_batches(spark, clicks), jobs.read_batches(spark, orders).dropDuplicates(["order_id"]))
    assert_same_rows(live.toPandas(), visits.order_journeys(spark, tables_dir).toPandas())


def test_live_outage_watch(spark, tables_dir, clicks_dir, scratch_dir):
    seen, placed, paid = (f"{scratch_dir}/{t}" for t in ("seen", "placed", "paid"))
    in_two_runs(spark, clicks_dir, scratch_dir, lambda stream: late.keep_partials(stream, payments.user_visits, seen, f"{scratch_dir}/ck1", AVAILABLE_NOW))
    for table, schema, partial, path in (("shop_orders", ORDER_SCHEMA, payments.placed_orders, placed),
                                         ("provider_payments", jobs.PROVIDER_PAYMENT_SCHEMA, payments.successful_payments, paid)):
        feed = jobs.read_stream(spark, split_table(f"{tables_dir}/{table}.parquet", f"{scratch_dir}/{table}", "ts_ms", 2), schema, 1)
        run(late.keep_partials_of(feed, partial, path, f"{path}-ck", AVAILABLE_NOW))
    live = payments.side_by_side(*(jobs.read_batches(spark, path) for path in (seen, placed, paid))).where("window_start < '2090-01-01'")
    same(live, payments.shop_outage_watch(spark, tables_dir))


def test_standstills_are_zeros_after_traffic(spark):
    start = 300_000 * 100  # the counts below are made up
    seen = spark.createDataFrame([(start, "ann", 6), (start + 300_000, "ann", 3)], "start_ms long, user_name string, cnt long")
    placed = spark.createDataFrame([(start, "o1"), (start, "o1")], "start_ms long, order_id string")
    paid = spark.createDataFrame([], "start_ms long, payments long")
    watch = payments.side_by_side(seen, placed, paid).withColumn("n", (F.unix_millis("window_start") - start) / 300_000).persist()
    assert sorted((r.n, r.clicks, r.orders, r.clicks_before) for r in watch.collect()) == [(0, 6, 1, 0), (1, 3, 0, 2), (2, 0, 0, 3), (3, 0, 0, 3), (4, 0, 0, 1)]
    assert sorted(r.n for r in payments.standstills(watch).collect()) == [1, 2, 3, 4]


def test_clean_clicks_are_loaded_once_and_lose_no_row(spark, scratch_dir):
    tables_dir = os.path.join(data_root(), "sf0.001")
    table, quarantine = f"{scratch_dir}/clicks", f"{scratch_dir}/rejected"
    for _ in range(2):
        feeds.load_clean_clicks(spark, tables_dir, table, quarantine, load_id=7)
    loaded, rejected = jobs.read_batches(spark, table), jobs.read_batches(spark, quarantine)
    same(loaded, feeds.clean_click_table(spark, tables_dir))
    same(rejected, feeds.rejected_clicks(spark, tables_dir))
    log, feed = loaded.agg(F.sum("log_rows"), F.sum("feed_rows")).first()
    assert log + rejected.where("feed = 'log'").count() == tables.page_clicks(spark, tables_dir).count()
    assert feed + rejected.where("feed = 'feed'").count() == tables.click_lines(spark, tables_dir).count()
    assert "date" in loaded.columns and [r[0] for r in loaded.select("batch_id").distinct().collect()] == [7]


def test_orders_that_need_attention_are_put_aside(spark, scratch_dir):
    status = payments.order_settlement_status(spark, os.path.join(data_root(), "sf0.001"))
    jobs.write_route_outputs(status, "state", f"{scratch_dir}/out")
    same(spark.read.parquet(f"{scratch_dir}/out").where("state <> 'settled'"), status.where("state <> 'settled'"))
