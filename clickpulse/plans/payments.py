"""Reconciliation of the shop app's payment log with the payment provider's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import trim_ws
from clickpulse.operators import joins
from clickpulse.operators.clean import floor_to
from clickpulse.operators.windows import HOUR_MS
from clickpulse.plans.common import CLEAN_CLICKS_CTE, clicks, sql_floor, sql_trim, sql_ts
from clickpulse.sources import tables

TOLERANCE_MS = 5000


def first_payment_per_order(df: DataFrame, prefix: str, with_status: bool) -> DataFrame:
    """One row per order id: the earliest, ties to the smallest channel, then status
    with nulls last. A min over a struct aggregates partially before the shuffle."""
    parts = [F.col("ts_ms"), F.col("channel")]
    if with_status:
        parts += [F.col("status").isNull().alias("status_missing"), F.col("status")]
    g = df.groupBy("order_id").agg(F.min(F.struct(*parts)).alias("_m"))
    cols = [F.col("_m.channel").alias(f"{prefix}_channel")]
    if with_status:
        cols.append(F.col("_m.status").alias(f"{prefix}_status"))
    return g.select("order_id", *cols, F.col("_m.ts_ms").alias(f"{prefix}_ts_ms"))


def payment_reconciliation(spark: SparkSession, base_dir: str, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """App and provider payments matched by order id within 5 s; unmatched ones reported."""
    app = first_payment_per_order(tables.app_payments(spark, base_dir, "order_id", "channel", "ts_ms"),
                                  "app", with_status=False)
    prov = first_payment_per_order(
        tables.provider_payments(spark, base_dir, "order_id", "channel", "status", "ts_ms"),
        "provider", with_status=True)
    return joins.reconcile(app, prov, "order_id", tolerance_ms).select(
        "order_id", "outcome", "app_channel", "app_ts_ms", "provider_channel", "provider_status", "provider_ts_ms")


PAYMENT_RECONCILIATION_SQL = """
WITH a AS (SELECT order_id, channel, ts_ms FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, channel) AS r FROM app_payments)
           WHERE r = 1),
p AS (SELECT order_id, channel, status, ts_ms FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, channel, status NULLS LAST) AS r
        FROM provider_payments) WHERE r = 1),
j AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, a.channel AS ac, a.ts_ms AS a_ts,
             p.channel AS pc, p.status AS ps, p.ts_ms AS p_ts
      FROM a FULL OUTER JOIN p ON a.order_id = p.order_id)
SELECT order_id, 'matched' AS outcome, ac AS app_channel, a_ts AS app_ts_ms, pc AS provider_channel,
       ps AS provider_status, p_ts AS provider_ts_ms
FROM j WHERE a_ts IS NOT NULL AND p_ts IS NOT NULL AND abs(a_ts - p_ts) <= 5000
UNION ALL
SELECT order_id, 'provider_missing', ac, a_ts, NULL, NULL, NULL FROM j
WHERE a_ts IS NOT NULL AND (p_ts IS NULL OR abs(a_ts - p_ts) > 5000)
UNION ALL
SELECT order_id, 'app_missing', NULL, NULL, pc, ps, p_ts FROM j
WHERE p_ts IS NOT NULL AND (a_ts IS NULL OR abs(a_ts - p_ts) > 5000)
"""


def reconciliation_hourly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and outcome, the number of reconciliation rows; a row's time is its app
    time, else its provider time."""
    r = payment_reconciliation(spark, base_dir).withColumn("_t", F.coalesce("app_ts_ms", "provider_ts_ms"))
    return (r.groupBy(floor_to("_t", HOUR_MS).alias("_h"), "outcome").agg(F.count(F.lit(1)).alias("n"))
            .select(F.timestamp_millis("_h").alias("window_start"), "outcome", "n"))


PERCENTILES = (5, 50, 90, 95, 99)


def reconciliation_gap_percentiles(spark: SparkSession, base_dir: str, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Per hour of app time, percentiles of provider minus app time over all orders in both logs.

    Gaps beyond the tolerance take part, as they show whether it fits. A percentile is
    always a gap that occurs.
    """
    app, provider = (log.groupBy("order_id").agg(F.min("ts_ms").alias(name)) for name, log in (
        ("app_ms", tables.app_payments(spark, base_dir, "order_id", "ts_ms")), ("provider_ms", tables.provider_payments(spark, base_dir, "order_id", "ts_ms"))))
    gaps = app.join(provider, "order_id").select(floor_to("app_ms", HOUR_MS).alias("_h"), (F.col("provider_ms") - F.col("app_ms")).alias("gap"))
    return gaps.groupBy("_h").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.abs("gap") <= tolerance_ms).alias(f"within_{tolerance_ms // 1000}s"),
        *[F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY gap)").cast("long").alias(f"p{p:02}_ms") for p in PERCENTILES],
    ).withColumn("_h", F.timestamp_millis("_h")).withColumnRenamed("_h", "window_start")


RECONCILIATION_GAP_PERCENTILES_SQL = f"""
WITH a AS (SELECT order_id, min(ts_ms) AS t FROM app_payments GROUP BY 1),
p AS (SELECT order_id, min(ts_ms) AS t FROM provider_payments GROUP BY 1),
g AS (SELECT {sql_floor('a.t', 3600000)} AS h, p.t - a.t AS gap FROM a JOIN p USING (order_id))
SELECT {sql_ts('h')} AS window_start, count(*) AS payments, count(*) FILTER (WHERE abs(gap) <= 5000) AS within_5s,
       {', '.join(f'quantile_disc(gap, {p / 100}) AS p{p:02}_ms' for p in PERCENTILES)}
FROM g GROUP BY h
"""


RECONCILIATION_HOURLY_SUMMARY_SQL = f"""
WITH r AS ({PAYMENT_RECONCILIATION_SQL})
SELECT {sql_ts(sql_floor('coalesce(app_ts_ms, provider_ts_ms)', 3600000))} AS window_start, outcome,
       count(*) AS n
FROM r GROUP BY 1, 2
"""


def order_settlement_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order id of the shop's orders and both payment logs, and whether to ship it, to chase it or to refund it.

    ``state`` is ``settled``, ``unconfirmed`` (payments, none successful), ``unpaid`` or ``no_order``. One
    aggregate over all three tables takes the place of joins. To put aside what needs
    attention, give the rows to :func:`clickpulse.streaming.jobs.write_route_outputs` by ``state``.
    """
    success = F.coalesce(F.lower(trim_ws("status")) == "success", F.lit(False))
    orders = tables.shop_orders(spark, base_dir, "order_id", F.struct("user_name", "ts_ms").alias("placed"))
    app = tables.app_payments(spark, base_dir, "order_id", F.lit("app").alias("log"))
    provider = tables.provider_payments(spark, base_dir, "order_id", F.lit("provider").alias("log"), F.when(success, F.col("ts_ms")).alias("confirmed"))
    found = orders.unionByName(app, allowMissingColumns=True).unionByName(provider, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("placed").alias("placed"), F.count_if(F.col("log") == "app").alias("app_rows"), F.count_if(F.col("log") == "provider").alias("provider_rows"),
        F.min("confirmed").alias("confirmed_ts_ms"))
    state = (F.when(F.col("placed").isNull(), "no_order").when(F.col("confirmed_ts_ms").isNotNull(), "settled")
             .when(F.col("app_rows") + F.col("provider_rows") > 0, "unconfirmed").otherwise("unpaid"))
    return found.select("order_id", "placed.user_name", F.col("placed.ts_ms").alias("order_ts_ms"), "app_rows", "provider_rows", "confirmed_ts_ms", state.alias("state"))


ORDER_SETTLEMENT_STATUS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, user_name, ts_ms FROM shop_orders),
a AS (SELECT order_id, count(*) AS n FROM app_payments GROUP BY 1),
p AS (SELECT order_id, count(*) AS n, min(ts_ms) FILTER (WHERE lower({sql_trim('status')}) = 'success') AS ok FROM provider_payments GROUP BY 1),
i AS (SELECT order_id FROM o UNION SELECT order_id FROM a UNION SELECT order_id FROM p)
SELECT order_id, user_name, o.ts_ms AS order_ts_ms, coalesce(a.n, 0) AS app_rows, coalesce(p.n, 0) AS provider_rows, ok AS confirmed_ts_ms,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN ok IS NOT NULL THEN 'settled'
            WHEN a.n > 0 OR p.n > 0 THEN 'unconfirmed' ELSE 'unpaid' END AS state
FROM i LEFT JOIN o USING (order_id) LEFT JOIN a USING (order_id) LEFT JOIN p USING (order_id)
"""


OUTAGE_WINDOW_MS = 300_000


def successful_payments(provider: DataFrame, size_ms: int = OUTAGE_WINDOW_MS) -> DataFrame:
    """Confirmed payments per window: start_ms, payments."""
    return provider.where(F.lower(trim_ws("status")) == "success").groupBy(floor_to("ts_ms", size_ms).alias("start_ms")).agg(F.count("*").alias("payments"))


def placed_orders(orders: DataFrame, size_ms: int = OUTAGE_WINDOW_MS) -> DataFrame:
    """Each order with its window: start_ms, order_id."""
    return orders.select(floor_to("ts_ms", size_ms).alias("start_ms"), "order_id").distinct()


def user_visits(clean: DataFrame, size_ms: int = OUTAGE_WINDOW_MS) -> DataFrame:
    """Clicks per window and user: start_ms, user_name, cnt."""
    return clean.groupBy(floor_to("ts_ms", size_ms).alias("start_ms"), "user_name").agg(F.count("*").alias("cnt"))


def shop_outage_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, visitors, orders and payments per 5 minutes beside their mean over the 15 minutes before.

    A standstill shows as rows of zeros, not as missing rows; :func:`standstills` picks them out.
    """
    return side_by_side(user_visits(clicks(spark, base_dir, with_ts=False)), placed_orders(tables.shop_orders(spark, base_dir, "order_id", "ts_ms")),
                        successful_payments(tables.provider_payments(spark, base_dir, "status", "ts_ms")))


def side_by_side(visits: DataFrame, orders: DataFrame, payments: DataFrame, size_ms: int = OUTAGE_WINDOW_MS, before: int = 3) -> DataFrame:
    """The report of :func:`shop_outage_watch` from the partial results above.

    Those of several micro-batches may be given together: counts of one key add up, and repeated orders count once.
    """
    per_user = visits.groupBy("start_ms", "user_name").agg(F.sum("cnt").alias("cnt"))
    counts = [per_user.groupBy("start_ms").agg(F.sum("cnt").alias("clicks"), F.count("*").alias("visitors")),
              orders.select("start_ms", "order_id").distinct().groupBy("start_ms").agg(F.count("*").alias("orders")), payments.select("start_ms", "payments")]
    both = counts[0].unionByName(counts[1], allowMissingColumns=True).unionByName(counts[2], allowMissingColumns=True)
    # each window also counts for the windows that look back at it
    seen = both.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(before)))).withColumn("at", F.col("start_ms") + F.col("later") * size_ms)
    zero = F.lit(0).cast("long")
    now = [F.coalesce(F.sum(F.when(F.col("later") == 0, F.col(c))), zero).alias(c) for c in ("clicks", "visitors", "orders", "payments")]
    earlier = [(F.coalesce(F.sum(F.when(F.col("later") > 0, F.col(c))), zero) / before).alias(f"{c}_before") for c in ("clicks", "orders", "payments")]
    return seen.groupBy("at").agg(*now, *earlier).withColumn("at", F.timestamp_millis("at")).withColumnRenamed("at", "window_start")


def standstills(watch: DataFrame) -> DataFrame:
    """Windows without clicks, orders or payments where there were some shortly before."""
    return watch.where(" OR ".join(f"({c} = 0 AND {c}_before > 0)" for c in ("clicks", "orders", "payments")))


SHOP_OUTAGE_WATCH_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
c AS (SELECT {sql_floor('ts_ms', 300000)} AS s, count(*) AS clicks, count(DISTINCT user_name) AS visitors FROM clicks GROUP BY 1),
o AS (SELECT {sql_floor('ts_ms', 300000)} AS s, count(DISTINCT order_id) AS orders FROM shop_orders GROUP BY 1),
p AS (SELECT {sql_floor('ts_ms', 300000)} AS s, count(*) AS payments FROM provider_payments WHERE lower({sql_trim('status')}) = 'success' GROUP BY 1),
w AS (SELECT DISTINCT s + k * 300000 AS s FROM (SELECT s FROM c UNION SELECT s FROM o UNION SELECT s FROM p), range(0, 4) t(k)),
f AS (SELECT s, coalesce(clicks, 0) AS clicks, coalesce(visitors, 0) AS visitors, coalesce(orders, 0) AS orders, coalesce(payments, 0) AS payments
      FROM w LEFT JOIN c USING (s) LEFT JOIN o USING (s) LEFT JOIN p USING (s))
SELECT {sql_ts('s')} AS window_start, clicks, visitors, orders, payments, coalesce(sum(clicks) OVER b, 0) / 3 AS clicks_before,
       coalesce(sum(orders) OVER b, 0) / 3 AS orders_before, coalesce(sum(payments) OVER b, 0) / 3 AS payments_before
FROM f WINDOW b AS (ORDER BY s RANGE BETWEEN 900000 PRECEDING AND 300000 PRECEDING)
"""
