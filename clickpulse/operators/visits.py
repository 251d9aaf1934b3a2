"""What users do one after another: visits, next pages, ways to an order, steps to a purchase.

A user with a huge share of all rows is spread over tasks by time, here or by the scans of
:mod:`clickpulse.operators.scan`. Rows of a user count in order of ``ts_ms``, then ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clickpulse.operators import scan

#: A visit ends when its user does nothing for longer than this.
GAP_MS = 1_800_000


def _cuts(df: DataFrame, keys: list[str], rows_per_bucket: int) -> dict:
    width, rows, most = scan.bucket_stats(df, "ts_ms", rows_per_bucket, keys=keys)
    return {"width": width, "hot_rows": rows_per_bucket, "rows": rows, "max_key_rows": most}


def _busy_apart(rows: DataFrame, users: list[Row]) -> DataFrame:
    """Tell the rows of the busy ``users`` apart: ``busy`` is true in them, else null.

    Only these rows then need the longer way over stretches of time.
    """
    busy = rows.sparkSession.createDataFrame(users, rows.select("user_name").schema)
    return rows.join(F.broadcast(busy.withColumn("busy", F.lit(True))), "user_name", "left")


def _with_orders(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Clicks and orders as one table of events; ``seq`` and ``url`` of orders are null."""
    return clicks.select("user_name", "ts_ms", F.lit(False).alias("is_order"), "seq", "url").unionByName(
        orders.select("user_name", "ts_ms", F.lit(True).alias("is_order")), allowMissingColumns=True)


def first_and_last(*payload: str) -> tuple[Column, Column]:
    """Aggregates: ``payload`` of the first and of the last click; null without clicks."""
    click = F.when(F.col("seq").isNotNull(), F.struct("ts_ms", "seq", *payload))
    return F.min(click), F.max(click)


def sessions(clicks: DataFrame, orders: DataFrame, gap_ms: int = GAP_MS, rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Visits: a user's clicks with no gap longer than ``gap_ms``, and the orders made meanwhile or up to ``gap_ms`` later.

    ``orders`` has one row per order. An order belongs to the visit of the last click before it.
    """
    events = _with_orders(clicks, orders)
    _, n, users = scan.bucket_stats(events, "ts_ms", rows_per_bucket, keys=["user_name"], list_hot=True)
    marked = _busy_apart(events, users) if users else events
    others = marked.where("busy IS NULL") if users else events
    visits = _visits(_placed_in_order(others.repartition(scan.tasks_for(n), "user_name"), gap_ms))
    return visits.unionByName(_visits(_placed_by_slot(marked.where("busy"), gap_ms))) if users else visits


def _placed_in_order(events: DataFrame, gap_ms: int) -> DataFrame:
    """Add ``start_ts_ms``, the first click of the visit, by going through each user's events; orders outside of visits are left out."""
    w = Window.partitionBy("user_name").orderBy("ts_ms", "is_order", "seq")
    clicked = F.when(~F.col("is_order"), F.col("ts_ms"))
    timed = events.withColumn("before_ms", F.max(clicked).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    timed = timed.withColumn("apart", F.coalesce(F.col("ts_ms") - F.col("before_ms") > gap_ms, F.lit(True)))
    return timed.withColumn("start_ts_ms", F.max(F.when(F.col("apart"), clicked)).over(w.rowsBetween(Window.unboundedPreceding, 0))).where("NOT (is_order AND apart)")


def _placed_by_slot(events: DataFrame, gap_ms: int) -> DataFrame:
    """The same without bringing the events of a user together.

    Clicks in one slot of ``gap_ms`` are never apart, so the first and last click of each slot tell where visits begin.
    """
    slotted = events.withColumn("slot", F.floor(F.col("ts_ms") / (gap_ms + 1)))
    clicked = F.when(~F.col("is_order"), F.col("ts_ms"))
    slots = slotted.groupBy("user_name", "slot").agg(F.min(clicked).alias("first_ms"), F.max(clicked).alias("last_ms"))
    w = Window.partitionBy("user_name").orderBy("slot")
    before, upto = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, 0)
    slots = slots.withColumn("before_ms", F.max("last_ms").over(before))
    opened = F.when(F.coalesce(F.col("first_ms") - F.col("before_ms") > gap_ms, F.lit(True)), F.col("first_ms"))
    slots = slots.select("user_name", "slot", "first_ms", "before_ms", F.max(opened).over(upto).alias("slot_start"), F.max(opened).over(before).alias("start_before"))
    # an order before the first click of its slot can only belong to the visit before that
    start = (F.when(F.col("ts_ms") >= F.col("first_ms"), F.col("slot_start"))
             .when(F.col("ts_ms") - F.col("before_ms") <= gap_ms, F.col("start_before")))
    return slotted.join(slots, ["user_name", "slot"]).withColumn("start_ts_ms", start).where("start_ts_ms IS NOT NULL")


def _visits(placed: DataFrame) -> DataFrame:
    first, last = first_and_last("url")
    visits = placed.groupBy("user_name", "start_ts_ms").agg(
        F.count_if(~F.col("is_order")).alias("clicks"), F.count_distinct("url").alias("urls"), first.alias("first"), last.alias("last"), F.count_if("is_order").alias("orders"))
    return visits.select("user_name", "start_ts_ms", F.col("last.ts_ms").alias("end_ts_ms"), "clicks", "urls",
                         F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"), "orders")


def journeys(clicks: DataFrame, orders: DataFrame, rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per order, the user's clicks since their order before it; orders of one instant share theirs.

    ``orders`` has one row per order. Each click leads to the next order, found by a scan back in time.
    """
    events = _with_orders(clicks, orders)
    back = events.withColumn("back_ms", -F.col("ts_ms")).withColumn("is_click", ~F.col("is_order"))
    bought = F.when(F.col("is_order"), F.col("ts_ms"))
    led = scan.running(back, ["user_name"], ["back_ms", "is_click"], {"order_ts_ms": ("min", bought)}, **_cuts(events, ["user_name"], rows_per_bucket))
    first, last = first_and_last("url")
    ways = led.where("is_click AND order_ts_ms IS NOT NULL").groupBy("user_name", "order_ts_ms").agg(
        F.count("*").alias("clicks"), F.count_distinct("url").alias("urls"), first.alias("first"), last.alias("last"))
    return orders.withColumnRenamed("ts_ms", "order_ts_ms").join(ways, ["user_name", "order_ts_ms"], "left").select(
        "order_id", "user_name", "order_ts_ms", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("clicks", "urls")),
        F.col("first.url").alias("first_url"), F.col("first.ts_ms").alias("first_ts_ms"), F.col("last.url").alias("last_url"), F.col("last.ts_ms").alias("last_ts_ms"))


def with_next(rows: DataFrame, value: str, within_ms: int = GAP_MS, rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET, once: bool = False) -> DataFrame:
    """Add ``next``: ``value`` of the user's next row if that comes at most ``within_ms`` later, else null.

    With ``once``, rows equal in user, ``value`` and time are first made one, with the smallest ``seq``; other columns are left out.
    They meet where the user's rows are put in order, so that rows move once.
    """
    width, n, users = scan.bucket_stats(rows, "ts_ms", rows_per_bucket, keys=["user_name"], list_hot=True)
    # stretches differ more in size than users do, so their tasks are planned for half the rows
    tasks = scan.tasks_for(2 * n if users else n) if once else None
    if users:
        # only busy users have stretches; none is longer than within_ms, so that a stray time doesn't leave a user in one
        stretch = ["user_name", "stretch"]
        cut = _busy_apart(rows, users).withColumn("stretch", F.when(F.col("busy"), F.floor(F.col("ts_ms") / max(1, min(width, within_ms)))))
        # the last row of a stretch is followed by the first of the user's next one
        firsts = cut.where("busy").groupBy(*stretch).agg(F.min(F.struct("ts_ms", "seq", value)).alias("first"))
        later = F.lead("first").over(Window.partitionBy("user_name").orderBy("stretch"))
        linked = _with_after(cut.drop("busy"), stretch, value, tasks).join(firsts.select(*stretch, later.alias("later")), stretch, "left")
        after = F.coalesce("after", F.when(F.col("later").isNotNull(), F.struct("later.ts_ms", f"later.{value}")))
        found = linked.withColumn("after", after).drop("stretch", "later")
    else:
        found = _with_after(rows, ["user_name"], value, tasks)
    return found.withColumn("next", F.when(F.col("after.ts_ms") - F.col("ts_ms") <= within_ms, F.col(f"after.{value}"))).drop("after")


def _with_after(rows: DataFrame, keys: list[str], value: str, once_in: int | None) -> DataFrame:
    """Add ``after``: time and ``value`` of the next row with the same ``keys``. Equal rows are first made one, in ``once_in`` tasks, if given."""
    if once_in:
        rows = rows.select(*keys, value, "ts_ms", "seq").repartition(once_in, *keys).groupBy(*keys, value, "ts_ms").agg(F.min("seq").alias("seq"))
    return rows.withColumn("after", F.lead(F.struct("ts_ms", value)).over(Window.partitionBy(*keys).orderBy("ts_ms", "seq")))


def steps_reached(actions: DataFrame, keys: list[str], steps: Sequence[str], rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per ``keys``, how many of ``steps`` (values of ``action``) were taken in this order, with anything between them.

    Keys without the first step are left out.
    """
    taken = actions.where(F.col("action").isin(*steps)).withColumn("reached", F.when(F.col("action") == steps[0], 1))
    cuts = _cuts(taken, keys, rows_per_bucket)
    for n, step in enumerate(steps[1:], start=2):
        # a step counts after one that counted for the step before
        taken = scan.running(taken, keys, ["ts_ms", "seq"], {"before": ("max", F.when(F.col("reached") == n - 1, 1))}, inclusive=False, **cuts)
        taken = taken.withColumn("reached", F.when((F.col("action") == step) & F.col("before").isNotNull(), n).otherwise(F.col("reached"))).drop("before")
    return taken.groupBy(*keys).agg(F.max("reached").alias("reached")).where("reached IS NOT NULL")


def abandoned_carts(actions: DataFrame, wait_ms: int = GAP_MS, rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cart actions that no further ``cart`` or ``buy`` of the user follows within ``wait_ms``.

    ``items`` counts the cart actions since the user's last purchase.
    """
    moves = actions.where("action IN ('cart', 'buy')")
    cuts, order = _cuts(moves, ["user_name"], rows_per_bucket), ["ts_ms", "seq"]
    counted = scan.running(moves, ["user_name"], order, {"carts": ("sum", F.when(F.col("action") == "cart", 1).otherwise(0).cast("long"))}, **cuts)
    settled = scan.running(counted, ["user_name"], order, {"bought": ("max", F.when(F.col("action") == "buy", F.col("carts")))}, **cuts)
    left = with_next(settled, "action", wait_ms, rows_per_bucket).where("action = 'cart' AND next IS NULL")
    return left.select("seq", "user_name", F.col("ts_ms").alias("cart_ts_ms"), (F.col("ts_ms") + wait_ms).alias("remind_ts_ms"),
                       (F.col("carts") - F.coalesce("bought", F.lit(0))).alias("items"))
