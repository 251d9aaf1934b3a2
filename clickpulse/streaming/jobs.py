"""Streaming jobs over click, payment and action streams.

Every job takes streaming DataFrames (from :func:`read_stream` or a message topic) and
output and checkpoint folders chosen by the caller, and returns the started queries.
Checkpoints make each job resume after a stop without writing a row twice: file sinks
commit through their own log, and ``foreachBatch`` writers store each batch id once,
so a replayed batch is skipped and a half-written one is written again. No writer deletes
anything.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from clickpulse.functions.text import trim_ws
from clickpulse.operators import joins, words
from clickpulse.operators.clean import clean_clicks, with_event_time
from clickpulse.sinks import markers
from clickpulse.sources.click_lines import parse_click_lines

CLICK_SCHEMA = "seq long, user_name string, url string, ts_ms long, ingest_ts timestamp"
CLICK_LINE_SCHEMA = "line_id long, file_name string, line string"
WORD_LINE_SCHEMA = "line_id long, line string"
ACTION_SCHEMA = "seq long, user_name string, action string, ts_ms long"
APP_PAYMENT_SCHEMA = "order_id string, channel string, ts_ms long"
#: Clicks arrive up to eight hours late; with this delay every one of them counts.
ALL_CLICKS_DELAY = "9 hours"
PROVIDER_PAYMENT_SCHEMA = "order_id string, channel string, status string, ts_ms long"


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; new files are picked up in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, mode: str = "append",
           partition_by: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    w = df.writeStream.format(fmt).outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the stream's rows to a Parquet folder."""
    return _start(df, "parquet", path, checkpoint, trigger=trigger)


def start_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch and its id to ``write``."""
    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def write_batch_once(batch: DataFrame, path: str, batch_id: int, checkpoint: str | None = None,
                     partition_by: list[str] | None = None) -> None:
    """Store one micro-batch under ``path``, once, whatever is replayed.

    Each attempt writes a folder of its own, ``batch_id=<n>/attempt=<id>``, which counts once Spark
    has put its ``_SUCCESS`` marker there. A batch with a complete attempt is skipped; what a
    crash left half written is ignored by :func:`read_batches`, and nothing is deleted. With
    ``checkpoint``, a table takes batches from that checkpoint's query only, as batch numbers
    start again in a new one.
    """
    spark = batch.sparkSession
    if checkpoint is not None:
        owner = markers.query_id(spark, checkpoint)
        others = [f for f in markers.matching(spark, f"{path}/_written_by_*") if not f.endswith(owner)]
        if others:
            raise ValueError(f"{path} holds batches of another checkpoint than {checkpoint}; give the new query a new table")
        markers.mark(spark, f"{path}/_written_by_{owner}")
    if not markers.matching(spark, f"{path}/batch_id={batch_id}/attempt=*/_SUCCESS"):
        markers.store(spark, f"{path}/_schema", batch.schema.json())
        writer = batch.write.partitionBy(*partition_by) if partition_by else batch.write
        writer.parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches that :func:`write_batch_once` stored completely, with their ``batch_id``.

    While none of them has rows, the result is empty and has the columns of the first batch.
    """
    done = [f.rsplit("/", 1)[0] for f in markers.matching(spark, f"{path}/batch_id=*/attempt=*/_SUCCESS")]
    if not done:
        raise ValueError(f"no complete batch under {path}")
    if not markers.matching(spark, f"{path}/batch_id=*/attempt=*/[!_]*"):
        schema = StructType.fromJson(json.loads(markers.text(spark, f"{path}/_schema")))
        return spark.createDataFrame([], schema.add("batch_id", "integer"))
    return spark.read.option("basePath", path).parquet(*done).drop("attempt")


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows of one completely stored batch."""
    done = markers.matching(spark, f"{path}/batch_id={batch_id}/attempt=*/_SUCCESS")
    if not done:
        raise ValueError(f"batch {batch_id} is not complete under {path}")
    return spark.read.schema(schema).parquet(done[0].rsplit("/", 1)[0])


def ingest_click_lines(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Validate raw click lines; append valid clicks to a table partitioned by UTC date and
    invalid lines, with their reason, to a quarantine table.

    ``lines`` needs line_id, file_name and line (a topic's offset can serve as line_id).
    One query writes both, so each line it reads is in exactly one of them. Read both with
    :func:`read_batches`. Times outside the years 1 to 9999 have a null date.
    """
    parsed = parse_click_lines(lines)
    date = F.when(F.col("ts").between("0001-01-01", "9999-12-30"), F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.where(F.col("reason").isNull()).select("line_id", "file_name", "user_name", "url", "ts_ms", "ts", date.alias("date"))
        bad = batch.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")
        write_batch_once(valid, table_path, batch_id, checkpoint, ["date"])
        write_batch_once(bad, quarantine_path, batch_id, checkpoint)
        batch.unpersist()

    w = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def click_events(clicks: DataFrame, delay: str = ALL_CLICKS_DELAY) -> DataFrame:
    """Cleaned clicks with ``ts`` as event time under a bounded disorder."""
    return with_event_time(clean_clicks(clicks), "ts_ms", "ts", delay)


def window_counts(clicks: DataFrame, keys: list[str], path: str, checkpoint: str, size: str = "10 seconds",
                  slide: str | None = None, delay: str = ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Append each closed window's counts per key to a Parquet folder; rows behind the
    watermark are dropped."""
    ev = click_events(clicks, delay)
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = ev.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("cnt")).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
    return _start(counts, "parquet", path, checkpoint, trigger=trigger)


def url_counts_dropping_late(clicks: DataFrame, path: str, checkpoint: str, delay: str = "2 seconds",
                             trigger: dict | None = None) -> StreamingQuery:
    """Per-url 10 s window counts from a live stream; late clicks fall behind the watermark."""
    return window_counts(clicks, ["url"], path, checkpoint, "10 seconds", None, delay, trigger)


def dedup_clicks(clicks: DataFrame, path: str, checkpoint: str, delay: str = ALL_CLICKS_DELAY,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write each (user_name, url, ts_ms) once, as the delivery with the smallest seq.

    A click is written when the watermark has passed its time by ``delay``, so that deliveries that
    overtake each other don't matter; ones that come later still are dropped.
    """
    ev = clicks.withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark("ts", delay)
    first = ev.groupBy(F.window("ts", "1 second"), "user_name", "url", "ts_ms").agg(F.min(F.struct("seq", "ingest_ts")).alias("first"))
    return _start(first.select("first.seq", "user_name", "url", "ts_ms", "first.ingest_ts"), "parquet", path, checkpoint, trigger=trigger)


def _match_payments(tolerance_ms: int, remember_ms: int):
    """Per order: keep the earliest payment of each log, and report each once it is certain."""
    def match(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        payments, told = (json.loads(x) for x in state.get) if state.exists else ({}, [])
        for frame in frames:
            for log, ts, channel, status in frame[["log", "ts_ms", "channel", "status"]].itertuples(index=False):
                payment = [ts, channel, status is None, status]
                if log not in told and (log not in payments or payment < payments[log]):
                    payments[log] = payment
        watermark = state.getCurrentWatermarkMs()
        open_logs = [log for log in payments if log not in told]
        together = len(payments) == 2 and key[0] is not None and abs(payments["app"][0] - payments["provider"][0]) <= tolerance_ms
        # a match stands once nothing earlier can come, a lone payment once no partner can
        certain = {log: max(p[0] for p in payments.values()) if together else payments[log][0] + tolerance_ms for log in open_logs}
        due = [log for log in open_logs if certain[log] < watermark]
        rows = []
        for outcome, logs in [("matched", ["app", "provider"])] if together and due else [({"app": "provider_missing", "provider": "app_missing"}[log], [log]) for log in due]:
            (app_ts, app_channel, *_), (ts, channel, _, status) = (payments[log] if log in logs else [None] * 4 for log in ("app", "provider"))
            rows.append((key[0], outcome, app_channel, app_ts, channel, status, ts))
        told += due
        wake = min((certain[log] + 1 for log in open_logs if log not in due), default=max(p[0] for p in payments.values()) + remember_ms)
        if wake <= watermark and len(told) == len(payments):
            state.remove()
        else:
            state.update((json.dumps(payments), json.dumps(told)))
            state.setTimeoutTimestamp(max(wake, watermark + 1))
        yield pd.DataFrame(rows, columns=["order_id", "outcome", "app_channel", "app_ts_ms", "provider_channel", "provider_status", "provider_ts_ms"]).astype({"app_ts_ms": "Int64", "provider_ts_ms": "Int64"})

    return match


def reconcile_payments(app: DataFrame, provider: DataFrame, matched_path: str, alerts_path: str,
                       checkpoint: str, tolerance_ms: int = 5000, delay: str = "5 seconds", remember_ms: int = 7 * 86_400_000,
                       trigger: dict | None = None) -> StreamingQuery:
    """Match app and provider payments by order id within the tolerance.

    Logs may repeat an order; the earliest row of each side counts. A payment without a partner is reported
    once the watermark, ``delay`` behind the newest payments, is past its time by the tolerance, a match
    once it is past both times. The order then stays in state for ``remember_ms``, so that repeats of it are
    not reported again. Matches and alerts go to separate tables, written per batch id so a replay
    after a restart does not repeat an alert.
    """
    def side(log: DataFrame, name: str, status: Column) -> DataFrame:
        timed = log.withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark("ts", delay)
        return timed.select("order_id", "ts", F.lit(name).alias("log"), "ts_ms", "channel", status.alias("status"))

    both = side(app, "app", F.lit(None).cast("string")).union(side(provider, "provider", F.col("status")))
    out = both.groupBy("order_id").applyInPandasWithState(
        _match_payments(tolerance_ms, remember_ms), "order_id string, outcome string, app_channel string, app_ts_ms long, provider_channel string, provider_status string, provider_ts_ms long",
        "payments string, told string", "append", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_once(batch.where("outcome = 'matched'"), matched_path, batch_id, checkpoint)
        write_batch_once(batch.where("outcome <> 'matched'"), alerts_path, batch_id, checkpoint)
        batch.unpersist()

    return start_batches(out, write, checkpoint, trigger)


def merge_user_totals(clicks: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch's per-user (cnt, last_seq) into a merge-on-read table.

    Each batch writes its aggregates once under its batch id (a replay finds them and
    skips), so a batch never counts twice; :func:`read_user_totals` folds the table.
    """
    per_batch = clean_clicks(clicks)

    def write(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"), F.max("seq").alias("last_seq"))
        write_batch_once(agg, table_path, batch_id, checkpoint)

    w = per_batch.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def _fold_totals(rows: DataFrame, snapshot_path: str | None) -> DataFrame:
    if snapshot_path:
        snapshot = rows.sparkSession.read.parquet(snapshot_path)
        last = snapshot.agg(F.max("batch_id")).first()[0]
        rows = rows.where(F.col("batch_id") > last).unionByName(snapshot)
    return rows.groupBy("user_name").agg(F.sum("cnt").alias("cnt"), F.max("last_seq").alias("last_seq"))


def read_user_totals(spark: SparkSession, table_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Current per-user totals: the fold of all merged batches, or of a snapshot and the batches after it."""
    return _fold_totals(read_batches(spark, table_path), snapshot_path)


def compact_user_totals(spark: SparkSession, table_path: str, snapshot_path: str, earlier: str | None = None) -> None:
    """Fold the batches merged so far (on top of an ``earlier`` snapshot) into a new snapshot folder.

    Give that folder to :func:`read_user_totals`, which adds the batches that came later, also those that
    land meanwhile: the batches are listed once. Batch folders up to the snapshot's ``batch_id`` are
    then no longer read and can be archived.
    """
    rows = read_batches(spark, table_path)
    last = rows.agg(F.max("batch_id")).first()[0]
    _fold_totals(rows, earlier).withColumn("batch_id", F.lit(last)).write.mode("errorifexists").parquet(snapshot_path)


def upsert_latest_urls(clicks: DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep each user's latest-arrived url: each batch stores its per-user latest (url,
    seq) under its batch id; :func:`read_latest_urls` keeps the largest seq per user, so
    later arrivals win also across restarts."""
    per_batch = clean_clicks(clicks)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("user_name").agg(F.max(F.struct("seq", "url")).alias("_m")) \
            .select("user_name", F.col("_m.url").alias("url"), F.col("_m.seq").alias("seq"))
        write_batch_once(latest, table_path, batch_id, checkpoint)

    w = per_batch.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def read_latest_urls(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path).groupBy("user_name").agg(F.max(F.struct("seq", "url")).alias("_m")) \
        .select("user_name", F.col("_m.url").alias("url"), F.col("_m.seq").alias("seq"))


def _running_counts(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per key: number the key's rows of this batch in order, continuing from the state."""
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(["o1", "o2"])
    start = state.get[0] if state.exists else 0
    cnt = pd.Series(range(start + 1, start + len(pdf) + 1), index=pdf.index, dtype="int64")
    state.update((int(start + len(pdf)),))
    yield pd.DataFrame({"k": pdf["k"], "o1": pdf["o1"], "o2": pdf["o2"], "cnt": cnt})


def running_word_counts(lines: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """For every word occurrence, the count of that word so far; the count per word is
    kept in state, so a restart resumes from the checkpoint. Lines must arrive in
    line_id order across micro-batches."""
    t = words.tokens(lines.select("line_id", "line")).select(
        F.col("word").alias("k"), F.col("line_id").alias("o1"), F.col("pos").cast("long").alias("o2"))
    out = t.groupBy("k").applyInPandasWithState(
        _running_counts, "k string, o1 long, o2 long, cnt long", "count long", "append",
        GroupStateTimeout.NoTimeout)
    rows = out.select(F.col("o1").alias("line_id"), F.col("o2").cast("int").alias("pos"),
                      F.col("k").alias("word"), "cnt")
    return _start(rows, "parquet", path, checkpoint, trigger=trigger)


def _previous_action(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per user: hold actions until the watermark passes them, then pair each with the one before it."""
    held, previous, any_before = state.get if state.exists else ("[]", None, False)
    waiting = json.loads(held)
    for pdf in pdfs:
        waiting += [[int(t), int(s), a if isinstance(a, str) else None] for t, s, a in zip(pdf["ts_ms"], pdf["seq"], pdf["action"])]
    watermark = state.getCurrentWatermarkMs()
    waiting.sort(key=lambda action: action[:2])
    settled = sum(ts <= watermark for ts, _, _ in waiting)
    pairs = []
    for ts, seq, action in waiting[:settled]:
        if any_before:
            pairs.append((seq, key[0], previous, action, ts))
        previous, any_before = action, True
    state.update((json.dumps(waiting[settled:]), previous, any_before))
    if waiting[settled:]:
        state.setTimeoutTimestamp(max(waiting[settled][0], watermark + 1))
    yield pd.DataFrame(pairs, columns=["seq", "user_name", "prev_action", "action", "ts_ms"])


def match_rules(actions: DataFrame, rules: DataFrame, path: str, checkpoint: str, delay: str = ALL_CLICKS_DELAY,
                trigger: dict | None = None) -> StreamingQuery:
    """Stream of rule matches: each user's previous action lives in keyed state; the
    rules table is broadcast (after a size check) and joined by validity range.

    A user's actions count in order of (ts_ms, seq), whatever order they arrive in: each waits
    in state until the watermark, ``delay`` behind the newest action, has passed it.
    """
    ts_ms = F.coalesce("ts_ms", F.lit(-(1 << 62)))  # an action without a time comes first and matches no rule
    a = actions.select("seq", "user_name", trim_ws("action").alias("action"), F.timestamp_millis("ts_ms").alias("ts"), ts_ms.alias("ts_ms")).withWatermark("ts", delay)
    steps = a.groupBy("user_name").applyInPandasWithState(
        _previous_action, "seq long, user_name string, prev_action string, action string, ts_ms long",
        "held string, previous string, any_before boolean", "append", GroupStateTimeout.EventTimeTimeout)
    valid = joins.broadcast_if_small(joins.rule_validity(rules))
    cond = ((steps["prev_action"] == valid["action1"]) & (steps["action"] == valid["action2"])
            & (steps["ts_ms"] >= valid["effective_ms"]) & (steps["ts_ms"] < valid["valid_to_ms"]))
    out = steps.join(valid, cond, "inner").select("seq", "user_name", "prev_action", "action", "rule_id", "ts_ms")
    return _start(out, "parquet", path, checkpoint, trigger=trigger)


def _changelog(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("seq")
    start = state.get[0] if state.exists else 0
    rows = []
    for i, (seq, user) in enumerate(zip(pdf["seq"], pdf["user_name"]), start=1):
        c = start + i
        if c == 1:
            rows.append((seq, "+I", user, 1))
        else:
            rows.append((seq, "-U", user, c - 1))
            rows.append((seq, "+U", user, c))
    state.update((int(start + len(pdf)),))
    yield pd.DataFrame(rows, columns=["seq", "op", "user_name", "cnt"])


def user_count_changelog(clicks: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Per-user click counts as a change feed (+I, -U, +U) from keyed state."""
    out = clean_clicks(clicks).select("seq", "user_name").groupBy("user_name").applyInPandasWithState(
        _changelog, "seq long, op string, user_name string, cnt long", "count long", "append",
        GroupStateTimeout.NoTimeout)
    return _start(out, "parquet", path, checkpoint, trigger=trigger)


def interval_join_stream(orders: DataFrame, clicks: DataFrame, path: str, checkpoint: str,
                         lower_ms: int = -5000, upper_ms: int = 10000, delay: str = "10 seconds",
                         trigger: dict | None = None) -> StreamingQuery:
    """Pair each order with the buyer's clicks in ``[order + lower, order + upper]``.

    Both inputs carry event-time watermarks and the join has a time-range condition, so
    Spark evicts join state once no future row can match it.
    """
    o = (orders.select("order_id", "user_name", F.col("ts_ms").alias("order_ts_ms"))
         .withColumn("order_ts", F.timestamp_millis("order_ts_ms")).withWatermark("order_ts", delay).alias("o"))
    c = (clean_clicks(clicks).select(F.col("seq").alias("click_seq"), F.col("user_name").alias("c_user"), "url",
                                     F.col("ts_ms").alias("click_ts_ms"))
         .withColumn("click_ts", F.timestamp_millis("click_ts_ms")).withWatermark("click_ts", delay))
    cond = ((F.col("user_name") == F.col("c_user"))
            & (F.col("click_ts") >= F.col("order_ts") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
            & (F.col("click_ts") <= F.col("order_ts") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")))
    out = o.join(c, cond, "inner").select("order_id", "user_name", "order_ts_ms", "click_seq", "url", "click_ts_ms")
    return _start(out, "parquet", path, checkpoint, trigger=trigger)


def full_history_join_stream(orders: DataFrame, clicks: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Pair every order with every click of the same user, whichever arrives first.

    With no watermark the join keeps both sides' history for all time (state grows with
    the input); add watermarks and a time condition to bound it.
    """
    o = orders.select("order_id", "user_name", F.col("ts_ms").alias("order_ts_ms"))
    c = clean_clicks(clicks).select(F.col("seq").alias("click_seq"), F.col("user_name").alias("c_user"),
                                    F.col("ts_ms").alias("click_ts_ms"))
    out = o.join(c, F.col("user_name") == F.col("c_user"), "inner").drop("c_user")
    return _start(out, "parquet", path, checkpoint, trigger=trigger)


def _followup_timers(period_ms: int):
    """Per user: emit arrivals at once and keep pending follow-up times in state; the
    group's event-time timeout is the earliest pending time, and follow-ups at or below
    the watermark are emitted (each distinct time once)."""
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = key[0]
        pending = set(json.loads(state.get[0])) if state.exists else set()
        rows = []
        for pdf in pdfs:
            for seq, ts in zip(pdf["seq"], pdf["ts_ms"]):
                rows.append(("arrival", user, int(ts), int(seq)))
                pending.add(int(ts) + period_ms)
        wm = state.getCurrentWatermarkMs()
        due = sorted(t for t in pending if t <= wm)
        rows += [("followup", user, t, None) for t in due]
        pending -= set(due)
        if pending:
            state.update((json.dumps(sorted(pending)),))
            state.setTimeoutTimestamp(max(min(pending), wm + 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(rows, columns=["kind", "user_name", "ts_ms", "seq"]).astype({"seq": "Int64"})

    return fn


def event_time_followups_stream(clicks: DataFrame, path: str, checkpoint: str, after_ms: int = 10_000,
                                delay: str = ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Arrival records at once, and per user and instant one follow-up ``after_ms`` later,
    fired by keyed event-time timers when the watermark passes it."""
    ev = click_events(clicks, delay).select("seq", "user_name", "ts_ms", "ts")
    out = ev.groupBy("user_name").applyInPandasWithState(
        _followup_timers(after_ms), "kind string, user_name string, ts_ms long, seq long", "pending string",
        "append", GroupStateTimeout.EventTimeTimeout)
    return _start(out, "parquet", path, checkpoint, trigger=trigger)


def _periodic_state(period_ms: int):
    """Per user: buffered clicks, lifetime count and the pending report time live in
    state (surviving restarts). Clicks are taken in time order once the watermark has
    passed them; a report at T is emitted when the first later click arrives or the
    watermark passes T."""
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = key[0]
        if state.exists:
            buf_json, count, pending = state.get
            buffer = json.loads(buf_json)
        else:
            buffer, count, pending = [], 0, None
        for pdf in pdfs:
            buffer += [int(t) for t in pdf["ts_ms"]]
        wm = state.getCurrentWatermarkMs()
        buffer.sort()
        ready = [t for t in buffer if t <= wm]
        buffer = [t for t in buffer if t > wm]
        reports = []
        for t in ready:
            if pending is not None and t > pending:
                reports.append((user, pending, count))
                pending = None
            if pending is None:
                pending = t + period_ms
            count += 1
        if pending is not None and pending <= wm and not any(t <= pending for t in buffer):
            reports.append((user, pending, count))
            pending = None
        wake = [x for x in ([pending] if pending is not None else []) + buffer[:1]]
        if wake:
            state.update((json.dumps(buffer), count, pending))
            state.setTimeoutTimestamp(max(min(wake), wm + 1))
        else:
            state.update((json.dumps(buffer), count, None))
        yield pd.DataFrame(reports, columns=["user_name", "report_ts_ms", "cnt"])

    return fn


def periodic_user_pv_stream(clicks: DataFrame, path: str, checkpoint: str, period_ms: int = 10_000,
                            delay: str = ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Per user, lifetime click counts reported ``period_ms`` after a click that finds no
    report pending; count, pending timer and unsettled clicks are keyed state."""
    ev = click_events(clicks, delay).select("user_name", "ts_ms", "ts")
    out = ev.groupBy("user_name").applyInPandasWithState(
        _periodic_state(period_ms), "user_name string, report_ts_ms long, cnt long",
        "buffer string, count long, pending long", "append", GroupStateTimeout.EventTimeTimeout)
    return _start(out, "parquet", path, checkpoint, trigger=trigger)


def late_window_updates_stream(clicks: DataFrame, table_path: str, checkpoint: str,
                               delay: str = "2 seconds", lateness: str = "1 minute",
                               trigger: dict | None = None) -> StreamingQuery:
    """Per-url 10 s window counts in ``update`` mode: a window's count is re-emitted when
    late clicks within the allowed lateness change it. Each micro-batch's updates are
    upserted into a merge-on-read table (keyed by url and window, the newest batch wins);
    :func:`read_window_updates` gives the current counts."""
    ev = clicks.withColumn("ts", F.timestamp_millis("ts_ms"))
    ev = clean_clicks(ev).withWatermark("ts", add_durations(delay, lateness))
    counts = ev.groupBy(F.window("ts", "10 seconds").alias("w"), "url").agg(F.count(F.lit(1)).alias("cnt")) \
        .select("url", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table_path, batch_id, checkpoint)

    w = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def read_window_updates(spark: SparkSession, table_path: str) -> DataFrame:
    """Current per-url window counts: the latest update of each (url, window)."""
    t = read_batches(spark, table_path)
    return t.groupBy("url", "window_start", "window_end").agg(F.max(F.struct("batch_id", "cnt")).alias("_m")) \
        .select("url", "window_start", "window_end", F.col("_m.cnt").alias("cnt"))


def add_durations(a: str, b: str) -> str:
    def ms(text: str) -> int:
        n, unit = text.split()
        scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
        return int(float(n) * scale[unit.rstrip("s")])
    return f"{ms(a) + ms(b)} milliseconds"


def write_route_outputs(routed: DataFrame, route_col: str, path: str, checkpoint: str | None = None):
    """Write each route (or branch, or lateness class) to its own folder in one pass over the
    input: ``path/<route_col>=<value>``. Works for batch and streaming DataFrames."""
    if routed.isStreaming:
        return _start(routed, "parquet", path, checkpoint, partition_by=[route_col])
    routed.write.mode("append").partitionBy(route_col).parquet(path)
    return None


def apply_changelog(feed: DataFrame, table_path: str, checkpoint: str, key: str = "user_name",
                    order: str = "seq", trigger: dict | None = None) -> StreamingQuery:
    """A sink applying an insert/retract/update feed to a table keyed by ``key``.

    Each batch stores, per key, its last +I/+U row once under its batch id (replays skip); -U rows only retract and carry no new value. :func:`read_changelog_table` folds
    the batches: the row with the largest ``order`` per key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        upserts = batch.where(F.col("op").isin("+I", "+U"))
        latest = upserts.groupBy(key).agg(F.max(F.struct(order, "cnt")).alias("_m")) \
            .select(key, F.col(f"_m.{order}").alias(order), F.col("_m.cnt").alias("cnt"))
        write_batch_once(latest, table_path, batch_id, checkpoint)

    w = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def read_changelog_table(spark: SparkSession, table_path: str, key: str = "user_name", order: str = "seq") -> DataFrame:
    t = read_batches(spark, table_path)
    return t.groupBy(key).agg(F.max(F.struct(order, "cnt")).alias("_m")).select(key, F.col("_m.cnt").alias("cnt"))


def sql_over_view(df: DataFrame, view: str, sql: str, **args) -> DataFrame:
    """Register ``df`` (batch or stream) as ``view`` and run caller-given SQL over it; over a
    stream the result is itself a stream, usable as a new view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=args or None)
