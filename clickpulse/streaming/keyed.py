"""Streams that keep a few values per user: running aggregates, moving means and wall-clock timers."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickpulse.functions.text import trim_ws
from clickpulse.operators.clean import clean_clicks, with_event_time
from clickpulse.streaming import jobs

RUNNING_SCHEMA = ("seq long, user_name string, cnt long, ts_sum decimal(38,0), url string, max_ts_ms long, min_ts_ms long, "
                  "max_seq long, max_url string, min_seq long, min_url string")


def _extremes(times: np.ndarray, sign: int) -> np.ndarray:
    """For each position, that of the largest (``sign`` 1) or smallest (-1) time up to there, the earliest of equal ones."""
    best = np.maximum.accumulate(sign * times)
    fresh = np.append(True, best[1:] > best[:-1])
    return np.maximum.accumulate(np.where(fresh, np.arange(len(times)), 0))


def _running(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Aggregates up to each click. State: count, sum, first url, and the clicks of largest and smallest time."""
    clicks = pd.concat(list(frames), ignore_index=True).sort_values("seq")
    count, total, first, *held = state.get if state.exists else (0, "0", clicks["url"].iloc[0])
    # earlier extremes go first, so that they also win ties
    known = pd.DataFrame([held[:3], held[3:]] if held else [], columns=["ts_ms", "seq", "url"])
    rows = pd.concat([known, clicks[["ts_ms", "seq", "url"]]], ignore_index=True) if held else clicks[["ts_ms", "seq", "url"]].reset_index(drop=True)
    times = rows["ts_ms"].to_numpy(np.int64)
    most, least = (rows.iloc[_extremes(times, sign)[len(known):]].reset_index(drop=True) for sign in (1, -1))
    sums = np.cumsum(clicks["ts_ms"].to_numpy(object)) + int(total)
    state.update((count + len(clicks), str(sums[-1]), first, *(int(x) if i < 2 else x for end in (most, least) for i, x in enumerate(end.iloc[-1]))))
    yield pd.DataFrame({"seq": clicks["seq"].to_numpy(), "user_name": key[0], "cnt": np.arange(count + 1, count + len(clicks) + 1), "ts_sum": [Decimal(int(s)) for s in sums], "url": first,
                        "max_ts_ms": most["ts_ms"], "min_ts_ms": least["ts_ms"], "max_seq": most["seq"], "max_url": most["url"], "min_seq": least["seq"], "min_url": least["url"]})


def running_aggregates(clicks: DataFrame) -> DataFrame:
    """A stream with a row per click, in arrival order of each user's clicks.

    It holds the user's count, exact sum, largest and smallest event time so far (``cnt``, ``ts_sum``, ``max_ts_ms``,
    ``min_ts_ms``), the url of the user's first click (``url``), and the whole clicks that hold the
    extremes (``max_seq``, ``max_url``, ``min_seq``, ``min_url``); of equal times the earlier click counts.
    """
    rows = clean_clicks(clicks).select("seq", "user_name", "url", "ts_ms")
    state = "count long, total string, first string, max_ts long, max_seq long, max_url string, min_ts long, min_seq long, min_url string"
    return rows.groupBy("user_name").applyInPandasWithState(_running, RUNNING_SCHEMA, state, "append", GroupStateTimeout.NoTimeout)


def write_running_aggregates(clicks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append :func:`running_aggregates` to a folder."""
    return jobs.start_append(running_aggregates(clicks), path, checkpoint, trigger)


def every_nth_mean(aggregates: DataFrame, n: int = 5) -> DataFrame:
    """From running aggregates, a row on each user's n-th, 2n-th, ... click with the integer mean time of all so far."""
    return aggregates.where(F.col("cnt") % n == 0).select("user_name", "seq", F.col("cnt").alias("n"), F.expr("ts_sum div cnt").alias("avg_ts"))


def _moving_mean(preceding: int):
    def means(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """State: clicks that the watermark has not passed yet, and the times of the last ones that it has."""
        waiting, last = map(json.loads, state.get) if state.exists else ([], [])
        for frame in frames:
            waiting += zip(frame["ts_ms"].tolist(), frame["seq"].tolist())
        watermark = state.getCurrentWatermarkMs()
        waiting = sorted(map(tuple, waiting))
        settled = sum(ts <= watermark for ts, _ in waiting)
        rows = []
        for ts, seq in waiting[:settled]:
            last = [*last, ts][-preceding - 1:]
            total = sum(last)
            rows.append((seq, key[0], ts, abs(total) // len(last) * (1 if total >= 0 else -1)))
        state.update((json.dumps(waiting[settled:]), json.dumps(last)))
        if waiting[settled:]:
            state.setTimeoutTimestamp(max(waiting[settled][0], watermark + 1))
        yield pd.DataFrame(rows, columns=["seq", "user_name", "ts_ms", "avg_ts"])

    return means


def moving_means(clicks: DataFrame, path: str, checkpoint: str, preceding: int = 3, delay: str = jobs.ALL_CLICKS_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Append, per click, the integer mean event time of it and up to ``preceding`` clicks of its user before it.

    Clicks count in order of event time, then ``seq``, so each waits in state until the watermark has passed it.
    """
    rows = jobs.click_events(clicks, delay).select("seq", "user_name", "ts_ms", "ts")
    out = rows.groupBy("user_name").applyInPandasWithState(_moving_mean(preceding), "seq long, user_name string, ts_ms long, avg_ts long",
                                                           "waiting string, last string", "append", GroupStateTimeout.EventTimeTimeout)
    return jobs.start_append(out, path, checkpoint, trigger)


def _wall_clock(after_ms: int):
    def follow(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """State: the instants at which follow-ups are due."""
        now = state.getCurrentProcessingTimeMs()
        due = set(json.loads(state.get[0])) if state.exists else set()
        rows = [("arrival", key[0], now, seq) for frame in frames for seq in frame["seq"].tolist()]
        due |= {now + after_ms for _ in rows[:1]}
        rows += [("followup", key[0], at, None) for at in sorted(due) if at <= now]
        due = sorted(at for at in due if at > now)
        if due:
            state.update((json.dumps(due),))
            state.setTimeoutDuration(due[0] - now)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(rows, columns=["kind", "user_name", "at_ms", "seq"]).astype({"seq": "Int64"})

    return follow


def wall_clock_followups(clicks: DataFrame, path: str, checkpoint: str, after_ms: int = 10_000, trigger: dict | None = None) -> StreamingQuery:
    """Append an arrival record per click when it is processed, and a follow-up ``after_ms`` later by the wall clock.

    Clicks of a user that are processed at the same instant have one follow-up. Timers only run out
    while the query runs, so start it with an interval, not with ``availableNow``.
    """
    out = clean_clicks(clicks).select("seq", "user_name").groupBy("user_name").applyInPandasWithState(
        _wall_clock(after_ms), "kind string, user_name string, at_ms long, seq long", "due string", "append", GroupStateTimeout.ProcessingTimeTimeout)
    return jobs.start_append(out, path, checkpoint, trigger)


def _reminders(wait_ms: int):
    def remind(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """State: actions that the watermark has not passed yet, the carts since the last purchase, and the cart left last."""
        waiting, items, left = json.loads(state.get[0]) if state.exists else ([], 0, None)
        for frame in frames:
            waiting += [list(action) for action in zip(frame["ts_ms"].tolist(), frame["seq"].tolist(), frame["action"])]
        watermark = state.getCurrentWatermarkMs()
        waiting.sort()
        settled = sum(ts <= watermark for ts, _, _ in waiting)
        rows = []
        for ts, seq, action in waiting[:settled]:
            if left and ts - left[0] > wait_ms:
                rows.append(left)
            items = items + 1 if action == "cart" else 0
            left = [ts, seq, items] if action == "cart" else None
        # whatever comes now is later than the watermark
        if left and left[0] + wait_ms < watermark:
            rows.append(left)
            left = None
        waiting = waiting[settled:]
        due = [action[0] for action in waiting[:1]] + ([left[0] + wait_ms] if left else [])
        if due or items:
            state.update((json.dumps([waiting, items, left]),))
        elif state.exists:
            state.remove()
        if due:
            state.setTimeoutTimestamp(max(min(due), watermark + 1))
        yield pd.DataFrame([(seq, key[0], ts, ts + wait_ms, n) for ts, seq, n in rows], columns=["seq", "user_name", "cart_ts_ms", "remind_ts_ms", "items"])

    return remind


def cart_reminders(actions: DataFrame, path: str, checkpoint: str, wait_ms: int = 1_800_000, delay: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Append a reminder for each cart that its user left for ``wait_ms``, once the watermark has passed that time.

    Actions count in order of (ts_ms, seq), so each waits in state until the watermark, ``delay`` behind the newest
    action, has passed it. A longer delay takes later actions into account but reminds later.
    """
    moves = actions.withColumn("action", F.lower(trim_ws("action"))).where("action IN ('cart', 'buy')")
    rows = with_event_time(moves, delay=delay).select("seq", "user_name", "action", "ts_ms", "ts")
    out = rows.groupBy("user_name").applyInPandasWithState(_reminders(wait_ms), "seq long, user_name string, cart_ts_ms long, remind_ts_ms long, items long",
                                                           "held string", "append", GroupStateTimeout.EventTimeTimeout)
    return jobs.start_append(out, path, checkpoint, trigger)
