"""Timer-driven reports: follow-ups after each click and periodic lifetime counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import scan
from clickpulse.plans.common import CLEAN_CLICKS_CTE, clicks

FOLLOWUP_MS = 10_000


def followups(arrivals: DataFrame, key: str, at_col: str, after_ms: int) -> DataFrame:
    """Arrival rows plus one follow-up per distinct (key, at + after): what keyed timers
    emit when each arrival registers a timer and equal timers fire once."""
    arr = arrivals.select(F.lit("arrival").alias("kind"), key, at_col, "seq")
    fol = (arrivals.select(key, (F.col(at_col) + after_ms).alias(at_col)).distinct()
           .select(F.lit("followup").alias("kind"), key, at_col, F.lit(None).cast("long").alias("seq")))
    return arr.unionByName(fol)


def event_time_followups(spark: SparkSession, base_dir: str, after_ms: int = FOLLOWUP_MS) -> DataFrame:
    """Per click an arrival record, plus a follow-up 10 s later in event time per user and instant."""
    return followups(clicks(spark, base_dir, with_ts=False), "user_name", "ts_ms", after_ms)


EVENT_TIME_FOLLOWUPS_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT 'arrival' AS kind, user_name, ts_ms, seq FROM clicks
UNION ALL SELECT DISTINCT 'followup', user_name, ts_ms + 10000, CAST(NULL AS BIGINT) FROM clicks
"""


def processing_time_followups(spark: SparkSession, base_dir: str, after_ms: int = FOLLOWUP_MS) -> DataFrame:
    """The same on receipt time: ``ingest_ts`` cut to whole milliseconds."""
    c = clicks(spark, base_dir, "ingest_ts", with_ts=False) \
        .withColumn("at_ms", F.floor(F.unix_micros("ingest_ts") / 1000).cast("long"))
    return followups(c, "user_name", "at_ms", after_ms)


PROCESSING_TIME_FOLLOWUPS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
r AS (SELECT seq, user_name, CAST(floor(epoch_us(ingest_ts) / 1000) AS BIGINT) AS at_ms FROM clicks)
SELECT 'arrival' AS kind, user_name, at_ms, seq FROM r
UNION ALL SELECT DISTINCT 'followup', user_name, at_ms + 10000, CAST(NULL AS BIGINT) FROM r
"""


def _periodic_reports(pdf: pd.DataFrame, period_ms: int) -> pd.DataFrame:
    """Reports of one user from all their (ts_ms, n) click counts."""
    out = _chain(pdf.sort_values("ts_ms")["ts_ms"].to_numpy(np.int64),
                 pdf.sort_values("ts_ms")["n"].to_numpy(np.int64), 0, period_ms, complete=True)[0]
    user = pdf["user_name"].iloc[0] if len(pdf) else None
    return pd.DataFrame({"user_name": user, "report_ts_ms": np.asarray([t for t, _ in out], dtype=np.int64),
                         "cnt": np.asarray([c for _, c in out], dtype=np.int64)})


def _chain(times: np.ndarray, counts: np.ndarray, base: int, period_ms: int, complete: bool):
    """Follow the report chain over one user's sorted click times.

    The first pending click schedules a report at its time + period; the report counts
    ``base`` plus the clicks up to it; the next schedule starts at the first click after
    it. Returns the reports and the index of the first click not yet resolved: a report
    whose time reaches past the last known click waits for more rows unless the user is
    ``complete``.
    """
    cum = np.cumsum(counts)
    out, i = [], 0
    while i < len(times):
        report = times[i] + period_ms
        j = int(np.searchsorted(times, report, side="right"))
        if j == len(times) and not complete:
            break
        out.append((int(report), int(base + cum[j - 1])))
        i = j
    return out, i


def _periodic_scan(batches, period_ms: int):
    """Reports over rows sorted by (user, ts_ms), streamed batch by batch.

    Only the unresolved tail of the current user is carried between batches -- the
    clicks since its last report -- so memory stays bounded however many clicks a user has.
    """
    tail = None   # unresolved rows of the user that ended the previous batch
    base = 0      # clicks of that user already counted in emitted reports

    def emit(user, reports):
        return pd.DataFrame({"user_name": [user] * len(reports),
                             "report_ts_ms": np.asarray([t for t, _ in reports], dtype=np.int64),
                             "cnt": np.asarray([c for _, c in reports], dtype=np.int64)})

    for batch in batches:
        if tail is not None:
            batch = pd.concat([tail, batch], ignore_index=True)
        users = batch["user_name"].to_numpy()
        starts = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
        ends = np.r_[starts[1:], len(batch)]
        t_all = batch["ts_ms"].to_numpy(np.int64)
        n_all = batch["n"].to_numpy(np.int64)
        frames = []
        for k, (a, b) in enumerate(zip(starts, ends)):
            last = k == len(starts) - 1
            user_base = base if (k == 0 and tail is not None) else 0
            reports, i = _chain(t_all[a:b], n_all[a:b], user_base, period_ms, complete=not last)
            if reports:
                frames.append(emit(users[a], reports))
            if last:
                base = user_base + int(n_all[a:a + i].sum())
                tail = batch.iloc[a + i:b].reset_index(drop=True)
        if frames:
            yield pd.concat(frames, ignore_index=True)
    if tail is not None and len(tail):
        reports, _ = _chain(tail["ts_ms"].to_numpy(np.int64), tail["n"].to_numpy(np.int64), base, period_ms, True)
        if reports:
            yield emit(tail["user_name"].iloc[0], reports)


def _bucket_links(bucket: pd.DataFrame, period_ms: int) -> pd.DataFrame:
    """What a stretch of a user's clicks does to the report chain: which report is pending at its end.

    That depends on the click at which the chain takes up the stretch: one within a period of its first
    click, or the first after that. Starts that lead to the same end are one entry, under the time of the last.
    """
    bucket = bucket.sort_values("ts_ms")
    times = bucket["ts_ms"].to_numpy(np.int64)
    following = np.searchsorted(times, times + period_ms, side="right").tolist()
    last = list(range(len(times)))
    for i in reversed(last):
        if following[i] < len(times):
            last[i] = last[following[i]]
    ends = np.array(last[:following[0] + 1])
    runs = np.flatnonzero(np.append(ends[1:] != ends[:-1], True))
    return pd.DataFrame({"user_name": bucket["user_name"].iloc[:1].tolist(), "bucket": bucket["bucket"].iloc[:1].tolist(), "n": [int(bucket["n"].sum())],
                         "starts": [times[runs].tolist()], "pending": [(times[ends[runs]] + period_ms).tolist()]})


def _link(buckets: pd.DataFrame) -> pd.DataFrame:
    """For each stretch of one user, the report pending when it begins and the clicks before it."""
    rows, pending, before = [], None, 0
    buckets = buckets.sort_values("bucket")
    for user, bucket, n, starts, ends in buckets[["user_name", "bucket", "n", "starts", "pending"]].itertuples(index=False):
        rows.append((user, bucket, pending, before, len(rows) == len(buckets) - 1))
        taken_up = 0 if pending is None else int(np.searchsorted(starts, pending, side="right"))
        pending = int(ends[taken_up]) if taken_up < len(ends) else pending
        before += n
    return pd.DataFrame(rows, columns=["user_name", "bucket", "pending", "before", "final"]).astype({"pending": "Int64"})


def _bucket_reports(bucket: pd.DataFrame, period_ms: int) -> pd.DataFrame:
    """The reports that fall due in a stretch, given what :func:`_link` found; one still pending is left to the next."""
    bucket = bucket.sort_values("ts_ms")
    times, counts = bucket["ts_ms"].to_numpy(np.int64), bucket["n"].to_numpy(np.int64)
    user, pending, before, final = bucket[["user_name", "pending", "before", "final"]].iloc[0]
    start = 0 if pd.isna(pending) else int(np.searchsorted(times, pending, side="right"))
    base = int(before + counts[:start].sum())
    reports = [(int(pending), base)] if not pd.isna(pending) and (start < len(times) or final) else []
    reports += _chain(times[start:], counts[start:], base, period_ms, complete=bool(final))[0]
    return pd.DataFrame([(user, at, cnt) for at, cnt in reports], columns=["user_name", "report_ts_ms", "cnt"])


def periodic_user_pv(spark: SparkSession, base_dir: str, period_ms: int = FOLLOWUP_MS, rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user, lifetime click counts reported ``period_ms`` after a click that finds no
    report pending.

    Each report depends on the one before. Clicks are laid out by user and sorted by time,
    and each task walks its users in one streaming pass (``mapInPandas``) carrying only the
    unresolved clicks of the current user. They are not counted per millisecond before: a user seldom
    clicks twice in one, so the counts would take a task more memory than the sort. Users with more than
    ``rows_per_bucket`` clicks are counted so, and cut into stretches of time. Each stretch tells, for
    every click at which the chain may take it up, which report it leaves pending; these short lists
    are linked per user, and then all stretches give their reports side by side.
    """
    rows = clicks(spark, base_dir, with_ts=False).select("user_name", "ts_ms")
    result = "user_name string, report_ts_ms long, cnt long"

    def walk(rows: DataFrame) -> DataFrame:
        laid_out = rows.repartition(scan.tasks_for(total), "user_name").sortWithinPartitions("user_name", "ts_ms")
        return laid_out.withColumn("n", F.lit(1).cast("long")).mapInPandas(lambda it: _periodic_scan(it, period_ms), result)

    width, total, top = scan.bucket_stats(rows, "ts_ms", rows_per_bucket, keys=["user_name"])
    if top <= rows_per_bucket:
        return walk(rows)
    cut = scan.with_buckets(rows, ["user_name"], "ts_ms", width, rows_per_bucket, total).withColumnRenamed(scan.BUCKET, "bucket")
    whole = cut.where(F.col("bucket") == scan.WHOLE).drop("bucket")
    hot = cut.where(F.col("bucket") != scan.WHOLE).groupBy("user_name", "bucket", "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    stretches = hot.groupBy("user_name", "bucket").applyInPandas(lambda b: _bucket_links(b, period_ms), "user_name string, bucket long, n long, starts array<long>, pending array<long>")
    links = stretches.groupBy("user_name").applyInPandas(_link, "user_name string, bucket long, pending long, before long, final boolean")
    reports = hot.join(links, ["user_name", "bucket"]).groupBy("user_name", "bucket").applyInPandas(lambda b: _bucket_reports(b, period_ms), result)
    return walk(whole).union(reports)


PERIODIC_USER_PV_SQL = f"""
WITH RECURSIVE {CLEAN_CLICKS_CTE.strip()},
firsts AS (SELECT user_name, min(ts_ms) + 10000 AS report_ts_ms FROM clicks GROUP BY 1),
chain(user_name, report_ts_ms) AS (
  SELECT user_name, report_ts_ms FROM firsts
  UNION ALL
  SELECT c.user_name, (SELECT min(k.ts_ms) FROM clicks k WHERE k.user_name = c.user_name
                       AND k.ts_ms > c.report_ts_ms) + 10000
  FROM chain c
  WHERE EXISTS (SELECT 1 FROM clicks k WHERE k.user_name = c.user_name AND k.ts_ms > c.report_ts_ms))
SELECT ch.user_name, ch.report_ts_ms,
       (SELECT count(*) FROM clicks k WHERE k.user_name = ch.user_name AND k.ts_ms <= ch.report_ts_ms) AS cnt
FROM chain ch
"""
