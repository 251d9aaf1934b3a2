"""Sinks and sources: written output read back, delivery laws, connector builders."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.lateral import register_split_parts
from clickpulse.plans import feeds, per_user, routing
from clickpulse.sinks import delivery, files, jdbc
from clickpulse.sources import kafka, text
from conftest import data_root


@pytest.fixture
def tables_dir():
    return os.path.join(data_root(), "odd")


def test_text_archive_round_trip(spark, tables_dir, scratch_dir):
    lines = feeds.click_text_archive(spark, tables_dir)
    out = os.path.join(scratch_dir, "archive")
    files.write_text_lines(lines, "line", out, max_rows_per_file=5000, writers=4)
    back = text.text_scan(spark, out)
    assert back.select("value").exceptAll(lines.select(F.col("line").alias("value"))).count() == 0
    assert back.count() == lines.count()
    assert len(glob.glob(f"{out}/*.txt")) >= lines.count() // 5000


def test_event_line_format(spark):
    df = spark.createDataFrame([("Mary", "./home", 1000), (None, None, 1230), ("a", "b", 1741000000001)],
                               "user_name string, url string, ts_ms long")
    got = [r.l for r in df.select(feeds.event_line().alias("l")).collect()]
    assert got == ["Event{user='Mary', url='./home', timestamp=1970-01-01 00:00:01.0}",
                   "Event{user='null', url='null', timestamp=1970-01-01 00:00:01.23}",
                   "Event{user='a', url='b', timestamp=2025-03-03 11:06:40.001}"]


def test_csv_counts_round_trip(spark, tables_dir, scratch_dir):
    counts = feeds.csv_user_click_counts(spark, tables_dir)
    out = os.path.join(scratch_dir, "counts")
    first = files.write_csv(counts.where("cnt > 1"), out, run_id="20250101T000000Z")
    second = files.write_csv(counts, out, run_id="20250102T000000Z")  # the newer run replaces it for readers
    back = files.read_latest_csv(spark, out, "user_name string, cnt long")
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0
    assert os.path.isdir(first) and os.path.isdir(second)  # nothing was deleted
    plain = text.csv_table_scan(spark, second, "user_name string, cnt long")
    assert plain.count() == counts.count()


def test_csv_table_scan_declared_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "clicks.csv")
    with open(path, "w") as fh:
        fh.write("Mary, ./home, 1000\nBob, ./cart, 2000")
    got = text.csv_table_scan(spark, path, "user_name string, url string, ts_ms long").collect()
    assert [(r.user_name, r.url, r.ts_ms) for r in got] == [("Mary", "./home", 1000), ("Bob", "./cart", 2000)]


def test_chunked_delivery(spark, tables_dir, scratch_dir):
    df = feeds.buffered_click_delivery(spark, tables_dir)
    chunks = df.groupBy("chunk_id").count()
    assert chunks.where("count < 1 OR count > 10").count() == 0
    part = F.split("chunk_id", "-")
    per_task = chunks.select(part[0].alias("p"), part[1].cast("int").alias("i"), "count")
    last = per_task.groupBy("p").agg(F.max("i").alias("last"))
    assert per_task.join(last, "p").where("i < last AND count <> 10").count() == 0
    assert df.select("seq").distinct().count() == df.count()

    out = os.path.join(scratch_dir, "delivered")
    os.makedirs(out)

    def factory():
        def write(chunk_id, rows):
            with open(os.path.join(out, chunk_id), "w") as fh:
                fh.write("\n".join(str(r.seq) for r in rows))
        return write

    src = spark.read.parquet(f"{tables_dir}/page_clicks.parquet").select("seq")
    delivery.deliver_in_chunks(src.repartition(3), factory, size=10)
    delivered = []
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as fh:
            seqs = fh.read().split("\n")
        assert 1 <= len(seqs) <= 10
        delivered += seqs
    assert len(delivered) == src.count() == len(set(delivered))


def test_latest_url_upsert(spark, tables_dir, scratch_dir):
    store_dir = os.path.join(scratch_dir, "store")
    os.makedirs(store_dir)

    def client():
        # A file per key stands in for the key-value store; a put keeps the larger seq.
        def put(key, value, order):
            path = os.path.join(store_dir, key.encode("utf-8").hex())
            if os.path.exists(path):
                with open(path) as fh:
                    if int(fh.read().split("\t")[0]) >= order:
                        return
            with open(path, "w") as fh:
                fh.write(f"{order}\t{value}")
        return put

    clicks = per_user.clicks(spark, tables_dir, with_ts=False)
    delivery.upsert_latest(clicks, "user_name", "url", "seq", client)
    delivery.upsert_latest(clicks.where("seq % 2 = 0"), "user_name", "url", "seq", client)  # replayed subset
    stored = {}
    for name in os.listdir(store_dir):
        with open(os.path.join(store_dir, name)) as fh:
            seq, url = fh.read().split("\t", 1)
        stored[bytes.fromhex(name).decode("utf-8")] = (url, int(seq))
    expected = {r.user_name: (r.url, r.seq) for r in per_user.latest_url_per_user(spark, tables_dir).collect()}
    assert stored == expected


def test_jdbc_append_embedded_derby(spark, tables_dir):
    url = "jdbc:derby:memory:clickpulse_test;create=true"
    rows = feeds.click_jdbc_export(spark, tables_dir)
    try:
        jdbc.jdbc_append(rows.limit(0), url, "CLICKS", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, retries=0)
    except Exception as exc:  # the embedded driver is not on every classpath
        pytest.skip(f"no embedded Derby: {type(exc).__name__}")
    jdbc.jdbc_append(rows, url, "CLICKS", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = spark.read.jdbc(url, "CLICKS", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_kafka_builders_shape(spark, tables_dir):
    msgs = kafka.as_messages(feeds.click_message_publish(spark, tables_dir), "value")
    assert msgs.columns == ["value"]
    lines = spark.read.parquet(f"{tables_dir}/click_lines.parquet")
    assert msgs.exceptAll(lines.select(F.col("line").alias("value"))).count() == 0


def test_split_parts_function(spark):
    name = register_split_parts(spark)
    got = spark.sql(f"SELECT u, p.* FROM VALUES ('a?b'), (''), ('???'), ('?x??'), (NULL) t(u), "
                    f"LATERAL {name}(u, '?') p").collect()
    assert sorted((r.u, r.pos, r.word, r.len) for r in got) == [
        ("", 0, "", 0), ("?x??", 0, "", 0), ("?x??", 1, "x", 1), ("a?b", 0, "a", 1), ("a?b", 1, "b", 1)]


def test_route_outputs_one_pass(spark, tables_dir, scratch_dir):
    routes = routing.route_clicks_side_outputs(spark, tables_dir)
    out = os.path.join(scratch_dir, "routes")
    files.write_parquet(routes, out, partition_by=["route"], mode="overwrite")
    written = {os.path.basename(p) for p in glob.glob(f"{out}/route=*")}
    expected = {f"route={r.route}" for r in routes.select("route").distinct().collect()}
    assert written == expected
    assert spark.read.parquet(out).count() == routes.count()


def test_word_count_from_text_folder(spark, tables_dir, scratch_dir):
    from clickpulse.operators import words
    from clickpulse.plans import words as word_jobs
    src = spark.read.parquet(f"{tables_dir}/word_lines.parquet").orderBy("line_id").select("line")
    folder = os.path.join(scratch_dir, "text")
    src.coalesce(1).write.text(folder)
    got = words.word_count(text.text_scan(spark, folder), line_col="value")
    batch = word_jobs.batch_word_count(spark, tables_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


def test_text_archive_stream_resumes_without_duplicates(spark, tables_dir, scratch_dir):
    import pyarrow.parquet as pq
    t = pq.read_table(f"{tables_dir}/page_clicks.parquet").sort_by("seq")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), f"{landing}/a.parquet")
    out, ck = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "ck")
    schema = "seq long, user_name string, url string, ts_ms long, ingest_ts timestamp"

    def run_once():
        stream = spark.readStream.schema(schema).parquet(landing)
        lines = stream.select(feeds.event_line().alias("line"))
        files.write_text_lines(lines, "line", out, checkpoint=ck, trigger={"availableNow": True}).awaitTermination()

    run_once()
    pq.write_table(t.slice(half), f"{landing}/b.parquet")
    run_once()
    run_once()  # a restart with nothing new adds nothing
    back = spark.read.text(out)
    expected = feeds.click_text_archive(spark, tables_dir).select(F.col("line").alias("value"))
    assert back.count() == expected.count() and back.exceptAll(expected).count() == 0


def test_failed_part_is_sent_again_alone(spark):
    table, failed = [], []

    def insert(rows):  # a stand-in for the database; the part with row 7 fails once
        ids = [r.id for r in rows.collect()]
        if 7 in ids and not failed:
            failed.append(True)
            raise ConnectionError("made up for the test")
        table.extend(ids)

    jdbc.append_parts(spark.range(0, 40, 1, 6), insert, rows_per_part=10, backoff_s=0)
    assert failed and sorted(table) == list(range(40))


def test_replay_with_other_partitions_loses_and_repeats_nothing(spark):
    table, done = [], set()
    # Made-up rows, one of them very often.
    rows = [(f"user{i}", "./home") for i in range(2000)] + [("guest", "./home")] * 5000
    df = spark.createDataFrame(rows, "user_name string, url string")

    def insert_some(part_rows):
        if len(done) >= 3:
            raise ConnectionError("made up for the test")
        table.extend(tuple(r) for r in part_rows.collect())

    options = {"rows_per_part": 1000, "connections": 1, "retries": 0, "done": done.__contains__, "finish": done.add}
    with pytest.raises(ConnectionError):
        jdbc.append_parts(df.repartition(3), insert_some, **options)
    assert 0 < len(table) < len(rows)
    jdbc.append_parts(df.repartition(7), lambda part_rows: table.extend(tuple(r) for r in part_rows.collect()), **options)
    assert sorted(table) == sorted(rows) and len(done) == 7


def test_chunks_are_the_same_when_a_batch_is_replayed(spark, scratch_dir):
    def deliver(df, out):
        os.makedirs(out)

        def factory():
            def write(chunk_id, rows):
                with open(os.path.join(out, chunk_id), "w") as fh:
                    fh.write("\n".join(sorted(str(r.id) for r in rows)))
            return write

        delivery.deliver_in_chunks(df, factory, 10, batch_id=4)
        found = {}
        for name in os.listdir(out):
            with open(os.path.join(out, name)) as fh:
                found[name] = fh.read().split("\n")
        return found

    rows = spark.range(95).union(spark.range(5))
    first, again = deliver(rows.repartition(2), f"{scratch_dir}/a"), deliver(rows.repartition(5), f"{scratch_dir}/b")
    assert first == again and all(name.startswith("4:") for name in first)
    assert sorted(int(i) for ids in first.values() for i in ids) == sorted([*range(95), *range(5)])
