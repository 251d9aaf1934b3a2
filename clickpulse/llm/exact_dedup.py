"""Exact duplicates through an extendible-hash index on shared files.

Every text gets a 64-bit key. The index directory doubles until no bucket holds more than
``capacity`` distinct keys; keys that several rows share are written, with their texts, to the
files of their bucket. Each key then forms a chain: its rows are compared byte by byte with
the text of the largest id, and those that differ (colliding keys) go on to the next link.
Copies are counted before rows move and the chain join can be split, so a text that makes
up a third of the corpus does not land in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import cut_lineage, new_shared_path, slices

KEY_BITS = 64


def _keyed(docs: DataFrame, key_bits: int, with_text: bool) -> DataFrame:
    """id, key, text_sha256 and, if asked for, the text with A-Z lower-cased."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, key long, text_sha256 string" + ", text string" * with_text

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.ascii_lower(pc.fill_null(batch.column(1), ""))
            digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
            high = [int.from_bytes(d[:8], "big") >> (64 - key_bits) << (64 - key_bits) for d in digests]
            signed = pa.array([h - (1 << 64) if h >> 63 else h for h in high], pa.int64())
            columns = [batch.column(0), signed, pa.array([d.hex() for d in digests], pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [texts] * with_text, ["id", "key", "text_sha256", "text"][:3 + with_text])

    return docs.mapInArrow(keys, schema)


def _slot(depth: int) -> Column:
    """The directory slot of a key: its first ``depth`` bits."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def directory_depth(keys: DataFrame, capacity: int, key_bits: int = KEY_BITS) -> tuple[int, set[int]]:
    """Bits of the directory, and the slots whose bucket uses all of them.

    The directory doubles while a slot holds more than ``capacity`` keys. Slots that were
    not overfull before the last doubling keep sharing a bucket with their neighbour.
    """
    depth, split = 0, set()
    while depth < key_bits:
        full = {r[0] for r in keys.groupBy(_slot(depth).alias("slot")).count().where(F.col("count") > capacity).select("slot").collect()}
        if not full:
            break
        depth, split = depth + 1, {s * 2 + half for s in full for half in (0, 1)}
    return depth, split


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4_000_000,
                     key_bits: int = KEY_BITS) -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z; a null text counts as
    empty. The row with the largest id stays. Rows that repeat an id together with its
    text share one fate, as nothing tells them apart. Null ids lose to all others. Other
    columns are ignored, and an empty table gives an empty result. ``capacity`` is how
    many distinct keys a bucket may hold.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = cut_lineage(_keyed(texts, key_bits, with_text=False))
    keys = rows.groupBy("key").agg(F.count("*").alias("n"))
    depth, split = directory_depth(keys, capacity, key_bits)
    slot = _slot(depth)
    bucket = F.when(slot.isin(split), slot).otherwise(F.shiftright(slot, 1) * 2) if split else slot

    shared = keys.where("n > 1").select("key")
    path = new_shared_path(spark, "exact-index")
    entries = _keyed(texts, key_bits, with_text=True).join(shared, "key").withColumn("bucket", bucket)
    entries.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    chain = spark.read.schema(entries.schema).parquet(path)

    links = []
    while True:
        heads = chain.groupBy("bucket", "key").agg(F.max(F.struct("id", "text")).alias("head"))
        compared = chain.join(heads, ["bucket", "key"]).withColumn("same", F.col("text") == F.col("head.text"))
        link = cut_lineage(compared.select("id", "key", "text_sha256", F.col("head.id").alias("keep_id"), F.lit(len(links)).alias("link"), "same"))
        links.append(link.where("same").drop("same"))
        if link.where("not same").isEmpty():
            break
        chain = cut_lineage(compared.where("not same").select(*chain.columns))

    groups = reduce(DataFrame.union, links)
    sizes = groups.groupBy("key", "link").agg(F.count("*").alias("group_size"))
    copies = groups.join(sizes, ["key", "link"]).select("id", "keep_id", "group_size", "text_sha256")
    single = rows.join(shared, "key", "left_anti").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return single.union(copies).select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
