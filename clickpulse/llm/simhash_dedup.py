"""Near duplicates by SimHash fingerprints and BK-trees.

Distinct fingerprints go to shards whose members agree in two of ``max_bits + 2`` blocks of bits, as
any two fingerprints within the radius do for at least one choice of blocks. Each shard builds a
BK-tree: a node's children are keyed by their Hamming distance to it, and a search follows
only edges within the radius. Shards with very many members are dealt anew by the values one or
a few bit flips away, of which no two members far apart share one, so every tree stays small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import cut_lineage, slices
from clickpulse.llm.components import connected_components

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD_LIMIT = 2_000
#: Upper-case letters become lower-case and ASCII white space becomes a space; all else stays.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the 64-bit hashes of all word shingles, repeats included; 0 without words."""
    words = (text or "").encode().translate(NORMAL).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], SEED) for i, j in zip(starts, ends[shingle_words - 1:].tolist())] or [digest(joined, SEED)]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k:k + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, bits): the fingerprint of every row as a signed 64-bit integer."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["id", "bits"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


class BKTree:
    """Children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """All values in the tree within ``radius``."""
        found, values, children = [], self.values, self.children
        open_nodes = [0] if values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(values[node])
            edges = children[node]
            if edges:
                open_nodes += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        return found

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        while new:
            distance = (self.values[node] ^ value).bit_count()
            if distance == 0:
                return
            after = self.children[node].setdefault(distance, new)
            if after == new:
                break
            node = after
        self.values.append(value)
        self.children.append({})


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """(member, root) for each member that hangs together with others of its shard; one row per member."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in members:
        parent[value] = value
        for other in tree.near(value, radius):
            parent[top(other)] = top(value)
        tree.add(value)
    return [(x, root) for x in members if (root := top(x)) != x]


def _masks(radius: int) -> list[int]:
    """All patterns of up to half the radius (rounded up) bits: values within the radius reach a common one."""
    return [sum(1 << b for b in bits) for n in range((radius + 1) // 2 + 1) for bits in combinations(range(BITS), n)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(fingerprints: DataFrame, radius: int, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """(a, b): links that join all distinct ``bits`` reachable by steps of up to ``radius`` differing bits."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    choices = [F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(F.lit(_signed(x | y))).alias("value")) for k, (x, y) in enumerate(combinations(parts, 2))]
    dealt = cut_lineage(fingerprints.select("bits", F.explode(F.array(*choices)).alias("shard")).select("bits", "shard.*"))
    shared = cut_lineage(dealt.groupBy("choice", "value").count().where("count > 1"))
    small = dealt.join(shared.where(F.col("count") <= shard_limit).drop("count"), ["choice", "value"])
    large = dealt.join(shared.where(F.col("count") > shard_limit).drop("count"), ["choice", "value"]).select("bits").distinct()
    flips = F.array(*[F.lit(_signed(m)) for m in _masks(radius)])
    close = large.select("bits", F.explode(flips).alias("mask")).select(F.lit(-1).alias("choice"), F.col("bits").bitwiseXOR(F.col("mask")).alias("value"), "bits")
    shards = small.select("choice", "value", "bits").union(close).groupBy("choice", "value").agg(F.sort_array(F.collect_list("bits")).alias("members")).where(F.size("members") > 1).select("members")

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [pair for members in batch.column(0).to_pylist() for pair in shard_links([x & ((1 << BITS) - 1) for x in members], radius)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return shards.mapInArrow(links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """One row per document: ``id_col``, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable. Texts without words (null ones too) have
    the fingerprint zero, which links like any other. Rows with a null id take part, but never
    name a component unless all its ids are null. Repeated rows share a component. Other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = cut_lineage(simhashes(docs, id_col, text_col, shingle_words))
    distinct = cut_lineage(rows.groupBy("bits").agg(F.min("id").alias("first_id")))
    roots = cut_lineage(connected_components(near_links(distinct, max_bits, shard_limit)))
    joined = distinct.join(roots.withColumnRenamed("node", "bits"), "bits")
    names = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = joined.join(names, "root").select("bits", "component_id")
    groups = distinct.join(linked, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(groups, "bits").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
