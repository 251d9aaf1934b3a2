"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each lane modulo a power of two. The order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its vector. The
first lanes (modulo 2**64) come from a digest of the whole paragraph and decide equality;
the others (modulo 2**32) count its word shingles with random signs, so that the angle
between two fingerprints tells how alike the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import BASE, INVERSE, cut_lineage, powers, slices, tasks_for

EXACT_LANES = 4
LIKENESS_LANES = 128
SHINGLE_WORDS = 3


class Fingerprinter:
    def __init__(self) -> None:
        self.grow(1 << 16)

    def grow(self, n: int) -> None:
        """Powers of the base, and of its inverse, modulo 2**64 for texts of up to ``n`` bytes."""
        self.power, self.undo = powers(BASE, n), powers(INVERSE, n)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(equality lanes, likeness lanes) of a text; both are zero for an empty one."""
        raw = text.encode("utf-8", "replace")
        if not raw:
            return np.zeros(EXACT_LANES, np.uint64), np.zeros(LIKENESS_LANES, np.int32)
        digests = b"".join([hashlib.blake2b(p, digest_size=8 * EXACT_LANES).digest() for p in raw.split(b"\n")])
        exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64)
        return exact, self.likeness(raw)

    def likeness(self, raw: bytes) -> np.ndarray:
        data = np.frombuffer(raw, np.uint8)
        if len(data) >= len(self.power):
            self.grow(2 * len(data))
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = data > 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(LIKENESS_LANES, np.int32)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.power[:len(data)], out=sums[1:])
        paragraph = np.searchsorted(np.flatnonzero(data == 10), starts)
        last = np.searchsorted(paragraph, paragraph, side="right") - 1
        until = ends[np.minimum(np.arange(len(starts)) + SHINGLE_WORDS - 1, last)]
        hashed = (sums[until] - sums[starts]) * self.undo[starts]
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        hashed >>= np.uint64(40)
        signs = (hashed & np.uint64(1)).astype(np.int64) * 2 - 1
        lanes = (hashed >> np.uint64(1)).astype(np.int64) % LIKENESS_LANES
        return np.bincount(lanes, weights=signs, minlength=LIKENESS_LANES).astype(np.int64).astype(np.int32)


def to_text(vector: tuple[np.ndarray, np.ndarray]) -> str:
    return vector[0].astype("<u8").tobytes().hex() + vector[1].astype("<i4").tobytes().hex()


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = bytes.fromhex(fingerprint)
    return np.frombuffer(raw[:8 * EXACT_LANES], "<u8"), np.frombuffer(raw[8 * EXACT_LANES:], "<i4")


def insert(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after adding ``paragraphs`` (a text) anywhere between others."""
    return to_text(tuple(a + b for a, b in zip(from_text(fingerprint), from_text(paragraphs), strict=True)))


def delete(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after taking ``paragraphs`` (the fingerprint of a text) out."""
    return to_text(tuple(a - b for a, b in zip(from_text(fingerprint), from_text(paragraphs), strict=True)))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """0 (nothing in common) to 1 (equal), estimated from the fingerprints alone."""
    if np.array_equal(a[0], b[0]):
        return 1.0
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    sizes = float(np.sqrt((x @ x) * (y @ y)))
    return min(1.0, max(0.0, float(x @ y) / sizes)) if sizes else 0.0


def _ranges(docs: DataFrame, parts: int) -> tuple[Column, dict[int, int]]:
    """The range of each id, largest ids first, and for the first id of each range the range before it."""
    edges = np.array(sorted(set(docs.select(F.percentile_approx("id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or [])), np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(edges) - np.searchsorted(edges, ids.to_numpy(np.int64)), dtype="int32")

    tops = docs.select("id", range_of("id").alias("range")).groupBy("range").agg(F.max("id").alias("top")).orderBy("range").collect()
    return range_of("id"), {row["top"]: tops[i - 1]["range"] for i, row in enumerate(tops)}


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, and how alike they are.

    The edited text replaces the last half of the code points (rounded down) by the first as many
    (or all) of the next document's, in descending order of ids; the first document follows
    the last. Returns one row per document: ``id_col``, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.

    Null texts count as empty; two empty texts are equal. Ids are whole numbers; null ids come
    last, and rows that repeat an id are ordered by text. Other columns are ignored. A table
    of one row is its own next document, and an empty table gives an empty result.

    Texts move once: ids are cut to ranges, and the first document of each range is also sent
    to the range before.
    """
    least = -(1 << 63)
    texts = docs.select(F.col(id_col).alias("own_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = tasks_for(docs)
    range_of, before = _ranges(cut_lineage(texts.select("id")), max(2, parts))
    own = texts.withColumn("range", range_of)
    if before:
        links = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        extra = F.when(F.col("id").isin(list(before)), F.array(F.struct(F.col("range"), F.lit(False)), F.struct(links[F.col("id")].alias("range"), F.lit(True))))
        own = own.select("own_id", "id", "text", F.explode(F.coalesce(extra, F.array(F.struct(F.col("range"), F.lit(False))))).alias("at"))
        own = own.select("own_id", "id", "text", F.col("at.range").alias("range"), F.col("at.col2").alias("next_only"))
    else:
        own = own.withColumn("next_only", F.lit(False))
    laid = own.repartitionById(max(2, parts), "range").sortWithinPartitions("range", "next_only", F.desc("id"), "text").select("own_id", "text", "next_only")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker, waiting = Fingerprinter(), None
        for batch in slices(batches):
            rows = []
            for own_id, text, next_only in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                vector = maker.vector(text)
                if waiting is not None:
                    this_id, this, mine = waiting
                    half = len(this) // 2
                    edited = this[:len(this) - half] + text[:half]
                    changed = maker.vector(edited)
                    rows.append((this_id, len(this), hashlib.sha256(edited.encode()).hexdigest(), to_text(mine), to_text(changed), likeness(mine, changed), likeness(mine, vector)))
                waiting = None if next_only else (own_id, text, vector)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema, strict=True)], schema=schema)

    schema = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    result = laid.mapInArrow(compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return result.withColumnRenamed("id", id_col)
