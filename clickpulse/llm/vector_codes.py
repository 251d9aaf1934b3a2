"""Short integer codes for vectors, and the error that each code leaves.

Vectors are cut into parts, and each part is written as the number of its nearest codebook entry.
Codebooks start from the first vectors and move to the mean of their parts in a few rounds.
All arithmetic is on integers, so that results don't depend on how rows are spread over tasks.

Each part's distances to a few fixed pivots are computed once and stored with the vectors. In every
round the distances between pivots and entries then bound a part's distance to each entry from
below: the entry of least bound is tried first, and only entries that could still be as near are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import cut_lineage, new_shared_path, slices
from clickpulse.llm.vectors import all_finite, lists, matrix, same_width

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 3
#: Components become floor(SCALE * x).
SCALE = 256
#: Relative margin for rounding in stored pivot distances, far above that of 32-bit floats.
MARGIN = 1e-6
ROWS = 4096
#: A label's rows are spread over so many keys where its total is joined back.
SALTS = 16


def integers(values: np.ndarray) -> np.ndarray:
    """floor(SCALE * x). Values are limited so that a squared distance of whole vectors fits 64 bits."""
    most = int((2.0 ** 62 / values.shape[1]) ** 0.5 / 2)
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -most, most).astype(np.int64)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """``count`` entries (or all) that lie far apart: each is the farthest from those before it."""
    chosen, nearest = [0], np.full(len(entries), np.inf)
    while len(chosen) < min(count, len(entries)):
        nearest = np.minimum(nearest, ((entries - entries[chosen[-1]]).astype(np.float64) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return entries[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - pivots[None]).astype(np.float64) ** 2).sum(axis=2)).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the number of its nearest entry (the lowest of those as near) and the squared distance.

    By the triangle inequality, no entry is nearer than the difference of both distances to a pivot.
    """
    from_entries = distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)), np.float32)
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - from_entries[:, p]), out=bound)
    first = bound.argmin(axis=1)
    reached = ((parts - entries[first]) ** 2).sum(axis=1)
    limit = np.sqrt(reached.astype(np.float64)) * (1 + MARGIN) + MARGIN * (to_pivots.max(axis=1) + from_entries.max())
    row, entry = np.nonzero(bound <= limit[:, None].astype(np.float32))
    squared = ((parts[row] - entries[entry]) ** 2).sum(axis=1)
    starts = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(squared, starts)
    hits = np.flatnonzero(squared == least[row])
    return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per vector: ``id_col``, code, error, label_error, codebooks_sha256.

    ``code`` has two hex digits per part, ``error`` is the squared distance that coding leaves,
    ``label_error`` its sum over all vectors of the label (those without one count together), and
    ``codebooks_sha256`` names the codebooks. Vectors that are null or hold null or non-finite
    components are left out. Shorter vectors count as filled up with zeros. Repeated rows are coded alike
    and each counts. With fewer vectors than ``entries``, codebooks are smaller; an empty table
    gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(all_finite(F.col("vector")))
    rows, width, count = same_width(rows, "vector", parts)
    wide = width // parts
    first = [r["vector"] for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    books = integers(np.array(first, np.float64).reshape(-1, width)).reshape(-1, parts, wide).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(book) for book in books]) if count else books
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            whole = integers(matrix(batch.column(2), width))
            cut = whole.reshape(-1, parts, wide)
            known = np.concatenate([distances(cut[:, p], pivots[p]) for p in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists(whole, pa.int64()), lists(known, pa.float32())], ["id", "label", "vector", "to_pivots"])

    path = new_shared_path(spark, "vector-parts")
    rows.mapInArrow(measure, f"{kinds}, vector array<long>, to_pivots array<float>").write.parquet(path)
    stored = spark.read.parquet(path)

    def coded(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Each batch with its parts, their codes and squared distances."""
        for batch in slices(batches, ROWS):
            cut = matrix(batch.column("vector"), width).reshape(-1, parts, wide)
            known = matrix(batch.column("to_pivots"), parts * pivots.shape[1]).reshape(-1, parts, pivots.shape[1])
            found = [nearest_entries(cut[:, p], known[:, p], books[p], pivots[p]) for p in range(parts)]
            yield batch, cut, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    sums = [f"s{i}" for i in range(wide)]
    for _ in range(rounds if count else 0):
        def add_up(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((parts, books.shape[1], wide + 1), np.int64)
            for _, cut, codes, _ in coded(batches, books):
                for p in range(parts):
                    np.add.at(totals[p], codes[:, p], np.pad(cut[:, p], ((0, 0), (0, 1)), constant_values=1))
            part, entry = np.nonzero(totals[:, :, -1])
            columns = [part, entry, *totals[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", *sums, "n"])

        schema = "part long, entry long, " + "".join(f"{s} long, " for s in sums) + "n long"
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in (*sums, "n")]
        books = books.copy()
        for total in stored.mapInArrow(add_up, schema).groupBy("part", "entry").agg(*exact).collect():
            books[total["part"], total["entry"]] = [int(total[s]) // int(total["n"]) for s in sums]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, squared in coded(batches, books):
            texts = pa.array(["".join(f"{c:02x}" for c in row) for row in codes.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), texts, pa.array(squared.sum(axis=1), pa.int64())], ["id", "label", "code", "error"])

    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    codes = cut_lineage(stored.mapInArrow(encode, f"{kinds}, code string, error long"))
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("id", "code"), F.lit(SALTS))
    told = codes.join(totals, F.col("label").eqNullSafe(F.col("of")) & (salt == F.col("part")))
    return told.select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
