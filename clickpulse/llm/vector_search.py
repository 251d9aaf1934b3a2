"""Nearest neighbours by cosine: lists around centroids, scanned a block of dimensions at a time.

Every vector belongs to the list of its nearest centroid. Centroids are fitted on a bounded sample; how
many lists a query needs is measured on sampled vectors against all others, so that the wanted
recall is reached whatever the data look like. Lists are cut into cells of bounded size, and every query
goes to each cell of its nearest lists.

In a cell, vectors are rotated, after which any block of dimensions is a random view of them. Distances
are added up block by block. After each, a pair is given up if its partial distance is so large that
the full one is very unlikely to be among the nearest. Pairs that remain get their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.llm.common import cut_lineage, new_shared_path, slices, tasks_for
from clickpulse.llm.vectors import all_finite, matrix, same_width

SAMPLE = 16_384
MOST_LISTS = 1024
#: Share of the true neighbours that the chosen lists hold, measured on PROBES sampled vectors.
RECALL = 0.96
PROBES = 256
MOST_CELL_ROWS = 200_000
#: Dimensions added at a time, and the standard deviations by which a partial distance may mislead.
BLOCK = 16
DEVIATIONS = 2.5
#: Rows and queries compared at once in a task.
ROWS, QUERIES = 2048, 512
SEED = 11


def scaled(vectors: np.ndarray) -> np.ndarray:
    """64-bit vectors with the largest component between 0.5 and 1; powers of two leave cosines as they are."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = scaled(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))[0].astype(np.float32)


def fit_centroids(sample: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Unit vectors in the middle of ``count`` groups of the sample; a group that runs empty keeps its own."""
    centroids = sample[np.random.default_rng(SEED).choice(len(sample), count, replace=False)]
    for _ in range(turns):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-6, sums / np.maximum(norms, 1e-6), centroids)
    return centroids


class Found:
    """The ``k`` nearest candidates so far of each query; the smaller id wins ties."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.queries = k, queries
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(pair) for pair in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        self.query, self.id, self.score = query[best], ids[order][best], score[order][best]

    def reach(self) -> np.ndarray:
        """Squared distance of each query's ``k``-th candidate; infinite while there are fewer."""
        full = np.flatnonzero(np.bincount(self.query, minlength=self.queries) == self.k)
        reach = np.full(self.queries, np.inf)
        reach[full] = 2 - 2 * self.score[np.searchsorted(self.query, full, side="right") - 1]
        return reach


def hopeful_pairs(queries: np.ndarray, rows: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of rotated unit vectors that may be within the squared distance ``reach`` of the query.

    A pair goes on to the next block of dimensions only while the distance estimated from those seen is
    within ``DEVIATIONS`` of ``reach``. While most pairs are left, all are added up as one product.
    """
    width = queries.shape[1]
    partial = np.zeros((len(queries), len(rows)), np.float32)
    query = row = None
    for start in range(0, width, BLOCK):
        q, r = queries[:, start:start + BLOCK], rows[:, start:start + BLOCK]
        seen = min(start + BLOCK, width)
        limit = (reach * seen / width * (1 + DEVIATIONS / seen ** 0.5 * (seen < width)) ** 2 + 1e-5).astype(np.float32)
        if query is None:
            partial += (q ** 2).sum(axis=1)[:, None] + (r ** 2).sum(axis=1) - 2 * (q @ r.T)
            left = partial <= limit[:, None]
            if seen == width or np.count_nonzero(left) * 8 < left.size:
                query, row = np.nonzero(left)
                partial = partial[query, row]
        else:
            partial += ((q[query] - r[row]) ** 2).sum(axis=1)
            left = partial <= limit[query]
            query, row, partial = query[left], row[left], partial[left]
    return query, row


def search(queries: np.ndarray, query_ids: np.ndarray, reach: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, turn: np.ndarray) -> Found:
    """The ``k`` nearest rows of each query, of those that are nearer than ``reach``; never the query itself."""
    found = Found(len(queries), k)
    rotated, queries = unit(queries) @ turn, scaled(queries)
    norms = np.sqrt((queries * queries).sum(axis=1))
    for start in range(0, len(rows), ROWS):
        block, block_ids = scaled(rows[start:start + ROWS]), ids[start:start + ROWS]
        query, row = hopeful_pairs(rotated, unit(block) @ turn, np.minimum(reach, found.reach()))
        other = block_ids[row] != query_ids[query]
        query, row = query[other], row[other]
        block_norms = np.sqrt((block * block).sum(axis=1))
        found.add(query, block_ids[row], (queries[query] * block[row]).sum(axis=1) / (norms[query] * block_norms[row]))
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    recall: float = RECALL, most_cell_rows: int = MOST_CELL_ROWS) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` nearest other vectors of each query by cosine, nearest first.

    ``is_query`` is a condition on the table's columns; all rows are candidates. Ties go to the
    smaller id. With fewer than ``k`` other vectors, all are given. Scores are exact; on average about
    ``recall`` of the true neighbours are found. Vectors that are null, all zeros or hold null or
    non-finite components take no part, nor do rows without an id. Shorter vectors count as filled up with
    zeros. Of rows that repeat an id, the smallest vector asks, and the nearest is found. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & all_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    rows, width, count = same_width(rows, "vector")
    kind = rows.schema["vector"].dataType.simpleString()
    turn = rotation(width)
    picked = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).select("id", "vector").toPandas()
    sample, sample_ids = np.array(picked["vector"].tolist(), np.float64).reshape(-1, width), picked["id"].to_numpy(np.int64)
    centroids = fit_centroids(unit(sample), min(MOST_LISTS, int(np.ceil(count ** 0.5)))) if count else np.zeros((1, width), np.float32)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            nearest = (unit(matrix(batch.column(1), width)) @ centroids.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int64())], ["id", "vector", "asks", "list"])

    path = new_shared_path(spark, "vector-lists")
    rows.mapInArrow(assign, f"id long, vector {kind}, asks boolean, list long").write.parquet(path)
    index = spark.read.parquet(path)
    sizes = np.zeros(len(centroids), np.int64)
    for r in index.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]

    def list_order(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lists by nearness to each query, and how many vectors the nearer ones hold."""
        order = np.argsort(-(unit(queries) @ centroids.T), axis=1, kind="stable")
        return order, np.cumsum(sizes[order], axis=1) - sizes[order]

    probes, probe_ids = sample[:PROBES], sample_ids[:PROBES]

    def true_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Found(len(probes), k)
        for batch in slices(batches, ROWS):
            if batch.num_rows:
                near = search(probes, probe_ids, found.reach(), matrix(batch.column(1), width), batch.column(0).to_numpy(), k, turn)
                place = dict(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
                # only the list of a neighbour matters here, so it stands in for the id
                found.add(near.query, np.array([place[i] for i in near.id.tolist()], np.int64), near.score)
        yield pa.RecordBatch.from_arrays([pa.array(found.query), pa.array(found.id), pa.array(found.score)], ["probe", "list", "score"])

    first = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "list"))
    truth = index.select("id", "vector", "list").mapInArrow(true_neighbours, "probe long, list long, score double").withColumn("rank", first).where(F.col("rank") <= k).collect()
    order, before = list_order(probes) if count else (np.zeros((0, 1), int), np.zeros((0, 1), int))
    needed = [before[t["probe"], order[t["probe"]] == t["list"]][0] for t in truth]
    enough = max(float(np.quantile(needed, recall)) if needed else 0.0, k)

    most = max(1, min(most_cell_rows, 2 * count // len(centroids)))
    pieces = np.maximum(-(-sizes // most), 1)
    first_cell = np.cumsum(pieces) - pieces

    def search_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, QUERIES):
            found = search(matrix(batch.column(1), width), batch.column(0).to_numpy(), np.full(batch.num_rows, np.inf), sample, sample_ids, k, turn)
            offsets = pa.array(np.searchsorted(found.query, np.arange(batch.num_rows + 1)), pa.int32())
            known = pa.StructArray.from_arrays([pa.array(found.id), pa.array(found.score)], ["vec_id", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, known), pa.array(found.reach())], ["id", "vector", "known", "reach"])

    def to_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every cell of the lists it needs."""
        for batch in slices(batches, 64):
            queries = matrix(batch.column(1), width)
            order, before = list_order(queries)
            query, place = np.nonzero(before <= enough)
            chosen = order[query, place]
            copies = pieces[chosen]
            cell = np.arange(copies.sum()) + np.repeat(first_cell[chosen] - np.cumsum(copies) + copies, copies)
            query = np.repeat(query, copies)
            yield pa.RecordBatch.from_arrays([pa.array(cell), *(batch.column(c).take(pa.array(query)) for c in (0, 2, 1))], ["cell", "id", "reach", "vector"])

    def search_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by cell, those without a reach first: these are searched, the others ask."""
        cell, held = None, []
        for batch in slices(batches, QUERIES):
            cells, asks = batch.column(0).to_numpy(), batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            values, ids = matrix(batch.column(3), width), batch.column(1).to_numpy()
            edges = np.flatnonzero(np.diff(cells * 2 + asks, prepend=-1))
            for start, end in zip(edges, [*edges[1:], len(cells)]):
                if cells[start] != cell:
                    cell, held = cells[start], []
                if not asks[start]:
                    held.append((values[start:end], ids[start:end]))
                elif held:
                    held = [tuple(np.concatenate(part) for part in zip(*held))]
                    reach = batch.column(2).slice(start, end - start).to_numpy()
                    found = search(values[start:end], ids[start:end], reach, *held[0], k, turn)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[start:end][found.query]), pa.array(found.id), pa.array(found.score)], ["query_id", "vec_id", "score"])

    asking = index.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asking = cut_lineage(asking.mapInArrow(search_sample, f"id long, vector {kind}, known array<struct<vec_id:long,score:double>>, reach double"))
    queries = asking.select("id", "vector", "reach").mapInArrow(to_cells, f"cell long, id long, reach double, vector {kind}")
    cell_of = F.element_at(F.lit(first_cell.tolist()), F.col("list").cast("int") + 1) + F.pmod(F.xxhash64("id", "vector"), F.element_at(F.lit(pieces.tolist()), F.col("list").cast("int") + 1))
    dealt = index.select(cell_of.alias("cell"), "id", F.lit(None).cast("double").alias("reach"), "vector").union(queries)
    cells = dealt.repartition(tasks_for(vectors), "cell").sortWithinPartitions("cell", F.col("reach").isNotNull())
    near = cells.mapInArrow(search_cells, "query_id long, vec_id long, score double")
    known = asking.select(F.col("id").alias("query_id"), F.explode("known").alias("near")).select("query_id", "near.*")
    best = near.union(known).repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
