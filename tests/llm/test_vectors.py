"""Vector codes and nearest neighbours against brute force, on small tables with odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm.vector_codes import encode_vectors, integers
from clickpulse.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code string, list string"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 32)).astype(np.float32)
    vectors[100:160] = vectors[7]  # one vector very often
    vectors[200:220] = vectors[9] + random.normal(size=(20, 32)).astype(np.float32) * 0.001
    odd = [None, [float("nan")] + [1.0] * 31, [float("inf")] + [0.0] * 31, [None] + [1.0] * 31, [0.0] * 32, [1e-30] * 32, [1e30] * 32]
    every = [v.tolist() for v in vectors] + odd
    return [(3 * i, v, [None, 1, 1, 1, 2][i % 5], "a", "b", "c") for i, v in enumerate(every)]


def usable(vector):
    return vector is not None and None not in vector and bool(np.isfinite(vector).all())


def plain_codes(rows):
    kept = sorted((r for r in rows if usable(r[1])), key=lambda r: r[0])
    parts = integers(np.array([r[1] for r in kept], np.float32)).reshape(len(kept), 16, -1)
    books = [[entry for entry in parts[:64, p]] for p in range(16)]
    for turn in range(3):
        squared = np.stack([((parts[:, p, None] - np.array(books[p])) ** 2).sum(axis=2) for p in range(16)], axis=1)
        codes = squared.argmin(axis=2)
        for p in range(16 if turn < 2 else 0):
            for e in set(codes[:, p]):
                inside = parts[codes[:, p] == e, p]
                books[p][e] = inside.sum(axis=0) // len(inside)
    errors, by_label = squared.min(axis=2).sum(axis=1).tolist(), {}
    for row, error in zip(kept, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(r[0], "".join(f"{c:02x}" for c in code), e, by_label[r[2]], digest) for r, code, e in zip(kept, codes, errors)}


@pytest.mark.parametrize("count", [307, 20, 1])
def test_codes(spark, rows, count):
    found = encode_vectors(spark.createDataFrame(rows[-count:] if count > 1 else rows[:1], SCHEMA).repartition(4)).collect()
    assert {tuple(r) for r in found} == plain_codes(rows[-count:] if count > 1 else rows[:1])


@pytest.mark.parametrize("options", [{"recall": 1.0}, {"recall": 1.0, "most_cell_rows": 7}])
def test_nearest_are_those_of_brute_force(spark, rows, options):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {}
    for r in nearest_vectors(df, F.col("vec_id") % 2 == 0, **options).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    kept = [r for r in rows if usable(r[1]) and any(r[1])]
    ids, vectors = np.array([r[0] for r in kept]), np.array([np.array(r[1], np.float32) for r in kept], np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(found) == {i for i in ids.tolist() if i % 2 == 0}
    hits = 0
    for i in np.flatnonzero(ids % 2 == 0):
        cosine = np.round((unit * unit[i]).sum(axis=1), 12)
        cosine[i] = -2
        best = np.lexsort((ids, -cosine))[:5]
        near = sorted(found[ids[i]])
        assert [rank for rank, _, _ in near] == [1, 2, 3, 4, 5]
        hits += len({v for _, v, _ in near} & set(ids[best].tolist()))
        for _, v, score in near:
            assert score == pytest.approx(cosine[ids == v][0], abs=1e-9)
    assert hits >= 0.97 * 5 * len(found)


def test_recall_on_an_index_larger_than_its_sample(spark, monkeypatch):
    from clickpulse.llm import vector_search
    monkeypatch.setattr(vector_search, "SAMPLE", 300)
    vectors = np.random.default_rng(5).normal(size=(3000, 24)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").repartition(4)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect()
    hits = 0
    for r in found:
        cosine = unit @ unit[r["query_id"]]
        cosine[r["query_id"]] = -2
        assert len(r["near"]) == 5
        hits += len(set(np.argsort(-cosine)[:5].tolist()) & set(r["near"]))
    assert len(found) == 150 and hits >= 0.9 * 750


def test_few_and_repeated_vectors(spark):
    rows = [(0, [1.0, 0.0], None), (0, [1.0, 0.0], None), (2, [1.0, 1.0], 1), (None, [1.0, 0.0], 1), (3, [2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    near = nearest_vectors(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in near] == [(1, 3), (2, 2)]
    assert [r["score"] for r in near] == pytest.approx([1.0, 0.5 ** 0.5])
    assert encode_vectors(df).count() == 5


def test_no_vectors(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert encode_vectors(df).collect() == []
    assert nearest_vectors(df, F.col("vec_id") % 2 == 0).collect() == []
