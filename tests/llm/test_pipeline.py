"""The stages of the corpus pipeline on small tables with odd rows. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id string, copies string, doc string"
LABELS = "doc_id long, quality int, toxic int"


def document(doc_id, text, source="web"):
    return (doc_id, text, None, source, None, "r", "i", "c", "d")


def prose(rng, n):
    return " ".join(rng.choice("bcdfgh") + rng.choice("aeiou") + rng.choice("klmnprst") for _ in range(n))


def ids_and_texts(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(600):
        toxic = int(i % 5 == 0)
        rows.append(document(i, prose(rng, rng.randint(20, 60)) + " scum moron" * toxic, rng.choice(["web", "books", None])))
        labels.append((i, 1, toxic))
    rows += [document(1000, rows[1][1].upper()), document(1001, None), document(1002, ""), document(None, prose(rng, 20)), document(None, None, None), document(1003, prose(rng, 20_000))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*labels, (None, None, None), (3, None, None)], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_clean_documents_once(spark, tables):
    encoded = corpus_pipeline.run(spark, tables).collect()
    found = {r["doc_id"] for r in encoded}
    assert encoded and all(r["restored"] for r in encoded)
    assert not found & {i for i in range(600) if i % 5 == 0}
    assert 1 not in found  # the copy with the larger id stays


def test_pipeline_output_has_the_words_of_the_mix(spark, tmp_path):
    rng = random.Random(12)
    rows = [document(i, prose(rng, rng.randint(20, 60)) + " scum moron" * (i % 5 == 0), f"source {rng.randrange(20)}") for i in range(600)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    words = {r[0]: len(r[1].split()) for r in rows}
    clean = sum(n for i, n in words.items() if i % 5)
    found = sum(words[r["doc_id"]] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert found == pytest.approx(1.5 * clean, rel=0.05)


def test_exact_copies_with_repeated_and_null_ids(spark):
    rows = [(5, "A b"), (5, "other"), (7, "a B"), (8, "x"), (8, "x"), (8, "X"), (None, "n"), (None, "N"), (None, "m"), (None, "x"), (9, None), (3, "")]
    docs = spark.createDataFrame([document(*r) for r in rows], SCHEMA)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    found = ids_and_texts(kept)
    assert sorted((i, (t or "").lower()) for i, t in found if i is not None) == [(5, "other"), (7, "a b"), (8, "x"), (9, "")]
    assert sorted(t.lower() for i, t in found if i is None) == ["m", "n"]


def test_near_copies_with_repeated_and_null_ids(spark):
    rng = random.Random(2)
    first, second, third = (prose(rng, 400) for _ in range(3))
    rows = [(5, first), (2, first.upper()), (5, second), (6, third), (6, third), (None, second + " "), (9, None), (4, " ")]
    docs = spark.createDataFrame([document(*r) for r in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert ids_and_texts(kept) == sorted([(2, first.upper()), (6, third), (None, second + " "), (4, " ")], key=str)


def test_mix_repeats_each_document_at_most_twice(spark):
    rows = [(1, "a b c", "web"), (1, "", "web"), (1, None, "web"), (2, "d e", None), (3, "f " * 50, "books"), (3, "g", "books"), (None, "h i", None)]
    docs = spark.createDataFrame([document(*r) for r in rows], SCHEMA)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.schema.names == docs.schema.names
    found = [tuple(r)[:2] for r in mixed.collect()]
    assert set(found) <= {r[:2] for r in rows}
    assert all(found.count(r) <= 2 for r in found)
    assert found.count((1, "")) == found.count((1, None)) == 1


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, tables, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), tables).count() == 0
