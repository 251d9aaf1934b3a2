"""Cutting repeated passages against brute force. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from clickpulse.llm.repeated_passages import _spans, cut_repeated_passages, previous_factors

LENGTH = 50


def brute(rows):
    first = {}
    for i, t in rows:
        for k in range(len(t) - LENGTH + 1):
            first[t[k:k + LENGTH]] = min(i, first.get(t[k:k + LENGTH], i))
    for i, t in rows:
        gone = bytearray(len(t))
        for k in range(len(t) - LENGTH + 1):
            if first[t[k:k + LENGTH]] < i:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        yield i, len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone, strict=True) if not g)).hexdigest()


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_repeated_passages(spark, at_once):
    rng = random.Random(11)
    letters = "abcdeé \n日"
    passages = ["".join(rng.choices(letters, k=n)) for n in (49, 50, 51, 90, 300)] + ["a" * 120, "ab" * 40]
    rows = []
    for i in rng.sample(range(1000), 90):
        parts = ["".join(rng.choices(letters, k=rng.randint(0, 70))) for _ in range(4)]
        rows.append((i, "".join(p + rng.choice([*passages, "", ""]) for p in parts)))
    copy = rows[0][1]
    rows += [(2000 + i, copy) for i in range(12)] + [(3000, None), (3001, ""), (3002, "x" * 5000), (3003, "x" * 49), (3004, "x" * 60), (3005, "short"), (3006, "short"), (3007, "a\0" * 40), (3008, "a\0" * 40 + "b")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, anchor string").repartition(4)
    found = {tuple(r)[:5] for r in cut_repeated_passages(docs, at_once=at_once).collect()}
    assert found == set(brute([(i, (t or "").encode()) for i, t in rows]))


def test_contexts_of_one_anchor_are_judged_as_they_come():
    found, before_the_end = [], []

    def batches():
        for i in range(0, 400, 4):
            yield pa.RecordBatch.from_pydict({"anchor": [1] * 4, "id": range(i, i + 4), "start": [0] * 4, "stop": pa.nulls(4, pa.int64()), "context": [b"x" * LENGTH] * 4})
        before_the_end.append(len(found))

    for spans in _spans(LENGTH, 10)(batches()):
        found += spans["id"].to_pylist()
    assert before_the_end[0] >= 400 - 2 * 10 - 4
    assert set(found) == set(range(1, 400))


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert cut_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = "the same words again and again, long enough to be a passage of its own"
    found = cut_repeated_passages(spark.createDataFrame([(1, text), (1, text), (None, None)], schema)).collect()
    assert sorted(r["n_removed"] for r in found) == [0, 0, 0]


@pytest.mark.parametrize("letters", [b"ab", b"a\0", b"a", bytes(range(256))])
def test_longest_previous_factors(letters):
    rng = random.Random(7)
    contexts = [bytes(rng.choices(letters, k=rng.randint(5, 12))) for _ in range(60)]
    ids = np.sort([rng.randrange(30) for _ in contexts])
    suffixes = [(c, i, text[i:]) for c, text in enumerate(contexts) for i in range(len(text) - 4)]
    found = list(zip(*(x.tolist() for x in previous_factors(contexts, ids, 5))))
    assert [f[:2] for f in found] == [s[:2] for s in suffixes]
    for (c, _, suffix), (_, _, longest) in zip(suffixes, found):
        earlier = [other for o, _, other in suffixes if ids[o] < ids[c]]
        assert longest == max((next((k for k, (a, b) in enumerate(zip(suffix, e)) if a != b), min(len(suffix), len(e))) for e in earlier), default=0)
