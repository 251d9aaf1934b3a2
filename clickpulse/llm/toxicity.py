"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct lower-case words and their first letters, hashed to ``TERMS``
numbers. Besides a weight, each term has a short vector; the product of two terms' vectors is
the weight of the pair, so the model learns that an insult next to a mention of a group counts
for more than either alone. It is trained on a bounded sample of labelled texts and applied to
whole texts in the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import BASE, INVERSE, powers, slices

TERMS = 1 << 18
FACTORS = 4
PREFIX_BYTES = 4
LEAST_LIFT = 0.2
STANDARD_ERRORS = 2.2
#: Terms that are tried in pairs, the least share of texts with (and without) them, and how sure a pair must be.
PAIR_TERMS = 1000
LEAST_SHARE = 0.02
PAIR_STANDARD_ERRORS = 8
MOST_TRAINING_ROWS = 20_000
EPOCHS = 6


class TermHasher:
    """Distinct hashed terms of a text, as sorted numbers below ``TERMS``."""

    def __init__(self) -> None:
        self.grow(1 << 16)

    def grow(self, n: int) -> None:
        self.power, self.undo = (powers(x, n) for x in (BASE, INVERSE))

    def terms(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
        if len(data) >= len(self.power):
            self.grow(2 * len(data))
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ((data >= 97) & (data <= 122)) | (data >= 128) | ((data >= 48) & (data <= 57))
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.power[:len(data)], out=sums[1:])
        words = (sums[ends] - sums[starts]) * self.undo[starts]
        prefixes = (sums[np.minimum(ends, starts + PREFIX_BYTES)] - sums[starts]) * self.undo[starts] + np.uint64(1)
        hashed = np.concatenate([words, prefixes])
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        return np.unique((hashed >> np.uint64(46)).astype(np.int32))


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, terms: np.ndarray) -> float:
        v = self.vectors[terms]
        return self.bias + float(self.weights[terms].sum()) + 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())

    def score(self, terms: np.ndarray) -> float:
        return 1.0 / (1.0 + np.exp(-min(30.0, max(-30.0, self.margin(terms)))))


def telling_terms(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Mask of the terms whose share of toxic texts differs from that of others beyond chance.

    Without it the small weights of thousands of neutral terms would decide over long texts.
    """
    toxic = labels == 1
    logs, errors = [], 0.0
    for group in (toxic, ~toxic):
        inside = [examples[i] for i in np.flatnonzero(group)]
        seen = np.bincount(np.concatenate([*inside, np.zeros(0, np.int32)]), minlength=TERMS) + 0.5
        logs.append(np.log(seen / (len(inside) + 1)))
        errors = errors + 1 / seen
    return np.abs(logs[0] - logs[1]) > LEAST_LIFT + STANDARD_ERRORS * np.sqrt(errors)


def telling_pairs(examples: list[np.ndarray], labels: np.ndarray, neutral: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms that tell only together, and a matrix with 1 or -1 for each pair that toxic texts hold more or less often.

    A pair counts if its share of toxic texts differs from that of others far beyond chance and beyond what either
    term explains. The ``PAIR_TERMS`` most even terms are tried: rare ones seldom meet, and those of nearly
    every text add nothing to the other. Repeated texts count once.
    """
    distinct = list({(e.tobytes(), label): i for i, (e, label) in enumerate(zip(examples, labels))}.values())
    seen = np.bincount(np.concatenate([examples[i] for i in distinct]), minlength=TERMS) / len(distinct)
    even = np.where(neutral, np.minimum(seen, 1 - seen), 0)
    chosen = np.argsort(-even, kind="stable")[:PAIR_TERMS]
    chosen = np.sort(chosen[even[chosen] > LEAST_SHARE])
    holds = np.stack([np.isin(chosen, examples[i], assume_unique=True) for i in distinct]).astype(np.float32)
    toxic = holds[labels[distinct] == 1]
    both, found = (holds.T @ holds).astype(np.float64), (toxic.T @ toxic).astype(np.float64)
    single = np.diag(found) / np.diag(both)  # how often texts with the term are toxic
    expected = both * single[:, None] * single * len(distinct) / max(len(toxic), 1)
    excess = found - expected
    found = np.abs(excess) > LEAST_LIFT * expected + PAIR_STANDARD_ERRORS * np.sqrt(expected + 1)
    np.fill_diagonal(found, False)
    kept = found.any(axis=1)
    return chosen[kept], (np.sign(excess) * found)[np.ix_(kept, kept)]


def fit(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Train on lists of terms by AdaGrad on the logistic loss; both labels weigh the same in all."""
    random = np.random.default_rng(seed)
    model = FactorizationMachine(0.0, np.zeros(TERMS), random.normal(0, 0.01, (TERMS, FACTORS)))
    positive = float(labels.sum())
    if not 0 < positive < len(labels):
        model.bias = 0.0 if not len(labels) else (5.0 if positive else -5.0)
        return model
    telling = telling_terms(examples, labels)
    paired, signs = telling_pairs(examples, labels, ~telling)
    telling[paired] = True
    examples = [terms[telling[terms]] for terms in examples]
    model.vectors[~telling] = 0
    if len(paired):  # from near zero, vectors of terms that are neutral alone would hardly move
        sizes, directions = np.linalg.eigh(signs)
        largest = np.argsort(-sizes)[:FACTORS]
        model.vectors[paired, :len(largest)] += directions[:, largest] * np.sqrt(np.maximum(sizes[largest], 0))
    weight = np.where(labels == 1, len(labels) / (2 * positive), len(labels) / (2 * (len(labels) - positive)))
    seen_w, seen_v, seen_b = np.full(TERMS, 1e-6), np.full((TERMS, FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(examples))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            terms, sizes = np.concatenate([examples[r] for r in rows]), np.array([len(examples[r]) for r in rows])
            row = np.repeat(np.arange(len(rows)), sizes)
            v = model.vectors[terms]
            total, squares = (np.stack([np.bincount(row, x[:, f], len(rows)) for f in range(FACTORS)], axis=1) for x in (v, v ** 2))
            margin = model.bias + np.bincount(row, model.weights[terms], len(rows)) + 0.5 * (total ** 2 - squares).sum(axis=1)
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows])
            by_term = np.repeat(error, sizes)
            used, where = np.unique(terms, return_inverse=True)
            grad_w = np.bincount(where, by_term) / len(rows) + decay * model.weights[used]
            pull = by_term[:, None] * (np.repeat(total, sizes, axis=0) - v)
            grad_v = np.stack([np.bincount(where, pull[:, f]) for f in range(FACTORS)], axis=1) / len(rows) + decay * model.vectors[used]
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * 0.1 * grad_v / np.sqrt(seen_v[used])
            grad_b = float(error.mean())
            seen_b += grad_b ** 2
            model.bias -= rate * grad_b / seen_b ** 0.5
    return model


def held_out(id_column: Column) -> Column:
    """A fifth of the ids, chosen by checksum; their labels are never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_rows: int = MOST_TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``most_rows`` labelled documents that are not held out, chosen by hash of their id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col))).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(most_rows)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id").select("_id", "_text", "_label")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TermHasher()
        for batch in slices(batches):
            terms = [hasher.terms(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), pa.array(terms, pa.binary()), batch.column(2).cast(pa.int32())], ["id", "terms", "label"])

    found = sorted((r["id"], bytes(r["terms"]), r["label"]) for r in rows.mapInArrow(features, "id string, terms binary, label int").toLocalIterator())
    return fit([np.frombuffer(t, np.int32) for _, t, _ in found], np.array([label for *_, label in found], np.float64))


def keep_clean(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged and without moving any."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights.astype(np.float32), model.vectors.astype(np.float32)))

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        hasher, machine = TermHasher(), FactorizationMachine(*shared.value)
        return pa.array([bool(machine.score(hasher.terms(t)) < threshold) for t in texts.to_pylist()], pa.bool_())

    return docs.where(clean(text_col))


def score_texts(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, score (0 to 1), predicted (1 from 0.5 on).

    Null and empty texts have no terms and get the score of the bias. Repeated rows score alike,
    other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights.astype(np.float32), model.vectors.astype(np.float32)))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, machine = TermHasher(), FactorizationMachine(*shared.value)
        for batch in slices(batches):
            values = [float(machine.score(hasher.terms(t))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], ["id", "score"])

    scored = rows.mapInArrow(scores, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
