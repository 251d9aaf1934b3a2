"""Word use of sources against brute force. All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm import source_audit
from clickpulse.llm.source_audit import shares, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, counts string"
WORDS = "alpha Beta beta GAMMA delta Émile émile 日本 x1y don't ß".split()


def plain_divergence(rows, least, most):
    counts, documents, found = {}, {}, set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        whole = share(sum(sources.values(), Counter()))
        p = {s: share(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize("most_counts", [source_audit.MOST_COUNTS, 5])
def test_divergence(spark, monkeypatch, most_counts):
    monkeypatch.setattr(source_audit.fold_stripes, "__defaults__", (most_counts,))
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(WORDS[rng.randrange(4):]) for _ in range(rng.randrange(40))), rng.choice(["en", "en", "en", "fr", None]),
             rng.choice(["web", "web", "Web", "a", None, ""]), "t", "c") for i in range(400)]
    rows += [(900, None, "de", "web", "t", "c"), (901, "", "de", "books", "t", "c"), (902, "alone", "it", "web", "t", "c"), (903, "big " * 50_000, "en", "web", "t", "c")]
    rows += rows[:20]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), most_terms=6).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_divergence(rows, 3, 6)


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([1, 10 ** 14, 999_999_999_999_999]), np.array([3, 3 * 10 ** 14, 10 ** 15])
    assert shares(counts, totals).tolist() == [1 + 10 ** 9 * int(c) // int(t) for c, t in zip(counts, totals)]


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
