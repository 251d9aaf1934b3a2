"""The corpus operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from clickpulse.llm import fingerprint, toxicity
from clickpulse.llm.components import connected_components
from clickpulse.llm.exact_dedup import exact_duplicates
from clickpulse.llm.kd_shards import shard_documents
from clickpulse.llm.mixing import mix_sources
from clickpulse.llm.sentence_pieces import decode_documents, encode_documents
from clickpulse.llm.simhash_dedup import near_duplicates, near_links
from clickpulse.llm.token_count import count_tokens

SCHEMA = "doc_id long, text string, source string, id string, key string, size string, bits string"
WORDS = "alpha beta Gamma delta eps zeta eta theta iota kappa 12 ß 日本 don't \x85 - , 😀".split(" ")


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 60)) + "\n" + sentence(rng, 5) for _ in range(120)]
    texts += [texts[3]] * 30 + [texts[4].upper(), texts[4].lower(), None, None, "", " \t\n", "One", "one", "two words", sentence(rng, 9000), "x" * 40_000, "a<|endoftext|> b", "É", "é"]
    rng.shuffle(texts)
    ids = list(range(0, 3 * len(texts), 3))
    rng.shuffle(ids)
    return [(i, t, rng.choice(["web", "web", "web", "books", "Zeta", None]), "x", "y", "z", "b") for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("options", [{}, {"capacity": 10}, {"key_bits": 3, "capacity": 5}])
def test_exact_duplicates(docs, rows, options):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(lower(t), []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    found = exact_duplicates(docs, **options).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected


def brute_simhash(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text).decode())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, near):
    """Smallest index reachable from each value."""
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def test_near_duplicates(docs, rows):
    ordered = sorted(rows)
    bits = [brute_simhash(r[1]) for r in ordered]
    label = brute_components(bits, lambda a, b: (a ^ b).bit_count() <= 2)
    expected = {(r[0], f"{b:016x}", ordered[k][0]) for r, b, k in zip(ordered, bits, label, strict=True)}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected


@pytest.mark.parametrize(("radius", "limit"), [(2, 1000), (2, 3), (3, 1000), (1, 2)])
def test_links_keep_every_component(spark, radius, limit):
    rng = random.Random(radius)
    values = [0, -1, 1 << 62]
    for _ in range(6):
        at = rng.getrandbits(63)
        for _ in range(25):
            at ^= 1 << rng.randrange(63)
            at ^= (1 << rng.randrange(63)) * rng.randrange(2)
            values.append(at)
    values = sorted(set(values))
    label = brute_components(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius)
    links = near_links(spark.createDataFrame([(v,) for v in values], "bits long"), radius, limit)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert [roots.get(v, v) for v in values] == [values[k] for k in label]


def test_components_of_a_long_path(spark):
    names = list(range(200))
    random.Random(1).shuffle(names)
    links = spark.createDataFrame([*zip(names, names[1:], strict=False), (500, 500), (501, None)], "a int, b int")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == dict.fromkeys(names, 0) | {500: 500}


def test_fingerprints(docs, rows):
    ordered = sorted(rows, reverse=True)
    found = {r["doc_id"]: r for r in fingerprint.fingerprint_edits(docs).collect()}
    assert len(found) == len(rows)
    by_text = {}
    for (i, text, *_), (_, after, *_) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, after, row = text or "", after or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(row["fingerprint"], text) == text
        assert by_text.setdefault(row["edited_fingerprint"], edited) == edited
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        assert text != edited or row["near_edited"] == 1
        assert text != after or row["near_next"] == 1


def test_fingerprints_add_up():
    vector, text = fingerprint.Fingerprinter().vector, fingerprint.to_text
    whole, part = text(vector("one two\nthree four five\nsix")), text(vector("three four five"))
    assert text(vector("six\nthree four five\none two")) == whole
    assert fingerprint.delete(whole, part) == text(vector("one two\nsix"))
    assert fingerprint.insert(fingerprint.delete(whole, part), part) == whole


def test_likeness_of_a_shingle_repeated_very_often():
    maker = fingerprint.Fingerprinter()
    long, half = maker.vector("word " * 40_000), maker.vector("word " * 20_000)
    assert fingerprint.likeness(long, half) == pytest.approx(1, abs=0.01)
    assert fingerprint.likeness(*(fingerprint.from_text(fingerprint.to_text(v)) for v in (long, half))) == pytest.approx(1, abs=0.01)


def test_token_counts_equal_the_library(docs, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 512) for i, t, *_ in rows}
    assert {tuple(r) for r in count_tokens(docs).collect()} == expected


def test_pieces_restore_the_text(docs, rows):
    encoded = encode_documents(docs).cache()
    assert encoded.where("not restored or n_pieces != size(pieces)").count() == 0
    back = {r["doc_id"]: r["text"] for r in decode_documents(encoded).select("doc_id", "text").collect()}
    assert back == {r[0]: r[1] or "" for r in rows}


def test_shards_are_even(docs, rows):
    found = shard_documents(docs, shards=4).collect()
    texts, shards, slots = {r[0]: r[1] or "" for r in rows}, {}, {}
    load = [0] * 4
    for r in found:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert shards.setdefault(text, r["shard"]) == r["shard"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        load[r["shard"]] += r["size"]
    assert len(found) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load) - min(load) <= max(r["size"] for r in found)


def fill(sizes, weights, share, most):
    """Targets by resharing the excess until none is left."""
    left, targets, open_sources = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / total > most * sizes[s]}
        if not over:
            return [left * weights[s] / total if s in open_sources else targets[s] for s in range(len(sizes))]
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_sources -= over
    return targets


def test_mix_meets_targets(docs, rows):
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(docs.repartition(3)).collect()), key=str)
    texts, names = {r[0]: r[1] or "" for r in rows}, ["Zeta", "books", "web", None]
    sizes = [sum(r["size"] for r in found if r["source"] == s) for s in names]
    for name, size, target in zip(names, sizes, fill(sizes, [3, 1, 2, 3], 1.5, 2), strict=True):
        own = [r for r in found if r["source"] == name]
        assert {(r["source_size"], round(r["target"], 3)) for r in own} == {(size, round(target, 3))}
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]]))
        assert 0 <= r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]


def test_mix_of_many_sources_of_similar_size(spark):
    rng = random.Random(20)
    names = [f"source {k:02}" for k in range(20)]
    docs = spark.createDataFrame([(i, sentence(rng, rng.randint(20, 40)), names[i % 20]) for i in range(400)], "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    sizes = [sum(r["size"] for r in found if r["source"] == s) for s in names]
    targets = {r["source"]: r["target"] for r in found}
    assert [targets[s] for s in names] == pytest.approx(fill(sizes, [(3, 1, 2)[k % 3] for k in range(20)], 1.5, 2))
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    assert all(abs(sum(r["taken"] for r in found if r["source"] == s) - targets[s]) <= 40 for s in names)
    assert {r["copies"] for r in found} <= {0, 1, 2}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    insults = ["moron", "scum", "dreckig", "dreckiger"]
    rows = []
    for i in range(900):
        toxic = int(i % 6 == 0)
        words = [rng.choice("abcdefgh") + rng.choice("aeiou") * rng.randint(1, 4) for _ in range(rng.randint(5, 80))]
        rows.append((i, " ".join(words + rng.sample(insults, 2) * toxic), toxic))
    docs = spark.createDataFrame([*rows, (9000, None, None), (9001, "", 1)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    scored = {r["doc_id"]: r["predicted"] for r in toxicity.score_texts(docs, model).collect()}
    out = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert sum(scored[i] == toxic for i, _, toxic in out) >= 0.95 * len(out)
    assert len(scored) == 902 and scored[9000] == scored[9001] == 0
    kept = {r["doc_id"] for r in toxicity.keep_clean(docs, model).collect()}
    assert kept == {i for i, p in scored.items() if p == 0}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, fingerprint.fingerprint_edits, count_tokens, encode_documents, shard_documents, mix_sources])
def test_empty_and_repeated_rows(spark, empty, operator):
    assert operator(empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c", None, *"abcd"), (1, "a b c", None, *"abcd"), (None, None, "s", *"abcd")], SCHEMA)
    assert operator(twice).count() == 3


def test_toxicity_of_words_that_tell_only_together():
    # Made-up texts; one is toxic if it holds both or neither of two words, so neither tells alone.
    rng = random.Random(1)
    hasher = toxicity.TermHasher()

    def texts(n):
        both = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(n)]
        terms = [hasher.terms(" ".join(rng.sample([f"w{i}" for i in range(200)], 20) + ["red"] * a + ["fox"] * b)) for a, b in both]
        return terms, np.array([a == b for a, b in both], float)

    model = toxicity.fit(*texts(2000))
    terms, labels = texts(500)
    assert np.mean([(model.score(t) >= 0.5) == label for t, label in zip(terms, labels)]) >= 0.95
