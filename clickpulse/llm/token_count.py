"""Token counts from a byte-pair tokenizer compiled to a deterministic transducer.

The transducer reads bytes, and each transition carries by how many tokens the count changes.
A state holds what later bytes can still change: for every position from which a vocabulary
entry may go on, the place in the vocabulary trie, the token that ends there and the count
up to there. States are built when text first reaches them. Texts are cut to chunks; each
chunk maps what enters it unfinished to a count and what leaves it unfinished, and the maps are
composed pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import slices

SPACE = r"\p{White_Space}"
#: How byte-level vocabularies of this family cut text before merging.
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?![^{SPACE}])|{SPACE}+"
#: No piece of the pattern reaches over a place between a visible character and white space.
SURE_CUT = rf"(?<=[^{SPACE}])(?={SPACE})"
CHUNK_CHARS = 32_768
MOST_STATES = 200_000
MOST_WORDS = 300_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts the tokens of texts; ``spec`` is the content of a byte-level BPE tokenizer file."""

    def __init__(self, spec: str):
        model, letters = json.loads(spec), _byte_letters()
        special = sorted((t["content"] for t in model["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words, self.sure = regex.compile(SPLIT_PATTERN), regex.compile(SURE_CUT)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.rank = {(a, b): i for i, (a, b) in reversed(list(enumerate(merges)))}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.born = {a + b: i for i, (a, b) in reversed(list(enumerate(merges)))}
        self.letter = {b: c for c, b in letters.items()}
        self.trie: list[dict[int, int]] = [{}]
        self.token: list[str | None] = [None]
        for token in {*letters, *self.parts}:
            node = 0
            for c in token:
                if c not in letters:
                    break
                node = self.trie[node].setdefault(letters[c], len(self.trie))
                if node == len(self.trie):
                    self.trie.append({})
                    self.token.append(None)
            else:
                self.token[node] = token
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Back to the start state alone, which bounds the memory of a long task."""
        start = ((0, "", 0),)
        self.states, self.moves, self.ids = [start], [{}], {start: 0}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens survive all merges: their facing parts never merge while both exist."""
        never = len(self.rank)
        left_dies = right_dies = never
        while True:
            merged = self.rank.get((left, right), never)
            if merged < left_dies and merged <= right_dies and merged < never:
                return False
            left_born, right_born = self.born.get(left, -1), self.born.get(right, -1)
            if left_born < 0 and right_born < 0:
                return True
            if left_born > right_born or (left_born == right_born and left_born >= 0):
                left_dies, left = left_born, self.parts[left][1]
            else:
                right_dies, right = right_born, self.parts[right][0]

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from ``state`` on ``byte``: next state and change of the count."""
        live, last, count = [], None, 0
        for node, before, so_far in self.states[state]:
            node = self.trie[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if token is not None and last is None:
                pair = (before, token)
                if before and pair not in self.fits:
                    self.fits[pair] = self.stay_apart(before, token)
                if not before or self.fits[pair]:
                    last, count = token, so_far + 1
            if self.trie[node]:
                live.append((node, before, so_far))
        live = (*((node, before, so_far - count) for node, before, so_far in live), (0, last, 0))
        after = self.ids.setdefault(live, len(self.states))
        if after == len(self.states):
            self.states.append(live)
            self.moves.append({})
        self.moves[state][byte] = after, count
        return after, count

    def count_word(self, word: str) -> int:
        if len(self.states) > MOST_STATES:
            self.forget()
            self.fits.clear()
        state = total = 0
        for byte in word.encode():
            state, change = self.moves[state].get(byte) or self.move(state, byte)
            total += change
        return total

    def count_plain(self, text: str) -> int:
        known, total = self.known, 0
        if len(known) > MOST_WORDS:
            known.clear()
        for word in self.words.findall(text):
            n = known.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) < 64:
                    known[word] = n
            total += n
        return total

    def chunk_map(self, chunk: str) -> tuple[str, int, str | None]:
        """(start left to the chunk before, tokens, end left to the chunk after); None: no sure cut inside."""
        first = self.sure.search(chunk)
        if first is None:
            return chunk, 0, None
        start, end = first.start(), len(chunk)
        while not self.sure.match(chunk, end):
            end -= 1
        return chunk[:start], self.count_plain(chunk[start:end]), chunk[end:]

    def compose(self, a: tuple[str, int, str | None], b: tuple[str, int, str | None]) -> tuple[str, int, str | None]:
        if a[2] is None:
            return (a[0] + b[0], *b[1:])
        if b[2] is None:
            return (*a[:2], a[2] + b[0])
        return a[0], a[1] + self.count_plain(a[2] + b[0]) + b[1], b[2]

    def count_segment(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self.count_plain(text)
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        start, count, end = maps[0]
        return self.count_plain(start) + count + self.count_plain(end or "")

    def count(self, text: str) -> int:
        """Tokens of ``text``; the strings of special tokens count as one token each."""
        if self.special is None:
            return self.count_segment(text)
        segments = self.special.split(text)
        return len(segments) - 1 + sum(map(self.count_segment, segments))


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_bytes (UTF-8), n_tokens, over_limit.

    ``tokenizer_file`` is a byte-level BPE file (default: ``byte_bpe_50k.json`` in the folder
    ``TOKENIZER_DIR`` names), read on the driver. Null texts count as empty and have no
    tokens. Repeated rows are counted alike, other columns are ignored, and an empty table
    gives an empty result.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(f.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(map(counter.count, texts), pa.int64())], ["id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
