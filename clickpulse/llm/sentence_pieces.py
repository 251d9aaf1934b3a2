"""SentencePiece encoding and decoding with a unigram model.

The vocabulary is a double-array trie: from node ``n`` the letter ``c`` leads to ``base[n] + c`` if
``check`` there names ``n``. For each position the Viterbi search keeps the best sum of log scores of
pieces up to it; letters without a piece become one piece per byte. White space is marked by
``▁``, as in the vocabulary, and decoding turns the marks and bytes back into the text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import slices

SPACE = "▁"
MOST_WORDS = 800_000
LONGEST_KEPT = 64
#: Added to the score of a byte piece, so that bytes are the last resort.
BYTE_PENALTY = -20.0


class UnigramCodec:
    """``pieces``: (piece, log score) by id, with the byte pieces ``<0x00>`` to ``<0xFF>`` among them."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = [p for p, _ in pieces]
        self.byte_ids = [0] * 256
        entries = {}
        for i, (piece, score) in enumerate(pieces):
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            if byte:
                self.byte_ids[int(byte[1], 16)] = i
            elif piece and not re.fullmatch("<[a-z/]+>", piece):
                entries.setdefault(piece, (i, score))
        self.is_byte = np.zeros(len(pieces), bool)
        self.is_byte[self.byte_ids] = True
        self.raw = [p.encode() for p in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([byte])
        letters = sorted({c for p in entries for c in p})
        self.codes = {c: i + 1 for i, c in enumerate(letters)}
        self.build(entries)
        within = {p[i:i + 2] for p in entries for i in range(len(p) - 1)}
        if any(pair[0] != SPACE and pair[1] == SPACE for pair in within):
            raise ValueError("a piece goes on after white space, so words can't be encoded one by one")
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}

    def build(self, entries: dict[str, tuple[int, float]]) -> None:
        """Lay the trie out in ``base`` and ``check``; ``ids`` and ``scores`` tell which piece ends at a node."""
        tree: list[dict[int, int]] = [{}]
        ends: dict[int, tuple[int, float]] = {}
        for piece, entry in entries.items():
            node = 0
            for c in piece:
                node = tree[node].setdefault(self.codes[c], len(tree))
                if node == len(tree):
                    tree.append({})
            ends[node] = entry
        self.base, self.check, leaf = [0], [-1], [None]
        free, place, queue = 1, {0: 0}, [0]
        for node in queue:
            if not tree[node]:
                continue
            codes = sorted(tree[node])
            start = max(0, free - codes[0])
            while any(start + c < len(self.check) and self.check[start + c] is not None for c in codes):
                start += 1
            missing = start + codes[-1] + 1 - len(self.check)
            if missing > 0:
                self.base += [0] * missing
                self.check += [None] * missing
                leaf += [None] * missing
            self.base[place[node]] = start
            for c in codes:
                child = tree[node][c]
                place[child] = start + c
                self.check[start + c] = place[node]
                leaf[start + c] = ends.get(child)
                queue.append(child)
            while free < len(self.check) and self.check[free] is not None:
                free += 1
        longest = max(self.codes.values(), default=0) + 1
        self.base += [0] * longest
        self.check += [None] * longest
        self.ids = [end[0] if end else 0 for end in leaf] + [0] * longest
        self.scores = [end[1] if end else None for end in leaf] + [None] * longest
        self.alone = [False] + [c in entries for c in self.codes]

    def best_pieces(self, word: str) -> list[int]:
        """The ids of the best path through ``word``."""
        base, check, scores, alone = self.base, self.check, self.scores, self.alone
        codes, n = [self.codes.get(c, 0) for c in word], len(word)
        best, start, ends = [0.0] + [-math.inf] * n, [0] * (n + 1), [0] * (n + 1)
        for i in range(n):
            so_far, node, j = best[i], 0, i
            for code in codes[i:]:
                after = base[node] + code
                if check[after] != node:
                    break
                node = after
                j += 1
                score = scores[node]
                if score is not None and so_far + score > best[j]:
                    best[j], start[j], ends[j] = so_far + score, i, node
            if not alone[codes[i]]:
                cost = so_far + BYTE_PENALTY * len(word[i].encode())
                if cost > best[i + 1]:
                    best[i + 1], start[i + 1], ends[i + 1] = cost, i, 0
        path, at = [], n
        while at:
            piece = ends[at]
            path += [self.ids[piece]] if piece else [self.byte_ids[b] for b in reversed(word[start[at]:at].encode())]
            at = start[at]
        path.reverse()
        return path

    def learn(self, word: str) -> bytes:
        """The ids of ``word`` as packed 32-bit numbers, kept for its next occurrence."""
        found = np.array(self.best_pieces(word), np.int32).tobytes()
        if len(word) <= LONGEST_KEPT:
            self.known[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of the pieces of ``text``, which gets a leading space as the vocabulary expects."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        known, learn = self.known.get, self.learn
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([known(word) or learn(word) for word in words]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; a ``▁`` of the text itself comes back as a space."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def load_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces with log scores from a SentencePiece file.

    Files of merge type score a piece by its negative rank. Word frequencies fall about as one over
    the rank, so minus the logarithm of the rank serves as log score there.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    normal = [s for i, (_, s) in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and s > -1e8]
    if not normal or any(s != int(s) for s in normal):
        return pieces
    last = min(normal)
    return [(p, -math.log(2.0 - max(s, last))) for p, s in pieces]


def load_codec(model_file: str | None) -> UnigramCodec:
    return UnigramCodec(load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def encode_documents(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_chars, n_pieces, pieces (array of ids), n_byte_pieces, restored.

    ``model_file`` is a SentencePiece vocabulary (default: ``piece_bpe_32k.model`` in the folder
    ``TOKENIZER_DIR`` names), read on the driver. ``restored`` tells whether decoding gives the text
    back; only a text that itself holds ``▁`` loses it to a space. Null texts count as empty and
    have no pieces. Repeated rows are encoded alike, other columns are ignored, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_codec(model_file))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [codec.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)])
            all_ids = np.concatenate([*ids, np.zeros(0, np.int32)])
            byte_pieces = np.diff(np.concatenate([[0], np.cumsum(codec.is_byte[all_ids])])[ends])
            restored = [codec.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(np.diff(ends), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(all_ids)), pa.array(byte_pieces, pa.int64()), pa.array(restored, pa.bool_())],
                ["id", "n_chars", "n_pieces", "pieces", "n_byte_pieces", "restored"])

    encoded = rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, n_chars long, n_pieces long, pieces array<int>, n_byte_pieces long, restored boolean")
    return encoded.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model_file: str | None = None, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``encoded`` with its ids of pieces turned back into ``text_col``; null for a null list."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_codec(model_file))

    @F.arrow_udf("string")
    def decode(pieces: pa.Array) -> pa.Array:
        codec = shared.value
        return pa.array([None if ids is None else codec.decode(ids) for ids in pieces.to_pylist()], pa.string())

    return encoded.withColumn(text_col, decode(pieces_col))
