"""Repeated passages by sparse suffix arrays and longest previous factors.

A passage is repeated where ``length`` bytes also start in a document with a smaller id. Every
window of that many bytes has an anchor: the smallest hash of its short byte strings. Equal
windows have equal anchors, so only documents that share an anchor can share a window.
The contexts of shared anchors are dealt out by anchor; each task puts their suffixes in order.
The nearest suffixes with a smaller id before and after a suffix give its longest previous factor;
if that has ``length`` bytes, they are repeated. The first copy is kept, later ones are cut.

Copies of whole texts are found by checksum before and have no part in this. Anchors that very
many documents share (a common licence line) send single windows, dealt out by their content.
Where one task holds a context several times, only the smallest id sends it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import BASE, INVERSE, powers, slices, tasks_for

LENGTH = 50
ANCHOR_BYTES = 16
#: Contexts that a task puts in order at once; anchors shared by more documents send single windows.
CONTEXTS_AT_ONCE = 20_000
POSITION_BITS = 22
#: Contexts that a task remembers to send them once.
MOST_SEEN = 200_000


class Anchors:
    """The anchors of a text and the windows that have each."""

    def __init__(self, length: int = LENGTH, size: int = ANCHOR_BYTES):
        self.length, self.size, self.reach = length, size, length - size + 1
        self.power, self.undo = powers(BASE, 1 << 16), powers(INVERSE, 1 << 16)

    def find(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, first window, last window) for each anchor, in order of position."""
        step = (1 << POSITION_BITS) - self.length
        parts = [self._part(raw[i:i + step + self.length - 1], i) for i in range(0, max(1, len(raw) - self.length + 1), step)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def _part(self, raw: bytes, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        windows = len(raw) - self.length + 1
        if windows <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(raw) >= len(self.power):
            self.power, self.undo = powers(BASE, 2 * len(raw)), powers(INVERSE, 2 * len(raw))
        data = np.frombuffer(raw, np.uint8)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(data * self.power[:len(raw)], out=sums[1:])
        hashed = (sums[self.size:] - sums[:-self.size]) * self.undo[:len(raw) - self.size + 1]
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        low = np.uint64((1 << POSITION_BITS) - 1)
        least, width = (hashed & ~low) | np.arange(len(hashed), dtype=np.uint64), 1
        while 2 * width <= self.reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:windows], least[self.reach - width:][:windows])
        at = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.concatenate([first[1:] - 1, [windows - 1]])
        return hashed[at[first]].view(np.int64), first + offset, last + offset


def common_with_smaller(ids: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each position, the bytes it has in common with the nearest one before it that has a smaller id; 0 if none has.

    ``common`` holds those of each position and the one directly before. All positions look back at once:
    whoever meets no smaller id goes on to where that position had got to.
    """
    at, shared = np.arange(-1, len(ids) - 1), common.copy()
    going = np.flatnonzero((at >= 0) & (ids[at] >= ids))
    while len(going):
        met = at[going]
        shared[going], at[going] = np.minimum(shared[going], shared[met]), at[met]
        going = going[at[going] >= 0]
        going = going[ids[at[going]] >= ids[going]]
    return np.where(at >= 0, shared, 0)


def previous_factors(contexts: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, offset, longest) for every suffix of at least ``length`` bytes.

    ``longest`` is the length of the suffix's longest previous factor, the longest start of it that is
    also in a context of a smaller id. In suffix order that is what it has in common with the nearest suffix
    of a smaller id before or after it.
    """
    sizes = np.array([len(c) for c in contexts])
    windows, most = sizes - length + 1, int(sizes.max())
    context = np.repeat(np.arange(len(contexts)), windows)
    offset = np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
    text = np.frombuffer(b"".join([*contexts, bytes(most)]), np.uint8)
    starts = np.repeat(np.cumsum(sizes) - sizes, windows) + offset
    suffixes = np.lib.stride_tricks.sliding_window_view(text, most)[starts]
    left = sizes[context] - offset
    suffixes[np.arange(most) >= left[:, None]] = 0
    order = np.lexsort((left, suffixes.view(f"S{most}").ravel()))  # by length where only zero bytes follow
    ordered, left, owner = suffixes[order], left[order], ids[context[order]]
    differ = np.column_stack([ordered[1:] != ordered[:-1], np.ones(len(order) - 1, bool)]).argmax(axis=1)
    common = np.append(0, np.minimum(differ, np.minimum(left[1:], left[:-1])))
    after = common_with_smaller(owner[::-1], np.append(0, common[:0:-1]))[::-1]
    longest = np.zeros(len(order), np.int64)
    longest[order] = np.maximum(common_with_smaller(owner, common), after)
    return context, offset, longest


def _short(key):
    """32 bits of a key (a number, array or column), enough to find and deal out contexts: their bytes are compared later."""
    if isinstance(key, Column):
        return (key.bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int")
    return (key & 0xFFFFFFFF) - (1 << 31)


def _contexts(length: int):
    """For rows (id, text, shared, hot): the contexts of shared anchors, and single windows of hot ones.

    A context that a smaller id had in the same task is repeated as a whole; it gives a span
    (``start`` to ``stop``) and no context.
    """
    columns = {"anchor": pa.int32(), "id": pa.int64(), "start": pa.int64(), "stop": pa.int64(), "context": pa.binary()}

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, seen = Anchors(length), {}
        for batch in slices(batches, 64):
            rows = []
            if len(seen) > MOST_SEEN:
                seen.clear()
            for own, text, shared, hot in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw, repeated = text.encode(), []

                def is_new(start: int, context: bytes) -> bool:
                    if seen.setdefault(context, own) >= own:
                        seen[context] = own
                        return True
                    if repeated and start <= repeated[-1][1]:
                        repeated[-1][1] = max(repeated[-1][1], start + len(context))
                    else:
                        repeated.append([start, start + len(context)])
                    return False

                found, first, last = anchors.find(raw)
                found = _short(found)
                split = np.isin(found, np.array(hot, np.int64))
                for k in np.flatnonzero(split | np.isin(found, np.array(shared, np.int64))).tolist():
                    start, context = int(first[k]), raw[first[k]:last[k] + length]
                    if not is_new(start, context):
                        continue
                    if not split[k]:
                        rows.append((int(found[k]), own, start, None, context))
                        continue
                    for at in range(start, int(last[k]) + 1):
                        window = raw[at:at + length]
                        if window == context or is_new(at, window):
                            rows.append((_short(xxhash.xxh64_intdigest(window)), own, at, None, window))
                rows += [(_short(own), own, start, stop, None) for start, stop in repeated]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(columns), columns.values(), strict=True)], list(columns))

    return contexts


def _spans(length: int, at_once: int):
    """For contexts in order of anchor: the spans (id, start, stop) that are repeated, with those known before."""

    def judge(table: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        context, offset, longest = previous_factors(table["context"].take(pa.array(order)).to_pylist(), ids[order], length)
        repeated = longest >= length
        ends = np.flatnonzero(repeated & np.concatenate([~repeated[1:] | (context[1:] != context[:-1]), [True]]))
        begins = np.flatnonzero(repeated & np.concatenate([[True], ~repeated[:-1] | (context[1:] != context[:-1])]))
        row = order[context[begins]]
        start = table["start"].to_numpy()[row]
        spans = [table["id"].to_numpy()[row], start + offset[begins], start + offset[ends] + length]
        owns = np.unique(order[context[~repeated]])
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spans], ["id", "start", "stop"]), owns

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            known = pc.is_valid(batch["stop"])
            yield batch.filter(known).select(["id", "start", "stop"])
            batch = batch.filter(pc.invert(known)).drop_columns(["stop"])
            if not batch.num_rows:
                continue
            waiting.append(batch)
            rows += batch.num_rows
            if rows < at_once:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield judge(table.slice(0, whole))[0]
                table = table.slice(whole)
                rows = table.num_rows
            elif rows >= 2 * at_once:  # one anchor: later contexts only need those that came first
                found, owns = judge(table)
                yield found
                table = table.take(pa.array(owns))
                rows = 0
            waiting = table.to_batches()
        if waiting:
            yield judge(pa.Table.from_batches(waiting).combine_chunks())[0]

    return spans


def _cut(length: int, with_text: bool):
    """For rows (id, text, spans): what is left of the text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for own, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw, kept, at, runs, last = text.encode(), [], 0, 0, -1
                for start, stop in sorted((s["start"], min(s["stop"], len(raw))) for s in spans or () if len(raw) >= length):
                    if start > last:
                        runs += 1
                        kept.append(raw[at:start])
                    at = last = max(last, stop)
                left = b"".join([*kept, raw[at:]])
                rows.append((own, len(raw), len(raw) - len(left), runs, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if with_text else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return cut


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, at_once: int = CONTEXTS_AT_ONCE, with_text: bool = True) -> DataFrame:
    """One row per document: ``id_col``, n_bytes, n_removed, n_spans, kept_sha256, kept_text.

    Each byte is removed that lies in a string of ``length`` bytes which also starts in a document with
    a smaller id. Matches are judged on the input and never cross documents. ``kept_text`` (null
    unless ``with_text``) drops what cutting leaves of a split letter; ``kept_sha256`` is over all remaining bytes. Null texts
    count as empty and null ids as the smallest id. Rows that repeat an id must have the
    same text, and keep what they share. Other columns are ignored, and an empty table gives an empty result.
    """
    least = -(1 << 63)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Anchors(length)
        for batch in slices(batches):
            found = [np.unique(finder.find(t.encode())[0]) for t in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)])), pa.array(ids)], ["anchor", "id"])

    checksums = texts.select("id", F.xxhash64("text").alias("a"), F.crc32(F.col("text").cast("binary")).alias("b"), F.length("text").alias("c"))
    firsts = checksums.groupBy("a", "b", "c").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = checksums.join(firsts, ["a", "b", "c"]).where("id > first").select("id")

    same = Window.partitionBy("anchor")
    everywhere = texts.join(copies, "id", "left_anti").select("id", "text").mapInArrow(anchors, "anchor long, id long")
    shared = everywhere.withColumns({"from": F.min("id").over(same), "to": F.max("id").over(same), "n": F.count("*").over(same)}).where("from < to")
    hot, short = F.col("n") > at_once, _short(F.col("anchor"))
    by_document = shared.groupBy("id").agg(F.collect_list(F.when(~hot, short)).alias("shared"), F.collect_list(F.when(hot, short)).alias("hot"))
    contexts = texts.join(by_document, "id").select("id", "text", "shared", "hot").mapInArrow(_contexts(length), "anchor int, id long, start long, stop long, context binary")
    dealt = contexts.repartition(tasks_for(docs), "anchor").sortWithinPartitions("anchor")
    spans = dealt.mapInArrow(_spans(length, at_once), "id long, start long, stop long")
    whole = copies.select("id", F.lit(0).cast("long").alias("start"), F.lit(1 << 62).alias("stop"))
    by_id = spans.union(whole).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cut = texts.join(by_id, "id", "left").select("id", "text", "spans").mapInArrow(_cut(length, with_text), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return cut.withColumn("id", F.when(F.col("id") != least, F.col("id"))).withColumnRenamed("id", id_col)
