"""How far the word use of each source is from that of the other sources of its language.

Tasks fold whole documents into stripes: per language and term, the number of documents that have the
term and its count in each source. A task hands its stripes on when they grow over a bound, and
Spark merges those of equal terms. The merged stripes give the divergences: each task adds up
what its stripes contribute to every pair of sources, and lists the terms that a source overuses.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.llm.common import cut_lineage, slices, tasks_for

#: Terms are runs of ASCII letters and of anything beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
LEAST_DOCUMENTS = 3
MOST_TERMS = 200
#: Shares are whole numbers, in parts of SHARE.
SHARE = 10 ** 9
#: Counts that a task holds before it hands its stripes on.
MOST_COUNTS = 500_000
#: Cells of the matrix (terms x sources) that a task works on at once.
MOST_CELLS = 1 << 20
ROWS = 10_000
STRIPE = ["lang", "term", "sources", "counts"]


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SHARE * counts / totals) for counts up to totals, exact beyond 64-bit products."""
    quotient, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def stripes_of(counts: dict[tuple[str, str | None], Counter]) -> Iterator[pa.RecordBatch]:
    """Stripes (lang, term, sources, counts), from the term counts of each (lang, source).

    Counts without a source are of the documents of the language. An empty term stands for each source itself.
    """
    for terms in counts.values():
        terms[b""] = 0
    keys, sizes = list(counts), [len(terms) for terms in counts.values()]
    terms = pa.array(chain.from_iterable(counts.values()), pa.binary()).dictionary_encode()
    n = np.fromiter(chain.from_iterable(c.values() for c in counts.values()), np.int64, sum(sizes))
    langs = sorted({lang for lang, _ in keys})
    key = np.repeat(np.arange(len(keys)), sizes)
    stripe = np.repeat([langs.index(lang) for lang, _ in keys], sizes) * len(terms.dictionary) + terms.indices.to_numpy()
    order = np.argsort(stripe, kind="stable")
    starts = np.flatnonzero(np.diff(stripe[order], prepend=-1))
    lang, term = np.divmod(stripe[order][starts], len(terms.dictionary))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    columns = [pa.array(langs, pa.string()).take(pa.array(lang)), terms.dictionary.take(pa.array(term)).cast(pa.string()),
               pa.ListArray.from_arrays(offsets, pa.array([s for _, s in keys], pa.string()).take(pa.array(key[order]))), pa.ListArray.from_arrays(offsets, pa.array(n[order]))]
    yield from slices([pa.RecordBatch.from_arrays(columns, STRIPE)], ROWS)


def merge_stripes(batches: Iterable[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """Stripes in order of term and language, those of equal ones added up; rare terms are left out."""
    def merged(rows: pa.RecordBatch) -> pa.RecordBatch:
        lang, term = rows.column(0), rows.column(1)
        new = pc.or_(pc.not_equal(term[1:], term[:-1]), pc.not_equal(lang[1:], lang[:-1])).to_numpy(zero_copy_only=False)
        heads = np.flatnonzero(np.append(True, new))
        group = np.repeat(np.cumsum(np.append(0, new)), rows.column(2).value_lengths().to_numpy())
        sources = rows.column(2).flatten().dictionary_encode(null_encoding="encode")
        cell = group * len(sources.dictionary) + sources.indices.to_numpy()
        order = np.argsort(cell, kind="stable")
        starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
        n = np.add.reduceat(rows.column(3).flatten().to_numpy()[order], starts)
        group, source = np.divmod(cell[order][starts], len(sources.dictionary))
        offsets = pa.array(np.append(np.searchsorted(group, np.arange(len(heads))), len(group)), pa.int32())
        return pa.RecordBatch.from_arrays([lang.take(pa.array(heads)), term.take(pa.array(heads)), pa.ListArray.from_arrays(offsets, sources.dictionary.take(pa.array(source))),
                                           pa.ListArray.from_arrays(offsets, pa.array(n))], STRIPE)

    def common(rows: pa.RecordBatch) -> pa.RecordBatch:
        documents = np.where(rows.column(2).flatten().is_null().to_numpy(zero_copy_only=False), rows.column(3).flatten().to_numpy(), 0)
        offsets = rows.column(2).offsets.to_numpy()
        found = np.add.reduceat(documents, offsets[:-1] - offsets[0]) >= least_documents
        return rows.filter(pc.or_(pa.array(found), pc.equal(rows.column(1), "")))

    last = None
    for batch in batches:
        if batch.num_rows:
            rows = merged(batch if last is None else pa.concat_batches([last, batch]))
            last = pa.concat_batches([rows.slice(rows.num_rows - 1)])
            if rows.num_rows > 1:
                yield common(pa.concat_batches([rows.slice(0, rows.num_rows - 1)]))
    if last is not None:
        yield common(last)


def fold_stripes(batches: Iterable[pa.RecordBatch], most_counts: int = MOST_COUNTS) -> Iterator[pa.RecordBatch]:
    """From (lang, source, text) to stripes, handed on whenever more than ``most_counts`` counts are held."""
    counts: dict[tuple[str, str | None], Counter] = defaultdict(Counter)
    for batch in slices(batches):
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2).cast(pa.binary())):
            terms = text.as_buffer().to_pybytes().translate(TERM_BYTES).split()
            counts[lang, source].update(terms)
            counts[lang, None].update(set(terms))
        if sum(map(len, counts.values())) > most_counts:
            yield from stripes_of(counts)
            counts.clear()
    if counts:
        yield from stripes_of(counts)


def pair_and_term_values(batches: Iterable[pa.RecordBatch], most_terms: int) -> Iterator[pa.RecordBatch]:
    """From merged stripes to rows (lang, source, part, item, value).

    Stripes come with all sources of their language and these sources' totals. Rows of part
    ``pair`` are sums over the stripes at hand, to be added up; of part ``term``, the highest
    ``most_terms`` of a source are given.
    """
    def rows(lang: str, stripes: pa.RecordBatch, sources: list[str], totals: np.ndarray, terms: int) -> pa.RecordBatch:
        row = np.repeat(np.arange(len(stripes)), stripes.column("sources").value_lengths().to_numpy())
        column = pc.index_in(stripes.column("sources").flatten(), pa.array(sources, pa.string())).to_numpy(zero_copy_only=False)
        known = ~np.isnan(column)
        counts = np.zeros((len(stripes), len(sources)), np.int64)
        counts[row[known], column[known].astype(np.int64)] = stripes.column("counts").flatten().to_numpy()[known]
        p = shares(counts + 1, totals + terms)
        whole = shares(counts.sum(axis=1) + 1, totals.sum() + terms)
        found = [[], [], [], []]
        for s, source in enumerate(sources):
            others = np.delete(np.arange(len(sources)), s)
            over = np.flatnonzero((counts[:, s] > 0) & (p[:, s] > whole))
            values = divergence(p[over, s], whole[over])
            best = np.argsort(-values, kind="stable")[:most_terms]
            for column, more in zip(found, ([source] * (len(others) + len(best)), ["pair"] * len(others) + ["term"] * len(best),
                                            [sources[o] for o in others] + stripes.column("term").take(pa.array(over[best])).to_pylist(),
                                            [*divergence(p[:, s:s + 1], p[:, others]).sum(axis=0), *values[best]])):
                column += more
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip([[lang] * len(found[0]), *found], [pa.string()] * 4 + [pa.int64()])], ["lang", "source", "part", "item", "value"])

    for batch in batches:
        batch = batch.sort_by([("lang", "ascending"), ("term", "ascending")])
        langs = batch.column("lang").to_pylist()
        start = 0
        while start < len(langs):
            sources = batch.column("all_sources")[start].as_py()
            end = start + 1
            while end < len(langs) and langs[end] == langs[start] and (end - start) * len(sources) < MOST_CELLS:
                end += 1
            yield rows(langs[start], pa.concat_batches([batch.slice(start, end - start)]), sources, np.array(batch.column("totals")[start].as_py(), np.int64), batch.column("terms")[start].as_py())
            start = end


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    A source's share of a term is its count plus one over that of all terms, in parts of ``SHARE``. Only
    terms in at least ``least_documents`` documents of the language count. Part ``pair`` has a row for
    each other source: the chi-square distance (p - q)**2 / q of both sources' shares, rounded down
    and summed over all terms. Part ``term`` has the terms that the source uses more than its
    language does, with the same distance, up to rank ``most_terms``. Ties are ranked by item.

    Null texts, languages and sources count as empty. A source without terms still has pairs, a
    language of one source has none, and repeated rows count as often as they occur. Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    schema = "lang string, term string, sources array<string>, counts array<long>"
    folded = texts.mapInArrow(fold_stripes, schema).repartition(tasks_for(docs), "term", "lang").sortWithinPartitions("term", "lang")
    merged = cut_lineage(folded.mapInArrow(lambda batches: merge_stripes(batches, least_documents), schema))

    cells = merged.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("cell")).where("cell.sources is not null")
    totals = cells.groupBy("lang", "cell.sources").agg(F.sum("cell.counts").alias("n"))
    terms = merged.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
    langs = cut_lineage(totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("sources", "n"))).alias("all")).join(terms, "lang")
                        .select(F.col("lang").alias("of"), F.col("all.sources").alias("all_sources"), F.col("all.n").alias("totals"), "terms"))

    told = merged.where("term <> ''").join(langs, F.col("lang") == F.col("of")).drop("of")
    values = cut_lineage(told.mapInArrow(lambda batches: pair_and_term_values(batches, most_terms), "lang string, source string, part string, item string, value long"))

    every = langs.select(F.col("of").alias("lang"), "all_sources", F.explode("all_sources").alias("source")).select("lang", "source", F.lit("pair").alias("part"), F.explode("all_sources").alias("item"), F.lit(0).cast("long").alias("value"))
    pairs = values.where("part = 'pair'").union(every.where("source <> item")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    overused = values.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return ranked.union(overused)
