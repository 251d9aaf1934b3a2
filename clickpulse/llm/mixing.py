"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size is the expected number of copies of each of its documents. Whole
copies are certain; the fractions are rounded dependently: two documents at a time, a random
share of the expected words moves from one to the other until one of them is fully in or out,
so that a source's expected words never change and each document keeps its chance. The pairs
form a reduction tree: each task rounds small groups, and their undecided rests meet on the
next level, until one document a source is left to chance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import WORD_PATTERN, cut_lineage

GROUP = 64
#: Fractions this close to 0 or 1 are taken as decided.
CLOSE = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: words to take from each.

    Sources in order of code points, null last, have the given weights in turn and divide
    ``share`` times all words by weight. No target exceeds ``most`` times its source: the excess
    goes to the others by weight. That ends where every target is the smaller of its bound and
    one level times its weight, and the level follows from running sums over the sources
    in order of bound per weight. There is one row per source, so one task holds them.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int") + 1)
    bound = F.col("source_size") * F.lit(float(most))
    ranked = sources.withColumn("weight", weight).withColumn("bound", bound)
    filling = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    all_rows = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounded = F.sum("bound").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(all_rows) * F.lit(float(share)) - F.coalesce(bounded, F.lit(0.0))) / open_weight
    leveled = ranked.withColumn("level", level)
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.col("level"))).over(all_rows)
    return leveled.withColumn("final", final).select("source", "source_size", F.least("bound", F.coalesce(F.col("final") * F.col("weight"), F.col("bound"))).alias("target"))


def _chance(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _meet(state: Column, new: Column, seed: int) -> Column:
    """Let the undecided document of ``state`` and ``new`` exchange words until one is decided."""
    old = state["open"]
    up = F.least((1 - old["part"]) * old["size"], new["part"] * new["size"])
    down = F.least(old["part"] * old["size"], (1 - new["part"]) * new["size"])
    moved = F.when(_chance(F.lit(seed), old["id"], new["id"]) * (up + down) < down, up).otherwise(-down)
    first, second = _with_part(old, old["part"] + moved / old["size"]), _with_part(new, new["part"] - moved / new["size"])
    pair = F.array(first, second)
    undecided = F.filter(pair, lambda x: ~_decided(x))
    met = F.struct(F.get(undecided, F.lit(0)).alias("open"), F.concat(state["done"], F.filter(pair, _decided)).alias("done"))
    return F.when(old.isNull(), F.struct(new.alias("open"), state["done"].alias("done"))).otherwise(met)


def _with_part(item: Column, part: Column) -> Column:
    clean = F.when(part < CLOSE, 0.0).when(part > 1 - CLOSE, 1.0).otherwise(part)
    return F.struct(item["size"].alias("size"), item["id"].alias("id"), clean.alias("part"))


def _decided(item: Column) -> Column:
    return (item["part"] == 0) | (item["part"] == 1)


def pivotal_rounding(items: DataFrame, seed: int = 0, group: int = GROUP) -> DataFrame:
    """(source, id, taken): 0 or 1 for each of ``items`` (source, id, size, part), 0 < part < 1 and size > 0.

    Within a source, the sum of size times taken differs from that of size times part by less
    than one item. (source, id) must be unique. Groups hold about ``group`` items, whatever
    the size of the source.
    """
    counts = cut_lineage(items.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n")))
    largest = counts.agg(F.max("n")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(largest, 2), group)))
    item = F.struct("size", "id", "part")
    decided, open_items = [], items.join(counts, items["source"].eqNullSafe(counts["of"])).drop("of")
    kind = f"struct<size:double,id:{items.schema['id'].dataType.simpleString()},part:double>"
    start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
    for level in range(levels):
        groups = F.lit(0) if level == levels - 1 else F.pmod(F.xxhash64(F.lit(seed + level), "id"), F.greatest(F.lit(1), F.ceil(F.col("n") / group ** (level + 1))))
        folded = (open_items.groupBy("source", "n", groups.alias("part_of")).agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
                  .select("source", "n", F.aggregate("items", start, lambda state, new: _meet(state, new, seed)).alias("end")))
        rest = F.when(F.col("end.open").isNull(), F.array().cast(f"array<{kind}>")).otherwise(F.array("end.open"))
        met = cut_lineage(folded.select("source", "n", F.explode(F.concat("end.done", rest)).alias("item")).select("source", "n", "item.*"))
        decided.append(met.where("part in (0, 1)"))
        open_items = met.where("part not in (0, 1)")
    last = open_items.withColumn("part", (_chance(F.lit(seed), F.col("id")) < F.col("part")).cast("double"))
    for part in decided:
        last = last.union(part)
    return last.select("source", "id", F.col("part").cast("int").alias("taken"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``id_col``, source, size, source_size, target, copies, taken.

    ``size`` counts the words (null text: 0), ``copies`` is how often the mix takes the document
    (at most ``most``, rounded up) and ``taken`` is copies times size. See :func:`source_targets`
    for the targets. Null is a source of its own. Rows that repeat an id within a source share
    their number of copies. Documents without words are taken once. The same input gives
    the same mix. Other columns are ignored, and an empty table gives an empty result.
    """
    sizes = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))
    targets = cut_lineage(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)).withColumnRenamed("source", "of")
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["of"])).drop("of")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(expected + CLOSE)).withColumn("part", F.greatest(F.lit(0.0), expected - F.col("whole")))
    units = rows.where(f"size > 0 and part > {CLOSE}").groupBy("source", "id").agg(F.sum("size").cast("double").alias("size"), F.first("part").alias("part"))
    rounded = pivotal_rounding(units, seed).toDF("of", "unit", "extra")
    same = rows["source"].eqNullSafe(rounded["of"]) & rows["id"].eqNullSafe(rounded["unit"])
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int")
    return (rows.join(rounded, same, "left").withColumn("copies", copies)
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken")))
