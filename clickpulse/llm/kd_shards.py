"""Even shards by k-d tree partitioning of document metadata.

The tree starts as one node. Each level splits every node at the weighted median of its widest
metadata dimension, found by narrowing histograms that Spark sums for all nodes at once; only
one row per node comes to the driver. Nodes stop splitting when they stand for one shard.
All dimensions are functions of the text, so equal texts always share a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import cut_lineage

BINS = 4096
ROWS_PER_SLOT_RANGE = 1_000_000
LEAST_SLOT_RANGES = 64


def _cuts(points: DataFrame, nodes: dict[int, dict]) -> dict[int, int]:
    """For each node the largest value of its dimension that goes left, so that the left part weighs about its share."""
    spark, open_nodes, cuts = points.sparkSession, dict(nodes), {}
    while open_nodes:
        plan = spark.createDataFrame([(n, x["dim"], x["lo"], x["hi"], -(-(x["hi"] - x["lo"] + 1) // BINS), float(x["before"]), float(x["goal"])) for n, x in open_nodes.items()],
                                     "node long, dim int, lo long, hi long, width long, before double, goal double")
        value = F.element_at("coordinates", F.col("dim") + 1)
        weights = (points.join(F.broadcast(plan), "node").where(value.between(F.col("lo"), F.col("hi")))
                   .groupBy("node", F.floor((value - F.col("lo")) / F.col("width")).alias("bin"), "lo", "width", "before", "goal").agg(F.sum("weight").alias("weight")))
        up_to = F.col("before") + F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
        crossing = weights.withColumn("up_to", up_to).where("up_to >= goal and up_to - weight < goal").collect()
        for row in crossing:
            node, lo = row["node"], row["lo"] + row["bin"] * row["width"]
            if row["width"] > 1:
                open_nodes[node] |= {"lo": lo, "hi": lo + row["width"] - 1, "before": row["up_to"] - row["weight"]}
                continue
            over, under = row["up_to"] - row["goal"], row["goal"] - (row["up_to"] - row["weight"])
            cuts[node] = lo if over <= under or lo == nodes[node]["lo"] else lo - 1
            del open_nodes[node]
    return cuts


def kd_partition(points: DataFrame, shards: int) -> DataFrame:
    """``points`` with a column ``shard`` from 0 to ``shards - 1``.

    ``points`` has ``coordinates`` (array<bigint>, one value per dimension) and ``weight``.
    A node whose points are all alike cannot be split; the shards it should have filled beyond
    the first stay empty.
    """
    points = points.withColumns({"node": F.lit(0).cast("long")})
    dims = points.select(F.size("coordinates").alias("n")).first()
    if dims is None:
        return points.withColumnRenamed("node", "shard").withColumn("shard", F.col("shard").cast("int"))
    bounds = [f(F.element_at("coordinates", d + 1)) for d in range(dims["n"]) for f in (F.min, F.max)]
    whole: list[int] = []
    shares = {0: shards}  # node (named for its first shard): shards it stands for
    while any(n > 1 for n in shares.values()):
        splitting = {k: n for k, n in shares.items() if n > 1}
        nodes = {}
        for row in points.where(F.col("node").isin(list(splitting))).groupBy("node").agg(F.sum("weight").alias("weight"), F.array(*bounds).alias("bounds")).collect():
            low, high = row["bounds"][::2], row["bounds"][1::2]
            whole = whole or [max(1, h - l) for l, h in zip(low, high, strict=True)]
            width, dim = max(((h - l) / w, -d) for d, (l, h, w) in enumerate(zip(low, high, whole, strict=True)))
            if width > 0:
                n = splitting[row["node"]]
                nodes[row["node"]] = {"dim": -dim, "lo": low[-dim], "hi": high[-dim], "before": 0, "goal": row["weight"] * (n // 2) / n}
        cuts = _cuts(points, nodes)
        shares |= {k: 1 for k in splitting if k not in cuts}
        if not cuts:
            break
        rules = points.sparkSession.createDataFrame([(k, nodes[k]["dim"], cut, k + shares[k] // 2) for k, cut in cuts.items()], "node long, dim int, cut long, right long")
        goes_right = F.element_at("coordinates", F.col("dim") + 1) > F.col("cut")
        points = points.join(F.broadcast(rules), "node", "left").withColumn("node", F.when(goes_right, F.col("right")).otherwise(F.col("node"))).drop("dim", "cut", "right")
        for k in cuts:
            half = shares[k] // 2
            shares |= {k: half, k + half: shares[k] - half}
    return points.withColumn("shard", F.col("node").cast("int")).drop("node")


def number_rows(df: DataFrame, group: str, order: Sequence[str], alias: str) -> DataFrame:
    """``df`` with gapless numbers from 0 within each ``group``, without a whole group in one task."""
    ranges = max(LEAST_SLOT_RANGES, df.count() // ROWS_PER_SLOT_RANGE)
    cut = df.withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(ranges)))
    counts = cut.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy(group).orderBy("_range")) - F.col("_n")).drop("_n")
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return cut.withColumn("_inside", inside).join(before, [group, "_range"]).withColumn(alias, F.col("_before") + F.col("_inside")).drop("_range", "_before", "_inside")


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes (none for a null text) plus 1; shards get nearly equal
    sums of it. ``slot`` numbers the rows of a shard from 0 without gaps. Equal texts share a
    shard, so a text that outweighs a shard makes its shard larger. Repeated ids are separate
    rows. Other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("weight"), F.crc32(text).alias("text_crc32"))
    points = cut_lineage(rows).withColumn("coordinates", F.array("text_crc32", "weight"))
    placed = cut_lineage(kd_partition(points, shards).drop("coordinates"))
    return number_rows(placed, "shard", ["id", "text_crc32"], "slot").select(F.col("id").alias(id_col), F.col("weight").alias("size"), "text_crc32", "shard", F.col("slot").cast("long"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` to one folder per shard below ``path``; ``placed`` is the result of :func:`shard_documents`.

    Ids must be unique. Large shards are written by several tasks.
    """
    where = placed.select(F.col(id_col).alias("_id"), F.col("shard").alias("_shard"))
    docs.join(where, docs[id_col].eqNullSafe(where["_id"])).drop("_id").hint("rebalance", "_shard").write.partitionBy("_shard").parquet(path)
