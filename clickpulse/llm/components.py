"""Connected components of large link tables, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``; ``root`` is the smallest node reachable.

    The first two columns of ``links`` are its ends, of one orderable type. Links of a node to
    itself and repeated links are allowed; rows with a null end are left out. Each round
    hangs neighbours on their smallest common neighbour until only stars remain; no list
    of neighbours is ever built.
    """
    a, b = links.columns[:2]
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    nodes = ends.select(F.col("high").alias("node")).union(ends.select("low")).distinct()
    edges, seen = cut_lineage(ends.where("high != low").distinct()), None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())) != seen:
        seen = now
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        rest = large.join(least, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = cut_lineage(rest.union(least.toDF("high", "low")).distinct())
    roots = edges.toDF("node", "root")
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
