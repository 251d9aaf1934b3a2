"""Block or allow URLs: host and path rules first, mined token rules for the rest.

URLs that a host and path rule decides are the labelled examples. FP-growth mines which token
combinations go with a verdict. Unlabelled URLs count against the confidence of a combination,
so that a site of which one folder is blocked is not blocked as a whole. Rules with enough support
and confidence form an inverted index from token to rule, which judges the URLs that no host
and path rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import cut_lineage, lower_ascii

#: (verdict, host, path): a rule fits its host and all subdomains if the path starts with its path.
SITE_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
VERDICT_ITEM = "verdict="
#: Share of urls that two tokens must have in common, of those with either, to count as one item.
TOGETHER = 0.7


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The sorted distinct words of a URL, without those of digits alone (ids, dates)."""
    words = F.split(lower_ascii(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}-]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: (w != "") & (w.rlike(r"\p{L}") | ~w.rlike(r"\p{N}")))))


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def merge_companions(urls: DataFrame, min_support: float, together: float = TOGETHER) -> Column:
    """An expression for the items of a ``tokens`` column: frequent tokens, one item for those that go together.

    Mining lists every combination of items that occur together, which doubles with each name of a query
    string that many urls share. So a token that shares at least ``together`` of its urls with a more frequent
    one (those that have either) gives that one's item. A table has at most (tokens in a url) /
    ``min_support`` frequent tokens, whatever its size.
    """
    lists = cut_lineage(urls.groupBy("tokens").agg(F.count("*").alias("n")))
    least = min_support * (lists.agg(F.sum("n")).first()[0] or 0)
    counts = {r["token"]: r["n"] for r in lists.select(F.explode("tokens").alias("token"), "n").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()}
    frequent = F.array_intersect("tokens", F.lit(sorted(counts)).cast("array<string>"))
    pairs = (lists.select(frequent.alias("tokens"), "n").withColumn("one", F.explode("tokens")).withColumn("other", F.explode("tokens"))
             .where("one < other").groupBy("one", "other").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    leader = {token: (-n, token) for token, n in counts.items()}
    for r in pairs.collect():
        one, other, n = r["one"], r["other"], r["n"]
        if n >= together * (counts[one] + counts[other] - n):
            first = min((-counts[t], t) for t in (one, other))
            for token in (one, other):
                leader[token] = min(leader[token], first)
    merged = {token: first for token, (_, first) in leader.items() if first != token}
    if not merged:
        return frequent
    to_item = F.map_from_arrays(F.lit(list(merged)), F.lit(list(merged.values())))
    return F.array_sort(F.array_distinct(F.transform(frequent, lambda t: F.coalesce(F.try_element_at(to_item, t), t))))


def mine_rules(urls: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(rule_id, tokens, verdict, confidence, support) mined from rows of (tokens, verdict or null).

    A rule is left out if it gives the same verdict as confidently without one of its tokens.
    """
    labelled = F.array_append("tokens", F.concat(F.lit(VERDICT_ITEM), "verdict"))
    baskets = urls.select(F.when(F.col("verdict").isNull(), F.col("tokens")).otherwise(labelled).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    item = F.col("consequent")[0]
    mined = (model.associationRules.where(item.startswith(VERDICT_ITEM))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring(item, len(VERDICT_ITEM) + 1, 99).alias("verdict"), "confidence", "support")
             .withColumn("rule_id", F.xxhash64("tokens", "verdict")))
    rules = cut_lineage(mined)
    without_one = F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t)))
    shorter = rules.select("rule_id", "verdict", F.col("confidence").alias("reached"), without_one.alias("tokens")).join(rules.drop("rule_id", "support"), ["tokens", "verdict"])
    return cut_lineage(rules.join(shorter.where("confidence >= reached").select("rule_id").distinct(), "rule_id", "left_anti"))


def judge_tokens(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, mined): for distinct token lists, the verdict of the most confident mined rule all of whose tokens occur."""
    index = rules.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("size"), "confidence", "support", "verdict")
    hits = (baskets.withColumn("token", F.explode("tokens")).join(index, "token")
            .groupBy("tokens", "rule_id", "size", "confidence", "support", "verdict").count().where("count = size"))
    best = F.max(F.struct("confidence", "support", "size", "verdict"))
    return hits.groupBy("tokens").agg(best.alias("best")).select("tokens", F.col("best.verdict").alias("mined"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES, id_col: str = "page_id", url_col: str = "url",
                min_support: float = 0.01, min_confidence: float = 0.7, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``id_col``, host, path, rule, verdict.

    ``rule`` names the longest host and path rule that fits, else it is null and the verdict is
    that of the most confident mined rule, or ``otherwise`` where none matches. A url that is
    null or lacks ``://`` has an empty host and path, so only mined rules can match it.
    Repeated rows are judged alike and other columns are ignored. If no url is labelled,
    nothing is mined; an empty table gives an empty result.
    """
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), url_tokens(F.col(url_col)).alias("tokens"))
    ruled = cut_lineage(urls.withColumn("site", site_rule(F.col("host"), F.col("path"), rules)))
    labelled, open_rows = ruled.where("site is not null"), ruled.where("site is null")
    if labelled.isEmpty():
        judged = open_rows.withColumn("mined", F.lit(None).cast("string"))
    else:
        items = merge_companions(ruled, min_support)
        ruled, open_rows = ruled.withColumn("tokens", items), open_rows.withColumn("tokens", items)
        mined = mine_rules(ruled.select("tokens", "site.verdict"), min_support, min_confidence)
        judged = open_rows.join(judge_tokens(open_rows.select("tokens").distinct(), mined), "tokens", "left").select(*open_rows.columns, "mined")
    everything = labelled.withColumn("mined", F.lit(None).cast("string")).union(judged)
    return everything.select(F.col("id").alias(id_col), "host", "path", F.col("site.rule").alias("rule"), F.coalesce("site.verdict", "mined", F.lit(otherwise)).alias("verdict"))
