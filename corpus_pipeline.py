"""Prepare a text corpus for training: filter, remove duplicates, mix sources and encode.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the table ``documents``. Each stage takes
what the one before kept, as Parquet, and all but the last return its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import toxicity
from clickpulse.llm.common import cut_lineage, new_shared_path, read_table
from clickpulse.llm.exact_dedup import exact_duplicates
from clickpulse.llm.mixing import mix_sources
from clickpulse.llm.sentence_pieces import encode_documents
from clickpulse.llm.simhash_dedup import near_duplicates


def _keyed(docs: DataFrame) -> DataFrame:
    """(row, doc): all columns as ``doc``, and the id with a hash of the text, since ids may repeat or be null."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("row"), F.struct("*").alias("doc"))


def _keep(keyed: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that ``judged`` (row, kept) keeps, one of those that repeat both id and text."""
    judged = cut_lineage(judged)
    dropped = judged.where("not kept").select(F.col("row").alias("gone"))
    left = keyed.join(dropped, F.col("row") == F.col("gone"), "left_anti")
    repeated = cut_lineage(judged.where("kept").groupBy(F.col("row").alias("again")).count().where("count > 1").select("again"))
    if not repeated.isEmpty():
        same = F.col("row") == F.col("again")
        left = left.join(repeated, same, "left_anti").union(left.join(repeated, same, "left_semi").dropDuplicates(["row"]))
    return left.select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; those without text stay."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id. A null id counts as the smallest."""
    keyed = _keyed(docs)
    return _keep(keyed, exact_duplicates(keyed.select("row", "doc.text"), id_col="row").select("row", "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. A null id counts as the smallest."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed.select("row", "doc.text"), id_col="row")
    return _keep(keyed, groups.select("row", (F.col("row") == F.col("component_id")).alias("kept")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; a document taken twice is there twice."""
    keyed = _keyed(docs)
    copies = mix_sources(keyed.select("row", "doc.text", "doc.source"), id_col="row").select(F.col("row").alias("of"), "source", "copies").distinct()
    taken = keyed.join(copies, (F.col("row") == F.col("of")) & F.col("doc.source").eqNullSafe(F.col("source"))).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix as ids of vocabulary pieces."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages; what each returns is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_shared_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
