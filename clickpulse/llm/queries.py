"""The corpus operators applied to the tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import toxicity
from clickpulse.llm.common import read_table
from clickpulse.llm.exact_dedup import exact_duplicates
from clickpulse.llm.fingerprint import fingerprint_edits
from clickpulse.llm.kd_shards import shard_documents
from clickpulse.llm.mixing import mix_sources
from clickpulse.llm.repeated_passages import cut_repeated_passages
from clickpulse.llm.sentence_pieces import encode_documents
from clickpulse.llm.simhash_dedup import near_duplicates
from clickpulse.llm.source_audit import source_divergence
from clickpulse.llm.token_count import count_tokens
from clickpulse.llm.url_filter import filter_urls
from clickpulse.llm.vector_codes import encode_vectors
from clickpulse.llm.vector_search import nearest_vectors


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that sources reach their target shares of words."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all texts and of edited versions, to see how they follow an edit."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labels of those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates by SimHash."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def passages_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cutting passages of 50 bytes and more that an earlier document holds removes from each."""
    return cut_repeated_passages(read_table(spark, tables_dir, "documents"), with_text=False).drop("kept_text")


def sentence_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as ids of vocabulary pieces, with a check that decoding restores the text."""
    return encode_documents(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to keep, judged by their url."""
    return filter_urls(read_table(spark, tables_dir, "pages"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is over a context of 512."""
    return count_tokens(read_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and which document of each stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as codes of 16 bytes, with the error that these leave."""
    return encode_vectors(read_table(spark, tables_dir, "embeddings"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the word use of each source differs from the other sources of its language, and by which terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
