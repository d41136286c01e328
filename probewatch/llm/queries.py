"""The text jobs applied to stored tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.llm import line_labels
from probewatch.llm.additive_model import AdditiveModel, fit_quality, score_quality
from probewatch.llm.bpe_tree import round_trip
from probewatch.llm.exact_copies import find_copies
from probewatch.llm.packing import pack_documents
from probewatch.llm.samples import id_remainder
from probewatch.llm.sharding import read_shards, write_shards
from probewatch.llm.similar_texts import similar_texts
from probewatch.llm.tables import read
from probewatch.llm.token_counts import count_tokens
from probewatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from probewatch.llm.training_order import (read_training_order, token_sequences,
                                           write_training_order)
from probewatch.llm.word_cache import default_vocabulary
from probewatch.session import work_path

ORDER_KEY = 2024


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts, and which documents the line rules keep."""
    documents = read(spark, tables_dir, "documents")
    field = line_labels.fit_line_field(documents, read(spark, tables_dir, "labels"))
    return line_labels.quality_rules(documents, field)


def toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> ToxicityModel:
    """Fitted to the stored labels, without those of the third of the ids kept for testing."""
    labels = read(spark, tables_dir, "labels")
    return fit_toxicity(documents, labels.where(~_tests_toxicity()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    documents = read(spark, tables_dir, "documents")
    scores = score_toxicity(documents, toxicity_model(spark, documents, tables_dir))
    return scores.withColumn("held_out", _tests_toxicity())


def quality_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> AdditiveModel:
    """Fitted to the stored labels, without those of the fifth of the ids kept for testing."""
    labels = read(spark, tables_dir, "labels")
    return fit_quality(documents, labels.where(~_tests_quality()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    documents = read(spark, tables_dir, "documents")
    scores = score_quality(documents, quality_model(spark, documents, tables_dir))
    return scores.withColumn("held_out", _tests_quality())


def _tests_toxicity() -> Column:
    return id_remainder("doc_id", 3) == 1


def _tests_quality() -> Column:
    return id_remainder("doc_id", 5) == 0


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of identical texts stays."""
    return find_copies(read(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document by digest, and the digest of the ids decoded again."""
    return round_trip(read(spark, tables_dir, "documents"),
                      default_vocabulary("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), default_vocabulary("word_bpe_49k.json"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document as written, at most 64 MiB of text each."""
    documents = read(spark, tables_dir, "documents")
    path = work_path(spark, "document-shards")
    write_shards(documents, path)
    rows = (read_shards(spark, path, documents.schema)
            .select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return (rows.join(F.broadcast(sizes), "shard")
            .select("doc_id", "shard", "n_bytes", "shard_bytes", "shard_rows"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, through a digest cache that starts empty."""
    return count_tokens(read(spark, tables_dir, "documents"), default_vocabulary("byte_bpe_50k.json"),
                        work_path(spark, "token-cache"))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' token sequences as written to shards in training order."""
    sequences = token_sequences(read(spark, tables_dir, "documents"),
                                default_vocabulary("byte_bpe_50k.tiktoken"))
    path = work_path(spark, "training-order")
    write_training_order(sequences, path, key=ORDER_KEY)
    return (read_training_order(spark, path)
            .select("slot", "shard", "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return similar_texts(read(spark, tables_dir, "documents"))
