"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes the session, the documents that the
stage before it kept and the folder of stored tables; each result is written as
Parquet and read again, so a lost executor or a failed stage never repeats
earlier work. All stages but the last return whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch.llm.additive_model import drop_poor
from probewatch.llm.exact_copies import drop_copies
from probewatch.llm.packing import pack_documents
from probewatch.llm.queries import quality_model, toxicity_model
from probewatch.llm.similar_texts import drop_similar
from probewatch.llm.tables import read, stored
from probewatch.llm.toxicity import drop_toxic
from probewatch.llm.word_cache import default_vocabulary


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return drop_poor(docs, quality_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_similar(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of the documents and their places in training sequences."""
    return pack_documents(docs, default_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
