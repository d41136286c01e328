"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """(text, label) of at most ``bound`` labelled documents, in the labels' true proportion.

    Rows are taken in the order of a hash of ``doc_id``, so the same tables give
    the same sample. Labels other than 0 and 1, null included, are left out, and
    so are labels without a document. The chosen ids are at most ``bound`` rows,
    which makes them safe to broadcast; texts are read once.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "label"))
