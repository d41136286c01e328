"""Token counts through a digest cache.

Counting tokens is the expensive part, and most texts of a growing corpus have
been counted before. Counts are stored under the digest of the text and the
digest of the vocabulary file; a run encodes only texts whose digest is missing,
each distinct text once, and appends them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.llm.tables import stored
from probewatch.llm.word_cache import word_cache
from probewatch.sources.storage import table_exists

TOKEN_LIMIT = 1024
CACHE_SCHEMA = "digest binary, n_tokens long"


def vocabulary_version(vocabulary: str) -> str:
    """Digest of the vocabulary file: another file never reads this one's counts."""
    with open(vocabulary, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def count_tokens(documents: DataFrame, vocabulary: str, cache: str,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is a byte-level tokenizer file, readable on every node;
    ``cache`` a folder on shared storage, created when missing. Null texts count
    as empty and have no tokens. Every row gets a row, repeated ids included.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    path = f"{cache.rstrip('/')}/version={vocabulary_version(vocabulary)}"

    def cached() -> DataFrame:
        if not table_exists(spark, path):
            return spark.createDataFrame([], CACHE_SCHEMA)
        # Two runs at once may both have counted a text.
        rows = spark.read.schema(CACHE_SCHEMA).parquet(path)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    keyed = stored(documents.select("doc_id", digest.alias("digest"),
                                    F.octet_length(text).cast("long").alias("n_bytes")),
                   "text-digests")
    # One document stands for each missing text. Ids are narrow, so when few texts
    # are new they are broadcast and the texts need no shuffle.
    missing = (keyed.join(cached(), "digest", "left_anti")
               .groupBy("digest").agg(F.min("doc_id").alias("reader")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_cache(vocabulary, keeps_spaces=True)
        for batch in batches:
            counts = [len(ids) // 4 for ids in words.encode(batch.column("text"))]
            yield pa.record_batch({"digest": batch.column("digest"),
                                   "n_tokens": pa.array(counts, pa.int64())})

    texts = documents.select(F.col("doc_id").alias("reader"), text.alias("text"),
                             digest.alias("digest"))
    (texts.join(missing, texts["reader"].eqNullSafe(missing["reader"])
                & (texts["digest"] == missing["digest"]), "left_semi")
     .select("digest", "text").mapInArrow(encode, CACHE_SCHEMA)
     .dropDuplicates(["digest"])  # rows may repeat both id and text
     .write.mode("append").parquet(path))

    return (keyed.join(cached(), "digest", "left")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
