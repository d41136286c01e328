"""Shards of limited size by extendible hashing.

A shard holds the rows whose hash starts with certain bits. The directory starts
with as many bits as an even split needs; a bucket over the byte limit splits on
its next bit, and only such buckets split, until every shard fits. When data is
added later, the shards that grew too large split and all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from probewatch.llm.tables import stored

SHARD_BYTES = 64 << 20
HASH_BITS = 60


def _with_hash(documents: DataFrame) -> DataFrame:
    """Whole rows with 60 bits of a hash of id and text (so that repeated ids also spread)."""
    return documents.select(
        F.struct("*").alias("document"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def _prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def shard_directory(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shards for rows of (``hash``, ``n_bytes``): ``depth``, ``prefix``, bytes and rows.

    A shard stays over the limit only if all its rows share one hash, as a single
    document larger than the limit does.
    """
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, (total // limit).bit_length() - 1)
    shards = None
    while True:
        sums = stored(rows.groupBy(_prefix(depth).alias("prefix"))
                      .agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"),
                           (F.min("hash") == F.max("hash")).alias("one_hash")), "shard-sizes")
        fits = (F.col("shard_bytes") <= limit) | F.col("one_hash")
        ready = sums.where(fits).select(F.lit(depth).alias("depth"), "prefix", "shard_bytes",
                                        "shard_rows")
        shards = ready if shards is None else shards.union(ready)
        large = sums.where(~fits).select("prefix")
        if large.isEmpty():
            return shards
        rows = (rows.withColumn("prefix", _prefix(depth)).join(large, "prefix", "left_semi")
                .drop("prefix"))
        depth += 1


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``documents`` with the ``shard`` of each row, its byte size and its number of rows.

    ``shard`` is the letter b and the bits that its rows' hashes start with. Null
    texts count as no bytes. Rows equal in id and text always share a shard.
    Columns that already have one of the three names are replaced.
    """
    documents = documents.drop("shard", "shard_bytes", "shard_rows")
    hashed = _with_hash(documents)
    shards = stored(shard_directory(stored(hashed.select("hash", "n_bytes"), "row-sizes"), limit),
                    "shards")
    depths = [row.depth for row in shards.select("depth").distinct().collect()]
    if not depths:
        return documents.select("*", F.lit("b").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"),
                                F.lit(0).cast("long").alias("shard_rows"))
    name = F.concat(F.lit("b"), F.when(F.col("depth") > 0, F.expr("lpad(bin(prefix), depth, '0')"))
                    .otherwise(""))
    shards = shards.select(F.struct("depth", "prefix").alias("bucket"), name.alias("shard"),
                           "shard_bytes", "shard_rows")
    # One row per depth in use; exactly one of them names a shard.
    buckets = F.array(*(F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths))
    return (hashed.withColumn("bucket", F.explode(buckets)).join(shards, "bucket")
            .select("document.*", "shard", "shard_bytes", "shard_rows"))


def write_shards(documents: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write each shard as one folder ``shard=...`` below ``path``, which must not exist."""
    assigned = assign_shards(documents, limit).drop("shard_bytes", "shard_rows")
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all shards below ``path`` with their ``shard``; they were written with ``schema``."""
    columns = [field for field in schema if field.name not in ("shard", "shard_bytes", "shard_rows")]
    return spark.read.schema(StructType([*columns, StructField("shard", StringType())])).parquet(path)
