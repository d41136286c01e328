"""Message topics: reading probe records, publishing lines, routing and retries.

Records have the shape a Kafka source presents: topic, partition, offset, key,
value (binary), timestamp, timestampType. ``read_topics`` subscribes through
Spark's Kafka connector when one is on the classpath; ``read_record_archive``
replays records kept as Parquet (for example an archive of a topic) as a
stream with the same schema, so every downstream job is identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probewatch.functions import probe_line as pl
from probewatch.sources.tables import TOPIC_RECORDS

PROBE_TOPICS = "probes,probes-annex"
PROBE_TOPIC = "probes"
NULL_VALUE = "null_value"
BAD_UTF8 = "bad_utf8"
SIGNED_INT_TEXT = r"\A[+-]?[0-9]+\z"


def topic_list(topics: str) -> list[str]:
    """Comma-separated topic names, matched exactly (no trimming)."""
    return topics.split(",")


def read_topics(spark: SparkSession, brokers: str, topics: str = PROBE_TOPICS,
                starting_offsets: str = "earliest",
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to comma-separated topics with Spark's Kafka source (streaming)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_record_archive(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay topic records stored as Parquet under ``path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD; null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def topic_lines(records: DataFrame, topics: str = PROBE_TOPICS) -> DataFrame:
    """Records of the listed topics with their value as text; the key is dropped."""
    return (records.where(F.col("topic").isin(*topic_list(topics)))
            .select("topic", "partition", "offset",
                    utf8_text(F.col("value")).alias("value")))


def record_reason(raw: Column, pattern: str | None = None) -> Column:
    """Why a probe-topic record value yields no probe, or null when it does."""
    text = raw.cast("string")
    return (F.when(raw.isNull(), F.lit(NULL_VALUE))
            .when(~F.is_valid_utf8(text), F.lit(BAD_UTF8))
            .otherwise(pl.reject_reason(text, pattern)))


def classify_records(records: DataFrame, topics: str = PROBE_TOPICS) -> DataFrame:
    """Probe-topic records with ``line`` (decoded value) and ``reason`` (null for a probe)."""
    return (records.where(F.col("topic").isin(*topic_list(topics)))
            .select("topic", "partition", "offset", "timestamp",
                    F.col("value").cast("string").alias("line"),
                    record_reason(F.col("value"), pl.session_pattern(records.sparkSession)).alias("reason")))


def quarantined_records(records: DataFrame, topics: str = PROBE_TOPICS) -> DataFrame:
    """Records that cannot become probes, with the first reason that applies."""
    return (classify_records(records, topics).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason"))


def record_probes(records: DataFrame, topics: str = PROBE_TOPICS) -> DataFrame:
    """Probes parsed from valid probe-topic records, with their record position."""
    good = classify_records(records, topics).where(F.col("reason").isNull())
    return good.select("topic", "partition", "offset", *pl.probe_fields(F.col("line")))


def sink_records(lines: DataFrame, topic: str = PROBE_TOPIC, value: str = "value") -> DataFrame:
    """One unkeyed record per line: (topic, key null, value = the line's UTF-8 bytes)."""
    return lines.select(F.lit(topic).alias("topic"),
                        F.lit(None).cast(T.BinaryType()).alias("key"),
                        F.col(value).cast(T.BinaryType()).alias("value"))


def publish(records: DataFrame, brokers: str, acks: str = "1") -> None:
    """Write records (topic, key, value) to Kafka; ``acks=1`` waits for the leader only."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", brokers)
     .option("kafka.acks", acks)
     .save())


def key_suffix_route(key_text: Column, n: int) -> Column:
    """Partition from the integer after the key's last dot, modulo ``n`` (sign kept).

    0 when there is no dot or the last dot is the first character; null when the
    suffix is not a signed 32-bit decimal integer or the key is null.
    """
    suffix = F.substring_index(key_text, ".", -1)
    last_dot = F.length(key_text) - F.length(suffix)
    value = F.when(suffix.rlike(SIGNED_INT_TEXT), suffix.try_cast("int"))
    return (F.when(key_text.isNull(), F.lit(None).cast("int"))
            .when(last_dot <= 1, F.lit(0))
            .otherwise(value % F.lit(n)))


def route_by_key_suffix(records: DataFrame, n: int = 4, topic: str = "page-visits") -> DataFrame:
    """Keyed records of ``topic`` with their key as text and their routed partition."""
    key_text = utf8_text(F.col("key"))
    return (records.where(F.col("topic") == topic)
            .select("topic", "partition", "offset", key_text.alias("key_text"),
                    key_suffix_route(key_text, n).alias("route")))


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Records a producer retry wrote again: same topic partition, key, value and timestamp.

    ``first_offset`` is the smallest offset of the group. Groups compare nulls
    as equal. A window per (topic, partition, key, value, timestamp) holds one
    record and its retries, so no window partition grows with the data.
    """
    same = Window.partitionBy("topic", "partition", "key", "value", "timestamp")
    return (records
            .select("topic", "partition", "offset",
                    F.min("offset").over(same).alias("first_offset"))
            .where(F.col("offset") > F.col("first_offset")))
