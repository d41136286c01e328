"""Stored input tables of the monitor, one Parquet dataset each.

``tables_dir`` is a folder holding ``<name>.parquet`` for each table below.
Reads are lazy: Catalyst prunes the columns a job does not use and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per line of an uploaded capture file.
CAPTURE_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# One row per received upload of a capture file.
UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

# Records as a message-topic source presents them.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# JSON bodies posted to the time-series store.
SERIES_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("time_precision", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Capture lines that earlier ingest runs set aside.
QUARANTINED_LINES = T.StructType([
    T.StructField("quarantine_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
])

# Devices whose return raises an alert.
WATCHLIST = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("mac_pattern", T.StringType()),
    T.StructField("person", T.StringType()),
])

SCHEMAS = {
    "capture_lines": CAPTURE_LINES,
    "uploads": UPLOADS,
    "topic_records": TOPIC_RECORDS,
    "series_payloads": SERIES_PAYLOADS,
    "quarantined_lines": QUARANTINED_LINES,
    "watchlist": WATCHLIST,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference pass)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capture_lines")


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def series_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_payloads")


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quarantined_lines")


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")
