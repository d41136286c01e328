"""Jobs over stored topic records: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch.operators import ingest
from probewatch.sources import tables, topics


def topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid capture lines shaped as unkeyed records of the probe topic.

    ``topics.publish`` sends such records to a broker with leader-only
    acknowledgement.
    """
    return topics.sink_records(ingest.valid_lines(tables.capture_lines(spark, tables_dir)))


def route_by_key_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.route_by_key_suffix(tables.topic_records(spark, tables_dir), n=4)


def topic_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.retry_duplicates(tables.topic_records(spark, tables_dir))
