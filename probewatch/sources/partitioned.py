"""Tables that are changed one partition at a time.

Layout: ``<table>/<partition column>=<value>/version=<n>/part-*.parquet``.
Replacing a partition writes its next version beside the old one, and readers
take each partition's newest. A change therefore reads and writes the partitions
it touches and no others, whatever the size and age of the table, and leaves each
of them either as it was or whole. A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.sources.storage import list_dirs

VERSION = "version"


class PartitionedTable:
    """``schema`` (DDL) names the columns besides ``partition``, a whole number and never null."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.spark, self.path, self.partition = spark, path.rstrip("/"), partition
        self.schema = f"{schema}, {partition} long"

    def _versions(self, values: Iterable[int] | None) -> dict[int, int]:
        """Newest version of each stored partition, of ``values`` or of all."""
        prefix = f"{self.partition}="
        if values is None:
            values = [int(d[len(prefix):]) for d in list_dirs(self.spark, self.path) if d.startswith(prefix)]
        newest = {}
        for value in values:
            found = [int(d.partition("=")[2]) for d in list_dirs(self.spark, f"{self.path}/{prefix}{value}")
                     if d.startswith(f"{VERSION}=")]
            if found:
                newest[value] = max(found)
        return newest

    def read(self, values: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of the partitions ``values``; no other files are opened."""
        paths = [f"{self.path}/{self.partition}={value}/{VERSION}={version}"
                 for value, version in self._versions(values).items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(f"{self.schema}, {VERSION} int").option("basePath", self.path)
                .parquet(*paths).drop(VERSION))

    def replace(self, rows: DataFrame, values: Iterable[int]) -> None:
        """Make ``rows`` the content of their partitions, which are among ``values``.

        A partition's rows are split over tasks by size.
        """
        version = max(self._versions(values).values(), default=-1) + 1
        (rows.hint("rebalance", self.partition).withColumn(VERSION, F.lit(version))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition, VERSION).parquet(self.path))


def partitions_of(rows: DataFrame, partition: str) -> list[int]:
    """The partitions that ``rows`` belong to: as many as the days or hours they cover."""
    return [row[0] for row in rows.select(partition).distinct().collect()]
