"""Stored tables of the text jobs, and tables that a job writes for its own next step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch.session import ship_package, work_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name``; Python tasks on it can import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, computed once and read back from the shared working folder.

    Later steps then neither repeat the work nor depend on the executors that
    did it. The files stay for as long as the working folder does.
    """
    path = work_path(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
