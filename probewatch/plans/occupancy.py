"""The hourly occupancy table, kept current by daily runs.

Exact distinct counts cannot be added up, so the table keeps the devices behind
each count: one row per sensor, hour and device. An hour's partition also holds
which files it counts, and the finished figures that dashboards read. A run
brings its files' devices to the hours they fall in and rewrites those hours
only; a file counts once, however often it is uploaded or a run is repeated.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.functions.timecols import HOUR_MS, floor_to, utc_day
from probewatch.operators import ingest
from probewatch.session import work_path
from probewatch.sources import tables
from probewatch.sources.partitioned import PartitionedTable, partitions_of

# Rows with a device, rows with a file, and one row per sensor with the figures (``n_devices``).
TABLE_SCHEMA = ("id_counter int, co_mac string, file string, run date, n_probes long, "
                "n_devices long, first_run date, last_run date, n_runs long")
OCCUPANCY_COLUMNS = ["id_counter", "hour_ms", "n_devices", "n_probes", "first_run", "last_run", "n_runs"]


class OccupancyTable:
    """Distinct devices and probes per sensor and hour, changed hour by hour."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, TABLE_SCHEMA, "hour_ms")

    def occupancy(self) -> DataFrame:
        return self.table.read().where("n_devices is not null").select(*OCCUPANCY_COLUMNS)

    def fold_in(self, counts: DataFrame, run: datetime.date) -> list[int]:
        """Add a run's ``device_counts``; return the hours rewritten."""
        stored = self.table.read(partitions_of(counts, "hour_ms"))
        fresh = counts.join(stored.where("file is not null").select("hour_ms", "id_counter", "file"),
                            ["hour_ms", "id_counter", "file"], "left_anti")
        hours = partitions_of(fresh, "hour_ms")
        if not hours:
            return []
        stored = self.table.read(hours)
        devices = (stored.where("co_mac is not null").select("hour_ms", "id_counter", "co_mac", "n_probes")
                   .union(fresh.select("hour_ms", "id_counter", "co_mac", "n_probes"))
                   .groupBy("hour_ms", "id_counter", "co_mac").agg(F.sum("n_probes").alias("n_probes")))
        files = (stored.where("file is not null").select("hour_ms", "id_counter", "file", "run")
                 .union(fresh.select("hour_ms", "id_counter", "file", F.lit(run)).distinct()))
        figures = (devices.groupBy("hour_ms", "id_counter")
                   .agg(F.count("*").alias("n_devices"), F.sum("n_probes").alias("n_probes"))
                   .join(files.groupBy("hour_ms", "id_counter").agg(
                       F.min("run").alias("first_run"), F.max("run").alias("last_run"),
                       F.count_distinct("run").alias("n_runs")), ["hour_ms", "id_counter"]))
        rows = (devices.unionByName(files, allowMissingColumns=True)
                .unionByName(figures, allowMissingColumns=True))
        self.table.replace(rows, hours)
        return sorted(hours)


def device_counts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Probes per file, sensor, hour and device of capture lines."""
    hour = floor_to(F.col("ts_timestamp"), HOUR_MS).alias("hour_ms")
    return (ingest.parse_probes(lines, carry=(*keep, "file"))
            .groupBy(*keep, "file", "id_counter", hour, "co_mac").agg(F.count("*").alias("n_probes")))


def occupancy_table_refresh(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One run for each date on which uploads arrived, in order; the table after the last.

    A run takes the files that arrived on its date for the first time.
    """
    occupancy = OccupancyTable(spark, table or work_path(spark, "occupancy"))
    arrived = (ingest.first_uploads(tables.uploads(spark, tables_dir))
               .select("file", utc_day(F.unix_millis("received_at")).alias("arrived")))
    lines = ingest.dedup_capture_lines(tables.capture_lines(spark, tables_dir)).join(arrived, "file")
    path = work_path(spark, "arrived-counts")
    device_counts(lines, keep=("arrived",)).hint("rebalance", "arrived").write.partitionBy("arrived").parquet(path)
    counts = spark.read.schema(
        "file string, id_counter int, hour_ms long, co_mac string, n_probes long, arrived date").parquet(path)
    for (date,) in sorted(counts.select("arrived").distinct().collect()):
        occupancy.fold_in(counts.where(F.col("arrived") == F.lit(date)).drop("arrived"), date)
    return occupancy.occupancy()
