"""Jobs over stored capture lines and uploads: ``(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch.operators import ingest, rollups, sharing
from probewatch.session import materialise, work_path
from probewatch.sources import tables


def probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All probes of the stored capture lines, repeats kept."""
    return ingest.parse_probes(tables.capture_lines(spark, tables_dir))


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.valid_lines(tables.capture_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.rejected_lines(tables.capture_lines(spark, tables_dir))


def parse_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return probes(spark, tables_dir)


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_audit(tables.capture_lines(spark, tables_dir))


def upload_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.first_uploads(tables.uploads(spark, tables_dir))


def capture_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every line of each file once, without the repeats of re-uploads; return the table."""
    return materialise(ingest.dedup_capture_lines(tables.capture_lines(spark, tables_dir)), "file-lines")


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.late_lines(tables.capture_lines(spark, tables_dir))


def capture_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Valid lines of every upload, as the upload job publishes them.

    Writes the tables ``published``, ``quarantine`` and ``report`` (counts per upload)
    into the folder ``out`` and returns the first.
    """
    out = out or work_path(spark, "capture-ingest")
    results = ingest.capture_ingest(tables.uploads(spark, tables_dir),
                                    tables.capture_lines(spark, tables_dir))
    for name, table in zip(("published", "quarantine", "report"), results):
        table.write.parquet(f"{out}/{name}")
    return spark.read.schema(results[0].schema).parquet(f"{out}/published")


def ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_latency(tables.uploads(spark, tables_dir),
                                 tables.capture_lines(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reject_reason_summary(tables.capture_lines(spark, tables_dir))


def track_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship rollup: peak signal and probe count per sensor, device and second."""
    return rollups.track_seconds(probes(spark, tables_dir))


def track_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.track_points(track_seconds(spark, tables_dir))


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.first_seen(probes(spark, tables_dir))


def probes_sql(spark: SparkSession, tables_dir: str,
               sql: str = rollups.FIRST_SIGHTING_SQL) -> DataFrame:
    return rollups.probes_sql(probes(spark, tables_dir), sql)


def track_minutes_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.track_minutes(track_seconds(spark, tables_dir))


# Stands in for the secret of whoever shares the tracks; a real export passes its own.
EXAMPLE_SECRET = "example-secret"


def anonymous_tracks_export(spark: SparkSession, tables_dir: str, secret: str = EXAMPLE_SECRET,
                            export_path: str | None = None) -> DataFrame:
    """Write per-minute tracks with daily device tokens, by day; return them as written."""
    path = export_path or work_path(spark, "anonymous-tracks")
    tracks = sharing.anonymous_tracks(track_minutes_rollup(spark, tables_dir), secret)
    tracks.write.partitionBy("day").parquet(path)
    return spark.read.schema(tracks.schema).parquet(path).select(tracks.columns)


def occupancy_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.occupancy_per_minute(probes(spark, tables_dir))


def approx_occupancy_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.approx_occupancy_per_hour(probes(spark, tables_dir))


def sensor_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.sensor_hourly_activity(probes(spark, tables_dir))
