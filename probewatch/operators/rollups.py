"""Time rollups of probes: per second, per 20 s bucket, per minute and per hour.

All of them are hash aggregations. Spark combines rows on the map side before
the shuffle, so the always-on device (a tenth of all probes, or more) becomes
one row per group and partition instead of a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.functions.probe_line import PROBE_COLUMNS
from probewatch.functions.timecols import HOUR_MS, MINUTE_MS, floor_to

FIRST_SEEN_BUCKET_MS = 20_000
TRACK_KEY = ["id_counter", "co_mac", "ts_timestamp"]

# The monitor's second query: each device's earliest sighting.
FIRST_SIGHTING_SQL = (
    "SELECT DISTINCT co_mac AS co_mac, min(ts_timestamp) AS ts_timestamp "
    "FROM probes GROUP BY co_mac")


def track_seconds(probes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Peak signal and probe count per sensor, device and second (and per value of ``by``)."""
    return (probes.groupBy(*by, *TRACK_KEY)
            .agg(F.max("qt_rssi").alias("qt_rssi"),
                 F.count(F.lit(1)).alias("qt_tracks")))


def track_points(tracks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-second tracks shaped as points of the ``track_seconds`` series."""
    return tracks.select(*keep, "id_counter", "co_mac", F.col("ts_timestamp").alias("time"),
                         "qt_rssi", "qt_tracks")


def merge_track_points(points: DataFrame) -> DataFrame:
    """Combine points of the same sensor, device and second: max signal, summed count.

    Merging is associative and commutative, so partial rollups (per batch, per
    file, per source) merge in any order to the rollup of their union.
    """
    return (points.groupBy("id_counter", "co_mac", "time")
            .agg(F.max("qt_rssi").alias("qt_rssi"),
                 F.sum("qt_tracks").alias("qt_tracks")))


def first_seen(probes: DataFrame, bucket_ms: int = FIRST_SEEN_BUCKET_MS) -> DataFrame:
    """Each device's earliest sighting in each time bucket, across all sensors."""
    return (probes
            .groupBy("co_mac", floor_to(F.col("ts_timestamp"), bucket_ms).alias("bucket_ms"))
            .agg(F.min("ts_timestamp").alias("ts_timestamp")))


def probes_sql(probes: DataFrame, sql: str = FIRST_SIGHTING_SQL, view: str = "probes") -> DataFrame:
    """Expose probes to SQL as the view ``probes`` and run ``sql`` on it.

    The view holds exactly the six probe columns. The query runs in the
    DataFrame's own session, so it also works inside a streaming micro-batch.
    """
    probes.select(*PROBE_COLUMNS).createOrReplaceTempView(view)
    return probes.sparkSession.sql(sql)


def track_minutes(tracks: DataFrame) -> DataFrame:
    """Per-second tracks downsampled to minutes for the dashboard."""
    return (tracks
            .groupBy("id_counter", "co_mac",
                     floor_to(F.col("ts_timestamp"), MINUTE_MS).alias("minute_ms"))
            .agg(F.max("qt_rssi").alias("qt_rssi"),
                 F.sum("qt_tracks").alias("qt_tracks"),
                 F.count(F.lit(1)).alias("n_seconds")))


def occupancy_per_minute(probes: DataFrame) -> DataFrame:
    """Distinct devices and probes per sensor and minute."""
    return (probes
            .groupBy("id_counter", floor_to(F.col("ts_timestamp"), MINUTE_MS).alias("minute_ms"))
            .agg(F.count_distinct("co_mac").alias("n_devices"),
                 F.count(F.lit(1)).alias("n_probes")))


def approx_occupancy_per_hour(probes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per sensor and hour with an HLL sketch.

    One map-side pass with bounded memory per group whatever the number of
    devices. The sketch keeps a small group as a list of hashed coupons, which
    is exact in practice, and switches to 2^lg_config_k registers (relative
    standard error about 1.04 / 2^(lg_config_k/2), 0.8% at 14) for large ones.
    The sketches also merge, so hourly estimates can be rolled up further.
    """
    return (probes
            .groupBy("id_counter", floor_to(F.col("ts_timestamp"), HOUR_MS).alias("hour_ms"))
            .agg(F.hll_sketch_agg("co_mac", lg_config_k).alias("sketch"),
                 F.count(F.lit(1)).alias("n_probes"))
            .select("id_counter", "hour_ms",
                    F.hll_sketch_estimate("sketch").cast("double").alias("n_devices_est"),
                    "n_probes"))


def sensor_hourly_activity(probes: DataFrame) -> DataFrame:
    """Per sensor and hour: probes, distinct devices, signal range, broadcast probes."""
    return (probes
            .groupBy("id_counter", floor_to(F.col("ts_timestamp"), HOUR_MS).alias("hour_ms"))
            .agg(F.count(F.lit(1)).alias("n_probes"),
                 F.count_distinct("co_mac").alias("n_devices"),
                 F.max("qt_rssi").alias("max_rssi"),
                 F.min("qt_rssi").alias("min_rssi"),
                 F.count_if(F.col("co_BSSID") == "Broadcast").alias("n_broadcast")))
