"""Visits, silences and movement between sensors.

Sessions and consecutive-row comparisons go through ``timeline``, which keeps
every window per (key, day), so the always-on device never lands whole on one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.timecols import HOUR_MS, floor_to, utc_day
from probewatch.operators import timeline
from probewatch.session import materialise

VISIT_GAP_MS = 1_200_000
SENSOR_SILENCE_MS = 1_800_000
MOVE_WITHIN_MS = 300_000

# Visit-length bins: label, lower bound (inclusive) in ms; each ends where the next starts.
DWELL_BINS = [
    ("0-1m", 0),
    ("1-5m", 60_000),
    ("5-15m", 300_000),
    ("15-60m", 900_000),
    ("1-4h", 3_600_000),
    ("4h+", 14_400_000),
]


def device_seconds(probes: DataFrame) -> DataFrame:
    """Per device and second with a probe: number of probes and the sensors that heard it."""
    return (probes.groupBy("co_mac", "ts_timestamp")
            .agg(F.count(F.lit(1)).alias("n"), F.collect_set("id_counter").alias("sensors")))


def device_visits(probes: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits of every device: runs of sightings without an absence over ``gap_ms``.

    Probes are read once, into one stored row per device and second.
    """
    return visits_of_seconds(materialise(device_seconds(probes), "device-seconds"), gap_ms)


def visits_of_seconds(seconds: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits from rows of ``device_seconds``, one per device and second.

    The final aggregation per visit is map-side combined, so one very long visit
    of the always-on device is summed in pieces.
    """
    sessions = timeline.with_sessions(seconds, ["co_mac"], "ts_timestamp", gap_ms)
    return (sessions.groupBy("co_mac", F.col("session_start").alias("visit_start"))
            .agg(F.max("ts_timestamp").alias("visit_end"),
                 F.sum("n").alias("n_probes"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("sensors")))).cast("bigint")
                 .alias("n_sensors")))


def dwell_bin(duration_ms: F.Column) -> F.Column:
    """Label of the visit-length bin holding ``duration_ms``."""
    expr = None
    for label, lower in reversed(DWELL_BINS):
        cond = duration_ms >= F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def dwell_time_histogram(visits: DataFrame) -> DataFrame:
    """Visits and distinct devices per visit-length bin."""
    duration = F.col("visit_end") - F.col("visit_start")
    return (visits.groupBy(dwell_bin(duration).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.count_distinct("co_mac").alias("n_devices")))


def peak_presence_hourly(visits: DataFrame) -> DataFrame:
    """Per hour: the most devices present at one instant, the first such instant, and all devices.

    A device is present from the start to the end of its visit. Comings and goings
    are summed per instant first, and sightings are whole seconds, so an hour's
    running count has at most two rows per second.
    """
    hours = F.sequence(floor_to(F.col("visit_start"), HOUR_MS), floor_to(F.col("visit_end"), HOUR_MS),
                       F.lit(HOUR_MS).cast("bigint"))
    parts = (visits.select("co_mac", "visit_start", "visit_end", F.explode(hours).alias("hour_ms"))
             .select("co_mac", "hour_ms", F.greatest("visit_start", "hour_ms").alias("come"),
                     F.least(F.col("visit_end") + 1, F.col("hour_ms") + HOUR_MS).alias("gone")))
    changes = (parts.select("hour_ms", F.inline(F.array(
        F.struct(F.col("come").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("gone").alias("at"), F.lit(-1).alias("change")))))
               .groupBy("hour_ms", "at").agg(F.sum("change").alias("change")))
    present = F.sum("change").over(Window.partitionBy("hour_ms").orderBy("at"))
    peaks = (changes.withColumn("present", present).groupBy("hour_ms")
             .agg(F.max("present").alias("peak_devices"),
                  F.min_by("at", F.struct(-F.col("present"), "at")).alias("peak_ts")))
    devices = parts.groupBy("hour_ms").agg(F.count_distinct("co_mac").alias("n_devices"))
    return peaks.join(devices, "hour_ms")


def visit_summary_by_sensor(tracks: DataFrame) -> DataFrame:
    """Per sensor and day: visits that start there, their median length, and returning devices.

    A visit belongs to the sensor that heard its first second loudest. A device
    returns if any sensor heard it on an earlier day. ``tracks`` is the per-second
    rollup; it is stored once, as visits, positions and first days all come from it.
    """
    tracks = materialise(tracks, "tracks")
    seconds = (tracks.groupBy("co_mac", "ts_timestamp")
               .agg(F.sum("qt_tracks").alias("n"), F.collect_set("id_counter").alias("sensors")))
    starts = strongest_sensor_per_second(tracks).select(
        "co_mac", F.col("ts_timestamp").alias("visit_start"), "id_counter")
    first_days = tracks.groupBy("co_mac").agg(utc_day(F.min("ts_timestamp")).alias("first_day"))
    day = utc_day(F.col("visit_start"))
    returning = F.when(F.col("first_day") < F.col("day"), F.col("co_mac"))
    return (visits_of_seconds(seconds).join(starts, ["co_mac", "visit_start"]).join(first_days, "co_mac")
            .withColumn("day", day).groupBy("id_counter", "day")
            .agg(F.count("*").alias("n_visits"),
                 F.count_distinct("co_mac").alias("n_devices"),
                 F.median(F.col("visit_end") - F.col("visit_start")).alias("median_dwell_ms"),
                 F.count_distinct(returning).alias("n_returning"))
            .select("id_counter", "day", "n_visits", "n_devices", "median_dwell_ms",
                    (F.col("n_returning") / F.col("n_devices")).alias("returning_share")))


def sensor_activity_gaps(probes: DataFrame, silence_ms: int = SENSOR_SILENCE_MS) -> DataFrame:
    """Silences longer than ``silence_ms`` between consecutive probes of a sensor."""
    seconds = probes.select("id_counter", "ts_timestamp").distinct()
    return (timeline.with_previous(seconds, ["id_counter"], "ts_timestamp")
            .where((F.col("ts_timestamp") - F.col("prev_ts_timestamp")) > F.lit(silence_ms))
            .select("id_counter",
                    F.col("prev_ts_timestamp").alias("gap_start"),
                    F.col("ts_timestamp").alias("gap_end"),
                    (F.col("ts_timestamp") - F.col("prev_ts_timestamp")).alias("gap_ms")))


def strongest_sensor_per_second(tracks: DataFrame) -> DataFrame:
    """Per device and second: the sensor that heard it loudest (ties to the lowest id).

    ``tracks`` is the per-second rollup (one row per sensor, device and second).
    """
    best = F.min(F.struct((-F.col("qt_rssi")).alias("neg_rssi"), F.col("id_counter")))
    return (tracks.groupBy("co_mac", "ts_timestamp")
            .agg(best.alias("best"), F.count(F.lit(1)).alias("n_sensors"))
            .select("co_mac", "ts_timestamp",
                    F.col("best.id_counter").alias("id_counter"),
                    (-F.col("best.neg_rssi")).alias("qt_rssi"),
                    "n_sensors"))


def sensor_transitions(strongest: DataFrame, within_ms: int = MOVE_WITHIN_MS) -> DataFrame:
    """Moves of devices from one sensor's area to another's within ``within_ms``."""
    seconds = materialise(strongest.select("co_mac", "ts_timestamp", "id_counter"), "positions")
    steps = timeline.with_previous(seconds,
                                   ["co_mac"], "ts_timestamp", carry=["id_counter"])
    moves = steps.where(F.col("prev_id_counter").isNotNull()
                        & (F.col("prev_id_counter") != F.col("id_counter"))
                        & ((F.col("ts_timestamp") - F.col("prev_ts_timestamp")) <= F.lit(within_ms)))
    return (moves.groupBy(F.col("prev_id_counter").alias("from_sensor"),
                          F.col("id_counter").alias("to_sensor"))
            .agg(F.count(F.lit(1)).alias("n_moves"),
                 F.count_distinct("co_mac").alias("n_devices")))
