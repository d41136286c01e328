"""Jobs over stored probes and the watch list: ``(spark, tables_dir) -> DataFrame``.

Device analytics, visits and movement, watch-list matching, the arrival alarm
over history and its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.operators import (alerts, anomalies, away, behaviour, copresence, devices, forecast, ingest, linking,
                                  rollups, visits, watchlist)
from probewatch.plans.capture import probes, track_seconds
from probewatch.session import materialise, work_path
from probewatch.sources import tables

# Where alert messages come from and go to unless a caller says otherwise.
DEFAULT_SENDER = "presence-monitor@example.org"
DEFAULT_RECIPIENTS = ["resident-a@example.org", "resident-b@example.org",
                      "resident-c@example.org"]

DEFAULT_RESIDENTS = ["resident_a", "resident_b", "resident_c", "lodger"]


def device_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.device_summary(probes(spark, tables_dir))


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.new_vs_returning_daily(probes(spark, tables_dir))


def randomized_address_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.randomized_address_share(probes(spark, tables_dir))


def vendor_prefix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.vendor_prefix_counts(probes(spark, tables_dir))


def ssid_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.ssid_popularity(probes(spark, tables_dir))


def device_ssid_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.device_ssid_profile(probes(spark, tables_dir))


def top_devices_per_sensor_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.top_devices_per_sensor_day(probes(spark, tables_dir))


def rssi_quantiles_per_sensor_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.rssi_quantiles_per_sensor_hour(probes(spark, tables_dir))


def heavy_hitter_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.heavy_hitter_devices(probes(spark, tables_dir))


def probe_burst_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes per burst of every device; a line stored several times is one probe."""
    lines = tables.capture_lines(spark, tables_dir).select("value").distinct()
    return devices.probe_burst_stats(ingest.parse_probes(lines))


def device_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.device_visits(probes(spark, tables_dir))


def dwell_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.dwell_time_histogram(device_visits(spark, tables_dir))


def peak_presence_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.peak_presence_hourly(materialise(device_visits(spark, tables_dir), "visits"))


def visit_summary_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_summary_by_sensor(track_seconds(spark, tables_dir))


def sensor_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.sensor_activity_gaps(probes(spark, tables_dir))


def strongest_sensor_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.strongest_sensor_per_second(track_seconds(spark, tables_dir))


def sensor_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.sensor_transitions(strongest_sensor_per_second(spark, tables_dir))


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.first_seen(probes(spark, tables_dir))


def watchlist_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist.watchlist_match(first_seen(spark, tables_dir),
                                     tables.watchlist(spark, tables_dir))


def unknown_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist.unknown_devices(first_seen(spark, tables_dir),
                                     tables.watchlist(spark, tables_dir))


def watchlist_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist.watchlist_validation(tables.watchlist(spark, tables_dir))


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.arrivals(watchlist_match(spark, tables_dir))


def watchlist_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.watchlist_status(watchlist_match(spark, tables_dir),
                                   tables.watchlist(spark, tables_dir))


def presence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.presence_intervals(watchlist_match(spark, tables_dir))


def watched_daily_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = watchlist_match(spark, tables_dir)
    return alerts.daily_presence(alerts.presence_intervals(matches), alerts.arrivals(matches))


def alert_messages(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER,
                   recipients: list[str] | None = None) -> DataFrame:
    return alerts.alert_messages(arrivals(spark, tables_dir), sender,
                                 recipients or DEFAULT_RECIPIENTS)


def alert_outbox(spark: SparkSession, tables_dir: str, outbox_path: str | None = None) -> DataFrame:
    """Append the alerts to a durable outbox (idempotently) and read the outbox back."""
    path = outbox_path or work_path(spark, "alert-outbox")
    rows = alerts.outbox_rows(alert_messages(spark, tables_dir))
    alerts.append_to_outbox(rows, path)
    return (spark.read.parquet(path)
            .select("person", "ts_timestamp", "recipient", "subject", "body"))


def unknown_visits_while_away(spark: SparkSession, tables_dir: str,
                              residents: list[str] | None = None) -> DataFrame:
    """Visits of unwatched devices that began, went on or ended while no resident was at home."""
    homes = presence_intervals(spark, tables_dir).where(F.col("person").isin(*(residents or DEFAULT_RESIDENTS)))
    strangers = watchlist.unknown_devices(track_seconds(spark, tables_dir), tables.watchlist(spark, tables_dir))
    return away.visits_while_away(strangers, homes)


def co_presence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copresence.co_presence_pairs(copresence.slots(probes(spark, tables_dir)))


def co_presence_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copresence.co_presence_groups(copresence.slots(probes(spark, tables_dir)))


def occupancy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour distinct devices per sensor: seasonal forecasts for every hour and the next."""
    return forecast.forecast_next_hour(forecast.hourly_occupancy(probes(spark, tables_dir)))


def occupancy_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a sensor heard unusually many or few devices for that time of day, or none."""
    return anomalies.unusual_hours(rollups.sensor_hourly_activity(probes(spark, tables_dir))
                                   .select("id_counter", "hour_ms", "n_devices"))


def device_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.behaviour_clusters(device_visits(spark, tables_dir))


def randomized_address_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.randomized_address_groups(probes(spark, tables_dir))


def weekly_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, weekday and hour: mean and peak distinct devices, for dashboard heatmaps."""
    return forecast.weekly_profile(forecast.hourly_occupancy(probes(spark, tables_dir)))
