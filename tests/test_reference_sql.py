"""Every job that has reference SQL, compared with DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from probewatch.plans import (capture, capture_sql, erasure, history, history_sql, occupancy, presence,
                              presence_sql, topics, topics_sql)

TABLES = ["capture_lines", "uploads", "topic_records", "series_payloads", "quarantined_lines", "watchlist"]

PAIRS = {
    "valid_lines": (capture.valid_lines, capture_sql.VALID_LINES_SQL),
    "rejected_lines": (capture.rejected_lines, capture_sql.REJECTED_LINES_SQL),
    "parse_probes": (capture.parse_probes, capture_sql.PARSE_PROBES_SQL),
    "ingest_audit": (capture.ingest_audit, capture_sql.INGEST_AUDIT_SQL),
    "upload_dedup": (capture.upload_dedup, capture_sql.UPLOAD_DEDUP_SQL),
    "capture_lines_dedup": (capture.capture_lines_dedup, capture_sql.CAPTURE_LINES_DEDUP_SQL),
    "late_lines": (capture.late_lines, capture_sql.LATE_LINES_SQL),
    "capture_ingest": (capture.capture_ingest, capture_sql.CAPTURE_INGEST_SQL),
    "ingest_latency": (capture.ingest_latency, capture_sql.INGEST_LATENCY_SQL),
    "reject_reason_summary": (capture.reject_reason_summary, capture_sql.REJECT_REASON_SUMMARY_SQL),
    "track_seconds": (capture.track_seconds, capture_sql.TRACK_SECONDS_SQL),
    "track_points": (capture.track_points, capture_sql.TRACK_POINTS_SQL),
    "first_seen": (capture.first_seen, capture_sql.FIRST_SEEN_SQL),
    "probes_sql": (capture.probes_sql, capture_sql.PROBES_SQL_FIRST_SIGHTING_SQL),
    "track_minutes_rollup": (capture.track_minutes_rollup, capture_sql.TRACK_MINUTES_ROLLUP_SQL),
    "occupancy_per_minute": (capture.occupancy_per_minute, capture_sql.OCCUPANCY_PER_MINUTE_SQL),
    "approx_occupancy_per_hour": (capture.approx_occupancy_per_hour,
                                  capture_sql.APPROX_OCCUPANCY_PER_HOUR_SQL),
    "sensor_hourly_activity": (capture.sensor_hourly_activity, capture_sql.SENSOR_HOURLY_ACTIVITY_SQL),
    "device_summary": (presence.device_summary, presence_sql.DEVICE_SUMMARY_SQL),
    "new_vs_returning_daily": (presence.new_vs_returning_daily, presence_sql.NEW_VS_RETURNING_DAILY_SQL),
    "randomized_address_share": (presence.randomized_address_share,
                                 presence_sql.RANDOMIZED_ADDRESS_SHARE_SQL),
    "vendor_prefix_counts": (presence.vendor_prefix_counts, presence_sql.VENDOR_PREFIX_COUNTS_SQL),
    "ssid_popularity": (presence.ssid_popularity, presence_sql.SSID_POPULARITY_SQL),
    "device_ssid_profile": (presence.device_ssid_profile, presence_sql.DEVICE_SSID_PROFILE_SQL),
    "top_devices_per_sensor_day": (presence.top_devices_per_sensor_day,
                                   presence_sql.TOP_DEVICES_PER_SENSOR_DAY_SQL),
    "rssi_quantiles_per_sensor_hour": (presence.rssi_quantiles_per_sensor_hour,
                                       presence_sql.RSSI_QUANTILES_PER_SENSOR_HOUR_SQL),
    "heavy_hitter_devices": (presence.heavy_hitter_devices, presence_sql.HEAVY_HITTER_DEVICES_SQL),
    "device_visits": (presence.device_visits, presence_sql.DEVICE_VISITS_SQL),
    "dwell_time_histogram": (presence.dwell_time_histogram, presence_sql.DWELL_TIME_HISTOGRAM_SQL),
    "probe_burst_stats": (presence.probe_burst_stats, presence_sql.PROBE_BURST_STATS_SQL),
    "peak_presence_hourly": (presence.peak_presence_hourly, presence_sql.PEAK_PRESENCE_HOURLY_SQL),
    "visit_summary_by_sensor": (presence.visit_summary_by_sensor,
                                presence_sql.VISIT_SUMMARY_BY_SENSOR_SQL),
    "sensor_activity_gaps": (presence.sensor_activity_gaps, presence_sql.SENSOR_ACTIVITY_GAPS_SQL),
    "strongest_sensor_per_second": (presence.strongest_sensor_per_second,
                                    presence_sql.STRONGEST_SENSOR_PER_SECOND_SQL),
    "sensor_transitions": (presence.sensor_transitions, presence_sql.SENSOR_TRANSITIONS_SQL),
    "watchlist_match": (presence.watchlist_match, presence_sql.WATCHLIST_MATCH_SQL),
    "unknown_devices": (presence.unknown_devices, presence_sql.UNKNOWN_DEVICES_SQL),
    "arrivals": (presence.arrivals, presence_sql.ARRIVALS_SQL),
    "watchlist_status": (presence.watchlist_status, presence_sql.WATCHLIST_STATUS_SQL),
    "presence_intervals": (presence.presence_intervals, presence_sql.PRESENCE_INTERVALS_SQL),
    "watched_daily_presence": (presence.watched_daily_presence, presence_sql.WATCHED_DAILY_PRESENCE_SQL),
    "alert_messages": (presence.alert_messages, presence_sql.ALERT_MESSAGES_SQL),
    "alert_outbox": (presence.alert_outbox, presence_sql.ALERT_OUTBOX_SQL),
    "watchlist_validation": (presence.watchlist_validation, presence_sql.WATCHLIST_VALIDATION_SQL),
    "co_presence_pairs": (presence.co_presence_pairs, presence_sql.CO_PRESENCE_PAIRS_SQL),
    "weekly_occupancy_profile": (presence.weekly_occupancy_profile,
                                 presence_sql.WEEKLY_OCCUPANCY_PROFILE_SQL),
    "unknown_visits_while_away": (presence.unknown_visits_while_away,
                                  presence_sql.UNKNOWN_VISITS_WHILE_AWAY_SQL),
    "occupancy_anomalies": (presence.occupancy_anomalies, presence_sql.OCCUPANCY_ANOMALIES_SQL),
    "quarantine_replay": (history.quarantine_replay, history_sql.QUARANTINE_REPLAY_SQL),
    "history_retention": (history.history_retention, history_sql.HISTORY_RETENTION_SQL),
    "occupancy_table_refresh": (occupancy.occupancy_table_refresh, history_sql.OCCUPANCY_TABLE_REFRESH_SQL),
    "person_erasure": (erasure.person_erasure, history_sql.PERSON_ERASURE_SQL),
    "topic_sink": (topics.topic_sink, topics_sql.TOPIC_SINK_SQL),
    "route_by_key_suffix": (topics.route_by_key_suffix, topics_sql.ROUTE_BY_KEY_SUFFIX_SQL),
    "topic_retry_duplicates": (topics.topic_retry_duplicates, topics_sql.TOPIC_RETRY_DUPLICATES_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.exists(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.exists(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, name):
    job, sql = PAIRS[name]
    for folder in folders(data_root):
        got = Counter(tuple(norm(v) for v in r) for r in job(spark, folder).collect())
        assert got == duck(folder, sql), f"{name} differs on {folder}"
