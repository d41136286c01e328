"""Reference SQL (DuckDB dialect) for the capture-line jobs in ``capture.py``.

Each constant restates one job over the stored tables, registered as views
under their own names. Tests run them in DuckDB and compare the rows with the
Spark job's, which checks the Spark plan against an independent engine.
"""

# The probe line pattern in RE2 syntax; '.' is spelled out to exclude the same
# line breaks as Java's '.'.
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
LINE_PATTERN_RE2 = (
    r"\d{6};"
    r"[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2};"
    r"201[5-9]-[0-1][0-9]-[0-3][0-9];"
    r"[0-2][0-9]:[0-5][0-9]:[0-5][0-9]" + _ANY + r"\d{6};"
    r"-\d{2}dB;" + _ANY + "*;\"" + _ANY + "*\""
)

# Every capture line with its parse and its reason (null for a probe).
CLASSIFIED_LINES_CTE = f"""
classified_raw AS (
  SELECT file, line_no, value,
         coalesce(regexp_full_match(value, '{LINE_PATTERN_RE2}'), false) AS ok,
         string_split(value, ';') AS p
  FROM capture_lines),
classified_t AS (
  SELECT *, CASE WHEN ok THEN try_strptime(p[3] || ' ' || p[4][1:8], '%Y-%m-%d %H:%M:%S') END AS t
  FROM classified_raw),
classified AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_format'
                 WHEN t IS NULL THEN 'bad_timestamp'
                 WHEN NOT coalesce(ends_with(p[5], 'dB'), false) THEN 'bad_rssi' END AS reason
  FROM classified_t),
probes AS (
  SELECT file, line_no, value, CAST(p[1] AS INTEGER) AS id_counter, p[2] AS co_mac,
         epoch_ms(t) AS ts_timestamp, CAST(p[5][1:3] AS INTEGER) AS qt_rssi,
         p[6] AS co_BSSID, p[7] AS co_SSID
  FROM classified WHERE reason IS NULL)"""

VALID_LINES_SQL = f"""
SELECT file, line_no, value FROM capture_lines
WHERE coalesce(regexp_full_match(value, '{LINE_PATTERN_RE2}'), false)"""

REJECTED_LINES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file, line_no, value, reason FROM classified WHERE reason IS NOT NULL"""

PARSE_PROBES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file, line_no, id_counter, co_mac, ts_timestamp, qt_rssi, co_BSSID, co_SSID FROM probes"""

INGEST_AUDIT_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE reason = 'bad_format') AS n_bad_format,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS n_bad_timestamp,
       count(*) FILTER (WHERE reason = 'bad_rssi') AS n_bad_rssi
FROM classified GROUP BY file"""

UPLOAD_DEDUP_SQL = """
SELECT file, upload_id, received_at, n_uploads FROM (
  SELECT file, upload_id, received_at, count(*) OVER (PARTITION BY file) AS n_uploads,
         row_number() OVER (PARTITION BY file ORDER BY received_at, upload_id) AS rn
  FROM uploads) WHERE rn = 1"""

CAPTURE_LINES_DEDUP_SQL = "SELECT DISTINCT file, line_no, value FROM capture_lines"

LATE_LINES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
dp AS (SELECT DISTINCT file, line_no, value, co_mac, ts_timestamp FROM probes),
priors AS (
  SELECT a.file, a.line_no, a.value, a.co_mac, a.ts_timestamp,
         (SELECT max(b.ts_timestamp) FROM dp b WHERE b.file = a.file AND b.line_no < a.line_no) AS prior_max
  FROM dp a)
SELECT file, line_no, co_mac, ts_timestamp, prior_max - ts_timestamp AS lateness_ms
FROM priors WHERE prior_max - ts_timestamp > 600000"""

CAPTURE_INGEST_SQL = f"""
WITH content AS (SELECT DISTINCT file, line_no, value FROM capture_lines)
SELECT u.upload_id, u.file, c.line_no, c.value
FROM uploads u JOIN content c ON c.file = u.file
WHERE coalesce(regexp_full_match(c.value, '{LINE_PATTERN_RE2}'), false)"""

INGEST_LATENCY_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
newest AS (SELECT file, max(ts_timestamp) AS newest_ts FROM probes GROUP BY file)
SELECT u.upload_id, u.file, u.received_at, n.newest_ts,
       epoch_us(u.received_at) // 1000 - n.newest_ts AS latency_ms
FROM uploads u JOIN newest n ON n.file = u.file"""

REJECT_REASON_SUMMARY_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT CASE WHEN strpos(file, '/') = 0 THEN ''
            ELSE file[1:length(file) - strpos(reverse(file), '/')] END AS folder,
       reason, count(*) AS n_rows, count(DISTINCT file) AS n_files, min(value) AS example
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2"""

TRACK_SECONDS_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT id_counter, co_mac, ts_timestamp, max(qt_rssi) AS qt_rssi, count(*) AS qt_tracks
FROM probes GROUP BY id_counter, co_mac, ts_timestamp"""

TRACK_POINTS_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT id_counter, co_mac, ts_timestamp AS time, max(qt_rssi) AS qt_rssi, count(*) AS qt_tracks
FROM probes GROUP BY id_counter, co_mac, ts_timestamp"""

FIRST_SEEN_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT co_mac, ts_timestamp - ts_timestamp % 20000 AS bucket_ms, min(ts_timestamp) AS ts_timestamp
FROM probes GROUP BY 1, 2"""

PROBES_SQL_FIRST_SIGHTING_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT co_mac, min(ts_timestamp) AS ts_timestamp FROM probes GROUP BY co_mac"""

TRACK_MINUTES_ROLLUP_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
ts AS (SELECT id_counter, co_mac, ts_timestamp, max(qt_rssi) AS qt_rssi, count(*) AS qt_tracks
       FROM probes GROUP BY 1, 2, 3)
SELECT id_counter, co_mac, ts_timestamp - ts_timestamp % 60000 AS minute_ms,
       max(qt_rssi) AS qt_rssi, sum(qt_tracks) AS qt_tracks, count(*) AS n_seconds
FROM ts GROUP BY 1, 2, 3"""

OCCUPANCY_PER_MINUTE_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT id_counter, ts_timestamp - ts_timestamp % 60000 AS minute_ms,
       count(DISTINCT co_mac) AS n_devices, count(*) AS n_probes
FROM probes GROUP BY 1, 2"""

APPROX_OCCUPANCY_PER_HOUR_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT id_counter, ts_timestamp - ts_timestamp % 3600000 AS hour_ms,
       CAST(count(DISTINCT co_mac) AS DOUBLE) AS n_devices_est, count(*) AS n_probes
FROM probes GROUP BY 1, 2"""

SENSOR_HOURLY_ACTIVITY_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT id_counter, ts_timestamp - ts_timestamp % 3600000 AS hour_ms, count(*) AS n_probes,
       count(DISTINCT co_mac) AS n_devices, max(qt_rssi) AS max_rssi, min(qt_rssi) AS min_rssi,
       count(*) FILTER (WHERE co_BSSID = 'Broadcast') AS n_broadcast
FROM probes GROUP BY 1, 2"""
