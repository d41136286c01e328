"""Reference SQL (DuckDB dialect) for jobs that keep or rewrite stored tables."""

from probewatch.plans.capture_sql import CLASSIFIED_LINES_CTE, LINE_PATTERN_RE2

_REPLAYED_PATTERN = LINE_PATTERN_RE2.replace("201[5-9]", "20(1[5-9]|2[0-9])")

QUARANTINE_REPLAY_SQL = f"""
WITH lines AS (SELECT DISTINCT file, line_no, value FROM quarantined_lines),
valid AS (SELECT string_split(value, ';') AS p FROM lines WHERE regexp_full_match(value, '{_REPLAYED_PATTERN}')),
timed AS (SELECT p, try_strptime(p[3] || ' ' || p[4][1:8], '%Y-%m-%d %H:%M:%S') AS t FROM valid
          WHERE ends_with(p[5], 'dB'))
SELECT CAST(t AS DATE) AS day, CAST(p[1] AS INTEGER) AS id_counter, p[2] AS co_mac, epoch_ms(t) AS time,
       max(CAST(p[5][1:3] AS INTEGER)) AS qt_rssi, count(*) AS qt_tracks
FROM timed WHERE t IS NOT NULL GROUP BY ALL"""

OCCUPANCY_TABLE_REFRESH_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
arrived AS (SELECT file, CAST(min(received_at) AS DATE) AS run FROM uploads GROUP BY file),
heard AS (SELECT DISTINCT run, file, line_no, value, id_counter, co_mac, ts_timestamp FROM probes JOIN arrived USING (file))
SELECT id_counter, ts_timestamp - ts_timestamp % 3600000 AS hour_ms, count(DISTINCT co_mac) AS n_devices,
       count(*) AS n_probes, min(run) AS first_run, max(run) AS last_run, count(DISTINCT run) AS n_runs
FROM heard GROUP BY 1, 2"""

PERSON_ERASURE_SQL = r"""
WITH addresses AS (
  SELECT DISTINCT upper(trim(mac_pattern)) AS address FROM watchlist
  WHERE person IN ('resident_a', 'living_room_tv')
    AND regexp_full_match(trim(mac_pattern), '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}')),
texts AS (
  SELECT 'capture_lines' AS table_name, value AS text, false AS hit FROM capture_lines
  UNION ALL SELECT 'quarantined_lines', value, false FROM quarantined_lines
  UNION ALL SELECT 'topic_records', CAST(value AS VARCHAR), false FROM topic_records
  UNION ALL SELECT 'series_payloads', body, false FROM series_payloads
  UNION ALL SELECT 'watchlist', mac_pattern, person IN ('resident_a', 'living_room_tv') FROM watchlist)
SELECT table_name, count(*) AS n_rows,
       count(*) FILTER (hit OR EXISTS (SELECT 1 FROM addresses WHERE contains(upper(text), address))) AS n_hit
FROM texts GROUP BY table_name"""

HISTORY_RETENTION_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
records AS (SELECT DISTINCT topic, "partition", key, value, "timestamp" FROM topic_records
            WHERE topic IN ('probes', 'probes-annex') AND value IS NOT NULL),
texts AS (SELECT try(decode(value)) AS value FROM records),
published AS (SELECT string_split(value, ';') AS p FROM texts WHERE regexp_full_match(value, '{LINE_PATTERN_RE2}')),
timed AS (SELECT p, try_strptime(p[3] || ' ' || p[4][1:8], '%Y-%m-%d %H:%M:%S') AS t FROM published
          WHERE ends_with(p[5], 'dB')),
heard AS (
  SELECT id_counter, co_mac, ts_timestamp, qt_rssi
  FROM (SELECT DISTINCT file, line_no, value, id_counter, co_mac, ts_timestamp, qt_rssi FROM probes)
  UNION ALL SELECT CAST(p[1] AS INTEGER), p[2], epoch_ms(t), CAST(p[5][1:3] AS INTEGER) FROM timed WHERE t IS NOT NULL),
aged AS (SELECT *, DATE '2016-04-04' - CAST(make_timestamp(ts_timestamp * 1000) AS DATE) AS age FROM heard),
stepped AS (SELECT *, CASE WHEN age <= 7 THEN 1000 WHEN age <= 21 THEN 60000 ELSE 3600000 END AS step_ms FROM aged)
SELECT CAST(make_timestamp(ts_timestamp * 1000) AS DATE) AS day, id_counter, co_mac,
       ts_timestamp - ts_timestamp % step_ms AS time, CAST(step_ms AS BIGINT) AS step_ms,
       max(qt_rssi) AS qt_rssi, count(*) AS qt_tracks
FROM stepped GROUP BY ALL"""
