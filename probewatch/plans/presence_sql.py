"""Reference SQL (DuckDB dialect) for the jobs in ``presence.py``.

These restate each job in the most direct form: plain windows over a whole key,
correlated conditions, ``contains`` for watch-list patterns. Tests compare them
with the Spark jobs, whose plans avoid those shapes for scale.
"""

from probewatch.plans.capture_sql import CLASSIFIED_LINES_CTE

_DAY = "(DATE '1970-01-01' + CAST(ts_timestamp // 86400000 AS INTEGER))"

_TRACKS = f"""{CLASSIFIED_LINES_CTE},
tracks AS (SELECT id_counter, co_mac, ts_timestamp, max(qt_rssi) AS qt_rssi, count(*) AS qt_tracks
           FROM probes GROUP BY 1, 2, 3)"""

_STRONGEST = f"""{_TRACKS},
strongest AS (
  SELECT co_mac, ts_timestamp, id_counter, qt_rssi, n_sensors FROM (
    SELECT *, row_number() OVER (PARTITION BY co_mac, ts_timestamp ORDER BY qt_rssi DESC, id_counter) AS rn,
           count(*) OVER (PARTITION BY co_mac, ts_timestamp) AS n_sensors
    FROM tracks) WHERE rn = 1)"""

_VISITS = f"""{CLASSIFIED_LINES_CTE},
steps AS (SELECT co_mac, ts_timestamp, id_counter,
                 lag(ts_timestamp) OVER (PARTITION BY co_mac ORDER BY ts_timestamp) AS prev
          FROM probes),
marked AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_timestamp - prev > 1200000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY co_mac ORDER BY ts_timestamp, prev NULLS FIRST
                           ROWS UNBOUNDED PRECEDING) AS visit_no
           FROM steps),
visits AS (SELECT co_mac, min(ts_timestamp) AS visit_start, max(ts_timestamp) AS visit_end,
                  count(*) AS n_probes, count(DISTINCT id_counter) AS n_sensors
           FROM marked GROUP BY co_mac, visit_no)"""

_MATCHES = f"""{CLASSIFIED_LINES_CTE},
first_seen AS (SELECT co_mac, ts_timestamp - ts_timestamp % 20000 AS bucket_ms,
                      min(ts_timestamp) AS ts_timestamp FROM probes GROUP BY 1, 2),
matches AS (
  SELECT co_mac, bucket_ms, ts_timestamp, person, priority FROM (
    SELECT f.*, w.person, w.priority,
           row_number() OVER (PARTITION BY f.co_mac, f.bucket_ms ORDER BY w.priority) AS rn
    FROM first_seen f JOIN watchlist w ON contains(f.co_mac, w.mac_pattern)) WHERE rn = 1),
buckets AS (SELECT person, bucket_ms, min(ts_timestamp) AS t FROM matches GROUP BY 1, 2),
arrivals AS (
  SELECT person, t AS ts_timestamp, previous_ts FROM (
    SELECT person, t, coalesce(lag(t) OVER (PARTITION BY person ORDER BY bucket_ms),
                               1420070400000) AS previous_ts FROM buckets)
  WHERE t - previous_ts > 1200000)"""

_INTERVALS = f"""{_MATCHES},
pt AS (SELECT person, ts_timestamp, count(*) AS n FROM matches GROUP BY 1, 2),
pts AS (SELECT *, lag(ts_timestamp) OVER (PARTITION BY person ORDER BY ts_timestamp) AS prev FROM pt),
pnum AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_timestamp - prev > 1200000 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY person ORDER BY ts_timestamp ROWS UNBOUNDED PRECEDING) AS k FROM pts),
intervals AS (SELECT person, min(ts_timestamp) AS start_ts, max(ts_timestamp) AS end_ts,
                     sum(n) AS n_sightings FROM pnum GROUP BY person, k)"""

DEVICE_SUMMARY_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT co_mac, min(ts_timestamp) AS first_ts, max(ts_timestamp) AS last_ts, count(*) AS n_probes,
       count(DISTINCT id_counter) AS n_sensors, count(DISTINCT {_DAY}) AS n_days,
       max(qt_rssi) AS max_rssi
FROM probes GROUP BY co_mac"""

NEW_VS_RETURNING_DAILY_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
dd AS (SELECT DISTINCT co_mac, {_DAY} AS day FROM probes),
fd AS (SELECT co_mac, min(day) AS first_day FROM dd GROUP BY co_mac)
SELECT day, count(*) AS n_devices, count(*) FILTER (WHERE day = first_day) AS n_new,
       count(*) - count(*) FILTER (WHERE day = first_day) AS n_returning
FROM dd JOIN fd USING (co_mac) GROUP BY day"""

RANDOMIZED_ADDRESS_SHARE_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
dd AS (SELECT DISTINCT co_mac, {_DAY} AS day FROM probes)
SELECT day, count(*) AS n_devices,
       count(*) FILTER (WHERE substr(co_mac, 2, 1) IN ('2', '6', 'A', 'E')) AS n_randomized,
       (count(*) FILTER (WHERE substr(co_mac, 2, 1) IN ('2', '6', 'A', 'E')))::DOUBLE / count(*) AS share
FROM dd GROUP BY day"""

VENDOR_PREFIX_COUNTS_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT substr(co_mac, 1, 8) AS prefix, count(DISTINCT co_mac) AS n_devices, count(*) AS n_probes
FROM probes WHERE substr(co_mac, 2, 1) NOT IN ('2', '6', 'A', 'E') GROUP BY 1"""

_NAMED = f"""{CLASSIFIED_LINES_CTE},
unq AS (SELECT *, CASE WHEN starts_with(co_SSID, '"') THEN co_SSID[2:] ELSE co_SSID END AS s1 FROM probes),
named AS (SELECT *, CASE WHEN ends_with(s1, '"') THEN s1[1:length(s1) - 1] ELSE s1 END AS ssid FROM unq)"""

SSID_POPULARITY_SQL = f"""
WITH {_NAMED},
per AS (SELECT {_DAY} AS day, ssid, count(DISTINCT co_mac) AS n_devices
        FROM named WHERE ssid <> '' GROUP BY 1, 2)
SELECT day, rank, ssid, n_devices FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_devices DESC, ssid) AS INTEGER) AS rank
  FROM per) WHERE rank <= 20"""

DEVICE_SSID_PROFILE_SQL = f"""
WITH {_NAMED}
SELECT co_mac, list_sort(list(DISTINCT ssid)) AS ssids, CAST(count(DISTINCT ssid) AS INTEGER) AS n_ssids
FROM named WHERE ssid <> '' GROUP BY co_mac"""

TOP_DEVICES_PER_SENSOR_DAY_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
per AS (SELECT id_counter, {_DAY} AS day, co_mac, count(*) AS n_probes FROM probes GROUP BY 1, 2, 3)
SELECT id_counter, day, rank, co_mac, n_probes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY id_counter, day
                                    ORDER BY n_probes DESC, co_mac) AS INTEGER) AS rank
  FROM per) WHERE rank <= 10"""

RSSI_QUANTILES_PER_SENSOR_HOUR_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT id_counter, ts_timestamp - ts_timestamp % 3600000 AS hour_ms,
       list_sort(list(qt_rssi))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50,
       list_sort(list(qt_rssi))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90,
       count(*) AS n_probes
FROM probes GROUP BY 1, 2"""

HEAVY_HITTER_DEVICES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
per AS (SELECT {_DAY} AS day, co_mac, count(*) AS f FROM probes GROUP BY 1, 2),
tot AS (SELECT day, sum(f) AS n FROM per GROUP BY day)
SELECT day, co_mac, f AS est_probes FROM per JOIN tot USING (day) WHERE f >= 0.01 * n"""

DEVICE_VISITS_SQL = f"""
WITH {_VISITS}
SELECT co_mac, visit_start, visit_end, n_probes, n_sensors FROM visits"""

DWELL_TIME_HISTOGRAM_SQL = f"""
WITH {_VISITS},
binned AS (SELECT co_mac, CASE
    WHEN visit_end - visit_start >= 14400000 THEN '4h+'
    WHEN visit_end - visit_start >= 3600000 THEN '1-4h'
    WHEN visit_end - visit_start >= 900000 THEN '15-60m'
    WHEN visit_end - visit_start >= 300000 THEN '5-15m'
    WHEN visit_end - visit_start >= 60000 THEN '1-5m'
    ELSE '0-1m' END AS bin FROM visits)
SELECT bin, count(*) AS n_visits, count(DISTINCT co_mac) AS n_devices FROM binned GROUP BY bin"""

PROBE_BURST_STATS_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
heard AS (SELECT co_mac, ts_timestamp, id_counter, count(DISTINCT value) AS n FROM probes GROUP BY 1, 2, 3),
bursts AS (SELECT co_mac, ts_timestamp, max(n) AS size FROM heard GROUP BY 1, 2),
sizes AS (SELECT co_mac, size, row_number() OVER (PARTITION BY co_mac ORDER BY count(*) DESC, size) AS rank
          FROM bursts GROUP BY 1, 2)
SELECT b.co_mac, count(*) AS n_bursts, avg(b.size) AS mean_size, any_value(s.size) AS usual_size,
       max(b.size) AS max_size, avg(CASE WHEN b.size = 1 THEN 1.0 ELSE 0.0 END) AS single_share
FROM bursts b JOIN sizes s ON s.co_mac = b.co_mac AND s.rank = 1 GROUP BY b.co_mac"""

PEAK_PRESENCE_HOURLY_SQL = f"""
WITH {_VISITS},
hours AS (SELECT co_mac, visit_start, visit_end, unnest(generate_series(
            visit_start - visit_start % 3600000, visit_end, 3600000)) AS hour_ms FROM visits),
instants AS (SELECT DISTINCT hour_ms, greatest(visit_start, hour_ms) AS t FROM hours),
present AS (SELECT i.hour_ms, i.t, count(*) AS n FROM instants i JOIN hours h
            ON h.hour_ms = i.hour_ms AND i.t BETWEEN h.visit_start AND h.visit_end GROUP BY 1, 2),
peaks AS (SELECT *, row_number() OVER (PARTITION BY hour_ms ORDER BY n DESC, t) AS rank FROM present)
SELECT hour_ms, n AS peak_devices, t AS peak_ts,
       (SELECT count(DISTINCT co_mac) FROM hours h WHERE h.hour_ms = p.hour_ms) AS n_devices
FROM peaks p WHERE rank = 1"""

VISIT_SUMMARY_BY_SENSOR_SQL = f"""
WITH {_VISITS}{_STRONGEST.removeprefix(CLASSIFIED_LINES_CTE)},
placed AS (SELECT s.id_counter, v.co_mac, v.visit_end - v.visit_start AS dwell,
                  CAST(make_timestamp(v.visit_start * 1000) AS DATE) AS day
           FROM visits v JOIN strongest s ON s.co_mac = v.co_mac AND s.ts_timestamp = v.visit_start),
first_days AS (SELECT co_mac, min({_DAY}) AS first_day FROM probes GROUP BY 1)
SELECT id_counter, day, count(*) AS n_visits, count(DISTINCT co_mac) AS n_devices,
       median(dwell) AS median_dwell_ms,
       count(DISTINCT co_mac) FILTER (WHERE first_day < day) / count(DISTINCT co_mac) AS returning_share
FROM placed JOIN first_days USING (co_mac) GROUP BY 1, 2"""

SENSOR_ACTIVITY_GAPS_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
d AS (SELECT DISTINCT id_counter, ts_timestamp FROM probes),
s AS (SELECT id_counter, ts_timestamp,
             lag(ts_timestamp) OVER (PARTITION BY id_counter ORDER BY ts_timestamp) AS prev FROM d)
SELECT id_counter, prev AS gap_start, ts_timestamp AS gap_end, ts_timestamp - prev AS gap_ms
FROM s WHERE ts_timestamp - prev > 1800000"""

STRONGEST_SENSOR_PER_SECOND_SQL = f"""
WITH {_STRONGEST}
SELECT co_mac, ts_timestamp, id_counter, qt_rssi, n_sensors FROM strongest"""

SENSOR_TRANSITIONS_SQL = f"""
WITH {_STRONGEST},
st AS (SELECT co_mac, ts_timestamp, id_counter,
              lag(id_counter) OVER (PARTITION BY co_mac ORDER BY ts_timestamp) AS prev_id,
              lag(ts_timestamp) OVER (PARTITION BY co_mac ORDER BY ts_timestamp) AS prev_ts
       FROM strongest)
SELECT prev_id AS from_sensor, id_counter AS to_sensor, count(*) AS n_moves,
       count(DISTINCT co_mac) AS n_devices
FROM st WHERE prev_id IS NOT NULL AND prev_id <> id_counter AND ts_timestamp - prev_ts <= 300000
GROUP BY 1, 2"""

WATCHLIST_MATCH_SQL = f"""
WITH {_MATCHES}
SELECT co_mac, bucket_ms, ts_timestamp, person, priority FROM matches"""

UNKNOWN_DEVICES_SQL = f"""
WITH {_MATCHES}
SELECT co_mac, bucket_ms, ts_timestamp FROM first_seen f
WHERE NOT EXISTS (SELECT 1 FROM watchlist w WHERE contains(f.co_mac, w.mac_pattern))"""

ARRIVALS_SQL = f"""
WITH {_MATCHES}
SELECT person, ts_timestamp, previous_ts FROM arrivals"""

WATCHLIST_STATUS_SQL = f"""
WITH {_MATCHES},
last AS (SELECT person, arg_max(t, bucket_ms) AS t FROM buckets GROUP BY person),
persons AS (SELECT DISTINCT person FROM watchlist)
SELECT p.person, coalesce(l.t, 1420070400000) AS last_seen,
       strftime(make_timestamp(coalesce(l.t, 1420070400000) * 1000), '%Y/%m/%d %H:%M:%S') AS last_seen_text
FROM persons p LEFT JOIN last l USING (person)"""

PRESENCE_INTERVALS_SQL = f"""
WITH {_INTERVALS}
SELECT person, start_ts, end_ts, n_sightings FROM intervals"""

WATCHED_DAILY_PRESENCE_SQL = f"""
WITH {_INTERVALS},
split AS (
  SELECT person, start_ts, end_ts, CAST(d AS DATE) AS day
  FROM intervals, unnest(generate_series(
      CAST(make_timestamp(start_ts * 1000) AS DATE)::TIMESTAMP,
      CAST(make_timestamp(end_ts * 1000) AS DATE)::TIMESTAMP, INTERVAL 1 DAY)) AS g(d)),
present AS (
  SELECT person, day,
         sum(greatest(least(end_ts, epoch_ms(day::TIMESTAMP) + 86400000)
                      - greatest(start_ts, epoch_ms(day::TIMESTAMP)), 0)) AS present_ms
  FROM split GROUP BY 1, 2),
arr AS (SELECT person, CAST(make_timestamp(ts_timestamp * 1000) AS DATE) AS day, count(*) AS n_arrivals
        FROM arrivals GROUP BY 1, 2)
SELECT coalesce(p.person, a.person) AS person, coalesce(p.day, a.day) AS day,
       CAST(coalesce(p.present_ms, 0) AS BIGINT) AS present_ms,
       CAST(coalesce(a.n_arrivals, 0) AS BIGINT) AS n_arrivals
FROM present p FULL OUTER JOIN arr a ON p.person = a.person AND p.day = a.day"""

ALERT_MESSAGES_SQL = f"""
WITH {_MATCHES}
SELECT person, ts_timestamp, 'presence-monitor@example.org' AS sender,
       ['resident-a@example.org', 'resident-b@example.org', 'resident-c@example.org'] AS recipients,
       'New FlatMate at Home' AS subject,
       person || ' has arrived at ' || strftime(make_timestamp(ts_timestamp * 1000), '%Y/%m/%d %H:%M:%S') AS body
FROM arrivals"""

ALERT_OUTBOX_SQL = f"""
WITH {_MATCHES}
SELECT person, ts_timestamp, unnest(['resident-a@example.org', 'resident-b@example.org',
                                     'resident-c@example.org']) AS recipient,
       'New FlatMate at Home' AS subject,
       person || ' has arrived at ' || strftime(make_timestamp(ts_timestamp * 1000), '%Y/%m/%d %H:%M:%S') AS body
FROM arrivals"""

WATCHLIST_VALIDATION_SQL = """
SELECT priority, mac_pattern, person, issue FROM (
  SELECT priority, mac_pattern, person,
         CASE WHEN row_number() OVER (PARTITION BY mac_pattern ORDER BY priority) > 1 THEN 'duplicate_pattern'
              WHEN NOT regexp_full_match(mac_pattern, '[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}')
              THEN 'not_full_address' END AS issue
  FROM watchlist) WHERE issue IS NOT NULL"""

CO_PRESENCE_PAIRS_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
slots AS (SELECT DISTINCT id_counter, ts_timestamp - ts_timestamp % 60000 AS minute_ms, co_mac FROM probes)
SELECT a.co_mac AS mac_a, b.co_mac AS mac_b, count(*) AS n_slots
FROM slots a JOIN slots b ON a.id_counter = b.id_counter AND a.minute_ms = b.minute_ms
WHERE a.co_mac < b.co_mac
GROUP BY 1, 2 HAVING count(*) >= 10"""

WEEKLY_OCCUPANCY_PROFILE_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
heard AS (SELECT id_counter, ts_timestamp - ts_timestamp % 3600000 AS hour_ms,
                 count(DISTINCT co_mac) AS n FROM probes GROUP BY 1, 2),
judged AS (SELECT *, coalesce(hour_ms - lag(hour_ms) OVER w <= 1209600000, false)
                     OR coalesce(lead(hour_ms) OVER w - hour_ms <= 1209600000, false) AS near
           FROM heard WINDOW w AS (PARTITION BY id_counter ORDER BY hour_ms)),
counts AS (SELECT id_counter, hour_ms, n FROM judged j
           WHERE near OR NOT EXISTS (SELECT 1 FROM judged o WHERE o.id_counter = j.id_counter AND o.near)),
spans AS (SELECT id_counter, min(hour_ms) AS lo, max(hour_ms) AS hi FROM counts GROUP BY 1),
grid AS (SELECT id_counter, unnest(generate_series(lo, hi, 3600000)) AS hour_ms FROM spans),
dense AS (SELECT g.id_counter, g.hour_ms, coalesce(c.n, 0) AS n
          FROM grid g LEFT JOIN counts c ON c.id_counter = g.id_counter AND c.hour_ms = g.hour_ms)
SELECT id_counter, CAST((hour_ms // 86400000 + 3) % 7 + 1 AS INTEGER) AS weekday,
       CAST((hour_ms % 86400000) // 3600000 AS INTEGER) AS hour,
       avg(n) AS mean_devices, max(n) AS max_devices, count(*) AS n_hours
FROM dense GROUP BY 1, 2, 3"""

UNKNOWN_VISITS_WHILE_AWAY_SQL = f"""
WITH visited AS (WITH {_VISITS} SELECT * FROM visits),
heard AS (WITH {CLASSIFIED_LINES_CTE} SELECT co_mac, ts_timestamp, qt_rssi FROM probes),
homes AS (WITH {_INTERVALS} SELECT start_ts, end_ts FROM intervals
          WHERE person IN ('resident_a', 'resident_b', 'resident_c', 'lodger')),
begun AS (SELECT *, CASE WHEN start_ts <= max(end_ts) OVER (ORDER BY start_ts, end_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new FROM homes),
numbered AS (SELECT *, sum(new) OVER (ORDER BY start_ts, end_ts) AS block FROM begun),
blocks AS (SELECT min(start_ts) AS home_from, max(end_ts) AS home_to FROM numbered GROUP BY block),
strangers AS (SELECT * FROM visited v
              WHERE NOT EXISTS (SELECT 1 FROM watchlist w WHERE contains(v.co_mac, w.mac_pattern))
                AND NOT EXISTS (SELECT 1 FROM blocks WHERE home_from <= visit_start AND home_to >= visit_end)),
covered AS (SELECT co_mac, visit_start, sum(least(home_to, visit_end) - greatest(home_from, visit_start)) AS home_ms
            FROM strangers JOIN blocks ON home_from < visit_end AND home_to > visit_start GROUP BY 1, 2)
SELECT s.co_mac, s.visit_start, s.visit_end,
       CAST(s.visit_end - s.visit_start - coalesce(any_value(c.home_ms), 0) AS BIGINT) AS away_ms,
       max(h.qt_rssi) AS max_rssi
FROM strangers s JOIN heard h ON h.co_mac = s.co_mac AND h.ts_timestamp BETWEEN s.visit_start AND s.visit_end
LEFT JOIN covered c ON c.co_mac = s.co_mac AND c.visit_start = s.visit_start GROUP BY 1, 2, 3"""

OCCUPANCY_ANOMALIES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE},
hourly AS (SELECT id_counter, ts_timestamp - ts_timestamp % 3600000 AS hour_ms, count(DISTINCT co_mac) AS n
           FROM probes GROUP BY 1, 2),
judged AS (SELECT s.id_counter, h.hour_ms FROM (SELECT DISTINCT id_counter FROM hourly) s,
                  (SELECT DISTINCT hour_ms FROM hourly) h),
past AS (SELECT j.id_counter, j.hour_ms, p.n FROM judged j JOIN hourly p
         ON p.id_counter = j.id_counter AND (j.hour_ms - p.hour_ms) % 86400000 = 0
            AND j.hour_ms - p.hour_ms BETWEEN 86400000 AND 14 * 86400000),
usual AS (SELECT id_counter, hour_ms, median(n) AS usual FROM past GROUP BY 1, 2 HAVING count(*) >= 7),
spread AS (SELECT id_counter, hour_ms, any_value(usual) AS usual, greatest(median(abs(n - usual)), 1) AS spread
           FROM past JOIN usual USING (id_counter, hour_ms) GROUP BY 1, 2)
SELECT id_counter, hour_ms, coalesce(n, 0) AS n_devices, usual, spread,
       abs(coalesce(n, 0) - usual) > 5 * spread AS unusual
FROM spread LEFT JOIN hourly USING (id_counter, hour_ms)"""
