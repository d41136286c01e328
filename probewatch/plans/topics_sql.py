"""Reference SQL (DuckDB dialect) for the jobs in ``topics.py``."""

from probewatch.plans.capture_sql import LINE_PATTERN_RE2

TOPIC_SINK_SQL = f"""
SELECT 'probes' AS topic, CAST(NULL AS BLOB) AS key, encode(value) AS value FROM capture_lines
WHERE coalesce(regexp_full_match(value, '{LINE_PATTERN_RE2}'), false)"""

ROUTE_BY_KEY_SUFFIX_SQL = """
WITH k AS (SELECT topic, "partition", "offset", decode(key) AS key_text FROM topic_records
           WHERE topic = 'page-visits'),
s AS (SELECT *, CASE WHEN key_text IS NULL THEN NULL ELSE split_part(key_text, '.', -1) END AS suffix FROM k)
SELECT topic, "partition", "offset", key_text,
       CASE WHEN key_text IS NULL THEN NULL
            WHEN length(key_text) - length(suffix) <= 1 THEN 0
            WHEN regexp_full_match(suffix, '[+-]?[0-9]+') THEN CAST(try_cast(suffix AS INTEGER) % 4 AS INTEGER)
            END AS route
FROM s"""

TOPIC_RETRY_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", first_offset FROM (
  SELECT topic, "partition", "offset",
         min("offset") OVER (PARTITION BY topic, "partition", key, value, "timestamp") AS first_offset
  FROM topic_records) WHERE "offset" > first_offset"""
