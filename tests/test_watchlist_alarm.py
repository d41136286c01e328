"""Watch-list matching and the arrival rule, batch and per-micro-batch forms."""

from __future__ import annotations

from probewatch.operators import alerts, watchlist
from probewatch.streaming import monitor

T0 = 1436695200000  # 2015-07-12 10:00:00 UTC

# Invented watch list: full addresses, a partial pattern that must lose to them,
# a lower-case pattern, a padded one, a duplicate and one that is never heard.
WATCH = [
    (1, "02:00:00:00:00:01", "resident_a"),
    (2, "02:00:00:00:00:02", "resident_b"),
    (3, "02:00:00:00:00:0A", "resident_c"),
    (4, "02:00:00:00:00:0", "guest"),
    (5, "02:00:00:00:FF:FF", "absent"),
    (6, "02:00:00:00:00:0b", "lower"),
    (7, "02:00:00:00:00:0B ", "padded"),
    (8, "02:00:00:00:00:01", "duplicate"),
]


def watch_df(spark):
    return spark.createDataFrame(WATCH, "priority int, mac_pattern string, person string")


def sightings(spark, rows):
    return spark.createDataFrame(rows, "co_mac string, bucket_ms bigint, ts_timestamp bigint")


def test_first_entry_wins_and_partial_patterns_match(spark):
    s = sightings(spark, [("02:00:00:00:00:01", 0, 1), ("02:00:00:00:00:0A", 0, 2),
                          ("02:00:00:00:00:0B", 0, 3), ("02:00:00:00:00:C1", 0, 4)])
    matched = {r.co_mac: (r.person, r.priority)
               for r in watchlist.watchlist_match(s, watch_df(spark)).collect()}
    assert matched == {"02:00:00:00:00:01": ("resident_a", 1),
                       "02:00:00:00:00:0A": ("resident_c", 3),
                       "02:00:00:00:00:0B": ("guest", 4)}
    unknown = [r.co_mac for r in watchlist.unknown_devices(s, watch_df(spark)).collect()]
    assert unknown == ["02:00:00:00:00:C1"]


def test_watchlist_validation(spark):
    issues = {r.priority: r.issue for r in watchlist.watchlist_validation(watch_df(spark)).collect()}
    assert issues == {4: "not_full_address", 6: "not_full_address", 7: "not_full_address",
                      8: "duplicate_pattern"}


def test_status_reports_the_seed_for_persons_never_seen(spark):
    s = sightings(spark, [("02:00:00:00:00:01", T0, T0 + 5), ("02:00:00:00:00:01", T0 + 20000, T0 + 21000)])
    matches = watchlist.watchlist_match(s, watch_df(spark))
    status = {r.person: (r.last_seen, r.last_seen_text)
              for r in alerts.watchlist_status(matches, watch_df(spark)).collect()}
    assert status["resident_a"] == (T0 + 21000, "2015/07/12 10:00:21")
    assert status["absent"] == (alerts.SEED_MS, "2015/01/01 00:00:00")


def test_batch_arrivals_follow_event_time(spark):
    secs = [0, 15, 1200, 2401, 2419, 3602, 100, 3620]
    rows = [("02:00:00:00:00:01", (T0 + s * 1000) // 20000 * 20000, T0 + s * 1000) for s in secs]
    matches = watchlist.watchlist_match(sightings(spark, rows), watch_df(spark))
    got = sorted((r.ts_timestamp - T0) // 1000 for r in alerts.arrivals(matches).collect())
    assert got == [0, 2401, 3602]
    messages = alerts.alert_messages(alerts.arrivals(matches), "monitor@example.org",
                                     ["a@example.org", "a@example.org"])
    first = sorted(messages.collect(), key=lambda r: r.ts_timestamp)[0]
    assert first.body == "resident_a has arrived at 2015/07/12 10:00:00"
    assert alerts.outbox_rows(messages).count() == 6


def test_micro_batch_state_rewinds_on_late_rows(spark):
    """Each batch's earliest sighting against the stored state, which it then overwrites."""
    batches = [[0, 15], [1200], [2401, 2419], [3602], [100], [3620]]
    state = spark.createDataFrame([], monitor.STATE_SCHEMA)
    alerted = []
    for secs in batches:
        probes = spark.createDataFrame([("02:00:00:00:00:01", T0 + s * 1000) for s in secs],
                                       "co_mac string, ts_timestamp bigint")
        minima = monitor.person_minima(probes, watch_df(spark))
        arrivals, state = monitor.alarm_step(minima, state, alerts.ARRIVAL_GAP_MS, alerts.SEED_MS)
        alerted += [(r.ts_timestamp - T0) // 1000 for r in arrivals.collect()]
        state = spark.createDataFrame(state.collect(), monitor.STATE_SCHEMA)
    assert alerted == [0, 2401, 3602, 3620]


def test_outbox_append_is_idempotent(spark, tmp_path):
    arrivals = spark.createDataFrame([("resident_a", T0, alerts.SEED_MS)],
                                     "person string, ts_timestamp bigint, previous_ts bigint")
    messages = alerts.alert_messages(arrivals, "monitor@example.org",
                                     ["a@example.org", "b@example.org", "a@example.org"])
    rows = alerts.outbox_rows(messages)
    path = str(tmp_path / "outbox")
    alerts.append_to_outbox(rows, path)
    alerts.append_to_outbox(rows, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 3
    assert sorted(r.recipient for r in stored.collect()) == ["a@example.org", "a@example.org", "b@example.org"]
