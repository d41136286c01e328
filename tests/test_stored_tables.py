"""Tables that jobs change in place: what is added, what is left alone, what a repeat does."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from probewatch.operators import away
from probewatch.plans import history, occupancy
from probewatch.sources import tables

DAY = 86_400_000
TRACKS = "batch_id string, apply_no int, id_counter int, co_mac string, time long, qt_rssi int, qt_tracks long"


def folder(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stored-"), name)


def files(path: str) -> dict[str, float]:
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
            for at, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_merge_rewrites_only_its_own_days(spark):
    path = folder("tracks")
    table = history.TrackTable(spark, path)
    first = spark.createDataFrame([("a", 0, 1, "M", DAY + 5000, -50, 1), ("a", 0, 1, "M", 2 * DAY, -50, 1),
                                   ("b", 0, 1, "M", 3 * DAY, -40, 2), ("b", 1, 1, "M", 3 * DAY, -40, 2)], TRACKS)
    assert table.merge(first) == [1, 2, 3]
    before = files(path)
    late = spark.createDataFrame([("c", 0, 1, "M", 2 * DAY, -30, 4), ("a", 0, 1, "M", DAY + 5000, -50, 1)], TRACKS)
    assert table.merge(late) == [2]
    after = files(path)
    assert before.items() <= after.items()
    assert {f.split("epoch_day=")[1][0] for f in after.keys() - before.keys()} == {"2"}
    assert table.merge(late) == [] and table.merge(first) == []
    assert sorted(tuple(r) for r in table.points().collect()) == [
        (1, "M", DAY + 5000, -50, 1), (1, "M", 2 * DAY, -30, 5), (1, "M", 3 * DAY, -40, 2)]


def test_aged_days_get_coarser_and_take_late_points(spark):
    table = history.TrackTable(spark, folder("tracks"))
    rows = [("a", 0, 1, "M", day * DAY + s * 1000, -50 - s % 7, 1) for day in (0, 80, 99) for s in (1, 30, 61, 4000)]
    late = [("late", 0, 1, "M", 2000, -10, 3), ("late", 0, 1, "M", 80 * DAY, -10, 3)]
    today = dt.date(1970, 1, 1) + dt.timedelta(days=100)
    table.merge(spark.createDataFrame(rows, TRACKS))
    assert table.coarsen(today) == [0, 80] and table.coarsen(today) == []
    table.merge(spark.createDataFrame(late, TRACKS))
    assert table.coarsen(today) == [0, 80]
    at_once = history.TrackTable(spark, folder("tracks"))
    at_once.merge(spark.createDataFrame(rows + late, TRACKS))
    at_once.coarsen(today)
    found = sorted(tuple(r) for r in table.points().collect())
    assert found == sorted(tuple(r) for r in at_once.points().collect())
    assert [p[2:] for p in found[:2]] == [(0, -10, 6), (3_600_000, -53, 1)]
    assert sum(p[4] for p in found) == len(rows) + 6


def test_daily_runs_equal_one_run_and_touch_only_their_hours(spark):
    schema = "file string, id_counter int, hour_ms long, co_mac string, n_probes long"
    runs = [[("f1", 1, 0, "A", 2), ("f1", 1, 0, "B", 1), ("f1", 1, 3_600_000, "A", 1)],
            [("f2", 1, 0, "A", 5), ("f2", 2, 0, "C", 1)]]
    path = folder("occupancy")
    table = occupancy.OccupancyTable(spark, path)
    dates = [dt.date(2016, 3, 8), dt.date(2016, 3, 9)]
    assert table.fold_in(spark.createDataFrame(runs[0], schema), dates[0]) == [0, 3_600_000]
    before = files(path)
    assert table.fold_in(spark.createDataFrame(runs[1], schema), dates[1]) == [0]
    assert not any("hour_ms=3600000" in f for f in files(path).keys() - before.keys())
    for counts, date in zip(runs, dates):
        assert table.fold_in(spark.createDataFrame(counts, schema), date) == []
    assert sorted(tuple(r) for r in table.occupancy().collect()) == [
        (1, 0, 2, 8, *dates, 2), (1, 3_600_000, 1, 1, dates[0], dates[0], 1), (2, 0, 1, 1, dates[1], dates[1], 1)]


def test_a_second_replay_adds_nothing(spark, tiny_tables):
    path = folder("tracks")
    history.quarantine_replay(spark, tiny_tables, path)
    stored = Counter(tuple(r) for r in history.TrackTable(spark, path).points().collect())
    again = history.quarantine_replay(spark, tiny_tables, path).drop("day")
    assert Counter(tuple(r) for r in history.TrackTable(spark, path).points().collect()) == stored
    assert Counter(tuple(r) for r in again.collect()) == stored
    lines = tables.quarantined_lines(spark, tiny_tables).select("file", "line_no", "value").distinct().count()
    assert sum(n[4] for n in stored.elements()) + spark.read.parquet(f"{path}-quarantine").count() == lines


def test_rejects_of_other_folders_stay(spark, tiny_tables, small_tables):
    path = folder("history")
    history.track_seconds_table(spark, tiny_tables, path)
    first = spark.read.parquet(f"{path}-quarantine").count()
    history.track_seconds_table(spark, small_tables, path)
    both = spark.read.parquet(f"{path}-quarantine").count()
    history.track_seconds_table(spark, tiny_tables, path)
    assert 0 < first < both == spark.read.parquet(f"{path}-quarantine").count()


PAYLOADS = "payload_id long, received_at timestamp, time_precision string, body string"


def test_visits_are_measured_against_times_at_home(spark):
    minute, hour = 60_000, 3_600_000
    # Two residents overlap from 0:10 to 2:05; another is seen once at 3:00.
    homes = spark.createDataFrame([(10 * minute, hour), (30 * minute, 2 * hour + 5 * minute), (3 * hour, 3 * hour)],
                                  "start_ts long, end_ts long")
    visits = {"inside": [20, 39, 58], "leaves later": [110, 120, 130], "touches the start": [5, 10], "met once": [180],
              "touches the end": [125], "just after": [126], "long": [5, 20, 40, 60, 80, 100, 120, 139]}
    seconds = spark.createDataFrame([(name, m * minute, -m) for name, at in visits.items() for m in at],
                                    "co_mac string, ts_timestamp long, qt_rssi int")
    found = {r.co_mac: (r.visit_start // minute, r.visit_end // minute, r.away_ms // minute, r.max_rssi)
             for r in away.visits_while_away(seconds, homes).collect()}
    assert found == {"leaves later": (110, 130, 5, -110), "touches the start": (5, 10, 5, -5),
                     "just after": (126, 126, 0, -126), "long": (5, 139, 19, -5)}
