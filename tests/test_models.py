"""Forecast, behaviour clusters and address linking on small inputs the tests build."""

from __future__ import annotations

import random

import pandas as pd

from pyspark.sql import functions as F

from probewatch.operators import behaviour, copresence, forecast, linking

H = 3_600_000
DAY = 86_400_000


def test_forecast_matches_pandas_restatement(spark):
    rows = [(s, h * H, (h % 24) * (s + 1) + (3 if h % 5 == 0 else 0))
            for s in (1, 2) for h in range(0, 24 * 10)]
    hourly = spark.createDataFrame(rows, "id_counter int, hour_ms bigint, n_devices bigint")
    got = {(r.id_counter, r.hour_ms): (round(r.forecast, 9), r.actual, r.method)
           for r in forecast.forecast_next_hour(hourly, season_days=7).collect()}
    pdf = pd.DataFrame(rows, columns=["id_counter", "hour_ms", "n_devices"])
    expected = {}
    for s, g in pdf.groupby("id_counter"):
        values = dict(zip(g.hour_ms, g.n_devices))
        last = max(values)
        for h in list(values) + [last + H]:
            seasonal = [values[h - k * DAY] for k in range(1, 8) if h - k * DAY in values]
            if seasonal:
                expected[(s, h)] = (round(sum(seasonal) / len(seasonal), 9), values.get(h), "seasonal_mean")
            elif h - H in values:
                expected[(s, h)] = (float(values[h - H]), values.get(h), "previous_hour")
    assert got == expected


def test_hourly_grid_fills_silent_hours(spark):
    probes = spark.createDataFrame(
        [(1, "A", 0), (1, "B", 1000), (1, "A", 3 * H)], "id_counter int, co_mac string, ts_timestamp bigint")
    grid = sorted(tuple(r) for r in forecast.hourly_occupancy(probes).collect())
    assert grid == [(1, 0, 2), (1, H, 0), (1, 2 * H, 0), (1, 3 * H, 1)]


def test_behaviour_clusters_name_clear_groups(spark):
    visits = []
    for i in range(6):  # seen every day, long stays, also at night
        visits += [(f"RES{i}", d * DAY + 1 * H, d * DAY + 9 * H, 50, 3) for d in range(25)]
    for i in range(6):  # a short visit on several days
        visits += [(f"REG{i}", d * DAY + 17 * H, d * DAY + 17 * H + 600_000, 5, 1)
                   for d in range(0, 24, 3)]
    for i in range(6):  # one brief sighting
        visits += [(f"PAS{i}", 5 * DAY + 12 * H, 5 * DAY + 12 * H + 20_000, 2, 1)]
    df = spark.createDataFrame(visits, "co_mac string, visit_start bigint, visit_end bigint, "
                                       "n_probes bigint, n_sensors bigint")
    labels = {r.co_mac: r.behaviour for r in behaviour.behaviour_clusters(df).collect()}
    assert {labels[f"RES{i}"] for i in range(6)} == {"resident"}
    assert {labels[f"REG{i}"] for i in range(6)} == {"regular"}
    assert {labels[f"PAS{i}"] for i in range(6)} == {"passer_by"}


def test_linking_follows_hand_overs_of_one_name_set(spark):
    # Made-up randomised addresses: one phone hands over A -> B -> C; D probes for the
    # same names but overlaps B; E probes for other names.
    def probe(mac, minute, ssid):
        line_ts = 1_457_308_800_000 + minute * 60_000
        return (1, mac, line_ts, -50, "Broadcast", f'"{ssid}"')
    rows = []
    for mac, minutes in (("A2:00:00:00:00:01", (0, 10)), ("A2:00:00:00:00:02", (15, 20)),
                         ("A2:00:00:00:00:03", (45, 50)), ("A2:00:00:00:00:04", (16, 100))):
        rows += [probe(mac, m, s) for m in minutes for s in ("Home-X", "Work-Y")]
    rows += [probe("A2:00:00:00:00:05", m, "Cafe") for m in (21, 22)]
    probes = spark.createDataFrame(rows, "id_counter int, co_mac string, ts_timestamp bigint, "
                                         "qt_rssi int, co_BSSID string, co_SSID string")
    links = sorted((r.mac_a[-2:], r.mac_b[-2:]) for r in
                   linking.handover_links(linking.address_profiles(probes)).collect())
    assert links == [("01", "02"), ("01", "04"), ("02", "03")]
    groups = {r.co_mac[-2:]: (r.group_id[-2:], r.group_size)
              for r in linking.randomized_address_groups(probes).collect()}
    assert groups == {m: ("01", 4) for m in ("01", "02", "03", "04")}


def test_linking_spreads_a_widespread_name_over_tasks(spark):
    # Made-up randomised addresses that all probe for one network over two days.
    rng = random.Random(3)
    spans = [(f"A2:{i:04}", start, start + rng.choice([0, 20_000, 900_000, 5_000_000]))
             for i, start in enumerate(rng.randrange(0, 2 * DAY, 10_000) for _ in range(400))]
    profiles = spark.createDataFrame([(mac, ["Cafe"], a, b) for mac, a, b in spans],
                                     "co_mac string, ssids array<string>, first_ts bigint, last_ts bigint")
    expected = set()
    for mac, start, _ in spans:
        end, before = max(((b, m) for m, _, b in spans if b < start), default=(None, None))
        if before and start - end <= linking.MAX_HANDOVER_MS:
            expected.add((before, mac, start - end))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    was = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        links = linking.handover_links(profiles).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, was)
    assert len(links) == len(expected) and {tuple(r[:3]) for r in links} == expected
    assert len({r.task for r in links}) > 1


def test_a_misdated_probe_changes_no_other_hour(spark):
    rows = [(s, f"M{h % 7}", h * H) for s in (1, 2) for h in range(0, 24 * 9) if h % 5]
    schema = "id_counter int, co_mac string, ts_timestamp long"

    def results(extra):
        hourly = forecast.hourly_occupancy(spark.createDataFrame(rows + extra, schema)).persist()
        return [sorted(map(tuple, job(hourly).collect())) for job in (forecast.forecast_next_hour, forecast.weekly_profile)]

    assert results([(1, "M1", 3 * 365 * DAY), (2, "M1", -365 * DAY)]) == results([])
    assert forecast.hourly_occupancy(spark.createDataFrame([(1, "M", 0)], schema)).count() == 1


def test_groups_are_linked_through_shared_minutes(spark):
    minute = 60_000
    # A and B share 12 minutes, B and C 11 others, D and E 9, F and G 10 at another sensor.
    heard = [(1, m, d) for m in range(12) for d in "AB"] + [(1, m, d) for m in range(20, 31) for d in "BC"]
    heard += [(1, m, d) for m in range(40, 49) for d in "DE"] + [(2, m, d) for m in range(10) for d in "FG"]
    slots = spark.createDataFrame([(s, m * minute, d) for s, m, d in heard], "id_counter int, minute_ms long, co_mac string")
    groups = copresence.co_presence_groups(slots, hub_share=1.0).collect()
    assert sorted(tuple(r) for r in groups) == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("F", "F", 2), ("G", "F", 2)]
    without_hub = copresence.co_presence_groups(slots, hub_share=0.5).collect()
    assert sorted(r.co_mac for r in without_hub) == ["F", "G"]
