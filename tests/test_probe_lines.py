"""Validation, rejection reasons and parsing on hand-written lines, including odd ones."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from probewatch.functions import probe_line as pl
from probewatch.operators import ingest, rollups

# Hand-written capture lines (made up for the test): each exercises one rule.
LINES = [
    '000001;02:00:00:00:00:0A;2015-07-12;10:00:00.100000;-67dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0A;2015-07-12;10:00:00.999999;-45dB;Broadcast;"home"',
    '000002;02:00:00:00:00:0A;2015-07-12;10:00:00.500000;-80dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0B;2015-07-12;10:00:01.000000;-50dB;;""',
    '000001;02:00:00:00:00:0B;2015-07-12;10:00:02.000000;-51dB;Broadcast;"a;b"',
    '000001;02:00:00:00:00:0B;2015-07-12;10:00:02x123456;-52dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0a;2015-07-12;10:00:00.000000;-67dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0A;2020-07-12;10:00:00.000000;-67dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0A;2015-07-12;10:00:00.000000;-100dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0A;2015-07-12;10:00:00.000000;-5dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0A;2015-07-12;10:00:00.000000;-67dB;Broadcast;home',
    '000001;02:00:00:00:00:0A;2015-07-12;10:00:00.000000;-67dB;Broadcast;"home"x',
    '0000001;02:00:00:00:00:0A;2015-07-12;10:00:00.000000;-67dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0C;2015-02-30;10:00:00.000000;-67dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0C;2015-07-12;25:00:00.000000;-67dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0C;2015-13-12;10:00:00.000000;-67dB;Broadcast;"home"',
    '000001;02:00:00:00:00:0C;2015-07-12;10:00:03;123456;-67dB;Broadcast;"home"',
    '\ufeff000001;02:00:00:00:00:0A;2015-07-12;10:00:00.000000;-67dB;Broadcast;"home"',
    ' 000001;02:00:00:00:00:0A;2015-07-12;10:00:00.000000;-67dB;Broadcast;"home"',
    '',
    '   ',
]
T0 = 1436695200000


def lines_df(spark):
    return spark.createDataFrame([("f.log.gz", i + 1, v) for i, v in enumerate(LINES)],
                                 "file string, line_no int, value string")


def test_reasons_partition_the_input(spark):
    df = lines_df(spark)
    reasons = {r.line_no: r.reason for r in ingest.rejected_lines(df).collect()}
    assert sorted(r.line_no for r in ingest.valid_lines(df).collect()) == [
        1, 2, 3, 4, 5, 6, 14, 15, 16, 17]
    assert {n: reasons[n] for n in (14, 15, 16, 17)} == {
        14: "bad_timestamp", 15: "bad_timestamp", 16: "bad_timestamp", 17: "bad_rssi"}
    assert all(reasons[n] == "bad_format" for n in (7, 8, 9, 10, 11, 12, 13, 18, 19, 20, 21))
    assert ingest.parse_probes(df).count() + len(reasons) == len(LINES)


def test_parsed_fields(spark):
    probes = {r.line_no: r for r in ingest.parse_probes(lines_df(spark)).collect()}
    assert sorted(probes) == [1, 2, 3, 4, 5, 6]
    assert probes[1].ts_timestamp == T0 and probes[1].id_counter == 1
    assert probes[4].co_BSSID == "" and probes[4].co_SSID == '""'
    assert probes[5].co_SSID == '"a'
    assert probes[6].ts_timestamp == T0 + 2000 and probes[6].qt_rssi == -52


def test_track_seconds_and_first_seen(spark):
    probes = ingest.parse_probes(lines_df(spark))
    tracks = Counter(tuple(r) for r in rollups.track_seconds(probes).collect())
    assert tracks == Counter({
        (1, "02:00:00:00:00:0A", T0, -45, 2): 1,
        (2, "02:00:00:00:00:0A", T0, -80, 1): 1,
        (1, "02:00:00:00:00:0B", T0 + 1000, -50, 1): 1,
        (1, "02:00:00:00:00:0B", T0 + 2000, -51, 2): 1,
    })
    first = {r.co_mac: r.ts_timestamp for r in rollups.first_seen(probes).collect()}
    assert first == {"02:00:00:00:00:0A": T0, "02:00:00:00:00:0B": T0 + 1000}


def test_audit_counts_every_reason(spark):
    row = ingest.ingest_audit(lines_df(spark)).collect()[0]
    assert (row.n_lines, row.n_valid, row.n_rejected) == (21, 6, 15)
    assert (row.n_bad_format, row.n_bad_timestamp, row.n_bad_rssi) == (11, 3, 1)


def test_parsing_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        probes = ingest.parse_probes(lines_df(spark)).where(F.col("line_no") == 1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert probes[0].ts_timestamp == T0


def test_late_lines_use_smaller_line_numbers_only(spark):
    rows = [
        ("f", 1, "000001;02:00:00:00:00:0A;2016-03-07;12:00:00.000000;-50dB;Broadcast;\"\""),
        ("f", 2, "000001;02:00:00:00:00:0B;2016-03-07;11:49:59.000000;-50dB;Broadcast;\"\""),
        ("f", 2, "000001;02:00:00:00:00:0C;2016-03-07;13:00:00.000000;-50dB;Broadcast;\"\""),
        ("f", 3, "000001;02:00:00:00:00:0D;2016-03-07;11:50:00.000000;-50dB;Broadcast;\"\""),
        ("f", 3, "000001;02:00:00:00:00:0D;2016-03-07;11:50:00.000000;-50dB;Broadcast;\"\""),
        ("g", 1, "000001;02:00:00:00:00:0E;2016-03-07;01:00:00.000000;-50dB;Broadcast;\"\""),
    ]
    df = spark.createDataFrame(rows, "file string, line_no int, value string")
    late = sorted((r.file, r.line_no, r.co_mac, r.lateness_ms) for r in ingest.late_lines(df).collect())
    assert late == [("f", 2, "02:00:00:00:00:0B", 601_000), ("f", 3, "02:00:00:00:00:0D", 4_200_000)]


def test_session_setting_accepts_other_years(spark):
    line = '000003;5E:88:13:A0:6F:C4;2026-03-09;18:02:11.480215;-61dB;Broadcast;"Casa-1"'
    lines = spark.createDataFrame([(line,)], "value string")
    assert ingest.parse_probes(lines, carry=()).count() == 0
    spark.conf.set(pl.YEARS_CONF, "20[12][0-9]")
    try:
        assert [r.ts_timestamp for r in ingest.parse_probes(lines, carry=()).collect()] == [1773079331000]
    finally:
        spark.conf.unset(pl.YEARS_CONF)
