"""The day-partitioned track history against a plain-Python restatement."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import Counter, defaultdict

import duckdb

from probewatch.plans import history
from probewatch.session import work_path
from probewatch.sources import tables

ANY = "[^\n\r\x85\u2028\u2029]"
LINE = re.compile(
    r"[0-9]{6};[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2};"
    r"201[5-9]-[0-1][0-9]-[0-3][0-9];[0-2][0-9]:[0-5][0-9]:[0-5][0-9]" + ANY
    + r"[0-9]{6};-[0-9]{2}dB;" + ANY + r'*;"' + ANY + r'*"')


def parse(value: str):
    """A probe (id_counter, co_mac, ms, rssi) or None, by the capture-line rules."""
    if not LINE.fullmatch(value):
        return None
    p = value.split(";")
    try:
        t = dt.datetime.strptime(p[2] + " " + p[3][:8], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if not p[4].endswith("dB"):
        return None
    ms = int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return int(p[0]), p[1], ms, int(p[4][:3])


def test_history_matches_python(spark, tiny_tables):
    con = duckdb.connect()
    lines = con.execute(f"SELECT DISTINCT file, line_no, value FROM "
                        f"read_parquet('{tiny_tables}/capture_lines.parquet')").fetchall()
    records = con.execute(f"""SELECT DISTINCT topic, "partition", key, value, "timestamp" FROM
                              read_parquet('{tiny_tables}/topic_records.parquet')
                              WHERE topic IN ('probes', 'probes-annex') AND value IS NOT NULL""").fetchall()
    values = [v for _, _, v in lines]
    for r in records:
        try:
            values.append(bytes(r[3]).decode("utf-8"))
        except UnicodeDecodeError:
            pass
    groups = defaultdict(list)
    for v in values:
        probe = parse(v)
        if probe:
            groups[probe[:3]].append(probe[3])
    expected = Counter((dt.date(1970, 1, 1) + dt.timedelta(days=k[2] // 86_400_000), *k, max(r), len(r))
                       for k, r in groups.items())
    table = os.path.join(tempfile.mkdtemp(prefix="history-"), "tracks")
    got = Counter(tuple(r) for r in history.track_seconds_table(spark, tiny_tables, table).collect())
    assert got == expected
    again = Counter(tuple(r) for r in history.track_seconds_table(spark, tiny_tables, table).collect())
    assert again == expected


def test_raw_lines_are_read_once_for_history_and_quarantine(spark):
    # Made-up lines: two probes of one second, a line that is no probe, and a date that does not exist.
    probe = '000007;AA:BB:CC:DD:EE:FF;2016-03-01;10:00:00.000000;-{}dB;00:00:00:00:00:00;"home"'
    values = [probe.format(50), probe.format(40), "no probe", probe.format(50).replace("03-01", "02-31")]
    lines = spark.createDataFrame([("a.gz", i, v) for i, v in enumerate(values, 1)], tables.CAPTURE_LINES)
    n_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    quarantine = work_path(spark, "rejects")
    built = history.build_track_history(lines.mapInArrow(counted, lines.schema),
                                        spark.createDataFrame([], tables.TOPIC_RECORDS),
                                        work_path(spark, "tracks"), quarantine)
    assert [(r.id_counter, r.qt_rssi, r.qt_tracks) for r in built.collect()] == [(7, -40, 2)]
    rejects = spark.read.parquet(quarantine).select("source", "position", "value").collect()
    assert sorted(map(tuple, rejects)) == sorted(("capture", f"a.gz#{i}", values[i - 1]) for i in (3, 4))
    assert n_read.value == len(values)
