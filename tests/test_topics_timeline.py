"""Topic records (routing, retries, quarantine) and chunked timelines against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from probewatch.operators import timeline
from probewatch.sources import topics


def records(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, key binary, value binary, "
              "timestamp timestamp, timestampType int")


def test_key_suffix_routing(spark):
    keys = ["192.0.2.7", "192.0.2.8", "nodot", ".5", "..5", "a.-5", "a.x", "a.", "",
            "203.0.113.07", "h.99999999999", "h.+6", None]
    rows = [("page-visits", 0, i, None if k is None else k.encode(), b"1,h,a", None, 0)
            for i, k in enumerate(keys)]
    got = {r.offset: r.route for r in topics.route_by_key_suffix(records(spark, rows)).collect()}
    assert [got[i] for i in range(len(keys))] == [3, 0, 0, 0, 1, -1, None, None, 0, 3, None, 2, None]


def test_retries_and_quarantine(spark):
    line = b'000001;02:00:00:00:00:0A;2015-07-12;10:00:00.000000;-67dB;Broadcast;"home"'
    import datetime as dt
    ts = dt.datetime(2015, 7, 12, 10, 0, 1)
    rows = [("probes", 0, 1, None, line, ts, 0), ("probes", 0, 2, None, line, ts, 0),
            ("probes", 0, 3, None, None, ts, 0), ("probes", 0, 4, None, b"\xff\xfeoops", ts, 0),
            ("probes", 0, 5, None, b"junk", ts, 0), ("probes", 1, 6, None, line, ts, 0),
            ("other", 0, 7, None, b"junk", ts, 0)]
    df = records(spark, rows)
    retries = {(r.partition, r.offset): r.first_offset for r in topics.retry_duplicates(df).collect()}
    assert retries == {(0, 2): 1}
    reasons = {r.offset: r.reason for r in topics.quarantined_records(df).collect()}
    assert reasons == {3: "null_value", 4: "bad_utf8", 5: "bad_format"}
    assert topics.record_probes(df).count() == 3
    decoded = {r.offset: r.value for r in topics.topic_lines(df).collect()}
    assert decoded[3] is None and decoded[4].endswith("oops") and 7 not in decoded


def _brute_sessions(points, gap):
    out = {}
    for key in {k for k, _ in points}:
        start, prev = None, None
        for t in sorted(t for k, t in points if k == key):
            if prev is None or t - prev > gap:
                start = t
            out[(key, t)] = (start, prev)
            prev = t
    return out


def test_chunked_sessions_match_brute_force(spark):
    rng = random.Random(7)
    points = set()
    for key, n in (("hot", 3000), ("a", 40), ("b", 5)):
        t = 0
        for _ in range(n):
            t += rng.choice([1, 2, 5, 30, 90, 400])
            points.add((key, t))
    df = spark.createDataFrame(sorted(points), "k string, t bigint")
    expected = _brute_sessions(points, gap=60)
    # A chunk of 250 cuts every key's timeline many times, sessions included.
    sessions = timeline.with_sessions(df, ["k"], "t", gap_ms=60, chunk_ms=250)
    got = {(r.k, r.t): r.session_start for r in sessions.collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    prev = timeline.with_previous(df, ["k"], "t", chunk_ms=250)
    assert {(r.k, r.t): r.prev_t for r in prev.collect()} == {k: v[1] for k, v in expected.items()}


def test_previous_carries_columns_across_empty_chunks(spark):
    df = spark.createDataFrame([("x", 5, 1), ("x", 9000, 2), ("x", 9001, 3)],
                               "k string, t bigint, v int")
    rows = timeline.with_previous(df, ["k"], "t", carry=["v"], chunk_ms=100).orderBy("t").collect()
    assert [(r.prev_t, r.prev_v) for r in rows] == [(None, None), (5, 1), (9000, 2)]
    assert timeline.with_previous(df, ["k"], "t").where(F.col("prev_t").isNull()).count() == 1


def test_publishing_waits_for_the_leader_only(spark, monkeypatch):
    """The options that reach the writer; no broker takes part."""
    written = {}

    class Writer:
        def format(self, name):
            written["format"] = name
            return self

        def option(self, name, value):
            written[name] = value
            return self

        def save(self):
            written["saved"] = True

    records = topics.sink_records(spark.createDataFrame([("a line",)], "value string"))
    monkeypatch.setattr(type(records), "write", property(lambda _: Writer()))
    topics.publish(records, "broker:9092")
    assert written == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "kafka.acks": "1", "saved": True}
    assert records.columns == ["topic", "key", "value"]
