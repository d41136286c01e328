"""The session's accepted years hold in every thread and for every source."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile
import threading

import pytest

from probewatch.functions.probe_line import YEARS_CONF
from probewatch.operators import ingest
from probewatch.plans import history
from probewatch.session import work_path
from probewatch.sources import captures, series_store, topics
from probewatch.streaming import monitor, topic_jobs

# A made-up probe of a year that is not accepted by default.
LINE = '000001;5E:88:13:A0:6F:C4;2026-03-09;18:02:11.480215;-61dB;Broadcast;"Casa-1"'
RECORDS = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int"


@pytest.fixture
def later_years(spark):
    spark.conf.set(YEARS_CONF, "20[12][0-9]")
    yield
    spark.conf.unset(YEARS_CONF)


def in_another_thread(job):
    found = []
    thread = threading.Thread(target=lambda: found.append(job()))
    thread.start()
    thread.join()
    return found[0]


def test_second_thread(spark, later_years):
    lines = spark.createDataFrame([("f", 1, LINE)], "file string, line_no int, value string")
    records = spark.createDataFrame([("probes", 0, 1, None, bytearray(LINE.encode()), dt.datetime(2026, 3, 9), 0)], RECORDS)
    assert in_another_thread(lambda: ingest.valid_lines(lines).count()) == 1
    assert in_another_thread(lambda: ingest.parse_probes(lines).count()) == 1
    assert in_another_thread(lambda: topics.record_probes(records).count()) == 1
    tracks = in_another_thread(lambda: history.build_track_history(lines, records, work_path(spark, "tracks")).collect())
    assert [r.qt_tracks for r in tracks] == [2]


def test_streams(spark, later_years):
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{landing}/upload_id=1")
    with open(f"{landing}/upload_id=1/a.log.gz", "wb") as out:
        out.write(gzip.compress(LINE.encode()))
    store = work_path(spark, "store")
    in_another_thread(lambda: monitor.track_seconds_stream(
        captures.read_landing(spark, landing), store, work_path(spark, "checkpoint"), available_now=True).awaitTermination())
    assert series_store.read_store(spark, store).count() == 1

    archive, store = work_path(spark, "records"), work_path(spark, "store")
    spark.createDataFrame([("probes", 0, 1, None, bytearray(LINE.encode()), dt.datetime(2026, 3, 9), 0)], RECORDS).write.parquet(archive)
    in_another_thread(lambda: topic_jobs.topic_monitor(
        topics.read_record_archive(spark, archive), work_path(spark, "out"), work_path(spark, "checkpoint"), store,
        available_now=True).awaitTermination())
    assert series_store.read_store(spark, store).count() == 1
