"""Uploads taken together in one micro-batch give what they give one by one."""

from __future__ import annotations

import gzip
import os

from probewatch.sources import captures, series_store
from probewatch.streaming import monitor

# Made-up sightings of one watched device: per upload the minutes past 18:00; the third upload is empty.
UPLOADS = [[0, 1], [10, 10], [], [50], [5], [40]]
MAC = "5E:88:13:A0:6F:C4"


def test_every_upload_is_a_batch_of_its_own(spark, tmp_path):
    landing = tmp_path / "landing"
    for n, minutes in enumerate(UPLOADS):
        folder = landing / f"upload_id={20 - n}"
        folder.mkdir(parents=True)
        lines = [f'000003;{MAC};2016-03-09;18:{m:02}:11.480215;-61dB;Broadcast;"Casa-1"\n' for m in minutes]
        (folder / "a.log.gz").write_bytes(gzip.compress("".join([*lines, "no probe\n"] if lines else []).encode()))
        os.utime(folder / "a.log.gz", (1_500_000_000 + n, 1_500_000_000 + n))
    watch = spark.createDataFrame([(1, MAC, "resident_a")], "priority int, mac_pattern string, person string")
    settings = monitor.AlarmSettings(watch, sender="monitor@example.org", recipients=["a@example.org"])
    found = []
    for per_trigger in (10, 4):
        store, out, checkpoint = (str(tmp_path / f"{name}-{per_trigger}") for name in ("store", "out", "checkpoint"))
        monitor.presence_monitor(captures.read_landed_files(spark, str(landing), per_trigger), settings, store, out,
                                 checkpoint, available_now=True).awaitTermination()
        start = 1_457_546_400_000
        found.append((
            sorted((r.batch_no, (r.ts_timestamp - start) // 60_000) for r in monitor.read_arrivals(spark, out).collect()),
            sorted((r.batch_no, (r.time - start) // 60_000, r.qt_tracks) for r in series_store.read_store(spark, store).collect()),
            sorted(r.batch_no for r in monitor.read_outbox(spark, out).collect()),
            sorted(r.batch_no for r in monitor.read_quarantine(spark, out).collect())))
    assert found[0] == found[1] == (
        [(0, 0), (3, 50), (5, 40)],
        [(0, 0, 1), (0, 1, 1), (1, 10, 2), (3, 50, 1), (4, 5, 1), (5, 40, 1)],
        [0, 3, 5], [0, 1, 3, 4, 5])


def test_many_uploads_are_listed_in_a_few_tasks_per_core(spark, tmp_path):
    for n in range(60):
        folder = tmp_path / f"upload_id={n}"
        folder.mkdir()
        (folder / "a.log.gz").write_bytes(gzip.compress(b"no probe\n"))
    context = spark.sparkContext
    context.setJobGroup("listing", "listing of landed uploads")
    try:
        captures.read_landed_files(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages
    assert all(tracker.getStageInfo(stage).numTasks <= 4 * context.defaultParallelism for stage in stages)
