"""The tables that the upload job writes beside the published lines."""

from __future__ import annotations

import gzip
import os

from probewatch.plans import capture
from probewatch.session import OPEN_COST_CONF
from probewatch.sources import captures
from probewatch.streaming import ingest

# A made-up probe line.
PROBE = b'000003;5E:88:13:A0:6F:C4;2016-03-09;18:02:11.480215;-61dB;Broadcast;"Casa-1"\n'


def test_every_line_is_published_or_quarantined(spark, data_root, tmp_path):
    out = str(tmp_path / "ingest")
    published = capture.capture_ingest(spark, os.path.join(data_root, "sf0.001"), out).count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    report = spark.read.parquet(f"{out}/report").selectExpr(
        "sum(n_lines) AS n_lines", "sum(n_valid) AS n_valid", "sum(n_rejected) AS n_rejected").first()
    assert published and quarantined
    assert (report.n_valid, report.n_rejected) == (published, quarantined)
    assert report.n_lines == published + quarantined


def test_upload_job_reports_damaged_and_empty_uploads_and_resumes(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")

    def run(uploads):
        for upload_id, data in uploads.items():
            (landing / f"upload_id={upload_id}").mkdir(parents=True)
            (landing / f"upload_id={upload_id}" / "a.log.gz").write_bytes(data)
        files = captures.read_landed_files(spark, str(landing), 10)
        ingest.upload_job(files, out, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()

    # Deliberately damaged uploads beside sound ones.
    wrong_sum = bytearray(gzip.compress(PROBE))
    wrong_sum[-8] ^= 1
    run({1: gzip.compress(PROBE + b"no probe\n" + PROBE), 2: gzip.compress(b""), 3: b"<html>", 4: bytes(wrong_sum)})
    run({5: gzip.compress(PROBE)})
    report = sorted(tuple(r) for r in ingest.upload_report(spark, out).collect())
    assert report == [(1, "a.log.gz", 3, 2, 1, None), (2, "a.log.gz", 0, 0, 0, None), (3, "a.log.gz", 0, 0, 0, "not_gzip"),
                      (4, "a.log.gz", 1, 1, 0, "bad_checksum"), (5, "a.log.gz", 1, 1, 0, None)]
    sent = sorted((r.upload_id, r.line_no) for r in ingest.read_published(spark, out).collect())
    assert sent == [(1, 1), (1, 3), (4, 1), (5, 1)]


def test_uploads_are_archived_by_several_threads_and_read_in_few_tasks(spark, tmp_path):
    for conf in (captures.ARCHIVER_THREADS_CONF, OPEN_COST_CONF):
        spark.conf.unset(conf)
    landing = tmp_path / "landing"
    for upload_id in range(200):
        (landing / f"upload_id={upload_id}").mkdir(parents=True)
        (landing / f"upload_id={upload_id}" / "a.log.gz").write_bytes(gzip.compress(PROBE))
    captures.read_landed_files(spark, str(landing), 1000, clean_source="archive", archive_dir=str(tmp_path / "archive"))
    assert int(spark.conf.get(captures.ARCHIVER_THREADS_CONF)) > 1
    files = captures.read_gzip_files(spark, str(landing))
    assert files.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert files.selectExpr("sum(size(lines))").first()[0] == 200


def test_lines_are_split_as_stored(spark, tmp_path):
    # Made-up contents: no text, an empty line only, no last newline, and bytes that are no UTF-8.
    contents = [b"", b"\n", b"a\r\n\nb", b"\xe2\x82\n\xffx\xe2\x82"]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.gz").write_bytes(gzip.compress(content))
    found = {r.file: (r.lines, r.fault) for r in captures.read_gzip_files(spark, str(tmp_path)).collect()}
    assert found == {"0.gz": ([], None), "1.gz": ([""], None), "2.gz": (["a\r", "", "b"], None),
                     "3.gz": (["\ufffd", "\ufffdx\ufffd"], None)}
