"""Gzip capture folders and the series store, on small files the tests write."""

from __future__ import annotations

import gzip
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from probewatch.sources import captures, series_store


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_gzip_folder_keeps_lines_exactly_and_reports_faults(spark):
    root = tempfile.mkdtemp(prefix="captures-")
    # Made-up file content: a byte-order mark, a tab, a blank line, a partial last line.
    good = "\ufeff000001;a\tb\n\n   \nlast-without-newline".encode()
    write(f"{root}/captures/000001/a.log.gz", gzip.compress(good))
    cut = gzip.compress(b"".join(b"line %d\n" % i for i in range(5000)))
    write(f"{root}/captures/000002/b.log.gz", cut[: len(cut) // 2])
    write(f"{root}/captures/000002/notes.txt", b"ignored: not gzip")
    lines = captures.read_gzip_lines(spark, root)
    by_file = Counter(r.file for r in lines.collect())
    got_a = [r.value for r in lines.where(F.col("file") == "captures/000001/a.log.gz").collect()]
    assert got_a == ["\ufeff000001;a\tb", "", "   ", "last-without-newline"]
    assert 0 < by_file["captures/000002/b.log.gz"] < 5000
    faults = {r.file: r.fault for r in captures.gzip_faults(spark, root).collect()}
    assert faults == {"captures/000002/b.log.gz": "truncated"}
    numbered = captures.file_lines(captures.read_gzip_files(spark, root))
    assert [r.line_no for r in numbered.where(F.col("file").endswith("a.log.gz"))
            .orderBy("line_no").collect()] == [1, 2, 3, 4]


def points(spark, rows):
    return spark.createDataFrame(rows, "id_counter int, co_mac string, time bigint, "
                                       "qt_rssi int, qt_tracks bigint")


def test_store_rewrites_compacts_and_scans(spark):
    store = tempfile.mkdtemp(prefix="store-")
    day = 86_400_000
    b0 = points(spark, [(1, "A", 10 * day + 1000, -50, 2), (1, "B", 11 * day, -60, 1)])
    b1 = points(spark, [(2, "A", 11 * day + 5000, -40, 1), (2, "A", 12 * day, -45, 3)])
    series_store.write_batch(b0, store, "track_seconds", 0)
    series_store.write_batch(b1, store, "track_seconds", 1)
    series_store.write_batch(b0, store, "track_seconds", 0)
    before = Counter(tuple(r) for r in series_store.read_store(spark, store)
                     .drop("batch_no").collect())
    assert sum(before.values()) == 4
    assert series_store.compact_closed_days(spark, store) == ["1970-01-11", "1970-01-12"]
    series_store.compact_closed_days(spark, store)
    after = Counter(tuple(r) for r in series_store.read_store(spark, store)
                    .drop("batch_no").collect())
    assert after == before
    scanned = series_store.scan(spark, store, "track_seconds", 11 * day, 12 * day, unit="s")
    assert sorted((r.batch_no, r.time) for r in scanned.collect()) == [
        (0, 11 * 86_400), (1, 11 * 86_400 + 5)]


def test_late_batch_for_a_compacted_day_is_read_once(spark):
    store = tempfile.mkdtemp(prefix="store-")
    day = 86_400_000
    series_store.write_batch(points(spark, [(1, "A", 10 * day, -50, 1)]), store, "track_seconds", 0)
    series_store.write_batch(points(spark, [(1, "B", 12 * day, -50, 1)]), store, "track_seconds", 1)
    series_store.compact_closed_days(spark, store)
    series_store.write_batch(points(spark, [(2, "C", 10 * day + 5, -40, 2)]), store, "track_seconds", 2)

    def stored():
        return sorted((r.batch_no, r.co_mac) for r in series_store.read_store(spark, store).collect())

    assert stored() == [(0, "A"), (1, "B"), (2, "C")]
    series_store.compact_closed_days(spark, store)
    assert stored() == [(0, "A"), (1, "B"), (2, "C")]


def test_lines_before_a_fault_are_kept():
    # Made-up damage: a wrong checksum, a broken block in the middle, a second member.
    lines = [b"line %d %d" % (i, i * 7919 % 1009) for i in range(20_000)]
    whole = gzip.compress(b"\n".join(lines))
    text = [line.decode() for line in lines]
    assert captures.decode_gzip(whole) == (text, None)
    assert captures.decode_gzip(whole + gzip.compress(b"\nmore"))[0] == text + ["more"]
    got, fault = captures.decode_gzip(whole[:-8] + b"\0\0\0\0" + whole[-4:])
    assert got == text and fault.startswith("corrupt")
    at = len(whole) * 3 // 4
    got, fault = captures.decode_gzip(whole[:at] + b"\xff" * 64 + whole[at + 64:])
    assert len(got) > 14_000 and got[:14_000] == text[:14_000] and fault.startswith("corrupt")


def test_rewritten_batch_leaves_no_old_rows(spark):
    store = tempfile.mkdtemp(prefix="store-")
    day = 86_400_000
    series_store.write_batch(points(spark, [(1, "A", 10 * day, -50, 2), (1, "B", 11 * day, -60, 1)]),
                             store, "track_seconds", 0)
    series_store.write_batch(points(spark, [(1, "C", 12 * day, -50, 2)]), store, "track_seconds", 1)

    def stored():
        return sorted(r.co_mac for r in series_store.read_store(spark, store).collect())

    series_store.write_batch(points(spark, [(1, "A", 10 * day, -50, 2)]), store, "track_seconds", 0)
    assert stored() == ["A", "C"]
    # No batch has points on 12 January any more.
    assert series_store.compact_closed_days(spark, store) == ["1970-01-11"]
    assert series_store.compact_closed_days(spark, store) == []
    assert stored() == ["A", "C"]
    series_store.write_batch(points(spark, [(1, "D", 11 * day, -50, 2)]), store, "track_seconds", 0)
    assert stored() == ["C", "D"]
    series_store.compact_closed_days(spark, store)
    assert stored() == ["C", "D"]


def test_a_write_reads_and_lists_no_other_batch(spark):
    store = tempfile.mkdtemp(prefix="store-")
    name = "a/b = 100% [\u00e9]"
    series_store.write_batch(points(spark, [(1, "A", 5, -50, 2)]), store, name, 0)
    # Folders that no listing could get past.
    broken = f"{store}/batches/series=other/batch_no=1/written=x/day=never/part-0.parquet"
    write(broken, b"not parquet")
    series_store.write_batch(points(spark, [(1, "B", 6, -50, 2)]), store, name, 1)
    os.remove(broken)
    found = series_store.read_store(spark, store).where(F.col("series") == name)
    assert sorted(r.co_mac for r in found.collect()) == ["A", "B"]


def test_a_scan_reports_damaged_files(spark):
    root, faults = tempfile.mkdtemp(prefix="captures-"), tempfile.mkdtemp(prefix="faults-") + "/table"
    whole = gzip.compress(b"".join(b"line %d\n" % (i * 7919 % 1009) for i in range(5000)))
    # Made-up damage of each kind.
    write(f"{root}/a/sound.gz", whole)
    write(f"{root}/a/cut.gz", whole[:len(whole) // 2])
    write(f"{root}/b/page.gz", b"<html></html>")
    write(f"{root}/b/sum.gz", whole[:-8] + bytes([whole[-8] ^ 1]) + whole[-7:])
    n_lines = Counter(r.file for r in captures.scan_folder(spark, root, faults).collect())
    report = {r.file: (r.fault, r.n_lines) for r in spark.read.parquet(faults).collect()}
    assert report == {"a/cut.gz": ("cut_off", n_lines["a/cut.gz"]), "b/page.gz": ("not_gzip", 0),
                      "b/sum.gz": ("bad_checksum", 5000)}
    assert n_lines["a/sound.gz"] == n_lines["b/sum.gz"] == 5000 > n_lines["a/cut.gz"] > 0
