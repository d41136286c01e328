"""Gzip capture files: a folder read as lines, a landing folder read as a stream.

Sensors upload gzip text files, one probe per line. Files are read whole
with Spark's ``binaryFile`` source (gzip cannot be split, so a file is one
task's work anyway and parallelism comes from the number of files) and decoded
by one small Arrow-batched function. Spark's line reader would drop a
byte-order mark at the start of a file and cannot report which files are
truncated; this decoder keeps every line byte for byte, numbers the lines and
reports faults in the same pass. Validation and parsing run as Spark
expressions on the decoded lines.

Landing layout: the landing service writes each received upload to
``<landing>/upload_id=<id>/<relative file path>``, so a file uploaded twice
lands twice and every arrival keeps its own id.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probewatch.session import list_in_few_tasks, materialise, pack_small_files, ship_package

GZIP_GLOB = "*.gz"
GZIP_STEP = 1 << 16
ARCHIVER_THREADS_CONF = "spark.sql.streaming.fileSource.cleaner.numThreads"
ARCHIVER_THREADS = 16
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
# The fixed schema of Spark's binaryFile source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])
DECODED_FILE = T.StructType([
    T.StructField("lines", T.ArrayType(T.StringType())),
    T.StructField("fault", T.StringType()),
])


def _path_part(uri: str) -> str:
    return re.sub(_SCHEME, "", uri).rstrip("/")


def relative_path(file_uri: Column, root: str) -> Column:
    """The file's path below ``root``, percent-escapes decoded."""
    path = F.regexp_replace(file_uri, _SCHEME, "")
    rel = F.substring(path, F.lit(len(_path_part(root)) + 2), F.lit(1 << 30))
    decoded = F.url_decode(F.regexp_replace(rel, r"\+", "%2B"))
    return F.when(rel.contains("%"), decoded).otherwise(rel)


def _until_fault(decoder, step: bytes) -> bytes:
    """What a damaged step holds before its fault; a failed call returns none of it."""
    out = []
    try:
        for i in range(len(step)):
            out.append(decoder.decompress(step[i:i + 1]))
    except zlib.error:
        pass
    return b"".join(out)


def decode_gzip(content: bytes | None) -> tuple[list[str], str | None]:
    """(lines, fault) of one gzip file.

    Lines are split at ``\\n`` only and kept byte for byte (byte-order marks,
    ``\\r``, tabs); a final line without a newline is kept. When the stream is
    truncated or corrupt, the lines decoded before the fault are returned with
    the fault; concatenated gzip members are followed to the end.
    """
    text, fault = _gzip_text(content)
    return ([] if text is None else text.split("\n")), fault


def _gzip_text(content: bytes | None) -> tuple[str | None, str | None]:
    """(text, fault) of one gzip file, without the text's last newline; None if nothing was decoded."""
    if content is None:
        return None, "unreadable"
    data, at, out, fault = bytes(content), 0, [], None
    decoder = zlib.decompressobj(16 + zlib.MAX_WBITS)
    while not decoder.eof:
        if at >= len(data):
            fault = "truncated"
            break
        before = decoder.copy()
        try:
            out.append(decoder.decompress(data[at:at + GZIP_STEP]))
        except zlib.error as err:
            out.append(_until_fault(before, data[at:at + GZIP_STEP]))
            fault = f"corrupt: {err}"
            break
        at += GZIP_STEP
        if decoder.eof and (at < len(data) or decoder.unused_data):
            at = min(at, len(data)) - len(decoder.unused_data)
            decoder = zlib.decompressobj(16 + zlib.MAX_WBITS)
    text = b"".join(out)
    return (text.removesuffix(b"\n").decode("utf-8", errors="replace") if text else None), fault


@F.arrow_udf(DECODED_FILE)
def _decode_files(contents: pa.Array) -> pa.Array:
    decoded = [_gzip_text(c.as_py()) for c in contents]
    # Split by Arrow, so that no Python object is made for a line. Files without text get no lines, not null.
    lines = pc.split_pattern(pa.array([text for text, _ in decoded], pa.string()), "\n")
    lines = pa.ListArray.from_arrays(lines.offsets, lines.values)
    return pa.StructArray.from_arrays([lines, pa.array([fault for _, fault in decoded], pa.string())], ["lines", "fault"])


# Evaluated once per file, never copied into pushed-down filters.
_decode_files_once = _decode_files.asNondeterministic()


def _binary_files(reader, root: str):
    return (reader.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", GZIP_GLOB)
            .load(root))


def decoded_files(files: DataFrame, root: str) -> DataFrame:
    """(file, lines, fault, landed_at) for binary-file rows under ``root``."""
    ship_package(files.sparkSession)
    return files.select(relative_path(F.col("path"), root).alias("file"),
                        _decode_files_once(F.col("content")).alias("d"),
                        F.col("modificationTime").alias("landed_at")) \
        .select("file", "d.lines", "d.fault", "landed_at")


def read_gzip_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.gz`` file under ``root`` decoded once: (file, lines, fault).

    One task reads and decodes a group of whole files (gzip cannot be split),
    so parallelism comes from the number of files.
    """
    list_in_few_tasks(spark)
    return decoded_files(_binary_files(spark.read, root), root).drop("landed_at")


def file_lines(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored line: (*keep, file, line_no, value), line_no from 1."""
    return decoded.select(*keep, "file",
                          F.posexplode("lines").alias("line_no", "value")) \
        .withColumn("line_no", (F.col("line_no") + 1).cast("int"))


def read_gzip_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file, value): every line of every ``.gz`` file under ``root``, exactly as stored.

    A truncated or corrupt file yields the lines decoded before the fault;
    ``gzip_faults`` names such files.
    """
    return file_lines(read_gzip_files(spark, root)).select("file", "value")


def gzip_faults(spark: SparkSession, root: str) -> DataFrame:
    """(file, fault) for every ``.gz`` file under ``root`` that does not decompress fully."""
    return (read_gzip_files(spark, root).where(F.col("fault").isNotNull())
            .select("file", "fault"))


def scan_folder(spark: SparkSession, root: str, faults: str) -> DataFrame:
    """The lines of ``read_gzip_lines``; damaged files are reported in the table ``faults``.

    Every file is read and decoded once for both. The report has ``file``, ``fault``
    and ``n_lines``, the lines read before the fault.
    """
    decoded = materialise(read_gzip_files(spark, root), "decoded-files")
    fault_report(decoded).write.parquet(faults)
    return file_lines(decoded).select("file", "value")


# What can be wrong with a file.
CUT_OFF, NOT_GZIP, BAD_CHECKSUM, BROKEN = "cut_off", "not_gzip", "bad_checksum", "broken"


def fault_kind() -> Column:
    """What is wrong with a decoded file, by its ``fault``; null for a sound one."""
    fault = F.col("fault")
    return (F.when(fault.contains("truncated"), CUT_OFF)
            .when(fault.contains("incorrect header check"), NOT_GZIP)
            .when(fault.rlike("incorrect (data|length) check"), BAD_CHECKSUM)
            .when(fault.isNotNull(), BROKEN))


def fault_report(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Damaged ones of ``decoded`` files: the kind of fault and the lines that could be read."""
    return (decoded.where(F.col("fault").isNotNull())
            .select(*keep, "file", fault_kind().alias("fault"), F.size("lines").cast("bigint").alias("n_lines")))


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int = 1,
                 clean_source: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Stream (upload_id, file, line_no, value) from uploads as they land, oldest first.

    Takes the options of ``read_landed_files``, which also tells damaged uploads.
    """
    files = read_landed_files(spark, landing, max_files_per_trigger, clean_source, archive_dir)
    return file_lines(files, keep=("upload_id",)).select("upload_id", "file", "line_no", "value")


def read_landed_files(spark: SparkSession, landing: str, max_files_per_trigger: int = 1,
                      clean_source: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Stream (upload_id, file, lines, fault, landed_at) of uploads as they land, oldest first.

    ``max_files_per_trigger`` uploads go into one micro-batch. ``clean_source``
    (``archive`` with ``archive_dir``, or ``delete``) lets Spark move or remove
    a landed file once its batch is committed; the default leaves files alone.
    The query must then be the landing folder's only reader.
    """
    list_in_few_tasks(spark)
    pack_small_files(spark)
    if clean_source and spark.conf.get(ARCHIVER_THREADS_CONF, "1") == "1":
        # One thread falls behind thousands of uploads, and a query that stops gives up on the rest after 30 s.
        spark.conf.set(ARCHIVER_THREADS_CONF, str(ARCHIVER_THREADS))
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", GZIP_GLOB)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    decoded = decoded_files(reader.load(landing), landing)
    parts = r"^upload_id=(-?[0-9]+)/(.*)$"
    return decoded.select(
        F.regexp_extract("file", parts, 1).cast("bigint").alias("upload_id"),
        F.regexp_extract("file", parts, 2).alias("file"), "lines", "fault", "landed_at")


def landed_path(landing: str, upload_id: int, file: str) -> str:
    """Where the landing service puts one upload of ``file``."""
    return f"{landing.rstrip('/')}/upload_id={upload_id}/{file}"
