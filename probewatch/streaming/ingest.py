"""The upload job as a stream: landed capture files to the probe topic.

Each micro-batch takes the next landed upload(s), keeps the lines that match
the probe pattern and publishes them unkeyed to the probe topic, quarantines
the other lines with their reason, and writes a per-upload report. Restarting
on the same checkpoint resumes after the last committed upload, so no upload
is published twice by the job (with a broker, a batch retried after a failure
may repeat sends: Kafka writes from Spark are at-least-once).

Without brokers, the records are appended to a Parquet record archive with
the topic records' schema, which ``sources.topics.read_record_archive`` replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probewatch.functions import probe_line as pl
from probewatch.sources import captures, topics
from probewatch.streaming import common

PUBLISHED_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()),
                                 T.StructField("file", T.StringType()),
                                 T.StructField("line_no", T.IntegerType()),
                                 T.StructField("topic", T.StringType()),
                                 T.StructField("key", T.BinaryType()),
                                 T.StructField("value", T.BinaryType())])
REPORT_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()),
                              T.StructField("file", T.StringType()),
                              T.StructField("n_lines", T.LongType()),
                              T.StructField("n_valid", T.LongType()),
                              T.StructField("n_rejected", T.LongType())])


def ingest_batch_function(out: str, brokers: str | None = None, topic: str = topics.PROBE_TOPIC):
    """``foreachBatch`` over landed lines (upload_id, file, line_no, value)."""

    def process(lines: DataFrame, batch_no: int) -> None:
        lines = lines.withColumn("valid", pl.is_valid_line(F.col("value"), pl.session_pattern(lines.sparkSession))).persist()
        valid = lines.where("valid")
        records = valid.select("upload_id", "file", "line_no",
                               F.lit(topic).alias("topic"),
                               F.lit(None).cast(T.BinaryType()).alias("key"),
                               F.col("value").cast(T.BinaryType()).alias("value"))
        if brokers:
            topics.publish(records.select("topic", "key", "value"), brokers)
        else:
            common.write_batch_output(records, f"{out}/published", batch_no)
        rejected = (lines.where(~F.col("valid"))
                    .select("upload_id", "file", "line_no", "value",
                            F.lit(pl.BAD_FORMAT).alias("reason")))
        common.write_batch_output(rejected, f"{out}/quarantine", batch_no)
        report = (lines.groupBy("upload_id", "file")
                  .agg(F.count(F.lit(1)).alias("n_lines"),
                       F.count_if("valid").alias("n_valid"),
                       F.count_if(~F.col("valid")).alias("n_rejected")))
        common.write_batch_output(report, f"{out}/report", batch_no)
        lines.unpersist()

    return process


def capture_ingest_stream(lines: DataFrame, out: str, checkpoint: str,
                          brokers: str | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Run the upload job over a landing stream (``sources.captures.read_landing``)."""
    fn = ingest_batch_function(out, brokers)
    return common.start(lines.writeStream.foreachBatch(fn), checkpoint, available_now)


UPLOADS_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()),
                               T.StructField("file", T.StringType()),
                               T.StructField("fault", T.StringType())])


def upload_job(files: DataFrame, out: str, checkpoint: str, brokers: str | None = None,
               available_now: bool = False) -> StreamingQuery:
    """Run the upload job over landed ``files`` (``sources.captures.read_landed_files``).

    Each file is decoded once. Lines before a fault count like all others. Every upload
    is noted with its fault, if any, before Spark may archive the file, so damaged and
    empty ones show up in ``upload_report`` too.
    """
    publish = ingest_batch_function(out, brokers)

    def process(batch: DataFrame, batch_no: int) -> None:
        batch = batch.persist()
        publish(captures.file_lines(batch, keep=("upload_id",)), batch_no)
        uploads = batch.select("upload_id", "file", captures.fault_kind().alias("fault"))
        common.write_batch_output(uploads, f"{out}/uploads", batch_no)
        batch.unpersist()

    return common.start(files.writeStream.foreachBatch(process), checkpoint, available_now)


def upload_report(spark, out: str) -> DataFrame:
    """One row per upload that ``upload_job`` processed: its lines, valid and rejected ones, and fault."""
    uploads = common.read_batch_outputs(spark, f"{out}/uploads", UPLOADS_SCHEMA).select("upload_id", "file", "fault")
    counts = ("n_lines", "n_valid", "n_rejected")
    return (uploads.join(read_report(spark, out).select("upload_id", "file", *counts), ["upload_id", "file"], "left")
            .fillna(0, list(counts)).select("upload_id", "file", *counts, "fault"))


LANDED_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()),
                              T.StructField("file", T.StringType()),
                              T.StructField("line_no", T.IntegerType()),
                              T.StructField("value", T.StringType())])
FAULT_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()),
                             T.StructField("file", T.StringType()),
                             T.StructField("fault", T.StringType()),
                             T.StructField("n_lines", T.LongType())])


def landed_lines_stream(files: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write the lines of landed ``files`` (``sources.captures.read_landed_files``) and the faults found.

    Lines before a fault are passed on like all others. An upload's faults are written
    with its lines, before Spark may archive the file.
    """
    def process(batch: DataFrame, batch_no: int) -> None:
        batch = batch.persist()
        lines = captures.file_lines(batch, keep=("upload_id",))
        common.write_batch_output(lines, f"{out}/lines", batch_no)
        common.write_batch_output(captures.fault_report(batch, keep=("upload_id",)), f"{out}/faults", batch_no)
        batch.unpersist()

    return common.start(files.writeStream.foreachBatch(process), checkpoint, available_now)


def read_landed_lines(spark, out: str) -> DataFrame:
    return common.read_batch_outputs(spark, f"{out}/lines", LANDED_SCHEMA)


def read_faults(spark, out: str) -> DataFrame:
    return common.read_batch_outputs(spark, f"{out}/faults", FAULT_SCHEMA)


def damaged_uploads(faults: DataFrame, uploads: DataFrame) -> DataFrame:
    """Each damaged upload with the first sound upload of its file, null if it must be sent again."""
    sound = (uploads.join(faults.select("upload_id"), "upload_id", "left_anti").groupBy("file")
             .agg(F.min(F.struct("received_at", "upload_id")).getField("upload_id").alias("sound_upload_id")))
    return (faults.select("upload_id", "file", "fault", "n_lines").join(sound, "file", "left")
            .select("upload_id", "file", "fault", "n_lines", "sound_upload_id"))


def read_published(spark, out: str) -> DataFrame:
    return common.read_batch_outputs(spark, f"{out}/published", PUBLISHED_SCHEMA)


def read_report(spark, out: str) -> DataFrame:
    return common.read_batch_outputs(spark, f"{out}/report", REPORT_SCHEMA)
