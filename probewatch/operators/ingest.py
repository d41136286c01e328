"""From raw capture lines to probes: validation, quarantine, parsing and audits.

Every function takes and returns DataFrames and works the same on a stored
table or on one streaming micro-batch. Lines keep their repeats: a probe logged
twice, or a file uploaded twice, counts every time unless a function says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions import probe_line as pl
from probewatch.session import materialise

LATE_AFTER_MS = 600_000


def classify_lines(lines: DataFrame, value: str = "value",
                   pattern: str | None = None) -> DataFrame:
    """Add ``reason``: why a line cannot become a probe, null when it can."""
    return lines.withColumn("reason", pl.reject_reason(F.col(value), pattern or pl.session_pattern(lines.sparkSession)))


def valid_lines(lines: DataFrame, value: str = "value",
                pattern: str | None = None) -> DataFrame:
    """Lines whose whole text matches the probe pattern; repeats stay."""
    return lines.where(pl.is_valid_line(F.col(value), pattern or pl.session_pattern(lines.sparkSession)))


def rejected_lines(lines: DataFrame, value: str = "value",
                   pattern: str | None = None) -> DataFrame:
    """Quarantine: every line that does not become a probe, with its reason."""
    return classify_lines(lines, value, pattern).where(F.col("reason").isNotNull())


def parse_probes(lines: DataFrame, carry: tuple[str, ...] = ("file", "line_no"),
                 value: str = "value", pattern: str | None = None) -> DataFrame:
    """The probes table: one typed row per line that passes every check.

    ``carry`` names input columns kept in front of the parsed ones (by default
    the file and line number, so a probe can be traced back to its line).
    """
    keep = [c for c in carry if c in lines.columns]
    return (lines
            .where(pl.reject_reason(F.col(value), pattern or pl.session_pattern(lines.sparkSession)).isNull())
            .select(*keep, *pl.probe_fields(F.col(value))))


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per capture file: lines read, probes kept and rejections by reason.

    One aggregation pass; counts are partial-aggregated on the map side, so a
    large file does not concentrate rows on one reducer.
    """
    reason = pl.reject_reason(F.col("value"), pl.session_pattern(lines.sparkSession))
    return (lines.select("file", reason.alias("reason"))
            .groupBy("file")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("reason").isNull()).alias("n_valid"),
                 F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
                 F.count_if(F.col("reason") == pl.BAD_FORMAT).alias("n_bad_format"),
                 F.count_if(F.col("reason") == pl.BAD_TIMESTAMP).alias("n_bad_timestamp"),
                 F.count_if(F.col("reason") == pl.BAD_RSSI).alias("n_bad_rssi")))


def dedup_capture_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (file, line_no, value): drops rows a re-upload repeated.

    Equal text at different line numbers is a probe the sensor logged twice and
    stays.
    """
    return lines.select("file", "line_no", "value").dropDuplicates(["file", "line_no", "value"])


def first_uploads(uploads: DataFrame) -> DataFrame:
    """One upload per file: the earliest arrival (ties to the smaller id) and the count."""
    first = F.min(F.struct("received_at", "upload_id"))
    return (uploads.groupBy("file")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("n_uploads"))
            .select("file", F.col("first.upload_id").alias("upload_id"),
                    F.col("first.received_at").alias("received_at"), "n_uploads"))


def late_lines(lines: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Probes captured well before a probe written earlier in the same file.

    ``prior_max`` is the newest capture time among the file's probes on smaller
    line numbers (a range frame, so two rows sharing a line number do not see
    each other). Repeated rows are judged once. The window is per file, and a
    gzip file is read whole by one task anyway, so it adds no skew.
    """
    probes = parse_probes(lines, carry=("file", "line_no", "value"))
    before = (Window.partitionBy("file").orderBy("line_no")
              .rangeBetween(Window.unboundedPreceding, -1))
    return (probes
            .withColumn("prior_max", F.max("ts_timestamp").over(before))
            .withColumn("lateness_ms", F.col("prior_max") - F.col("ts_timestamp"))
            .where(F.col("lateness_ms") > late_after_ms)
            .select("file", "line_no", "value", "co_mac", "ts_timestamp", "lateness_ms")
            .dropDuplicates(["file", "line_no", "value"])
            .drop("value"))


def file_lines_per_upload(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Each upload with the content of its file: (upload_id, file, line_no, value).

    A file's content is its distinct (line_no, value) rows; a file uploaded
    twice is processed twice.
    """
    content = dedup_capture_lines(lines)
    return (uploads.select("upload_id", "file")
            .join(content, "file")
            .select("upload_id", "file", "line_no", "value"))


def capture_ingest(uploads: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The upload job as tables: (published lines, quarantine, per-upload report).

    Published lines are the valid lines of each upload; the quarantine holds the
    rest with reason ``bad_format``; the report counts both per upload. All three
    read one stored table, so the uploads are read and checked once.
    """
    per_upload = materialise(file_lines_per_upload(uploads, lines).withColumn(
        "valid", pl.is_valid_line(F.col("value"), pl.session_pattern(lines.sparkSession))), "checked-uploads")
    published = per_upload.where("valid").drop("valid")
    quarantine = (per_upload.where(~F.col("valid"))
                  .select("upload_id", "file", "line_no", "value",
                          F.lit(pl.BAD_FORMAT).alias("reason")))
    report = (per_upload.groupBy("upload_id", "file")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.count_if("valid").alias("n_valid"),
                   F.count_if(~F.col("valid")).alias("n_rejected")))
    return published, quarantine, report


def ingest_latency(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Delay between a file's newest valid probe and each arrival of that file.

    The newest capture time is a max, so repeated rows need no de-duplication;
    the per-file aggregate is small and joins the uploads table on ``file``.
    """
    newest = (parse_probes(lines, carry=("file",))
              .groupBy("file").agg(F.max("ts_timestamp").alias("newest_ts")))
    return (uploads.select("upload_id", "file", "received_at")
            .join(newest, "file")
            .select("upload_id", "file", "received_at", "newest_ts",
                    (F.unix_millis("received_at") - F.col("newest_ts")).alias("latency_ms")))


def folder_of(path: F.Column) -> F.Column:
    """The path up to (not including) its last ``/``; empty when there is none."""
    last = F.substring_index(path, "/", -1)
    return F.substring(path, F.lit(1), F.greatest(F.length(path) - F.length(last) - 1, F.lit(0)))


def reject_reason_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines per sensor folder and reason, with the smallest example line."""
    return (rejected_lines(lines)
            .groupBy(folder_of(F.col("file")).alias("folder"), "reason")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("file").alias("n_files"),
                 F.min("value").alias("example")))
