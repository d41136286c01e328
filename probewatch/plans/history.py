"""The per-second track history: rebuilt from all sources, or merged batch by batch.

``build_track_history`` rebuilds the day-partitioned table from uploaded
capture lines and probe-topic records; rerunning it replaces exactly the days
it covers. ``TrackTable`` merges rollup batches (max signal, summed count) day by
day and records which batch ids each day has taken, so applying batches in any
order, or applying one twice, gives the same table.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.functions import probe_line as pl
from probewatch.functions.timecols import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, floor_to, utc_day
from probewatch.operators import ingest, rollups
from probewatch.session import materialise, work_path
from probewatch.sources import tables, topics
from probewatch.sources.partitioned import PartitionedTable, partitions_of

HISTORY_COLUMNS = ["day", "id_counter", "co_mac", "time", "qt_rssi", "qt_tracks"]


def history_lines(capture: DataFrame, records: DataFrame) -> DataFrame:
    """Probe lines of both sources as (source, position, value).

    Capture lines lose the rows a re-upload repeated; topic records of the probe
    topics lose producer retries (same topic, partition, key, value, timestamp).
    """
    files = ingest.dedup_capture_lines(capture).select(
        F.lit("capture").alias("source"),
        F.concat_ws("#", "file", F.col("line_no").cast("string")).alias("position"),
        "value")
    kept = (records.where(F.col("topic").isin(*topics.topic_list(topics.PROBE_TOPICS)))
            .where(F.col("value").isNotNull() & F.is_valid_utf8(F.col("value").cast("string")))
            .dropDuplicates(["topic", "partition", "key", "value", "timestamp"]))
    from_topics = kept.select(
        F.lit("topic").alias("source"),
        F.concat_ws("#", "topic", F.col("partition").cast("string"),
                    F.col("offset").cast("string")).alias("position"),
        F.col("value").cast("string").alias("value"))
    return files.unionByName(from_topics)


PROBE_KEYS = [*rollups.TRACK_KEY, "qt_rssi"]


def _parsed_or_rejected(classified: DataFrame) -> DataFrame:
    """Valid lines as the probe columns that a rollup needs, rejected ones with their text.

    Both are read from this, so that the raw text is deduplicated and checked once.
    """
    rejected = F.col("reason").isNotNull()
    parsed = classified.select("*", F.when(~rejected, F.struct(*pl.probe_fields(F.col("value")))).alias("probe"))
    return parsed.select("reason", *[F.when(rejected, F.col(c)).alias(c) for c in ("source", "position", "value")],
                         *[F.col(f"probe.{c}").alias(c) for c in PROBE_KEYS])


def build_track_history(capture: DataFrame, records: DataFrame, table: str,
                        quarantine: str | None = None, batch: str = "all") -> DataFrame:
    """Write the day-partitioned per-second history; return it as written.

    Days present in the inputs are replaced (dynamic partition overwrite);
    other days of an existing table stay. Invalid lines go to ``quarantine`` with
    source and reason, partitioned by ``batch``, the caller's name for this input:
    running a batch again replaces its rejects and leaves those of others.
    """
    classified = ingest.classify_lines(history_lines(capture, records))
    if quarantine:
        classified = materialise(_parsed_or_rejected(classified), "classified-lines")
        (classified.where(F.col("reason").isNotNull()).select("source", "position", "value", "reason")
         .withColumn("batch", F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(quarantine))
        probes = classified.where(F.col("reason").isNull()).select(*PROBE_KEYS)
    else:
        probes = classified.where(F.col("reason").isNull()).select(*pl.probe_fields(F.col("value")))
    history = (rollups.track_points(rollups.track_seconds(probes))
               .withColumn("day", utc_day(F.col("time")))
               .select(*HISTORY_COLUMNS))
    (history.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))
    spark = capture.sparkSession
    return spark.read.parquet(table).select(*HISTORY_COLUMNS)


def track_seconds_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The history table from the stored capture lines and topic records.

    Rejected lines go to ``<table>-quarantine`` under a name of their own for each
    ``tables_dir``, so runs over other folders keep theirs.
    """
    target = table or work_path(spark, "track-history")
    return build_track_history(tables.capture_lines(spark, tables_dir),
                               tables.topic_records(spark, tables_dir), target,
                               quarantine=f"{target}-quarantine",
                               batch=hashlib.sha256(tables_dir.encode()).hexdigest()[:16])


POINT_COLUMNS = ["id_counter", "co_mac", "time", "qt_rssi", "qt_tracks"]
# Rows with a batch id record that the day holds that batch; the others are its points,
# each standing for ``step_ms`` milliseconds.
TRACK_TABLE_SCHEMA = ("batch_id string, id_counter int, co_mac string, time long, step_ms long, qt_rssi int, "
                      "qt_tracks long")
EPOCH_DAY = "epoch_day"
# Oldest age in days at which points keep a step; points older than all are kept per hour.
STEP_AGES = {SECOND_MS: 7, MINUTE_MS: 21}


class TrackTable:
    """A merge-by-key table of track points that takes each batch id once.

    Points lie in one partition per UTC day, together with the ids of the batches
    they came from, so a merge rewrites only days for which it has something new,
    and one that stopped half-way is completed by repeating it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, TRACK_TABLE_SCHEMA, EPOCH_DAY)

    def points(self) -> DataFrame:
        """All points; those of coarsened days stand for a minute or an hour."""
        return self.table.read().where("batch_id is null").select(*POINT_COLUMNS)

    def merge(self, batches: DataFrame) -> list[int]:
        """Merge batches (batch_id, apply_no, point columns) not taken before; return the days rewritten.

        A batch id that occurs with several ``apply_no`` values is taken from
        its first application only.
        """
        day = F.floor(F.col("time") / F.lit(DAY_MS)).alias(EPOCH_DAY)
        batches = materialise(batches.select("batch_id", "apply_no", *POINT_COLUMNS, day), "track-batches")
        fresh = self._not_taken(batches)
        changed = partitions_of(fresh, EPOCH_DAY)
        if not changed:
            return []
        stored = self.table.read(changed)
        new = fresh.select(*POINT_COLUMNS).withColumn("step_ms", F.lit(SECOND_MS).cast("bigint"))
        points = _merge_steps(stored.where("batch_id is null").select(*POINT_COLUMNS, "step_ms").union(new))
        ids = (stored.where("batch_id is not null").select("batch_id", EPOCH_DAY)
               .union(fresh.select("batch_id", EPOCH_DAY).distinct()))
        self.table.replace(points.withColumn(EPOCH_DAY, day).unionByName(ids, allowMissingColumns=True), changed)
        return sorted(changed)

    def _not_taken(self, batches: DataFrame) -> DataFrame:
        """Rows of ``batches`` that their day has not taken, of each batch's first application.

        The ids are stored apart from the points: where they are few, Spark sends them to
        the points instead of shuffling all points by batch.
        """
        first = materialise(batches.groupBy("batch_id").agg(F.min("apply_no").alias("apply_no")), "first-applications")
        taken = materialise(self.table.read(partitions_of(batches, EPOCH_DAY)).where("batch_id is not null")
                            .select(EPOCH_DAY, "batch_id"), "taken-batches")
        return (batches.join(first, ["batch_id", "apply_no"], "left_semi")
                .join(taken, [EPOCH_DAY, "batch_id"], "left_anti"))

    def coarsen(self, today: datetime.date, ages: dict[int, int] | None = None) -> list[int]:
        """Merge the points of aged days into longer steps; return the days rewritten.

        Only days with points finer than their age allows are touched: those that have
        just grown older, and coarser ones to which late points were added since.
        """
        age = F.lit((today - datetime.date(1970, 1, 1)).days) - F.col(EPOCH_DAY)
        step = F.lit(HOUR_MS)
        for length, oldest in sorted((ages or STEP_AGES).items(), reverse=True):
            step = F.when(age <= oldest, length).otherwise(step)
        too_fine = self.table.read().where(F.col("step_ms") < step)
        changed = partitions_of(too_fine, EPOCH_DAY)
        if changed:
            stored = self.table.read(changed)
            points = (stored.where("batch_id is null").withColumn("step_ms", step.cast("bigint"))
                      .withColumn("time", floor_to(F.col("time"), F.col("step_ms"))))
            merged = _merge_steps(points).withColumn(EPOCH_DAY, F.floor(F.col("time") / F.lit(DAY_MS)))
            self.table.replace(merged.unionByName(stored.where("batch_id is not null"), allowMissingColumns=True), changed)
        return sorted(changed)


    def repair(self, truth: DataFrame) -> DataFrame:
        """Make the points equal to ``truth`` and report per day and sensor what was not.

        ``n_points`` are the true points, ``n_missing`` of them were not stored and ``n_wrong``
        stored with another signal or count. Only sensors that differ are replaced, and only
        days with such a sensor rewritten.
        """
        key, day = ["id_counter", "co_mac", "time"], F.floor(F.col("time") / F.lit(DAY_MS)).alias(EPOCH_DAY)
        truth = materialise(truth.select(*POINT_COLUMNS, day), "true-points")
        stored = self.points().withColumnsRenamed({"qt_rssi": "stored_rssi", "qt_tracks": "stored_tracks"})
        missing, extra = F.col("stored_tracks").isNull(), F.col("qt_tracks").isNull()
        wrong = (F.col("stored_rssi") != F.col("qt_rssi")) | (F.col("stored_tracks") != F.col("qt_tracks"))
        report = (truth.drop(EPOCH_DAY).join(stored, key, "full").groupBy(day, "id_counter")
                  .agg(F.count("qt_tracks").alias("n_points"), F.count_if(missing).alias("n_missing"),
                       F.count_if(wrong).alias("n_wrong"), F.count_if(extra).alias("n_extra"))
                  .where("n_missing + n_wrong + n_extra > 0"))
        report = materialise(report, "history-differences")
        changed = partitions_of(report, EPOCH_DAY)
        if changed:
            broken = report.select(EPOCH_DAY, "id_counter")
            now = self.table.read(changed)
            kept = now.where("batch_id is null").join(broken, [EPOCH_DAY, "id_counter"], "left_anti")
            right = (truth.join(broken, [EPOCH_DAY, "id_counter"], "left_semi")
                     .withColumn("step_ms", F.lit(SECOND_MS).cast("bigint")))
            self.table.replace(kept.unionByName(now.where("batch_id is not null"))
                               .unionByName(right, allowMissingColumns=True), changed)
        return report.select(F.date_from_unix_date(F.col(EPOCH_DAY).cast("int")).alias("day"), "id_counter",
                             "n_points", "n_missing", "n_wrong")


def _merge_steps(points: DataFrame) -> DataFrame:
    """Points of the same sensor, device, time and step combined: max signal, summed count."""
    return (points.groupBy("id_counter", "co_mac", "time", "step_ms")
            .agg(F.max("qt_rssi").alias("qt_rssi"), F.sum("qt_tracks").alias("qt_tracks")))


def history_retention(spark: SparkSession, tables_dir: str, today: datetime.date = datetime.date(2016, 4, 4),
                      table: str | None = None) -> DataFrame:
    """The history as kept on ``today``: per second at first, then per minute, then per hour."""
    tracks = TrackTable(spark, table or work_path(spark, "retained-history"))
    history = track_seconds_table(spark, tables_dir)
    tracks.merge(history.select(F.col("day").cast("string").alias("batch_id"), F.lit(0).alias("apply_no"), *POINT_COLUMNS))
    tracks.coarsen(today)
    return (tracks.table.read().where("batch_id is null").withColumn("day", utc_day(F.col("time")))
            .select("day", "id_counter", "co_mac", "time", "step_ms", "qt_rssi", "qt_tracks"))


# Quarantined lines are replayed once the monitor accepts the years they come from.
REPLAY_YEARS = "20(?:1[5-9]|2[0-9])"


def quarantine_replay(spark: SparkSession, tables_dir: str, table: str | None = None,
                      years: str = REPLAY_YEARS) -> DataFrame:
    """Recover quarantined lines of the accepted ``years`` and merge them into the history ``table``.

    The history is a ``TrackTable`` that takes each line (file, number and text) once, so
    lines set aside twice, or replayed again, add nothing. Lines that still cannot become
    probes go to ``<table>-quarantine`` with their reason. Returns the recovered points.
    """
    target = table or work_path(spark, "replayed-history")
    lines = ingest.dedup_capture_lines(tables.quarantined_lines(spark, tables_dir))
    lines = materialise(ingest.classify_lines(lines, pattern=pl.valid_line_pattern(years)), "replayed-lines")
    lines.where("reason is not null").write.mode("overwrite").parquet(f"{target}-quarantine")
    line_id = F.sha2(F.concat_ws("\n", "file", F.col("line_no").cast("string"), "value"), 256)
    probes = lines.where("reason is null").select(line_id.alias("batch_id"), *pl.probe_fields(F.col("value")))
    batches = probes.select("batch_id", F.lit(0).alias("apply_no"), "id_counter", "co_mac",
                            F.col("ts_timestamp").alias("time"), "qt_rssi", F.lit(1).cast("bigint").alias("qt_tracks"))
    TrackTable(spark, target).merge(batches)
    return (rollups.merge_track_points(batches).withColumn("day", utc_day(F.col("time")))
            .select(*HISTORY_COLUMNS))
