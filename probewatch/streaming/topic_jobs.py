"""Streaming jobs that read probe records straight from the topics.

Input is a stream of topic records (``sources.topics.read_topics`` or
``read_record_archive``). Records are decoded and validated inside the stream;
those that cannot become probes go to a quarantine table with their reason.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probewatch.functions import probe_line as pl
from probewatch.functions.timecols import MINUTE_MS, floor_to
from probewatch.operators import rollups, visits, watchlist
from probewatch.session import materialise
from probewatch.sources import series_store, topics
from probewatch.streaming import common, monitor

RECORD_QUARANTINE_SCHEMA = T.StructType([T.StructField("topic", T.StringType()),
                                         T.StructField("partition", T.IntegerType()),
                                         T.StructField("offset", T.LongType()),
                                         T.StructField("reason", T.StringType())])
OCCUPANCY_SCHEMA = T.StructType([T.StructField("id_counter", T.IntegerType()),
                                 T.StructField("minute_start", T.TimestampType()),
                                 T.StructField("devices", T.BinaryType()),
                                 T.StructField("n_probes", T.LongType())])
SIGHTING_SCHEMA = T.StructType([T.StructField("co_mac", T.StringType()),
                                T.StructField("ts_timestamp", T.LongType()),
                                T.StructField("n", T.LongType()),
                                T.StructField("sensors", T.ArrayType(T.IntegerType()))])
# Sketches of 2^14 registers: a standard error of about 0.8%.
SKETCH_BITS = 14


def topic_source(records: DataFrame, out: str, checkpoint: str,
                 topic_names: str = topics.PROBE_TOPICS,
                 available_now: bool = False) -> StreamingQuery:
    """Write (topic, partition, offset, value text) of the listed topics to Parquet.

    The file sink logs every committed batch in its own folder, so a restart on
    the same checkpoint neither repeats nor skips a record.
    """
    writer = topics.topic_lines(records, topic_names).writeStream.format("parquet")
    return common.start(writer, checkpoint, available_now, path=out)


def topic_monitor_function(spark: SparkSession, out: str, checkpoint: str,
                           store: str | None = None,
                           settings: monitor.AlarmSettings | None = None,
                           topic_names: str = topics.PROBE_TOPICS):
    """``foreachBatch`` over topic records: quarantine, per-batch rollup, alarm."""
    state = common.SnapshotState(spark, f"{checkpoint}/presence_state", monitor.STATE_SCHEMA)
    if settings is not None:
        settings = replace(settings, watchlist=watchlist.PreparedWatchlist(settings.watchlist))

    def process(records: DataFrame, batch_no: int) -> None:
        classified = topics.classify_records(records, topic_names).persist()
        bad = (classified.where(F.col("reason").isNotNull())
               .select("topic", "partition", "offset", "reason"))
        common.write_batch_output(bad, f"{out}/quarantine", batch_no)
        good = classified.where(F.col("reason").isNull())
        probes = good.select(*pl.probe_fields(F.col("line")))
        if store is not None:
            points = rollups.track_points(rollups.track_seconds(probes))
            series_store.write_batch(points, store, "track_seconds", batch_no)
        if settings is not None:
            monitor.run_alarm(probes, batch_no, settings, state, out)
        classified.unpersist()

    return process


def topic_monitor(records: DataFrame, out: str, checkpoint: str, store: str | None = None,
                  settings: monitor.AlarmSettings | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Validate, quarantine and roll up probe records per micro-batch (and run the alarm)."""
    fn = topic_monitor_function(records.sparkSession, out, checkpoint, store, settings)
    return common.start(records.writeStream.foreachBatch(fn), checkpoint, available_now)


def read_record_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return common.read_batch_outputs(spark, f"{out}/quarantine", RECORD_QUARANTINE_SCHEMA)


def merged_tracks(spark: SparkSession, store: str) -> DataFrame:
    """Per-second tracks from all stored batch points, merged by key."""
    return rollups.merge_track_points(
        series_store.read_store(spark, store).where(F.col("series") == "track_seconds"))


def occupancy_stream(records: DataFrame, out: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Live distinct devices per sensor and minute of capture time.

    Every batch writes one mergeable sketch per sensor-minute it holds, and
    ``read_occupancy`` unites them. No watermark is involved, so neither late
    records nor a probe dated far ahead can cost other minutes their counts.
    """
    def write(batch: DataFrame, batch_no: int) -> None:
        minute = F.timestamp_millis(floor_to(F.col("ts_timestamp"), MINUTE_MS))
        counts = (topics.record_probes(batch).groupBy("id_counter", minute.alias("minute_start"))
                  .agg(F.hll_sketch_agg("co_mac", SKETCH_BITS).alias("devices"),
                       F.count(F.lit(1)).alias("n_probes")))
        common.write_batch_output(counts, out, batch_no)

    return common.start(records.writeStream.foreachBatch(write), checkpoint, available_now)


def read_occupancy(spark: SparkSession, out: str) -> DataFrame:
    """Estimated devices and the probes of each sensor-minute that ``occupancy_stream`` wrote."""
    return (common.read_batch_outputs(spark, out, OCCUPANCY_SCHEMA)
            .groupBy("id_counter", "minute_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("n_devices_est"),
                 F.sum("n_probes").alias("n_probes")))


def device_visits_stream(records: DataFrame, out: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Live visits: every batch writes its sightings, one row per device and second.

    ``read_visits`` cuts them into visits. A late record still extends or joins
    the visits around it, and a probe dated far ahead only adds a visit of its own.
    """
    def write(batch: DataFrame, batch_no: int) -> None:
        common.write_batch_output(visits.device_seconds(topics.record_probes(batch)), out, batch_no)

    return common.start(records.writeStream.foreachBatch(write), checkpoint, available_now)


def read_visits(spark: SparkSession, out: str, gap_ms: int = visits.VISIT_GAP_MS) -> DataFrame:
    """Visits so far, those still open included, from what ``device_visits_stream`` wrote."""
    seconds = (common.read_batch_outputs(spark, out, SIGHTING_SCHEMA).groupBy("co_mac", "ts_timestamp")
               .agg(F.sum("n").alias("n"),
                    F.array_distinct(F.flatten(F.collect_list("sensors"))).alias("sensors")))
    return visits.visits_of_seconds(materialise(seconds, "device-seconds"), gap_ms)
