"""The live monitor: per-batch rollup, arrival alarm, alerts and quarantine.

Each job is one streaming query with ``foreachBatch``: inside a micro-batch the
rows are an ordinary DataFrame, so the whole optimizer is available (map-side
partial aggregation before every shuffle, broadcast of the checked watch list).
Both aggregations cover one batch only, as the monitor always did: a
second split over two batches gives two points, and the alarm compares each
batch's earliest sighting of a person with the person's stored state.

Over landed lines (``captures.read_landing``) a batch is a micro-batch. Over landed
files (``captures.read_landed_files``) every upload is a batch of its own, numbered from 0
as the uploads land. A micro-batch may then take thousands of uploads at once,
and the results do not depend on how many it takes.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probewatch.operators import alerts, ingest, rollups, watchlist
from probewatch.sources import captures, series_store
from probewatch.streaming import common

STATE_SCHEMA = T.StructType([T.StructField("person", T.StringType()),
                             T.StructField("last_seen", T.LongType())])
UPLOAD_COUNT_SCHEMA = T.StructType([T.StructField("n_uploads", T.LongType())])
ARRIVAL_SCHEMA = T.StructType([T.StructField("person", T.StringType()),
                               T.StructField("ts_timestamp", T.LongType()),
                               T.StructField("previous_ts", T.LongType())])
OUTBOX_SCHEMA = T.StructType([T.StructField("person", T.StringType()),
                              T.StructField("ts_timestamp", T.LongType()),
                              T.StructField("recipient_no", T.IntegerType()),
                              T.StructField("recipient", T.StringType()),
                              T.StructField("subject", T.StringType()),
                              T.StructField("body", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                                  T.StructField("position", T.StringType()),
                                  T.StructField("value", T.StringType()),
                                  T.StructField("reason", T.StringType())])


@dataclass
class AlarmSettings:
    """The arrival rule and where its alerts go."""
    watchlist: DataFrame | watchlist.PreparedWatchlist
    gap_ms: int = alerts.ARRIVAL_GAP_MS
    seed_ms: int = alerts.SEED_MS
    sender: str | None = None
    recipients: list[str] = field(default_factory=list)


def person_minima(probes: DataFrame, watch) -> DataFrame:
    """(person, t): each watched person's earliest sighting among ``probes``, or in each ``batch_no`` of them.

    Probes are first reduced to one row per device (map-side combined), so the
    always-on device costs one row per task before any shuffle.
    """
    batch = [c for c in probes.columns if c == "batch_no"]
    per_device = probes.groupBy(*batch, "co_mac").agg(F.min("ts_timestamp").alias("t"))
    matched = watchlist.match_devices(per_device.select("co_mac").distinct(), watch)
    return (per_device.join(matched, "co_mac")
            .groupBy(*batch, "person").agg(F.min("t").alias("t")))


def alarm_step(minima: DataFrame, state: DataFrame, gap_ms: int,
               seed_ms: int) -> tuple[DataFrame, DataFrame]:
    """(arrivals, new state) for one batch, or for several told apart by ``batch_no``.

    A person arrives when ``t - state > gap_ms`` (state starts at the seed); the
    state becomes ``t`` either way, even when ``t`` is earlier (late rows rewind
    it). Persons absent from the batch keep their state. So within several batches a
    person's state is the sighting of the last batch before that had one.
    """
    if "batch_no" not in minima.columns:
        minima = minima.withColumn("batch_no", F.lit(0).cast("bigint"))
    earlier = F.lag("t").over(Window.partitionBy("person").orderBy("batch_no"))
    arrivals_df = (minima.withColumn("earlier", earlier).join(state, "person", "left")
                   .select("batch_no", "person", F.col("t").alias("ts_timestamp"),
                           F.coalesce("earlier", "last_seen", F.lit(seed_ms)).alias("previous_ts"))
                   .where(F.col("ts_timestamp") - F.col("previous_ts") > F.lit(gap_ms)))
    latest = minima.groupBy("person").agg(F.max_by("t", "batch_no").alias("last_seen"))
    return arrivals_df, state.join(latest, "person", "left_anti").unionByName(latest)


def number_uploads(files: DataFrame, first_no: int) -> DataFrame:
    """Landed ``files`` of one micro-batch with their ``batch_no``, from ``first_no`` on as they landed.

    Only the names are put in order, at most as many as a micro-batch takes.
    """
    landed = Window.orderBy("landed_at", "upload_id", "file")
    numbers = files.select("upload_id", "file", (F.row_number().over(landed) - 1 + F.lit(first_no)).alias("batch_no"))
    return files.join(F.broadcast(numbers), ["upload_id", "file"])


def quarantine_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Capture lines that cannot become probes, in the shared quarantine shape."""
    return (ingest.rejected_lines(lines)
            .select(*keep, F.col("file").alias("source"),
                    F.col("upload_id").cast("string").alias("position"),
                    "value", "reason"))


def run_alarm(probes: DataFrame, batch_no: int, settings: AlarmSettings,
               state: common.SnapshotState, out: str) -> None:
    """Arrivals (and alerts) of one micro-batch, then its state snapshot."""
    if "batch_no" not in probes.columns:
        probes = probes.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
    # The watch list is matched in a pass of its own, so parsed lines are first cut to what the alarm needs.
    sightings = probes.groupBy("batch_no", "co_mac").agg(F.min("ts_timestamp").alias("ts_timestamp")).persist()
    minima = person_minima(sightings, settings.watchlist).persist()
    arrivals_df, new_state = alarm_step(minima, state.before(batch_no),
                                        settings.gap_ms, settings.seed_ms)
    common.write_batch_output(arrivals_df, f"{out}/arrivals", batch_no)
    if settings.sender is not None:
        messages = alerts.alert_messages(arrivals_df, settings.sender, settings.recipients, keep=("batch_no",))
        common.write_batch_output(alerts.outbox_rows(messages, keep=("batch_no",)), f"{out}/outbox", batch_no)
    state.save(new_state, batch_no)
    minima.unpersist()
    sightings.unpersist()


def monitor_batch_function(spark: SparkSession, out: str, checkpoint: str,
                           store: str | None = None, settings: AlarmSettings | None = None,
                           quarantine: bool = False):
    """The ``foreachBatch`` function over landed lines (upload_id, file, value) or landed files."""
    counts = common.SnapshotState(spark, f"{checkpoint}/upload_count", UPLOAD_COUNT_SCHEMA)
    state = common.SnapshotState(spark, f"{checkpoint}/presence_state", STATE_SCHEMA)
    if settings is not None:
        settings = replace(settings, watchlist=watchlist.PreparedWatchlist(settings.watchlist))

    consumers = sum([store is not None, settings is not None, quarantine])

    def process_files(files: DataFrame, batch_no: int) -> None:
        files = files.persist()
        before = counts.before(batch_no).first()
        first_no = before.n_uploads if before else 0
        process_lines(captures.file_lines(number_uploads(files, first_no), keep=("upload_id", "batch_no")), batch_no)
        counts.save(files.agg((F.count("*") + F.lit(first_no)).alias("n_uploads")), batch_no)
        files.unpersist()

    def process_lines(lines: DataFrame, batch_no: int) -> None:
        # Decoding a landed file is the costly step; keep it only when reused.
        if consumers > 1:
            lines = lines.persist()
        own = tuple(c for c in lines.columns if c == "batch_no")
        probes = ingest.parse_probes(lines, carry=own)
        if store is not None:
            points = rollups.track_points(rollups.track_seconds(probes, by=own), keep=own)
            series_store.write_batch(points, store, "track_seconds", batch_no)
        if settings is not None:
            run_alarm(probes, batch_no, settings, state, out)
        if quarantine:
            common.write_batch_output(quarantine_rows(lines, keep=own), f"{out}/quarantine", batch_no)
        if consumers > 1:
            lines.unpersist()

    def process(batch: DataFrame, batch_no: int) -> None:
        (process_files if "lines" in batch.columns else process_lines)(batch, batch_no)

    return process


def track_seconds_stream(lines: DataFrame, store: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Roll each batch up per sensor, device and second into the series store."""
    fn = monitor_batch_function(lines.sparkSession, out=checkpoint, checkpoint=checkpoint,
                                store=store)
    return common.start(lines.writeStream.foreachBatch(fn), checkpoint, available_now)


def arrivals_stream(lines: DataFrame, settings: AlarmSettings, out: str, checkpoint: str,
                    available_now: bool = False, quarantine: bool = False) -> StreamingQuery:
    """The stateful alarm: arrivals (and alerts if a sender is set) per batch."""
    fn = monitor_batch_function(lines.sparkSession, out, checkpoint, settings=settings,
                                quarantine=quarantine)
    return common.start(lines.writeStream.foreachBatch(fn), checkpoint, available_now)


def presence_monitor(lines: DataFrame, settings: AlarmSettings, store: str, out: str,
                     checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Rollup, alarm, alerts and quarantine from one source with one checkpoint."""
    fn = monitor_batch_function(lines.sparkSession, out, checkpoint, store=store,
                                settings=settings, quarantine=True)
    return common.start(lines.writeStream.foreachBatch(fn), checkpoint, available_now)


def read_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return common.read_batch_outputs(spark, f"{out}/arrivals", ARRIVAL_SCHEMA)


def read_outbox(spark: SparkSession, out: str) -> DataFrame:
    return common.read_batch_outputs(spark, f"{out}/outbox", OUTBOX_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return common.read_batch_outputs(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
