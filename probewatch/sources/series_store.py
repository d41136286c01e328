"""The series store: time-series points kept as partitioned Parquet.

Layout under the store folder::

    batches/series=<name>/batch_no=<n>/written=<token>/day=<yyyy-mm-dd>/part-*.parquet
    compacted/series=<name>/day=<yyyy-mm-dd>/part-*.parquet   (batch_no and written kept as columns)

A micro-batch that holds many batches, such as one per upload, is stored as one batch
whose points keep their own number, so the number of files does not grow with that
of uploads. Streaming jobs write each micro-batch into a folder of its own, so a retried or
replayed batch replaces exactly what it wrote before, and a write costs the same
however many batches came earlier. Every write has a new random token. Compaction
rewrites each closed day into a few files under ``compacted/`` and never deletes
batch files. Readers take a compacted copy of a batch if it has the token that the
batch has now, and else the batch itself, so they see every point once, whether a
day is compacted, half-way through its rename, or not yet.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probewatch.functions.timecols import DAY_MS, utc_day
from probewatch.sources.storage import partition_folder, table_exists

TRACK_POINT_FIELDS = [
    T.StructField("id_counter", T.IntegerType()),
    T.StructField("co_mac", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("qt_rssi", T.IntegerType()),
    T.StructField("qt_tracks", T.LongType()),
]
# The token of the write that a row comes from.
WRITTEN = T.StructField("written", T.StringType())
# The batch that a point counts to, if not the one that it was written with.
OWN_BATCH = T.StructField("own_batch_no", T.LongType())
KEYS = ["series", "day", "batch_no", "written"]
ROWS_PER_FILE = 5_000_000
BATCHES_SCHEMA = T.StructType(TRACK_POINT_FIELDS + [
    OWN_BATCH,
    WRITTEN,
    T.StructField("series", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("batch_no", T.LongType()),
])
COMPACTED_SCHEMA = T.StructType(TRACK_POINT_FIELDS + [
    OWN_BATCH,
    WRITTEN,
    T.StructField("batch_no", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("day", T.DateType()),
])
STORE_COLUMNS = ["series", "day", "batch_no", "id_counter", "co_mac", "time", "qt_rssi", "qt_tracks"]


def _batches(store: str) -> str:
    return f"{store.rstrip('/')}/batches"


def _compacted(store: str) -> str:
    return f"{store.rstrip('/')}/compacted"


def write_batch(points: DataFrame, store: str, series: str, batch_no: int) -> None:
    """Write one batch's points (id_counter, co_mac, time, qt_rssi, qt_tracks).

    Replaces all that was stored for the batch before; other batches are neither
    read nor listed. Points with a ``batch_no`` of their own are read back with that.
    An exception here fails the micro-batch, which Spark then retries or stops on.
    """
    own = F.col("batch_no") if "batch_no" in points.columns else F.lit(None)
    (points.select(*[F.col(f.name).cast(f.dataType) for f in TRACK_POINT_FIELDS],
                   own.cast(OWN_BATCH.dataType).alias(OWN_BATCH.name),
                   F.lit(uuid.uuid4().hex).alias("written"), utc_day(F.col("time")).alias("day"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("written", "day")
     .parquet(f"{_batches(store)}/{partition_folder('series', series)}/batch_no={batch_no}"))


def _stored_batches(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(BATCHES_SCHEMA).parquet(_batches(store))


def _split_batches(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """Keys of the stored batches' days, and of those among them that have no compacted copy.

    Batches are told apart by their folders; no column of their files is read.
    """
    batches = _stored_batches(spark, store).select(*KEYS).distinct()
    if not table_exists(spark, _compacted(store)):
        return batches, batches
    compacted = spark.read.schema(COMPACTED_SCHEMA).parquet(_compacted(store)).select(*KEYS).distinct()
    return batches, batches.join(compacted, KEYS, "left_anti")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Every stored point once: series, day, batch_no and the point's columns."""
    if not table_exists(spark, _batches(store)):
        return spark.createDataFrame([], BATCHES_SCHEMA).select(*STORE_COLUMNS)
    points = _stored_batches(spark, store)
    if table_exists(spark, _compacted(store)):
        batches, fresh = _split_batches(spark, store)
        compacted = spark.read.schema(COMPACTED_SCHEMA).parquet(_compacted(store))
        points = (points.join(fresh, KEYS, "left_semi")
                  .unionByName(compacted.join(batches, KEYS, "left_semi")))
    return points.withColumn("batch_no", F.coalesce(OWN_BATCH.name, "batch_no")).select(*STORE_COLUMNS)


def _day_of(ms: int) -> datetime.date | None:
    """UTC date of an instant, or None when it lies outside the calendar's range."""
    try:
        return datetime.date(1970, 1, 1) + datetime.timedelta(days=ms // DAY_MS)
    except OverflowError:
        return None


def scan(spark: SparkSession, store: str, series: str, from_ms: int, to_ms: int,
         unit: str = "ms") -> DataFrame:
    """Points of ``series`` with from_ms <= time < to_ms, time in unit s, ms or u.

    The series and day bounds prune partitions before any file is opened.
    """
    if unit not in ("s", "ms", "u"):
        raise ValueError(f"unknown time unit {unit!r}")
    t = F.col("time")
    converted = {"s": F.floor(t / F.lit(1000)).cast("bigint"), "ms": t,
                 "u": (t * F.lit(1000)).cast("bigint")}[unit]
    cond = (F.col("series") == series) & (t >= F.lit(from_ms)) & (t < F.lit(to_ms))
    day_lo, day_hi = _day_of(from_ms), _day_of(to_ms)
    if day_lo is not None:
        cond = cond & (F.col("day") >= F.lit(day_lo))
    if day_hi is not None:
        cond = cond & (F.col("day") <= F.lit(day_hi))
    return (read_store(spark, store)
            .where(cond)
            .select("batch_no", "id_counter", "co_mac", converted.alias("time"),
                    "qt_rssi", "qt_tracks"))


def compact_closed_days(spark: SparkSession, store: str,
                        rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Fold new batches of every day before the latest stored day into few large files.

    Only days with batches that are not in their compacted copy are rebuilt, from
    all their batch partitions, so compacting again writes nothing. A day is split
    into files of about ``rows_per_file`` rows. Returns the rebuilt days.
    """
    if not table_exists(spark, _batches(store)):
        return []
    batches = _stored_batches(spark, store)
    latest = batches.agg(F.max("day")).first()[0]
    changed = _split_batches(spark, store)[1].where(F.col("day") < F.lit(latest)) \
        .select("series", "day").distinct()
    days = sorted({row.day for row in changed.collect()})
    if not days:
        return []
    rows = batches.join(changed, ["series", "day"], "left_semi")
    sizes = rows.groupBy("series", "day").agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
    part = F.pmod(F.xxhash64("co_mac", "time", "id_counter"), F.col("files"))
    (rows.join(sizes, ["series", "day"]).repartition("series", "day", part)
     .select(*[f.name for f in COMPACTED_SCHEMA.fields])
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("series", "day")
     .parquet(_compacted(store)))
    return [str(day) for day in days]
