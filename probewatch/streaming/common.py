"""Pieces shared by the streaming jobs: starting queries, per-batch outputs, state.

Exactly-once without a transactional sink: every output of micro-batch ``n``
is written to its own ``batch_no=n`` partition with dynamic partition
overwrite, so a batch Spark runs again after a failure replaces its earlier
files instead of adding to them. Keyed state that the jobs carry from batch to
batch is a small table written as one snapshot per batch inside the query's
checkpoint folder; batch ``n`` reads the newest snapshot older than ``n``, so
rerunning a batch sees the same state as its first attempt.

A micro-batch may hold many batches in the job's own sense, such as one per upload.
Its rows then bring their own ``batch_no``, which is stored beside the micro-batch's
number and returned in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from probewatch.sources.storage import list_dirs, table_exists

BATCH_INTERVAL = "20 seconds"
OWN_BATCH = "own_batch_no"


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = False,
          interval: str = BATCH_INTERVAL, name: str | None = None,
          path: str | None = None) -> StreamingQuery:
    """Start a query on a fixed processing-time interval, or over what is available now.

    ``checkpoint`` holds the source offsets, the sink's log and any state; a
    query restarted on the same folder resumes after its last committed batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    if name:
        writer = writer.queryName(name)
    return writer.start(path) if path else writer.start()


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop; failures are raised."""
    query = start(writer, checkpoint, available_now=True, path=path)
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def write_batch_output(df: DataFrame, path: str, batch_no: int) -> None:
    """Write one micro-batch's rows as the ``batch_no`` partition of ``path``, replacing it."""
    (df.withColumnRenamed("batch_no", OWN_BATCH).withColumn("batch_no", F.lit(batch_no).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_no")
     .parquet(path))


def read_batch_outputs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by ``write_batch_output``; batch_no first. Empty when none."""
    full = T.StructType(list(schema.fields) + [T.StructField(OWN_BATCH, T.LongType()),
                                               T.StructField("batch_no", T.LongType())])
    cols = [F.coalesce(OWN_BATCH, "batch_no").alias("batch_no")] + [f.name for f in schema.fields]
    if not table_exists(spark, path):
        return spark.createDataFrame([], full).select(*cols)
    return spark.read.schema(full).parquet(path).select(*cols)


class SnapshotState:
    """Per-key state kept as one small Parquet snapshot per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._saved: list[int] | None = None

    def _batches(self) -> list[int]:
        """Completed snapshots; listed from storage once, then kept up to date in memory."""
        if self._saved is None:
            self._saved = self._list()
        return self._saved

    def _list(self) -> list[int]:
        prefix = "batch_no="
        return sorted(int(d[len(prefix):]) for d in list_dirs(self.spark, self.root)
                      if d.startswith(prefix) and
                      table_exists(self.spark, f"{self.root}/{d}/_SUCCESS"))

    def before(self, batch_no: int) -> DataFrame:
        """State as it was after the newest completed batch older than ``batch_no``."""
        older = [b for b in self._batches() if b < batch_no]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch_no={older[-1]}")

    def save(self, state: DataFrame, batch_no: int) -> None:
        """Write the state after ``batch_no`` (replacing an earlier attempt's snapshot)."""
        (state.select(*[f.name for f in self.schema.fields])
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/batch_no={batch_no}"))
        saved = self._batches()
        if batch_no not in saved:
            saved.append(batch_no)
            saved.sort()


PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_no", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("phase", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])


def progress_table(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """The query's recent progress reports as rows: one per batch and timed phase.

    Spark keeps the last reports of a query on the driver
    (``spark.sql.streaming.numRecentProgressUpdates``), so this table is small;
    appending it after each run keeps a timing history of, for example, the
    upload job.
    """
    rows = [(p.batchId, p.timestamp, p.numInputRows, phase, int(ms))
            for p in query.recentProgress for phase, ms in (p.durationMs or {}).items()]
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)
