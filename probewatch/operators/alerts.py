"""The arrival alarm over stored history, presence intervals and alert messages.

A watched person "arrives" when seen more than the gap (20 minutes) after the
previous sighting. Over stored history, 20-second buckets stand in for the live
monitor's micro-batches: each bucket contributes the person's earliest sighting
in it, and the previous bucket's value is compared with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probewatch.functions.timecols import DAY_MS, day_start_ms, utc_day, utc_text
from probewatch.operators import timeline
from probewatch.sources.storage import table_exists

ARRIVAL_GAP_MS = 1_200_000
# Presence state of a person never seen: 2015-01-01 00:00:00 UTC.
SEED_MS = 1_420_070_400_000
ALERT_SUBJECT = "New FlatMate at Home"
ARRIVAL_TEXT = " has arrived at "
TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"


def person_buckets(matches: DataFrame) -> DataFrame:
    """Earliest sighting ``t`` per person and bucket, over all of a person's devices."""
    return (matches.groupBy("person", "bucket_ms")
            .agg(F.min("ts_timestamp").alias("t")))


def arrivals(matches: DataFrame, gap_ms: int = ARRIVAL_GAP_MS, seed_ms: int = SEED_MS) -> DataFrame:
    """Buckets in which a person is seen more than ``gap_ms`` after the previous bucket's sighting.

    ``matches`` are watch-list-matched first sightings (co_mac, bucket_ms,
    ts_timestamp, person, priority). The first bucket is compared with the seed.
    """
    steps = timeline.with_previous(person_buckets(matches), ["person"], "bucket_ms", carry=["t"])
    previous = F.coalesce(F.col("prev_t"), F.lit(seed_ms))
    return (steps.where((F.col("t") - previous) > F.lit(gap_ms))
            .select("person", F.col("t").alias("ts_timestamp"), previous.alias("previous_ts")))


def watchlist_status(matches: DataFrame, watchlist: DataFrame, seed_ms: int = SEED_MS) -> DataFrame:
    """Every watched person's last-seen time (their latest bucket's ``t``), or the seed."""
    last = (person_buckets(matches).groupBy("person")
            .agg(F.max(F.struct("bucket_ms", "t")).alias("last")))
    persons = watchlist.select("person").distinct()
    last_seen = F.coalesce(F.col("last.t"), F.lit(seed_ms))
    return (persons.join(last, "person", "left")
            .select("person", last_seen.alias("last_seen"),
                    utc_text(last_seen, TIME_FORMAT).alias("last_seen_text")))


def presence_intervals(matches: DataFrame, gap_ms: int = ARRIVAL_GAP_MS) -> DataFrame:
    """Periods each person was present, split by absences longer than ``gap_ms``."""
    per_time = (matches.groupBy("person", "ts_timestamp")
                .agg(F.count(F.lit(1)).alias("n")))
    sessions = timeline.with_sessions(per_time, ["person"], "ts_timestamp", gap_ms)
    return (sessions.groupBy("person", F.col("session_start").alias("start_ts"))
            .agg(F.max("ts_timestamp").alias("end_ts"), F.sum("n").alias("n_sightings")))


def audit_alarm(intervals: DataFrame, alarms: DataFrame, batches: DataFrame) -> DataFrame:
    """What the live alarm made of each presence interval: alerts raised, and how late the first one was.

    ``alarms`` has ``person``, ``ts_timestamp`` and ``batch_no``, ``batches`` the ``received_at`` of
    each ``batch_no``. An alert belongs to its person's last interval that had begun by then;
    both are put in one order in time, so nothing is paired.
    """
    begun = intervals.select("person", F.col("start_ts").alias("at"), "start_ts", F.lit(None).cast("bigint").alias("batch_no"))
    raised = alarms.select("person", F.col("ts_timestamp").alias("at"), F.lit(None).cast("bigint").alias("start_ts"), "batch_no")
    in_time = Window.partitionBy("person").orderBy("at", F.col("start_ts").asc_nulls_last())
    counts = (begun.union(raised).withColumn("start_ts", F.last("start_ts", ignorenulls=True).over(in_time))
              .where("batch_no is not null").groupBy("person", "start_ts")
              .agg(F.count("*").alias("n_alerts"), F.min("batch_no").alias("batch_no")))
    alerted_at = F.unix_millis("received_at")
    return (intervals.select("person", "start_ts", "end_ts").join(counts, ["person", "start_ts"], "left")
            .join(batches.select("batch_no", "received_at"), "batch_no", "left")
            .select("person", "start_ts", "end_ts", F.coalesce("n_alerts", F.lit(0).cast("bigint")).alias("n_alerts"),
                    alerted_at.alias("alerted_at"), (alerted_at - F.col("start_ts")).alias("delay_ms")))


def daily_presence(intervals: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Time present per person and UTC day (intervals split at midnight), with arrivals."""
    days = intervals.select(
        "person", "start_ts", "end_ts",
        F.explode(F.sequence(utc_day(F.col("start_ts")), utc_day(F.col("end_ts")))).alias("day"))
    midnight = day_start_ms(F.col("day"))
    present = (days.groupBy("person", "day")
               .agg(F.sum(timeline.clamp_overlap(F.col("start_ts"), F.col("end_ts"),
                                                 midnight, midnight + F.lit(DAY_MS)))
                    .alias("present_ms")))
    arrived = (arrivals_df.groupBy("person", utc_day(F.col("ts_timestamp")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n_arrivals")))
    return (present.join(arrived, ["person", "day"], "full")
            .select("person", "day",
                    F.coalesce("present_ms", F.lit(0)).cast("bigint").alias("present_ms"),
                    F.coalesce("n_arrivals", F.lit(0)).cast("bigint").alias("n_arrivals")))


def alert_messages(arrivals_df: DataFrame, sender: str, recipients: list[str],
                   subject: str = ALERT_SUBJECT, keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per arrival: ``<person> has arrived at <yyyy/MM/dd HH:mm:ss UTC>``."""
    to = F.array(*[F.lit(r) for r in recipients]).cast(T.ArrayType(T.StringType()))
    return arrivals_df.select(
        *keep, "person", "ts_timestamp",
        F.lit(sender).alias("sender"),
        to.alias("recipients"),
        F.lit(subject).alias("subject"),
        F.concat(F.col("person"), F.lit(ARRIVAL_TEXT),
                 utc_text(F.col("ts_timestamp"), TIME_FORMAT)).alias("body"))


def outbox_rows(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One deliverable row per message and recipient entry (a repeated address repeats).

    ``recipient_no`` (the entry's position) keeps repeated addresses apart, so
    the rows have a key for idempotent appends.
    """
    return messages.select(
        *keep, "person", "ts_timestamp",
        F.posexplode("recipients").alias("recipient_no", "recipient"),
        "subject", "body")


def append_to_outbox(rows: DataFrame, outbox_path: str,
                     key: tuple[str, ...] = ("person", "ts_timestamp", "recipient_no")) -> None:
    """Append rows whose key is not yet in the outbox at ``outbox_path``.

    Retrying a batch appends nothing twice. The outbox is a Parquet table; the
    anti-join reads the keys already there, which Spark lists before writing.
    """
    spark: SparkSession = rows.sparkSession
    if table_exists(spark, outbox_path):
        existing = spark.read.parquet(outbox_path).select(*key)
        rows = rows.join(existing, list(key), "left_anti")
    rows.write.mode("append").parquet(outbox_path)

