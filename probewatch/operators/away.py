"""Visits at times when nobody was at home.

Periods at home and visits are both cut at full hours. Within an hour, overlapping
periods become one, and each part of a visit is measured against them, so no task
needs more than the periods of one hour, and a visit of any length is summed in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.timecols import HOUR_MS, floor_to
from probewatch.operators import timeline
from probewatch.operators.visits import VISIT_GAP_MS


def by_hour(periods: DataFrame, start: str, end: str) -> DataFrame:
    """``periods`` once for each hour they touch, with ``hour_ms`` and their part ``lo`` to ``hi`` in it."""
    hours = F.sequence(floor_to(F.col(start), HOUR_MS), floor_to(F.col(end), HOUR_MS), F.lit(HOUR_MS).cast("bigint"))
    return periods.withColumn("hour_ms", F.explode(hours)).withColumns({
        "lo": F.greatest(start, "hour_ms"), "hi": F.least(F.col(end), F.col("hour_ms") + HOUR_MS)})


def united(periods: DataFrame, start: str, end: str) -> DataFrame:
    """(hour_ms, home_from, home_to): the hours' instants that lie in any of the periods, without overlaps."""
    in_hour = Window.partitionBy("hour_ms").orderBy("lo", "hi")
    parts = by_hour(periods.select(start, end), start, end).groupBy("hour_ms", "lo").agg(F.max("hi").alias("hi"))
    reached = F.max("hi").over(in_hour.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("lo") <= reached, 0).otherwise(1)
    return (parts.withColumn("new", new).withColumn("block", F.sum("new").over(in_hour))
            .groupBy("hour_ms", "block").agg(F.min("lo").alias("home_from"), F.max("hi").alias("home_to")).drop("block"))


def visits_while_away(seconds: DataFrame, homes: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits with an instant at which nobody was at home, how long that was, and their strongest signal.

    ``seconds`` has ``co_mac``, ``ts_timestamp`` and ``qt_rssi``; ``homes`` has the periods
    ``start_ts`` to ``end_ts`` in which someone was, both ends included. Before the first
    and after the last of them nobody was. ``away_ms`` is 0 for a single sighting.
    """
    heard = seconds.groupBy("co_mac", "ts_timestamp").agg(F.max("qt_rssi").alias("qt_rssi"))
    visits = (timeline.with_sessions(heard, ["co_mac"], "ts_timestamp", gap_ms)
              .groupBy("co_mac", F.col("session_start").alias("visit_start"))
              .agg(F.max("ts_timestamp").alias("visit_end"), F.max("qt_rssi").alias("max_rssi")))
    covered = F.when(F.col("home_from").isNotNull(), F.least("hi", "home_to") - F.greatest("lo", "home_from"))
    length = F.col("visit_end") - F.col("visit_start")
    return (by_hour(visits, "visit_start", "visit_end")
            .join(united(homes, "start_ts", "end_ts"), "hour_ms", "left")
            .groupBy("co_mac", "visit_start", "visit_end", "max_rssi")
            .agg(F.coalesce(F.sum(F.when(covered > 0, covered)), F.lit(0)).alias("home_ms"),
                 F.count_if(covered >= 0).alias("n_met"))
            .withColumn("away_ms", length - F.col("home_ms"))
            .where((F.col("away_ms") > 0) | ((length == 0) & (F.col("n_met") == 0)))
            .select("co_mac", "visit_start", "visit_end", "away_ms", "max_rssi"))
