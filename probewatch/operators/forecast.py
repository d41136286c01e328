"""Next-hour occupancy forecast per sensor from its past hourly occupancy.

Hourly distinct devices per sensor form a dense series (hours without probes
count as zero, between the sensor's first and last hour). The forecast for hour
``h`` is the mean of the same hour of day over the previous ``season_days``
days, the usual seasonal baseline for presence data with a daily rhythm; when
no earlier day exists yet it falls back to the previous hour's value. Every
observed hour also gets a forecast (made one hour ahead), so accuracy can be
measured on held-out history, and each sensor gets one row for the hour after
its last observation.

Windows are per sensor and hour of day: a window partition holds one row per
day, bounded by the time span, not by the number of probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.timecols import DAY_MS, HOUR_MS, floor_to
from probewatch.session import materialise

SEASON_DAYS = 7
# A single hour with probes this far from all others of its sensor comes from a wrong clock.
LONELY_MS = 14 * DAY_MS


def without_lonely_hours(counts: DataFrame) -> DataFrame:
    """``counts`` without single hours more than ``LONELY_MS`` from all others of their sensor.

    A misdated probe would otherwise stretch its sensor's span over years. A sensor
    that has only such hours keeps them.
    """
    hours = Window.partitionBy("id_counter").orderBy("hour_ms")
    near = ((F.col("hour_ms") - F.lag("hour_ms").over(hours) <= LONELY_MS)
            | (F.lead("hour_ms").over(hours) - F.col("hour_ms") <= LONELY_MS))
    return (counts.withColumn("near", F.coalesce(near, F.lit(False)))
            .withColumn("any_near", F.max("near").over(Window.partitionBy("id_counter")))
            .where("near or not any_near").drop("near", "any_near"))


def hourly_occupancy(probes: DataFrame) -> DataFrame:
    """(id_counter, hour_ms, n_devices) for every hour of every sensor's active span."""
    counts = (probes.groupBy("id_counter", floor_to(F.col("ts_timestamp"), HOUR_MS).alias("hour_ms"))
              .agg(F.count_distinct("co_mac").alias("n_devices")))
    counts = materialise(without_lonely_hours(counts), "hourly-counts")
    spans = counts.groupBy("id_counter").agg(F.min("hour_ms").alias("lo"), F.max("hour_ms").alias("hi"))
    grid = spans.select("id_counter", F.explode(F.sequence("lo", "hi", F.lit(HOUR_MS))).alias("hour_ms"))
    return (grid.join(counts, ["id_counter", "hour_ms"], "left")
            .select("id_counter", "hour_ms", F.coalesce("n_devices", F.lit(0)).alias("n_devices")))


def forecast_next_hour(hourly: DataFrame, season_days: int = SEASON_DAYS) -> DataFrame:
    """(id_counter, hour_ms, forecast, actual, method) for each hour and the next one."""
    last = hourly.groupBy("id_counter").agg(F.max("hour_ms").alias("hour_ms"))
    ahead = last.select("id_counter", (F.col("hour_ms") + F.lit(HOUR_MS)).alias("hour_ms"),
                        F.lit(None).cast("bigint").alias("n_devices"))
    series = hourly.unionByName(ahead)
    hour_of_day = F.pmod(F.col("hour_ms"), F.lit(86_400_000))
    same_hour = (Window.partitionBy("id_counter", hour_of_day)
                 .orderBy("hour_ms").rowsBetween(-season_days, -1))
    by_time = Window.partitionBy("id_counter").orderBy("hour_ms")
    seasonal = F.avg("n_devices").over(same_hour)
    previous = F.lag("n_devices").over(by_time)
    return (series
            .withColumn("seasonal", seasonal)
            .withColumn("previous", previous)
            .where(F.col("seasonal").isNotNull() | F.col("previous").isNotNull())
            .select("id_counter", "hour_ms",
                    F.coalesce("seasonal", F.col("previous").cast("double")).alias("forecast"),
                    F.col("n_devices").alias("actual"),
                    F.when(F.col("seasonal").isNotNull(), F.lit("seasonal_mean"))
                    .otherwise(F.lit("previous_hour")).alias("method")))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error per method and sensor over hours with a known value."""
    known = forecasts.where(F.col("actual").isNotNull())
    return (known.groupBy("id_counter", "method")
            .agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
                 F.count(F.lit(1)).alias("n_hours")))


def weekly_profile(hourly: DataFrame) -> DataFrame:
    """Mean and peak distinct devices per sensor, ISO weekday (1 = Monday) and UTC hour.

    Silent hours inside a sensor's active span count as zero, so the mean is
    over every such hour of that weekday and hour. 1970-01-01 was a Thursday.
    """
    days = F.floor(F.col("hour_ms") / F.lit(86_400_000)).cast("bigint")
    weekday = (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
    hour = F.floor(F.pmod(F.col("hour_ms"), F.lit(86_400_000)) / F.lit(HOUR_MS)).cast("int")
    return (hourly.groupBy("id_counter", weekday.alias("weekday"), hour.alias("hour"))
            .agg(F.avg("n_devices").alias("mean_devices"),
                 F.max("n_devices").alias("max_devices"),
                 F.count(F.lit(1)).alias("n_hours")))
