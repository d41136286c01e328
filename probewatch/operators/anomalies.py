"""Hours that do not fit a sensor's usual day.

An hour is compared with the same hour of the days before it. Each value is sent
on to the days for which it is past, so no window spans a sensor's whole life and
a probe with a wrong date reaches only the two weeks after that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.timecols import DAY_MS
from probewatch.session import materialise

PAST_DAYS = 14
LEAST_VALUES = 7
UNUSUAL_SPREADS = 5


def median_of(values: Column) -> Column:
    """Median of a non-empty array; of an even count the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((size - 1) / 2).cast("int")) + F.get(ordered, (size / 2).cast("int"))) / F.lit(2.0)


def unusual_hours(hourly: DataFrame, past_days: int = PAST_DAYS) -> DataFrame:
    """Every hour that can be judged: its devices, their usual number and spread, and whether it is unusual.

    ``hourly`` has ``id_counter``, ``hour_ms`` and ``n_devices`` of hours with probes. An
    hour is judged if enough of the ``past_days`` before it have a value and any sensor
    was heard in it; a sensor without a row then counts as silent.
    """
    hourly = materialise(hourly, "hourly-devices")
    days = F.explode(F.sequence(F.lit(1), F.lit(past_days))).alias("days")
    past = (hourly.select("id_counter", "hour_ms", F.col("n_devices").alias("past"), days)
            .select("id_counter", (F.col("hour_ms") + F.col("days") * F.lit(DAY_MS)).alias("hour_ms"), "past")
            .groupBy("id_counter", "hour_ms").agg(F.collect_list("past").alias("past"))
            .where(F.size("past") >= LEAST_VALUES))
    usual = median_of(F.col("past"))
    spread = F.greatest(median_of(F.transform("past", lambda n: F.abs(n - F.col("usual")))), F.lit(1.0))
    return (past.join(hourly.select("hour_ms").distinct(), "hour_ms", "left_semi")
            .join(hourly, ["id_counter", "hour_ms"], "left")
            .withColumn("n_devices", F.coalesce("n_devices", F.lit(0).cast("bigint")))
            .withColumn("usual", usual).withColumn("spread", spread)
            .select("id_counter", "hour_ms", "n_devices", "usual", "spread",
                    (F.abs(F.col("n_devices") - F.col("usual")) > UNUSUAL_SPREADS * F.col("spread")).alias("unusual")))
