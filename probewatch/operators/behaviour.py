"""Device behaviour clusters: residents, regulars and passers-by.

Each device is described by how it visits: on how many days it was seen, how
long it stays (total and typical visit), how many visits it makes, which share
of its visits start at night and how many sensors hear it. Features are
log-scaled and standardised, then clustered with Spark ML's k-means (three
clusters, fixed seed). Clusters are named by their centres: the one seen on the
most days holds the residents, the one seen on the fewest the passers-by, the
other the regulars.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.timecols import DAY_MS, HOUR_MS, utc_day
from probewatch.session import materialise

FEATURES = ["log_days", "log_dwell_min", "log_median_visit_min", "log_visits",
            "night_share", "log_sensors"]
NAMES = ["passer_by", "regular", "resident"]
# Visits starting between these UTC hours count as night visits.
NIGHT_FROM_HOUR, NIGHT_TO_HOUR = 0, 6


def device_features(visits: DataFrame) -> DataFrame:
    """One row of behaviour features per device, from its visits."""
    start_hour = F.floor(F.pmod(F.col("visit_start"), F.lit(DAY_MS)) / F.lit(HOUR_MS))
    night = (start_hour >= NIGHT_FROM_HOUR) & (start_hour < NIGHT_TO_HOUR)
    minutes = (F.col("visit_end") - F.col("visit_start")) / F.lit(60_000)
    per_device = (visits.groupBy("co_mac")
                  .agg(F.count_distinct(utc_day(F.col("visit_start"))).alias("n_days"),
                       F.sum(minutes).alias("dwell_min"),
                       F.percentile_approx(minutes, 0.5, 1000).alias("median_visit_min"),
                       F.count(F.lit(1)).alias("n_visits"),
                       F.avg(night.cast("double")).alias("night_share"),
                       F.max("n_sensors").alias("n_sensors")))
    return per_device.select(
        "co_mac", "n_days", "dwell_min", "n_visits", "night_share", "n_sensors",
        F.log1p("n_days").alias("log_days"), F.log1p("dwell_min").alias("log_dwell_min"),
        F.log1p("median_visit_min").alias("log_median_visit_min"),
        F.log1p("n_visits").alias("log_visits"), F.log1p("n_sensors").alias("log_sensors"))


def behaviour_clusters(visits: DataFrame, seed: int = 42) -> DataFrame:
    """Per device: its features, its cluster and the cluster's name."""
    features = materialise(device_features(visits), "device-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=len(NAMES), seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    assigned = pipeline.fit(features).transform(features).drop("raw", "features")
    # Name clusters by their mean days seen: fewest -> passer_by, most -> resident.
    centres = assigned.groupBy("cluster").agg(F.avg("n_days").alias("mean_days"))
    ranked = centres.withColumn("rank", F.row_number().over(Window.orderBy("mean_days")) - 1)
    names = F.element_at(F.array(*[F.lit(n) for n in NAMES]), F.col("rank") + 1)
    return (assigned.join(ranked.select("cluster", names.alias("behaviour")), "cluster")
            .select("co_mac", "behaviour", "cluster", "n_days", "dwell_min", "n_visits",
                    "night_share", "n_sensors"))
