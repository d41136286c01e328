"""Device-level analytics over probes: profiles, daily counts, rankings, sketches.

Rankings use ``row_number() <= k`` over a window; Spark plans that as a
per-partition top-k (window group limit) before the shuffle, so no group ships
more than k candidates per map task. Distinct counts are pre-aggregated on the
map side by the aggregation planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.addresses import is_randomized, ssid_name, vendor_prefix
from probewatch.functions.timecols import HOUR_MS, floor_to, utc_day

HEAVY_HITTER_SHARE = 0.01


def device_summary(probes: DataFrame) -> DataFrame:
    """One profile row per device: first and last sighting, volume, reach, peak signal."""
    return (probes.groupBy("co_mac")
            .agg(F.min("ts_timestamp").alias("first_ts"),
                 F.max("ts_timestamp").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_probes"),
                 F.count_distinct("id_counter").alias("n_sensors"),
                 F.count_distinct(utc_day(F.col("ts_timestamp"))).alias("n_days"),
                 F.max("qt_rssi").alias("max_rssi")))


def device_days(probes: DataFrame) -> DataFrame:
    """Distinct (device, UTC day) pairs."""
    return probes.select("co_mac", utc_day(F.col("ts_timestamp")).alias("day")).distinct()


def new_vs_returning_daily(probes: DataFrame) -> DataFrame:
    """Per day: devices seen, those seen for the first time ever, and the others.

    A device's first day is the minimum over its (device, day) pairs, a window
    bounded by the number of days it was seen.
    """
    first = Window.partitionBy("co_mac")
    return (device_days(probes)
            .withColumn("is_new", F.col("day") == F.min("day").over(first))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_devices"),
                 F.count_if("is_new").alias("n_new"))
            .withColumn("n_returning", F.col("n_devices") - F.col("n_new")))


def randomized_address_share(probes: DataFrame) -> DataFrame:
    """Per day: devices, those with randomised addresses, and their share."""
    return (device_days(probes)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_devices"),
                 F.count_if(is_randomized(F.col("co_mac"))).alias("n_randomized"))
            .withColumn("share", F.col("n_randomized") / F.col("n_devices")))


def vendor_prefix_counts(probes: DataFrame) -> DataFrame:
    """Devices and probes per manufacturer prefix of globally unique addresses."""
    return (probes.where(~is_randomized(F.col("co_mac")))
            .groupBy(vendor_prefix(F.col("co_mac")).alias("prefix"))
            .agg(F.count_distinct("co_mac").alias("n_devices"),
                 F.count(F.lit(1)).alias("n_probes")))


def named_probes(probes: DataFrame) -> DataFrame:
    """Probes with their network name unquoted; probes for no name are dropped."""
    return (probes.withColumn("ssid", ssid_name(F.col("co_SSID")))
            .where(F.col("ssid") != ""))


def ssid_popularity(probes: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` network names per day by distinct devices probing for them."""
    per_name = (named_probes(probes)
                .groupBy(utc_day(F.col("ts_timestamp")).alias("day"), "ssid")
                .agg(F.count_distinct("co_mac").alias("n_devices")))
    rank = Window.partitionBy("day").orderBy(F.desc("n_devices"), F.asc("ssid"))
    return (per_name.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= top)
            .select("day", "rank", "ssid", "n_devices"))


def device_ssid_profile(probes: DataFrame) -> DataFrame:
    """Per device: the sorted set of network names it probed for.

    Names are de-duplicated per device before they are gathered, so a device's
    list is bounded by the networks it knows, not by how often it probes.
    """
    return (named_probes(probes).select("co_mac", "ssid").distinct()
            .groupBy("co_mac")
            .agg(F.array_sort(F.collect_list("ssid")).alias("ssids"))
            .withColumn("n_ssids", F.size("ssids")))


def top_devices_per_sensor_day(probes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` devices each sensor heard most often on each day."""
    counts = (probes
              .groupBy("id_counter", utc_day(F.col("ts_timestamp")).alias("day"), "co_mac")
              .agg(F.count(F.lit(1)).alias("n_probes")))
    rank = Window.partitionBy("id_counter", "day").orderBy(F.desc("n_probes"), F.asc("co_mac"))
    return (counts.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= top)
            .select("id_counter", "day", "rank", "co_mac", "n_probes"))


def rssi_quantiles_per_sensor_hour(probes: DataFrame) -> DataFrame:
    """Median and 90th percentile of signal per sensor and hour.

    Signals are two-digit dB values, so each group's distribution is a histogram
    of at most 100 bins. Quantiles are read off its cumulative counts: exact, and
    the per-group state stays bounded whatever the number of probes.
    """
    group = ["id_counter", "hour_ms"]
    hist = (probes
            .groupBy("id_counter", floor_to(F.col("ts_timestamp"), HOUR_MS).alias("hour_ms"),
                     "qt_rssi")
            .agg(F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy(*group).orderBy("qt_rssi").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("cum", F.sum("n").over(upto))
            .withColumn("total", F.sum("n").over(Window.partitionBy(*group))))

    def rank_of(q: float):
        return F.ceil(F.col("total") * F.lit(q))

    return (hist.groupBy(*group)
            .agg(F.min(F.when(F.col("cum") >= rank_of(0.5), F.col("qt_rssi"))).alias("p50"),
                 F.min(F.when(F.col("cum") >= rank_of(0.9), F.col("qt_rssi"))).alias("p90"),
                 F.sum("n").alias("n_probes")))


def probe_burst_stats(probes: DataFrame) -> DataFrame:
    """Per device: how many probes it sends at once, which tells device types apart.

    A burst is a device's probes of one second. Every sensor in reach hears the same
    ones, so the sensor that heard most gives the size. ``probes`` must hold each
    probe once. Sizes are counted before they meet per device, so a device that is
    always on costs no more than its number of different sizes.
    """
    heard = probes.groupBy("co_mac", "ts_timestamp", "id_counter").agg(F.count("*").alias("size"))
    sizes = (heard.groupBy("co_mac", "ts_timestamp").agg(F.max("size").alias("size"))
             .groupBy("co_mac", "size").agg(F.count("*").alias("n")))
    return (sizes.groupBy("co_mac")
            .agg(F.sum("n").alias("n_bursts"),
                 (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"),
                 F.max_by("size", F.struct("n", -F.col("size"))).alias("usual_size"),
                 F.max("size").alias("max_size"),
                 (F.sum(F.when(F.col("size") == 1, F.col("n")).otherwise(0)) / F.sum("n"))
                 .alias("single_share")))


def heavy_hitter_devices(probes: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Devices holding at least ``share`` of a day's probes, with their probe count.

    Counts per (day, device) are exact map-side-combined aggregates; the day
    totals are one row per day and join back to them.
    """
    per_device = (probes
                  .groupBy(utc_day(F.col("ts_timestamp")).alias("day"), "co_mac")
                  .agg(F.count(F.lit(1)).alias("est_probes")))
    per_day = per_device.groupBy("day").agg(F.sum("est_probes").alias("n_day"))
    return (per_device.join(per_day, "day")
            .where(F.col("est_probes") >= F.col("n_day") * F.lit(share))
            .select("day", "co_mac", "est_probes"))
