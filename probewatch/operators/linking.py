"""Linking randomised addresses that probably belong to one physical device.

A phone that randomises its address keeps probing for the networks it knows,
and uses one address at a time. Randomised (locally administered) addresses are
therefore grouped by the exact set of network names they probe for; within a
set, an address is linked to the address whose last sighting most recently
precedes its own first sighting, when the two do not overlap and the hand-over
gap is at most ``max_gap_ms``. Linked addresses form groups (connected
components). Addresses that probe for no named network carry no evidence and
are left out.

The predecessor search is one window pass over start and end events (rows are
addresses, not probes), so no pairs within a set are enumerated. Windows run per
name set and time chunk, so a widespread network name does not bring all its
addresses into one task. A chunk is as long as the longest hand-over gap: besides
its own events it needs only the last address that ended in the chunk before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.addresses import is_randomized
from probewatch.operators.copresence import connected_components
from probewatch.operators.devices import named_probes

MAX_HANDOVER_MS = 1_800_000


def address_profiles(probes: DataFrame) -> DataFrame:
    """Per randomised address with named probes: its name set and its first and last sighting."""
    randomised = probes.where(is_randomized(F.col("co_mac")))
    names = (named_probes(randomised).select("co_mac", "ssid").distinct()
             .groupBy("co_mac").agg(F.array_sort(F.collect_list("ssid")).alias("ssids")))
    times = (randomised.groupBy("co_mac")
             .agg(F.min("ts_timestamp").alias("first_ts"), F.max("ts_timestamp").alias("last_ts")))
    return names.join(times, "co_mac")


def handover_links(profiles: DataFrame, max_gap_ms: int = MAX_HANDOVER_MS) -> DataFrame:
    """(mac_a, mac_b, gap_ms): b's most recent non-overlapping predecessor a with the same names.

    Starts sort before ends at the same instant, so an address never precedes
    itself and two addresses seen in the same second count as overlapping.
    """
    chunk_ms = max(max_gap_ms, 1)
    events = (profiles
              .select(F.sha2(F.array_join("ssids", "\u0001"), 256).alias("signature"),
                      F.col("co_mac").alias("mac"),
                      F.explode(F.array(F.struct(F.col("first_ts").alias("at"), F.lit(0).alias("kind")),
                                        F.struct(F.col("last_ts").alias("at"), F.lit(1).alias("kind"))))
                      .alias("event"))
              .select("signature", F.floor(F.col("event.at") / F.lit(chunk_ms)).cast("bigint").alias("chunk"),
                      "event.at", "event.kind", "mac"))
    carried = (events.where(F.col("kind") == 1).groupBy("signature", "chunk")
               .agg(F.max(F.struct("at", "kind", "mac")).alias("last"))
               .select("signature", (F.col("chunk") + 1).alias("chunk"), "last.*"))
    so_far = (Window.partitionBy("signature", "chunk").orderBy("at", "kind", "mac")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ended = F.when(F.col("kind") == 1, F.struct(F.col("at").alias("t"), F.col("mac").alias("mac")))
    events = events.unionByName(carried).withColumn("prior", F.last(ended, ignorenulls=True).over(so_far))
    return (events.where((F.col("kind") == 0) & F.col("prior").isNotNull())
            .select(F.col("prior.mac").alias("mac_a"), F.col("mac").alias("mac_b"),
                    (F.col("at") - F.col("prior.t")).alias("gap_ms"))
            .where((F.col("gap_ms") > 0) & (F.col("gap_ms") <= F.lit(max_gap_ms))))


def randomized_address_groups(probes: DataFrame, max_gap_ms: int = MAX_HANDOVER_MS) -> DataFrame:
    """Randomised addresses in groups of at least two: group id (smallest address), size, names."""
    profiles = address_profiles(probes)
    links = handover_links(profiles, max_gap_ms)
    labels = connected_components(links, "mac_a", "mac_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= 2)
            .join(profiles, labels["node"] == profiles["co_mac"])
            .select("co_mac", F.col("label").alias("group_id"), "group_size", "ssids",
                    "first_ts", "last_ts"))
