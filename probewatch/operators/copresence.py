"""Devices heard together: co-presence pairs and their connected groups.

A slot is one sensor's minute. Pairs come from a self-join of the distinct
(slot, device) rows on the slot, so the work per slot is bounded by how many
devices one sensor can hear in one minute, and grows linearly with the number
of slots. The join is cut into tasks by the number of pairs that the slots hold, not
by the far smaller size of their rows. The always-on device pairs with everyone but adds only one row per
slot. Pair counts are map-side combined before their shuffle.

Groups are connected components of the pair graph, found by min-label
propagation with pointer jumping: each round every address takes the smallest
label among itself and its neighbours, then the label of that label. Labels
only decrease, so the loop ends when a round changes nothing; each round's
labels are checkpointed to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.functions.timecols import MINUTE_MS, floor_to
from probewatch.session import checkpoint_root, materialise

MIN_SHARED_SLOTS = 10
HUB_SHARE = 0.01
# A task counts at most about so many different pairs in memory.
PAIRS_PER_TASK = 4_000_000


def slots(probes: DataFrame) -> DataFrame:
    """Distinct (id_counter, minute_ms, co_mac): who each sensor heard in each minute."""
    return (probes.select("id_counter",
                          floor_to(F.col("ts_timestamp"), MINUTE_MS).alias("minute_ms"),
                          "co_mac")
            .distinct())


def co_presence_pairs(slot_rows: DataFrame, min_slots: int = MIN_SHARED_SLOTS) -> DataFrame:
    """Unordered address pairs (mac_a < mac_b) sharing at least ``min_slots`` slots.

    An address heard in fewer than ``min_slots`` slots cannot share that many
    with anyone, so it is dropped before the self-join; most passing devices
    are, which leaves far fewer pairs to form. The result is unchanged.
    """
    slot_rows = materialise(slot_rows, "slots")
    eligible = (slot_rows.groupBy("co_mac").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_slots).select("co_mac"))
    kept = materialise(slot_rows.join(eligible, "co_mac", "left_semi"), "shared-slots")
    kept = kept.repartition(pair_tasks(kept), "id_counter", "minute_ms")
    a = kept.select("id_counter", "minute_ms", F.col("co_mac").alias("mac_a"))
    b = kept.select("id_counter", "minute_ms", F.col("co_mac").alias("mac_b"))
    return (a.join(b, ["id_counter", "minute_ms"])
            .where(F.col("mac_a") < F.col("mac_b"))
            .groupBy("mac_a", "mac_b")
            .agg(F.count(F.lit(1)).alias("n_slots"))
            .where(F.col("n_slots") >= min_slots))


def pair_tasks(slot_rows: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> int:
    """Into how many tasks to cut the pairing of ``slot_rows``; one at least for every core."""
    size = F.count(F.lit(1))
    n_pairs = (slot_rows.groupBy("id_counter", "minute_ms").agg((size * (size - 1) / 2).alias("n"))
               .agg(F.sum("n")).first()[0]) or 0
    return max(int(n_pairs // pairs_per_task) + 1, slot_rows.sparkSession.sparkContext.defaultParallelism)


def hub_addresses(slot_rows: DataFrame, share: float = HUB_SHARE) -> DataFrame:
    """Addresses present in more than ``share`` of all slots (they would join everything).

    There are at most ``1 / share`` times as many of them as devices in a slot.
    """
    total_slots = slot_rows.select("id_counter", "minute_ms").distinct().count()
    return (slot_rows.groupBy("co_mac").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > F.lit(share * total_slots))
            .select("co_mac"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, label) with label = the smallest node of the node's component.

    ``edges`` are undirected; self-loops and repeats are harmless.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    both = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
            .union(edges.select(F.col(dst).alias("u"), F.col(src).alias("v")))
            .where(F.col("u") != F.col("v"))
            .distinct()
            .checkpoint())
    labels = both.select(F.col("u").alias("node")).distinct() \
        .withColumn("label", F.col("node")).checkpoint()
    while True:
        # Smallest label among each node's neighbours.
        reached = (both.join(labels.withColumnRenamed("node", "u"), "u")
                   .groupBy(F.col("v").alias("node"))
                   .agg(F.min("label").alias("seen")))
        stepped = (labels.join(reached, "node", "left")
                   .select("node", F.least("label", F.coalesce("seen", "label")).alias("label")))
        # Pointer jump: adopt the label of one's label.
        jump = stepped.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = (stepped.join(jump, "label", "left")
               .select("node", F.least("label", F.coalesce("further", "label")).alias("label"))
               .checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def co_presence_groups(slot_rows: DataFrame, min_slots: int = MIN_SHARED_SLOTS,
                       hub_share: float = HUB_SHARE) -> DataFrame:
    """Addresses in components of at least two, with the component's smallest address and size.

    The slot rows feed both the hub count and the pairs, so they are stored first.
    """
    slot_rows = materialise(slot_rows, "slots")
    hubs = hub_addresses(slot_rows, hub_share)
    # Pairs with a hub are dropped anyway; removing hubs first spares their pairs.
    pairs = co_presence_pairs(slot_rows.join(hubs, "co_mac", "left_anti"), min_slots)
    labels = connected_components(pairs, "mac_a", "mac_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .where(F.col("group_size") >= 2)
            .select(F.col("node").alias("co_mac"), F.col("label").alias("group_id"),
                    "group_size"))
