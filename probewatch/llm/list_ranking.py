"""Sums along a linked list whose elements are spread over the cluster.

Each round takes about a third of the elements out of the list: those whose
random draw is below both neighbours', so no two neighbours leave together. The
element before one that leaves takes over its weights and its successor. When
few enough are left, one task ranks them; then the rounds are undone in turn,
each element adding its own weights to the sum at its successor. All rounds
together move a small multiple of the list, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.llm.tables import stored

RANKED_IN_ONE_TASK = 1 << 16


def suffix_sums(links: DataFrame, weights: list[str], in_one_task: int = RANKED_IN_ONE_TASK) -> DataFrame:
    """``id`` and, for each of ``weights``, its sum from that element to the end of its list.

    ``links`` has one row per element: ``id``, ``prev`` and ``next`` (null at the
    ends) and the weights, all long. It may hold several lists.
    """
    links = stored(links.select("id", "prev", "next", *weights), "list")
    rounds = []
    while links.count() > in_one_task:
        leaves = _leaves(len(rounds))
        rounds.append(links.where(leaves))
        links = stored(_without(links, leaves, weights), "list")
    sums = stored(links.coalesce(1).mapInArrow(_rank(weights), links.select("id", *weights).schema), "list-sums")
    for left in reversed(rounds):
        after = sums.select(F.col("id").alias("next"), *[F.col(w).alias(f"{w}_after") for w in weights])
        back = left.join(after, "next").select("id", *[(F.col(w) + F.col(f"{w}_after")).alias(w) for w in weights])
        sums = stored(sums.unionByName(back), "list-sums")
    return sums


def _leaves(round_no: int) -> Column:
    """Whether an element leaves the list in this round; the ends never do."""
    draw = {name: F.xxhash64(F.lit(round_no), F.col(name)) for name in ("prev", "id", "next")}
    return (F.col("prev").isNotNull() & F.col("next").isNotNull()
            & (draw["id"] < draw["prev"]) & (draw["id"] < draw["next"]))


def _without(links: DataFrame, leaves: Column, weights: list[str]) -> DataFrame:
    """The list without the elements that leave, their neighbours joined up."""
    leaving, none = links.where(leaves), F.lit(None).cast("long")
    stay = links.where(~leaves).select("*", none.alias("new_prev"), none.alias("new_next"))
    to_prev = leaving.select(F.col("prev").alias("id"), none.alias("prev"), none.alias("next"), *weights,
                             none.alias("new_prev"), F.col("next").alias("new_next"))
    to_next = leaving.select(F.col("next").alias("id"), none.alias("prev"), none.alias("next"),
                             *[F.lit(0).cast("long").alias(w) for w in weights],
                             F.col("prev").alias("new_prev"), none.alias("new_next"))
    return (stay.union(to_prev).union(to_next).groupBy("id")
            .agg(F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"),
                 F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
                 *[F.sum(w).alias(w) for w in weights]))


def _rank(weights: list[str]):
    """Sums along the lists of one task, by pointer jumping over arrays."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("id")
        ids = table.column("id").to_numpy()
        size = len(ids)
        follower = table.column("next").fill_null(ids[-1]).to_numpy()
        at = np.where(table.column("next").is_valid().to_numpy(), np.searchsorted(ids, follower), size)
        at = np.append(at, size)
        sums = np.vstack([np.append(table.column(w).to_numpy(), 0) for w in weights])
        while (at < size).any():
            sums, at = sums + sums[:, at], at[at]
        yield pa.record_batch([pa.array(ids), *map(pa.array, sums[:, :size])], names=["id", *weights])
    return rank
