"""The order of a conversation's turns, for conversations of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A conversation is numbered in stretches of turn numbers, each sorted on its own.
STRETCH = 1024
FIRST_STRETCH = -(1 << 62)


def number_turns(turns: DataFrame, ties: tuple[str, ...] = ("role", "text")) -> DataFrame:
    """``turns`` with ``place`` (from 1) in the conversation and its ``n_turns``.

    Rows go by ``turn``, nulls first, then by ``ties``. No task sorts more than a
    stretch of a conversation: what came before it is added from the stretches'
    counts. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turns = (turns.where("conv_id is not null")
             .withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(FIRST_STRETCH))))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
                 .select("conv_id", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.sum("n").over(whole).alias("n_turns")))
    here = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), *ties)
    return (turns.withColumn("place", F.row_number().over(here)).join(stretches, ["conv_id", "stretch"])
            .withColumn("place", F.col("place") + F.col("before")).drop("stretch", "before"))
