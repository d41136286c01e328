"""Per-key timelines: the previous row and gap-separated sessions, without hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task; the always-on device (a tenth of all probes, possibly a third) would make
that task as large as a tenth of the data. Here each key's timeline is cut into
time chunks (a day by default). Windows run per (key, chunk), so a task holds
at most one chunk of one key, and the chunk boundaries are stitched through a
small table with one row per (key, chunk), whose window per key is bounded by
the number of chunks (days), not by the data volume.

Inputs hold one row per (keys, order); callers pre-aggregate to that grain
(for example distinct seconds per device), which also bounds a key's rows per
chunk by the chunk length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.timecols import DAY_MS

CHUNK = "_chunk"


def _chunked(points: DataFrame, order: str, chunk_ms: int) -> DataFrame:
    return points.withColumn(CHUNK, F.floor(F.col(order) / F.lit(chunk_ms)).cast("bigint"))


def _with_previous_chunked(points: DataFrame, keys: list[str], order: str,
                           carry: list[str], chunk_ms: int) -> DataFrame:
    rows = _chunked(points, order, chunk_ms)
    row = F.struct(order, *carry)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(order)
    rows = rows.withColumn("_lag", F.lag(row).over(in_chunk))
    # Last row of every non-empty chunk, then the last row of the chunk before it.
    per_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    chunk_last = (rows.groupBy(*keys, CHUNK).agg(F.max(row).alias("_last"))
                  .select(*keys, CHUNK, F.lag("_last").over(per_chunk).alias("_before")))
    prev = F.coalesce(F.col("_lag"), F.col("_before"))
    rows = rows.join(chunk_last, [*keys, CHUNK], "left")
    return (rows
            .select(*points.columns, CHUNK,
                    *[prev[c].alias(f"prev_{c}") for c in [order, *carry]]))


def with_previous(points: DataFrame, keys: list[str], order: str,
                  carry: list[str] | tuple[str, ...] = (), chunk_ms: int = DAY_MS) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each carried column.

    They come from the previous row of the same key in ``order`` order, null
    for the key's first row. Rows must be unique on ``keys`` + ``order`` and
    keys must not be null.
    """
    return _with_previous_chunked(points, list(keys), order, list(carry), chunk_ms).drop(CHUNK)


def with_sessions(points: DataFrame, keys: list[str], order: str, gap_ms: int,
                  chunk_ms: int = DAY_MS) -> DataFrame:
    """Add ``session_start``: the first ``order`` value of the row's session.

    A key's session starts at its first row and wherever ``order`` exceeds the
    previous row's by more than ``gap_ms``. Rows must be unique on ``keys`` +
    ``order``.
    """
    keys = list(keys)
    rows = _with_previous_chunked(points, keys, order, [], chunk_ms)
    prev = F.col(f"prev_{order}")
    is_start = prev.isNull() | ((F.col(order) - prev) > F.lit(gap_ms))
    rows = rows.withColumn("_start", F.when(is_start, F.col(order)))
    so_far = (Window.partitionBy(*keys, CHUNK).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_start_in_chunk", F.max("_start").over(so_far))
    # The latest session start of earlier chunks carries into a chunk's first rows.
    earlier = (Window.partitionBy(*keys).orderBy(CHUNK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.groupBy(*keys, CHUNK).agg(F.max("_start").alias("_last_start"))
               .select(*keys, CHUNK, F.max("_last_start").over(earlier).alias("_carried")))
    rows = rows.join(carried, [*keys, CHUNK], "left")
    return rows.select(*points.columns,
                       F.coalesce("_start_in_chunk", "_carried").alias("session_start"))


def clamp_overlap(start: Column, end: Column, lo: Column, hi: Column) -> Column:
    """Length of [start, end] ∩ [lo, hi], zero when they do not meet."""
    return F.greatest(F.least(end, hi) - F.greatest(start, lo), F.lit(0))
