"""Packing token sequences by exact complements.

Documents become pieces of at most ``CAPACITY`` tokens, and pieces share
sequences of that capacity. Only a piece's length matters for where it fits, so
the plan is made on the counts per length, of which there are at most
``CAPACITY``, however many documents there are. Spark then numbers the pieces of
each length and gives every one its place from the plan.

The plan takes the longest piece left and looks up which one, two or three
lengths add up to exactly the gap. If none do, the longest piece that fits goes
in and the look-up is repeated for the smaller gap. Each combination found is
used as often as the counts allow.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.llm.tables import stored
from probewatch.llm.word_cache import word_cache

CAPACITY = 4096
END_OF_TEXT = 1

PIECE_SCHEMA = """doc_id long, piece int, start long, length long, ids_crc32 long,
    task int, place long"""
SLOT_SCHEMA = """doc_id long, piece int, start long, length long, ids_crc32 long,
    sequence_id long, offset long"""


class Complements:
    """Which lengths in stock add up to a given sum; answers are kept and checked again."""

    def __init__(self, stock: np.ndarray):
        self.stock = stock
        self.pairs: dict[int, tuple[int, int]] = {}
        self.triples: dict[int, tuple[int, int, int]] = {}

    def _in_stock(self, lengths: tuple[int, ...], used: Counter) -> bool:
        need = Counter(lengths)
        return all(self.stock[n] - used[n] >= k for n, k in need.items())

    def _pair(self, total: int, free: np.ndarray) -> tuple[int, int] | None:
        """The pair with the longest member."""
        long = np.arange((total + 1) // 2, total)
        fits = (free[long] > 0) & (free[total - long] > 0)
        if total % 2 == 0 and total:
            fits[0] = free[total // 2] > 1
        found = np.flatnonzero(fits)
        return (int(long[found[-1]]), int(total - long[found[-1]])) if len(found) else None

    def exact(self, gap: int, used: Counter) -> tuple[int, ...] | None:
        """One, two or three lengths in stock, beside those in use, that sum to ``gap``."""
        if self._in_stock((gap,), used):
            return (gap,)
        for known in (self.pairs.get(gap), self.triples.get(gap)):
            if known and self._in_stock(known, used):
                return known
        free = self.stock.copy()
        for length, count in used.items():
            free[length] -= count
        if pair := self._pair(gap, free):
            self.pairs[gap] = pair
            return pair
        for longest in np.flatnonzero(free[:gap] > 0)[::-1]:
            if 3 * longest < gap:
                break
            free[longest] -= 1
            pair = self._pair(gap - int(longest), free)
            free[longest] += 1
            if pair:
                self.triples[gap] = (int(longest), *pair)
                return self.triples[gap]
        return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows of (length, first, count, sequence, offset): pieces ``first`` to
    ``first + count - 1`` of that length go to ``count`` consecutive sequences
    from ``sequence`` on, at ``offset``.
    """
    stock = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        stock[length] = count
    given = np.zeros_like(stock)
    complements = Complements(stock)
    places, sequence, longest = [], 0, capacity
    while True:
        while longest and not stock[longest]:
            longest -= 1
        if not longest:
            return np.array(places, np.int64).reshape(-1, 5)
        used, inside, gap = Counter([longest]), [longest], capacity - longest
        while gap:
            fill = complements.exact(gap, used)
            if fill is None:
                fitting = np.flatnonzero(stock[:gap] > 0)
                fitting = next((int(n) for n in fitting[::-1] if stock[n] > used[n]), 0)
                fill = (fitting,) if fitting else ()
            if not fill:
                break
            inside += fill
            used.update(fill)
            gap -= sum(fill)
        times = min(int(stock[n]) // k for n, k in used.items())
        offset = 0
        for length in inside:
            places.append((length, given[length], times, sequence, offset))
            given[length] += times
            stock[length] -= times
            offset += length
        sequence += times


def cut_into_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: ids of the text, then the end-of-text id.

    ``vocabulary`` is a tokenizer file that drops white space and letter case,
    readable on every node. ``task`` and ``place`` number pieces of equal length.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_cache(vocabulary, keeps_spaces=False)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, int(seen[length])))
                    seen[length] += 1
            columns = [list(c) for c in zip(*rows)] or [[]] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Null and empty texts are pieces of one token. Only ``doc_id`` and ``text`` are
    read; rows with equal or null ids are packed one by one. Sequences are filled
    from offset 0 without gaps.
    """
    pieces = stored(cut_into_pieces(documents, vocabulary, capacity), "token-pieces")
    by_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, (length << 48) + number, "right") - 1
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")},
                "sequence_id": plan[at, 3] + number - plan[at, 1], "offset": plan[at, 4]})

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = (pieces.join(by_task.select("task", "length", earlier.alias("before")), ["task", "length"])
                .withColumn("number", F.col("before") + F.col("place")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number") \
        .mapInArrow(place, SLOT_SCHEMA)
