"""Training order on disk: every token sequence at a random but reproducible place.

A keyed permutation of 0 to n - 1 gives each sequence its slot, so no shuffle
list is drawn or stored, and the same key gives the same order again. The
permutation is a Feistel network over the next even number of bits; numbers
that land outside the range are permuted again until they fall inside.

Shards hold ``SHARD_ROWS`` consecutive slots and all records have the same
size, so a training run reads shards one after the other and resumes at any
slot by skipping whole shards and rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.llm.bpe_tree import tree_codec
from probewatch.llm.tables import stored
from probewatch.llm.textarrays import mix

SEQUENCE_TOKENS = 2048
SHARD_ROWS = 16_384  # 64 MiB of 16-bit ids
END_OF_TEXT = 50_256
FEISTEL_ROUNDS = 6
ORDER_SCHEMA = "doc_id long, start long, n_tokens int, ids binary, slot long, shard int"
SEQUENCE_SCHEMA = "task int, place long, doc_id long, start long, n_tokens int, ids binary"


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` (0 to ``size - 1``) under the permutation that ``key`` picks."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64)
               + np.uint64(key * 0x9E3779B97F4A7C15 % (1 << 64)))
    slots = numbers.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        slots[outside] = (left << half) | right
        outside = slots >= size
    return slots.astype(np.int64)


def token_sequences(documents: DataFrame, ranks_file: str,
                    tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``tokens`` 16-bit ids: documents one after the other, cut at equal steps.

    An end-of-text id follows every document. ``doc_id`` and ``start`` say which
    token of which document comes first. The last sequence of a partition is filled
    up with end-of-text ids; ``n_tokens`` counts the others. Null texts count as empty.
    Special tokens spelled out in a text are ordinary text. ``ranks_file`` must be
    readable on every node and have fewer than 65,536 ids.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(ranks_file)
        task, place = TaskContext.get().partitionId(), 0
        open_ids, first = np.empty(0, "<u2"), (None, 0)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = np.array([*codec.encode(text or ""), END_OF_TEXT], "<u2")
                if not len(open_ids):
                    first = doc_id, 0
                before = len(open_ids)
                open_ids = np.concatenate([open_ids, ids]) if before else ids
                at = 0
                while len(open_ids) - at >= tokens:
                    rows.append((task, place, *first, tokens, open_ids[at:at + tokens].tobytes()))
                    at, place = at + tokens, place + 1
                    first = doc_id, at - before
                open_ids = open_ids[at:]
            yield _sequence_rows(rows)
        if len(open_ids):
            full = np.full(tokens, END_OF_TEXT, "<u2")
            full[:len(open_ids)] = open_ids
            yield _sequence_rows([(task, place, *first, len(open_ids), full.tobytes())])

    return documents.select("doc_id", "text").mapInArrow(cut, SEQUENCE_SCHEMA)


def _sequence_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows)] or [[]] * 6
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                           names=["task", "place", "doc_id", "start", "n_tokens", "ids"])


def write_training_order(sequences: DataFrame, path: str, key: int,
                         shard_rows: int = SHARD_ROWS) -> int:
    """Write ``sequences`` in the order that ``key`` picks; returns how many there are.

    ``path`` must not exist. Each shard is one folder ``shard=...`` with one file,
    sorted by ``slot``. The sequences are stored first, because their number
    must be known before any of them has a slot.
    """
    spark = sequences.sparkSession
    sequences = stored(sequences, "sequences")
    per_task = sorted((r.task, r.n) for r in sequences.groupBy("task").agg(F.count("*").alias("n")).collect())
    tasks = np.array([task for task, _ in per_task], np.int64)
    before = np.concatenate([[0], np.cumsum([n for _, n in per_task])]).astype(np.int64)
    total = int(before[-1])

    @F.pandas_udf("long")
    def slot(task, place):
        import pandas as pd
        numbers = before[np.searchsorted(tasks, task.to_numpy())] + place.to_numpy()
        return pd.Series(permute(numbers, total, key))

    shards = max(1, -(-total // shard_rows))
    (sequences.withColumn("slot", slot("task", "place"))
     .withColumn("shard", F.expr(f"slot div {shard_rows}").cast("int")).drop("task", "place")
     .repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    return total


def read_training_order(spark: SparkSession, path: str, from_slot: int = 0,
                        shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The sequences from ``from_slot`` on; earlier shards are not opened."""
    return (spark.read.schema(ORDER_SCHEMA).parquet(path)
            .where((F.col("shard") >= from_slot // shard_rows) & (F.col("slot") >= from_slot)))
