"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def sha256_in_order(rows: DataFrame, keys: list[str], order: str, text: str, separator: str) -> DataFrame:
    """``keys`` (long) and ``sha256`` of each key's texts, in the given order and joined.

    A digest is sequential by nature, so one task runs over all rows of a key; it
    holds one batch of them at a time, however many there are.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for *owner, piece in zip(*(batch.column(c).to_pylist() for c in [*keys, text])):
                if owner == key:
                    running.update(separator.encode())
                else:
                    if key is not None:
                        done.append([*key, running.hexdigest()])
                    key, running = owner, hashlib.sha256()
                running.update(piece.encode())
            yield table(done)
        if key is not None:
            yield table([[*key, running.hexdigest()]])

    def table(done: list[list]) -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * (len(keys) + 1)
        types = [pa.int64()] * len(keys) + [pa.string()]
        return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names=[*keys, "sha256"])

    schema = ", ".join(f"{key} long" for key in keys) + ", sha256 string"
    return (rows.select(*keys, order, text).repartition(*keys).sortWithinPartitions(*keys, order)
            .mapInArrow(digest, schema))
