"""Exact de-duplication by merging sorted runs of digests in a tree.

Every partition sorts its rows by digest into a run that names, for each
distinct text, the row to keep and the number of copies. Runs then meet in
rounds: in each round up to ``FAN_IN`` neighbouring runs merge, and every
merging task takes one slice of the digests. A round keeps one row per text and
group of runs, so a text with very many copies never adds more rows to a task
than there are runs in its group, and slices get narrower as groups get wider,
so tasks stay as small as the first runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.llm.tables import stored

FAN_IN_BITS = 4
FAN_IN = 1 << FAN_IN_BITS
RUN_SCHEMA = "run int, digest binary, n_bytes long, keep_id long, keep_row long, copies long"


def _merge(batches: Iterator[pa.RecordBatch], run: int | None = None) -> Iterator[pa.RecordBatch]:
    """Collapse rows of equal texts, which arrive next to each other, to one row.

    Texts are equal if the whole digest and the length agree. Of equal texts the
    first row is the one to keep: rows are sorted by falling ``keep_id``.
    """
    names = [f.split()[0] for f in RUN_SCHEMA.split(", ")]
    types = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    last = None
    for batch in batches:
        out = []
        for row in zip(*(batch.column(name).to_pylist() for name in names)):
            if last is not None and last[:3] == list(row[:3]):
                last[5] += row[5]
            else:
                if last is not None:
                    out.append(last)
                last = list(row)
        yield _rows(out, names, types, run)
    if last is not None:
        yield _rows([last], names, types, run)


def _rows(rows: list[list], names: list[str], types: list[pa.DataType],
          run: int | None) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows)] or [[] for _ in names]
    if run is not None:
        columns[0] = [run] * len(rows)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _first_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(batches, TaskContext.get().partitionId())


def find_copies(documents: DataFrame) -> DataFrame:
    """For every row: which row of its equal texts stays, and how many there are.

    Returns ``doc_id``, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when identical
    byte for byte; null counts as empty. Rows that repeat an id are rows of their
    own, and only one of them is kept; a null id loses against any other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
                                   F.octet_length(text).cast("long").alias("n_bytes"),
                                   F.monotonically_increasing_id().alias("row")), "text-digests")
    order = ["run", "digest", "n_bytes", F.desc_nulls_last("keep_id"), "keep_row"]
    runs = (rows.select(F.lit(0).alias("run"), "digest", "n_bytes", F.col("doc_id").alias("keep_id"),
                        F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies"))
            .sortWithinPartitions(*order).mapInArrow(_first_run, RUN_SCHEMA))
    left, bits = rows.rdd.getNumPartitions(), 0
    while left > 1:
        left, bits = -(-left // FAN_IN), min(bits + FAN_IN_BITS, 24)
        # As many slices of the digests as runs have gone into the group.
        slice_of = F.conv(F.substring(F.hex("digest"), 1, 6), 16, 10).cast("int")
        runs = (runs.withColumn("run", F.shiftright("run", FAN_IN_BITS))
                .repartition("run", F.shiftright(slice_of, 24 - bits))
                .sortWithinPartitions(*order).mapInArrow(_merge, RUN_SCHEMA))
    return (rows.join(runs.drop("run"), ["digest", "n_bytes"])
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text, the one with the largest id."""
    found = find_copies(documents).where("kept").select("keep_id", "text_sha256")
    rows = documents.select(F.struct("*").alias("document"), "doc_id",
                            F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    same = rows["doc_id"].eqNullSafe(found["keep_id"]) & (rows["digest"] == found["text_sha256"])
    return (rows.join(found, same, "left_semi").dropDuplicates(["doc_id", "digest"])
            .select("document.*"))
