"""Byte-level BPE encoding and decoding as a tree of joins.

A long text is halved until the parts are short, the parts are encoded, and
neighbours are joined. A join cannot simply put two encodings next to each
other, because a word may lie across the border. It re-encodes a window around
the border and keeps everything outside it.

The window grows until both its ends lie between a character that is no white
space and a plain space or line break. The split pattern matches white space at
the start of a match only, so a match always ends there and never looks further
back: tokens outside such a window are the same whatever is inside it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1 << 13
WINDOW = 64
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

_BORDER = re.compile(r"(?<=\S)[ \t-\r]")
T = TypeVar("T")


def tree_reduce(leaves: list[T], join: Callable[[T, T], T]) -> T:
    """Join neighbours pairwise, level by level, until one value is left."""
    while len(leaves) > 1:
        joined = [join(a, b) for a, b in zip(leaves[::2], leaves[1::2])]
        leaves = joined + leaves[len(joined) * 2:]
    return leaves[0]


class TreeCodec:
    """Encodes and decodes with a file of token ranks."""

    def __init__(self, ranks_file: str):
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})

    def encode(self, text: str, leaf: int = LEAF) -> list[int]:
        """Token ids, as if the whole text had been encoded at once."""
        if len(text) <= leaf:
            return self.leaf.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle], leaf),
                          self.encode(text[middle:], leaf))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        begin, end = self._begin(text, middle), self._end(text, middle)
        # Either side of the border was encoded from or up to a safe place, so the
        # window's part of it has exactly the tokens that it has alone.
        stale_left = len(self.encode_part(text[begin:middle]))
        stale_right = len(self.encode_part(text[middle:end]))
        return (left[:len(left) - stale_left] + self.encode_part(text[begin:end])
                + right[stale_right:])

    def encode_part(self, text: str) -> list[int]:
        return self.leaf.encode_ordinary(text)

    def _begin(self, text: str, middle: int) -> int:
        """The last safe place before ``middle``, from ever larger windows."""
        size = WINDOW
        while size < middle:
            found = [m.start() for m in _BORDER.finditer(text, middle - size, middle)]
            if found:
                return found[-1]
            size *= 2
        return max((m.start() for m in _BORDER.finditer(text, 0, middle)), default=0)

    def _end(self, text: str, middle: int) -> int:
        """The first safe place after ``middle``; the text's end is one."""
        found = _BORDER.search(text, middle + 1)
        return found.start() if found else len(text)

    def decode(self, ids: list[int], leaf: int = LEAF) -> bytes:
        """Bytes of the ids, joined up the tree."""
        parts = [self.leaf.decode_bytes(ids[at:at + leaf]) for at in range(0, len(ids), leaf)]
        return tree_reduce(parts, bytes.__add__) if parts else b""


@lru_cache(maxsize=1)
def tree_codec(ranks_file: str) -> TreeCodec:
    """The worker's codec; reading the ranks takes longer than many texts."""
    return TreeCodec(ranks_file)


def encode_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every text.

    ``ranks_file`` must be readable on every node. Null texts count as empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(ranks_file)
        for batch in batches:
            ids = [np.array(codec.encode(text or ""), "<u4").tobytes()
                   for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows made by ``encode_documents``.

    Bytes that are no valid UTF-8, as a cut sequence may end in, become U+FFFD.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(ranks_file)
        for batch in batches:
            texts = [codec.decode(np.frombuffer(ids or b"", "<u4").tolist()).decode(errors="replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Number of tokens of every text, digest of its ids and digest of the ids decoded.

    The last equals the text's own digest. Encoding and decoding share a task, so
    the ids themselves are never written. Null texts count as empty.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(ranks_file)
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids))
                digests.append(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "n_tokens": pa.array(counts, pa.int64()),
                                   "ids_sha256": pa.array(digests, pa.string()),
                                   "decoded_sha256": pa.array(decoded, pa.string())})

    return documents.select("doc_id", "text").mapInArrow(check, SCHEMA)
