"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A block holds about a megabyte of text. Its bytes lie in one array, and words,
lines and five-word windows are index ranges into it, so hashing and counting
run as a few array passes instead of Python loops over words. Separators are
ASCII characters, which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WINDOW = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    def run(base: np.uint64) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(_BASE), run(_INVERSE)


def byte_table(characters: str) -> np.ndarray:
    """Boolean table over byte values, true for the given ASCII characters."""
    table = np.zeros(256, bool)
    table[np.frombuffer(characters.encode("ascii"), np.uint8)] = True
    return table


SPACES = byte_table(" \t\n\v\f\r")
UPPER = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER_TABLE = np.where(UPPER, np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class TextBlock:
    """Some consecutive texts of a batch.

    ``bytes`` are all their UTF-8 bytes; text ``i`` is ``bytes[starts[i]:starts[i + 1]]``.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.bytes = data
        self.starts = starts
        self.size = len(starts) - 1

    def hash_sums(self, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
        """Running sums from which ``hash_ranges`` reads the hash of any byte range."""
        powers, _ = _powers(1 << max(20, int(len(self.bytes)).bit_length()))
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(values[self.bytes] * powers[:len(self.bytes)], out=sums[1:])
        return sums

    def hash_ranges(self, begins: np.ndarray, ends: np.ndarray,
                    sums: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte ranges; equal ranges get equal hashes."""
        if sums is None:
            sums = self.hash_sums()
        _, inverses = _powers(1 << max(20, int(len(self.bytes)).bit_length()))
        return mix((sums[ends] - sums[begins]) * inverses[begins])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begins and ends of the runs of true values, never crossing two texts."""
        padded = np.zeros(len(inside) + 2, bool)
        padded[1:-1] = inside
        begin = padded[1:-1] & ~padded[:-2]
        end = padded[1:-1] & ~padded[2:]
        edges = self.starts[:-1][np.diff(self.starts) > 0]
        begin[edges] = inside[edges]
        inner = edges[edges > 0] - 1
        end[inner] = inside[inner]
        return np.flatnonzero(begin), np.flatnonzero(end) + 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of true bytes in each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


class Words:
    """The words of a block: maximal runs of characters that are no separator.

    ``offsets[i]:offsets[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, block: TextBlock, separators: np.ndarray = SPACES, lower: bool = False):
        self.block = block
        self.begins, self.ends = block.runs(~separators[block.bytes])
        self._sums = block.hash_sums(_BYTE_VALUES[LOWER_TABLE] if lower else _BYTE_VALUES)
        self.hashes = block.hash_ranges(self.begins, self.ends, self._sums)
        self.offsets = np.searchsorted(self.begins, block.starts)
        self.counts = np.diff(self.offsets)

    def starts_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Words longer than ``size`` bytes, and hashes of their first ``size`` bytes."""
        long = np.flatnonzero(self.ends - self.begins > size)
        begins = self.begins[long]
        return long, mix(self.block.hash_ranges(begins, begins + size, self._sums) + np.uint64(size))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of five words within one text."""
        n = len(self.hashes) - WINDOW + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            total += self.hashes[k:k + n] * _STEPS[k]
        last = np.repeat(self.offsets[1:], self.counts)[:n]
        first = np.flatnonzero(np.arange(n) + WINDOW <= last)
        return first, mix(total[first])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a column of texts (null counts as empty) into blocks of whole texts.

    Yields the index of each block's first text and the block. A text longer
    than ``block_bytes`` makes a block of its own.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, TextBlock(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def sort_within(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by group, then value, and which sorted entries repeat the one before."""
    order = np.lexsort((values, groups))
    g, v = groups[order], values[order]
    repeats = np.zeros(len(order), bool)
    repeats[1:] = (g[1:] == g[:-1]) & (v[1:] == v[:-1])
    return order, repeats
