"""Public tokenizers with a memory of the words that they have already encoded.

Most words of a corpus repeat, so encoding each distinct word once is several
times faster than encoding texts. Texts are only cut where the tokenizer itself
always starts anew, which makes the result equal to encoding the whole text;
texts in which such places are in doubt are given to the tokenizer whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa

from probewatch.llm.textarrays import LOWER_TABLE, SPACES, TextBlock, byte_table, text_blocks

MAX_REMEMBERED = 700_000

# Control characters that Python counts as white space and tokenizers do not, and
# the first bytes of combining accents (U+0300 to U+037F), which may merge with
# an ASCII letter in one letter case but not in the other.
_DOUBTFUL = np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xCC, 0xCD])

_LETTERS = byte_table("abcdefghijklmnopqrstuvwxyz")
_MARKS = byte_table("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def default_vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _white_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes at which a white-space character begins, and at which one ends."""
    begins = SPACES[data] | ((data >= 0x1C) & (data <= 0x1F))
    ends = begins.copy()
    two = (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
    begins[:-1] |= two
    ends[1:] |= two
    if len(data) > 2:
        three = (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3) & np.isin(data[1:-1], [0x80, 0x81, 0x9A])
        begins[:-2] |= three
        ends[2:] |= three
    return begins, ends


class WordCache:
    """A tokenizer file plus the encodings of words seen so far.

    ``keeps_spaces`` tells byte-level vocabularies, in which a space belongs to
    the word after it, from those that drop white space and letter case. The latter also
    start anew at a mark after a letter, so a word is encoded once for all marks after it.
    """

    def __init__(self, vocabulary: str, keeps_spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_spaces = keeps_spaces
        self.known: dict[str | bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [x.ids for x in found]
        data = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [data[a:b] for a, b in pairwise(accumulate((4 * len(x) for x in ids), initial=0))]

    def _whole(self, block: TextBlock) -> np.ndarray:
        """Texts that must not be cut."""
        data = block.bytes
        if not len(data):
            return np.zeros(block.size, bool)
        if not self.keeps_spaces:
            return block.per_text(_DOUBTFUL[data]) > 0
        # A space amid white space may belong to the run before it or start a word.
        begins, ends = _white_edges(data)
        doubt = data == 0x20
        doubt[1:] &= ends[:-1]
        follows = np.append(begins[1:], True)
        last = block.starts[1:][np.diff(block.starts) > 0] - 1
        follows[last] = True
        return block.per_text(doubt & follows) > 0

    def _words(self, block: TextBlock, strings: list[str]) -> Iterator[list[str] | list[bytes]]:
        """The words of each text, as bytes where letter case is dropped."""
        if self.keeps_spaces:
            for text in strings:
                first, *rest = text.split(" ")
                yield [first, *(" " + word for word in rest)]
            return
        data = LOWER_TABLE[block.bytes]
        cuts = np.flatnonzero(_LETTERS[data[:-1]] & _MARKS[data[1:]]) + 1
        starts = (block.starts + np.searchsorted(cuts, block.starts)).tolist()
        spaced = np.insert(data, cuts, 0x20).tobytes()
        for begin, end in pairwise(starts):
            yield spaced[begin:end].split()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; null counts as empty."""
        out: list[bytes] = []
        for first, block in text_blocks(texts):
            strings = [t or "" for t in texts.slice(first, block.size).to_pylist()]
            whole = self._whole(block)
            for i, text in enumerate(strings):
                whole[i] |= not self.keeps_spaces and "<|" in text
            words = [[] if w else ws for ws, w in zip(self._words(block, strings), whole)]
            if len(self.known) > MAX_REMEMBERED:
                self.known.clear()
            new = [w for w in set().union(*words) if w not in self.known]
            self.known.update(zip(new, self._ids([w if self.keeps_spaces else w.decode() for w in new])))
            known = self.known.__getitem__
            out += [self._ids([t])[0] if w else b"".join(map(known, ws))
                    for t, w, ws in zip(strings, whole, words)]
        return out


@lru_cache(maxsize=2)
def word_cache(vocabulary: str, keeps_spaces: bool) -> WordCache:
    """The worker's cache for one vocabulary file; it outlives single tasks."""
    return WordCache(vocabulary, keeps_spaces)
