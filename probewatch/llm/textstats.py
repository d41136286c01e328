"""Counts that describe texts and their lines: repetition, symbols, letter case, shape."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from probewatch.llm.textarrays import (SPACES, UPPER, WINDOW, TextBlock, Words, byte_table,
                                       sort_within)

SYMBOLS = byte_table("#*$%&|<>")
DIGITS = byte_table("0123456789")
SHOUTS = byte_table("!?")
STOPS = byte_table(".,;:")
LETTERS = UPPER | byte_table("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC0)
CHARACTERS = (np.arange(256) & 0xC0) != 0x80
NEWLINE = 10


@dataclass
class Repeats:
    """Repetition inside each text of a block."""

    line_text: np.ndarray       # text of each line that has a word
    line_begins: np.ndarray
    line_ends: np.ndarray
    line_repeated: np.ndarray   # equal to an earlier line of the text
    dup_lines: np.ndarray       # per text
    word_repeated: np.ndarray   # word lies in a five-word window found twice or more
    repeat_words: np.ndarray    # per text


def repeats(block: TextBlock, words: Words) -> Repeats:
    """Repeated lines and repeated five-word windows of every text."""
    begins, ends = block.runs(block.bytes != NEWLINE)
    filled = np.searchsorted(words.begins, ends) > np.searchsorted(words.begins, begins)
    begins, ends = begins[filled], ends[filled]
    text = np.searchsorted(block.starts, begins, "right") - 1
    order, again = sort_within(text, block.hash_ranges(begins, ends))
    line_repeated = np.zeros(len(begins), bool)
    line_repeated[order[again]] = True

    first, hashes = words.windows()
    order, again = sort_within(np.searchsorted(words.offsets, first, "right"), hashes)
    twice = again.copy()
    twice[:-1] |= again[1:]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    found = first[order[twice]]
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW, -1)
    word_repeated = np.cumsum(cover[:-1]) > 0
    sums = np.concatenate([[0], np.cumsum(word_repeated)])
    return Repeats(text, begins, ends, line_repeated,
                   np.bincount(text[line_repeated], minlength=block.size),
                   word_repeated, sums[words.offsets[1:]] - sums[words.offsets[:-1]])


def range_counts(block: TextBlock, table: np.ndarray, begins: np.ndarray,
                 ends: np.ndarray) -> np.ndarray:
    """How many bytes of each range the table marks."""
    sums = np.zeros(len(block.bytes) + 1, np.int64)
    np.cumsum(table[block.bytes], out=sums[1:])
    return sums[ends] - sums[begins]


TEXT_FEATURES = ["words", "word_length", "symbols", "capitals", "digits", "shouts", "stops",
                 "no_letters", "repeat_lines", "repeat_words", "distinct_words", "words_per_line",
                 "accents"]


def text_features(block: TextBlock) -> np.ndarray:
    """One row of ``TEXT_FEATURES`` per text; a text without words gets zeros."""
    words = Words(block)
    found = repeats(block, words)
    count = np.maximum(words.counts, 1)
    size = np.maximum(block.per_text(~SPACES[block.bytes]), 1)
    letters = np.maximum(block.per_text(LETTERS[block.bytes]), 1)
    bare = range_counts(block, LETTERS, words.begins, words.ends) == 0
    text = np.repeat(np.arange(block.size), words.counts)
    _, again = sort_within(text, words.hashes)
    lines = np.bincount(found.line_text, minlength=block.size)
    return np.column_stack([
        np.log1p(words.counts),
        size / count,
        block.per_text(SYMBOLS[block.bytes]) / count,
        block.per_text(UPPER[block.bytes]) / letters,
        block.per_text(DIGITS[block.bytes]) / size,
        block.per_text(SHOUTS[block.bytes]) / count,
        block.per_text(STOPS[block.bytes]) / count,
        np.bincount(text[bare], minlength=block.size) / count,
        found.dup_lines / np.maximum(lines, 1),
        found.repeat_words / count,
        1 - np.bincount(text[again], minlength=block.size) / count,
        np.log1p(count / np.maximum(lines, 1)),
        block.per_text(block.bytes >= 0xC0) / letters,
    ]) * (words.counts > 0)[:, None]
