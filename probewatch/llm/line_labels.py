"""Quality rules: a linear-chain conditional random field marks every line of a
text as content or boilerplate, and the share of content decides what is kept.

The field has two states. A line's evidence is a weighted sum of simple features
(symbols, capitals, repetition, length); transition weights express that
boilerplate comes in blocks. Labels exist for documents only, so the field is
fitted to lines that inherit their document's label: features that good and bad
documents share get weights near zero, and what remains marks the bad lines.
All texts of a block advance through their lines together, one line per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from probewatch.llm.samples import labelled_sample
from probewatch.llm.textarrays import TextBlock, UPPER, Words, text_blocks
from probewatch.llm.textstats import (CHARACTERS, DIGITS, LETTERS, SHOUTS, SPACES, STOPS, SYMBOLS,
                                      range_counts, repeats)

CONTENT, BOILERPLATE = 0, 1
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
MAX_TRAINING_DOCUMENTS = 4000

SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, n_lines long, n_content_lines long,
    content_share double"""


@dataclass
class Steps:
    """Walks sequences of different lengths in step; the longest come first."""

    order: np.ndarray
    begins: np.ndarray
    active: np.ndarray  # how many sequences reach each step

    @classmethod
    def of(cls, lengths: np.ndarray) -> Steps:
        order = np.argsort(-lengths, kind="stable")
        longest = int(lengths.max()) if len(lengths) else 0
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order] if len(lengths) else lengths
        return cls(order, begins, active)

    def rows(self, step: int) -> np.ndarray:
        return self.begins[:self.active[step]] + step


@dataclass
class LineField:
    """Weights of the field: features of a boilerplate line, and of state changes."""

    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), 2))
        out[:, BOILERPLATE] = features @ self.weights
        return out

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most probable states of every sequence (Viterbi)."""
        steps, evidence = Steps.of(lengths), self.evidence(features)
        came_from = np.zeros(evidence.shape, np.int8)
        best = np.zeros((len(lengths), 2))
        for t, n in enumerate(steps.active):
            rows = steps.rows(t)
            if t:
                paths = best[:n, :, None] + self.moves
                came_from[rows] = paths.argmax(1)
                best[:n] = paths.max(1)
            best[:n] += evidence[rows]
        states = np.zeros(len(features), np.int8)
        now = best.argmax(1)
        for t in range(len(steps.active) - 1, -1, -1):
            rows, n = steps.rows(t), steps.active[t]
            states[rows] = now[:n]
            now[:n] = came_from[rows, now[:n]]
        return states

    def gradient(self, features: np.ndarray, lengths: np.ndarray, states: np.ndarray,
                 ) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood of ``states`` (forward-backward)."""
        steps, evidence = Steps.of(lengths), self.evidence(features)
        ahead = np.zeros(evidence.shape)
        behind = np.zeros(evidence.shape)
        for t, n in enumerate(steps.active):
            rows = steps.rows(t)
            ahead[rows] = evidence[rows]
            if t:
                ahead[rows] += np.logaddexp.reduce(ahead[rows - 1][:, :, None] + self.moves, axis=1)
        for t in range(len(steps.active) - 1, 0, -1):
            rows = steps.rows(t)
            after = (evidence[rows] + behind[rows])[:, None, :] + self.moves
            behind[rows - 1] = np.logaddexp.reduce(after, axis=2)
        joint = ahead + behind
        total = np.logaddexp.reduce(joint, axis=1)
        chance = np.exp(joint[:, BOILERPLATE] - total)
        inner = np.ones(len(features), bool)
        inner[np.concatenate([[0], np.cumsum(lengths)[:-1]])[lengths > 0]] = False
        here = np.flatnonzero(inner)
        pair = (ahead[here - 1][:, :, None] + self.moves
                + (evidence[here] + behind[here])[:, None, :] - total[here][:, None, None])
        seen = np.zeros((2, 2))
        np.add.at(seen, (states[here - 1], states[here]), 1)
        return features.T @ (states - chance), seen - np.exp(pair).sum(0)


LINE_FEATURES = 10


def line_features(block: TextBlock, words: Words, found) -> np.ndarray:
    """One row of ``LINE_FEATURES`` numbers between 0 and 1 for each line with a word."""
    begins, ends = found.line_begins, found.line_ends
    count = np.searchsorted(words.begins, ends) - np.searchsorted(words.begins, begins)
    size = np.maximum(ends - begins - range_counts(block, SPACES, begins, ends), 1)
    letters = np.maximum(range_counts(block, LETTERS, begins, ends), 1)
    sums = np.concatenate([[0], np.cumsum(found.word_repeated)])
    repeated = (sums[np.searchsorted(words.begins, ends)]
                - sums[np.searchsorted(words.begins, begins)]) / count
    symbols = range_counts(block, SYMBOLS, begins, ends) / count
    return np.column_stack([
        np.ones(len(begins)),
        np.minimum(symbols, 1),
        symbols > 0.5,
        range_counts(block, UPPER, begins, ends) / letters > 0.5,
        np.minimum(range_counts(block, SHOUTS, begins, ends) / count, 1),
        range_counts(block, DIGITS, begins, ends) / size > 0.3,
        found.line_repeated,
        repeated,
        range_counts(block, STOPS, begins, ends) == 0,
        count < 3,
    ]).astype(float)


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, block in text_blocks(batch.column("text")):
            words = Words(block)
            found = repeats(block, words)
            rows = line_features(block, words, found)
            cuts = np.searchsorted(found.line_text, np.arange(block.size + 1))
            parts = [rows[a:b].astype("<f4").tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.record_batch({"label": pa.array(labels[first:first + block.size], pa.int32()),
                                   "features": pa.array(parts, pa.binary())})


def fit_line_field(documents: DataFrame, labels: DataFrame,
                   max_documents: int = MAX_TRAINING_DOCUMENTS, rounds: int = 150) -> LineField:
    """Fit the field to the lines of at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Without any bad or
    any good document there is nothing to tell apart, and every line is content.
    """
    sample = labelled_sample(documents, labels, "quality", max_documents)
    rows = sample.mapInArrow(_training_lines, "label int, features binary").toArrow().to_pydict()
    # Tasks finish in any order; sorting makes the fit repeatable.
    pairs = sorted((b, a) for a, b in zip(rows["label"], rows["features"]) if b)
    field = LineField(np.zeros(LINE_FEATURES), np.zeros((2, 2)))
    good = np.array([label for _, label in pairs], int)
    if len(set(good)) < 2:
        field.weights[0] = -1.0
        return field
    texts = [np.frombuffer(b, "<f4").reshape(-1, LINE_FEATURES) for b, _ in pairs]
    features = np.concatenate(texts).astype(float)
    lengths = np.array([len(t) for t in texts])
    states = np.repeat(1 - good, lengths)
    speed_w, speed_m = np.full(LINE_FEATURES, 1e-9), np.full((2, 2), 1e-9)
    for _ in range(rounds):  # gradient ascent with a step of its own for each weight
        by_weight, by_move = field.gradient(features, lengths, states)
        by_weight, by_move = by_weight - field.weights, by_move - field.moves
        speed_w += by_weight ** 2
        speed_m += by_move ** 2
        field.weights += 0.5 * by_weight / np.sqrt(speed_w)
        field.moves += 0.5 * by_move / np.sqrt(speed_m)
    return field


def quality_rules(documents: DataFrame, field: LineField,
                  min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Counts, line labels and the decision for every document.

    A document fails the base rules with fewer than ten words, or with more than
    a fifth of its words in repeated five-word windows. Of the others, those are
    kept whose content lines hold at least ``min_content_share`` of the words.
    Null and empty texts have no words and fail. Only ``doc_id`` and ``text`` are
    read; rows with equal or null ids are judged one by one.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                words = Words(block)
                found = repeats(block, words)
                n = words.counts
                lines = np.bincount(found.line_text, minlength=block.size)
                states = field.decode(line_features(block, words, found), lines)
                content = states == CONTENT
                in_line = (np.searchsorted(words.begins, found.line_ends)
                           - np.searchsorted(words.begins, found.line_begins))
                share = np.bincount(found.line_text, in_line * content,
                                    minlength=block.size) / np.maximum(n, 1)
                failed = (n < MIN_WORDS) | (100 * found.repeat_words > MAX_REPEATED_PERCENT * n)
                data = block.bytes
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, block.size),
                    "n_words": n,
                    "word_chars": block.per_text(CHARACTERS[data] & ~SPACES[data]),
                    "n_symbols": block.per_text(SYMBOLS[data]),
                    "n_dup_lines": found.dup_lines,
                    "n_repeat_words": found.repeat_words,
                    "base_failed": failed,
                    "kept": ~failed & (share >= min_content_share),
                    "n_lines": lines,
                    "n_content_lines": np.bincount(found.line_text[content], minlength=block.size),
                    "content_share": share,
                })

    return documents.select("doc_id", "text").mapInArrow(judge, SCHEMA)
