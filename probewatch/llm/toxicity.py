"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

Each sentence gets the probability that it is toxic from the words and word stems in it, and a
document is toxic if at least one sentence is: ``1 - prod(1 - p)`` (noisy-or).
Fitting that to document labels finds the offending sentences by itself.

A sentence without any telling word still has a small probability, which covers toxic
training documents that no word explains. When documents are scored, each sentence counts
only as far as it exceeds that background. Now and then an ordinary sentence has words that
are slightly suspicious. How much of this a clean text gathers per sentence is measured on
held-back training texts and taken off, so that length alone makes no text toxic. Sentences
that are clearly toxic always count in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.llm.samples import labelled_sample
from probewatch.llm.tables import stored
from probewatch.llm.textarrays import TextBlock, Words, byte_table, sort_within, text_blocks
from probewatch.llm.textstats import LETTERS

MAX_TRAINING_DOCUMENTS = 12_000
MAX_PARTS = 4096
MIN_SURPRISE = 4.0
STEM_BYTES = range(4, 11)
THRESHOLD = 0.7
# Log-odds from which a sentence is clearly toxic, and how many times the faint suspicion
# of clean texts is taken off.
CLEAR = 2.0
FAINT_MARGIN = 2.0

# Continuation bytes belong to the letter they complete.
NO_LETTERS = ~(LETTERS | (np.arange(256) >= 0x80))
SENTENCE_ENDS = byte_table(".!?\n")

SCORE_SCHEMA = "doc_id long, score double, predicted int, n_sentences long, n_toxic_sentences long"
SENTENCE_SCHEMA = "doc_id long, start long, length long, score double, sentence string"


def _sentences(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text of each sentence with a word, its first word, and the sentence of each word.

    Sentences end at ``.``, ``!``, ``?`` or a line break, and with the text.
    """
    ends = np.flatnonzero(SENTENCE_ENDS[block.bytes])
    text = np.repeat(np.arange(block.size), words.counts)
    part = np.searchsorted(ends, words.begins)
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(new)
    return text[first], first, np.cumsum(new) - 1


def _parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every word and every start of a word, as word number and hash.

    Starts let the model learn a stem once for all its endings.
    """
    owners, hashes = [np.arange(len(words.hashes))], [words.hashes]
    for size in STEM_BYTES:
        owner, stem = words.starts_hashes(size)
        owners.append(owner)
        hashes.append(stem)
    return np.concatenate(owners), np.concatenate(hashes)


@dataclass
class ToxicityModel:
    """Weights of words and stems (by hash, sorted), the bias of a sentence, and what each
    sentence of a clean text may add without being clearly toxic."""

    parts: np.ndarray
    weights: np.ndarray
    bias: float
    faint: float = 0.0

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where known parts occur: word number and part number."""
        if not len(self.parts):
            return np.empty(0, int), np.empty(0, int)
        owner, hashes = _parts(words)
        at = np.minimum(np.searchsorted(self.parts, hashes), len(self.parts) - 1)
        known = self.parts[at] == hashes
        return owner[known], at[known]

    def sentence_scores(self, words: Words, sentence: np.ndarray, count: int) -> np.ndarray:
        """Log-odds of each sentence; a repeated word counts each time."""
        word, part = self.find(words)
        return self.bias + np.bincount(sentence[word], self.weights[part], minlength=count)

    def document_scores(self, text: np.ndarray, z: np.ndarray, count: int) -> np.ndarray:
        """Probability that each text is toxic, from the texts and log-odds of the sentences."""
        excess = np.maximum(_softplus(z) - _softplus(self.bias), 0)
        clear = np.bincount(text, np.where(z >= CLEAR, excess, 0), minlength=count)
        faint = np.bincount(text, np.where(z < CLEAR, excess, 0) - self.faint, minlength=count)
        return -np.expm1(-(clear + np.maximum(faint, 0)))


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray,
              tolerance: float = 1e-7, memory: int = 10) -> np.ndarray:
    """L-BFGS from ``x`` until a step lowers the loss by less than ``tolerance`` of it.

    ``loss`` returns its value, which must not be negative, and its gradient.
    """
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    gain = np.inf
    while gain > tolerance * value:
        step, shares = slope.copy(), []
        for moved, bent in reversed(past):
            shares.append(moved @ step / (moved @ bent))
            step -= shares[-1] * bent
        if past:
            step *= (past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1])
        else:
            step /= max(np.linalg.norm(slope), 1e-12)
        for (moved, bent), share in zip(past, reversed(shares)):
            step += (share - bent @ step / (moved @ bent)) * moved
        size = 1.0
        new_value, new_slope = loss(x - step)
        while new_value > value - 1e-4 * size * (slope @ step):
            size /= 2
            if size < 1e-9:
                return x
            new_value, new_slope = loss(x - size * step)
        moved, bent = -size * step, new_slope - slope
        if moved @ bent > 1e-10:
            past = [*past, (moved, bent)][-memory:]
        gain = value - new_value
        x, value, slope = x + moved, new_value, new_slope
    return x


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many other texts each part occurs."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for first, block in text_blocks(batch.column("text")):
            words = Words(block, NO_LETTERS, lower=True)
            owner, hashes = _parts(words)
            text = np.repeat(np.arange(block.size), words.counts)[owner]
            order, again = sort_within(text, hashes)
            once = order[~again]
            part, at = np.unique(hashes[once], return_inverse=True)
            toxic = np.bincount(at, labels[first + text[once]], minlength=len(part))
            yield pa.record_batch({"part": part.view(np.int64), "toxic": toxic.astype(np.int64),
                                   "texts": np.bincount(at, minlength=len(part))})


def _telling_parts(sample: DataFrame, share: float, max_parts: int) -> np.ndarray:
    """The parts whose presence differs most from chance between the classes."""
    expected = F.col("texts") * share
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1)
    rows = (sample.mapInArrow(_count_parts, "part long, toxic long, texts long")
            .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
            .withColumn("surprise", surprise).where(F.col("surprise") >= MIN_SURPRISE)
            .orderBy(F.desc("surprise"), "part").limit(max_parts).select("part").toArrow())
    return np.sort(rows.column("part").to_numpy().view(np.uint64))


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 max_documents: int = MAX_TRAINING_DOCUMENTS,
                 max_parts: int = MAX_PARTS) -> ToxicityModel:
    """Fit the weights to at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Equal texts count once. At most
    ``max_parts`` words and stems get weights: those whose presence differs most
    between the classes, by at least ``MIN_SURPRISE`` standard deviations from
    chance. Without examples of both classes every document scores 0.
    """
    sample = stored(labelled_sample(documents, labels, "toxic", max_documents)
                    .dropDuplicates(["text"]), "toxicity-sample")
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0, 1):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0 if share else -5.0)
    model = ToxicityModel(_telling_parts(sample, share, max_parts), np.empty(0), -4.0)

    def find_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: the number of sentences, and which known part is in which of them."""
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                words = Words(block, NO_LETTERS, lower=True)
                text, _, sentence = _sentences(block, words)
                word, part = model.find(words)
                order = np.argsort(word, kind="stable")
                starts = np.searchsorted(text, np.arange(block.size + 1))
                cuts = np.searchsorted(word[order], words.offsets)
                inside = sentence[word[order]] if len(order) else order
                yield pa.record_batch({
                    "label": batch.column("label").slice(first, block.size),
                    "sentences": np.diff(starts),
                    "part": pa.array([part[order[a:b]].astype("<i4").tobytes()
                                      for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    "sentence": pa.array([(inside[a:b] - s).astype("<i4").tobytes()
                                          for a, b, s in zip(cuts, cuts[1:], starts)], pa.binary())})

    found = sample.mapInArrow(find_parts, "label int, sentences long, part binary, sentence binary")
    rows = found.orderBy("sentences", "part", "sentence", "label").toArrow()
    toxic = rows.column("label").to_numpy() == 1
    sizes = rows.column("sentences").to_numpy()
    base = np.cumsum(sizes) - sizes
    part = np.frombuffer(b"".join(rows.column("part").to_pylist()), "<i4").astype(int)
    inside = [np.frombuffer(s, "<i4") for s in rows.column("sentence").to_pylist()]
    sentence = np.concatenate([s + b for s, b in zip(inside, base)]).astype(int)
    text_of = np.repeat(np.arange(len(sizes)), sizes)

    def log_odds(weights_and_bias: np.ndarray) -> np.ndarray:
        return weights_and_bias[-1] + np.bincount(sentence, weights_and_bias[:-1][part], minlength=len(text_of))

    def loss(weights_and_bias: np.ndarray, used: np.ndarray) -> tuple[float, np.ndarray]:
        """Negative log-likelihood of the used labels with a penalty on large weights, and its gradient."""
        weights, z = weights_and_bias[:-1], log_odds(weights_and_bias)
        clean = -np.bincount(text_of, _softplus(z), minlength=len(sizes))  # log P(no toxic sentence)
        chance = np.maximum(-np.expm1(clean), 1e-12)
        pull = np.exp(-_softplus(-z)) * (used * np.where(toxic, np.exp(clean) / chance, -1.0))[text_of]
        by_part = np.bincount(part, pull[sentence], minlength=len(weights)) - 0.5 * weights
        return (0.25 * weights @ weights - used @ np.where(toxic, np.log(chance), clean),
                -np.append(by_part, pull.sum()))

    def fit(used: np.ndarray) -> np.ndarray:
        return _minimise(lambda x: loss(x, used), np.append(np.zeros(len(model.parts)), model.bias))

    # Each half of the texts is judged by weights fitted to the other.
    half, faint = np.arange(len(sizes)) % 2, []
    for used in (half == 0, half == 1):
        halved = fit(used.astype(float))
        z = log_odds(halved)[~(used | toxic)[text_of]]
        faint.append(np.maximum(_softplus(z[z < CLEAR]) - _softplus(halved[-1]), 0).sum())
    fitted = fit(np.ones(len(sizes)))
    per_sentence = sum(faint) / max(sizes[~toxic].sum(), 1)
    return ToxicityModel(model.parts, fitted[:-1], float(fitted[-1]), float(FAINT_MARGIN * per_sentence))


def _judge(model: ToxicityModel, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: probability of being toxic, number of sentences and of toxic sentences."""
    words = Words(block, NO_LETTERS, lower=True)
    text, _, sentence = _sentences(block, words)
    z = model.sentence_scores(words, sentence, len(text))
    return (model.document_scores(text, z, block.size), np.bincount(text, minlength=block.size),
            np.bincount(text[z > 0], minlength=block.size))


def score_toxicity(documents: DataFrame, model: ToxicityModel,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Probability that each document is toxic, and how many of its sentences are.

    Texts without words, null ones included, have no toxic sentence and score 0.
    Only ``doc_id`` and ``text`` are read; every row gets a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                chance, sentences, toxic = _judge(model, block)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, block.size),
                    "score": chance,
                    "predicted": (chance >= threshold).astype(np.int32),
                    "n_sentences": sentences,
                    "n_toxic_sentences": toxic})

    return documents.select("doc_id", "text").mapInArrow(score, SCORE_SCHEMA)


def drop_toxic(documents: DataFrame, model: ToxicityModel,
               threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more; texts do not move."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(_judge(model, block)[0]
                                                       for _, block in text_blocks(texts))]))

    return documents.where(score("text") < threshold)


def toxic_sentences(documents: DataFrame, model: ToxicityModel,
                    threshold: float = 0.5) -> DataFrame:
    """The sentences that score at least ``threshold``: byte range, score and text."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for offset, block in text_blocks(batch.column("text")):
                words = Words(block, NO_LETTERS, lower=True)
                text, first, sentence = _sentences(block, words)
                chance = np.exp(-_softplus(-model.sentence_scores(words, sentence, len(text))))
                last = np.append(first[1:], len(words.begins)) - 1
                hits = np.flatnonzero(chance >= threshold)
                begins, ends = words.begins[first[hits]], words.ends[last[hits]]
                yield pa.record_batch({
                    "doc_id": pa.array([ids[offset + t] for t in text[hits]], pa.int64()),
                    "start": begins - block.starts[text[hits]],
                    "length": ends - begins,
                    "score": chance[hits],
                    "sentence": pa.array([block.bytes[a:b].tobytes().decode()
                                          for a, b in zip(begins, ends)], pa.string())})

    return documents.select("doc_id", "text").mapInArrow(locate, SENTENCE_SCHEMA)
