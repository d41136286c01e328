"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and some pairs of features have
a table over both their bins. Boosting visits the tables in turn and adds a
shallow tree, fitted to the remaining error, to each. A document's score is the
sum of one entry per table, so scoring is a handful of array look-ups, and the
tables can be read as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.llm.samples import labelled_sample
from probewatch.llm.textarrays import text_blocks
from probewatch.llm.textstats import TEXT_FEATURES, text_features

MAX_TRAINING_DOCUMENTS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.15
THRESHOLD = 0.3

SCHEMA = "doc_id long, score double, predicted int"


def _leaf(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull / (weight + 1.0)


def _best_cut(pull: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Where splitting a run of bins gains most; bins below the cut go left."""
    left, left_w = np.cumsum(pull)[:-1], np.cumsum(weight)[:-1]
    gain = left * _leaf(left, left_w) + (pull.sum() - left) * _leaf(pull.sum() - left,
                                                                    weight.sum() - left_w)
    if not len(gain):
        return 0.0, 0
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _shallow_tree(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Table of a tree with up to four leaves over one feature's bins."""
    _, middle = _best_cut(pull, weight)
    out = np.zeros(len(pull))
    for part in (slice(0, middle), slice(middle, None)):
        p, w = pull[part], weight[part]
        if not len(p):
            continue
        _, cut = _best_cut(p, w)
        out[part] = np.where(np.arange(len(p)) < cut, _leaf(p[:cut].sum(), w[:cut].sum()),
                             _leaf(p[cut:].sum(), w[cut:].sum()))
    return out


def _crossed_tree(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Table of a tree that splits one feature, then the other on either side."""
    best = None
    for turned in (False, True):
        p, w = (pull.T, weight.T) if turned else (pull, weight)
        for cut in range(1, len(p)):
            halves = [(p[:cut].sum(0), w[:cut].sum(0)), (p[cut:].sum(0), w[cut:].sum(0))]
            cuts = [_best_cut(*half) for half in halves]
            gain = sum(g for g, _ in cuts)
            if best is None or gain > best[0]:
                table = np.vstack([
                    np.tile(np.where(np.arange(p.shape[1]) < at, _leaf(hp[:at].sum(), hw[:at].sum()),
                                     _leaf(hp[at:].sum(), hw[at:].sum())), (rows, 1))
                    for (hp, hw), (_, at), rows in zip(halves, cuts, (cut, len(p) - cut))])
                best = gain, table.T if turned else table
    return best[1]


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature and one per chosen pair of features."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, features: np.ndarray, label: np.ndarray, rounds: int = ROUNDS,
            n_pairs: int = PAIRS) -> AdditiveModel:
        """Boost the feature tables first, then tables of the pairs that still explain most."""
        cuts = lambda x, n: np.unique(np.quantile(x, np.arange(1, n) / n)) if len(x) else x
        columns = list(features.T)
        rate = np.clip(label.mean(), 1e-3, 1 - 1e-3) if len(label) else 0.5
        model = cls([cuts(x, BINS) for x in columns], [cuts(x, PAIR_BINS) for x in columns],
                    float(np.log(rate / (1 - rate))), [])
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        if len(label) == 0 or label.min() == label.max():
            return model
        bins = [np.searchsorted(e, x, "right") for e, x in zip(model.edges, columns)]
        score = np.full(len(label), model.base)

        def error() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-score))
            return label - chance, chance * (1 - chance)

        for _ in range(rounds):
            for table, at in zip(model.tables, bins):
                pull, weight = error()
                step = RATE * _shallow_tree(np.bincount(at, pull, len(table)),
                                            np.bincount(at, weight, len(table)))
                table += step
                score += step[at]

        coarse = [np.searchsorted(e, x, "right") for e, x in zip(model.coarse, columns)]

        def crossed(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
            shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
            at = coarse[i] * shape[1] + coarse[j]
            pull, weight = error()
            return (np.bincount(at, pull, shape[0] * shape[1]).reshape(shape),
                    np.bincount(at, weight, shape[0] * shape[1]).reshape(shape))

        def gain(pair: tuple[int, int]) -> float:
            pull, weight = crossed(*pair)
            return float((pull * _leaf(pull, weight)).sum())

        useful = [p for p in combinations(range(len(columns)), 2)
                  if len(model.coarse[p[0]]) and len(model.coarse[p[1]])]
        for pair in sorted(useful, key=gain, reverse=True)[:n_pairs]:
            model.pairs[pair] = np.zeros([len(model.coarse[k]) + 1 for k in pair])
        for _ in range(rounds // 4):
            for (i, j), table in model.pairs.items():
                step = RATE * _crossed_tree(*crossed(i, j))
                table += step
                score += step[coarse[i], coarse[j]]
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        score = np.full(len(features), self.base)
        for edges, table, x in zip(self.edges, self.tables, features.T):
            score += table[np.searchsorted(edges, x, "right")]
        for (i, j), table in self.pairs.items():
            score += table[np.searchsorted(self.coarse[i], features[:, i], "right"),
                           np.searchsorted(self.coarse[j], features[:, j], "right")]
        return 1 / (1 + np.exp(-score))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, block in text_blocks(batch.column("text")):
            rows = text_features(block)
            yield pa.record_batch({"label": pa.array(labels[first:first + block.size], pa.int32()),
                                   "features": pa.array([r.tobytes() for r in rows], pa.binary())})


def fit_quality(documents: DataFrame, labels: DataFrame,
                max_documents: int = MAX_TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fit the model to at most ``max_documents`` documents labelled in ``quality``.

    The driver receives one row of numbers per sampled document. Without
    examples of both classes every document scores the same.
    """
    sample = labelled_sample(documents, labels, "quality", max_documents)
    rows = sample.mapInArrow(_training_rows, "label int, features binary").toArrow()
    pairs = sorted(zip(rows.column("features").to_pylist(), rows.column("label").to_pylist()))
    features = np.array([np.frombuffer(f) for f, _ in pairs]).reshape(-1, len(TEXT_FEATURES))
    label = np.array([y for _, y in pairs], float)
    return AdditiveModel.fit(features, label)


def score_quality(documents: DataFrame, model: AdditiveModel,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Probability that each document is of good quality.

    Null and empty texts are scored as texts without words. Only ``doc_id`` and
    ``text`` are read; every row gets a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                chance = model.predict(text_features(block))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, block.size),
                    "score": chance,
                    "predicted": (chance >= threshold).astype(np.int32)})

    return documents.select("doc_id", "text").mapInArrow(score, SCHEMA)


def drop_poor(documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score less than ``threshold``; texts do not move."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(model.predict(text_features(block))
                                                       for _, block in text_blocks(texts))]))

    return documents.where(score("text") >= threshold)
