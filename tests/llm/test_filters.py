"""Quality rules and learned filters: brute-force counts and held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_texts import odd_rows, prose

from probewatch.llm import additive_model, line_labels, toxicity
from probewatch.llm.queries import toxicity_model
from probewatch.llm.samples import id_remainder, labelled_sample
from probewatch.llm.tables import read


def base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = set()
    for i in range(len(words) - 4):
        if windows[tuple(words[i:i + 5])] > 1:
            again.update(range(i, i + 5))
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: bad ones shout and use symbols, toxic ones hold an insult stem."""
    rng, documents, labels = random.Random(2), [], []
    for i in range(900):
        lines = [prose(10_000 + 10 * i + k, 20) + "." for k in range(6)]
        bad, toxic = i % 5 == 0, i % 4 == 1
        if bad:
            lines[1:5] = [line.upper().replace(" ", "$$ ") for line in lines[1:5]]
        if toxic:
            at = rng.randrange(6)
            lines[at] = f"you zworm{prose(i, 1)[:3]} {lines[at]} zworm{prose(i + 1, 1)[:2]}"
        documents.append((i, "\n".join(lines)))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(documents, "doc_id long, text string").repartition(3).checkpoint(),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_counts_match_brute_force(spark, odd_documents, no_documents, tiny_tables):
    field = line_labels.LineField(np.zeros(line_labels.LINE_FEATURES), np.zeros((2, 2)))
    stored = spark.read.parquet(f"{tiny_tables}/documents.parquet")
    for documents in (odd_documents, stored):
        want = Counter((r.doc_id, *base_counts(r.text)) for r in documents.collect())
        found = line_labels.quality_rules(documents, field).collect()
        assert Counter(tuple(r[:6]) for r in found) == want
        for r in found:
            assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert line_labels.quality_rules(no_documents, field).count() == 0


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(1)
    field = line_labels.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = np.array([4, 0, 1, 6])
    features = rng.normal(size=(11, 3))
    found, at = field.decode(features, lengths), 0
    for n in lengths:
        def score(path):
            return (sum(features[at + i] @ field.weights for i in range(n) if path >> i & 1)
                    + sum(field.moves[path >> i & 1, path >> i + 1 & 1] for i in range(n - 1)))
        best = max(range(1 << n), key=score)
        assert found[at:at + n].tolist() == [best >> i & 1 for i in range(n)]
        at += n


def test_line_rules_keep_good_documents(labelled):
    documents, labels = labelled
    field = line_labels.fit_line_field(documents, labels.where("doc_id % 2 = 0"))
    kept = {r.doc_id: r.kept for r in line_labels.quality_rules(documents, field).collect()}
    assert np.mean([kept[i] == (i % 5 != 0) for i in kept if i % 2]) > 0.97


def test_toxicity_generalises_and_points_at_sentences(labelled, odd_documents, no_documents):
    documents, labels = labelled
    model = toxicity.fit_toxicity(documents, labels.where("doc_id % 3 != 0"))
    held_out = toxicity.score_toxicity(documents.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 1) for r in held_out]) > 0.95
    found = toxicity.toxic_sentences(documents, model).collect()
    assert found and np.mean(["zworm" in r.sentence for r in found]) > 0.95
    assert toxicity.score_toxicity(odd_documents, model).count() == len(odd_rows())
    kept = toxicity.drop_toxic(odd_documents, model)
    assert kept.columns == odd_documents.columns and kept.count() == len(odd_rows())
    assert toxicity.score_toxicity(no_documents, model).count() == 0


def test_length_alone_is_not_toxic(spark, labelled):
    # Made-up texts of 10,000 sentences; one holds a single sentence with the made-up insult.
    documents, labels = labelled
    model = toxicity.fit_toxicity(documents, labels)
    lines = [prose(100_000 + i, 8) + "." for i in range(10_000)]
    insult = "you zwormabc and zwormde."
    texts = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines[:5000], insult, *lines[5000:]]))],
                                  "doc_id long, text string")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(texts, model).collect()}
    assert [scores[i].n_sentences for i in (1, 2)] == [10_000, 10_001]
    assert [scores[i].predicted for i in (1, 2)] == [0, 1]
    assert [r.doc_id for r in toxicity.drop_toxic(texts, model).collect()] == [1]


def test_joined_clean_documents_stay_clean(spark, data_root):
    """Stored texts labelled clean, joined to 10,000 and more than 100,000 sentences."""
    documents, labels = (read(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    model = toxicity_model(spark, documents, f"{data_root}/sf0.1")
    labelled = documents.join(labels, "doc_id")
    held_out = id_remainder("doc_id", 3) == 1
    clean = [r.text for r in labelled.where("toxic = 0").where(held_out).orderBy("doc_id").select("text").collect() if r.text]
    judged = toxicity.score_toxicity(labelled.where("toxic = 1").where(held_out), model)
    assert judged.agg({"predicted": "avg"}).first()[0] >= 0.77
    insult = toxicity.toxic_sentences(labelled.where("toxic = 1"), model, 0.99).orderBy("score", ascending=False).first().sentence
    short = "\n".join(clean[:len(clean) // 4])
    long = "\n".join(clean * 3)
    texts = [short, long, f"{short}\n{insult}.\n{short}", f"{long}\n{insult}."]
    scores = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    found = {r.doc_id: r for r in scores.collect()}
    assert found[0].n_sentences > 10_000 and found[1].n_sentences > 100_000
    assert [found[i].predicted for i in range(4)] == [0, 0, 1, 1]


def test_quality_generalises(labelled, odd_documents, no_documents):
    documents, labels = labelled
    model = additive_model.fit_quality(documents, labels.where("doc_id % 3 != 0"))
    held_out = additive_model.score_quality(documents.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 5 != 0) for r in held_out]) > 0.97
    assert additive_model.score_quality(odd_documents, model).count() == len(odd_rows())
    assert additive_model.drop_poor(odd_documents, model).columns == odd_documents.columns
    assert additive_model.score_quality(no_documents, model).count() == 0


def test_pairs_of_features_are_learned():
    rng = np.random.default_rng(4)
    features = rng.random((4000, 3))
    label = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = additive_model.AdditiveModel.fit(features[:3000], label[:3000])
    assert np.mean((model.predict(features[3000:]) > 0.5) == label[3000:]) > 0.93


def test_models_without_examples_of_both_classes(labelled, no_documents, spark):
    documents, labels = labelled
    for few in (labels.where("false"), labels.where("quality = 1 and toxic = 0")):
        model = toxicity.fit_toxicity(documents, few)
        assert {r.predicted for r in toxicity.score_toxicity(documents, model).collect()} == {0}
        assert additive_model.drop_poor(documents, additive_model.fit_quality(documents, few)).count() == 900
        field = line_labels.fit_line_field(documents, few)
        assert line_labels.quality_rules(documents, field).where("kept").count() > 700
    assert labelled_sample(documents, labels, "toxic", 100).count() == 100
