"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from odd_texts import odd_rows, prose

from probewatch.llm.exact_copies import drop_copies, find_copies
from probewatch.llm.similar_texts import drop_similar, most_shared, shingle_sets, similar_texts, sketches


def shingles(text: str | None) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def components(rows: list[tuple]) -> dict:
    """Smallest reachable id of every id, from all pairs."""
    label = {i: i for i, *_ in rows if i is not None}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= 75 * len(a | b):
            i, j = sorted((root(i), root(j)))
            label[j] = i
    return {i: root(i) for i in label}


def edited(text: str, edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{seed}x{at}"
    return " ".join(words)


def test_exact_copies_keep_the_largest_id(spark, odd_documents, no_documents):
    found = find_copies(odd_documents).collect()
    groups = defaultdict(list)
    for i, text, *_ in odd_rows():
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(i)
    assert len(found) == len(odd_rows())
    for row in found:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(row.kept for row in found) == len(groups)
    kept = drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(groups)
    assert find_copies(no_documents).count() == drop_copies(no_documents).count() == 0


def test_copies_over_many_partitions(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "string(if(id % 3 = 0, 0, id % 700)) as text")
    found = find_copies(rows.repartition(40)).groupBy("kept").count().collect()
    assert {r.kept: r["count"] for r in found} == {True: 700, False: 2300}


def test_near_duplicates_match_brute_force(spark, odd_documents, no_documents):
    rows = [(i, t) for i, t, *_ in odd_rows()]
    # Groups of near copies of different sizes, from barely to heavily edited,
    # and unrelated texts that share a long passage.
    for group, size in enumerate((2, 12, 60)):
        base = prose(100 + group, 150)
        rows += [(1000 * (group + 1) + k, edited(base, k % 14, k + 1)) for k in range(size)]
    passage = prose(7, 60)
    rows += [(9000 + k, f"{prose(500 + k, 40)} {passage} {prose(900 + k, 30)}") for k in range(50)]
    rows += [(9500 + k, edited(passage, k % 3, k + 1)) for k in range(12)]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = components(rows)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == want | {None: None}
    sizes = sorted((r.doc_id or 0, r.n_shingles) for r in found)
    assert sizes == sorted((i or 0, len(shingles(t))) for i, t in rows)

    assert similar_texts(no_documents).count() == 0
    kept = drop_similar(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i) == [1, 2, 3, 4, 6, 8, 8, 8, 10, 11] and ids.count(None) == 2


def test_stored_documents_match_brute_force(spark, tiny_tables):
    documents = spark.read.parquet(f"{tiny_tables}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = {r.doc_id: r.component_id for r in similar_texts(documents).collect()}
    assert found == components(rows)


def test_sketches_bound_what_two_texts_share():
    words = [f"w{i}" for i in range(1200)]
    for n_a, n_b, n_both in [(400, 400, 200), (400, 400, 390), (900, 300, 300), (300, 900, 10), (3, 3, 3), (6, 0, 0)]:
        texts = [" ".join(words[:n_a]), " ".join(words[n_a - n_both:n_a - n_both + n_b])]
        _, text, hashes, sizes = next(shingle_sets(pa.array(texts)))
        a, b = sketches(text, hashes, sizes).to_pylist()
        shared = len(set(hashes[text == 0].tolist()) & set(hashes[text == 1].tolist()))
        bound = most_shared(sizes[0], a, sizes[1], b)
        assert shared <= bound == most_shared(sizes[1], b, sizes[0], a)
        if n_both == 200:  # half in common: told apart without the texts
            assert 175 * bound < 75 * sizes.sum()
