"""The corpus pipeline as a whole, and which labels its models may see."""

from __future__ import annotations

import tempfile
import zlib

import corpus_pipeline
from odd_texts import odd_rows, prose

from probewatch.llm import queries
from probewatch.llm.tables import read

LABELS = "doc_id long, quality int, toxic int"


def stored_tables(spark, documents, labels) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_odd_rows_pass_all_stages(spark, odd_documents):
    folder = stored_tables(spark, odd_documents, [])
    docs = read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == odd_documents.columns, name
    kept = {(r.doc_id, r.text) for r in docs.collect()}
    # Of equal texts the largest id stays, then the smallest of near copies; texts without words all stay but copies.
    assert (9, "a b c d e f") in kept and (10, "x" * 50_000) in kept
    assert len([i for i, _ in kept if i in (6, 7)]) == 1 and len([i for i, _ in kept if i in (4, 5)]) == 1
    assert len(kept) < len(odd_rows())
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {i for i, _ in kept}


def test_no_documents_give_no_sequences(spark, no_documents):
    assert corpus_pipeline.run(spark, stored_tables(spark, no_documents, [(1, 1, 0)])).count() == 0


def test_held_out_labels_change_no_score(spark):
    texts = [(i, prose(i, 30) + (" you zwormabc." if i % 4 == 0 else ".")) for i in range(200)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    for job, n, held in ((queries.toxicity_scores, 3, 1), (queries.quality_scores, 5, 0)):
        def left_out(i):
            return zlib.crc32(str(i).encode()) % n == held
        labels = [(i, int(i % 4 == 0), int(i % 4 == 0)) for i, _ in texts]
        turned = [(i, 1 - q if left_out(i) else q, 1 - t if left_out(i) else t) for i, q, t in labels]
        found = [{r.doc_id: (r.held_out, r.score) for r in job(spark, stored_tables(spark, documents, rows)).collect()}
                 for rows in (labels, turned)]
        assert found[0] == found[1]
        assert {i: h for i, (h, _) in found[0].items()} == {i: left_out(i) for i, _ in texts}
