"""Token jobs against the tokenizer libraries on whole texts."""

from __future__ import annotations

import base64
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from odd_texts import odd_rows
from tokenizers import Tokenizer

from probewatch.llm import bpe_tree, packing, queries, sharding, token_counts, training_order
from probewatch.llm.word_cache import WordCache

TEXTS = [text or "" for _, text, *_ in odd_rows()]


def random_texts() -> list[str]:
    """Texts of awkward pieces: all kinds of white space, accents, marks, special strings."""
    rng = random.Random(5)
    pieces = [" ", "  ", "   ", "\n", "\t ", "\r\n", "\x1c", " ", " ", "́", "don't", "'re",
              "I'LL", "Été", "straße", "H̱", "123", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "日本語", "🙂", "a"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000)]


def test_remembered_words_give_the_library_ids(vocabularies):
    for name, keeps_spaces in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        cache = WordCache(f"{vocabularies}/{name}", keeps_spaces)
        library = Tokenizer.from_file(f"{vocabularies}/{name}")
        texts = TEXTS + random_texts()
        want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
        got = cache.encode(pa.array(texts))
        assert [t for t, a, b in zip(texts, got, want) if a != b] == []


def test_a_word_is_encoded_once_for_all_marks_after_it(vocabularies):
    cache = WordCache(f"{vocabularies}/word_bpe_49k.json", keeps_spaces=False)
    cache.encode(pa.array(["Maker, maker! maker)", "maker's maker..."]))
    assert [word for word in cache.known if b"maker" in word] == [b"maker"]


def test_tree_gives_the_ids_of_the_whole_text(vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    whole = tiktoken.Encoding("whole", pat_str=bpe_tree.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    codec = bpe_tree.TreeCodec(path)
    for text in TEXTS + random_texts():
        ids = whole.encode_ordinary(text)
        for leaf in (3, 17, 8192):
            if len(text) < 2000 or leaf > 100:
                assert codec.encode(text, leaf) == ids, (leaf, text)
                assert codec.decode(ids, leaf) == text.encode()


def test_encoded_documents_decode_again(odd_documents, no_documents, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.tiktoken"
    back = bpe_tree.decode_documents(bpe_tree.encode_documents(odd_documents, path), path)
    assert sorted(r.text for r in back.collect()) == sorted(TEXTS)
    assert bpe_tree.round_trip(no_documents, path).count() == 0


def test_counts_come_from_the_cache_the_second_time(spark, odd_documents, no_documents, vocabularies):
    path, cache = f"{vocabularies}/byte_bpe_50k.json", tempfile.mkdtemp(prefix="token-cache-")
    library = Tokenizer.from_file(path)
    want = sorted((len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for t in TEXTS)
    stored = f"{cache}/version={token_counts.vocabulary_version(path)}"
    for _ in range(2):
        found = token_counts.count_tokens(odd_documents, path, cache).collect()
        assert sorted((r.n_bytes, r.n_tokens) for r in found) == want
        assert all(r.over_limit == (r.n_tokens > 1024) for r in found)
        assert spark.read.parquet(stored).count() == len(set(TEXTS))
    assert token_counts.count_tokens(no_documents, path, cache).count() == 0


def test_packed_pieces_hold_every_token_once(odd_documents, no_documents, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    found = packing.pack_documents(odd_documents, path).collect()
    want = []
    for text in TEXTS:
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4")
        want += [(at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
                 for at in range(0, len(ids), 4096)]
    assert sorted((r.start, r.length, r.ids_crc32) for r in found) == sorted(want)
    filled = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(row.sequence_id, 0) == row.offset
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 4096
    assert packing.pack_documents(no_documents, path).count() == 0


def test_plan_fills_sequences():
    rng = random.Random(3)
    lengths = [min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.plan_sequences(counts)
    placed = {}
    for length, first, count, _, _ in sorted(plan.tolist()):
        assert placed.get(length, 0) == first
        placed[length] = first + count
    assert placed == counts
    used = (plan[:, 3] + plan[:, 2]).max()
    assert used <= -(-sum(lengths) // 4096) * 1.01 + 1


def test_shards_keep_their_limit(spark, odd_documents, no_documents):
    documents = spark.range(5000).selectExpr("id as doc_id", "repeat('x', int(id % 100)) as text", "'own' as hash")
    shards = sharding.assign_shards(documents, limit=10_000)
    assert shards.columns == ["doc_id", "text", "hash", "shard", "shard_bytes", "shard_rows"]
    sums = shards.groupBy("shard", "shard_bytes", "shard_rows").agg({"*": "count", "text": "count"}).collect()
    assert sum(r.shard_rows for r in sums) == 5000 and all(r.shard_bytes <= 10_000 for r in sums)
    names = sorted(r.shard[1:] for r in sums)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies in another
    odd = sharding.assign_shards(odd_documents, limit=100)
    assert odd.count() == len(TEXTS)
    assert all(r.shard_bytes <= 100 or r.shard_rows == 1 for r in odd.collect())
    assert sharding.assign_shards(no_documents).count() == 0
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    sharding.write_shards(odd_documents, path, limit=100)
    assert spark.read.parquet(path).count() == len(TEXTS)


def test_document_shards_are_written_and_read_back(spark, tiny_tables, no_documents):
    shards = queries.document_shards(spark, tiny_tables)
    assert all("/shard=b" in path for path in shards.inputFiles())
    documents = spark.read.parquet(f"{tiny_tables}/documents.parquet")
    written = shards.select("doc_id", "n_bytes").collect()
    assert sorted(written) == sorted(documents.selectExpr("doc_id", "octet_length(text)").collect())
    path = tempfile.mkdtemp(prefix="shards-") + "/none"
    sharding.write_shards(no_documents, path)
    assert sharding.read_shards(spark, path, no_documents.schema).count() == 0


def test_permutation_gives_each_number_one_slot():
    for size in (1, 2, 3, 17, 1000, 4097):
        slots = training_order.permute(np.arange(size), size, key=9)
        assert sorted(slots.tolist()) == list(range(size))
    assert (training_order.permute(np.arange(1000), 1000, 9) != training_order.permute(np.arange(1000), 1000, 8)).any()


def test_training_order_holds_all_tokens_and_resumes(spark, odd_documents, no_documents, vocabularies):
    path, out = f"{vocabularies}/byte_bpe_50k.tiktoken", tempfile.mkdtemp(prefix="order-")
    sequences = training_order.token_sequences(odd_documents, path, tokens=256)
    total = training_order.write_training_order(sequences, f"{out}/a", key=5, shard_rows=50)
    rows = training_order.read_training_order(spark, f"{out}/a", shard_rows=50).collect()
    assert sorted(r.slot for r in rows) == list(range(total))
    assert all(len(r.ids) == 512 and r.shard == r.slot // 50 for r in rows)
    library = Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    tokens = sum(len(library.encode(t, add_special_tokens=False).ids) + 1 for t in TEXTS)
    assert sum(r.n_tokens for r in rows) == tokens
    late = training_order.read_training_order(spark, f"{out}/a", from_slot=120, shard_rows=50)
    assert sorted(r.slot for r in late.collect()) == list(range(120, total))
    nothing = training_order.token_sequences(no_documents, path)
    assert training_order.write_training_order(nothing, f"{out}/b", key=5) == 0
    assert training_order.read_training_order(spark, f"{out}/b").count() == 0


def test_each_sequence_holds_its_documents_tokens(spark, odd_documents, vocabularies):
    library, end = Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json"), 50256
    library.encode_special_tokens = True
    texts = {i: library.encode(text or "", add_special_tokens=False).ids + [end]
             for i, text, *_ in odd_rows() if i not in (None, 8)}
    checked = 0
    sequences = training_order.token_sequences(odd_documents, f"{vocabularies}/byte_bpe_50k.tiktoken", tokens=64)
    for row in sequences.collect():
        ids = np.frombuffer(row.ids, "<u2").tolist()
        assert len(ids) == 64 and ids[row.n_tokens:] == [end] * (64 - row.n_tokens)
        if row.doc_id in texts:
            own = texts[row.doc_id][row.start:row.start + 64]
            assert own and ids[:len(own)] == own
            checked += 1
    assert checked > 100
