"""Near-duplicate texts: an exact Jaccard join on sets of five-word shingles.

Two texts are linked if their sets share at least three quarters of their union.
The join finds every link's component without comparing all pairs:

1. Shingles that occur in many texts are *common*, all others *rare*. Sets are
   read in one order everywhere: rare shingles first, then common ones.
2. Linked texts share a shingle near the front of both. If the first one they
   share is rare, that single shingle is an index key for both. If it is common,
   so are all the others they share; then a longer prefix is used, which must
   hold many shared shingles, and the keys are pairs of common shingles. Pairs
   are formed within small groups of shingles, with one group fewer than there
   are shingles to share, so some group holds two of them.
3. Texts with a key in common form a list. How many shingles lie behind the key
   bounds what two texts can share, which rules most pairs out unseen.
4. In each list the text with the fewest rare shingles, most likely the original
   of the others, is the hub. Each text is compared with the hub it shares most
   keys with. That joins large groups of near copies without forming their pairs.
5. What is left is compared pair by pair: texts of different components that
   share enough keys and may still be linked. Every link is in some list, so none
   is lost. Two texts that were compared with one hub are bounded by how they differ
   from it: what either lost of the hub they cannot share, and what they gained they
   share only if both gained it. Small bitmaps of both differences tell most of that,
   so variants of one text that drifted apart are not compared with all others.
   A larger bitmap of each whole set then bounds what the remaining pairs share. Only
   texts of pairs that pass are sent to be compared, as texts are far larger.

Texts with equal sets are grouped by digest before all that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.llm.tables import stored
from probewatch.llm.textarrays import WINDOW, Words, mix, sort_within, text_blocks
from probewatch.operators.copresence import connected_components

# Linked: 100 * shared >= 75 * union.
THRESHOLD_PERCENT = 75
COMMON_TEXTS = 8
MAX_COMMON = 1 << 20
COUNT_CHUNK = 1 << 22
MAX_BROADCAST_IDS = 4_000_000
# Fronts are so much longer than one shared shingle needs. Linked texts then share
# SPARE + 1 keys, which texts that have only a passage in common seldom do.
SPARE = 3
SPARE_SIZE = 16
# Keys by which two texts find the first that they share; each list entry carries them.
FIRST_KEYS = 8

SET_SCHEMA = "doc_id long, n_shingles long, set_sum long, set_mix long, sketch binary, shingle long, texts long"
# ``about`` packs the set's size, the rest behind the key, the need and whether the key is
# made of common shingles, as these rows are the bulk of what is shuffled.
KEY_SCHEMA = "key long, doc_id long, about long"
SIZE, REST = "shiftright({}about, 32)", "((shiftright({}about, 4) & 268435455) - 8)"
NEED, COMMON = "(shiftright({}about, 1) & 7)", "({}about % 2 = 1)"

# The likely original of a list: the text with the fewest rare shingles before the key.
HUB = f"max_by(struct(doc_id, about), struct({REST} / {SIZE}, -doc_id))".replace("{}", "")


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, block by block, sorted by text and hash.

    Yields the first text's index, the shingles' texts (counted within the
    block), their hashes and the number of shingles of each text. A text of one
    to four words has one shingle, the whole sequence; one without words has none.
    """
    for first, block in text_blocks(texts):
        words = Words(block, lower=True)
        begins, hashes = words.windows()
        text = np.searchsorted(words.offsets, begins, "right") - 1
        short = np.flatnonzero((words.counts > 0) & (words.counts < WINDOW))
        whole = mix(words.counts[short].astype(np.uint64))
        for k in range(WINDOW - 1):
            longer = words.counts[short] > k
            whole[longer] = mix(whole[longer] + words.hashes[words.offsets[short[longer]] + k])
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
        order, again = sort_within(text, hashes)
        order = order[~again]
        yield first, text[order], hashes[order], np.bincount(text[order], minlength=block.size)


def _digests(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that tell sets apart, whatever the order of their shingles."""
    sums = []
    for salt in (0x51, 0xA7):
        running = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)))])
        ends = np.cumsum(sizes)
        sums.append((running[ends] - running[ends - sizes]).view(np.int64))
    return sums[0], sums[1]


def sketches(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bitmap of each set, with four to eight bits per shingle and a power of two in all."""
    bits = 1 << np.ceil(np.log2(4 * np.maximum(sizes, 2))).astype(np.int64)
    ends = np.cumsum(bits)
    marks = np.zeros(ends[-1] if len(ends) else 0, bool)
    marks[(ends - bits)[text] + (hashes & (bits - 1)[text].astype(np.uint64)).astype(np.int64)] = True
    offsets = np.concatenate([[0], ends >> 3]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(marks, bitorder="little"))])


def most_shared(size_a: int, sketch_a: bytes, size_b: int, sketch_b: bytes) -> int:
    """How many shingles two sets share at most: a bit that only one has stands for one that the other lacks."""
    n_bytes = min(len(sketch_a), len(sketch_b))
    a, b = (_folded(sketch, n_bytes) for sketch in (sketch_a, sketch_b))
    return min(size_a - (a & ~b).bit_count(), size_b - (b & ~a).bit_count())


def _folded(sketch: bytes, n_bytes: int) -> int:
    """The bitmap that the same set has in ``n_bytes``."""
    folded = 0
    for at in range(0, len(sketch), n_bytes):
        folded |= int.from_bytes(sketch[at:at + n_bytes], "little")
    return folded


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, and rows for shingles found in several texts of a chunk."""
    seen: list[np.ndarray] = []
    held, known = 0, set()

    def repeated() -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(seen), return_counts=True)
        often = counts > 1
        nothing = pa.nulls(int(often.sum()), pa.int64())
        return pa.record_batch([nothing] * 4 + [pa.nulls(len(nothing), pa.binary()),
                                                pa.array(shingles[often].view(np.int64)),
                                                pa.array(counts[often])], names=names)

    names = [column.split()[0] for column in SET_SCHEMA.split(", ")]
    for batch in batches:
        for first, text, hashes, sizes in shingle_sets(batch.column("text")):
            a, b = _digests(text, hashes, sizes)
            nothing = pa.nulls(len(sizes), pa.int64())
            yield pa.record_batch([batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes),
                                   pa.array(a), pa.array(b), sketches(text, hashes, sizes), nothing, nothing],
                                  names=names)
            new = _first_of_equals(a, b, known)
            seen.append(hashes[new[text]])
            held += len(seen[-1])
            if held >= COUNT_CHUNK:
                yield repeated()
                seen, held = [], 0
    if seen:
        yield repeated()


def _first_of_equals(a: np.ndarray, b: np.ndarray, known: set) -> np.ndarray:
    """Marks the texts whose set has not come up in this task before."""
    new = np.zeros(len(a), bool)
    for i, pair in enumerate(zip(a.tolist(), b.tolist())):
        if pair not in known:
            known.add(pair)
            new[i] = True
    return new


def _required(sizes: np.ndarray) -> np.ndarray:
    """Shingles that a set of this size shares with any linked one, at the least."""
    return (THRESHOLD_PERCENT * sizes + 99) // 100


def _index_keys(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, common: np.ndarray,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of a block's sets: text, key, rest, whether it is a pair; and each text's need.

    The rest is how many shared shingles can lie behind the key, less ``SPARE``; for
    pairs these are all common ones, as no rare one is shared. The need is how many
    keys a linked text has in common: one if there are common shingles in front,
    else ``SPARE`` more, and 0 for sets too small to tell.
    """
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        often = common[at] == hashes
        order = np.lexsort((often, text))
        text, hashes, often = text[order], hashes[order], often[order]
    else:
        often = np.zeros(len(hashes), bool)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    large = sizes >= SPARE_SIZE
    front = place <= (sizes - _required(sizes) + SPARE * large)[text]
    single = front & ~often
    texts, keys, rest = [text[single]], [hashes[single]], [(sizes[text] - place)[single]]
    n_common = np.bincount(text[often], minlength=len(sizes))

    # Texts with a common shingle in front, once for each size class of the larger set.
    open_text = np.zeros(len(sizes), bool)
    open_text[text[front & often]] = True
    need = np.where(open_text, 1, SPARE + 1) * large
    level = np.frexp(sizes.astype(float))[1]  # 2 ** (level - 1) <= size < 2 ** level
    for step in (0, 1):
        ready = open_text & (sizes > 1)
        if step:
            ready &= 100 * sizes // THRESHOLD_PERCENT >= 1 << level
        groups = np.maximum(1, (1 << (level + step)) >> 3)
        chosen = np.flatnonzero(often & ready[text]
                                & (place < (sizes - _required(sizes) + groups + 1)[text]))
        t, h = text[chosen], hashes[chosen]
        group = (h >> np.uint64(24)) % groups[t].astype(np.uint64)
        order = np.lexsort((h, group, t))
        t, h, group = t[order], h[order], group[order]
        gap = 1
        while gap < len(t):
            pair = np.flatnonzero((t[gap:] == t[:-gap]) & (group[gap:] == group[:-gap]))
            if not len(pair):
                break
            texts.append(t[pair])
            rest.append(n_common[t[pair]] - SPARE)
            keys.append(mix(mix(h[pair]) + h[pair + gap] + (level[t[pair]] + step).astype(np.uint64)))
            gap += 1
    pairs = np.ones(sum(map(len, keys)), bool)
    pairs[:len(keys[0])] = False
    return np.concatenate(texts), np.concatenate(keys), np.concatenate(rest), pairs, need


def _shared_keys(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """Every index key that more than one text may have, with the text's size and rest.

    Lists of single shingles come with their hub, which costs no further shuffle here.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(common)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set = set()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, text, hashes, sizes in shingle_sets(batch.column("text")):
                new = _first_of_equals(*_digests(text, hashes, sizes), known)
                here = new[text]
                owner, keys, rest, pair, need = _index_keys(text[here], hashes[here], sizes * new, frequent.value)
                about = sizes[owner] << 32 | (rest + 8) << 4 | need[owner] << 1 | pair
                yield pa.record_batch({"key": keys.view(np.int64), "doc_id": ids[first + owner],
                                       "about": about.astype(np.int64)})

    keys = documents.select("doc_id", "text").mapInArrow(index, KEY_SCHEMA)
    # Lists of rare shingles are short, so one task can count each. Keys made of common
    # ones may belong to very many texts; they stay, and the id spreads them.
    common = COMMON.format("")
    spread = f"if({common}, doc_id, null)"
    in_list = f"over (partition by key, {spread})"
    # Dealt out before the window, or the hub's structs would be shuffled with every row.
    return (keys.repartition("key", F.expr(spread)).selectExpr("*", f"count(1) {in_list} as n", f"{HUB} {in_list} as hub")
            .where(f"n > 1 or {common}")
            .selectExpr("key", "doc_id", "about", f"if({common}, null, hub.doc_id) as hub_id",
                        f"if({common}, null, hub.about) as hub_about"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, behind their length in bytes; null counts as empty."""
    for batch in batches:
        texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
        packed = [len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True) for text in texts]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "packed": pa.array(packed, pa.binary())})


def _unpack(packed: pa.Array) -> pa.Array:
    return pa.array([pa.decompress(text[8:], int.from_bytes(text[:8], "little"), "zstd", asbytes=True).decode()
                     for text in packed.to_pylist()], pa.large_string())


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of the sets' intersection and union.

    ``gained`` and ``lost`` are bitmaps of the shingles that only a and only b has.
    The pairs are stored first: if they turn out small, Spark sends them to the
    texts instead of shuffling the texts.
    """
    pairs = stored(pairs.select("a", "b"), "pairs")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, hashes, sizes = [], [], []
                for side in ("text_a", "text_b"):
                    sizes.append(0)
                    for first, text, found, _ in shingle_sets(_unpack(part.column(side))):
                        rows.append(first + text)
                        hashes.append(found)
                        sizes[-1] += len(found)
                row, found = np.concatenate(rows), np.concatenate(hashes)
                order, both = sort_within(row, found)
                shared = np.bincount(row[order[both]], minlength=part.num_rows)
                alone = ~both
                alone[:-1] &= ~both[1:]
                alone = np.sort(order[alone])
                bits = np.uint64(1) << (found[alone] >> np.uint64(58))
                only = np.zeros((2, part.num_rows), np.uint64)
                np.bitwise_or.at(only, ((alone >= sizes[0]).astype(int), row[alone]), bits)
                yield pa.record_batch({"a": part.column("a"), "b": part.column("b"), "shared": shared,
                                       "joined": np.bincount(row, minlength=part.num_rows) - shared,
                                       "size_a": np.bincount(row[:sizes[0]], minlength=part.num_rows),
                                       "gained": only[0].view(np.int64), "lost": only[1].view(np.int64)})

    left = texts.select(F.col("doc_id").alias("a"), F.col("packed").alias("text_a"))
    right = (texts.select(F.col("doc_id").alias("b"), F.col("packed").alias("text_b"))
             .join(pairs.select("b"), "b", "left_semi"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(measure, "a long, b long, shared long, joined long, size_a long, gained long, lost long"))


def _still_possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that may be linked by the sketches of their sets."""
    pairs = stored(pairs, "sketched-pairs")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(name).to_pylist() for name in ("size_a", "size_b")]
            sketches = [batch.column(name).to_pylist() for name in ("sketch_a", "sketch_b")]
            possible = [(100 + THRESHOLD_PERCENT) * most_shared(m, a, n, b) >= THRESHOLD_PERCENT * (m + n)
                        for m, n, a, b in zip(*sizes, *sketches)]
            yield batch.select(["a", "b"]).filter(pa.array(possible, pa.bool_()))

    def side(name: str) -> DataFrame:
        return (sets.selectExpr(f"doc_id as {name}", f"n_shingles as size_{name}", f"sketch as sketch_{name}")
                .join(pairs.select(name), name, "left_semi"))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
            .mapInArrow(check, "a long, b long").distinct())


# What two sets must share to be linked, against what can lie behind a common key.
SIZES = f"({SIZE.format('a.')} + {SIZE.format('b.')})"
POSSIBLE = (f"(least({REST.format('a.')}, {REST.format('b.')}) + {SPARE}) * {100 + THRESHOLD_PERCENT} "
            f">= {THRESHOLD_PERCENT} * {SIZES}")
NEEDS = f"{NEED.format('a.')}, {NEED.format('b.')}"
ENOUGH = f"if(least({NEEDS}) = 0, 1, greatest({NEEDS}))"
# What two sets share at most, by how each differs from a hub that both were compared with.
WITHIN_HUB = ("a.hub_size - greatest(a.n_lost + bit_count(b.lost & ~a.lost), b.n_lost + bit_count(a.lost & ~b.lost))"
              " + least(a.n_gained - bit_count(a.gained & ~b.gained), b.n_gained - bit_count(b.gained & ~a.gained))")
LINKED = f"100 * shared >= {THRESHOLD_PERCENT} * joined"


def similar_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest id reachable through links. Words are runs of
    characters other than ASCII white space, with A to Z lower-cased. Null, empty
    and blank texts have no shingles and are linked with nothing. Rows with equal
    ids count as one document with several texts; a null id stays alone.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    described = stored(documents.mapInArrow(_describe, SET_SCHEMA), "shingle-sets")
    sets = described.where("n_shingles is not null")
    often = (described.where("shingle is not null").groupBy("shingle").agg(F.sum("texts").alias("texts"))
             .where(F.col("texts") >= COMMON_TEXTS).orderBy(F.desc("texts"), "shingle").limit(MAX_COMMON))
    common = np.sort(often.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))

    named = sets.where("n_shingles > 0 and doc_id is not null")
    equal = (named.groupBy("n_shingles", "set_sum", "set_mix")
             .agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1"))
    links = named.join(equal, ["n_shingles", "set_sum", "set_mix"]).select(F.col("doc_id").alias("a"), "b")

    keys = stored(_shared_keys(documents.where("doc_id is not null"), common), "shared-keys")
    involved = stored(keys.select("doc_id").distinct(), "involved-ids")
    if involved.count() <= MAX_BROADCAST_IDS:  # else both sides are shuffled
        involved = F.broadcast(involved)
    texts = stored(documents.join(involved, "doc_id", "left_semi").mapInArrow(_pack, "doc_id long, packed binary"),
                   "involved-texts")

    # Each text is compared with the likely original that it shares most keys with.
    pairs_of = keys.where(COMMON.format(""))
    hubs = (pairs_of.groupBy("key").agg(F.count("*").alias("n"), F.expr(HUB).alias("hub"))
            .where("n > 1").selectExpr("key", "hub.doc_id as hub_id", "hub.about as hub_about"))
    listed = (keys.where("hub_id is not null")
              .unionByName(pairs_of.drop("hub_id", "hub_about").join(hubs, "key")))
    nearest = (listed.select(F.struct("doc_id", "about").alias("a"),
                             F.struct(F.col("hub_id").alias("doc_id"), F.col("hub_about").alias("about")).alias("b"))
               .where(POSSIBLE).where("a.doc_id != b.doc_id")
               .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
               .agg(F.count("*").alias("n"))
               .groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")))
    by_hub = stored(_compare(nearest, texts), "hub-distances")
    links = stored(links.union(by_hub.where(LINKED).select("a", "b")), "links")
    labels = stored(connected_components(links, "a", "b"), "components")

    repeated = sets.groupBy("doc_id").count().where("count > 1")
    late = _compare(_still_possible(_open_pairs(keys, labels, by_hub, repeated), sets), texts)
    more = stored(late.where(LINKED).select("a", "b"), "late-links")
    if not more.isEmpty():
        labels = connected_components(links.union(more), "a", "b")
    return (sets.select("doc_id", "n_shingles").join(labels, sets["doc_id"] == labels["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")))


def _open_pairs(keys: DataFrame, labels: DataFrame, by_hub: DataFrame, repeated: DataFrame) -> DataFrame:
    """Pairs that share keys, may be linked and are in different components so far.

    One text of each such pair is outside the largest component of the key's list,
    so only those texts are paired with the list, not the list with itself. Members
    of one group share most of their keys; a pair is taken at the first of them
    only, which each text's ``FIRST_KEYS`` first keys tell. Ids in ``repeated`` stand
    for several texts, so these pairs are taken at every key.
    """
    to_hub = by_hub.selectExpr("a as doc_id", "b as hub", "joined - size_a + shared as hub_size",
                               "joined - size_a as n_lost", "size_a - shared as n_gained", "lost", "gained")
    named = (keys.select("key", "doc_id", "about").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("label", F.coalesce("label", "doc_id")))
    largest = (named.groupBy("key", "label").agg(F.count("*").alias("n"))
               .groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("largest"),
                                   F.count("*").alias("components")).where("components > 1"))
    # Single shingles in the order in which all sets are read (by unsigned hash), then pairs.
    of_text = Window.partitionBy("doc_id").orderBy(
        F.expr(COMMON.format("")), F.expr("key ^ (-9223372036854775807 - 1)"))
    first = F.collect_list(F.expr(f"if(place <= {FIRST_KEYS}, key, null)")).over(
        of_text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    mixed = (named.join(largest.drop("components"), "key").repartition("doc_id")
             .withColumn("place", F.row_number().over(of_text)).withColumn("first", first).drop("place")
             .join(repeated.select("doc_id", F.lit(True).alias("repeated")), "doc_id", "left")
             .withColumn("first", F.expr("if(repeated, null, first)")).drop("repeated")
             .join(to_hub, "doc_id", "left"))
    mixed = stored(mixed, "mixed-lists")
    outside = mixed.where("label != largest")
    once = "(b.label = b.largest or a.doc_id < b.doc_id)"
    at_first = "coalesce(get(array_intersect(a.first, b.first), 0), a.key) = a.key"
    near = (f"not coalesce(a.hub = b.hub and ({WITHIN_HUB}) * {100 + THRESHOLD_PERCENT} "
            f"< {THRESHOLD_PERCENT} * {SIZES}, false)")
    all_seen = (f"a.first is not null and b.first is not null "
                f"and greatest(size(a.first), size(b.first)) < {FIRST_KEYS}")
    too_few = f"{all_seen} and size(array_intersect(a.first, b.first)) < {ENOUGH}"
    return (outside.alias("a").join(mixed.alias("b"), F.expr(
        f"a.key = b.key and a.label != b.label and {once} and {POSSIBLE} and {near} and {at_first}"))
            .where(f"not ({too_few})")
            .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))
            .distinct())


def drop_similar(documents: DataFrame) -> DataFrame:
    """``documents`` with one document, the one with the smallest id, of each component.

    Documents without words or without an id all stay.
    """
    dropped = similar_texts(documents).where("component_id != doc_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
