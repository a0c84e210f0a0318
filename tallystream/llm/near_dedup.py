"""Near-duplicate documents: SuperMinHash signatures, banding, an exact check of
every link, and union-find grouping.

Documents are compared by their sets of five-word shingles and linked when the
sets share at least 75% of their union. Equal sets are settled by their digest
and go on as one. The rest meet in buckets of equal signature bands. First,
every member of a bucket is checked against its smallest id, which joins large
groups with few pairs. Then buckets whose members are still in different groups
are compared completely, on the full sets and inside the tasks, which give out
one link for any two groups that they join. So no link of a pair that shares a
bucket is lost, and no bucket is spelled out in pairs.

With 32 bands of 4 values, a pair at exactly 75% misses every bucket with
probability (1 - 0.75^4)^32, about 5 in a million, and closer pairs far less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import staged
from .components import components
from .hashing import RangeHashes, mix, text_blocks
from .repeated_rows import take_once

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 32, 4
BLOCK = 1 << 20  # bytes of a long text that are looked at together
AT_ONCE = 500  # bucket members compared with as many others in one task

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype="u1")
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0xD1342543DE82EF95)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts begin, and their hashes."""
    word = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begin = np.flatnonzero(word & (first[:-1] | ~np.r_[False, word[:-1]]))
    end = np.flatnonzero(word & (first[1:] | ~np.r_[word[1:], False])) + 1
    return begin, mix(RangeHashes(_LOWER[data]).of(begin, end) + (end - begin).astype("u8")) if len(begin) else np.zeros(0, "u8")


def _chain(parts: list[np.ndarray]) -> np.ndarray:
    """One hash of words that follow each other."""
    return mix(sum((np.uint64(2 * k + 3) ** np.uint64(9) * p for k, p in enumerate(parts)), np.uint64(len(parts))))


def _shingles(words: np.ndarray) -> np.ndarray:
    n = len(words) - SHINGLE + 1
    return _chain([words[k : n + k] for k in range(SHINGLE)]) if n > 0 else words[:0]


def _long_set(data: np.ndarray) -> np.ndarray:
    """The shingles of one long text, read in blocks that end between words."""
    found, carried, start = [], np.zeros(0, "u8"), 0
    while start < len(data):
        stop = start + BLOCK
        while stop < len(data) and not _SPACE[data[stop]]:
            stop += 1
        words = np.concatenate([carried, _words(data[start:stop], np.array([0, len(data[start:stop])]))[1]])
        found.append(np.unique(_shingles(words)))
        carried, start = words[-SHINGLE + 1 :], stop
    return np.unique(np.concatenate(found))


def _shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles."""
    if len(offsets) == 2 and len(data) > 2 * BLOCK and len(found := _long_set(data)):
        yield found
        return
    begin, words = _words(data, offsets)
    shingles = _shingles(words)
    edges = np.searchsorted(begin, offsets)
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a >= SHINGLE:
            yield np.unique(shingles[a : b - SHINGLE + 1])
        else:
            yield _chain([words[k : k + 1] for k in range(a, b)]) if b > a else words[:0]


def super_min_hash(items: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Each item visits all places once, in a random order of its own, and leaves
    the number of the visit followed by a random fraction; a place keeps the
    smallest. All items take one step at a time. Later steps leave larger
    values, so the steps end as soon as every place holds a smaller one.
    """
    least = np.full(size, np.iinfo("u8").max, "u8")
    order, jumps = None, np.arange(1, size + 1, dtype="u8") * _STEP
    for step in range(size):
        draw = mix(items + jumps[step])
        choice = step + ((draw >> np.uint64(20)) % np.uint64(size - step)).astype("i8")
        if step == 0:
            place, first = choice, choice
        else:
            rows = np.arange(len(items))
            if order is None:
                order = np.tile(np.arange(size, dtype="i2"), (len(items), 1))
                order[rows, first] = 0
            place = order[rows, choice]
            order[rows, choice] = order[:, step]
        np.minimum.at(least, place, np.uint64(step) << np.uint64(56) | mix(draw) >> np.uint64(8))
        if least.max() < np.uint64(step + 1) << np.uint64(56):
            break
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = np.arange(1, BANDS + 1, dtype="u8")
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            sizes, digests, keys = [], [], []
            for items in _shingle_sets(data, offsets):
                sizes.append(len(items))
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                signature = super_min_hash(items, BANDS * ROWS) if len(items) else np.zeros(BANDS * ROWS, "u8")
                key = bands
                for column in signature.reshape(BANDS, ROWS).T:
                    key = mix(key * _STEP + column)
                keys.append(key.view("i8"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], ["doc_id", "n_shingles", "digest", "bands"]
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            sets = list(_shingle_sets(data, offsets))
            ends = np.cumsum([0, *map(len, sets)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view("i8")))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "shingles"])


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: each document with the
    smallest one it reaches there, at most one row per document."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array([root(x) for x in nodes], pa.int64()), pa.array(nodes, pa.int64())], ["a", "b"])


def _groups(links: DataFrame) -> DataFrame:
    """``doc_id, component`` for every linked document."""
    forest = staged(links.mapInArrow(_forest, "a bigint, b bigint"), "near-copy-forest")
    return staged(components(forest, "a", "b"), "near-copy-groups").toDF("doc_id", "component")


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between bucket members of different groups, one for any two groups
    that are joined. Rows come sorted by bucket and block pair, and one such
    part at a time is held, two blocks of members at most."""

    def links(part: pa.Table) -> pa.RecordBatch:
        ids, side = (part.column(c).to_numpy() for c in ("doc_id", "side"))
        sets = part.column("shingles").combine_chunks()
        sizes = sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        values, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        group = np.unique(part.column("component").to_numpy(), return_inverse=True)[1]
        largest = np.argmax(np.bincount(group))
        marked, found = np.zeros(len(values), bool), []
        for i in np.flatnonzero(group != largest):  # members of the largest group are met from the other side
            others = (group != group[i]) & (side * side[i] <= 0)
            if not others.any():
                continue
            own = codes[starts[i] : starts[i] + sizes[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts, dtype="i8")
            marked[own] = False
            hits = np.flatnonzero(others & (100 * shared >= PERCENT * (sizes + sizes[i] - shared)))
            for j in hits:
                if group[j] != group[i]:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = np.array(found, "i8").reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        parts = np.stack([batch.column(c).to_numpy() for c in ("key", "one", "other")])
        cuts = [0, *(np.flatnonzero((parts[:, 1:] != parts[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if waiting and any(waiting[-1].column(c)[-1].as_py() != v for c, v in zip(("key", "one", "other"), parts[:, begin])):
                yield links(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def _split_buckets(members: DataFrame) -> DataFrame:
    """Deal each bucket's members into blocks and copy them to every pair of
    blocks they belong to. ``side``: -1 in the first block, 1 in the other, 0
    where a block meets itself."""
    blocks = F.ceil(F.col("n") / AT_ONCE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pair = lambda k: F.struct(F.least(k, F.col("own")).alias("one"), F.greatest(k, F.col("own")).alias("other"))
    dealt = members.withColumn("own", own).withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), pair)))
    side = F.when(F.col("pair.one") == F.col("pair.other"), 0).when(F.col("pair.one") == F.col("own"), -1).otherwise(1)
    return dealt.select("key", "pair.one", "pair.other", side.alias("side"), "doc_id", "component", "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs ``a, b`` those whose full sets are similar enough."""
    one, other = sets.toDF("a", "_one"), sets.toDF("b", "_other")
    shared: Column = F.size(F.array_intersect("_one", "_other"))
    union = F.size("_one") + F.size("_other") - shared
    return pairs.join(one, "a").join(other, "b").where(100 * shared >= PERCENT * union).select("a", "b")


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links, and that document
    is kept. A-Z are lower-cased, and words are cut at ASCII white space. A text
    with fewer than five words has one shingle, all its words. A null text, or
    one without words, has none and is linked with nothing. Ids are integers
    and should be unique; rows that repeat an id get the same answer. Texts are
    processed whole, whatever their length. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    signed = staged(texts.mapInArrow(_sign, schema), "document-signatures")

    filled = signed.where("n_shingles > 0")
    equal = staged(filled.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "equal-sets")
    same = filled.select("doc_id", "digest").join(equal, "digest").select("doc_id", "first")
    same = staged(same, "equal-set-members")
    single = filled.join(same.where("doc_id <> first").select("doc_id").distinct(), "doc_id", "left_anti")

    rows = single.select("doc_id", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(rows.join(staged(shared, "shared-buckets"), "key"), "bucket-members")
    wanted = staged(members.select("doc_id").distinct(), "bucket-documents")
    sets = staged(texts.join(wanted, "doc_id").mapInArrow(_sets, "doc_id bigint, shingles array<bigint>"), "shingle-sets")

    pairs = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = staged(_confirmed(pairs, sets), "near-copy-links")
    groups = _groups(links)

    placed = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_members = placed.join(staged(mixed.select("key"), "open-buckets"), "key").join(sets, "doc_id")
    parts = _split_buckets(open_members).repartition("key", "one", "other").sortWithinPartitions("key", "one", "other")
    more = staged(parts.mapInArrow(_joining_links, "a bigint, b bigint").distinct(), "more-near-copy-links")
    if not more.isEmpty():
        groups = _groups(links.unionByName(more))

    first = F.coalesce("first", "doc_id")
    settled = signed.select("doc_id", "n_shingles").join(same.distinct(), "doc_id", "left").withColumn("first", first)
    return settled.join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "first").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component", "first")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, columns unchanged.

    A row that was loaded several times counts once. Where one id stands for
    several texts, the groups of those texts cannot be told apart, so all of them
    stay.
    """
    docs = take_once(docs)
    judged = near_copies(docs).groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("texts"))
    gone = staged(judged.where("NOT kept AND texts = 1").select("doc_id"), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
