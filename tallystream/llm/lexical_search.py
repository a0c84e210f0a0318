"""Ranked lexical search: the best documents for each of a set of items.

Documents are reduced to the terms that occur in the items and their counts.
Within a task, these vectors are ordered by term frequency and laid into a trie,
in which documents with the same common terms share a path. Each node knows how
often each term occurs at most in a document below it, and the smallest length
factor there. That bounds the score of everything below the node. For every item
a depth-first search follows the most promising branches first and leaves out
those whose bound is too low to enter the item's list. The lists of all tasks are
merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import global_running_sum, top_k_per_group
from ..sources.storage import staged
from .hashing import RangeHashes, mix, text_blocks

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CELLS = 4_000_000  # documents times terms of one trie
LEAF = 8  # documents scored at once at the end of a path
STEP = 1 << 20  # bytes of text looked at together

_TERM_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype="u1")
_LOWER[ord("A") : ord("Z") + 1] += 32


def _codes(terms: list[str]) -> np.ndarray:
    """A 64-bit hash of each lower-case term."""
    data = np.frombuffer("".join(terms).encode(), "u1")
    ends = np.cumsum([0, *(len(t.encode()) for t in terms)])
    return mix(RangeHashes(data).of(ends[:-1], ends[1:]) + np.diff(ends).astype("u8"))


def _find_terms(data: np.ndarray, offsets: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of texts that lie one after the other, as runs of: the text of each
    term, then text and hash of those with ``longest`` bytes or less."""
    for start in range(0, len(data), STEP):
        stop, far = min(start + STEP, len(data)), min(start + STEP + longest + 1, len(data))
        inside = _TERM_BYTE[data[start:far]]
        edge = np.zeros(far - start + 1, bool)
        edge[offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, far, "right")] - start] = True
        before = np.r_[start > 0 and _TERM_BYTE[data[start - 1]], inside]
        after = np.r_[inside, False]
        begin = np.flatnonzero(after & (edge | ~before))
        end = np.flatnonzero(before & (edge | ~after))
        end = np.append(end[end > 0], far - start + longest + 1)
        begin = begin[begin < stop - start]
        size = end[np.searchsorted(end, begin, "right")] - begin
        text = np.searchsorted(offsets, begin + start, "right") - 1
        short = size <= longest
        begin, size = begin[short], size[short]
        yield text, text[short], mix(RangeHashes(_LOWER[data[start:far]]).of(begin, begin + size) + size.astype("u8"))


def term_vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, n, terms, counts``: the number of all terms in a document, and
    which of the given terms it holds, by their place in the list, how often."""
    codes = _codes(terms)
    order = np.argsort(codes)
    known, longest = codes[order], max((len(t.encode()) for t in terms), default=0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, most=STEP):
                totals, keys = np.zeros(len(rows), "i8"), [np.zeros(0, "i8")]
                for text, owner, code in _find_terms(data, offsets, longest):
                    totals += np.bincount(text, minlength=len(rows))
                    place = np.minimum(np.searchsorted(known, code), len(known) - 1)
                    hit = known[place] == code
                    keys.append(owner[hit] * len(known) + order[place[hit]])
                found, counts = np.unique(np.concatenate(keys), return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(len(rows) + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (found % len(known), counts)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(totals), *lists], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def _worth(weight: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score."""
    return weight * (1_000_000_000 * count // (1000 * count + 8 * length))


class Trie:
    """Term vectors in the order of their paths, and the nodes above them.

    ``worth`` has what each term adds to the score of each document, a row per
    document and a column per term, most frequent terms first. ``bounds`` has the
    most that it can add below each node. A node is a range of rows that share the
    beginning of their path. Small neighbouring branches form one leaf.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, owner: np.ndarray, term: np.ndarray, count: np.ndarray, weights: np.ndarray):
        inner = np.lexsort((term, owner))
        owner, term, count = owner[inner], term[inner], count[inner]
        ends = np.searchsorted(owner, np.arange(len(ids) + 1))
        paths = [term[a:b].astype(">u4").tobytes() for a, b in pairwise(ends)]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        shared = [0] * len(ids)  # terms in common with the path before
        for row, (one, other) in enumerate(pairwise(order), 1):
            a, b = (np.frombuffer(paths[i], ">u4") for i in (one, other))
            differ = np.flatnonzero(a[: len(b)] != b[: len(a)])
            shared[row] = int(differ[0]) if len(differ) else min(len(a), len(b))
        self._shared = np.array(shared)
        self.ids, lengths = ids[order], lengths[order]
        row = np.empty(len(ids), "i8")
        row[order] = np.arange(len(ids))
        row, count = row[owner], count.astype("i8")
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow()

        counts = np.zeros((len(ids), len(weights)), "i4")
        counts[row, term] = count
        leaves = sorted((k for k, below in enumerate(self.children) if not below), key=self.ranges.__getitem__)
        starts = [self.ranges[k][0] for k in leaves]  # they cover all rows
        most, least = np.zeros((len(self.ranges), len(weights)), "i4"), np.zeros(len(self.ranges), "i8")
        most[leaves], least[leaves] = np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths, starts)
        for k in reversed(range(len(self.ranges))):
            if below := self.children[k]:
                most[k], least[k] = most[below].max(axis=0), least[below].min()
        node, held = np.nonzero(most)
        self.bounds = np.zeros(most.shape, "i8")
        self.bounds[node, held] = _worth(weights[held], most[node, held].astype("i8"), least[node])
        self.worth = np.zeros(counts.shape, "i8")
        self.worth[row, term] = _worth(weights[term], count, lengths[row])

    def _grow(self) -> None:
        """Split ranges where paths part, until leaves are small."""
        self._add(0, len(self.ids))
        ready = 0
        while ready < len(self.ranges):
            low, high = self.ranges[ready]
            if high - low > LEAF:
                inside = self._shared[low + 1 : high]
                cuts = [low, *(low + 1 + np.flatnonzero(inside == inside.min())).tolist(), high]
                begin = low
                for a, b in pairwise(cuts):
                    if b - begin > LEAF:
                        if a > begin:
                            self.children[ready].append(self._add(begin, a))
                        begin = a
                self.children[ready].append(self._add(begin, high))
            ready += 1

    def _add(self, low: int, high: int) -> int:
        self.ranges.append((low, high))
        self.children.append([])
        return len(self.ranges) - 1


class Best:
    """The ``k`` highest scores so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.rows, self.least = k, [], 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = np.flatnonzero(scores >= self.least)
        if len(enough):
            new = zip((-scores[enough]).tolist(), ids[enough].tolist())
            self.rows = sorted([*self.rows, *new])[: self.k]
            if len(self.rows) == self.k:
                self.least = -self.rows[-1][0]


def search(trie: Trie, terms: np.ndarray, best: Best) -> None:
    """Depth first through the trie, the highest bound first."""
    bounds = trie.bounds[:, terms].sum(axis=1).tolist()
    waiting = [0]
    while waiting:
        node = waiting.pop()
        if bounds[node] < best.least:
            continue
        if below := trie.children[node]:
            waiting += sorted(below, key=bounds.__getitem__)
        else:
            low, high = trie.ranges[node]
            best.add(trie.worth[low:high, terms].sum(axis=1), trie.ids[low:high])


def _rank_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """``number, doc_id, score`` for items given as rows ``number, term``."""
    terms = sorted({r.term for r in items})
    vectors = staged(term_vectors(docs, terms), "term-vectors")
    totals = vectors.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per term of the items
    column = np.empty(len(terms), "i8")  # most frequent first
    column[sorted(range(len(terms)), key=lambda t: (-held.get(t, 0), t))] = np.arange(len(terms))
    weights = np.zeros(len(terms), "i8")
    for t, n in held.items():
        weights[column[t]] = math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * n + 1)))
    place = {t: i for i, t in enumerate(terms)}
    wanted: dict[int, list[int]] = {}
    for r in items:
        if held.get(place[r.term]):
            wanted.setdefault(r.number, []).append(place[r.term])
    queries = [(number, column[t]) for number, t in wanted.items()]
    at_once = max(LEAF, CELLS // max(len(terms), 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: Best(k) for number, _ in queries}
        parts = (b.slice(a, at_once) for b in batches for a in range(0, b.num_rows, at_once))
        for group in _gathered(parts, at_once):
            ids, n = (group.column(c).to_numpy() for c in ("doc_id", "n"))
            found = group.column("terms").combine_chunks()
            owner = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
            lengths = 10 + 90 * n * totals.documents // totals.terms
            trie = Trie(ids, lengths, owner, column[found.flatten().to_numpy()], group.column("counts").combine_chunks().flatten().to_numpy(), weights)
            for number, wanted_terms in queries:
                search(trie, wanted_terms, best[number])
        rows = [(number, doc, -score) for number, b in best.items() for score, doc in b.rows]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 3)], ["number", "doc_id", "score"])

    return vectors.where("size(terms) > 0 AND doc_id IS NOT NULL").mapInArrow(find, "number bigint, doc_id bigint, score bigint")


def _gathered(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Join small batches until ``size`` rows are there."""
    waiting: list[pa.RecordBatch] = []
    for part in chain(parts, [None]):
        if waiting and (part is None or sum(map(len, waiting)) + len(part) > size):
            yield pa.Table.from_batches(waiting)
            waiting = []
        if part is not None and len(part):
            waiting.append(part)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, terms_at_once: int = 20_000) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters and digits, with A-Z in lower case; every character
    beyond ASCII counts as a letter. A term weighs more the fewer documents hold
    it, and counts less the more often it occurs and the longer the document is.
    Only scores above 0 are ranked, equal ones by ascending ``doc_id``.

    Texts of items that share an id are searched as one. Items without a term get
    no rows. Null texts have no terms. Documents that repeat an id are ranked each
    for itself; those without one count in the weights but are not ranked. Other
    columns are ignored. Items with ``terms_at_once`` terms are searched in one
    pass over the documents, more of them in several, so that tasks and driver
    hold no more than that and one item.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select("item_id", F.explode(F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)))).alias("term"))
    words = staged(words.distinct(), "item-terms")
    sizes = words.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    # The running number of terms also numbers the items, as each has one at least.
    numbered = staged(global_running_sum(sizes, [F.asc_nulls_first("item_id")], "n", "number"), "item-numbers")
    numbered = numbered.withColumn("block", F.floor((F.col("number") - F.col("n")) / terms_at_once))
    found = docs.sparkSession.createDataFrame([], "number bigint, doc_id bigint, score bigint")
    blocks = numbered.select("block").distinct().orderBy("block").collect()  # one row per pass
    for (block,) in blocks:
        part = numbered.where(F.col("block") == block).select(F.col("item_id").alias("_item"), "number")
        rows = words.join(part, F.col("item_id").eqNullSafe(F.col("_item"))).select("number", "term").collect()
        found = found.unionByName(_rank_block(docs, rows, k))
    ranked = top_k_per_group(found, ["number"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.join(numbered, "number").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
