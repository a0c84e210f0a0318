"""Document quality learned from preference pairs.

The Bradley-Terry model gives every document a score, so that the difference of
two scores is the log odds that the first one is preferred. The score is linear in
features of the text: how its kinds of characters follow each other, and how much
it repeats itself. Words and languages play no part. The weights minimise the
logistic loss over pairs of a good and a bad document. A quantile of the learned
scores then divides good from bad.

All labelled documents are learned from. They are dealt into parts of bounded size,
each with good and bad documents. Every part fits its own weights in a task, and the
model has their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number, position_in_group
from ..sources.storage import staged
from .hashing import mix

PER_LABEL = 2000  # most documents of each label in a part
CUT = 0.3  # score at which a document counts as good
STEP = 1 << 20  # bytes of text looked at together
WINDOW = 3  # words that are compared for repeats

# Kinds of bytes: each ASCII punctuation mark is one of its own.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = 6 + len(_MARKS)
_KIND = np.zeros(256, "i8")  # control characters
_KIND[[9, 11, 12, 13, 32]] = 1
_KIND[10] = 2
_KIND[48:58] = 3
_KIND[65:91] = 4
_KIND[97:123] = _KIND[128:] = 5
_KIND[[ord(c) for c in _MARKS]] = np.arange(6, KINDS)
FEATURES = KINDS * KINDS + 3


class Model(NamedTuple):
    weights: np.ndarray
    cut: float  # learned score that divides good from bad


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of all pairs of neighbouring kinds, the shares
    of repeated words and of repeated runs of three words, and the length."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), "u1")
    pairs, words = np.zeros(KINDS * KINDS, "i8"), [np.zeros(0, "u8")]
    rest = data[:0]
    for start in range(0, len(data), STEP):
        kinds = _KIND[data[max(start - 1, 0) : start + STEP]]
        pairs += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
        part = np.concatenate([rest, data[start : start + STEP]])
        spaces = np.flatnonzero((part <= 32) & (part >= 9))
        # A word longer than a step is cut.
        whole = spaces[-1] + 1 if len(spaces) and start + STEP < len(data) else len(part)
        words.append(_word_codes(part[:whole]))
        rest = part[whole:]
    codes = np.concatenate(words)
    runs = codes[: max(len(codes) - WINDOW + 1, 0)].copy()
    for k in range(1, WINDOW):
        runs = mix(runs + codes[k : k + len(runs)])
    same = np.count_nonzero(codes[1:] == codes[:-1]) / max(len(codes) - 1, 1)
    repeated = 1 - len(np.unique(runs)) / len(runs) if len(runs) else 0.0
    shape = np.sqrt(pairs / max(pairs.sum(), 1))
    return np.concatenate([shape, [same, repeated, np.log1p(len(codes)) / 10]])


def _word_codes(data: np.ndarray) -> np.ndarray:
    """A number for each word: sums of its bytes and of their places."""
    inside = (data > 32) | (data < 9)
    begin = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(begin):
        return np.zeros(0, "u8")
    place = np.arange(len(data)) - np.repeat(np.r_[0, begin], np.diff(np.r_[0, begin, len(data)]))
    return np.add.reduceat(np.where(inside, mix(data.astype("u8") + (place.astype("u8") << np.uint64(8))), np.uint64(0)), begin)


def _fit(good: np.ndarray, bad: np.ndarray, rounds: int = 600, pairs: int = 512, rate: float = 0.5, l2: float = 1e-4) -> np.ndarray:
    """Minimise the mean logistic loss of random pairs by adaptive gradient steps."""
    weights, squares = np.zeros(good.shape[1]), np.full(good.shape[1], 1e-6)
    draw = np.random.default_rng(5)
    for _ in range(rounds):
        ahead = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
        doubt = 1 / (1 + np.exp(np.clip(ahead @ weights, -50, 50)))  # chance of the other order
        gradient = -(doubt @ ahead) / pairs + l2 * weights
        squares += gradient**2
        weights -= rate * gradient / np.sqrt(squares)
    return weights


def _pack(found: np.ndarray) -> bytes:
    """The places and values of features that are not zero."""
    places = np.flatnonzero(found)
    return places.astype("u2").tobytes() + found[places].astype("f4").tobytes()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(packed) // 6
    return np.frombuffer(packed, "u2", n), np.frombuffer(packed, "f4", n, 2 * n)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_pack(features(t)) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "features"])


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, label, features`` of the documents labelled good or bad.

    Features are taken before labels are looked up. They are much smaller than
    texts, so no text is moved to its label.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    columns = docs.select("doc_id", "text")
    found = columns.mapInArrow(_extract, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, features binary")
    return found.join(known, "doc_id").groupBy("doc_id", "label").agg(F.min("features").alias("features"))


def _parts(rows: DataFrame, good: int, bad: int, per_label: int) -> DataFrame:
    """The rows with the ``part`` they are learned in: at most ``per_label`` of each
    label in one, and at least one of each. Of a label with fewer documents than
    there are parts, each is in several."""
    parts = -(-max(good, bad) // per_label)
    placed = position_in_group(rows.withColumn("_hash", F.xxhash64("doc_id", F.lit(11))), ["label"], ["_hash", "doc_id"], "_place")
    size = F.when(F.col("label") == 1, F.lit(good)).otherwise(F.lit(bad)).cast("bigint")
    numbers = F.sequence(F.col("_place") % parts, F.lit(parts - 1).cast("bigint"), size)
    return placed.select(*rows.columns, F.explode(numbers).alias("part"))


def _fit_part(rows: pa.Table) -> pa.Table:
    found = np.zeros((len(rows), FEATURES), "f4")
    for row, packed in zip(found, rows.column("features").to_pylist()):
        places, values = _unpack(packed)
        row[places] = values
    labels = rows.column("label").to_numpy()
    # In an order of their own, so that every run draws the same pairs.
    bad, good = (np.array(sorted(found[labels == k], key=lambda r: r.tobytes()), "f8") for k in (0, 1))
    return pa.table({"place": pa.array(np.arange(FEATURES), pa.int32()), "weight": pa.array(_fit(good, bad))})


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Model:
    """Fit a model on documents (``doc_id, text``) with labels (``doc_id,
    quality``: 1 good, 0 bad).

    All of them are used, in parts with at most ``per_label`` documents of each
    label. Rows with another label or a null one are left out. Without documents of
    both labels there is nothing to compare, and the model calls every text good.
    Of documents that repeat an id, one is used.

    The cut lies at the quantile of all their scores that leaves as many
    documents below it as are bad.
    """
    rows = staged(_labelled(docs, labels), "labelled-features")
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}  # two rows
    if len(sizes) < 2:
        return Model(np.zeros(FEATURES), -1.0)

    fitted = _parts(rows, sizes[1], sizes[0], per_label).groupBy("part").applyInArrow(_fit_part, "place int, weight double")
    # Added in order of size: the same sum on every run.
    total = F.aggregate(F.sort_array(F.collect_list("weight")), F.lit(0.0), lambda a, w: a + w)
    weights = np.zeros(FEATURES)
    for place, weight in fitted.groupBy("place").agg(total / F.count("weight")).collect():  # one row per feature
        weights[place] = weight

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unpacked = map(_unpack, batch.column("features").to_pylist())
            scores = pa.array([float(weights[places] @ values) for places, values in unpacked], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    ranked = global_row_number(rows.select("doc_id", "features").mapInArrow(score, f"doc_id {id_type}, score double"), [F.asc("score"), F.asc("doc_id")], "n")
    return Model(weights, ranked.where(F.col("n").isin(sizes[0], sizes[0] + 1)).agg(F.avg("score")).first()[0])


def judge(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` for every document, from its text alone.

    ``score`` lies between 0 and 1 and is higher the likelier a document is good;
    at the model's cut it is 0.3, and from there on ``predicted`` is 1, else 0.
    Null texts count as empty. Texts are read whole. Repeated rows give repeated
    results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cut = shared.value
        for batch in batches:
            ahead = np.array([features(t) @ weights for t in batch.column("text").to_pylist()], "f8") - cut
            scores = 1 / (1 + (1 - CUT) / CUT * np.exp(-np.clip(ahead, -500, 500)))
            columns = [batch.column("doc_id"), pa.array(scores), pa.array((ahead >= 0).astype("i4"))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(score, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
