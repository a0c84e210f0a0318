"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed n-grams of one to three characters.
Document frequencies cover the whole corpus. The classifier is fitted on the
driver, on a bounded sample per language, with follow-the-regularised-leader
updates; its elastic-net penalty sets most weights to zero. A temperature fitted
on sampled documents that training left out makes the scores match how often
the model is right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import staged
from .samples import hash_sample

BUCKETS = 1 << 14  # hashed n-grams
LONGEST = 3  # characters
PER_LANGUAGE = 400  # sampled documents that the classifier is fitted on
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], "u4")


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray  # by bucket
    weights: np.ndarray  # bucket (the last one stands for the intercept) x language
    temperature: float


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in (m[0] for m in _LETTER.finditer(text)))


def _counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in a text."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    counts = np.zeros(BUCKETS, "i8")
    code = np.zeros(len(letters), "u4")
    for n in range(min(LONGEST, len(letters))):
        code = code[: len(letters) - n] * _STEPS[0] + letters[n:] * _STEPS[1] + _STEPS[2]
        counts += np.bincount((code ^ code >> np.uint32(15)) * _STEPS[2] >> np.uint32(18), minlength=BUCKETS)
    return counts


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF with unit length, as places and values, and the intercept."""
    places = np.flatnonzero(counts)
    values = np.log1p(counts[places]) * idf[places]
    return np.append(places, BUCKETS), np.append(values / max(np.linalg.norm(values), 1e-12), 1.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket and task; the extra last bucket counts documents."""
    seen = np.zeros(BUCKETS + 1, "i8")
    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen[:-1] += _counts(text) > 0
            seen[-1] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(seen)], ["bucket", "n"])


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [_counts(t) for t in batch.column("text").to_pylist()]
        places = [np.flatnonzero(c).astype("i4") for c in counts]
        columns = [pa.array([p.tobytes() for p in places], pa.binary()), pa.array([c[p].tobytes() for c, p in zip(counts, places)], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *columns], ["doc_id", "lang", "places", "counts"])


def _fit(vectors: list, labels: np.ndarray, classes: int, epochs: int = 4, rate=0.5, smooth=1.0, l1=0.02, l2=0.05) -> np.ndarray:
    """Follow the regularised leader: each weight is the minimiser of all
    gradients so far plus the elastic-net penalty, computed when it is used."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))
    leader = lambda z, n: np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((smooth + np.sqrt(n)) / rate + l2))
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            places, values = vectors[i]
            w = leader(z[places], n[places])
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = np.outer(values, error)
            total = n[places] + gradient**2
            z[places] += gradient - (np.sqrt(total) - np.sqrt(n[places])) / rate * w
            n[places] = total
    return leader(z, n)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(docs: DataFrame, most_languages: int = 200) -> Model:
    """Fit a model on ``doc_id, text, lang``; rows without text or lang are
    left out. The sample is the same on every run.

    All languages are learned. The sample and the weights on the driver grow
    with their number, so more than ``most_languages`` raise a ``ValueError``.
    """
    known = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found = known.select("lang").distinct().count()
    if found > most_languages:
        raise ValueError(f"{found} languages to learn, more than most_languages={most_languages}")
    seen = known.select("text").mapInArrow(_document_frequencies, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequency = np.zeros(BUCKETS + 1, "i8")
    for bucket, n in seen.collect():  # one row per bucket
        frequency[bucket] = n
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    drawn = hash_sample(known, "lang", "doc_id", PER_LANGUAGE).select("doc_id").distinct()
    schema = f"doc_id {known.schema['doc_id'].dataType.simpleString()}, lang string, places binary, counts binary"
    rows = known.join(drawn, "doc_id", "left_semi").mapInArrow(_sparse_counts, schema).collect()  # bounded by the sample
    rows.sort(key=lambda r: (r.lang, r.doc_id))

    languages = sorted({r.lang for r in rows})
    if not languages:
        return Model([], idf, np.zeros((BUCKETS + 1, 0)), 1.0)
    number = {lang: k for k, lang in enumerate(languages)}
    labels = np.array([number[r.lang] for r in rows], "i8")
    vectors = []
    for r in rows:
        counts = np.zeros(BUCKETS, "i8")
        counts[np.frombuffer(r.places, "i4")] = np.frombuffer(r.counts, "i8")
        vectors.append(_vector(counts, idf))
    held = np.arange(len(rows)) % 5 == 4
    weights = _fit([v for v, h in zip(vectors, held) if not h], labels[~held], len(languages))
    logits = np.array([v @ weights[p] for (p, v), h in zip(vectors, held) if h]).reshape(-1, len(languages))
    return Model(languages, idf, weights, _calibrate(logits, labels[held]))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its text alone.

    ``score`` is the calibrated probability of the predicted language. A null
    text, or one without a letter, is ``und`` with score 0, and so is every
    text when the model has seen no language. Texts are read whole. Repeated
    rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, idf, weights, temperature = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                name, score = UNKNOWN, 0.0
                if languages and _has_letter(text):
                    places, values = _vector(_counts(text), idf)
                    chances = _softmax(values @ weights[places] / temperature)
                    best = int(np.argmax(chances))
                    name, score = languages[best], float(chances[best])
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(predict, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def drop_unknown_language(docs: DataFrame, model: Model, least_score: float = 0.5) -> DataFrame:
    """The documents whose language the model recognises, columns unchanged.

    A model that has seen no language, as when no document has a label, cannot
    tell any apart. Then every document with a letter stays.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    gone = staged(identify(docs, model).where(F.col("score") < least_score).select("doc_id"), "unknown-language")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
