"""Removal of passages that also stand earlier in the corpus.

Suffixes are put in order only as far as a passage is long, by radix passes
from the most significant digit on; suffixes that are still equal then begin
with the same passage. The passes stay small, because they sort runs of
suffixes:

* The digit of a suffix is the smallest hash among the strings of a certain
  length inside its passage. Equal passages have equal digits, and neighbouring
  suffixes mostly share theirs, so one row stands for a run of them. It also
  holds the hash of all bytes that the run covers.
* Runs equal as a whole are settled. A digit that occurs once, or only in equal
  runs, is done. The others go on to the next pass, whose strings are longer
  and whose runs are shorter. The last pass compares single passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import staged
from .hashing import RangeHashes, mix, text_blocks

PASSAGE = 100  # bytes
STRINGS = (28, 64)  # bytes of the strings that supply the digit of each pass
BLOCK = 1 << 20  # bytes of a long text that are looked at together
_PLACE = np.uint64((1 << 20) - 1)


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For each place the smallest of the next ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, string: int):
    """Runs of suffixes that share their digit: the text they are in,
    their place in the block, their number, digit, hash of all bytes they
    cover, and whether the digit's string occurs more than once in the run."""
    hashes = RangeHashes(data)
    short = mix(hashes.of_length(string))
    places = np.arange(len(short), dtype="u8") & _PLACE
    least = _smallest_ahead((short & ~_PLACE) | places, length - string + 1)
    digit = least & ~_PLACE
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(digit)]
    inside = np.arange(len(digit)) + length <= offsets[1:][text]
    new = np.ones(len(digit), bool)
    new[1:] = (digit[1:] != digit[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new & inside)
    size = np.add.reduceat(inside.astype("i8"), np.flatnonzero(new))[inside[new]] if len(digit) else begin
    end = begin + size
    moved = np.zeros(len(digit) + 1, "i8")
    moved[1:-1] = np.cumsum(least[1:] != least[:-1]) if len(digit) else 0
    several = moved[end - 1] != moved[begin]
    return text[begin], begin, size, digit[begin], hashes.of(begin, end + length - 1), several


def _settle_copies(digit: np.ndarray, rest: np.ndarray, ids: pa.Array, place: np.ndarray) -> np.ndarray:
    """Which rows repeat one with a smaller id or offset. They get a digit of their
    own, as nothing needs to be compared with them any more."""
    order = np.lexsort((place, ids.fill_null(0).to_numpy(zero_copy_only=False), rest, digit))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (digit[order[1:]] == digit[order[:-1]]) & (rest[order[1:]] == rest[order[:-1]])
    digit[again] = mix(digit[again] + mix(place[again].astype("u8") + np.flatnonzero(again).astype("u8")))
    return again


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Like ``text_blocks``, with long texts in several blocks. Every passage lies
    in one of them. The last value says where in its text a block begins."""
    for rows, data, offsets in text_blocks(batch):
        if len(rows) > 1 or len(data) <= 2 * BLOCK:
            yield rows, data, offsets, 0
            continue
        for start in range(0, len(data) - length + 1, BLOCK):
            part = data[start : start + BLOCK + length - 1]
            yield rows, part, np.array([0, len(part)]), start


RUN = ["digit", "rest", "doc_id", "begin", "size", "several", "again"]
RUN_SCHEMA = "digit bigint, rest bigint, doc_id bigint, begin bigint, size bigint, several boolean, again boolean"


def _find_runs(length: int, string: int, part: bool):
    """Runs of whole texts, or of texts that are parts (``from`` says where
    they begin); runs of parts keep their bytes for the passes after."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets, start in _blocks(batch, length):
                if len(data) < length:
                    continue
                text, begin, size, digit, rest, several = _runs(data, offsets, length, string)
                ids = rows.column("doc_id").take(pa.array(text))
                place = begin - offsets[text] + start
                if part:
                    place = place + rows.column("from").to_numpy()[text]
                again = _settle_copies(digit, rest, ids, place)
                ends = np.where(again, begin, begin + size + length - 1)
                more = [pa.array([data[a:b].tobytes() for a, b in zip(begin, ends)], pa.binary())] if part else []
                columns = [pa.array(digit.view("i8")), pa.array(rest.view("i8")), ids, pa.array(place), pa.array(size), pa.array(several), pa.array(again)]
                yield pa.RecordBatch.from_arrays(columns + more, RUN + ["text"] * part)

    return find, RUN_SCHEMA + ", text binary" * part


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs in order, keep those that repeat the one before (``several``
    turns into ``settled``) and those whose digit also begins a run with other
    bytes. Where a digit goes on in the next batch, its runs are kept."""

    def judged(rows: pa.RecordBatch, before: tuple | None, after: int | None) -> pa.RecordBatch:
        digit, rest = (rows.column(c).to_numpy() for c in ("digit", "rest"))
        last_digit, last_rest = before or (~digit[0], 0)
        earlier = np.r_[last_digit, digit[:-1]] == digit
        settled = earlier & (np.r_[last_rest, rest[:-1]] == rest)
        ends = np.flatnonzero(np.r_[digit[1:] != digit[:-1], True])
        end = np.repeat(ends, np.diff(ends, prepend=-1))
        beyond = (end == len(digit) - 1) & (after == digit[-1])
        several, again = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("several", "again"))
        names = [n for n in rows.schema.names if n not in ("digit", "rest", "several", "again")]
        kept = pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), pa.array(settled | again)], [*names, "settled"])
        return kept.filter(pa.array(earlier | (rest[end] != rest) | beyond | several | again))

    waiting, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting is not None:
            yield judged(waiting, before, batch.column("digit")[0].as_py())
            before = tuple(waiting.column(c)[-1].as_py() for c in ("digit", "rest"))
        waiting = batch
    if waiting is not None:
        yield judged(waiting, before, None)


def _parts(length: int):
    """The bytes that a text's open runs cover, as texts of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                runs = rows.column("runs")
                text = np.repeat(np.arange(len(rows)), runs.value_lengths().to_numpy())
                begin, size = (runs.flatten().field(k).to_numpy() for k in range(2))
                at = begin + offsets[text]
                parts = pa.array([data[a:b].tobytes() for a, b in zip(at, at + size + length - 1)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(text)), pa.array(begin), parts], ["doc_id", "from", "text"])

    return cut, "doc_id bigint, from bigint, text binary"


def _passages(length: int):
    """Every passage of the open runs, as two independent hashes. ``size`` is 0, or
    the number of neighbours that are known to be repeated."""
    names = ["digit", "rest", "doc_id", "begin", "size"]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                count = np.diff(offsets) - length + 1
                run = np.repeat(np.arange(len(rows)), count)
                place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                at = place + offsets[run]
                hashes = RangeHashes(data)
                digit, rest = hashes.of(at, at + length // 2), hashes.of(at + length // 2, at + length)
                begin = place + rows.column("begin").to_numpy()[run]
                again = _settle_copies(digit, rest, rows.column("doc_id").take(pa.array(run)), begin)
                # Repeated neighbours of a run become one row.
                joins = again & np.r_[False, again[:-1]] & (place > 0)
                first = np.flatnonzero(~joins)
                size = np.where(again[first], np.diff(np.r_[first, len(again)]), 0)
                ids = rows.column("doc_id").take(pa.array(run[first]))
                columns = [pa.array(digit[first].view("i8")), pa.array(rest[first].view("i8")), ids, pa.array(begin[first]), pa.array(size)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return spell, "digit bigint, rest bigint, doc_id bigint, begin bigint, size bigint"


def _repeats_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of passages in order, those equal to the one before, and those known to be
    repeated."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        digit, rest, size = (batch.column(c).to_numpy() for c in ("digit", "rest", "size"))
        last = before or (~digit[0], 0)
        again = (np.r_[last[0], digit[:-1]] == digit) & (np.r_[last[1], rest[:-1]] == rest)
        before = digit[-1], rest[-1]
        found = [batch.column("doc_id"), batch.column("begin"), pa.array(np.maximum(size, 1))]
        yield pa.RecordBatch.from_arrays(found, ["doc_id", "begin", "size"]).filter(pa.array(again | (size > 0)))


def _in_order(rows: DataFrame, *key: str) -> DataFrame:
    """One radix pass: equal keys meet in a task, which reads them in order.
    The sort spills, and tasks hold one batch at a time, so a passage that very
    many documents share costs time but no memory."""
    return rows.repartition(*key).sortWithinPartitions("digit", "rest", "doc_id", "begin")


def find_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """``doc_id, begin, size``: starts of passages (``size`` of them, one byte
    apart) that also begin earlier, in a document with a smaller id or at a
    smaller offset. Documents without any have no row."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id bigint, begin bigint, size bigint, settled boolean"
    first, second = STRINGS
    runs = texts.mapInArrow(*_find_runs(length, first, part=False))
    runs = staged(_in_order(runs, "digit").mapInArrow(_compare_runs, schema), "shared-runs")

    unsettled = runs.where("NOT settled").groupBy("doc_id").agg(F.collect_list(F.struct("begin", "size")).alias("runs"))
    parts = texts.join(unsettled, "doc_id").mapInArrow(*_parts(length))
    finer = parts.mapInArrow(*_find_runs(length, second, part=True))
    finer = staged(_in_order(finer, "digit").mapInArrow(_compare_runs, schema.replace("settled", "text binary, settled")), "shared-parts")

    single = finer.where("NOT settled").mapInArrow(*_passages(length))
    again = _in_order(single, "digit", "rest").mapInArrow(_repeats_before, "doc_id bigint, begin bigint, size bigint")
    settled = runs.where("settled").unionByName(finer.where("settled").drop("text")).select("doc_id", "begin", "size")
    return settled.unionByName(again)


def _removed(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching ranges."""
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]])
    return begin[first], end[np.r_[first[1:] - 1, len(end) - 1]]


def _cut(length: int):
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                starts = rows.column("starts").fill_null([])
                begin, size = (starts.flatten().field(k).to_numpy() for k in range(2))
                known = np.r_[0, np.cumsum(starts.value_lengths().to_numpy())]
                removed, spans, kept = [], [], []
                for text, a, b in zip(map(slice, offsets[:-1], offsets[1:]), known[:-1], known[1:]):
                    whole = data[text]
                    low, high = _removed(begin[a:b], begin[a:b] + size[a:b] + length - 1) if b > a else (begin[:0], begin[:0])
                    kept.append(b"".join(whole[x:y].tobytes() for x, y in zip(np.r_[0, high], np.r_[low, len(whole)])))
                    removed.append(int((high - low).sum()))
                    spans.append(len(low))
                columns = [pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names)

    return cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def remove_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts are UTF-8 bytes. Every byte inside a string of ``length`` bytes that
    also begins earlier is removed, judged on the texts as given; ``kept`` holds
    the remaining bytes, which may end inside a character. Matches never cross
    documents. A null text counts as empty, and texts shorter than ``length``
    keep all. Ids are integers and should be unique; of rows that repeat an id,
    each loses what any of them loses. Other columns are ignored.
    """
    starts = find_repeats(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "size")).alias("starts"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(staged(starts, "repeated-passages"), "doc_id", "left").mapInArrow(*_cut(length))
