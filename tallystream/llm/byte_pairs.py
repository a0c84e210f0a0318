"""Byte-pair encoding and decoding of whole texts.

A word is encoded without replaying its merges. An Aho-Corasick automaton
finds the longest token that starts at a byte. The encoder takes the longest
one that can follow the token before it, and steps back when nothing
fits. Two tokens can stand side by side when undoing their merges along the
seam never meets a pair that would have merged earlier; that answer is kept in
a pair table. Positions found to lead nowhere are not tried again, so the work
is linear in the length of the word. Decoding copies each token's bytes from
one block, found through a table of offsets.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How byte-level vocabularies split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEPT_WORDS = 200_000  # encoded words a Python worker remembers, about 50 MB
ROWS_AT_ONCE = 500


def _printable_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself
    where Latin-1 prints it, else the next free one from code point 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _pair(a: int, b: int) -> int:
    """Two token numbers as one key; numbers cost the interpreter less than tuples."""
    return a << 32 | b


class BytePairs(dict):
    """An encoder and decoder for one vocabulary. As a mapping it gives the
    encoded ids of a word, little-endian in four bytes each, and remembers them.
    When it has gathered half of the words it may keep, it starts anew and takes
    over from the former half only what it meets again.

    Inside, tokens are numbered in the order in which merging forms them:
    single bytes first, then one token per merge. Their bytes are held as
    Latin-1 strings.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.former: dict[str, bytes] = {}
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        as_byte = _printable_bytes()
        latin = lambda shown: "".join(chr(as_byte[c]) for c in shown)

        self.texts = [chr(b) for b in range(256)]
        self.number = {t: n for n, t in enumerate(self.texts)}
        self.left, self.right = list(range(256)), list(range(256))
        self.merged: dict[int, int] = {}  # by _pair
        for merge in merges:
            a, b = (self.number[latin(x)] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            text = self.texts[a] + self.texts[b]
            if text in self.number:
                raise ValueError(f"two merges form the same token {text!r}")
            self.merged[_pair(a, b)] = self.number[text] = len(self.texts)
            self.texts.append(text)
            self.left.append(a)
            self.right.append(b)
        ids = {latin(shown): i for shown, i in vocabulary.items() if all(c in as_byte for c in shown)}
        self.ids = [np.array([ids.get(t, 0)], "<u4").tobytes() for t in self.texts]
        self.most = max(map(len, self.texts))
        self.pairs: dict[int, bool] = {}

        # Some tokens never appear, because their own bytes merge differently.
        stands = [True] * 256
        for n in range(256, len(self.texts)):
            a, b = self.left[n], self.right[n]
            stands.append(stands[a] and stands[b] and self._seam_holds(a, b, n))
        self.number = {t: n for t, n in self.number.items() if stands[n]}
        self.automaton = ahocorasick.Automaton()
        for text, n in self.number.items():
            self.automaton.add_word(text, n)
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}

        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = regex.compile(WORDS)

        by_id = {i: t.encode("latin-1") for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.block = np.frombuffer(b"".join(pieces), "u1")
        self.lengths = np.array([len(p) for p in pieces], "i8")
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def _seam_holds(self, a: int, b: int, limit: int) -> bool:
        """Whether no merge numbered below ``limit`` crosses the seam of a and b.

        The later formed side is taken apart first. Equal merges happen from
        left to right, so on the right side an equal number crosses as well.
        """
        while True:
            if self.merged.get(_pair(a, b), limit) < limit:
                return False
            if a > b:
                if a < 256:
                    return True
                limit, a = a, self.right[a]
            else:
                if b < 256:
                    return True
                limit, b = b + 1, self.left[b]

    def _next_shorter(self, n: int) -> int | None:
        """The longest token that is a proper beginning of token n."""
        if n not in self.shorter:
            text = self.texts[n]
            self.shorter[n] = next((self.number[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in self.number), None)
        return self.shorter[n]

    def _longest(self, word: str, at: int) -> int | None:
        """The longest token at a byte of the word; None at its end."""
        rest = word[at : at + self.most]
        length = self.automaton.longest_prefix(rest)
        while length and rest[:length] not in self.number:
            length -= 1
        return self.number[rest[:length]] if length else None

    def _tokens(self, word: str) -> list[int]:
        if word in self.number:
            return [self.number[word]]
        texts, pairs, end = self.texts, self.pairs, len(word)
        taken: list[int] = []
        dead: set[int] = set()
        at, n = 0, self._longest(word, 0)
        while at < end:
            while n is not None:
                after = at + len(texts[n])
                if after not in dead:
                    if not taken:
                        break
                    pair = taken[-1] << 32 | n
                    if pair not in pairs:
                        pairs[pair] = self._seam_holds(taken[-1], n, len(texts))
                    if pairs[pair]:
                        break
                n = self._next_shorter(n)
            if n is None:
                dead.add(at)
                n = taken.pop()
                at -= len(texts[n])
            else:
                taken.append(n)
                at = after
                n = self._longest(word, at) if at < end else None
        return taken

    def __missing__(self, word: str) -> bytes:
        ids = self.former.get(word)
        if ids is None:
            ids = b"".join([self.ids[n] for n in self._tokens(word.encode().decode("latin-1"))])
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, little-endian in four bytes each."""
        if len(self) > KEPT_WORDS // 2:
            self.former = dict(self)
            self.clear()
        if len(self.pairs) > 4 * KEPT_WORDS:
            self.pairs.clear()
        if self.special_split is None:
            return b"".join(map(self.__getitem__, self.words.findall(text)))
        parts = self.special_split.split(text) if any(s in text for s in self.special) else [text]
        return b"".join(self.special.get(p) or b"".join(map(self.__getitem__, self.words.findall(p))) for p in parts)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are not UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self.offsets[tokens] - ends + lengths, lengths) + np.arange(total)
        return self.block[at].tobytes().decode("utf-8", "replace")


_ready: dict[int, BytePairs] = {}


def _worker_copy(definition) -> BytePairs:
    """One encoder per Python worker, whatever number of tasks it runs."""
    key = hash(definition.value)
    if key not in _ready:
        _ready.clear()
        _ready[key] = BytePairs(definition.value)
    return _ready[key]


def read_definition(path: str) -> str:
    """Read a vocabulary file (``tokenizers`` JSON, byte-level) on the driver."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids`` for every document, ids little-endian in four bytes each.

    Whole texts are encoded, of any length. A null text counts as empty and has
    no ids. Special tokens written out in a text become their own id. Repeated
    rows give repeated results, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _worker_copy(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [pairs.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(encode, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """Add the decoded ``text`` to rows with ``doc_id, ids``; null ids give an
    empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _worker_copy(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [pairs.decode(i or b"") for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    columns = encoded.select("doc_id", "ids")
    return columns.mapInArrow(decode, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
