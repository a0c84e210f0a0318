from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from odd_rows import ODD_TEXTS, documents, prose
from tallystream.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def known():
    return Tokenizer.from_file(PATH)


def _texts():
    rng = random.Random(5)
    letters = ["a", "b", "th", "e", "ing", " ", "  ", "\n", "'s", "'", "1", "é", "漢", "🙂", "　", "\x1c", "\x85", "<|endoftext|>", "%%", "½"]
    mixed = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    runs = ["".join(rng.choices("aehnst", k=rng.randint(1, 200))) for _ in range(1000)]
    return ODD_TEXTS + mixed + runs + [prose(rng, 300), "a" * 3000, "ab" * 2000, "ÿĀ" * 50]


def test_ids_equal_the_tokenizers_library(known):
    pairs = byte_pairs.BytePairs(byte_pairs.read_definition(PATH))
    for text in _texts():
        expected = known.encode(text or "", add_special_tokens=False).ids
        ids = pairs.encode(text or "")
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)[:200]
        assert pairs.decode(ids) == known.decode(expected, skip_special_tokens=False)


def test_forgetting_words_changes_no_ids(known, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_WORDS", 20)
    pairs = byte_pairs.BytePairs(byte_pairs.read_definition(PATH))
    for text in _texts()[:500] * 2:
        assert np.frombuffer(pairs.encode(text or ""), "<u4").tolist() == known.encode(text or "", add_special_tokens=False).ids


def test_round_trip_on_spark(spark, known):
    definition = byte_pairs.read_definition(PATH)
    texts = _texts()[:300]
    rows = byte_pairs.decode_texts(byte_pairs.encode_texts(documents(spark, texts), definition), definition).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_pairs.encode_texts(documents(spark, []), definition).count() == 0
