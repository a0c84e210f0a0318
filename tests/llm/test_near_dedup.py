from __future__ import annotations

import random
import re

import numpy as np

from odd_rows import ODD_TEXTS, documents, prose
from tallystream.llm import near_dedup
from tallystream.llm.near_dedup import drop_near_copies, near_copies, super_min_hash


def _shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(texts):
    sets = [_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def _edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = "changed%d" % rng.randrange(10**6)
    return " ".join(words)


def _texts():
    rng = random.Random(8)
    texts = list(ODD_TEXTS)
    for words in (20, 60, 150, 400):
        for _ in range(4):
            base = prose(rng, words)
            texts += [base, base.upper(), base.replace(" ", "\n ")]
            texts += [_edited(rng, base, k) for k in (1, 1, 2, 3, 5, 8, words // 20, words // 15, words // 12)]
    common = prose(rng, 60)
    texts += [common + " " + prose(rng, 50) for _ in range(30)]
    rng.shuffle(texts)
    return texts


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    texts = _texts()
    docs = documents(spark, texts)
    assert {r[0]: tuple(r[1:]) for r in near_copies(docs).collect()} == _expected(texts)
    monkeypatch.setattr(near_dedup, "AT_ONCE", 3)  # large buckets are compared in blocks
    assert {r[0]: tuple(r[1:]) for r in near_copies(docs).collect()} == _expected(texts)
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == {i for i, v in _expected(texts).items() if v[2]}


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    for size in (10, 200, 3000):
        items = rng.integers(0, 2**63, size + size // 2, "u8")
        a, b = items[:size], items[size // 2 :]  # a third of the union is shared
        same = np.mean(super_min_hash(a, 4096) == super_min_hash(b, 4096))
        assert abs(same - len(set(a) & set(b)) / len(set(items))) < 0.05


def test_no_rows(spark):
    assert near_copies(documents(spark, [])).count() == 0
    assert [tuple(r) for r in near_copies(documents(spark, [None, ""])).orderBy("doc_id").collect()] == [(0, 0, 0, True), (1, 0, 1, True)]
