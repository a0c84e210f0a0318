"""Ranked search against a direct computation of every score."""

from __future__ import annotations

import math
import random
import re

import numpy as np
from odd_rows import ODD_TEXTS, documents, prose

from tallystream.llm import lexical_search
from tallystream.llm.lexical_search import TERM, rank_documents


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, k=10):
    counts = [terms_of(t) for t in texts]
    n_docs, n_terms = sum(map(bool, counts)), sum(map(len, counts))
    df = {}
    for words in counts:
        for w in set(words):
            df[w] = df.get(w, 0) + 1
    out = []
    for item, text in items.items():
        scores = []
        for doc, words in enumerate(counts):
            m = 10 + 90 * len(words) * n_docs // max(n_terms, 1)
            score = 0
            for t in set(terms_of(text)) & set(words):
                tf = words.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_terms_are_found_across_steps(monkeypatch):
    monkeypatch.setattr(lexical_search, "STEP", 50)
    texts = [prose(random.Random(k), 30) for k in range(9)] + ["", "x" * 300 + " end", "", "Ab1é"]
    data = np.frombuffer("".join(texts).encode(), "u1")
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    runs = list(lexical_search._find_terms(data, offsets, 20))
    owners, codes = (np.concatenate([r[k] for r in runs]) for k in (1, 2))
    words = [(i, w) for i, t in enumerate(texts) for w in terms_of(t)]
    assert np.concatenate([r[0] for r in runs]).tolist() == [i for i, _ in words]
    short = [(i, w) for i, w in words if len(w.encode()) <= 20]
    assert owners.tolist() == [i for i, _ in short]
    assert codes.tolist() == lexical_search._codes([w for _, w in short]).tolist()


def test_equals_a_direct_computation(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(300)]
    texts += texts[:40] + [texts[0]] * 30 + ODD_TEXTS + [prose(rng, 3000), texts[5].upper()]
    items = {i: " ".join(rng.choice(texts[:300]).split()[:20]) for i in range(12)} | {12: "", 13: None, 14: "nowhere-else", 15: "X" * 5000 + " é"}
    table = spark.createDataFrame([(i, t, 0) for i, t in items.items()] + [(3, items[3], 1)], "item_id bigint, text string, n int")
    docs = documents(spark, texts).repartition(3)
    want = expected(texts, items)
    assert sorted(map(tuple, rank_documents(docs, table).collect()), key=str) == want
    assert sorted(map(tuple, rank_documents(docs, table, terms_at_once=50).collect()), key=str) == want


def test_empty_tables(spark):
    items = spark.createDataFrame([(None, "a b")], "item_id bigint, text string")
    assert rank_documents(documents(spark, []), items).collect() == []
    assert rank_documents(documents(spark, ["a b"]), items.limit(0)).collect() == []
    assert [r.item_id for r in rank_documents(documents(spark, ["a b", "c"]), items).collect()] == [None]


def test_bounds_leave_out_most_documents():
    """Only leaves that can hold one of the best documents are scored."""
    rng = np.random.default_rng(1)
    n, width = 4000, 300
    owner = np.repeat(np.arange(n), 12)
    term = np.concatenate([rng.choice(width, 12, replace=False, p=(p := 1 / np.arange(1, width + 1)) / p.sum()) for _ in range(n)])
    trie = lexical_search.Trie(np.arange(n), np.full(n, 100), owner, term, np.ones(len(term), "i8"), 1000 + np.arange(width) * 20)
    scored = []

    class Counted(lexical_search.Best):
        def add(self, scores, ids):
            scored.extend(ids)
            super().add(scores, ids)

    best = Counted(10)
    lexical_search.search(trie, term[owner == 7], best)
    assert best.rows[0][1] == 7
    assert len(scored) < n / 2
