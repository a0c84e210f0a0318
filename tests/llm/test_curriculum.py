from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from odd_rows import ODD_TEXTS, documents, prose
from tallystream.llm.curriculum import mix, plan_mix


def _targets(words):
    """Share out again and again until no source is above its limit."""
    weights = dict(zip(sorted(words, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(words)))
    left, fixed = 1.5 * sum(words.values()), {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in fixed}
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in open_ if share[s] > 2 * words[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = 2 * words[s]
            left -= fixed[s]


def test_targets_and_words_taken(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 200)) for _ in range(150)]
    sources = [rng.choice([None, "b", "b", "b", "a", "ä", "c", "Z"]) if i else "only null" for i in range(len(texts))]
    docs = documents(spark, texts, sources=sources)
    rows = plan_mix(docs).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0d]+", t or "")) for i, t in enumerate(texts)}
    words = defaultdict(int)
    for i, s in enumerate(sources):
        words[s] += size[i]
    targets, taken = _targets(words), defaultdict(int)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], words[r.source])
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r.size
        assert (r.position is None) == (r.taken == 0)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in words)
    times = [r.position for r in rows if r.position is not None]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1
    assert rows == plan_mix(docs).collect()
    assert mix(docs).columns == docs.columns


def test_no_rows(spark):
    assert plan_mix(documents(spark, [])).count() == 0
    assert plan_mix(documents(spark, [None, ""])).count() == 2
