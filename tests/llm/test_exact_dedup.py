from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from odd_rows import ODD_TEXTS, documents, prose
from tallystream.llm.exact_dedup import drop_copies, find_copies


def _expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    return {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g
    }


def test_copies_match_grouping_in_python(spark):
    rng = random.Random(1)
    base = [prose(rng, 30) for _ in range(20)]
    texts = ODD_TEXTS + base + [t.replace(" ", "  ") for t in base[:7]] + [base[3]] * 60 + [base[4]] * 3
    rng.shuffle(texts)
    rows = find_copies(documents(spark, texts), frequent_share=0.1).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == _expected(texts)
    kept = drop_copies(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in _expected(texts).items() if v[2]}


def test_no_rows(spark):
    assert find_copies(documents(spark, [])).count() == 0
