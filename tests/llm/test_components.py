from __future__ import annotations

import random

from tallystream.llm.components import components


def _expected(edges):
    label = {x: x for e in edges if None not in e for x in e}
    for _ in label:
        for a, b in edges:
            if a is not None and b is not None:
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(2000, 2000 + k) for k in range(50)] + [(3000 - k, 3000) for k in range(50)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(7777, 7777), (None, 1), (5, None), (8, 9), (9, 8)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    assert {r.node: r.component for r in components(df, "a", "b").collect()} == _expected(edges)
    words = df.selectExpr("concat('n', a) as a", "concat('n', b) as b")
    text = [(None if a is None else f"n{a}", None if b is None else f"n{b}") for a, b in edges]
    assert {r.node: r.component for r in components(words, "a", "b").collect()} == _expected(text)
    assert components(df.limit(0), "a", "b").collect() == []
