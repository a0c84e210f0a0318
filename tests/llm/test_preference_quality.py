from __future__ import annotations

import random

import numpy as np
from odd_rows import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from tallystream.llm import preference_quality
from tallystream.llm.preference_quality import features, judge, train
from tallystream.llm.samples import hash_sample


def _spoiled(rng, text):
    """Made-up bad text: shouting, marks after words, or words said many times."""
    words = text.split()
    way = rng.randrange(3)
    return " ".join([w.upper() + "!!" for w in words] if way == 0 else [w + rng.choice(["$$$", "&&&"]) for w in words] if way == 1 else [w for w in words for _ in range(6)])


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    texts, good = [], []
    for _ in range(500):
        good.append(int(rng.random() < 0.8))
        text = prose(rng, rng.randint(5, 120))
        texts.append(text if good[-1] else _spoiled(rng, text))
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, q, None) for i, q in enumerate(good)] + [(501, None, 1), (502, 7, 1)], "doc_id bigint, quality int, text string")
    model = train(docs, labels.where("doc_id % 4 <> 0"))
    rows = {r.doc_id: r for r in judge(docs, model).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    held_out = range(0, 500, 4)
    assert sum(rows[i].predicted == good[i] for i in held_out) / len(held_out) > 0.95
    assert rows[500].score == rows[501].score  # null and empty
    again = train(docs.repartition(5), labels.where("doc_id % 4 <> 0"))
    assert np.allclose(again.weights, model.weights)


def test_every_labelled_document_is_learned_from(spark):
    for good, bad in ((130, 45), (3, 100), (20, 20)):
        rows = spark.range(good + bad).select(F.col("id").alias("doc_id"), (F.col("id") < good).cast("int").alias("label"))
        parts = {}
        for r in preference_quality._parts(rows, good, bad, 20).collect():
            parts.setdefault(r.part, {0: [], 1: []})[r.label].append(r.doc_id)
        assert {i for p in parts.values() for ids in p.values() for i in ids} == set(range(good + bad))
        assert all(1 <= len(ids) == len(set(ids)) <= 20 for p in parts.values() for ids in p.values())


def test_texts_are_not_moved_to_their_labels(spark):
    docs = documents(spark, ["a good text.", "BAD!! TEXT!!", None])
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id bigint, quality int")
    rows = preference_quality._labelled(docs, labels)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")  # the join reads features
    assert sorted((r.doc_id, r.label) for r in rows.collect()) == [(0, 1), (1, 0), (2, 0)]


def test_the_cut_counts_all_labelled_documents(spark):
    rng = random.Random(4)
    texts = [prose(rng, 40) if i % 4 else _spoiled(rng, prose(rng, 40)) for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    judged = judge(docs, train(docs, labels, per_label=30)).collect()
    assert sum(r.predicted == 0 for r in judged) == 50
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in judged) > 190


def test_labels_of_one_kind_or_none(spark):
    docs = documents(spark, ["a good text.", None])
    labels = spark.createDataFrame([(0, 1)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        assert {r.predicted for r in judge(docs, train(docs, known)).collect()} == {1}
    assert judge(docs.limit(0), train(docs, labels)).collect() == []


def test_long_texts_are_read_in_steps(monkeypatch):
    text = prose(random.Random(1), 2000)
    whole = features(text)
    monkeypatch.setattr(preference_quality, "STEP", 700)
    assert np.allclose(features(text), whole)


def test_samples_have_the_smallest_hashes(spark):
    rows = spark.range(20_000).selectExpr("if(id < 30, null, 'a') as kind", "id", "'x' as _n")
    sample = hash_sample(rows, "kind", "id", 50)
    assert sample.columns == ["kind", "id"]
    assert sorted((r.kind or "", r["count"]) for r in sample.groupBy("kind").count().collect()) == [("", 30), ("a", 50)]
    first = rows.where("kind = 'a'").orderBy(F.expr("xxhash64(id, 11)")).limit(50)
    assert {r.id for r in first.collect()} == {r.id for r in sample.where("kind = 'a'").collect()}
