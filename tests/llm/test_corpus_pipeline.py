"""All stages on made-up documents, and on the same table loaded twice."""

from __future__ import annotations

import os
import random

import pytest
from odd_rows import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

import corpus_pipeline
from tallystream.llm import curriculum, exact_dedup, near_dedup
from tallystream.sources.storage import staged


def _made_up(spark):
    rng = random.Random(6)
    base = [prose(rng, 60) for _ in range(40)]
    near = [t + " more." for t in base[:10]]
    texts = ODD_TEXTS + base + near + base[5:15]
    docs = documents(spark, texts, sources=[rng.choice(["a", "b", None]) for _ in texts])
    return docs.withColumn("_position", F.lit(1)), texts


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_a_table_loaded_twice_gives_the_same_corpus(spark, tmp_path):
    docs, _ = _made_up(spark)
    found = []
    for name, table in (("once", docs), ("twice", docs.unionByName(docs))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        found.append(sorted(map(tuple, corpus_pipeline.run(spark, str(tmp_path / name)).select("position", "doc_id", "ids").collect())))
    assert found[0] == found[1]
    assert [row[0] for row in found[0]] == list(range(len(found[0])))


def test_positions_follow_the_training_order(spark):
    docs, _ = _made_up(spark)
    mixed = curriculum.mix(docs)
    assert mixed.columns == docs.columns
    placed = curriculum.stored_order(staged(mixed, "mixed")).orderBy("position").select("doc.doc_id").collect()
    assert placed == mixed.select("doc_id").collect()
    plan = curriculum.plan_mix(docs).where("taken > 0").collect()
    first = {r.doc_id: r.position for r in plan}
    seen, times = set(), []
    for (doc,) in placed:
        if doc not in seen:
            times.append(first[doc])
        seen.add(doc)
    assert times == sorted(times)


def test_one_id_with_two_texts_loses_neither(spark):
    rng = random.Random(3)
    texts = [prose(rng, 30) for _ in range(4)]
    docs = documents(spark, [texts[0], texts[1], texts[2], texts[0], texts[3]]).withColumn("doc_id", F.expr("if(doc_id = 4, 3, doc_id)"))
    doubled = docs.unionByName(docs)  # id 3 stands for a copy and for a text of its own
    for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
        kept = [r.text for r in drop(doubled).collect()]
        assert set(kept) == set(texts)
    assert sorted(r.text for r in exact_dedup.drop_copies(doubled).collect()) == sorted(texts)
    assert curriculum.mix(doubled).groupBy("doc_id", "text").count().where("count > 2").count() == 0


def test_rows_without_an_id(spark):
    docs = documents(spark, ["a b c.", "d e f.", "a b c."]).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == ["a b c.", "d e f."]
