from __future__ import annotations

import random

import pytest

from odd_rows import ODD_TEXTS, documents
from tallystream.llm.language import drop_unknown_language, identify, train

# Invented languages: each prefers its own syllables.
SYLLABLES = {"aa": "ta ri mo len ku".split(), "bb": "sch ung ein ver ß".split(), "cc": "ñe ción que los ta".split()}


def _sample(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80)))


def test_held_out_accuracy_and_scores(spark):
    rng = random.Random(9)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(450)]
    texts = [_sample(rng, lang) for lang in langs]
    docs = documents(spark, texts + ODD_TEXTS, langs=langs + [None, "aa"] * 5 + ["bb"])
    model = train(docs.where("doc_id % 3 <> 1"))
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.weights == 0).mean() > 0.5
    rows = {r.doc_id: r for r in identify(docs, model).collect()}
    held_out = range(1, len(texts), 3)
    assert sum(rows[i].lang_pred == langs[i] for i in held_out) / len(held_out) > 0.97
    assert all(0 <= r.score <= 1 for r in rows.values())
    odd = {t: rows[len(texts) + i].lang_pred for i, t in enumerate(ODD_TEXTS)}
    assert all(odd[t] == "und" for t in (None, "", " \n\t ", "\n\n", "1234 5678"))
    assert train(docs.where("doc_id % 3 <> 1")).temperature == model.temperature
    kept = drop_unknown_language(docs, model)
    assert kept.columns == docs.columns and kept.where("text IS NULL").count() == 0


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ODD_TEXTS, langs=[None] * len(ODD_TEXTS))
    assert {r.lang_pred for r in identify(docs, train(docs)).collect()} == {"und"}
    assert identify(documents(spark, []), train(docs)).count() == 0
    kept = {r.text for r in drop_unknown_language(docs, train(docs)).collect()}
    assert kept == {t for t in ODD_TEXTS if t and any(c.isalpha() for c in t)}


def test_no_language_is_left_out_silently(spark):
    docs = documents(spark, ["ta ri mo", "sch ung", "que los"], langs=["aa", "bb", "cc"])
    assert train(docs, most_languages=3).languages == ["aa", "bb", "cc"]
    with pytest.raises(ValueError, match="3 languages"):
        train(docs, most_languages=2)
