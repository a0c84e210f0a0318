"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, size int, _chars string"


def documents(spark, texts, langs=None, sources=None):
    """A documents table with extra columns whose names clash with those that
    the operators use inside."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(t or ""), "x", 1, "y")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng: random.Random, words: int) -> str:
    """Invented words; sentences and lines of varying length."""
    syllables = ["ta", "ri", "mo", "len", "sha", "ku", "pel", "dor", "vi", "ön", "é"]
    out = []
    for _ in range(words):
        out.append("".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice([" "] * 8 + [". ", ".\n"]))
    return "".join(out).strip() + "."


ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "a b c d e", "a b c d e a b c d e", "x" * 5000, "é\x0b\x0c é 漢字 🙂", "\n\n", "1234 5678"]
