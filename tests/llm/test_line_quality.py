from __future__ import annotations

import random
import re
from collections import Counter

from odd_rows import ODD_TEXTS, documents, prose
from tallystream.llm.line_quality import clean, measure


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_counting_in_python(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + [prose(rng, n) for n in (9, 10, 80, 400)]
    texts += [" ".join(rng.choices("ab", k=k)) + "\n" + rng.choice("#$a") for k in range(3, 40)]
    texts += [t + "\n" + t for t in texts[-3:]] + [prose(rng, 50) + "\nsame line here\nsame line here\r\nsame line here"]
    texts += ["the " * 4000]
    rows = measure(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == _expected(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_lines_of_menus_and_boilerplate_go_first(spark):
    rng = random.Random(3)
    clean = prose(rng, 60)
    menu = "\n".join("home | news | about us | sport | contact" for _ in range(1)) + "\nlogin | register"
    texts = [clean, clean + "\nhome | news | about", menu + "\nWe use cookies on this site to serve you better.", "Ta%%% ri### mo$$$ len*** sha&&& ku%%% pel### dor$$$ vi*** on&&& ta%%%"]
    assert [r.kept for r in measure(documents(spark, texts)).orderBy("doc_id").collect()] == [True, True, False, False]
    assert measure(documents(spark, [])).count() == 0


def test_cleaned_text_is_without_its_menus(spark):
    first, second = prose(random.Random(4), 60), prose(random.Random(5), 60)
    page = f"home | news | about\n{first}\n\n{second}\nWe use cookies on this site."
    docs = documents(spark, [page, "login | register", None])
    cleaned = clean(docs.unionByName(docs))
    assert cleaned.columns == docs.columns
    assert [(r.doc_id, r.text, r.size) for r in cleaned.collect()] == [(0, f"{first}\n\n{second}", 1)] * 2


PROSE = [
    "Cookies are best when they are still warm. Melt the butter, add the sugar and stir until it is smooth. Bake the cookies for ten minutes, then let them cool.",
    "JavaScript is a language for web pages. It was written in ten days, and most browsers still run those first programs.",
    "Their newsletter came every Friday, and we read it aloud at breakfast. When it ended, we had to subscribe to a paper.",
    "The committee spent a whole afternoon on the privacy policy of the library before anyone spoke about the missing books.",
    "Quand les cookies sortent du four, il faut attendre un peu. Ma tante les servait toujours avec du lait froid et des cerises.",
    "Wer Cookies backen will, braucht Butter, Zucker und etwas Geduld. Der Teig ruht eine Stunde, dann kommt er in den Ofen.",
    "Las cookies se hornean diez minutos y se comen frías. Mi abuela guardaba siempre una caja llena detrás de los libros.",
]
FURNITURE_LINES = [
    "We use cookies to give you the best experience.", "Privacy policy", "Sign in", "© 2020 Example. All rights reserved.",
    "Nous utilisons des cookies pour améliorer votre expérience.", "Mentions légales", "Se connecter",
    "Wir verwenden Cookies, um Inhalte zu verbessern.", "Impressum", "Alle Cookies akzeptieren",
    "Utilizamos cookies para mejorar su visita.", "Aviso legal", "Iniciar sesión", "home | news | about",
]


def test_prose_about_cookies_stays_and_consent_lines_go(spark):
    docs = documents(spark, PROSE + [f"{line}\n{PROSE[1]}" for line in FURNITURE_LINES])
    assert [r.text for r in clean(docs).orderBy("doc_id").collect()] == PROSE + [PROSE[1]] * len(FURNITURE_LINES)


def test_verdict_agrees_with_labels(spark, sf01):
    """Nine in ten labelled documents at least are judged as people did."""
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    judged = measure(spark.read.parquet(f"{sf01}/documents.parquet")).join(labels, "doc_id").collect()
    for quality in (0, 1):
        rows = [r.kept == bool(quality) for r in judged if r.quality == quality]
        assert len(rows) > 20 and sum(rows) / len(rows) > 0.9
