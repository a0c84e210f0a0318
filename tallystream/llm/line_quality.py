"""Quality rules that clean a document line by line before judging it.

Lines that are menus, boilerplate or not prose are taken out first. A document
is rejected when too little of its text is left, or when it is very short or
repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .exact_dedup import ASCII_SPACE

WINDOW = 5
# Phrases of page furniture: consent notices, account links, legal footers.
PHRASES = {
    "en": r"we use cookies(?: to)?|uses cookies(?: to)?|use of cookies|by continuing to (?:use|browse)|accept (?:all )?cookies|cookie (?:policy|settings|preferences)"
    r"|privacy policy|terms of (?:use|service)|all rights reserved|enable javascript|javascript is (?:disabled|required)|sign (?:in|up)|log ?in"
    r"|subscribe(?: now| to (?:our|the) newsletter)|skip to (?:main )?content|read more|click here|back to top",
    "fr": r"utilisons des cookies(?: pour)?|utilise des cookies(?: pour)?|accepter (?:tous )?les cookies|tout accepter|politique de confidentialité|mentions légales"
    r"|conditions (?:générales )?d['’]utilisation|tous droits réservés|se connecter|s['’]inscrire|mot de passe oublié|s['’]abonner|lire la suite|cliquez ici"
    r"|activer javascript|aller au contenu|haut de page",
    "de": r"verwenden cookies(?:, um)?|verwendet cookies(?:, um)?|nutzt cookies(?:, um)?|cookies (?:akzeptieren|zulassen)|datenschutzerklärung|impressum|nutzungsbedingungen"
    r"|alle rechte vorbehalten|anmelden|einloggen|registrieren|passwort vergessen|newsletter abonnieren|weiterlesen|mehr lesen|hier klicken"
    r"|javascript aktivieren|zum inhalt springen|nach oben",
    "es": r"utilizamos cookies(?: para)?|utiliza cookies(?: para)?|aceptar (?:todas las )?cookies|política de (?:privacidad|cookies)|aviso legal|términos (?:de uso|y condiciones)"
    r"|todos los derechos reservados|iniciar sesión|registrarse|regístrate|contraseña olvidada|suscríbete|leer más|haz clic aquí|activar javascript|ir al contenido",
}
FURNITURE = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(PHRASES.values())})(?!\p{{L}})"
FIVE_WORDS = r"^\s*+(?:\S++\s++){4}\S"
END_OF_SENTENCE = r"[.!?…:;][\"'”»)]{0,3}\s*+$"


def _is_prose(line: Column) -> Column:
    """The line rules. Navigation: entries between bars or arrows. Punctuation:
    a twelfth of the line or more is symbols or doubled exclamation marks, or it
    has no letter. Boilerplate: phrases of page furniture make up a quarter of the
    line, or stand in a line that is no sentence."""
    bars = line.contains("|") | line.contains("»") | line.contains("›")
    menu = bars & line.rlike(r"[|»›].*[|»›]|^[^|]{1,60}\|[^|]{1,60}$")
    symbols = F.length(F.regexp_replace(line, r"[^#*$%&<>{}=\\~^]+", "")) + F.length(line) - F.length(F.regexp_replace(line, "!{2,}", ""))
    rest = F.regexp_replace(line, FURNITURE, "")
    phrases = F.length(line) - F.length(rest)
    furniture = (phrases > 0) & ((4 * phrases >= F.length(F.trim(line))) | ~(line.rlike(FIVE_WORDS) & line.rlike(END_OF_SENTENCE)))
    return ~menu & line.rlike(r"\p{L}") & (12 * symbols < F.length(line)) & ~furniture


def _has_word(line: Column) -> Column:
    return line.rlike(ASCII_SPACE.replace("[", "[^"))


def _repeated_words(hashes: Column) -> Column:
    """Sorted ``(hash, place)`` of all windows -> places of windows that occur
    twice or more, in order. Equal windows are neighbours."""
    n = F.size(hashes)
    twins = F.zip_with(
        F.slice(hashes, F.lit(1), n - 1),
        F.slice(hashes, F.lit(2), n - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    return F.sort_array(F.array_distinct(F.flatten(twins)))


def measure(docs: DataFrame, kept_share: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, prose_share, base_failed, kept``.

    ``prose_share`` is the part of the text, in characters of lines with a
    word, that the line rules leave. Below ``kept_share`` the document goes. A
    null text counts as empty and fails, as does any with under ten words.
    Windows are compared by 64-bit hash within one document. All work stays in
    the row, so a very long or repetitive text costs in proportion to its own
    length (times its logarithm), and repeated rows are judged alike.
    """
    text = F.col("text")
    words = F.array_remove(F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " "), "")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        words.alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.filter(F.split("text", "\n"), _has_word).alias("lines"),
    )
    codes = F.col("_codes")
    window = lambda w, i: F.xxhash64(w, *[F.get(codes, i + k) for k in range(1, WINDOW)])
    rows = rows.withColumn("_codes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.select(
        "doc_id",
        "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.length(F.array_join("lines", "")).alias("_chars"),
        F.length(F.array_join(F.filter("lines", _is_prose), "")).alias("_prose"),
        F.when(F.size("words") >= WINDOW, F.transform(F.slice(codes, F.lit(1), F.size(codes) - WINDOW + 1), window)).alias("_hashes"),
    )
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.cast("int").alias("i")))))
    rows = rows.withColumn("_placed", placed).drop("_hashes")
    rows = rows.withColumn("_places", F.when(F.col("_placed").isNotNull(), _repeated_words(F.col("_placed")))).drop("_placed")
    # A window covers five words, or as many as lie before the next one.
    after = F.slice("_places", F.lit(2), F.size("_places"))
    gaps = F.zip_with("_places", after, lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    covered = F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0)).cast("bigint")
    rows = rows.withColumn("n_repeat_words", covered)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.withColumn("prose_share", F.when(F.col("_chars") > 0, F.col("_prose") / F.col("_chars")).otherwise(0.0)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "prose_share",
        failed.alias("base_failed"),
        (~failed & (F.col("prose_share") >= kept_share)).alias("kept"),
    )


def clean(docs: DataFrame, kept_share: float = 0.5) -> DataFrame:
    """The documents that ``measure`` keeps, with only the lines that pass the
    line rules in their text; other columns are unchanged.

    Blank lines stay, so that paragraphs stay apart. Each row is judged and
    cleaned by itself, also when ids repeat.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    kept = measure(whole, kept_share).where("kept")
    lines = F.filter(F.split(F.col("doc_id")["text"], "\n"), lambda line: ~_has_word(line) | _is_prose(line))
    return kept.select(*[(F.array_join(lines, "\n") if c == "text" else F.col("doc_id")[c]).alias(c) for c in docs.columns])
