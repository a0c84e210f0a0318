"""Text rules shared by several jobs: id text, canonical catalogue values,
contact masking and the wire format of visit times.

All time formatting assumes a UTC session (see :func:`tallystream.config.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SEPARATOR = "_"


def composite_id(*parts: Column) -> Column:
    """Parts joined by underscores; NULL as soon as one part is NULL.

    Integers print as plain decimals. Timestamps print as
    ``yyyy-MM-dd HH:mm:ss`` plus the fraction of the second with trailing
    zeros removed (no dot for a whole second), which is Spark's string form.
    ``concat`` is used on purpose: ``concat_ws`` would skip NULL parts.
    """
    pieces = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(ID_SEPARATOR))
        pieces.append(part.cast("string"))
    return F.concat(*pieces)


def wire_time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` and, unless the microseconds are zero, a dot and
    six fraction digits: the producer's text form of a visit time."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.coalesce(fraction, F.lit("")))


def canonical_category(category: Column) -> Column:
    """Outer white space removed and upper-cased: ``' music '`` -> ``MUSIC``."""
    return F.upper(trimmed(category))


def trimmed(text: Column) -> Column:
    """Leading and trailing white space removed; inner text kept as is."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def masked_email(email: Column) -> Column:
    """Trimmed, lower-cased address whose local part (before the last ``@``)
    becomes its first character followed by ``***``."""
    clean = F.lower(trimmed(email))
    return F.regexp_replace(clean, r"^(.).*(@[^@]*)$", "$1***$2")


def masked_phone(phone: Column) -> Column:
    """Every digit but the last two replaced by ``#``; other characters kept."""
    return F.regexp_replace(phone, r"\d(?=(?:\D*\d){2})", "#")
