"""Exact copies of documents, with frequent texts split off before the shuffle.

Texts are compared by the SHA-256 of their characters without ASCII white
space. A Misra-Gries pass (``freqItems``) names the few digests that may hold
a large share of all rows; their exact winners are counted with map-side
aggregation and broadcast, so rows of a text copied millions of times never
meet in one task. All other digests take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import staged
from .repeated_rows import leave_out, take_once, text_key

ASCII_SPACE = r"[\x20\x09-\x0D]+"
_DIGEST = "text_sha256"


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: its number of rows and the row that stays."""
    best = F.min(F.struct((-F.col("_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key"))
    return rows.groupBy(_DIGEST).agg(F.count(F.lit(1)).alias("group_size"), best.alias("_best")).select(
        _DIGEST, F.col("_best.doc_id").alias("keep_id"), F.col("_best._key").alias("_keep_key"), "group_size"
    )


def _judged(docs: DataFrame, frequent_share: float) -> DataFrame:
    """Each row beside the one that stays of its text. ``_key`` tells apart texts
    that share an id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = staged(
        docs.select(
            "doc_id",
            F.sha2(F.regexp_replace(text, ASCII_SPACE, ""), 256).alias(_DIGEST),
            F.length(text).alias("_chars"),
            text_key().alias("_key"),
        ),
        "text-digests",
    )
    named = digests.freqItems([_DIGEST], frequent_share).select(F.explode(f"{_DIGEST}_freqItems").alias(_DIGEST))
    frequent = staged(_winners(digests.join(F.broadcast(named), _DIGEST, "left_semi")), "frequent-texts")

    hot = digests.join(F.broadcast(frequent), _DIGEST)
    rest = digests.join(F.broadcast(frequent.select(_DIGEST)), _DIGEST, "left_anti")
    return hot.unionByName(rest.join(_winners(rest), _DIGEST))


def find_copies(docs: DataFrame, frequent_share: float = 0.001) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest
    ``doc_id``. A null text counts as empty, and all empty texts are copies of
    each other. A null id stays only when no other row of its group has an id.
    Rows that repeat an id and its text share their fate. An empty table gives no
    rows, and columns other than ``doc_id`` and ``text`` are ignored.

    At most ``1 / frequent_share`` digests are treated as frequent, which
    bounds both broadcasts. A frequent digest that the Misra-Gries pass missed
    would only take the ordinary path, with the same result.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return _judged(docs, frequent_share).select("doc_id", "keep_id", "group_size", kept, _DIGEST)


def drop_copies(docs: DataFrame, frequent_share: float = 0.001) -> DataFrame:
    """One document of each text, columns unchanged.

    A row that was loaded several times stays once. Where one id stands for
    several texts, each text is judged for itself.
    """
    docs = take_once(docs)
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_key") == F.col("_keep_key"))
    gone = _judged(docs, frequent_share).where(~stays).select(F.col("doc_id").alias("id"), F.col("_key").alias("key"))
    return leave_out(docs, staged(gone, "text-copies"))
