"""Documents that were loaded more than once.

A table may hold the same row several times, for example after a load that was
run again. A join by id would then multiply those rows. The functions here work on
the pair of id and text instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import staged


def text_key() -> Column:
    """A number that tells apart the texts that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _packed(docs: DataFrame) -> DataFrame:
    """The rows as one column, beside names that cannot clash with theirs."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), text_key().alias("key"))


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["key"] == right["key"])


def take_once(docs: DataFrame) -> DataFrame:
    """The documents, of rows that repeat an id and its text only one.

    Where such rows differ in other columns, the choice is arbitrary but the same
    on every run. A null text counts as empty, and rows without an id are repeated
    when their texts are equal. Without repeated rows, nothing is shuffled but ids.
    """
    rows = _packed(docs)
    again = staged(rows.groupBy("id", "key").count().where("count > 1").select("id", "key"), "repeated-rows")
    if again.isEmpty():
        return docs
    single = rows.join(again, _same(rows, again), "left_anti")
    repeated = rows.join(again, _same(rows, again), "left_semi")
    first = repeated.groupBy("id", "key").agg(F.min_by("doc", F.xxhash64("doc")).alias("doc"))
    return single.select("doc.*").unionByName(first.select("doc.*"))


def leave_out(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents but for those whose ``id, key`` are in ``gone``."""
    rows = _packed(docs)
    return rows.join(gone, _same(rows, gone), "left_anti").select("doc.*")
