"""Keyed table maintenance as functions of (target, incoming) DataFrames.

Each function returns the new content of the target; writing it is the job of
a table (see :mod:`tallystream.sources.storage` and
:mod:`tallystream.sources.sqlstore`), which makes the change visible at once.
Key sets are never collected to the driver: membership tests are semi and
anti joins, which Spark plans as broadcast joins when the key side is small
enough by measured size and as shuffle joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NullKeyError(ValueError):
    """Incoming rows carry a NULL key, which can never be matched or replaced."""


def reject_null_keys(incoming: DataFrame, key: str) -> None:
    """Raise :class:`NullKeyError` if any incoming row has a NULL key.

    The check is one short-circuiting job (``limit(1)``), run before anything
    is written so that the target stays unchanged.
    """
    if incoming.where(F.col(key).isNull()).limit(1).count() > 0:
        raise NullKeyError(f"incoming rows with NULL {key}")


def additive_merge(
    current: DataFrame,
    increments: DataFrame,
    key: str = "id_video",
    value: str = "count",
    null_keys_match: bool = False,
) -> DataFrame:
    """Add increments into stored totals.

    A non-NULL key in both inputs gets the sum of the two values; a key in
    one input keeps its row. NULL keys never match, so stored and incoming
    NULL-key rows stay separate rows, unless ``null_keys_match`` makes NULL
    one key like any other. Other stored columns keep their values.
    Merging ``a`` then ``b`` equals merging their per-key sum, and an empty
    increment leaves the totals unchanged.

    Written as a union and one aggregate rather than a join: the aggregate
    combines map-side, so a hot key costs one row per partition, and the
    stored side is never broadcast.
    """
    others = [c for c in current.columns if c not in (key, value)]
    inc = increments.select(key, value)
    for c in others:
        inc = inc.withColumn(c, F.lit(None).cast(current.schema[c].dataType))
    both = current.select(key, value, *others).unionByName(inc)
    if null_keys_match:
        return both.groupBy(key).agg(
            F.sum(value).cast("bigint").alias(value), *[F.first(c, ignorenulls=True).alias(c) for c in others]
        ).select(*current.columns)
    keyed = (
        both.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(value).cast("bigint").alias(value), *[F.first(c, ignorenulls=True).alias(c) for c in others])
    )
    unkeyed = both.where(F.col(key).isNull())
    return keyed.unionByName(unkeyed).select(*current.columns)


def insert_new_keys(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Target rows plus incoming rows whose key the target does not hold.

    Several incoming rows with one new key are all kept. Running it again on
    its own result adds nothing.
    """
    new_rows = incoming.join(target.select(key).distinct(), key, "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def delete_by_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in ``keys``; every row of a listed key
    goes. An empty key set leaves the target as it is."""
    return target.join(keys.select(key).distinct(), key, "left_anti").select(*target.columns)


def replace_by_key(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Keyed replace: remove all target rows of each incoming key, then add
    all incoming rows. An incoming row wins even over a larger old value."""
    kept = delete_by_keys(target, incoming, key)
    return kept.unionByName(incoming.select(*target.columns))


def flag_new_keys(incoming: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``(key, is_new)`` per incoming row; repeated target keys do not
    multiply rows because the target side is reduced to distinct keys."""
    stored = target.select(key).distinct().withColumn("_stored", F.lit(True))
    return incoming.select(key).join(stored, key, "left").select(key, F.col("_stored").isNull().alias("is_new"))


def new_keys(incoming: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Incoming keys that occur nowhere in the target."""
    return incoming.select(key).join(target.select(key), key, "left_anti")


def rows_for_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in ``keys``; each row appears once whatever the size
    of the key set, and NULL keys never match."""
    return rows.join(keys.select(key), key, "left_semi")
