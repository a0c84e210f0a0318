"""Keyed aggregates: counts, newest totals, distinct values and previews.

Every aggregate here is algebraic, so Spark runs it as a partial aggregate
before the shuffle and a final one after it; a hot key costs one partial row
per input partition, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key as ``(key, name)``. Duplicates count; NULL is one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def max_by_key(df: DataFrame, key: str, value: str = "count") -> DataFrame:
    """Largest ``value`` per key; the output keeps the value column's name.

    Used to collapse a change feed of absolute totals to the newest total,
    which is correct because totals never fall.
    """
    return df.groupBy(key).agg(F.max(value).alias(value))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of the given columns."""
    return df.select(*cols).distinct()


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest non-NULL key: a repeatable preview.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition.
    """
    return df.where(F.col(key).isNotNull()).orderBy(key).limit(n)
