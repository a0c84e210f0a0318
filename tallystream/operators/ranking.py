"""Ranks, running sums and top-k lists without single-task windows.

A window without ``partitionBy`` (or one whose partition key is hot) sorts all
of its rows in one task. The helpers here number rows across the whole
cluster instead: the rows are range-partitioned on the sort key, each range
numbers its own rows, and a small table of per-range sizes (one row per
partition, a proven bound) turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import staged

_PID = "_range_id"
_LOCAL = "_local_pos"


def _stored_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows with the number of their range, written once and read back.

    Range bounds come from a sample of the rows, so two evaluations of the
    same ranges may disagree. Local numbers and range sizes must come from one
    stored copy.
    """
    return staged(df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()), "ordered-ranges")


def _add_offsets(local: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """Turn the local numbers into global ones; ``sizes`` has one row per range
    with what the range adds to all later ones, so it is safe to broadcast."""
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    total = (F.col("_off") + F.col(_LOCAL)).cast("bigint")
    return local.join(F.broadcast(offsets), _PID).withColumn(name, total).drop(_PID, _LOCAL, "_off")


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Append ``name`` = 1, 2, ... in the given total order.

    The order must be total (end with a unique key) for the numbering to be
    repeatable.
    """
    ranged = _stored_ranges(df, order)
    local = ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PID).orderBy(*order)))
    return _add_offsets(local, ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n")), name)


def global_running_sum(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Append ``name`` = running sum of ``value`` up to and including each row."""
    ranged = _stored_ranges(df, order)
    window = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(_LOCAL, F.sum(value).over(window))
    return _add_offsets(local, ranged.groupBy(_PID).agg(F.sum(value).alias("_n")), name)


def position_in_group(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Append ``name`` = 0, 1, ... within each group, in ``order``.

    Rows are numbered globally in (group, order); subtracting the first number
    of each group (a small aggregate, one row per group) gives the position
    within it. No group is ever gathered in one task.
    """
    numbered = global_row_number(df, [F.col(c) for c in group + order], "_g")
    starts = numbered.groupBy(*group).agg(F.min("_g").alias("_g0"))
    return numbered.join(starts, group).withColumn(name, F.col("_g") - F.col("_g0")).drop("_g", "_g0")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their rank 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle (``WindowGroupLimit``): every map task forwards at most
    ``k`` rows per group, so the task that ranks a group receives at most
    ``k`` rows per map task however many items the group holds.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
