"""Repeatable samples of a fixed size per group, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..sources.storage import staged


def hash_sample(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """Group and key of ``most`` rows of each group, or of all if it has fewer:
    those whose key has the smallest hash.

    The groups are counted first. Only rows whose hash lies below a limit that
    about twice as many rows meet go on to be ranked, so the task that ranks a
    group receives few more rows than it keeps, however large the group is.
    """
    rows = rows.select(group, key)
    hashed = rows.withColumn("_hash", F.xxhash64(key, F.lit(11)))
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed(group, "_group")
    # Hashes are spread evenly over all 64-bit integers.
    share = F.least(F.lit(1.0), (2.0 * most + 100) / F.col("_n"))
    near = hashed.join(sizes, F.col(group).eqNullSafe(F.col("_group"))).where(F.col("_hash") / 2.0**64 + 0.5 <= share)
    chosen = top_k_per_group(near, [group], [F.asc("_hash"), F.asc(key)], most)
    return staged(chosen.select(*rows.columns), "group-sample")
