"""Repeatable hashing for draws and samples.

Draws must not depend on partitioning, task order or reruns, so every random
choice is a hash of a seed and a row's own key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(value: Column, seed: int = DEFAULT_SEED) -> Column:
    """The integer whose hex digits are the first 8 characters of the
    lower-case hex MD5 digest of the text ``'<seed>:<value>'`` (0 to 2^32-1)."""
    text = F.concat(F.lit(f"{seed}:"), value.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def in_sample(one_in: int, *keys: Column) -> Column:
    """True for about one row in ``one_in``, decided by the row's key alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(one_in)) == 0
