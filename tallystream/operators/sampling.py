"""Repeatable draws: uniform with replacement, weighted, and one random
candidate per key.

Rows are numbered with the distributed helpers of
:mod:`tallystream.operators.ranking` and draws are matched by equi-joins, so
neither the candidates nor the draws pass through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_SEED, seeded_hash
from .ranking import global_row_number, global_running_sum, position_in_group


def draws(spark, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(draw, h)`` for draws 0..n-1 with their seeded hash."""
    return spark.range(n).select(F.col("id").alias("draw"), seeded_hash(F.col("id"), seed).alias("h"))


def uniform_with_replacement(candidates: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` draws ``(draw, key)``; candidates are numbered 0..N-1 by
    ascending key and draw d takes number h(d) mod N."""
    numbered = global_row_number(candidates.select(key), [F.col(key)], "_pos").withColumn("_pos", F.col("_pos") - 1)
    total = candidates.count()
    if total == 0:
        raise ValueError("no candidates to draw from")
    d = draws(candidates.sparkSession, n, seed).withColumn("_pos", F.pmod(F.col("h"), F.lit(total)))
    return d.join(numbered, "_pos").select("draw", key)


def weighted_draws(
    weights: DataFrame, key: str, weight: str, n: int, seed: int = DEFAULT_SEED, buckets: int = 1024
) -> DataFrame:
    """Exactly ``n`` draws ``(draw, key)`` with probability proportional to
    ``weight``.

    Keys in ascending order cover consecutive ranges ``[hi - weight, hi)`` of
    ``[0, S)``; draw d takes the key whose range holds h(d) mod S. The range
    lookup is an equi-join on a bucket of ``[0, S)``: each key is listed under
    every bucket its range touches (at most ``keys + buckets`` rows in all)
    and the draws under their own bucket.
    """
    positive = weights.where(F.col(weight) > 0).select(key, weight)
    ranged = global_running_sum(positive, [F.col(key)], weight, "_hi").withColumn("_lo", F.col("_hi") - F.col(weight))
    total = positive.agg(F.sum(weight)).first()[0]
    if not total:
        raise ValueError("no positive weight to draw from")
    width = -(-total // buckets)
    spans = ranged.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / width), F.floor((F.col("_hi") - 1) / width)))
    )
    d = draws(weights.sparkSession, n, seed).withColumn("_pos", F.pmod(F.col("h"), F.lit(total)))
    d = d.withColumn("_bucket", F.floor(F.col("_pos") / width))
    hit = d.join(spans, "_bucket").where((F.col("_pos") >= F.col("_lo")) & (F.col("_pos") < F.col("_hi")))
    return hit.select("draw", key)


def random_match(
    rows: DataFrame,
    row_key: str,
    group: str,
    candidates: DataFrame,
    candidate_key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Give each row one candidate of its group: candidates of a group are
    numbered 0..n-1 by ascending ``candidate_key`` and the row takes number
    h(row_key) mod n. Rows whose group has no candidate keep a NULL."""
    cands = candidates.select(group, candidate_key)
    numbered = position_in_group(cands, [group], [candidate_key], "_pos")
    sizes = cands.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    r = rows.select(row_key, group).join(sizes, group, "left")
    r = r.withColumn("_pos", F.pmod(seeded_hash(F.col(row_key), seed), F.col("_n")))
    return r.join(numbered, [group, "_pos"], "left").select(row_key, candidate_key)
