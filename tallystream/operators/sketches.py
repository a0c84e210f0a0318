"""Approximate answers with stated error for large-scale dashboards.

* Distinct viewers use HyperLogLog sketches (``hll_sketch_agg``), which stay
  small for videos with few viewers and are merged across partitions.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
  which return values of the data with a bounded rank error.
* Heavy hitters come from frequent-items sketches (``approx_top_k``), which
  hold a fixed number of videos however many there are.
* Audiences shared by two categories come from theta sketches, which can be
  intersected and subtracted.
* Shares come from a 1-in-100 sample chosen by hashing each record's
  position, so reruns and any partitioning pick the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import in_sample
from ..sources.storage import staged

# Log2 of the most registers a viewer sketch takes; 2^14 give an error of 0.8%.
VIEWER_REGISTERS = 14
# Rank accuracy of percentile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Videos that a frequent-items sketch tracks: counts are at most 3.5 / 12288 of all visits too high.
TRACKED_VIDEOS = 12_288
# Log2 of the viewers that an audience sketch holds before it estimates.
THETA_SIZE = 14


def approx_unique_viewers(visits: DataFrame, registers: int = VIEWER_REGISTERS) -> DataFrame:
    """Per non-NULL video: exact visits and estimated distinct viewers."""
    return (
        visits.where(F.col("id_video").isNotNull())
        .groupBy("id_video")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id_user", registers)), F.lit(0)).cast("double").alias("viewers_est"),
        )
    )


def daily_view_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day: number of videos and approximate p50, p90, p99 of their views."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("day").agg(F.count(F.lit(1)).alias("videos"), q.alias("q")).select(
        "day",
        "videos",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(visits: DataFrame, k: int = 100, tracked: int = TRACKED_VIDEOS) -> DataFrame:
    """Up to ``k`` most visited videos with estimated counts, which are never
    too low. Every video above 1/k of the visits is among them."""
    known = visits.where(F.col("id_video").isNotNull())
    top = known.agg(F.expr(f"approx_top_k(id_video, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("id_video"), F.col("count").alias("views_est"))


def sampled_share(visits: DataFrame, catalogue: DataFrame, one_in: int = 100) -> DataFrame:
    """Per canonical category: sampled visits and the estimated share of all
    visits of catalogue videos. The sample filter only reads the position
    columns, so it can run before decoding."""
    sample = visits.where(in_sample(one_in, F.col("topic_partition"), F.col("topic_offset")))
    counts = (
        sample.groupBy("id_video")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(catalogue.select("id_video", "category"), "id_video")
        .groupBy("category")
        .agg(F.sum("n").cast("bigint").alias("sampled"))
    )
    # One row per category: a global window over this small table is cheap.
    return counts.withColumn("share_est", F.col("sampled") / F.sum("sampled").over(Window.partitionBy()))


def audience_overlap(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(category_a, category_b, shared, only_a, only_b)`` for each pair of
    categories: estimated viewers of both, and of one alone.

    Each category's viewers are kept as a theta sketch of bounded size. Up to
    ``2 ** THETA_SIZE`` viewers the sketches are exact; beyond, errors stay near 1%
    of the viewers of both categories together.
    """
    seen = visits.where("id_user IS NOT NULL").select("id_user", "id_video").distinct()
    sketch = seen.join(catalogue.select("id_video", "category"), "id_video").groupBy("category").agg(F.theta_sketch_agg("id_user", THETA_SIZE).alias("viewers"))
    sketch = staged(sketch, "category-viewers")  # one row per category
    a, b = (sketch.toDF(f"category_{x}", f"_{x}") for x in "ab")
    size = lambda s: F.theta_sketch_estimate(s).cast("double")
    return a.join(b, F.col("category_a") < F.col("category_b")).select(
        "category_a",
        "category_b",
        size(F.theta_intersection("_a", "_b")).alias("shared"),
        size(F.theta_difference("_a", "_b")).alias("only_a"),
        size(F.theta_difference("_b", "_a")).alias("only_b"),
    )
