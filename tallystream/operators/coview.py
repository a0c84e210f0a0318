"""Co-viewing: video pairs in the same user-day basket, related videos and
clusters of strongly co-viewed videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import exact_partitions, shared_root
from ..sources.storage import staged
from .ranking import top_k_per_group

#: Pairs that a task generates, and counts after the shuffle, on average.
PAIRS_PER_TASK = 1_000_000


def basket_items(visits: DataFrame) -> DataFrame:
    """``(id_user, day, id_video)``: the distinct videos of each user-day basket."""
    known = visits.where(F.col("id_user").isNotNull() & F.col("id_video").isNotNull() & F.col("visit_date").isNotNull())
    return known.select("id_user", F.to_date("visit_date").alias("day"), "id_video").distinct()


def count_pairs(items: DataFrame, max_videos: int = 100) -> int:
    """Number of pairs in all baskets with at most ``max_videos`` videos."""
    size = F.col("count")
    kept = items.groupBy("id_user", "day").count().where(size <= max_videos)
    return int(kept.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0)


def baskets(items: DataFrame, max_videos: int = 100) -> DataFrame:
    """``(id_user, day, videos)``: the sorted distinct videos of each user-day
    basket with at most ``max_videos`` videos; larger baskets are crawler
    traffic and are left out.

    No list ever holds more than ``max_videos + 1`` ids, however busy a crawler is.
    """
    basket = ["id_user", "day"]
    listed = top_k_per_group(items, basket, [F.asc("id_video")], max_videos + 1)
    lists = listed.groupBy(*basket).agg(F.sort_array(F.collect_list("id_video")).alias("videos"))
    return lists.where(F.size("videos") <= max_videos)


def basket_pairs(lists: DataFrame) -> DataFrame:
    """``(video_a, video_b)``: every pair with ``video_a < video_b`` of each sorted
    list of distinct ids."""
    first = lists.select("videos", F.posexplode("videos").alias("at", "video_a"))
    later = F.slice("videos", F.col("at") + 2, F.size("videos"))
    return first.select("video_a", F.explode(later).alias("video_b"))


def coview_pairs(visits: DataFrame, max_videos: int = 100, min_baskets: int = 2) -> DataFrame:
    """``(video_a, video_b, baskets)`` with ``video_a < video_b`` for pairs that
    share at least ``min_baskets`` baskets.

    Pairs are generated inside one basket only (at most ``max_videos``
    videos, so at most ``max_videos * (max_videos - 1) / 2`` pairs), in one
    pass over the baskets with no self-join; pair counts are combined
    map-side before they are shuffled.

    Small baskets hold very many pairs, so their bytes say little about the memory
    that counting takes. The number of tasks follows from the number of pairs, and
    what a task holds does not grow with the visits.
    """
    spark = visits.sparkSession
    items = staged(basket_items(visits), "basket-items")
    with exact_partitions(spark, 1 + count_pairs(items, max_videos) // PAIRS_PER_TASK):
        counts = basket_pairs(baskets(items, max_videos)).groupBy("video_a", "video_b").agg(F.count(F.lit(1)).alias("baskets"))
        return staged(counts.where(F.col("baskets") >= min_baskets), "coview-pairs")


def related(pairs: DataFrame, k: int = 5) -> DataFrame:
    """For each video, its ``k`` most co-viewed videos (ties to the smaller id).
    The two directions of the pairs are cut to ``k`` in tasks of their own, so that
    none has to sort every pair twice."""
    forth = pairs.select(F.col("video_a").alias("id_video"), F.col("video_b").alias("related_video"), "baskets")
    back = pairs.select(F.col("video_b").alias("id_video"), F.col("video_a").alias("related_video"), "baskets")
    both = forth.unionByName(back)
    ranked = top_k_per_group(both, ["id_video"], [F.desc("baskets"), F.asc("related_video")], k)
    return ranked.select("id_video", F.col("rank").cast("int"), "related_video", "baskets")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where component is the smallest node reachable.

    Each round every node takes the smallest label among itself and its
    neighbours, and passes it on to the node that its old label names, so that
    a whole region joins a neighbouring one at once. Then it takes the label of
    its label. Long chains so settle in few rounds, whatever the order of their
    ids. Each round's labels are checkpointed to the shared checkpoint folder to
    cut the lineage, and the loop ends when no label changes (one small count
    per round). An edge with a null end links nothing and is left out.
    """
    shared_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = e.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node")
    labels = labels.checkpoint()
    changed = 1
    while changed:
        own = labels.withColumn("old", F.col("label"))
        from_neighbours = e.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        seen = own.unionByName(from_neighbours, allowMissingColumns=True).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        proposed = seen.select(F.explode(F.array("node", "old")).alias("node"), "label").groupBy("node").agg(F.min("label").alias("label"))
        label_of_label = proposed.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        jumped = (
            proposed.join(label_of_label, "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        old = labels.withColumnRenamed("label", "old")
        changed = jumped.join(old, "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
    return labels.select("node", F.col("label").alias("component"))


def coview_clusters(pairs: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Connected groups of videos linked by pairs with at least
    ``min_baskets`` shared baskets; isolated videos are left out.

    Cluster sizes come from an aggregate joined back, not a window, so one
    giant cluster is never gathered in a single task.
    """
    strong = pairs.where(F.col("baskets") >= min_baskets)
    comps = connected_components(strong, "video_a", "video_b").select(
        F.col("node").alias("id_video"), F.col("component").alias("cluster")
    )
    sizes = comps.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "cluster").select("id_video", "cluster", "cluster_size")
