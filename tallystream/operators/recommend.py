"""Which videos a visitor would watch next, from what all visitors watched.

Two lists are mixed. The personal one comes from implicit-feedback matrix
factorisation (Spark ML ``ALS``). The other one has the most visited videos that
the visitor has not watched yet. How many of the places go to personal picks is
settled on the last week before the cut-off: only a number that clearly beats the
most visited videos there is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import staged
from .ranking import global_row_number, top_k_per_group

PERSONAL_PLACES = (3, 10)  # numbers that are tried
BLOCK = 4096  # visitors or videos that are scored together


class Watched(NamedTuple):
    """What a model learns from. ``places`` numbers all videos by visits, most
    first; ``people`` numbers all visitors; ``pairs`` has both numbers and the
    visits of every visitor and video watched."""

    places: DataFrame
    people: DataFrame
    pairs: DataFrame


def watched(visits: DataFrame, visitors: DataFrame, catalogue: DataFrame) -> Watched:
    """Count the visits of known visitors to known videos."""
    people = staged(global_row_number(visitors.select("id_user").distinct(), [F.col("id_user")], "person"), "visitor-numbers")
    known = visits.groupBy("id_user", "id_video").agg(F.count(F.lit(1)).alias("visits"))
    known = staged(known.join(catalogue.select("id_video"), "id_video").join(people, "id_user"), "watched-pairs")
    totals = catalogue.select("id_video").join(known.groupBy("id_video").agg(F.sum("visits").alias("all")), "id_video", "left")
    places = global_row_number(totals.select("id_video", F.coalesce("all", F.lit(0)).alias("all")), [F.desc("all"), F.asc("id_video")], "place")
    places = staged(places.select("id_video", "place"), "video-places")
    return Watched(places, people, staged(known.join(places, "id_video").select("person", "place", "visits"), "numbered-pairs"))


def most_visited_unwatched(seen: Watched, k: int = 10) -> DataFrame:
    """``(person, place)``: each visitor's ``k`` most visited videos not watched.

    Watched places are read in order, and the gaps between them are the unwatched
    ones. So nobody's list is compared with the whole catalogue.
    """
    last = seen.places.agg(F.coalesce(F.max("place"), F.lit(0)).alias("last"))
    marks = seen.pairs.select("person", "place").unionByName(seen.people.select("person", F.lit(0).cast("bigint").alias("place")))
    order = Window.partitionBy("person").orderBy("place")
    marks = marks.join(F.broadcast(last)).select(  # one row
        "person", "place", (F.row_number().over(order) - 1).alias("watched"), F.coalesce(F.lead("place").over(order) - 1, "last").alias("until")
    )
    open_ = marks.where((F.col("place") - F.col("watched") < k) & (F.col("until") > F.col("place")))
    free = open_.select("person", F.explode(F.sequence(F.col("place") + 1, F.least(F.col("until"), F.col("place") + k))).alias("place"))
    return top_k_per_group(free, ["person"], [F.asc("place")], k).select("person", "place")


def fit(seen: Watched, rank: int = 16, rounds: int = 6) -> ALSModel | None:
    """Factors of visitors and videos; more visits mean more certainty, slowly."""
    ratings = seen.pairs.select(F.col("person").cast("int").alias("person"), F.col("place").cast("int").alias("place"), (1 + F.log("visits")).cast("float").alias("rating"))
    if ratings.isEmpty():
        return None
    als = ALS(rank=rank, maxIter=rounds, regParam=0.1, alpha=10.0, implicitPrefs=True, userCol="person", itemCol="place", ratingCol="rating", seed=1, checkpointInterval=3)
    return als.fit(ratings)


def _blocks(factors: DataFrame, order: list[Column], edge: Column, block: int) -> DataFrame:
    """``(block, edge, members)``: ``block`` rows at a time in the given order."""
    numbered = global_row_number(factors, order, "n")
    members = F.collect_list(F.struct("id", "features", "floor")).alias("members")
    return staged(numbered.groupBy(F.expr(f"(n - 1) div {block}").alias("block")).agg(edge.alias("edge"), members), "factor-blocks")


def _score_blocks(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each pair of blocks, every visitor's ``k`` best videos above their floor."""

    def factors(members: pa.StructArray) -> np.ndarray:
        return members.field("features").flatten().to_numpy(zero_copy_only=False).reshape(len(members), -1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for people, videos in ((p.values, v.values) for b in batches for p, v in zip(b["people"], b["videos"], strict=True)):
            persons, places = (x.field("id").to_numpy() for x in (people, videos))
            floors, wanted, offered = people.field("floor").to_numpy(), factors(people), factors(videos).T
            for start in range(0, len(persons), 256):  # the scores of so many stay in the processor's cache
                scores = wanted[start : start + 256] @ offered
                row, column = np.divmod(np.flatnonzero(scores > floors[start : start + 256, None]), len(places))
                many = np.flatnonzero(np.bincount(row, minlength=len(scores)) > k)
                if len(many):
                    few = ~np.isin(row, many)
                    best = np.argpartition(-scores[many], k - 1, axis=1)[:, :k]
                    row, column = np.append(row[few], np.repeat(many, k)), np.append(column[few], best)
                yield pa.RecordBatch.from_arrays([pa.array(persons[start + row]), pa.array(places[column]), pa.array(scores[row, column])], ["person", "place", "score"])

    return score


def highest_scores(people: DataFrame, videos: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """``(person, place, rank)``: the ``k`` videos whose factors fit each visitor
    best, of all videos. Both inputs are ``id, features``.

    A score is at most the product of both vectors' lengths. So the longest videos
    are scored first, and the ``k``-th best score among them is a floor for the
    rest: blocks of videos too short to reach it are left out unseen.
    """
    spread = 4 * people.sparkSession.sparkContext.defaultParallelism
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    people, videos = (x.select("id", "features", length.alias("length"), F.lit(float("-inf")).cast("float").alias("floor")) for x in (people, videos))

    def scored(visitors: DataFrame, offered: DataFrame) -> DataFrame:
        left = visitors.select(F.col("edge").alias("reach"), F.col("members").alias("people")).repartition(spread)
        pairs = left.join(offered.select("edge", F.col("members").alias("videos")), F.col("reach") <= F.col("edge"))
        return pairs.select("people", "videos").mapInArrow(_score_blocks(k), "person int, place int, score float")

    offered = _blocks(videos, [F.desc("length"), F.asc("id")], F.max("length"), block)
    first = staged(scored(_blocks(people, [F.asc("id")], F.lit(0.0), block), offered.where("block = 0")), "first-scores")
    floors = first.groupBy(F.col("person").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(F.lit(float("-inf"))).cast("float").alias("floor"))
    # Slightly less than the exact length, as scores are rounded.
    reach = F.when((F.col("floor") > 0) & (F.col("length") > 0), 0.9999 * F.col("floor") / F.col("length")).otherwise(0.0)
    waiting = people.drop("floor").join(floors, "id").withColumn("reach", reach)
    rest = scored(_blocks(waiting, [F.asc("reach"), F.asc("id")], F.min("reach"), block), offered.where("block > 0"))
    return top_k_per_group(first.unionByName(rest), ["person"], [F.desc("score"), F.asc("place")], k)


def personal_picks(model: ALSModel | None, seen: Watched, k: int = 10, spare: int = 40) -> DataFrame:
    """``(person, place, pick)``: up to ``k`` unwatched videos by factors, best
    first. Of those with the ``k + spare`` highest scores, watched ones are left
    out."""
    if model is None:
        return seen.pairs.select("person", "place", F.lit(1).alias("pick")).limit(0)
    top = highest_scores(model.userFactors, model.itemFactors, k + spare)
    top = top.select(F.col("person").cast("bigint").alias("person"), F.col("place").cast("bigint").alias("place"), F.col("rank").alias("pick"))
    fresh = top.join(seen.pairs, ["person", "place"], "left_anti")
    return top_k_per_group(fresh, ["person"], [F.asc("pick")], k, "rank").select("person", "place", F.col("rank").alias("pick"))


def mixed(picks: DataFrame, common: DataFrame, personal: int, k: int = 10) -> DataFrame:
    """``(person, rank, place)``: the first ``personal`` picks, then common videos."""
    first = picks.where(F.col("pick") <= personal).select("person", "place", F.col("pick").cast("bigint").alias("turn"))
    both = first.unionByName(common.select("person", "place", (k + F.col("place")).alias("turn")))
    once = both.groupBy("person", "place").agg(F.min("turn").alias("turn"))
    return top_k_per_group(once, ["person"], [F.asc("turn")], k).select("person", "rank", "place")


def hits(lists: DataFrame, seen: Watched, later: DataFrame) -> int:
    """How many recommended pairs stand in ``later`` (``id_user, id_video``)."""
    named = lists.join(seen.places, "place").join(seen.people, "person").select("id_user", "id_video")
    return named.join(later.select("id_user", "id_video").distinct(), ["id_user", "id_video"]).count()


def personal_places(visits: DataFrame, later: DataFrame, visitors: DataFrame, catalogue: DataFrame, k: int = 10) -> int:
    """How many of ``k`` places personal picks should get: the number with most
    hits in ``later``, if it beats the most visited videos by more than chance."""
    seen = watched(visits, visitors, catalogue)
    common = staged(most_visited_unwatched(seen, k), "common-videos")
    usual = hits(common, seen, later)
    picks = staged(personal_picks(fit(seen), seen, k), "personal-picks")
    best, places = max((hits(mixed(picks, common, n, k), seen, later), n) for n in PERSONAL_PLACES)
    return places if best > usual + 3 * max(usual, 1) ** 0.5 else 0


def recommend(visits: DataFrame, visitors: DataFrame, catalogue: DataFrame, personal: int, k: int = 10) -> tuple[DataFrame, DataFrame, Watched, ALSModel | None]:
    """Final lists and those of the most-visited rule, both as ``person, rank,
    place`` or ``person, place``, with what they were made from."""
    seen = watched(visits, visitors, catalogue)
    common = staged(most_visited_unwatched(seen, k), "common-videos")
    model = fit(seen)
    picks = personal_picks(model, seen, k) if personal else personal_picks(None, seen, k)
    return staged(mixed(picks, common, personal, k), "recommended-videos"), common, seen, model
