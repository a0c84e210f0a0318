"""What viewers watch after what: steps between videos, the rank that follows
from them, and sequences that many sessions share."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import staged
from .activity import session_visits

REPEATS = 4  # repetitions in a round of the video rank

def video_steps(sessions: DataFrame) -> DataFrame:
    """``(id_video, next_video, steps)`` from the visits of sessions.

    Visits are ordered by time and, at the same time, by video. Watching a video
    twice in a row is no step, so visits sent again add none. A busy user's visits
    are sorted per chunk of time; a chunk's first visit follows the last one of the
    chunk before.
    """
    v = sessions.where("id_video IS NOT NULL").select("id_user", "chunk", F.struct("t", "id_video", "session_t").alias("visit"))
    by_user = Window.partitionBy("id_user").orderBy("chunk")
    ends = v.groupBy("id_user", "chunk").agg(F.max("visit").alias("last")).withColumn("before", F.lag("last").over(by_user)).drop("last")
    in_chunk = Window.partitionBy("id_user", "chunk").orderBy("visit")
    follows = v.join(ends, ["id_user", "chunk"]).withColumn("from", F.coalesce(F.lag("visit").over(in_chunk), F.col("before")))
    steps = follows.where("from.session_t = visit.session_t AND from.id_video <> visit.id_video")
    return steps.groupBy(F.col("from.id_video").alias("id_video"), F.col("visit.id_video").alias("next_video")).agg(F.count(F.lit(1)).alias("steps"))


def next_video_rank(visits: DataFrame, follow: float = 0.85, precision: float = 1e-11) -> DataFrame:
    """``(id_video, score)``: the chance to find a viewer at a video who goes on as
    others did, or jumps to any video with chance ``1 - follow``, and always where
    no step leads on. Scores sum to 1.

    Both kinds of jumps reach all videos alike. So the scores are in proportion to
    x = 1 + follow * (what arrives from x over the steps), which needs no totals
    while it is repeated. Each round repeats it a few times, and the rounds end when
    no score moves by more than ``precision`` of itself. The next round starts from
    the mix of this round's scores that comes closest to a solution, which takes far
    fewer repetitions than going on from the last ones.
    """
    sessions = staged(session_visits(visits), "session-visits")
    videos = sessions.where("id_video IS NOT NULL").select("id_video").distinct()
    steps = staged(video_steps(sessions), "video-steps")
    leaving = steps.groupBy("id_video").agg(F.sum("steps").alias("all"))
    shares = steps.join(leaving, "id_video").select("id_video", "next_video", (follow * F.col("steps") / F.col("all")).alias("share"))
    # Dealt by video once, so that repetitions move scores to them and not the steps.
    tasks = max(2 * visits.sparkSession.sparkContext.defaultParallelism, steps.count() // 5_000_000)
    shares = shares.repartition(tasks, "id_video").persist()

    scores = staged(videos.withColumn("x0", F.lit(1.0)), "video-scores")
    last = F.col(f"x{REPEATS}")
    moves = [F.col(f"x{i + 1}") - F.col(f"x{i}") for i in range(REPEATS)]
    size = F.greatest(last, F.lit(1.0))  # a solution's scores are 1 at least
    # Moves weighed by scores shrink with every repetition.
    products = [F.sum(a * b / size) for a in moves for b in moves]
    while True:
        for i in range(REPEATS):
            arriving = shares.join(scores.select("id_video", f"x{i}"), "id_video").groupBy(F.col("next_video").alias("id_video")).agg(F.sum(F.col(f"x{i}") * F.col("share")).alias("y"))
            scores = staged(scores.join(arriving, "id_video", "left").withColumn(f"x{i + 1}", 1 + F.coalesce("y", F.lit(0.0))).drop("y"), "video-scores")
        change, *found = scores.agg(F.max(F.abs(last - F.col("x0")) / size), *products).first()
        if (change or 0.0) <= precision:
            break
        mix = _smallest_mix(np.reshape(found, (REPEATS, REPEATS)))
        scores = scores.select("id_video", sum(float(m) * F.col(f"x{i + 1}") for i, m in enumerate(mix)).alias("x0"))
    shares.unpersist()
    total = scores.agg(F.sum(last).alias("total"))
    return scores.join(F.broadcast(total)).select("id_video", (last / F.col("total")).alias("score"))  # one row


def _smallest_mix(products: np.ndarray) -> np.ndarray:
    """Shares, 1 in all, with which vectors of these inner products add up to the
    shortest one, or nearly so: very large shares would only add rounding errors."""
    n = len(products)
    mix = np.linalg.solve(products / np.trace(products) + 1e-8 * np.eye(n), np.ones(n))
    return mix / mix.sum()


def watch_sequences(visits: DataFrame, suspects: DataFrame, least: int = 5, one_in: int = 10_000) -> DataFrame:
    """``(videos, sessions)``: videos that at least ``least`` sessions, and one in
    ``one_in`` of them, hold in this order. Others may stand between them.

    A session lists each video once, by its first visit. Sessions of ``suspects``
    (scripted traffic) are left out, so that lists stay as short as people's
    sessions are.
    """
    people = visits.join(suspects.select("id_user"), "id_user", "left_anti")
    first = session_visits(people).where("id_video IS NOT NULL").groupBy("id_user", "session_t", "id_video").agg(F.min("t").alias("t"))
    ordered = F.sort_array(F.collect_list(F.struct("t", "id_video")))["id_video"]
    lists = staged(first.groupBy("id_user", "session_t").agg(F.transform(ordered, lambda v: F.array(v)).alias("sequence")), "watch-lists")
    n = lists.count()
    if not n:
        return visits.sparkSession.createDataFrame([], "videos array<bigint>, sessions bigint")
    # Half a session below the limit keeps it clear of rounding.
    share = (max(least, -(-n // one_in)) - 0.5) / n
    longest = lists.agg(F.max(F.size("sequence"))).first()[0]
    found = PrefixSpan(minSupport=share, maxPatternLength=max(longest, 1), sequenceCol="sequence").findFrequentSequentialPatterns(lists)
    return found.where("size(sequence) > 1").select(F.flatten("sequence").alias("videos"), F.col("freq").alias("sessions"))
