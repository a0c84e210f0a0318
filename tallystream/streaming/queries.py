"""Other streaming queries over the visit records and the counter feed.

Each builder returns a streaming DataFrame; :class:`Changelog` and the file
sink turn them into tables that survive restarts. Totals are emitted in update
mode as absolute values, so a replayed batch only repeats totals and the
newest value per key is the largest (or, for estimates, the latest batch's).
No aggregate here has an event-time watermark on the visit time: late visits
always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import composite_id
from ..operators.visits import decode_messages
from ..sources.storage import BatchLog, query_id

BATCH = "_batch"
SESSION_GAP = 1800  # seconds


def running_counts(visits: DataFrame) -> DataFrame:
    """All-time visits per video (NULL is one group)."""
    return visits.groupBy("id_video").agg(F.count(F.lit(1)).alias("count"))


def hourly_counts(visits: DataFrame) -> DataFrame:
    """Visits per video and hour of visit time; no expiry, late visits count."""
    return (
        visits.where(F.col("id_video").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("id_video", F.date_trunc("hour", "visit_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def daily_viewer_sketches(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct users; the sketch
    registers are the streaming state."""
    return (
        visits.where(F.col("id_user").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy(F.to_date("visit_date").alias("day"))
        .agg(F.approx_count_distinct("id_user", rsd).cast("double").alias("users_est"))
    )


def unique_visits(visits: DataFrame) -> DataFrame:
    """Visits with a composite id, one per id, whenever a resend arrives."""
    with_id = visits.withColumn(
        "id_visit", composite_id(*[F.col(c) for c in ("id_user", "id_video", "id_device", "id_location", "visit_date")])
    ).where(F.col("id_visit").isNotNull())
    return with_id.dropDuplicates(["id_visit"]).select(
        "id_visit", "id_user", "id_video", "id_device", "id_location", "visit_date"
    )


def session_parts(visits: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Per user and time slot as long as the session gap: first and last visit,
    number of visits and newest broker time.

    Visits of one slot always share a session, so these rows are all that
    sessions need, and a late visit only updates its slot. Nothing expires.
    """
    return (
        visits.where(F.col("id_user").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("id_user", F.floor(F.unix_micros("visit_date") / F.lit(gap_seconds * 1_000_000)).alias("slot"))
        .agg(
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            F.count(F.lit(1)).alias("visits"),
            F.max("broker_time").alias("received"),
        )
    )


def sessions(parts: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """``id_user, session_start, session_end, visits, complete`` from all
    versions of the session parts.

    A session ends before more than ``gap_seconds`` of inactivity. It is
    complete when a record was received that much after its last visit. The
    clock is the broker's, so a visit dated ahead completes no other session. A
    late visit still changes its session, or joins two.
    """
    newest = parts.groupBy("id_user", "slot").agg(
        F.min("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit"), F.max("visits").alias("visits")
    )
    by_user = Window.partitionBy("id_user").orderBy("slot")
    gap = F.unix_micros("first_visit") - F.unix_micros(F.lag("last_visit").over(by_user))
    begins = F.when(gap <= gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = newest.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(by_user))
    found = numbered.groupBy("id_user", "_session").agg(
        F.min("first_visit").alias("session_start"), F.max("last_visit").alias("session_end"), F.sum("visits").alias("visits")
    )
    clock = parts.agg(F.max("received").alias("_now"))
    idle = F.unix_micros("_now") - F.unix_micros("session_end")
    complete = F.coalesce(idle > gap_seconds * 1_000_000, F.lit(False))
    return found.crossJoin(clock).select("id_user", "session_start", "session_end", "visits", complete.alias("complete"))
