"""Time-based visit analytics: days, hours, windows, cohorts and sessions.

Input is a visits DataFrame (see :mod:`tallystream.operators.visits`). All
buckets are UTC buckets; the session time zone must be UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import staged
from .ranking import top_k_per_group

MICROS = 1_000_000


def _dated(visits: DataFrame, *required: str) -> DataFrame:
    cond = F.col("visit_date").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return visits.where(cond)


def daily_views(visits: DataFrame) -> DataFrame:
    """``(id_video, day, views)`` for visits with a video and a time."""
    return (
        _dated(visits, "id_video")
        .groupBy("id_video", F.to_date("visit_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def hourly_views(visits: DataFrame) -> DataFrame:
    """``(id_video, hour, views)``, hour = visit time truncated to the hour."""
    return (
        _dated(visits, "id_video")
        .groupBy("id_video", F.date_trunc("hour", "visit_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def sliding_window_views(visits: DataFrame, length_minutes: int = 60, slide_minutes: int = 15) -> DataFrame:
    """``(id_video, window_start, views)`` over sliding windows aligned to the
    epoch (so one-hour windows start at every quarter hour).

    Visits are counted once per slide. A window's views are the sum of its
    slides, and its row comes from the first of them that has visits, so no
    visit is copied into each of its windows.
    """
    slides, rest = divmod(length_minutes, slide_minutes)
    if rest or slides < 1:
        raise ValueError(f"a window of {length_minutes} minutes is no multiple of {slide_minutes} minutes")
    width = F.lit(slide_minutes * 60 * MICROS)
    slot = F.floor(F.unix_micros("visit_date") / width).alias("slot")
    counts = _dated(visits, "id_video").groupBy("id_video", slot).agg(F.count(F.lit(1)).alias("n"))
    by_video = Window.partitionBy("id_video").orderBy("slot")
    ahead = F.array(*[F.sum("n").over(by_video.rangeBetween(0, k)) for k in range(slides)])
    sums = counts.select("id_video", "slot", F.lag("slot").over(by_video).alias("before"), ahead.alias("ahead"))
    windows = sums.select("id_video", "slot", "before", F.posexplode("ahead").alias("k", "views"))
    start = F.col("slot") - (slides - 1) + F.col("k")
    first = windows.where(F.col("before").isNull() | (start > F.col("before")))
    return first.select("id_video", F.timestamp_micros(start * width).alias("window_start"), "views")


def daily_active_users(visits: DataFrame) -> DataFrame:
    """Per day: distinct users, visits, and visits without a user."""
    return (
        _dated(visits)
        .groupBy(F.to_date("visit_date").alias("day"))
        .agg(
            F.count_distinct("id_user").alias("active_users"),
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("id_user").isNull()).alias("anonymous_visits"),
        )
    )


def new_vs_returning(visits: DataFrame) -> DataFrame:
    """Per day: users on their first day versus users seen on an earlier day."""
    active = _dated(visits, "id_user").select("id_user", F.to_date("visit_date").alias("day")).distinct()
    first = active.withColumn("first_day", F.min("day").over(Window.partitionBy("id_user")))
    return first.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_users"),
    )


def weekly_retention(visits: DataFrame) -> DataFrame:
    """Cohorts by the Monday of a user's first week; share active per later week."""
    weeks = (
        _dated(visits, "id_user")
        .select("id_user", F.to_date(F.date_trunc("week", "visit_date")).alias("week"))
        .distinct()
    )
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("id_user")))
    counts = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("users") / F.col("cohort_size")
    )


def views_by_hour_of_day(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per canonical category and UTC hour of day, visits of catalogue videos."""
    per_video = (
        _dated(visits, "id_video")
        .groupBy("id_video", F.hour("visit_date").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return (
        per_video.join(catalogue.select("id_video", "category"), "id_video")
        .groupBy("category", "hour_of_day")
        .agg(F.sum("views").cast("bigint").alias("views"))
    )


def bot_suspects(visits: DataFrame, threshold: int = 60) -> DataFrame:
    """Users whose busiest UTC hour holds more than ``threshold`` visits."""
    hourly = (
        _dated(visits, "id_user")
        .groupBy("id_user", F.date_trunc("hour", "visit_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The smallest (-count, hour) is the busiest hour, the earliest on ties.
    per_user = hourly.groupBy("id_user").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("hour"))).alias("peak"),
        F.sum("n").cast("bigint").alias("total_visits"),
    )
    return per_user.select(
        "id_user",
        F.col("peak.hour").alias("peak_hour"),
        (-F.col("peak.neg")).alias("peak_visits"),
        "total_visits",
    ).where(F.col("peak_visits") > threshold)


def session_visits(visits: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """``(id_user, chunk, id_video, t, session_t)``: each visit with the start of
    its session, both in microseconds. Sessions of a user are separated by more
    than ``gap_seconds`` of inactivity.

    A single user can hold a large share of all visits, so visits are never
    sorted per user. They are sorted per (user, chunk of ``chunk_seconds``);
    the previous visit of a chunk's first visit and the session a chunk
    starts in come from a per-chunk summary (one row per user and chunk).
    """
    gap = gap_seconds * MICROS
    # The narrow visits feed four branches; they are written once.
    v = staged(
        _dated(visits, "id_user")
        .select("id_user", "id_video", F.unix_micros("visit_date").alias("t"))
        .withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds * MICROS))),
        "session_visits",
    )
    in_chunk = Window.partitionBy("id_user", "chunk").orderBy("t")
    by_user = Window.partitionBy("id_user").orderBy("chunk")

    chunks = v.groupBy("id_user", "chunk").agg(F.max("t").alias("last_t"))
    chunks = chunks.withColumn("prev_last", F.lag("last_t").over(by_user)).drop("last_t")

    v = v.join(chunks, ["id_user", "chunk"])
    prev = F.coalesce(F.lag("t").over(in_chunk), F.col("prev_last"))
    v = v.withColumn("is_start", prev.isNull() | ((F.col("t") - prev) > F.lit(gap)))

    starts = v.groupBy("id_user", "chunk").agg(F.max(F.when(F.col("is_start"), F.col("t"))).alias("last_start"))
    carried = starts.withColumn(
        "carry_in",
        F.last("last_start", ignorenulls=True).over(by_user.rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("last_start")
    v = v.join(carried, ["id_user", "chunk"])
    # A range frame includes every visit at the same time: tied visits may be
    # sorted differently here than when ``is_start`` was set, and they belong
    # to one session.
    running = F.max(F.when(F.col("is_start"), F.col("t"))).over(
        in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return v.select("id_user", "chunk", "id_video", "t", F.coalesce(running, F.col("carry_in")).alias("session_t"))


def user_sessions(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session of a user: its bounds, visits and distinct videos."""
    sessions = session_visits(visits, gap_seconds).groupBy("id_user", "session_t").agg(
        F.max("t").alias("end_t"),
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("id_video").alias("videos"),
    )
    return sessions.select(
        "id_user",
        F.timestamp_micros("session_t").alias("session_start"),
        F.timestamp_micros("end_t").alias("session_end"),
        "visits",
        "videos",
        F.expr(f"(end_t - session_t) div {MICROS}").alias("duration_seconds"),
    )


def top_videos_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos of each day, ties to the smaller id."""
    ranked = top_k_per_group(daily, ["day"], [F.desc("views"), F.asc("id_video")], k)
    return ranked.select("day", F.col("rank").cast("int"), "id_video", "views")


def trending(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` videos whose views grew most over the day before.

    The day before is read with a range frame of exactly one day over each
    video's days (a video has one row per day with views), so ``daily`` is
    used once and never joined with itself.
    """
    day_number = F.unix_date("day")
    day_before = Window.partitionBy("id_video").orderBy(day_number).rangeBetween(-1, -1)
    growth = (
        daily.withColumn("prev_views", F.coalesce(F.sum("views").over(day_before), F.lit(0)).cast("bigint"))
        .withColumn("growth", F.col("views") - F.col("prev_views"))
    )
    ranked = top_k_per_group(growth, ["day"], [F.desc("growth"), F.asc("id_video")], k)
    return ranked.select("day", F.col("rank").cast("int"), "id_video", "views", "prev_views", "growth")
