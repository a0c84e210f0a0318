"""Who watches what: per-video, per-user and per-dimension visit aggregates.

Aggregates are computed on the visits first and joined to dimensions
afterwards wherever the result allows it, so joins see one row per key
instead of one row per visit. Distinct counts are planned by Spark as a
two-level aggregate (first per key and value, then per key), so a hot video or
user is combined map-side at both levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import staged
from .ranking import global_row_number, top_k_per_group


def _count(name: str = "views"):
    return F.count(F.lit(1)).alias(name)


def unique_viewers(visits: DataFrame) -> DataFrame:
    """Per non-NULL video: visits and distinct non-NULL users."""
    return (
        visits.where(F.col("id_video").isNotNull())
        .groupBy("id_video")
        .agg(_count(), F.count_distinct("id_user").alias("viewers"))
    )


def rewatch_rate(visits: DataFrame) -> DataFrame:
    """Per video: viewers, viewers with two or more visits, and their share."""
    per_pair = (
        visits.where(F.col("id_video").isNotNull() & F.col("id_user").isNotNull())
        .groupBy("id_video", "id_user")
        .agg(_count("n"))
    )
    return (
        per_pair.groupBy("id_video")
        .agg(_count("viewers"), F.count_if(F.col("n") >= 2).alias("repeat_viewers"))
        .withColumn("rewatch_rate", F.col("repeat_viewers") / F.col("viewers"))
    )


def visitor_activity(visits: DataFrame) -> DataFrame:
    """Per non-NULL user: visits, distinct videos, first and last visit time,
    distinct active UTC days."""
    return (
        visits.where(F.col("id_user").isNotNull())
        .groupBy("id_user")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("id_video").alias("videos"),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            F.count_distinct(F.to_date("visit_date")).alias("active_days"),
        )
    )


def views_per_category_language(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per (language, canonical category): visits and distinct videos watched."""
    per_video = visits.groupBy("id_video").agg(_count())
    return (
        per_video.join(catalogue.select("id_video", "id_language", "category"), "id_video")
        .groupBy("id_language", "category")
        .agg(F.sum("views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("videos"))
    )


def views_per_location(visits: DataFrame, locations: DataFrame) -> DataFrame:
    """Per known location: visits and distinct non-NULL viewers."""
    per_location = (
        visits.where(F.col("id_location").isNotNull())
        .groupBy("id_location")
        .agg(_count(), F.count_distinct("id_user").alias("viewers"))
    )
    return per_location.join(locations.select("id_location", "city", "id_country"), "id_location").select(
        "id_location", "city", "id_country", "views", "viewers"
    )


def views_per_device_type(visits: DataFrame, device: DataFrame) -> DataFrame:
    """Per device type (``unknown`` for NULL or unlisted devices): visits and
    distinct non-NULL viewers.

    Viewers of several devices of one type must be counted once, so the
    per-device partial result is (device, user) pairs, joined to the device
    list and then counted per type.
    """
    pairs = visits.groupBy("id_device", "id_user").agg(_count("n"))
    typed = pairs.join(device.select("id_device", "device_type"), "id_device", "left").withColumn(
        "device_type", F.coalesce("device_type", F.lit("unknown"))
    )
    return typed.groupBy("device_type").agg(
        F.sum("n").cast("bigint").alias("views"), F.count_distinct("id_user").alias("viewers")
    )


def views_per_country_language(visits: DataFrame, visitors: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per (viewer's home country, video language): visits and distinct
    viewers, for visits of known visitors to catalogue videos.

    Visits are first reduced to (user, video) counts, so the joins to the
    visitor and catalogue tables see one row per pair, not per visit.
    """
    pairs = (
        visits.where(F.col("id_user").isNotNull() & F.col("id_video").isNotNull())
        .groupBy("id_user", "id_video")
        .agg(_count("n"))
    )
    joined = pairs.join(visitors.select("id_user", "id_country"), "id_user").join(
        catalogue.select("id_video", "id_language"), "id_video"
    )
    return joined.groupBy("id_country", "id_language").agg(
        F.sum("n").cast("bigint").alias("views"), F.count_distinct("id_user").alias("viewers")
    )


AGE_BANDS = [(18, "<18"), (25, "18-24"), (35, "25-34"), (50, "35-49"), (65, "50-64")]
OLDEST_BAND = "65+"


def completed_years(birth, at):
    """Whole years from ``birth`` to ``at`` (birthday not yet reached counts one less)."""
    years = F.year(at) - F.year(birth)
    before_birthday = (F.month(at) < F.month(birth)) | (
        (F.month(at) == F.month(birth)) & (F.dayofmonth(at) < F.dayofmonth(birth))
    )
    return years - F.when(before_birthday, 1).otherwise(0)


def age_band(age):
    """Age band label for a whole-year age: <18, 18-24, 25-34, 35-49, 50-64 or 65+."""
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(age < upper, label) if expr is None else expr.when(age < upper, label)
    return expr.otherwise(OLDEST_BAND)


def views_by_age_band_category(visits: DataFrame, visitors: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Visits per (age band at visit time, canonical category) with the share
    of the band's visits.

    Visits are first reduced to (user, video, day) counts: age only changes
    with the date, so the join to the visitors sees one row per user, video
    and day.
    """
    per_day = (
        visits.where(F.col("visit_date").isNotNull() & F.col("id_user").isNotNull() & F.col("id_video").isNotNull())
        .groupBy("id_user", "id_video", F.to_date("visit_date").alias("day"))
        .agg(_count("n"))
    )
    joined = per_day.join(visitors.select("id_user", "birth_date"), "id_user").join(
        catalogue.select("id_video", "category"), "id_video"
    )
    banded = joined.withColumn("age_band", age_band(completed_years(F.col("birth_date"), F.col("day"))))
    counts = banded.groupBy("age_band", "category").agg(F.sum("n").cast("bigint").alias("views"))
    band_total = F.sum("views").over(Window.partitionBy("age_band"))
    return counts.withColumn("share", F.col("views") / band_total)


def category_share_per_user(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per (user, canonical category): visits and the share of the user's visits."""
    per_pair = (
        visits.where(F.col("id_user").isNotNull())
        .groupBy("id_user", "id_video")
        .agg(_count("n"))
    )
    counts = (
        per_pair.join(catalogue.select("id_video", "category"), "id_video")
        .groupBy("id_user", "category")
        .agg(F.sum("n").cast("bigint").alias("views"))
    )
    return counts.withColumn("share", F.col("views") / F.sum("views").over(Window.partitionBy("id_user")))


def top_videos_per_category(visits: DataFrame, catalogue: DataFrame, k: int = 5) -> DataFrame:
    """All-time ``k`` most viewed catalogue videos per canonical category."""
    per_video = visits.where(F.col("id_video").isNotNull()).groupBy("id_video").agg(_count())
    joined = per_video.join(catalogue.select("id_video", "title", "category"), "id_video")
    ranked = top_k_per_group(joined, ["category"], [F.desc("views"), F.asc("id_video")], k)
    return ranked.select("category", F.col("rank").cast("int"), "id_video", "title", "views")


def uploader_leaderboard(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Uploaders ranked by the visits of their videos (1 = most, ties to the
    smaller uploader id), with the number of their videos that were watched."""
    per_video = visits.where(F.col("id_video").isNotNull()).groupBy("id_video").agg(_count())
    per_uploader = (
        per_video.join(catalogue.select("id_video", F.col("id_user").alias("uploader")), "id_video")
        .groupBy("uploader")
        .agg(F.sum("views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("videos_watched"))
    )
    # Numbering reads its input twice; the per-uploader totals are written once.
    per_uploader = staged(per_uploader, "uploader_views")
    return global_row_number(per_uploader, [F.desc("views"), F.asc("uploader")], "rank").select(
        "uploader", "views", "videos_watched", "rank"
    )


def unmatched_keys(visits: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Per non-NULL ``key`` of visits that ``known`` does not hold: visits."""
    per_key = visits.where(F.col(key).isNotNull()).groupBy(key).agg(_count("visits"))
    return per_key.join(known.select(key), key, "left_anti")
