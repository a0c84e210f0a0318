"""Inputs shared by the jobs: tables of a folder and the derived visit views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import use_utc
from ..functions.text import canonical_category
from ..operators.aggregate import count_by_key, max_by_key
from ..operators.visits import visits
from ..sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a tables folder, typed by its declared schema, in a UTC session."""
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded visits, one per distinct topic position, resends included."""
    return visits(table(spark, tables_dir, "visit_messages"))


def views_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id_video, count)`` over all visits, NULL ids as one group."""
    return count_by_key(visit_rows(spark, tables_dir), "id_video")


def newest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest all-time total per video from the counter change feed."""
    return max_by_key(table(spark, tables_dir, "video_count_changes"), "id_video", "count")


def catalogue_with_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with its category in canonical spelling."""
    video = table(spark, tables_dir, "video")
    return video.withColumn("category", canonical_category(F.col("category")))


def incoming_serving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows for the newest totals: one per non-NULL id_video of the
    change feed that exists in the catalogue, titled as stored."""
    totals = newest_totals(spark, tables_dir).where(F.col("id_video").isNotNull())
    titles = table(spark, tables_dir, "video").select("id_video", "title")
    return totals.join(titles, "id_video").select("id_video", F.col("title").alias("video"), "count")
