"""The core pipeline as batch jobs: decode, identify, count, enrich, serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import fresh_dir
from ..operators.aggregate import distinct_values, preview
from ..operators.enrich import enrich_with_dimension, serving_rows
from ..operators.maintain import replace_by_key
from ..operators.visits import decode_messages, distinct_records, with_visit_id
from ..sources.storage import SnapshotTable
from .inputs import newest_totals, table, views_per_video, visit_rows


def decode_visit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed visit rows, one per distinct topic record; bad payloads give NULLs."""
    return distinct_records(decode_messages(table(spark, tables_dir, "visit_messages")))


def add_visit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit's position and its composite ``id_visit``."""
    return with_visit_id(visit_rows(spark, tables_dir)).select("topic_partition", "topic_offset", "id_visit")


def count_views_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per video; NULL video ids form one group; resends count."""
    return views_per_video(spark, tables_dir)


def latest_total_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest all-time total per video from the counter change feed."""
    return newest_totals(spark, tables_dir)


def enrich_totals_with_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-video counts joined to every catalogue column (inner join)."""
    return enrich_with_dimension(views_per_video(spark, tables_dir), table(spark, tables_dir, "video"))


def serving_from_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id_video, video, count)`` from raw records: the minimum serving view."""
    return serving_rows(views_per_video(spark, tables_dir), table(spark, tables_dir, "video"))


def backfill_video_views(spark: SparkSession, tables_dir: str, serving_path: str | None = None) -> DataFrame:
    """Rebuild the serving table from raw records and write it by keyed replace.

    The result is written into the serving table at ``serving_path`` (a fresh
    one under the shared folder when not given) by replacing rows by key, and
    the table is returned as read back.
    """
    rows = serving_from_visits(spark, tables_dir)
    serving = SnapshotTable(spark, serving_path or fresh_dir(spark, "video_views"))
    target = serving.read() if serving.exists() else spark.createDataFrame([], rows.schema)
    serving.write(replace_by_key(target, rows, "id_video"))
    return serving.read()


def distinct_watched_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct video ids seen in visits (NULL included once when present)."""
    return distinct_values(visit_rows(spark, tables_dir), "id_video")


def distinct_video_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (video, language, category) tuples of the catalogue, categories as stored."""
    return distinct_values(table(spark, tables_dir, "video"), "id_video", "id_language", "category")


def distinct_visitor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, gender, country) tuples of the visitors, genders as stored."""
    return distinct_values(table(spark, tables_dir, "visitors"), "id_user", "gender", "id_country")


def preview_counter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 per-video counts with the smallest video ids."""
    return preview(views_per_video(spark, tables_dir), "id_video", 20)
