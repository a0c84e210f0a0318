"""Counter-table and serving-table maintenance jobs, and repeatable draws.

Serving-table jobs take the newest counter totals of the change feed that
exist in the catalogue as their incoming rows, and the serving table as it
stands as their target. Each job writes its result as a new snapshot of a
serving table, so readers see either the old or the new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_dir
from ..operators import maintain, sampling
from ..operators.visits import POSITION
from ..sources.storage import SnapshotTable, staged
from .inputs import incoming_serving_rows, newest_totals, table, views_per_video, visit_rows


def _serving_copy(spark: SparkSession, tables_dir: str, path: str | None) -> SnapshotTable:
    """A serving table holding the stored serving rows as its first snapshot."""
    serving = SnapshotTable(spark, path or fresh_dir(spark, "video_views"))
    if not serving.exists():
        serving.write(table(spark, tables_dir, "video_views"))
    return serving


def create_counter_table(spark: SparkSession, tables_dir: str, counter_path: str | None = None) -> DataFrame:
    """The first batch of per-video counts becomes the counter table when no
    table exists at the location; an existing table is left as it is and an
    unreadable location fails before anything is written."""
    counters = SnapshotTable(spark, counter_path or fresh_dir(spark, "counters"))
    if not counters.exists():
        counters.write(views_per_video(spark, tables_dir))
    return counters.read()


def merge_view_increments(spark: SparkSession, tables_dir: str, counter_path: str | None = None) -> DataFrame:
    """Add the per-video counts of the visits into the stored totals (the
    newest totals of the change feed) and write the next counter snapshot."""
    counters = SnapshotTable(spark, counter_path or fresh_dir(spark, "counters"))
    if not counters.exists():
        counters.write(newest_totals(spark, tables_dir))
    merged = maintain.additive_merge(counters.read(), views_per_video(spark, tables_dir), "id_video", "count")
    counters.write(merged)
    return counters.read()


def insert_new_serving_rows(spark: SparkSession, tables_dir: str, serving_path: str | None = None) -> DataFrame:
    """Insert-if-absent of the newest catalogue totals into a copy of the serving table."""
    incoming = incoming_serving_rows(spark, tables_dir)
    maintain.reject_null_keys(incoming, "id_video")
    serving = _serving_copy(spark, tables_dir, serving_path)
    serving.write(maintain.insert_new_keys(serving.read(), incoming, "id_video"))
    return serving.read()


def delete_served_keys(spark: SparkSession, tables_dir: str, serving_path: str | None = None) -> DataFrame:
    """Remove from a copy of the serving table every row whose key has a newer total."""
    incoming = incoming_serving_rows(spark, tables_dir)
    maintain.reject_null_keys(incoming, "id_video")
    serving = _serving_copy(spark, tables_dir, serving_path)
    serving.write(maintain.delete_by_keys(serving.read(), incoming, "id_video"))
    return serving.read()


def replace_serving_rows(spark: SparkSession, tables_dir: str, serving_path: str | None = None) -> DataFrame:
    """Keyed replace of a copy of the serving table by the newest catalogue totals."""
    incoming = incoming_serving_rows(spark, tables_dir)
    maintain.reject_null_keys(incoming, "id_video")
    serving = _serving_copy(spark, tables_dir, serving_path)
    serving.write(maintain.replace_by_key(serving.read(), incoming, "id_video"))
    return serving.read()


def flag_new_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming serving key with whether the serving table lacks it."""
    return maintain.flag_new_keys(incoming_serving_rows(spark, tables_dir), table(spark, tables_dir, "video_views"), "id_video")


def new_video_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming serving keys that the serving table does not hold yet."""
    return maintain.new_keys(incoming_serving_rows(spark, tables_dir), table(spark, tables_dir, "video_views"), "id_video")


def visits_for_new_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit rows of the videos that are new to the serving table."""
    keys = new_video_keys(spark, tables_dir)
    rows = visit_rows(spark, tables_dir).drop("broker_time")
    return maintain.rows_for_keys(rows, keys, "id_video").select(
        *POSITION, "id_user", "id_video", "id_device", "id_location", "visit_date"
    )


# --- draws -----------------------------------------------------------------------


def draw_visitors_with_replacement(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Exactly n visitors drawn uniformly with replacement, repeatably (seeded hash per draw)."""
    return sampling.uniform_with_replacement(table(spark, tables_dir, "visitors"), "id_user", n)


def draw_videos_by_views(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Exactly n videos drawn with probability proportional to their visits, repeatably."""
    weights = staged(views_per_video(spark, tables_dir).where(F.col("id_video").isNotNull()), "video_weights")
    return sampling.weighted_draws(weights, "id_video", "count", n)


def random_video_in_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One random video in the language of each visitor's home country."""
    languages = table(spark, tables_dir, "locations").select("id_country", "id_language").distinct()
    visitors = table(spark, tables_dir, "visitors").select("id_user", "id_country")
    with_language = visitors.join(languages, "id_country", "left")
    videos = table(spark, tables_dir, "video")
    return sampling.random_match(with_language, "id_user", "id_language", videos, "id_video")


def random_location_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One random city of each visitor's home country."""
    visitors = table(spark, tables_dir, "visitors")
    return sampling.random_match(visitors, "id_user", "id_country", table(spark, tables_dir, "locations"), "id_location")
