"""Jobs on how viewers move between videos and over time, and title search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..config import fresh_dir
from ..operators import activity, history, journeys, sketches, title_search
from ..sources.storage import staged
from .inputs import catalogue_with_category, table, visit_rows

SEARCHES = ("guitar lesson", "Robot KITCHEN robot", "how to make the best bread", "café", "料理")


def next_video_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every watched video by how much viewing leads to it."""
    return journeys.next_video_rank(visit_rows(spark, tables_dir))


def visit_totals_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit with the all-time total that its video had when it arrived."""
    return history.totals_as_of(visit_rows(spark, tables_dir), table(spark, tables_dir, "video_count_changes"))


def watch_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos that viewers often watch one after another in a session."""
    visits = staged(visit_rows(spark, tables_dir).select("id_user", "id_video", "visit_date"), "sequence-visits")
    return journeys.watch_sequences(visits, activity.bot_suspects(visits))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated viewers that two categories share, and those of each alone."""
    return sketches.audience_overlap(visit_rows(spark, tables_dir), catalogue_with_category(spark, tables_dir))


def return_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new viewers not back yet, by days since their first active day."""
    return history.return_times(visit_rows(spark, tables_dir))


def view_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a video's daily views moved to a new level."""
    return history.level_shifts(visit_rows(spark, tables_dir))


def video_title_search(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES, index_path: str | None = None) -> DataFrame:
    """Ten best titles for each search. The word index stays at ``index_path`` for
    further searches (``title_search.search``)."""
    path = index_path or fresh_dir(spark, "title-index")
    title_search.write_index(table(spark, tables_dir, "video"), path)
    return title_search.search(spark, path, searches)
