"""Batch analytics jobs over the visits and the catalogue."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_dir
from ..functions.hashing import in_sample
from ..operators import activity, catalogue, coview, engagement, quality, sketches, upkeep
from ..operators.visits import distinct_records, visits, with_visit_id
from ..sources.storage import BatchLog, SnapshotTable, staged
from ..streaming.ingest import LOG_COLUMNS
from .inputs import catalogue_with_category, newest_totals, table, views_per_video, visit_rows


# --- per dimension -----------------------------------------------------------


def views_per_category_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct watched videos per video language and canonical category: what each language audience watches."""
    return engagement.views_per_category_language(
        visit_rows(spark, tables_dir), catalogue_with_category(spark, tables_dir)
    )


def views_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct viewers per known city where the visit happened, with its country."""
    return engagement.views_per_location(visit_rows(spark, tables_dir), table(spark, tables_dir, "locations"))


def views_per_device_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct viewers per device type; unlisted or missing devices form the 'unknown' group."""
    return engagement.views_per_device_type(visit_rows(spark, tables_dir), table(spark, tables_dir, "device"))


def views_by_age_band_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category taste by age: visits per viewer age band (at visit time) and category, with the band's share."""
    return engagement.views_by_age_band_category(
        visit_rows(spark, tables_dir), table(spark, tables_dir, "visitors"), catalogue_with_category(spark, tables_dir)
    )


def views_per_country_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and viewers per viewer home country and video language."""
    return engagement.views_per_country_language(
        visit_rows(spark, tables_dir), table(spark, tables_dir, "visitors"), table(spark, tables_dir, "video")
    )


def views_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rhythm: visits of catalogue videos per category and UTC hour of day."""
    return activity.views_by_hour_of_day(visit_rows(spark, tables_dir), catalogue_with_category(spark, tables_dir))


# --- per video and per user --------------------------------------------------


def unique_viewers_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact visits and distinct viewers per video (anonymous visits count as visits only)."""
    return engagement.unique_viewers(visit_rows(spark, tables_dir))


def rewatch_rate_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: viewers, viewers who came back at least once more, and their share."""
    return engagement.rewatch_rate(visit_rows(spark, tables_dir))


def category_share_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits split across categories, with shares that add up to 1 per user."""
    return engagement.category_share_per_user(visit_rows(spark, tables_dir), catalogue_with_category(spark, tables_dir))


def visitor_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: visits, distinct videos, first and last visit, and distinct active days."""
    return engagement.visitor_activity(visit_rows(spark, tables_dir))


def top_videos_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed catalogue videos of each category, all time, with titles."""
    return engagement.top_videos_per_category(visit_rows(spark, tables_dir), catalogue_with_category(spark, tables_dir))


def uploader_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaders ranked by the visits their videos received, with how many of their videos were watched."""
    return engagement.uploader_leaderboard(visit_rows(spark, tables_dir), table(spark, tables_dir, "video"))


# --- over time -----------------------------------------------------------------


def daily_views_per_video(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Visits per video and UTC day, written partitioned by day and read back."""
    daily = activity.daily_views(visit_rows(spark, tables_dir))
    path = output_path or fresh_dir(spark, "daily_views_per_video")
    # Few files per day, whatever the number of tasks; a large day is split.
    daily.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
    return spark.read.parquet(path).select("id_video", "day", "views")


def sliding_window_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per video in one-hour windows starting every quarter hour (each visit is in four windows)."""
    return activity.sliding_window_views(visit_rows(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct users, visits and anonymous visits."""
    return activity.daily_active_users(visit_rows(spark, tables_dir))


def top_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed videos of each UTC day with their rank."""
    return activity.top_videos_per_day(activity.daily_views(visit_rows(spark, tables_dir)))


def trending_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the ten videos whose views grew most over the day before."""
    return activity.trending(activity.daily_views(visit_rows(spark, tables_dir)))


def new_vs_returning_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: users seen for the first time and users who had come on an earlier day."""
    return activity.new_vs_returning(visit_rows(spark, tables_dir))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped by the Monday-based week of their first visit, and the share active in each later week."""
    return activity.weekly_retention(visit_rows(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits cut into sessions at gaps of more than 30 minutes, with start, end, visits, videos and duration."""
    return activity.user_sessions(visit_rows(spark, tables_dir))


def bot_suspect_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose busiest UTC hour holds more than 60 visits: likely scripted traffic."""
    return activity.bot_suspects(visit_rows(spark, tables_dir))


def audited_video_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per video without resent copies and without visits of suspected crawlers, beside the raw count."""
    columns = ("id_user", "id_video", "visit_date", "id_visit")
    sent = staged(with_visit_id(visit_rows(spark, tables_dir)).select(*columns), "identified-visits")
    return quality.audited_views(sent, activity.bot_suspects(sent))


# --- running jobs ---------------------------------------------------------------


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the ingest job: its records and how long the newest one waited to be committed."""
    return upkeep.ingest_lag(table(spark, tables_dir, "visit_messages"), table(spark, tables_dir, "ingest_batches"))


def serving_snapshot_cleanup(spark: SparkSession, tables_dir: str, keep: int = 10) -> DataFrame:
    """Old snapshots of the serving table that no reader uses any more, to be removed by their owner."""
    return upkeep.unused_snapshots(table(spark, tables_dir, "serving_snapshots"), table(spark, tables_dir, "snapshot_reads"), keep)


# --- co-viewing ----------------------------------------------------------------


def video_coview_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video pairs watched by the same user on the same day in at least two such baskets; crawler-sized baskets are left out."""
    return coview.coview_pairs(visit_rows(spark, tables_dir))


def related_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each video, the five videos most often watched with it."""
    return coview.related(coview.coview_pairs(visit_rows(spark, tables_dir)))


def coview_video_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of videos connected by strong co-viewing (five or more shared baskets), named by their smallest id."""
    return coview.coview_clusters(coview.coview_pairs(visit_rows(spark, tables_dir)))


# --- approximate -----------------------------------------------------------------


def approx_unique_viewers_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact visits and an estimated distinct viewer count per video (about 1% error), for dashboards at scale."""
    return sketches.approx_unique_viewers(visit_rows(spark, tables_dir))


def approx_daily_views_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: number of watched videos and approximate median, 90th and 99th percentile of their views."""
    return sketches.daily_view_quantiles(activity.daily_views(visit_rows(spark, tables_dir)))


def approx_top_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most visited videos with their counts, at most 100; every video above 1% of visits is among them."""
    return sketches.heavy_hitters(visit_rows(spark, tables_dir))


def sampled_category_share(spark: SparkSession, tables_dir: str, one_in: int = 100) -> DataFrame:
    """Category shares from a 1-in-100 sample of records; the sample is taken
    on the raw records, before any payload is decoded."""
    messages = table(spark, tables_dir, "visit_messages")
    sample = messages.where(in_sample(one_in, F.col("topic_partition"), F.col("topic_offset")))
    return sketches.sampled_share(visits(sample), catalogue_with_category(spark, tables_dir), one_in)


# --- quality -------------------------------------------------------------------


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Validate the records: complete visits are appended to a visit fact
    log, the others to a quarantine table with their reason; returns the
    quarantine table. The streaming ingest job writes the same quarantine
    for every micro-batch. Records are decoded once for both outputs."""
    root = root or fresh_dir(spark, "validated_visits")
    checked = quality.classify(table(spark, tables_dir, "visit_messages")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        complete = distinct_records(checked.where(F.col("reason") == quality.OK))
        BatchLog(spark, f"{root}/visit_log").append(with_visit_id(complete).select(*LOG_COLUMNS), 0)
        rejects = BatchLog(spark, f"{root}/quarantine")
        rejects.append(quality.rejected(checked), 0)
    finally:
        checked.unpersist()
    return rejects.read(quality.QUARANTINE_SCHEMA)


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic partition and validation reason, 'ok' included: where bad records come from."""
    return quality.quality_report(table(spark, tables_dir, "visit_messages"))


def resent_visit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite visit ids carried by more than one record, with how many copies and their offset range."""
    return quality.resent_visits(with_visit_id(visit_rows(spark, tables_dir)))


def late_visit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of broker time: how many visits arrived over an hour or a day late, dated ahead, and the largest lag."""
    return quality.lateness_by_day(visit_rows(spark, tables_dir))


def orphan_video_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per video id that the catalogue does not know."""
    return engagement.unmatched_keys(visit_rows(spark, tables_dir), "id_video", table(spark, tables_dir, "video"))


def unknown_user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per user id that has no visitor profile (anonymous visits are not listed)."""
    return engagement.unmatched_keys(visit_rows(spark, tables_dir), "id_user", table(spark, tables_dir, "visitors"))


def counter_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos whose newest counter total differs from the number of visits in the log, with the difference."""
    return quality.counter_vs_log(newest_totals(spark, tables_dir), views_per_video(spark, tables_dir))


def serving_table_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving keys that are repeated, stale, missing from the counter or gone from the catalogue."""
    return quality.serving_drift(
        table(spark, tables_dir, "video_views"), newest_totals(spark, tables_dir), table(spark, tables_dir, "video")
    )


def change_feed_monotonic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter feed rows whose total fell below an earlier commit's total for the same video (empty when the feed is sound)."""
    return quality.non_monotonic_changes(table(spark, tables_dir, "video_count_changes"))


# --- catalogue and visitors ------------------------------------------------------


def clean_video_catalogue(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Cleaned catalogue written as a new table and read back."""
    out = SnapshotTable(spark, output_path or fresh_dir(spark, "video_clean"))
    out.write(catalogue.clean_catalogue(table(spark, tables_dir, "video")))
    return out.read()


def catalogue_stats_per_uploader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploader: videos, languages, main category and its share of their videos."""
    return catalogue.uploader_stats(catalogue_with_category(spark, tables_dir))


def masked_visitor_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor profiles for export: email and phone masked, birth date cut to the year, username left out."""
    return catalogue.masked_visitors(table(spark, tables_dir, "visitors"))
