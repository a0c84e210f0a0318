"""Learned and forecasting jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_dir
from ..operators import activity, forecast, model, recommend
from ..sources.storage import SnapshotTable, staged
from .inputs import catalogue_with_category, table, visit_rows


def category_preference_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the category model on visits of users outside the hold-out, save
    it, write the held-out accuracy beside the majority baseline next to it,
    and return one predicted category per visitor."""
    visits = visit_rows(spark, tables_dir)
    visitors = table(spark, tables_dir, "visitors")
    examples = model.visit_examples(
        visits, visitors, catalogue_with_category(spark, tables_dir), table(spark, tables_dir, "device")
    ).persist(StorageLevel.MEMORY_AND_DISK)  # iterative training passes over the examples many times
    as_of = table(spark, tables_dir, "visit_messages").agg(F.max("broker_time")).first()[0]
    features = model.visitor_features(examples, visitors, F.lit(as_of)).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = model.train(examples, features)
    path = model_path or fresh_dir(spark, "category_model")
    fitted.model.write().save(f"{path}/pipeline")
    out = SnapshotTable(spark, f"{path}/predictions")
    out.write(fitted.predict(features))
    predictions = out.read()
    SnapshotTable(spark, f"{path}/heldout_report").write(
        model.heldout_report(examples, predictions, fitted.majority).withColumn("uses_model", F.lit(fitted.uses_model))
    )
    examples.unpersist()
    features.unpersist()
    return predictions


def daily_views_forecast(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Forecast of each video's daily views for the week after the last
    complete day, which is the day before the newest broker time. The error on
    the last week, beside that of repeating the week before, is written next
    to it."""
    newest = table(spark, tables_dir, "visit_messages").agg(F.max("broker_time")).first()[0]
    last_day = F.date_sub(F.to_date(F.lit(newest)), 1)
    dated = visit_rows(spark, tables_dir).where(F.to_date("visit_date") <= last_day)
    daily = staged(activity.daily_views(dated), "daily_views")
    report = SnapshotTable(spark, report_path or fresh_dir(spark, "forecast_report"))
    report.write(forecast.heldout_errors(daily, last_day))
    return forecast.weekly_forecast(daily, last_day)


def recommend_videos_per_visitor(spark: SparkSession, tables_dir: str, model_path: str | None = None, until: str = "2026-03-23") -> DataFrame:
    """Ten videos for every visitor that they have not watched before ``until``
    (a UTC date), best first.

    The factors are saved at ``model_path``, and beside them a report: how many of
    the recommended videos were watched afterwards, and how many of the most
    visited ones."""
    visitors, catalogue = table(spark, tables_dir, "visitors"), table(spark, tables_dir, "video")
    dated = visit_rows(spark, tables_dir).where("id_user IS NOT NULL AND id_video IS NOT NULL AND visit_date IS NOT NULL")
    known = staged(dated.join(visitors.select("id_user"), "id_user").join(catalogue.select("id_video"), "id_video").select("id_user", "id_video", "visit_date"), "known-visits")
    end = F.lit(until).cast("timestamp")
    past, week = known.where(F.col("visit_date") < end), end - F.expr("INTERVAL 7 DAYS")
    before, last_week = past.where(F.col("visit_date") < week), past.where(F.col("visit_date") >= week)
    personal = recommend.personal_places(before, last_week, visitors, catalogue)
    lists, common, seen, fitted = recommend.recommend(past, visitors, catalogue, personal)

    path = model_path or fresh_dir(spark, "video_recommender")
    if fitted is not None:
        fitted.write().save(f"{path}/factors")
    later = known.where(F.col("visit_date") >= end)
    report = (personal, recommend.hits(lists, seen, later), recommend.hits(common, seen, later))
    spark.createDataFrame([report], "personal_places int, hits bigint, most_visited_hits bigint").coalesce(1).write.parquet(f"{path}/heldout_report")
    named = lists.join(seen.places, "place").join(seen.people, "person")
    return named.select("id_user", F.col("rank").cast("int").alias("rank"), "id_video")
