"""Next week's daily views per video from the last four weeks.

A video's level is its mean number of views a day since it was first watched,
over four weeks at most, so a new video is not held to weeks before it existed.
The level is spread over the week by the weekday pattern of all videos, which
is far steadier than that of a single one. Days without views count as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS = 4


def _weekday_pattern(daily: DataFrame, start: Column, last_day: Column) -> DataFrame:
    """``weekday, factor``: views on a weekday against an average day."""
    totals = daily.where(F.col("day").between(start, last_day)).groupBy("day").agg(F.sum("views").alias("views"))
    weekdays = totals.groupBy(F.dayofweek("day").alias("weekday")).agg(F.avg("views").alias("mean"))
    average = totals.agg(F.avg("views").alias("average"))
    return weekdays.join(F.broadcast(average), F.col("average") > 0).select("weekday", (F.col("mean") / F.col("average")).alias("factor"))


def weekly_forecast(daily: DataFrame, last_day: Column, weeks: int = WEEKS) -> DataFrame:
    """``id_video, day, views_forecast`` for the 7 days after ``last_day`` (a
    complete day), for every video watched by then, from ``daily`` =
    ``(id_video, day, views)``. A weekday that the history lacks counts as an
    average one."""
    start = F.date_sub(last_day, 7 * weeks - 1)
    videos = daily.where(F.col("day") <= last_day).groupBy("id_video").agg(
        F.min("day").alias("first"), F.sum(F.when(F.col("day") >= start, F.col("views")).otherwise(0)).alias("views")
    )
    level = F.col("views") / (F.datediff(last_day, F.greatest(F.col("first"), start)) + 1)
    days = F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, 7)))
    pattern = F.broadcast(_weekday_pattern(daily, start, last_day))  # seven rows
    ahead = videos.select("id_video", level.alias("level"), days.alias("day")).withColumn("weekday", F.dayofweek("day"))
    return ahead.join(pattern, "weekday", "left").select(
        "id_video", "day", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("views_forecast")
    )


def heldout_errors(daily: DataFrame, last_day: Column) -> DataFrame:
    """One row: the mean absolute error of a forecast of the last seven days,
    made without them, and that of repeating the week before."""
    cut = F.date_sub(last_day, 7)
    seen = daily.select("id_video", "day", F.col("views").alias("actual"))
    repeated = daily.select("id_video", F.date_add("day", 7).alias("day"), F.col("views").alias("week_before"))
    both = weekly_forecast(daily, cut).join(seen, ["id_video", "day"], "left").join(repeated, ["id_video", "day"], "left").fillna(0)
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("actual")))
    return both.agg(error("views_forecast").alias("forecast_error"), error("week_before").alias("repeated_week_error"))
