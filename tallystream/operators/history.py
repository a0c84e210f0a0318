"""Values as they were at a point in time, and curves over time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import staged
from .visits import POSITION

#: Days of all series that are divided in one step, which bounds its memory.
DAYS_AT_ONCE = 1 << 16


def totals_as_of(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """``(topic_partition, topic_offset, id_video, broker_time, total)``: each
    visit with the largest total committed for its video until the visit arrived.

    Visits and totals are laid on one line, ordered by video and time, and cut into
    ranges of equal size. A video with very many visits so spans several ranges.
    What a range carries on to the next ones is one row, however long it is.
    """
    totals = changes.where("id_video IS NOT NULL AND count IS NOT NULL").groupBy("id_video", F.col("commit_time").alias("t")).agg(F.max("count").alias("total"))
    seen = visits.where("id_video IS NOT NULL").select("id_video", F.col("broker_time").alias("t"), *POSITION)
    # Null positions sort first, so a total holds for visits at the same moment.
    line = totals.unionByName(seen, allowMissingColumns=True)
    order = ["t", *POSITION]
    line = staged(line.repartitionByRange("id_video", *order).withColumn("_range", F.spark_partition_id()), "totals-and-visits")

    ends = line.groupBy("_range").agg(F.min("id_video").alias("first"), F.max("id_video").alias("last"), F.max_by("total", F.struct("id_video", F.coalesce("total", F.lit(-1)))).alias("total"))
    gives = ends.select("_range", F.col("last").alias("id_video"), "total", F.lit(1).alias("gives"))
    takes = ends.select("_range", F.col("first").alias("id_video"), F.lit(None).cast("bigint").alias("total"), F.lit(0).alias("gives"))
    earlier = Window.partitionBy("id_video").orderBy("_range", "gives").rowsBetween(Window.unboundedPreceding, -1)
    carried = gives.unionByName(takes).withColumn("carried", F.max("total").over(earlier)).where("gives = 0").select("_range", "id_video", "carried")

    so_far = F.max("total").over(Window.partitionBy("_range", "id_video").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = line.withColumn("total", so_far).where("topic_partition IS NOT NULL").join(F.broadcast(carried), ["_range", "id_video"], "left")  # a row per range
    dated = found.select(*POSITION, "id_video", F.col("t").alias("broker_time"), F.greatest("total", "carried").alias("total"))
    unknown = visits.where("id_video IS NULL").select(*POSITION, "id_video", "broker_time", F.lit(None).cast("bigint").alias("total"))
    return dated.unionByName(unknown)


def return_times(visits: DataFrame) -> DataFrame:
    """``(days, at_risk, returned, still_away)``: the share of viewers who have not
    come back some days after their first active day (Kaplan-Meier).

    Viewers with one active day count as long as they have been observed. The
    last steps run over one row per number of days.
    """
    active = visits.where("id_user IS NOT NULL AND visit_date IS NOT NULL").select("id_user", F.to_date("visit_date").alias("day"))
    first = active.groupBy("id_user").agg(F.min("day").alias("first"))
    second = active.join(first, "id_user").groupBy("id_user", "first").agg(F.min(F.when(F.col("day") > F.col("first"), F.col("day"))).alias("second"), F.max("day").alias("last"))
    second = staged(second, "first-returns")
    end = second.agg(F.max("last").alias("end"))
    days = F.date_diff(F.coalesce("second", "end"), "first")
    counts = second.join(F.broadcast(end)).groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("second").alias("returned"))  # one row
    later = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    until = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = counts.withColumn("at_risk", F.sum("n").over(later)).where("returned > 0")
    stay = 1 - F.col("returned") / F.col("at_risk")
    left = F.when(F.min(stay).over(until) <= 0, 0.0).otherwise(F.exp(F.sum(F.log(F.when(stay > 0, stay))).over(until)))
    return curve.select("days", "at_risk", "returned", left.alias("still_away"))


def _shifts(days: np.ndarray, views: np.ndarray, length: int, price: float, series: np.ndarray | int = 0) -> list[tuple[int, float, float, int]]:
    """First day of each run after the first, with the means before and after and
    the number of the series.

    ``days`` with views are given, ``series`` says to which series each belongs; all
    others of ``length`` days have none. The cheapest division of the first k days
    follows from those of fewer days, for all series at once.
    """
    count = int(np.max(series, initial=0)) + 1
    total = np.zeros((length + 1, count))
    total[days + 1, series] = views
    total = np.cumsum(total, axis=0)
    cost = np.full((length + 1, count), -price)
    runs = np.zeros((length + 1, count), int)
    last_cut = np.zeros((length + 1, count), int)

    def cuts(end: int, one: int) -> tuple[int, ...]:
        found = []
        while end := int(last_cut[end, one]):
            found.append(end)
        return tuple(reversed(found))

    for end in range(1, length + 1):
        seen = total[end] - total[:end]
        days_seen = np.arange(end, 0, -1)[:, None]
        costs = cost[:end] + price - 2 * seen * np.log(np.where(seen > 0, seen, 1) / days_seen)
        least = costs.min(axis=0)
        near = costs <= least + 1e-9 * np.maximum(1.0, np.abs(least))
        fewest = np.where(near, runs[:end], end).min(axis=0)
        equal = near & (runs[:end] == fewest)
        start = equal.argmax(axis=0)
        for one in np.flatnonzero(equal.sum(axis=0) > 1):
            start[one] = min(np.flatnonzero(equal[:, one]), key=lambda s: (*cuts(s, one), s))
        last_cut[end], runs[end] = start, fewest + 1
        cost[end] = np.take_along_axis(costs, start[None], axis=0)[0]

    found = []
    for one in np.flatnonzero(last_cut[length]):
        ends = (0, *cuts(length, one), length)
        means = [float((total[b, one] - total[a, one]) / (b - a)) for a, b in zip(ends, ends[1:])]
        found += [(cut, before, after, int(one)) for cut, before, after in zip(ends[1:-1], means, means[1:])]
    return found


def level_shifts(visits: DataFrame, price: float = 12.0) -> DataFrame:
    """``(id_video, day, level_before, level_after)``: days on which a video's
    daily visits moved to a new level.

    A series is divided so that Poisson rates explain it best, where each shift must
    gain ``price``. The period is that of the broker times. It and the series come from
    daily counts that are stored once, so that the visits are read a single time. Videos
    are divided many at a time, as many as have ``DAYS_AT_ONCE`` days together.
    """
    dated = visits.groupBy("id_video", F.to_date("visit_date").alias("date"))
    arrived = F.to_date("broker_time")
    daily = staged(dated.agg(F.count(F.lit(1)).alias("views"), F.min(arrived).alias("first"), F.max(arrived).alias("last")), "daily-views")
    first, last = daily.agg(F.min("first"), F.max("last")).first()
    schema = "id_video bigint, day date, level_before double, level_after double"
    if first is None:
        return visits.sparkSession.createDataFrame([], schema)
    length = (last - first).days + 1

    def shifts(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        videos, series = np.unique(rows["id_video"], return_inverse=True)
        at_once = max(1, DAYS_AT_ONCE // length)
        for start in range(0, len(videos), at_once):
            part = (series >= start) & (series < start + at_once)
            found = _shifts(rows["day"].to_numpy()[part], rows["views"].to_numpy()[part], length, price, series[part] - start)
            shifted = [(videos[start + one], first + dt.timedelta(days=cut), before, after) for cut, before, after, one in found]
            yield pd.DataFrame(shifted, columns=["id_video", "day", "level_before", "level_after"])

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = pd.concat([rest, batch])
            goes_on = rows["id_video"] == rows["id_video"].max()  # maybe in the next batch
            yield from shifts(rows[~goes_on])
            rest = rows[goes_on]
        if rest is not None:
            yield from shifts(rest)

    series = daily.where("id_video IS NOT NULL").select("id_video", F.date_diff("date", F.lit(first)).alias("day"), "views")
    in_period = series.where(F.col("day").between(0, length - 1))
    return in_period.repartition("id_video").sortWithinPartitions("id_video").mapInPandas(divide, schema)
