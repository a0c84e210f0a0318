"""Joins that attach catalogue attributes to per-video rows."""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIDEO_KEY = "id_video"


def enrich_with_dimension(facts: DataFrame, dim: DataFrame, key: str = VIDEO_KEY) -> DataFrame:
    """Inner equi-join on ``key``; columns are key, left columns, right columns.

    Rows whose key is NULL or missing from the dimension drop out; a key
    repeated in the dimension repeats the row. No broadcast hint is given:
    Spark broadcasts the dimension only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks it
    at run time) and otherwise plans a shuffle join.
    """
    return facts.join(dim, key, "inner")


def serving_rows(totals: DataFrame, titles: DataFrame) -> DataFrame:
    """Serving-table rows ``(id_video, video, count)`` from per-video totals
    and ``(id_video, title)`` pairs; unknown and NULL ids drop out."""
    return enrich_with_dimension(totals.select(VIDEO_KEY, "count"), titles.select(VIDEO_KEY, "title")).select(
        VIDEO_KEY, F.col("title").alias("video"), "count"
    )


class CachedLookup:
    """A dimension kept in executor memory (spilling to disk) across
    micro-batches, with an explicit refresh.

    Only the needed columns are cached. ``refresh`` releases the old copy and
    loads the current table, so later batches see the table as it was at the
    refresh.
    """

    def __init__(self, load: Callable[[], DataFrame], columns: list[str]):
        self._load = load
        self._columns = columns
        self._df: DataFrame | None = None

    def get(self) -> DataFrame:
        if self._df is None:
            self._df = self._load().select(*self._columns).persist(StorageLevel.MEMORY_AND_DISK)
        return self._df

    def refresh(self) -> DataFrame:
        self.release()
        return self.get()

    def release(self) -> None:
        if self._df is not None:
            self._df.unpersist()
            self._df = None
