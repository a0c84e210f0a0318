"""Job 2: keep the serving table (one row per video with title and total) up
to date from the counter change feed.

The feed carries absolute totals, repeated whenever a rewritten file is
re-emitted, and totals never fall. The job keeps the largest total seen per
video in Spark's state store (an update-mode aggregate, so each batch emits
the keys it touched with their all-time maximum, whatever order the feed
files arrive in). For each micro-batch it drops NULL and unknown video ids,
adds the title from a cached copy of the catalogue, and replaces those keys'
rows in the serving table.

Two kinds of serving table:

* a SQL table (``jdbc=JdbcStore(...)``): each batch stages its rows and
  deletes and inserts the incoming keys in one transaction
  (:meth:`tallystream.sources.sqlstore.JdbcStore.replace_by_key`). The work
  per batch is proportional to the keys it touched; a replayed batch writes
  the same rows again, which changes nothing. This is the production setup.
* a folder: the opening rows are a snapshot, and each batch adds a file set
  with the rows of the keys it touched. :meth:`ServingRefresh.table` puts the
  newest row of each touched key in place of the opening ones, so readers
  never see a key missing or doubled. A replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import CachedLookup
from ..operators.maintain import replace_by_key
from ..sources.sqlstore import JdbcStore
from ..sources.storage import BatchLog, SnapshotTable, query_id
from ..sources.tables import COUNTER_CHANGES_SCHEMA, SERVING_SCHEMA
from .runner import AVAILABLE_NOW, EVERY_30_SECONDS, run_until_done, start


def read_change_feed(
    spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The counter change feed as a stream, a bounded number of files per
    trigger, oldest files first."""
    reader = spark.readStream.schema(COUNTER_CHANGES_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class ServingRefresh:
    """The serving job: change feed in, keyed replacement of serving rows out."""

    def __init__(
        self,
        spark: SparkSession,
        serving_path: str | None,
        checkpoint: str,
        titles: CachedLookup,
        refresh_every: int = 0,
        jdbc: JdbcStore | None = None,
        jdbc_table: str = "video_views",
    ):
        if (serving_path is None) == (jdbc is None):
            raise ValueError("give either serving_path or jdbc")
        self.spark = spark
        self.serving = SnapshotTable(spark, serving_path) if serving_path else None
        self.updates = BatchLog(spark, f"{serving_path.rstrip('/')}/_updates") if serving_path else None
        self.jdbc = jdbc
        self.jdbc_table = jdbc_table
        self.checkpoint = checkpoint
        self.titles = titles
        self.refresh_every = refresh_every

    def newest_totals(self, changes: DataFrame) -> DataFrame:
        """Streaming largest total per video (update mode)."""
        return changes.groupBy("id_video").agg(F.max("count").alias("count"))

    def process_batch(self, totals: DataFrame, batch_id: int) -> None:
        if self.refresh_every and batch_id % self.refresh_every == 0:
            self.titles.refresh()
        incoming = (
            totals.where(F.col("id_video").isNotNull())
            .join(self.titles.get(), "id_video")
            .select("id_video", F.col("title").alias("video"), "count")
        )
        if self.jdbc is not None:
            self.jdbc.replace_by_key(incoming, self.jdbc_table, "id_video")
            return
        self.updates.append(incoming.withColumn("_batch", F.lit(batch_id)), batch_id, query_id(self.spark))

    def start(self, changes: DataFrame, trigger: dict | None = None):
        writer = self.newest_totals(changes).writeStream.outputMode("update").foreachBatch(self.process_batch)
        return start(writer, self.checkpoint, trigger or EVERY_30_SECONDS, name="serve_video_views")

    def run_available(self, changes: DataFrame, timeout_seconds: float | None = None) -> None:
        run_until_done(self.start(changes, AVAILABLE_NOW), timeout_seconds)

    def table(self) -> DataFrame:
        if self.jdbc is not None:
            return self.jdbc.read(self.jdbc_table)
        opening = self.serving.read() if self.serving.exists() else self.spark.createDataFrame([], SERVING_SCHEMA)
        if not self.updates.committed_batches():
            return opening
        # Totals never fall; of equal ones, the later batch has the newer title.
        newest = self.updates.read().groupBy("id_video").agg(F.max(F.struct("count", "_batch", "video")).alias("row"))
        return replace_by_key(opening, newest.select("id_video", "row.video", "row.count"), "id_video")
