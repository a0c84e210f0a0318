"""Reports on the running jobs: how far ingest lags, and which snapshots can go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ingest_lag(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Per micro-batch: its records, their newest broker time, and the
    milliseconds from then until the batch was committed.

    ``batches`` has one offset range ``[start_offset, end_offset)`` per batch
    and topic partition; a record in several ranges of a batch counts once.
    Records and ranges meet in
    bins of offsets as wide as the average range. There are then at most three
    times as many bins as ranges, and no record is compared with all ranges of
    its partition.
    """
    ranges = batches.select("id_batch", "topic_partition", "start_offset", "end_offset").distinct()
    before = Window.partitionBy("id_batch", "topic_partition").orderBy("start_offset", "end_offset").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest("start_offset", F.max("end_offset").over(before))
    filled = ranges.withColumn("start_offset", new).where("end_offset > start_offset")
    width = int(filled.agg(F.ceil(F.avg(F.col("end_offset") - F.col("start_offset")))).first()[0] or 1)
    bins = F.explode(F.expr(f"sequence(start_offset div {width}, (end_offset - 1) div {width})"))
    records = messages.groupBy("topic_partition", "topic_offset").agg(F.max("broker_time").alias("broker_time"))
    held = (
        records.withColumn("_bin", F.expr(f"topic_offset div {width}"))
        .join(filled.withColumn("_bin", bins), ["topic_partition", "_bin"])
        .where("topic_offset >= start_offset AND topic_offset < end_offset")
        .groupBy("id_batch")
        .agg(F.count(F.lit(1)).alias("records"), F.max("broker_time").alias("newest_broker_time"))
    )
    committed = batches.groupBy("id_batch").agg(F.max("committed_at").alias("committed_at"))
    return committed.join(held, "id_batch", "left").select(
        "id_batch",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "newest_broker_time",
        F.expr("(unix_micros(committed_at) - unix_micros(newest_broker_time)) div 1000").alias("delay_ms"),
    )


def unused_snapshots(snapshots: DataFrame, reads: DataFrame, keep: int = 10) -> DataFrame:
    """Snapshots that are not among the ``keep`` newest and that no running
    read names. A read has ended once any of its rows has a closing time."""
    newest = snapshots.orderBy(F.desc("committed_at"), F.desc("id_snapshot")).limit(keep).select("id_snapshot")
    ended = reads.where("closed_at IS NOT NULL").select("id_read").distinct()
    in_use = reads.join(ended, "id_read", "left_anti").select("id_snapshot")
    return (
        snapshots.join(newest.unionByName(in_use).distinct(), "id_snapshot", "left_anti")
        .select("id_snapshot", "committed_at", "size_bytes")
    )
