"""Streaming jobs and table I/O, run over a tables folder.

A streaming job here treats ``<tables_dir>/visit_messages.parquet`` (or the
counter change feed) as its topic, runs with the available-now trigger (every
record present at start, then stop), and returns its output table read back.
Checkpoints and outputs go to the folder ``root``: a later call with the same
one goes on with the records that are new since. Without ``root`` a job starts
afresh in a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_dir, state_partitions, use_utc
from ..operators.catalogue import split_required
from ..operators.enrich import CachedLookup
from ..operators.visits import complete_visits, decode_messages, with_visit_id
from ..sources.storage import BatchLog
from ..sources.tables import VIDEO_SCHEMA, VISITORS_SCHEMA, read_table
from ..sources.topic import Topic, encode_visits, publish, read_stream
from ..streaming import queries as sq
from ..streaming.inactivity import inactive_viewers
from ..streaming.ingest import LOG_COLUMNS, LOG_SCHEMA, VisitIngest, rebuild_counters
from ..streaming.runner import AVAILABLE_NOW
from ..streaming.serve import ServingRefresh, read_change_feed
from .inputs import table, visit_rows


def _stream_path(tables_dir: str, name: str) -> str:
    """A table's path for a stream. A table may be one file or a folder of
    files, and a stream takes either only from a pattern."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def visit_topic(tables_dir: str, max_files_per_trigger: int | None = None) -> Topic:
    """The stored visit records of a tables folder as a folder topic."""
    return Topic(folder=_stream_path(tables_dir, "visit_messages"), max_per_trigger=max_files_per_trigger)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_stream(spark, visit_topic(tables_dir))


# --- the two jobs ------------------------------------------------------------------


def ingest_visit_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Job 1 over every record: returns the visit fact log."""
    use_utc(spark)
    job = VisitIngest(spark, root or fresh_dir(spark, "ingest"))
    with state_partitions(spark):
        job.run_available(visit_topic(tables_dir))
    return job.visit_log()


def stream_trigger_backfill(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int = 1
) -> DataFrame:
    """Job 1 in available-now mode under a per-trigger limit: returns the
    counter table it leaves."""
    use_utc(spark)
    job = VisitIngest(spark, root or fresh_dir(spark, "backfill"))
    with state_partitions(spark):
        job.run_available(visit_topic(tables_dir, max_files_per_trigger))
    return job.counter_table()


def serve_video_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Job 2 over the whole change feed, starting from the stored serving
    table: returns the serving table afterwards."""
    use_utc(spark)
    root = root or fresh_dir(spark, "serve")
    titles = CachedLookup(lambda: read_table(spark, tables_dir, "video"), ["id_video", "title"])
    job = ServingRefresh(spark, f"{root}/video_views", f"{root}/_checkpoint", titles)
    if not job.serving.exists():
        job.serving.write(table(spark, tables_dir, "video_views"), 1)
    changes = read_change_feed(spark, _stream_path(tables_dir, "video_count_changes"))
    try:
        with state_partitions(spark):
            job.run_available(changes)
    finally:
        titles.release()
    return job.table()


# --- other streams -------------------------------------------------------------------


def stream_running_video_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All-time visits per video kept by a streaming aggregate; every batch's new totals go to a changelog."""
    root = root or fresh_dir(spark, "running_counts")
    log = sq.Changelog(spark, f"{root}/changes")
    with state_partitions(spark):
        log.run(sq.running_counts(sq.decoded_visits(_records(spark, tables_dir))), f"{root}/_checkpoint")
    return log.largest(["id_video"], "count")


def stream_hourly_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming visits per video and hour of visit time; late visits still count in their own hour."""
    root = root or fresh_dir(spark, "hourly_views")
    log = sq.Changelog(spark, f"{root}/changes")
    with state_partitions(spark):
        log.run(sq.hourly_counts(sq.decoded_visits(_records(spark, tables_dir))), f"{root}/_checkpoint")
    return log.largest(["id_video", "hour"], "views")


def stream_approx_daily_viewers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming estimate of distinct users per UTC day, kept as sketches in the stream state."""
    root = root or fresh_dir(spark, "daily_viewers")
    log = sq.Changelog(spark, f"{root}/changes")
    with state_partitions(spark):
        log.run(sq.daily_viewer_sketches(sq.decoded_visits(_records(spark, tables_dir))), f"{root}/_checkpoint")
    return log.latest(["day"], "users_est")


def dedupe_resent_visits(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream of unique visits: later copies of a composite visit id are dropped."""
    root = root or fresh_dir(spark, "unique_visits")
    stream = sq.unique_visits(sq.decoded_visits(_records(spark, tables_dir)))
    with state_partitions(spark):
        sq.run_to_files(stream, f"{root}/visits", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/visits")


def stream_session_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming session windows per user (30-minute gap), reported when complete; late visits still count in their session."""
    root = root or fresh_dir(spark, "sessions")
    log = sq.Changelog(spark, f"{root}/changes")
    with state_partitions(spark):
        log.run(sq.session_parts(sq.decoded_visits(_records(spark, tables_dir))), f"{root}/_checkpoint")
    return sq.sessions(log.rows()).where("complete").drop("complete")


def stream_inactive_viewers(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Viewers without a visit for a week: one row per viewer and pause, written
    once, as soon as a record shows that the week is over."""
    use_utc(spark)
    root = root or fresh_dir(spark, "inactive_viewers")
    records = read_stream(spark, visit_topic(tables_dir, max_files_per_trigger))
    with state_partitions(spark):
        sq.run_to_files(inactive_viewers(decode_messages(records)), f"{root}/events", f"{root}/_checkpoint")
    return spark.read.schema("id_user BIGINT, last_seen TIMESTAMP, inactive_at TIMESTAMP").parquet(f"{root}/events")


def counter_change_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1, root: str | None = None
) -> DataFrame:
    """Every row of the change feed, streamed a bounded number of files per
    trigger into an exactly-once file sink, and read back."""
    use_utc(spark)
    root = root or fresh_dir(spark, "counter_changes")
    changes = read_change_feed(spark, _stream_path(tables_dir, "video_count_changes"), max_files_per_trigger=max_files_per_trigger)
    sq.run_to_files(changes, f"{root}/rows", f"{root}/_checkpoint", AVAILABLE_NOW)
    return spark.read.parquet(f"{root}/rows").select("id_video", "count", "commit_version", "commit_time")


# --- recovery -------------------------------------------------------------------------


def rebuild_counters_from_log(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recount the counter table from the visit fact log (here: the decoded
    visits of the stored records) into a new counter table and a new change
    feed that starts with a full snapshot."""
    log = with_visit_id(visit_rows(spark, tables_dir)).select(*LOG_COLUMNS)
    return rebuild_counters(spark, log, root or fresh_dir(spark, "rebuilt_counters"))


def count_on_after_rebuild(
    spark: SparkSession, log: DataFrame, new_records: Topic, catalogue: DataFrame, root: str | None = None
) -> DataFrame:
    """Recount lost counters from the fact log (``LOG_COLUMNS``), then run both
    streaming jobs on the records that the log lacks.

    Returns the served rows, with ``restored``, each video's total right after
    the rebuild. With the same ``root`` a later call keeps the rebuilt totals
    and goes on with new records.
    """
    use_utc(spark)
    root = root or fresh_dir(spark, "restored")
    ingest = VisitIngest(spark, f"{root}/ingest")
    restored = rebuild_counters(spark, log, ingest.root)
    ingest.append_log(log, 0)
    titles = CachedLookup(lambda: catalogue, ["id_video", "title"])
    serving = ServingRefresh(spark, f"{root}/video_views", f"{root}/_serving", titles)
    try:
        with state_partitions(spark):
            ingest.run_available(new_records)
            serving.run_available(read_change_feed(spark, f"{ingest.changes.path}/*/*"))
    finally:
        titles.release()
    before = restored.select("id_video", F.col("count").alias("restored"))
    return serving.table().join(before, "id_video", "left").select(
        "id_video", "video", F.coalesce("restored", F.lit(0)).cast("bigint").alias("restored"), "count"
    )


# --- loads, log and publishing ---------------------------------------------------------


def append_visit_log(spark: SparkSession, tables_dir: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """Append the visits with their ids to a visit log as one batch; a
    replay of the same batch id appends nothing."""
    log = BatchLog(spark, root or fresh_dir(spark, "visit_log"))
    log.append(with_visit_id(visit_rows(spark, tables_dir)).select(*LOG_COLUMNS), batch_id)
    return log.read(LOG_SCHEMA)


def _load(spark: SparkSession, df: DataFrame, schema: str, required: list[str], name: str, root: str | None) -> DataFrame:
    root = root or fresh_dir(spark, name)
    good, bad = split_required(df, schema, required)
    # A load is known by its rows: repeating it adds nothing, another one does.
    row = F.xxhash64(*df.columns)
    rows, mixed, total = df.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
    load = f"{rows:x}-{(mixed or 0) % 2**64:x}-{int(total or 0) % 2**64:x}"
    BatchLog(spark, f"{root}/rejected").append(bad, 0, load)
    loaded = BatchLog(spark, f"{root}/{name}")
    loaded.append(good, 0, load)
    return loaded.read(schema)


def load_visitor_profiles(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load visitor profiles under the declared schema; rows missing a required value are set aside with its name."""
    required = ["id_user", "username", "email", "birth_date", "gender", "id_country"]
    return _load(spark, table(spark, tables_dir, "visitors"), VISITORS_SCHEMA, required, "visitors", root)


def load_video_catalogue(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the video catalogue under the declared schema; rows missing a value are set aside with its name."""
    required = ["id_video", "id_user", "title", "id_language", "category"]
    return _load(spark, table(spark, tables_dir, "video"), VIDEO_SCHEMA, required, "video", root)


def publish_visit_events(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encode complete visits in the wire format, publish them to a folder
    topic, and read the messages back."""
    target = Topic(folder=folder or fresh_dir(spark, "published_visits"))
    publish(encode_visits(complete_visits(visit_rows(spark, tables_dir))), target)
    return spark.read.parquet(target.folder).select("topic_partition", "topic_offset", "value")


def republish_visits_restamped(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish complete visits again with the time of sending as their visit
    time, for replays and load tests, and read the decoded messages back."""
    target = Topic(folder=folder or fresh_dir(spark, "restamped_visits"))
    sent = complete_visits(visit_rows(spark, tables_dir)).withColumn("visit_date", F.current_timestamp())
    publish(encode_visits(sent), target)
    messages = spark.read.parquet(target.folder).withColumn("payload", F.col("value").cast("binary"))
    return decode_messages(messages.withColumn("broker_time", F.lit(None).cast("timestamp"))).drop("broker_time")


def read_video_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalogue as stored (file splits are read in parallel; a
    JDBC catalogue is read in ranges of id_video by ``JdbcStore.read``)."""
    return table(spark, tables_dir, "video")


def video_title_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cached (id_video, title) lookup that enriches serving rows."""
    lookup = CachedLookup(lambda: table(spark, tables_dir, "video"), ["id_video", "title"])
    return lookup.get()
