"""Streaming jobs: any split into micro-batches, restarts and replayed
batches give the batch answer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tallystream.operators.aggregate import count_by_key
from tallystream.operators.maintain import replace_by_key
from tallystream.operators.visits import visits
from tallystream.sources.tables import read_table
from tallystream.streaming.serve import ServingRefresh, read_change_feed
from tallystream.plans import streams
from tallystream.operators.enrich import CachedLookup

PARTS = 4


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def split_table(src: str, dest, parts: int, order: str, copies_in_last: int = 0):
    """Write a table as ``parts`` Parquet files in ``order``; optionally repeat
    some rows of the first file in the last one (verbatim copies)."""
    table = pq.read_table(src).sort_by([(order, "ascending")])
    dest.mkdir()
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1 and copies_in_last:
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, table.slice(0, copies_in_last)])
        pq.write_table(chunk, str(dest / f"part-{i:02d}.parquet"))
    return [dest / f"part-{i:02d}.parquet" for i in range(parts)]


@pytest.fixture(scope="module")
def topic_dir(sf001, tmp_path_factory):
    dest = tmp_path_factory.mktemp("topic") / "records"
    split_table(f"{sf001}/visit_messages.parquet", dest, PARTS, "broker_time", copies_in_last=25)
    return dest


def test_serving_job_in_many_batches(spark, sf001, tmp_path):
    feed = tmp_path / "feed"
    # the newest commits get the oldest file times, so older totals arrive
    # after newer ones (the file source reads files by modification time)
    files = split_table(f"{sf001}/video_count_changes.parquet", feed, 3, "commit_version")
    for i, f in enumerate(reversed(files)):
        os.utime(f, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    titles = CachedLookup(lambda: read_table(spark, sf001, "video"), ["id_video", "title"])
    job = ServingRefresh(spark, str(tmp_path / "serving"), str(tmp_path / "cp"), titles, refresh_every=2)
    job.serving.write(read_table(spark, sf001, "video_views"), 1)
    job.run_available(read_change_feed(spark, str(feed), max_files_per_trigger=1), 600)
    newest = read_table(spark, sf001, "video_count_changes").groupBy("id_video").agg(F.max("count").alias("count"))
    incoming = newest.where(F.col("id_video").isNotNull()).join(read_table(spark, sf001, "video").select("id_video", F.col("title").alias("video")), "id_video")
    want = replace_by_key(read_table(spark, sf001, "video_views"), incoming.select("id_video", "video", "count"), "id_video")
    assert rows(job.table()) == rows(want)
    # each batch wrote the keys it touched and nothing else
    assert len(job.updates.committed_batches()) >= 3
    assert job.serving.current_version() == 1
    assert job.updates.read().select("id_video").distinct().count() == incoming.count()


def test_tables_of_several_files_and_repeated_loads(spark, sf001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name, order in (("visit_messages", "broker_time"), ("video_count_changes", "commit_version"), ("video", "id_video")):
        split_table(f"{sf001}/{name}.parquet", tables / f"{name}.parquet", 3, order)
    for job in (streams.ingest_visit_events, streams.counter_change_stream):
        assert rows(job(spark, str(tables))) == rows(job(spark, sf001))
    both = str(tmp_path / "loaded")
    first = streams.load_video_catalogue(spark, sf001, both).count()
    extra = tmp_path / "extra"
    extra.mkdir()
    read_table(spark, sf001, "video").limit(5).write.parquet(str(extra / "video.parquet"))
    for _ in range(2):
        assert streams.load_video_catalogue(spark, str(extra), both).count() == first + 5


def test_running_counts_go_on_in_the_same_folder(spark, sf001, tmp_path):
    """A second call with the same folder adds only what is new."""
    tables, root = tmp_path / "tables", str(tmp_path / "job")
    tables.mkdir()
    files = split_table(f"{sf001}/visit_messages.parquet", tmp_path / "parts", 2, "topic_offset")
    topic = tables / "visit_messages.parquet"
    topic.mkdir()
    for file in files:
        os.link(file, topic / file.name)
        counted = streams.stream_running_video_counts(spark, str(tables), root)
        assert rows(counted) == rows(count_by_key(visits(spark.read.parquet(str(topic))), "id_video"))


def test_restamped_visits_carry_the_time_of_sending(spark, sf001):
    before = spark.sql("SELECT current_timestamp()").first()[0]
    sent = streams.republish_visits_restamped(spark, sf001)
    after = spark.sql("SELECT current_timestamp()").first()[0]
    original = visits(read_table(spark, sf001, "visit_messages")).dropna()
    assert rows(sent.drop("visit_date")) == rows(original.drop("visit_date", "broker_time"))
    assert all(before <= r.visit_date <= after for r in sent.select("visit_date").collect())
