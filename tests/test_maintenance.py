"""Keyed table maintenance, snapshot tables and batch logs on small built rows."""

from __future__ import annotations

import pytest

from tallystream.operators import maintain
from tallystream.operators.aggregate import count_by_key, max_by_key
from tallystream.operators.enrich import enrich_with_dimension
from tallystream.operators.visits import with_visit_id
from tallystream.sources.storage import BatchLog, SnapshotTable, TableFormatError

KV = "id_video bigint, count bigint"
KT = "id_video bigint, video string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_visit_ids_differ_in_every_part_and_need_all(spark):
    base = {"id_user": 7, "id_video": 7, "id_device": 7, "id_location": 7, "visit_date": 7}
    changed = [base | {part: value} for part in base for value in (77, None)]
    out = with_visit_id(spark.createDataFrame([tuple(r.values()) for r in [base, *changed]], ", ".join(f"{c} bigint" for c in base)))
    assert out.columns == [*base, "id_visit"]
    ids = [r.id_visit for r in out.collect()]
    assert ids.count(None) == len(base) and len(set(ids)) == len(base) + 2


def test_totals_repeated_by_later_commits_do_not_go_back(spark):
    feed = [(video, min(10 * version, 40 + video)) for version in range(9, 0, -1) for video in (3, 1, 2)]
    assert rows(max_by_key(spark.createDataFrame(feed, KV), "id_video", "count")) == [(1, 41), (2, 42), (3, 43)]


def test_counts_add_up_over_any_partitions(spark):
    watched = [None if n % 10 == 0 else n % 3 for n in range(600)]
    df = spark.createDataFrame([(v, "x") for v in watched], "id_video bigint, city string").repartition(7)
    out = count_by_key(df, "id_video")
    assert out.columns == ["id_video", "count"]
    assert rows(out) == [(v, watched.count(v)) for v in (0, 1, 2, None)]


def test_enriching_keeps_only_catalogued_videos(spark):
    counts = spark.createDataFrame([(v, v * v) for v in range(6)] + [(None, 50)], KV)
    catalogue = spark.createDataFrame([(v, f"title {v}", "MUSIC") for v in (2, 4, 8)] + [(None, "no id", "MUSIC")], KT + ", category string")
    out = enrich_with_dimension(counts, catalogue)
    assert out.columns == ["id_video", "count", "video", "category"]
    assert rows(out) == [(2, 4, "title 2", "MUSIC"), (4, 16, "title 4", "MUSIC")]


def test_additive_merge(spark):
    target = spark.createDataFrame([(1, 5), (2, 7)], KV)
    updates = spark.createDataFrame([(2, 3), (3, 1)], KV)
    assert rows(maintain.additive_merge(target, updates)) == [(1, 5), (2, 10), (3, 1)]


def test_additive_merge_keeps_null_rows_apart(spark):
    target = spark.createDataFrame([(None, 2)], KV)
    updates = spark.createDataFrame([(None, 1)], KV)
    assert rows(maintain.additive_merge(target, updates)) == [(None, 1), (None, 2)]
    assert rows(maintain.additive_merge(target, updates, null_keys_match=True)) == [(None, 3)]


def test_additive_merge_is_associative_and_empty_is_identity(spark):
    target = spark.createDataFrame([(1, 5), (2, 7)], KV)
    a = spark.createDataFrame([(2, 3), (3, 1)], KV)
    b = spark.createDataFrame([(3, 4), (4, 2)], KV)
    stepwise = maintain.additive_merge(maintain.additive_merge(target, a), b)
    at_once = maintain.additive_merge(target, maintain.additive_merge(a, b))
    assert rows(stepwise) == rows(at_once)
    assert rows(maintain.additive_merge(target, spark.createDataFrame([], KV))) == rows(target)


def test_insert_new_keys(spark):
    target = spark.createDataFrame([(1, "a")], KT)
    incoming = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], KT)
    once = maintain.insert_new_keys(target, incoming, "id_video")
    assert rows(once) == [(1, "a"), (2, "y"), (2, "z")]
    assert rows(maintain.insert_new_keys(once, incoming, "id_video")) == rows(once)


def test_replace_by_key(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], KT)
    incoming = spark.createDataFrame([(1, "x"), (3, "y")], KT)
    once = maintain.replace_by_key(target, incoming, "id_video")
    assert rows(once) == [(1, "x"), (2, "c"), (3, "y")]
    assert rows(maintain.replace_by_key(once, incoming, "id_video")) == rows(once)


def test_delete_and_empty_inputs_leave_target(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], KT)
    keys = spark.createDataFrame([(1, "x")], KT)
    assert rows(maintain.delete_by_keys(target, keys, "id_video")) == [(2, "c"), (None, "n")]
    empty = spark.createDataFrame([], KT)
    assert rows(maintain.delete_by_keys(target, empty, "id_video")) == rows(target)
    assert rows(maintain.replace_by_key(target, empty, "id_video")) == rows(target)
    assert rows(maintain.insert_new_keys(target, empty, "id_video")) == rows(target)


def test_null_incoming_key_is_rejected(spark):
    incoming = spark.createDataFrame([(None, "x")], KT)
    with pytest.raises(maintain.NullKeyError):
        maintain.reject_null_keys(incoming, "id_video")


def test_flag_and_new_keys_and_rows_for_keys(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b")], KT)
    incoming = spark.createDataFrame([(1, "x"), (2, "y")], KT)
    assert rows(maintain.flag_new_keys(incoming, target, "id_video")) == [(1, False), (2, True)]
    assert rows(maintain.new_keys(incoming, target, "id_video")) == [(2,)]
    facts = spark.createDataFrame([(2, "v1"), (2, "v2"), (None, "v3"), (5, "v4")], KT)
    keys = spark.createDataFrame([(2,), (2,), (None,)], "id_video bigint")
    assert rows(maintain.rows_for_keys(facts, keys.distinct(), "id_video")) == [(2, "v1"), (2, "v2")]


def test_snapshot_table_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    table.write(spark.createDataFrame([(1, 1)], KV))
    table.write(spark.createDataFrame([(2, 2)], KV))
    assert table.current_version() == 2
    assert rows(table.read()) == [(2, 2)]
    assert rows(table.read(1)) == [(1, 1)]
    # an explicit version that is complete is kept as it is
    table.write(spark.createDataFrame([(9, 9)], KV), 2)
    assert rows(table.read()) == [(2, 2)]


def test_unreadable_location_fails_without_writing(spark, tmp_path):
    spot = tmp_path / "not_a_table"
    spot.mkdir()
    (spot / "notes.txt").write_text("made up for the test")
    table = SnapshotTable(spark, str(spot))
    with pytest.raises(TableFormatError):
        table.exists()
    assert sorted(p.name for p in spot.iterdir()) == ["notes.txt"]


def test_batch_log_skips_replayed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    assert log.append(spark.createDataFrame([(1, 1)], KV), 0)
    assert not log.append(spark.createDataFrame([(1, 1)], KV), 0)
    assert log.append(spark.createDataFrame([(2, 2)], KV), 1)
    assert rows(log.read(KV)) == [(1, 1), (2, 2)]
    assert log.committed_batches() == [0, 1]


def test_half_written_attempts_are_ignored_and_left_alone(spark, tmp_path):
    # a folder without the commit marker, as a crashed write leaves it (made up for the test)
    partial = tmp_path / "log" / "batch_id=0" / "attempt=deadbeef0000"
    partial.mkdir(parents=True)
    (partial / "part-00000.parquet").write_bytes(b"not parquet")
    log = BatchLog(spark, str(tmp_path / "log"))
    assert log.committed_batches() == []
    assert log.append(spark.createDataFrame([(1, 1)], KV), 0)
    assert rows(log.read(KV)) == [(1, 1)]
    assert (partial / "part-00000.parquet").exists()

    snap_partial = tmp_path / "t" / "v000002-deadbeef0000"
    snap_partial.mkdir(parents=True)
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.write(spark.createDataFrame([(1, 1)], KV), 1)
    assert table.current_version() == 1
    table.write(spark.createDataFrame([(2, 2)], KV), 2)
    assert rows(table.read()) == [(2, 2)] and snap_partial.exists()
