"""Payload decoding and visit ids against the plain-Python decoder."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

import python_decoder as ref
from tallystream.operators.visits import decode_messages, visits, with_visit_id

# Made-up payloads for the test, covering each rule of the wire format.
PAYLOADS = [
    b'{"id_user": 7, "id_video": 42, "id_device": 2, "id_location": 13, "visit_date": "2026-03-05 10:00:00.120000"}',
    b'{"id_video":1,"id_user":2,"id_location":3,"id_device":4,"visit_date":"2026-03-05 10:00:00"}',
    b'{\n  "visit_date": "2026-03-05T10:00:00.5Z",\n  "id_user": 1,\n  "id_video": 2,\n  "id_device": 3,\n  "id_location": 4\n}',
    b'{"id_user": "1", "id_video": 2.0, "id_device": true, "id_location": 99999999999999999999, "visit_date": "2026-03-17T19:24:24.824212+02:00"}',
    b'{"id_user": 3000000000, "id_video": -5, "id_device": 1e3, "id_location": null, "visit_date": 1772898789}',
    b'{"id_user": 1, "id_video": 2, "visit_date": "2026-02-30 10:00:00"}',
    b'{"id_user": 1, "visit_date": "2026-03-05 10:00:00.1234567"}',
    b'{"id_user": 1, "visit_date": "yesterday"}',
    b'{"id_user": 1, "visit_date": 1772898789.25, "extra": "\xc3\xa9t\xc3\xa9"}',
    b'{"id_user": 1, "id_video": 2',
    b'{"id_user": 1} trailing',
    b'{"id_user": 1}{"id_user": 2}',
    b'{"id_user": 1}, {"id_user": 2}',
    b'{"id_user": 1} x}',
    b'{"id_user": 1}}',
    b'[{"id_user": 1}, {"id_user": 2}]',
    b"{'id_user': 1}",
    b'{"id_user": NaN}',
    b'{"id_user": 1\xff\xfe}',
    b"not json",
    b"null",
    b"42",
    b"",
    None,
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(i % 3, 100 + i, dt.datetime(2026, 3, 5, 12, 0, 0), p) for i, p in enumerate(PAYLOADS)]
    rows.append(rows[0])  # a verbatim copy of a record
    return spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, broker_time timestamp, payload binary")


def test_rules_match_python_decoder(messages):
    got = {(r.topic_partition, r.topic_offset): tuple(r)[3:] for r in decode_messages(messages).collect()}
    for i, p in enumerate(PAYLOADS):
        assert got[(i % 3, 100 + i)] == ref.decode(p), p


def test_copies_collapse(messages):
    assert visits(messages).count() == len(PAYLOADS)
    assert decode_messages(messages).count() == len(PAYLOADS) + 1


def test_visit_id_text(messages):
    ids = {r.topic_offset: r.id_visit for r in with_visit_id(visits(messages)).collect()}
    assert ids[100] == "7_42_2_13_2026-03-05 10:00:00.12"
    assert ids[101] == "2_1_4_3_2026-03-05 10:00:00"
    assert ids[102] == "1_2_3_4_2026-03-05 10:00:00.5"
    assert ids[103] is None  # a NULL part makes the whole id NULL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_matches_python_decoder(spark, data_dir, folder):
    path = data_dir / folder / "visit_messages.parquet"
    df = spark.read.parquet(str(path))
    got = {(r.topic_partition, r.topic_offset): tuple(r)[3:] for r in visits(df).collect()}
    rows = duckdb.sql(f"select topic_partition, topic_offset, payload from '{path}'").fetchall()
    expected = {(p, o): ref.decode(pl) for p, o, pl in rows}
    assert got == expected
