"""Recovered visits, the visit mart's storage and events on viewers who stay away."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from python_decoder import ID_FIELDS, decode_id, decode_time, reason
from tallystream.plans import visit_tables


def _recover(payload: bytes | None):
    """(element, five fields) of every event whose meaning is plain."""
    if reason(payload) in ("ok", "null_payload", "empty_payload", "not_utf8"):
        return
    try:
        found = json.loads(payload)
    except ValueError:
        return
    for i, event in enumerate(found if isinstance(found, list) else [found]):
        if isinstance(event, dict):
            ids = [event.get(f) for f in ID_FIELDS]
            ids = [decode_id(int(v) if isinstance(v, str) and re.fullmatch("[0-9]+", v) else v) for v in ids]
            fields = (*ids, decode_time(event.get("visit_date")))
            if None not in fields:
                yield (i, *fields)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_visits_of_stored_records(spark, data_dir, tmp_path, folder):
    tables = str(data_dir / folder)
    records = duck(tables).sql("SELECT DISTINCT topic_partition, topic_offset, payload FROM visit_messages").fetchall()
    want = [(p, o, *event) for p, o, payload in records for event in _recover(payload)]
    columns = ["topic_partition", "topic_offset", "element", *ID_FIELDS, "visit_date"]
    for _ in range(2):  # a repeated run logs no visit twice
        found = visit_tables.recover_quarantined_visits(spark, tables, str(tmp_path / "out"))
        assert not diff([tuple(r) for r in found.select(*columns).collect()], want)
    log = visit_tables.BatchLog(spark, str(tmp_path / "out" / "visit_log")).read()
    complete = sum(reason(payload) == "ok" for *_, payload in records)
    assert want and log.count() == complete + len(want)
    left = visit_tables.SnapshotTable(spark, str(tmp_path / "out" / "quarantine")).read()
    assert left.count() == len(records) - complete - len({row[:2] for row in want})


def test_visit_mart_is_stored_by_day_and_rewritten_whole(spark, sf001, tmp_path):
    first = visit_tables.build_visit_mart(spark, sf001, str(tmp_path / "mart"))
    rows = sorted(first.collect())
    again = visit_tables.build_visit_mart(spark, sf001, str(tmp_path / "mart"))
    assert rows == sorted(again.collect()) and len(rows) == again.select("id_visit").distinct().count()
    one_day = again.where(F.col("day") == F.lit(rows[0].day))
    assert 0 < one_day.count() < len(rows)
    assert all(f"day={rows[0].day}" in r[0] for r in one_day.select(F.input_file_name()).collect())
