from __future__ import annotations

import base64
import hashlib
import random

from tallystream.llm.warc import read_archive, write_archive

SCHEMA = "page_id bigint, url string, html string, original string, n int"


def _pages():
    """Made-up pages, some of which hold archive records themselves."""
    rng = random.Random(10)
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:777>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    odd = [None, "", "WARC/1.0\r\n", inner, inner + "WARC/1.0\r\nContent-Length: 9999\r\n\r\n", "x" + inner * 3 + "\r\n\r\n", "WARC/1.0\r\n\r\n\r\n", "\r\n\r\n"]
    texts = odd * 3 + ["<p>%s é漢</p>" % ("word " * rng.randint(0, 400)) for _ in range(120)] + ["<p>same</p>"] * 40
    rng.shuffle(texts)
    return [(i, rng.choice([None, "http://a.org/1", "http://b.org/\r\nWARC/1.0\r\n"]), t, "x", 1) for i, t in enumerate(texts)]


def _expected(pages, least):
    last = {}
    for i, _, html, *_ in pages:
        last[html or ""] = i
    out = {}
    for i, _, html, *_ in pages:
        data = (html or "").encode()
        revisit = len(data) >= least and last[html or ""] != i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[i] = (len(data), digest, "revisit" if revisit else "response", last[html or ""] if revisit else None)
    return out


def _read(spark, path):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archive(spark, path).collect()}


def test_round_trip_with_marks_inside_payloads(spark, tmp_path):
    pages = _pages()
    df = spark.createDataFrame(pages, SCHEMA)
    write_archive(df.repartition(3), str(tmp_path / "a"))
    assert _read(spark, str(tmp_path / "a")) == _expected(pages, 0)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # records lie across splits
    try:
        write_archive(df.coalesce(1), str(tmp_path / "b"), least_bytes=20)
        assert _read(spark, str(tmp_path / "b")) == _expected(pages, 20)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_splits_may_change_between_reads(spark, tmp_path):
    """As when executors are lost: the second read of the files is planned anew."""
    pages = _pages()
    write_archive(spark.createDataFrame(pages, SCHEMA).coalesce(1), str(tmp_path / "a"))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for first, second in (("2000", "9000"), ("1g", "1500")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", first)
            records = read_archive(spark, str(tmp_path / "a"))
            spark.conf.set("spark.sql.files.maxPartitionBytes", second)
            found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records.collect()}
            assert found == _expected(pages, 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_no_rows(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert _read(spark, str(tmp_path / "a")) == {}
