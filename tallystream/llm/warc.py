"""Web archives (WARC 1.0): writing pages and reading them back.

Spark reads an archive in parallel as pieces that each follow the mark with
which a record begins. A payload may hold the same mark, even a whole archive,
so a piece is only a candidate. Its header says how long the record is and thus
where the next one must begin. Within each file split, tasks chain candidates
to their successors. Pointer jumping over the few links between those chains
then marks what can be reached from the start of each file; everything else is
payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import staged

MARK = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
# Says that a revisited page had the same payload.
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as archives write it. Five hex digits are four base32
    digits; ``conv`` writes those as 0-9A-V."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each page (``page_id, url, html``) to a new folder.

    Of pages with equal html of ``least_bytes`` or more, the one with the
    largest id is stored as a response. The others become revisits: they name
    that page and carry its digest and length, but not the html again. Null html
    is an empty payload. Line breaks in a url are escaped. Rows that repeat an
    id are stored as responses.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", payload_digest(html).alias("digest"), F.octet_length(html).alias("size"))
    sized = staged(sized.where(F.col("size") >= least_bytes), "page-digests")
    shared = sized.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Usually a small table, which Spark then joins without moving the pages.
    revisits = staged(sized.join(shared, "digest").where("page_id <> original").select("page_id", "original").distinct(), "page-revisits")

    new = F.col("original").isNull()
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(MARK),
        line("WARC-Type", F.when(new, "response").otherwise("revisit")),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Refers-To", name(F.col("original"))),
        line("WARC-Profile", F.when(~new, PROFILE)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(html))),
        line("X-Payload-Length", F.octet_length(html).cast("string")),
        line("Content-Length", F.when(new, F.octet_length(html)).otherwise(0).cast("string")),
        F.lit("\r\n"),
        F.when(new, html).otherwise(""),
    )
    # A record ends with two line breaks, which the text writer adds.
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What follows each mark, with its file, split and order. Splits and order
    may differ from one scan to the next, so they only hold within one."""
    return spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"),
        F.col("value").cast("binary").alias("bytes"),
        F.substring_index("value", BREAK, 1).alias("header"),
    )


def _field(name: str) -> Column:
    found = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _number(text: Column) -> Column:
    return text.try_cast("bigint")


def _placed(pieces: DataFrame) -> DataFrame:
    """Add ``at``, the offset in the file, and ``chain``: within a split, a
    piece belongs to the chain of the one before if that one ends there."""
    within = Window.partitionBy("file", "split").orderBy("piece")
    local = pieces.withColumn("_end", F.sum(F.col("size") + len(MARK)).over(within))
    splits = local.groupBy("file", "split").agg(F.max("_end").alias("_n"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = local.join(splits, ["file", "split"]).withColumn("at", F.col("_before") + F.col("_end") - F.col("size") - len(MARK))
    placed = placed.withColumn("next", F.col("at") + F.col("length") + len(MARK))
    breaks = F.coalesce(F.lag("next").over(within) != F.col("at"), F.lit(True)).cast("int")
    return placed.withColumn("_break", breaks).withColumn("chain", F.sum("_break").over(within)).drop("_end", "_before", "_break")


def _reached(placed: DataFrame) -> DataFrame:
    """``file, split, chain, entry``: chains that the start of the file leads
    to, and where. Every round doubles how far the pointers jump."""
    chains = placed.groupBy("file", "split", "chain").agg(F.max_by("next", "piece").alias("jump"))
    begin = F.lit(len(MARK)).cast("bigint")
    targets = chains.select("file", F.col("jump").alias("at")).unionByName(chains.select("file", begin.alias("at"))).distinct()
    entries = placed.select("file", "split", "chain", "at").join(targets, ["file", "at"]).join(chains, ["file", "split", "chain"])
    entries = staged(entries, "archive-links")
    links, reached = entries.select("file", "at", "jump"), entries.where(F.col("at") == begin).select("file", "at")
    count, last = reached.count(), -1
    while count != last:
        ahead = reached.join(links, ["file", "at"]).select("file", F.col("jump").alias("at")).join(entries.select("file", "at"), ["file", "at"])
        reached = staged(reached.unionByName(ahead).distinct(), "archive-reached")
        onward = links.select("file", F.col("at").alias("jump"), F.col("jump").alias("_next"))
        links = staged(links.join(onward, ["file", "jump"]).select("file", "at", F.col("_next").alias("jump")), "archive-jumps")
        count, last = reached.count(), count
    return entries.join(reached, ["file", "at"]).select("file", "split", "chain", F.col("at").alias("entry"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id, url, payload_bytes, payload_digest,
    record_type, refers_to``.

    Length and digest are computed from a response's payload; a revisit has
    those of the page it refers to. Archives are uncompressed, of version 1.0 and
    of any size. Records that :func:`write_archive` did not write are read too, but
    have no ``page_id`` unless their id has the form ``<urn:page:number>``. A file that does not begin with a record has none. A record cut off
    by the end of its file counts with the bytes that are there.
    """
    page = lambda field: _number(F.regexp_extract(_field(field), r"<urn:page:(-?\d+)>", 1))
    head = F.octet_length("header") + len(BREAK)
    declared = _number(_field("Content-Length"))
    payload = F.substring(F.col("bytes"), head + 1, declared.cast("int"))
    pieces = staged(
        _pieces(spark, path).select(
            "file",
            "split",
            "piece",
            F.octet_length("bytes").cast("bigint").alias("size"),
            F.sha2("bytes", 256).alias("content"),
            (head + declared + len(BREAK)).alias("length"),
            declared.alias("declared"),
            page("WARC-Record-ID").alias("page_id"),
            _field("WARC-Target-URI").alias("url"),
            _field("WARC-Type").alias("record_type"),
            page("WARC-Refers-To").alias("refers_to"),
            _number(_field("X-Payload-Length")).alias("known_bytes"),
            F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("known_digest"),
            F.octet_length(payload).cast("bigint").alias("payload_bytes"),
            payload_digest(payload).alias("payload_digest"),
        ),
        "archive-pieces",
    )
    placed = staged(_placed(pieces), "archive-places")
    chains = placed.join(_reached(placed), ["file", "split", "chain"], "left").withColumn("real", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)))
    chains = staged(chains, "archive-records")
    records = chains.where("real")

    # Records whose payload holds marks go on in the pieces after their own.
    if not records.where("length > size").isEmpty():
        whole = _joined_payloads(_pieces(spark, path), chains)
        records = records.join(whole, ["file", "at"], "left")
        records = records.withColumn("payload_bytes", F.coalesce("whole_bytes", "payload_bytes"))
        records = records.withColumn("payload_digest", F.coalesce("whole_digest", "payload_digest"))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id",
        "url",
        F.when(revisit, F.col("known_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("known_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _joined_payloads(pieces: DataFrame, chains: DataFrame) -> DataFrame:
    """``file, at, whole_bytes, whole_digest`` of records in several pieces.

    A piece belongs to the last real record at or before it. That is found
    within each split first, then from the splits before it. Its bytes are read
    again and found by their digest, whatever the splits are by then.
    """
    here = Window.partitionBy("file", "split").orderBy("piece")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("real"), F.col("at"))
    splits = chains.groupBy("file", "split").agg(F.max(start).alias("_last")).select("file", "split", F.max("_last").over(earlier).alias("_carried"))
    owned = chains.withColumn("_own", F.max(start).over(here)).join(splits, ["file", "split"]).withColumn("owner", F.coalesce("_own", "_carried"))
    open_records = chains.where("real AND length > size").select("file", F.col("at").alias("owner"), (F.col("length") - F.col("declared") - len(BREAK)).alias("head"), "declared")
    parts = staged(owned.select("file", "content", "at", "owner").join(open_records, ["file", "owner"]), "archive-parts")
    again = pieces.select(F.sha2("bytes", 256).alias("content"), "bytes")
    again = again.join(parts.select("content").distinct(), "content", "left_semi").groupBy("content").agg(F.first("bytes").alias("bytes"))
    found = parts.join(again, "content")
    ordered = F.sort_array(F.collect_list(F.struct("at", "bytes")))
    joined = found.groupBy("file", "owner", "head", "declared").agg(ordered.alias("parts"))
    mark = F.lit(MARK).cast("binary")
    text = F.aggregate(
        F.slice("parts", F.lit(2), F.size("parts")), F.col("parts")[0]["bytes"], lambda whole, part: F.concat(whole, mark, part["bytes"])
    )
    payload = F.substring(F.col("text"), F.col("head").cast("int") + 1, F.col("declared").cast("int"))
    return joined.withColumn("text", text).select(
        "file", F.col("owner").alias("at"), F.octet_length(payload).cast("bigint").alias("whole_bytes"), payload_digest(payload).alias("whole_digest")
    )
