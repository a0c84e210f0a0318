"""Mixing sources to target weights that change over the course of training.

Each source has a weight at the start and at the end of training. Its weight
over the whole run is the integral of the line between them, which sets how
many words it contributes. Within a source the documents stand in a random but
repeatable order. The word at which a document begins, put through the inverse
of the source's cumulative demand, is its position in training, from 0 to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_running_sum
from ..sources.storage import staged
from .exact_dedup import ASCII_SPACE
from .repeated_rows import take_once, text_key

WORD = ASCII_SPACE.replace("[", "[^")
# Weight at the start and at the end of training; their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def source_targets(sizes: DataFrame, schedules=SCHEDULES, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source its words, its target and where it begins in the global order.

    Sources take the schedules in turn, by code point of their name, null last.
    They divide ``share`` times all words by integrated weight. A target stops
    at ``most`` times the source's words, and what is over is divided again
    among the others. Filling sources in the order in which they reach their
    limit settles this in one pass: once a source stays below its limit, so do
    all after it. The windows run over one row per source.
    """
    in_turn = Window.orderBy(F.asc_nulls_last("source"))
    start, end = (F.array(*[F.lit(float(s[k])) for s in schedules]) for k in (0, 1))
    turn = (F.row_number().over(in_turn) - 1) % len(schedules)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select(
            "source",
            "source_size",
            F.get(start, turn).alias("weight_start"),
            F.get(end, turn).alias("weight_end"),
            (F.sum("source_size").over(in_turn) - F.col("source_size")).alias("source_begin"),
        )
        .withColumn("weight", (F.col("weight_start") + F.col("weight_end")) / 2)
        .withColumn("limit", most * F.col("source_size"))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    open_words = share * F.sum("source_size").over(everything) - (F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("per_weight") * F.col("weight") >= F.col("limit")
    return (
        sources.withColumn("per_weight", open_words / open_weight)
        .withColumn("level", F.max(F.when(~full, F.col("per_weight"))).over(everything))
        .withColumn("target", F.when(full, F.col("limit")).otherwise(F.col("level") * F.col("weight")))
        .drop("per_weight", "level", "limit", "weight")
    )


def _position(done: Column) -> Column:
    """The time at which a source has given the share ``done`` of its target.

    With weight a + (b - a) t, that share is (a t + (b - a) t^2 / 2) / mean.
    This form of the root also holds where a = b.
    """
    a, b = F.col("weight_start"), F.col("weight_end")
    need = done * (a + b) / 2
    return F.when(need <= 0, 0.0).otherwise(2 * need / (a + F.sqrt(a * a + 2 * (b - a) * need)))


def _planned(docs: DataFrame, seed: int) -> DataFrame:
    """The rows of :func:`plan_mix`, not sorted, with a ``key`` that tells apart
    texts that share an id."""
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("bigint")
    sizes = staged(docs.select("doc_id", "source", size.alias("size"), text_key().alias("key")), "document-sizes")
    targets = staged(source_targets(sizes), "source-targets")
    order = [F.asc_nulls_last("source"), F.col("_random"), F.col("doc_id"), F.col("key")]
    placed = global_running_sum(sizes.withColumn("_random", F.xxhash64("doc_id", F.lit(seed))), order, "size", "_end")
    begin = F.col("_end") - F.col("size") - F.col("source_begin")
    goal = F.round("target").cast("bigint")
    part = lambda start: F.greatest(F.lit(0), F.least(goal - start, F.col("size")))
    time = lambda start: F.when((F.col("size") > 0) & (start < goal), _position(start / F.col("target")))
    same_source = placed["source"].eqNullSafe(targets["source"])
    return placed.join(targets, same_source).select(
        "doc_id",
        placed["source"],
        "size",
        "source_size",
        "target",
        (part(begin) + part(begin + F.col("source_size"))).alias("taken"),
        time(begin).alias("position"),
        time(begin + F.col("source_size")).alias("next_position"),
        "key",
    )


def plan_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """One row per document, sorted by position: ``doc_id, source, size,
    source_size, target, taken, position, next_position``.

    ``taken`` counts words, repeats included. A source is read from its first
    document on, twice at most, until its target is reached; the last document
    may be taken in part. ``position`` and ``next_position`` are the times of
    the first and second reading, null where there is none. A null text has
    size 0 and takes no words. Null sources form one source. Ids should be
    unique; repeated rows are mixed as separate documents.
    """
    return _planned(docs, seed).drop("key").orderBy(F.asc_nulls_last("position"), "doc_id")


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of the mix in training order, columns unchanged.

    A document stands once for each reading. Only whole documents are given:
    the one that a source's target cuts is taken if at least half of it is due.
    A row that was loaded several times counts as one document. Where one id
    stands for several texts, each is a document of its own.
    """
    docs = take_once(docs)
    copies = F.round(F.col("taken") / F.col("size"))
    due = F.explode(F.slice(F.array("position", "next_position"), F.lit(1), copies.cast("int")))
    times = staged(_planned(docs, seed).where("size > 0").select(F.col("doc_id").alias("id"), "key", due.alias("time")), "mix-positions")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), text_key().alias("key"))
    timed = rows.join(times, rows["id"].eqNullSafe(times["id"]) & (rows["key"] == times["key"])).select("doc", "time", times["id"])
    return timed.orderBy("time", "id").select("doc.*")


def stored_order(docs: DataFrame) -> DataFrame:
    """Rows ``doc, position`` of documents that were written in order as Parquet
    and read back: each document as a struct, with its place from 0 on.

    Parquet keeps the order of rows within a file, and Spark numbers the files of
    a sorted table in order. So a place is known from the rows in the files
    before, and nothing is moved.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    sizes = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"))  # one row per file
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(F.broadcast(sizes.select("file", before.alias("before"))), "file").select("doc", (F.col("before") + F.col("row")).alias("position"))
