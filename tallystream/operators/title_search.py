"""Search of the catalogue by words in the title, from a stored word index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranking import top_k_per_group

WORD = r"[\p{L}\p{M}\p{Nd}]+"
BUCKETS = 64


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(catalogue: DataFrame, path: str) -> None:
    """Write one row per word and title to a new folder, divided by word, so that a
    search reads the few parts that hold its words.

    A row has all that a score needs. The titles of a very common word are counted
    before they are joined, and lie in several files if they are many.
    """
    titles = catalogue.select("id_video", "title", _words(F.col("title")).alias("words")).withColumn("length", F.size("words"))
    sizes = titles.agg(F.count(F.lit(1)).alias("titles"), F.avg("length").alias("usual_length"))
    found = titles.select("id_video", "title", "length", F.explode("words").alias("word")).groupBy("word", "id_video", "title", "length").agg(F.count(F.lit(1)).alias("times"))
    held = found.groupBy("word").agg(F.count(F.lit(1)).alias("held_by"))
    rows = found.join(held, "word").join(F.broadcast(sizes)).withColumn("part", _bucket(F.col("word")))  # one row
    rows.repartition("part", F.pmod(F.xxhash64("id_video"), F.lit(8))).write.partitionBy("part").parquet(path)


def search(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """``(search, rank, id_video, title, score)``: the ``k`` best titles for each
    search by BM25, equal scores by id."""
    asked = spark.createDataFrame([(s,) for s in searches], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(_words(F.col("search")))).alias("word"))
    words = [r.word for r in asked.select("word").distinct().collect()]  # of the searches
    index = spark.read.schema(
        "word string, id_video bigint, title string, length int, times bigint, held_by bigint, titles bigint, usual_length double, part int"
    ).parquet(path)
    parts = [r.part for r in asked.select(_bucket(F.col("word")).alias("part")).distinct().collect()]
    rows = index.where(F.col("part").isin(parts) & F.col("word").isin(words)).join(F.broadcast(asked), "word")
    rarity = F.log(1 + (F.col("titles") - F.col("held_by") + 0.5) / (F.col("held_by") + 0.5))
    weight = F.col("times") * 2.2 / (F.col("times") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("usual_length")))
    scored = rows.groupBy("search", "id_video", "title").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    ranked = top_k_per_group(scored, ["search"], [F.desc("score"), F.asc("id_video")], k)
    return ranked.select("search", F.col("rank").cast("int").alias("rank"), "id_video", "title", "score")
