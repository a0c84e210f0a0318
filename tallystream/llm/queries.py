"""Corpus jobs over a folder of tables, each taking ``(spark, tables)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_dir
from ..sources.tables import read_table
from . import byte_pairs, curriculum, exact_dedup, language, lexical_search, licences, line_quality, near_dedup, preference_quality, repeated_passages as passages, url_policy, warc


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states."""
    return licences.find_licences(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write all crawled pages to a web archive and list its records.

    ``folder`` must not exist yet; by default it is a new one under the shared
    checkpoint folder."""
    folder = folder or fresh_dir(spark, "page-archive")
    warc.write_archive(read_table(spark, tables, "pages"), folder)
    records = warc.read_archive(spark, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies, and which row of each text stays."""
    return exact_dedup.find_copies(read_table(spark, tables, "documents"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Block or allow every crawled page by its address and aliases."""
    return url_policy.judge_pages(read_table(spark, tables, "pages"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, by a model that never saw a third of
    them: ``held_out`` marks the rows on which its accuracy can be measured."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens per document, with digests of the ids and of the text
    decoded from them, to compare two runs or two encoders cheaply.

    ``vocabulary`` is a vocabulary file; by default the byte-level one in the
    folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition = byte_pairs.read_definition(path)
    ids = byte_pairs.encode_texts(read_table(spark, tables, "documents"), definition)
    return byte_pairs.decode_texts(ids, definition).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return line_quality.measure(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is left without passages that stand earlier."""
    cut = passages.remove_repeats(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dedup.near_copies(read_table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a weighted mix of sources takes, and
    when in training."""
    return curriculum.plan_mix(read_table(spark, tables, "documents"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that are closest in wording to each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def preferred_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the labels
    of a fifth of them: ``held_out`` marks the rows on which it can be measured."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = preference_quality.train(docs, labels.where(~held_out))
    return preference_quality.judge(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
