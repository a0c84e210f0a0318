"""From raw documents to a mixed, encoded training corpus.

Each stage works on what the one before it kept. Between stages the documents
are written as Parquet, so that a restart or a lost executor reads files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import byte_pairs, curriculum, exact_dedup, language, near_dedup
from tallystream.sources.storage import staged
from tallystream.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that a model of this corpus recognises."""
    return language.drop_unknown_language(docs, language.train(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in training order, by the weights of their sources; some
    stand twice. The next stage reads their positions from the written files."""
    return curriculum.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, little-endian in four bytes each, with its
    position in training: 0 is read first."""
    definition = byte_pairs.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = curriculum.stored_order(docs).select(F.struct("doc.doc_id", "position").alias("doc_id"), "doc.text")
    ids = byte_pairs.encode_texts(placed, definition)
    return ids.select("doc_id.*", F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
