"""Catalogue and visitor tables: cleaning, loading, summaries and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import canonical_category, masked_email, masked_phone, trimmed


def clean_catalogue(video: DataFrame) -> DataFrame:
    """Titles trimmed; categories trimmed and upper-cased. Idempotent."""
    return video.withColumn("title", trimmed(F.col("title"))).withColumn(
        "category", canonical_category(F.col("category"))
    )


def uploader_stats(catalogue: DataFrame) -> DataFrame:
    """Per uploader: videos, distinct languages, main category (most videos,
    alphabetically first on ties) and its share of the uploader's videos.

    Works on (uploader, category) counts, so one prolific uploader is reduced
    map-side before any shuffle.
    """
    per_cat = catalogue.groupBy(F.col("id_user").alias("uploader"), "category").agg(F.count(F.lit(1)).alias("n"))
    langs = catalogue.groupBy(F.col("id_user").alias("uploader")).agg(
        F.count_distinct("id_language").alias("languages")
    )
    # The smallest (-count, category) is the main category.
    per_uploader = per_cat.groupBy("uploader").agg(
        F.sum("n").cast("bigint").alias("videos"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("category"))).alias("main"),
    )
    return per_uploader.join(langs, "uploader").select(
        "uploader",
        "videos",
        "languages",
        F.col("main.category").alias("main_category"),
        ((-F.col("main.neg")) / F.col("videos")).alias("main_share"),
    )


def masked_visitors(visitors: DataFrame) -> DataFrame:
    """Visitor profiles without username or full birth date, contacts masked."""
    return visitors.select(
        "id_user",
        masked_email(F.col("email")).alias("email_masked"),
        masked_phone(F.col("phone_number")).alias("phone_masked"),
        F.year("birth_date").alias("birth_year"),
        "gender",
        "id_country",
    )


def split_required(df: DataFrame, schema: str, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to a declared schema and split it into rows that hold every
    required value and rejected rows with ``missing_column`` naming the first
    required column that is NULL."""
    cols = []
    for field in schema.split(","):
        name, dtype = field.split()
        cols.append(F.col(name).cast(dtype).alias(name))
    typed = df.select(*cols)
    missing = None
    for name in required:
        cond = F.col(name).isNull()
        missing = F.when(cond, F.lit(name)) if missing is None else missing.when(cond, F.lit(name))
    flagged = typed.withColumn("missing_column", missing)
    good = flagged.where(F.col("missing_column").isNull()).drop("missing_column")
    bad = flagged.where(F.col("missing_column").isNotNull())
    return good, bad
