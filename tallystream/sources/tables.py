"""Declared schemas of the stored datasets and readers for a folder of tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only name the columns a job needs, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw records of the visits topic, as a topic consumer sees them.
VISIT_MESSAGES_SCHEMA = (
    "topic_partition INT, topic_offset BIGINT, broker_time TIMESTAMP, payload BINARY"
)
# Video catalogue as stored in the SQL database.
VIDEO_SCHEMA = "id_video BIGINT, id_user BIGINT, title STRING, id_language INT, category STRING"
# Visitor profiles as stored in the SQL database.
VISITORS_SCHEMA = (
    "id_user BIGINT, username STRING, email STRING, birth_date TIMESTAMP, gender STRING, "
    "phone_number STRING, id_country INT"
)
DEVICE_SCHEMA = "id_device BIGINT, device_type STRING, os_family STRING"
LOCATIONS_SCHEMA = "id_location BIGINT, city STRING, id_country INT, id_language INT"
# Change feed of the all-time counter table.
COUNTER_CHANGES_SCHEMA = (
    "id_video BIGINT, count BIGINT, commit_version BIGINT, commit_time TIMESTAMP"
)
# Serving table: one row per video with its title and total.
SERVING_SCHEMA = "id_video BIGINT, video STRING, count BIGINT"
# Per-video all-time totals.
COUNTER_SCHEMA = "id_video BIGINT, count BIGINT"

SCHEMAS = {
    "visit_messages": VISIT_MESSAGES_SCHEMA,
    "video": VIDEO_SCHEMA,
    "visitors": VISITORS_SCHEMA,
    "device": DEVICE_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "video_count_changes": COUNTER_CHANGES_SCHEMA,
    "video_views": SERVING_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table's Parquet dataset in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder, cast to its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    for field in schema.split(","):
        col_name, col_type = field.split()
        cols.append(df[col_name].cast(col_type).alias(col_name))
    return df.select(*cols)
