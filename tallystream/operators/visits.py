"""From raw topic records to visits.

A visit is one distinct topic record ``(topic_partition, topic_offset)`` with
its payload decoded. Verbatim copies of a record (same position) give one
visit; a payload the producer sent again at another offset is another visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import (
    ID_FIELDS,
    PAYLOAD_FIELDS,
    TIME_FIELD,
    json_bigint,
    json_timestamp,
    with_parsed_payload,
)
from ..functions.text import composite_id

POSITION = ("topic_partition", "topic_offset")
VISIT_COLUMNS = POSITION + ("broker_time",) + PAYLOAD_FIELDS
ID_VISIT = "id_visit"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every record (copies included) into typed visit fields.

    Output: ``topic_partition, topic_offset, broker_time, id_user, id_video,
    id_device, id_location, visit_date``. A bad payload gives NULL fields and
    the record still flows on.
    """
    parsed = with_parsed_payload(messages.select(*POSITION, "broker_time", "payload"))
    fields = [json_bigint(F.col("_p").getField(f)).alias(f) for f in ID_FIELDS]
    fields.append(json_timestamp(F.col("_p").getField(TIME_FIELD)).alias(TIME_FIELD))
    return parsed.select(*POSITION, "broker_time", *fields)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic position.

    Copies of a record are identical, so any representative will do. Run it
    after decoding: the shuffle then carries the narrow decoded columns rather
    than the payload, and the partial aggregate drops copies before the
    exchange.
    """
    return df.dropDuplicates(list(POSITION))


def visits(messages: DataFrame) -> DataFrame:
    """Decoded visits, one per distinct topic position."""
    return distinct_records(decode_messages(messages))


def with_visit_id(visits_df: DataFrame) -> DataFrame:
    """Append ``id_visit``: user, video, device, location and visit time
    joined by underscores, NULL when any part is NULL."""
    return visits_df.withColumn(ID_VISIT, composite_id(*[F.col(f) for f in PAYLOAD_FIELDS]))


def complete_visits(visits_df: DataFrame) -> DataFrame:
    """Visits whose five fields are all present."""
    cond = F.lit(True)
    for f in PAYLOAD_FIELDS:
        cond = cond & F.col(f).isNotNull()
    return visits_df.where(cond)
