"""Visits from quarantined records whose meaning is plain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import ID_FIELDS, PAYLOAD_FIELDS, TIME_FIELD, json_bigint, json_timestamp, json_type, parse_payload
from .visits import POSITION, complete_visits, with_visit_id

RECOVERED_COLUMNS = POSITION + ("element",) + PAYLOAD_FIELDS + ("id_visit",)


def _id(value: Column) -> Column:
    """A JSON integer, or text made only of the digits 0 to 9, in 64-bit range."""
    text = F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.coalesce(json_bigint(value), F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint")))


def recovered_visits(quarantined: DataFrame) -> DataFrame:
    """``RECOVERED_COLUMNS`` from quarantine rows: one row per complete event.

    A record that is one JSON object is one event. A record that is one JSON array
    holds an event in each element that is an object; ``element`` is its place, from
    0. Fields are read as in any visit, but an id may also be text made only of
    digits. An event with a field that is absent or cannot be read gives no row.
    """
    # Text that was not valid UTF-8 has been altered in quarantine.
    payload = F.when(F.col("reason") != "not_utf8", F.col("payload_text"))
    # Inside an array with a second element, text after the payload's end shows.
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(",0]")))
    whole = F.try_variant_get(listed, "$", "array<variant>")
    only = F.when(F.size(whole) == 2, F.get(whole, 0))
    items = F.when(json_type(only).startswith("ARRAY"), F.try_variant_get(only, "$", "array<variant>"))
    single = parse_payload(payload.cast("binary"))

    def fields(event: Column) -> Column:
        parts = [F.try_variant_get(event, f"$.{name}", "variant").alias(name) for name in PAYLOAD_FIELDS]
        return F.when(json_type(event).startswith("OBJECT"), F.struct(*parts))

    events = F.when(single.isNotNull(), F.array(single)).otherwise(F.transform(items, fields))
    found = quarantined.select(*POSITION, F.posexplode(events).alias("element", "_event"))
    values = [_id(F.col("_event").getField(name)).alias(name) for name in ID_FIELDS]
    typed = found.select(*POSITION, "element", *values, json_timestamp(F.col("_event").getField(TIME_FIELD)).alias(TIME_FIELD))
    return with_visit_id(complete_visits(typed)).select(*RECOVERED_COLUMNS)
