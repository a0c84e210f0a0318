"""Column expressions that decode the JSON payload of a visit record.

Wire format: one UTF-8 JSON object per record with the keys ``id_user``,
``id_video``, ``id_device``, ``id_location`` (JSON integers) and
``visit_date`` (zone-less UTC text ``yyyy-MM-dd HH:mm:ss[.ffffff]``).

Decoding rules:

* The payload must be valid UTF-8 holding exactly one JSON object; anything
  else (NULL, empty, invalid bytes, other JSON values, arrays, truncated or
  non-JSON text) decodes to five NULL fields.
* An id decodes to a BIGINT only when its value is a JSON integer in 64-bit
  range. Quoted numbers, fractions, booleans, larger numbers and text give
  NULL for that field alone.
* ``visit_date`` decodes from text with a space or ``T`` between date and
  time, 0 to 6 fraction digits and an optional ``Z`` or ``+hh:mm`` offset
  (text without an offset is UTC), or from a JSON number of epoch seconds.
* Extra keys, key order and white space do not matter.

Parsing is done once per record by ``from_json`` with VARIANT-typed fields, so
each field keeps its JSON type and the checks above are plain Spark
expressions that run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_FIELDS = ("id_user", "id_video", "id_device", "id_location")
TIME_FIELD = "visit_date"
PAYLOAD_FIELDS = ID_FIELDS + (TIME_FIELD,)

_PARSE_SCHEMA = "ARRAY<STRUCT<" + ", ".join(f"{f}: VARIANT" for f in PAYLOAD_FIELDS) + ">>"
# Strict JSON: no single quotes and no NaN or Infinity, which Spark allows by default.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Accepted visit-time text: date, space or T, time, 1-6 fraction digits, offset.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
# JSON white space, which may stand around an object.
_JSON_SPACE = " \t\n\r"
# Epoch seconds are accepted below the year 10000.
_MAX_EPOCH_SECONDS = 253402300800


def payload_text(payload: Column) -> Column:
    """The payload bytes as text (no validation)."""
    return payload.cast("string")


def is_utf8(payload: Column) -> Column:
    """True when the payload bytes are valid UTF-8."""
    return F.is_valid_utf8(payload_text(payload))


def parse_payload(payload: Column) -> Column:
    """Struct of the five fields as VARIANT values, or NULL if the payload is
    not exactly one JSON object in valid UTF-8."""
    text = payload_text(payload)
    # As the only element of an array: the parser reads an array to its end,
    # but would ignore what follows a single object.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), _PARSE_SCHEMA, _PARSE_OPTIONS)
    whole_object = (
        (F.length(payload) > 0)
        & F.is_valid_utf8(text)
        & F.startswith(F.ltrim(text, F.lit(_JSON_SPACE)), F.lit("{"))
        & F.endswith(F.rtrim(text, F.lit(_JSON_SPACE)), F.lit("}"))
        & (F.size(parsed) == 1)
    )
    return F.when(whole_object, F.get(parsed, 0))


def with_parsed_payload(df: DataFrame, payload: str = "payload", name: str = "_p") -> DataFrame:
    """Append ``name`` = :func:`parse_payload` of the payload column, parsed once.

    The struct is produced by exploding a one-element array. A filter on a
    column derived from it can then not be pushed below the parse: pushed
    into a plain projection, the optimizer would inline ``from_json`` into
    every reference and parse the payload once per reference.
    """
    staged = df.select("*", parse_payload(F.col(payload)).alias(f"{name}_staged"))
    # The parse stays in a projection, where common subexpressions are
    # evaluated once; only the finished column goes through the generator.
    return staged.select(*df.columns, F.explode(F.array(f"{name}_staged")).alias(name))


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(value)


def is_json_null_or_absent(value: Column) -> Column:
    """True when a field is missing from the object or holds JSON null."""
    return value.isNull() | (json_type(value) == F.lit("VOID"))


def json_bigint(value: Column) -> Column:
    """A JSON integer in 64-bit range as BIGINT, otherwise NULL."""
    return F.when(json_type(value) == F.lit("BIGINT"), F.variant_get(value, "$", "bigint"))


def json_timestamp(value: Column) -> Column:
    """Visit-time text or epoch seconds as a TIMESTAMP, otherwise NULL."""
    kind = json_type(value)
    text = F.try_variant_get(value, "$", "string")
    with_zone = F.when(text.rlike(_OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    from_text = with_zone.try_cast("timestamp")
    seconds = F.try_variant_get(value, "$", "decimal(38,6)")
    seconds = F.coalesce(seconds, F.try_variant_get(value, "$", "double").try_cast("decimal(38,6)"))
    from_number = F.when(F.abs(seconds) < F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
    return (
        F.when((kind == F.lit("STRING")) & text.rlike(TIME_TEXT_PATTERN), from_text)
        .when(
            (kind == F.lit("BIGINT")) | kind.startswith("DECIMAL") | (kind == F.lit("DOUBLE")),
            from_number,
        )
    )
