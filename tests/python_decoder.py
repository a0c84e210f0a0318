"""A plain-Python decoder of visit payloads, used as the expected answer.

It follows the wire-format rules record by record with the standard library,
so it is slow but easy to check by eye.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ID_FIELDS = ("id_user", "id_video", "id_device", "id_location")
TIME_TEXT = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?"
)
MAX_EPOCH = 253402300800
EPOCH = dt.datetime(1970, 1, 1)


def _reject_constant(name):
    raise ValueError(name)


def parse_object(payload: bytes | None):
    """The payload as a dict, or None when it is not exactly one JSON object."""
    if payload is None or len(payload) == 0:
        return None
    try:
        text = payload.decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_id(value):
    if type(value) is int and -(2**63) <= value < 2**63:
        return value
    return None


def decode_time(value):
    """Naive UTC datetime or None."""
    if isinstance(value, str):
        m = TIME_TEXT.fullmatch(value)
        if not m:
            return None
        y, mo, d, h, mi, s, frac, zone = m.groups()
        try:
            t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
        except ValueError:
            return None
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return t
    if type(value) in (int, float) and abs(value) < MAX_EPOCH:
        micros = round(value * 1_000_000) if type(value) is float else value * 1_000_000
        return EPOCH + dt.timedelta(microseconds=micros)
    return None


def decode(payload: bytes | None):
    """(id_user, id_video, id_device, id_location, visit_date)."""
    obj = parse_object(payload)
    if obj is None:
        return (None,) * 5
    return tuple(decode_id(obj.get(f)) for f in ID_FIELDS) + (decode_time(obj.get("visit_date")),)


def reason(payload: bytes | None) -> str:
    """Why a record is not a complete visit, or 'ok'."""
    if payload is None:
        return "null_payload"
    if len(payload) == 0:
        return "empty_payload"
    try:
        payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    obj = parse_object(payload)
    if obj is None:
        return "not_object"
    fields = ID_FIELDS + ("visit_date",)
    values = decode(payload)
    if any(obj.get(f) is not None and v is None for f, v in zip(fields, values)):
        return "bad_value"
    if any(v is None for v in values):
        return "missing_value"
    return "ok"


def payload_text(payload: bytes | None):
    return None if payload is None else payload.decode("utf-8", errors="replace")
