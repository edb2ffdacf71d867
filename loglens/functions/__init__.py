"""Column expressions shared by the operators; all run inside the JVM."""

from loglens.functions.columns import (
    floor_div,
    is_marker,
    is_signup,
    seconds_between,
    utc_date,
)
from loglens.functions.json_codec import encode_record, parse_payload, record_fields, rejection_reason

__all__ = [
    "encode_record",
    "parse_payload",
    "record_fields",
    "rejection_reason",
    "floor_div",
    "is_marker",
    "is_signup",
    "seconds_between",
    "utc_date",
]
