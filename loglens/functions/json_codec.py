"""JSON encoding and decoding of log messages.

A payload is accepted when it is one JSON object whose ``event_time`` is a
JSON integer (no fraction or exponent) from 0 to 253402300799.  Every other
payload gets exactly one reason, the first that applies:

* ``malformed_json``: not a single JSON object (invalid or truncated text,
  an array, ``null``, a bare number or string, empty text);
* ``bad_field_type``: ``event_time`` present and not null, but not a JSON
  integer (a string, a number with fraction or exponent, a boolean, ...);
* ``missing_event_time``: ``event_time`` absent or null;
* ``event_time_out_of_range``: an integer below 0 or above the maximum.

Text fields take the value of the key of exactly their name: strings as
decoded, numbers and booleans as their JSON text, missing or null as null.
Extra keys are ignored.

Decoding uses Spark's JSON reader with a fixed schema (never inference).  The
common case costs one parse; the second and third parse run only for the
few payloads whose first parse failed, to tell the reasons apart.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, functions as F, types as T

from loglens.functions.columns import epoch_seconds
from loglens.schema import LOG_COLUMNS, MAX_EVENT_SECONDS

MALFORMED_JSON = "malformed_json"
BAD_FIELD_TYPE = "bad_field_type"
MISSING_EVENT_TIME = "missing_event_time"
EVENT_TIME_OUT_OF_RANGE = "event_time_out_of_range"

_CORRUPT = "_corrupt_record"

# Strict JSON: Spark's reader otherwise accepts single quotes and NaN.
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_JSON_WHITESPACE = " \t\n\r"


def _schema(event_time_type: T.DataType, with_text: bool) -> T.StructType:
    fields = []
    for name in LOG_COLUMNS:
        if name == "event_time":
            fields.append(T.StructField(name, event_time_type, True))
        elif with_text:
            fields.append(T.StructField(name, T.StringType(), True))
    fields.append(T.StructField(_CORRUPT, T.StringType(), True))
    return T.StructType(fields)


# Full record with event_time as a 64-bit integer: the one parse most rows need.
_TYPED = _schema(T.LongType(), with_text=True)
# event_time as text: never fails on a well-formed object, so a corrupt flag
# here means the payload itself is not valid JSON.
_AS_TEXT = _schema(T.StringType(), with_text=False)
# event_time as a double: accepts any JSON number but rejects strings, which
# separates an integer too large for 64 bits from a string of digits.
_AS_NUMBER = _schema(T.DoubleType(), with_text=False)


TEXT_FIELDS = [name for name in LOG_COLUMNS if name != "event_time"]
# What stands before a number outside strings, and the number.
_BARE_NUMBER = (
    r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)


def parse_payload(payload) -> Column:
    """The one JSON parse most payloads need: the full record with
    ``event_time`` as a 64-bit integer, plus the corrupt-record flag."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(p, _TYPED, _READ_OPTIONS)


def rejection_reason(payload, parsed) -> Column:
    """Why a payload is rejected, or null when it is accepted.

    ``parsed`` is the column made by :func:`parse_payload`.  The two extra
    parses sit in branches that only payloads whose first parse failed
    reach.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    typed = F.col(parsed) if isinstance(parsed, str) else parsed
    as_text = F.from_json(p, _AS_TEXT, _READ_OPTIONS)
    as_number = F.from_json(p, _AS_NUMBER, _READ_OPTIONS)

    # The reader stops after the first value, so trailing text is checked here.
    # Text after an object can only end in a brace if there is a second one.
    trimmed = F.btrim(p, F.lit(_JSON_WHITESPACE))
    # In an array, a single object counts one, and two with another element after
    # it.  A payload that closes the array itself gives the same count both times.
    def length_with(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), p, F.lit(end)))

    alone = (F.locate("}", trimmed) == F.length(trimmed)) | (
        length_with("]").eqNullSafe(F.lit(1)) & length_with(",0]").eqNullSafe(F.lit(2))
    )
    framed = trimmed.startswith("{") & trimmed.endswith("}") & alone
    seconds = typed["event_time"]
    text = as_text["event_time"]
    return (
        F.when(typed.isNull() | ~framed, F.lit(MALFORMED_JSON))
        .when(
            typed[_CORRUPT].isNull(),
            F.when(seconds.isNull(), F.lit(MISSING_EVENT_TIME)).when(
                (seconds < 0) | (seconds > MAX_EVENT_SECONDS), F.lit(EVENT_TIME_OUT_OF_RANGE)
            ),
        )
        .when(as_text[_CORRUPT].isNotNull(), F.lit(MALFORMED_JSON))
        .when(text.isNull(), F.lit(MISSING_EVENT_TIME))
        .when(
            text.rlike("^-?[0-9]+$") & as_number[_CORRUPT].isNull(),
            F.lit(EVENT_TIME_OUT_OF_RANGE),
        )
        .otherwise(F.lit(BAD_FIELD_TYPE))
    )


def number_texts(payload: str, parsed: str) -> Column:
    """Text fields as written, for payloads where one may be a rewritten number.

    The reader rewrites some numbers (see :func:`_rewritten`), so the payload is read
    again with every number outside a string in quotes.  Null for all others.
    """
    some = reduce(or_, [F.coalesce(_rewritten(F.col(parsed)[name]), F.lit(False)) for name in TEXT_FIELDS])
    return F.when(some, parse_numbers_as_text(payload))


def parse_numbers_as_text(payload: str) -> Column:
    """The record with all fields as text and numbers exactly as written."""
    quoted = F.regexp_replace(payload, F.lit(_BARE_NUMBER), F.lit('$1"$2"'))
    return F.from_json(quoted, _schema(T.StringType(), with_text=True), _READ_OPTIONS)


def parse_as_text(payload: str) -> Column:
    """The record with all fields as text, whatever the type of ``event_time``."""
    return F.from_json(payload, _schema(T.StringType(), with_text=True), _READ_OPTIONS)


def _rewritten(text: Column) -> Column:
    """Whether ``text`` may stand for a number that was written otherwise.

    A fraction or exponent is spelt anew (4.20 becomes 4.2), -0 becomes 0, and a
    number too large for a double becomes "Infinity" with its quotes.
    """
    return text.rlike(r'^(-?[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|0|"-?Infinity")$')


def text_field(typed: Column, numbers: Column, name: str) -> Column:
    """Text field ``name`` of a parsed record; rewritten numbers as they were, from ``numbers``."""
    return F.when(_rewritten(typed[name]), F.coalesce(numbers[name], typed[name])).otherwise(typed[name])


def record_fields(parsed, numbers, reason) -> list[Column]:
    """The nine record columns of an accepted payload (null when rejected).

    ``numbers`` is the column made by :func:`number_texts`.
    """
    typed = F.col(parsed) if isinstance(parsed, str) else parsed
    accepted = (F.col(reason) if isinstance(reason, str) else reason).isNull()
    fields = []
    for name in LOG_COLUMNS:
        if name == "event_time":
            value = F.timestamp_seconds(typed[name])
        else:
            value = text_field(typed, F.col(numbers), name)
        fields.append(F.when(accepted, value).alias(name))
    return fields


def encode_record(prefix: str = "") -> Column:
    """One log record as a compact JSON object with all nine keys in order.

    Nulls are written as ``null``; ``event_time`` becomes whole epoch seconds,
    rounded down.  Non-ASCII text is written as is.
    """
    cols = []
    for name in LOG_COLUMNS:
        c = F.col(prefix + name)
        if name == "event_time":
            c = epoch_seconds(c)
        cols.append(c.alias(name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


__all__ = [
    "BAD_FIELD_TYPE",
    "EVENT_TIME_OUT_OF_RANGE",
    "MALFORMED_JSON",
    "MISSING_EVENT_TIME",
    "number_texts",
    "parse_as_text",
    "parse_numbers_as_text",
    "parse_payload",
    "record_fields",
    "rejection_reason",
    "encode_record",
    "text_field",
]
