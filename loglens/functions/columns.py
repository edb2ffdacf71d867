"""Scalar column helpers.

Every helper is a plain Catalyst expression, so it stays inside whole-stage
code generation and needs no Python at run time.  None of them depends on
the session time zone: a day is always the UTC calendar day.
"""

from pyspark.sql import Column, functions as F

from loglens.schema import SESSION_END, SESSION_START, SIGN_UP

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(n: Column, d: Column) -> Column:
    """Long division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", n, d)


def floor_div(numerator, denominator) -> Column:
    """Exact integer division rounding toward minus infinity (-5 / 2 = -3).

    ``denominator`` must be positive.  ``div`` truncates toward zero, so the
    remainder is removed with ``pmod`` first and the division is then exact.
    """
    n, d = _col(numerator), _col(denominator)
    return _div(n - F.pmod(n, d), d)


def utc_date(ts="event_time") -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(floor_div(micros, F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(start, end) -> Column:
    """``end - start`` in whole seconds, truncated toward zero (-1.9 s is -1)."""
    return _div(F.unix_micros(_col(end)) - F.unix_micros(_col(start)), F.lit(_MICROS_PER_SECOND))


def epoch_seconds(ts="event_time") -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, rounded down."""
    return floor_div(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_SECOND))


def is_marker(type_col="type") -> Column:
    """True for session markers; only the exact spellings count."""
    return _col(type_col).isin(SESSION_START, SESSION_END)


def is_signup(name_col="event_name") -> Column:
    """True when the event name is exactly ``sign_up``; null names give null."""
    return _col(name_col) == F.lit(SIGN_UP)
