"""Sessions from explicit start and end markers.

A session is the group of marker rows (``type`` exactly ``session_start`` or
``session_end``, non-null ``event_time``) sharing UTC day, ``user_id`` and
``session_id``; a null id is a value of its own and a session across
midnight is two sessions.  Its duration is the latest end minus the earliest
start in whole seconds, null when either kind is missing, negative when the
end comes first.  All aggregates are min/max/sum/count, so repeated rows
change nothing and hot keys are combined map-side before any shuffle.
"""

from pyspark.sql import DataFrame, functions as F

from loglens.functions.columns import floor_div, is_marker, seconds_between
from loglens.schema import LOG_COLUMNS, SESSION_END, SESSION_START
from loglens.sources.tables import with_event_date

SESSION_KEY = ["date", "user_id", "session_id"]


def session_markers(logs: DataFrame) -> DataFrame:
    """``date, user_id, type, session_id, session_time`` of every marker row.

    Repeated rows stay repeated; ``date`` is null when the time is null.
    """
    return with_event_date(logs).where(is_marker("type")).select(
        "date", "user_id", "type", "session_id", F.col("event_time").alias("session_time")
    )


def _bounds(markers: DataFrame) -> DataFrame:
    t = F.col("session_time")
    return (
        markers.where(t.isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(F.when(F.col("type") == SESSION_START, t)).alias("start_time"),
            F.max(F.when(F.col("type") == SESSION_END, t)).alias("end_time"),
        )
    )


def session_bounds(logs: DataFrame) -> DataFrame:
    """Earliest start and latest end per (day, user, session); either may be null."""
    return _bounds(session_markers(logs))


def session_durations(logs: DataFrame) -> DataFrame:
    """``date, user_id, session_id, session_duration_seconds`` per session."""
    return session_bounds(logs).select(
        *SESSION_KEY,
        seconds_between("start_time", "end_time").alias("session_duration_seconds"),
    )


def daily_session_lists(logs: DataFrame) -> DataFrame:
    """``date, user_sessions``: each day's durations as an array of one-field structs.

    Null durations are kept as elements with a null field.  The array holds
    one element per session of the day, so its size grows with the day;
    this is a presentation of the per-day lists, and the daily mean does not
    go through it.
    """
    return (
        session_durations(logs)
        .groupBy("date")
        .agg(F.collect_list(F.struct("session_duration_seconds")).alias("user_sessions"))
        .orderBy(F.col("date").desc())
    )


def daily_avg_session_duration(logs: DataFrame) -> DataFrame:
    """``date, avg_session``: floor of the mean duration, null durations as 0.

    Computed with partial and final sums per day, never with arrays.
    """
    return (
        session_durations(logs)
        .groupBy("date")
        .agg(
            F.sum(F.coalesce("session_duration_seconds", F.lit(0))).alias("_total"),
            F.count(F.lit(1)).alias("_sessions"),
        )
        .select("date", floor_div("_total", "_sessions").alias("avg_session"))
        .orderBy(F.col("date").desc())
    )


def add_session_markers(events: DataFrame) -> DataFrame:
    """Every input row, plus a ``session_start`` copy of each session's first
    row and a ``session_end`` copy of its last.

    A session is the rows with non-null ``event_time`` sharing ``user_id``
    and ``session_id`` (days do not split it).  First and last come from
    ``min``/``max`` of a struct led by the ordering columns, a fixed-size
    aggregate, so a session of any size is reduced map-side and never
    collected into one task.

    Rows are ordered by event time, then by the other record columns in schema
    order; nulls sort first and text compares by code point.  ``events`` may lack
    record columns that are not needed later, and the result then lacks them too.
    """
    columns = [c for c in LOG_COLUMNS if c in events.columns]
    ordered = F.struct("event_time", *[c for c in columns if c != "event_time"])
    ends = (
        events.where(F.col("event_time").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(F.min(ordered).alias("_first"), F.max(ordered).alias("_last"))
    )
    markers = ends.select(
        F.inline(
            F.array(
                F.struct(F.lit(SESSION_START).alias("_type"), F.col("_first").alias("_row")),
                F.struct(F.lit(SESSION_END).alias("_type"), F.col("_last").alias("_row")),
            )
        )
    ).select(
        *[
            (F.col("_type") if c == "type" else F.col(f"_row.{c}")).alias(c)
            for c in columns
        ]
    )
    return events.select(*columns).unionByName(markers)


__all__ = [
    "SESSION_KEY",
    "add_session_markers",
    "daily_avg_session_duration",
    "daily_session_lists",
    "session_bounds",
    "session_durations",
    "session_markers",
]
