"""The per-day report: mean session length, active users and new users.

:func:`daily_stats` reads the log once and stacks three grouped
aggregations (by session, by user and day, by day) instead of joining three
separate queries.  Every aggregate is a fixed-size buffer (min, max, sum,
count, bool_or), so partial aggregation runs before each shuffle and a hot
user or day never materialises as one large group.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from loglens.functions.columns import floor_div, is_marker, is_signup, seconds_between
from loglens.operators.sessions import add_session_markers, daily_avg_session_duration
from loglens.operators.users import (
    SKETCH_BITS,
    daily_active_users,
    daily_new_users,
    estimated_distinct,
)
from loglens.schema import DAILY_STATS_COLUMNS, SESSION_END, SESSION_START
from loglens.sources.tables import with_event_date

#: Columns of the log that the report depends on.
STATS_INPUT = ["type", "session_id", "event_name", "event_time", "user_id"]


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("date").desc())


def _session_rollup(logs: DataFrame) -> DataFrame:
    """One row per (day, user, session) of the rows that have a day.

    ``_dur`` is the session's duration (null unless it has both marker
    kinds), ``_marked`` whether any row is a marker, ``_signed`` whether any
    row is a sign-up.
    """
    t = F.col("event_time")
    kind = F.col("type")
    return (
        with_event_date(logs)
        .where(F.col("date").isNotNull())
        .groupBy("date", "user_id", "session_id")
        .agg(
            F.min(F.when(kind == SESSION_START, t)).alias("_start"),
            F.max(F.when(kind == SESSION_END, t)).alias("_end"),
            F.bool_or(is_marker("type")).alias("_marked"),
            F.bool_or(F.coalesce(is_signup("event_name"), F.lit(False))).alias("_signed"),
        )
        .select(
            "date",
            "user_id",
            seconds_between("_start", "_end").alias("_dur"),
            "_marked",
            "_signed",
        )
    )


def _finish(per_day: DataFrame) -> DataFrame:
    return _newest_first(
        per_day.select(
            "date",
            F.when(F.col("_sessions") > 0, floor_div("_total", "_sessions"))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("average_session_duration"),
            F.col("active_user_count").cast("long"),
            F.col("new_user_count").cast("long"),
        )
    )


def _per_day(logs: DataFrame) -> DataFrame:
    """Sums and counts behind the report, one row per day; one scan, three hash exchanges."""
    per_user = (
        _session_rollup(logs)
        .groupBy("date", "user_id")
        .agg(
            F.sum(F.when(F.col("_marked"), F.coalesce("_dur", F.lit(0)))).alias("_total"),
            F.count(F.when(F.col("_marked"), F.lit(1))).alias("_sessions"),
            F.bool_or("_signed").alias("_signed"),
        )
    )
    return per_user.groupBy("date").agg(
        F.coalesce(F.sum("_total"), F.lit(0)).alias("_total"),
        F.sum("_sessions").alias("_sessions"),
        F.bool_or("_signed").alias("_signed"),
        F.count("user_id").alias("active_user_count"),
        F.count(F.when(F.col("_signed"), F.col("user_id"))).alias("new_user_count"),
    )


def daily_stats(logs: DataFrame) -> DataFrame:
    """``date, average_session_duration, active_user_count, new_user_count``.

    One row per UTC day with at least one row, each day with its own
    metrics: a day without sessions has mean 0 and a day without sign-ups
    has 0 new users.
    """
    return _finish(_per_day(logs))


def daily_stats_between(dated_logs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """:func:`daily_stats` for the days from ``first`` to ``last``, both included.

    Of a log table stored by ``date``, only the folders of these days are read.
    """
    return daily_stats(dated_logs.where(F.col("date").between(F.lit(first), F.lit(last))))


def daily_stats_without_markers(events: DataFrame) -> DataFrame:
    """:func:`daily_stats` of logs without session markers, which are added first.

    Only the columns that the report needs go through that step.
    """
    return daily_stats(add_session_markers(events.select(*STATS_INPUT)))


def daily_stats_joined(logs: DataFrame) -> DataFrame:
    """The same report as :func:`daily_stats`, built by joining the three
    daily metrics by date.  Kept as an independent formulation for tests."""
    active = daily_active_users(logs).withColumnRenamed("distinct_users", "active_user_count")
    means = daily_avg_session_duration(logs)
    new = daily_new_users(logs)
    joined = active.join(means, "date", "left").join(new, "date", "left")
    return _newest_first(
        joined.select(
            "date",
            F.coalesce("avg_session", F.lit(0)).cast("long").alias("average_session_duration"),
            F.col("active_user_count").cast("long"),
            F.coalesce("daily_new_users", F.lit(0)).cast("long").alias("new_user_count"),
        )
    )


def daily_stats_positional(logs: DataFrame) -> DataFrame:
    """Compatibility form of the report: the three daily lists, each newest
    first, are paired by rank rather than by date, as earlier versions of
    the report service returned them.

    Row *i* takes the date and active count of the *i*-th active day, the
    *i*-th mean of days with sessions and the *i*-th count of days with
    sign-ups, 0 where a list is shorter.  A day without sessions or
    sign-ups therefore shifts older values onto newer dates.

    The lists come from one scan and hold one element per day.
    """

    def newest_first(condition: Column, value: Column) -> Column:
        entry = F.struct("date", value.cast("long").alias("value"))
        return F.sort_array(F.collect_list(F.when(condition, entry)), asc=False)

    lists = _per_day(logs).agg(
        newest_first(F.lit(True), F.col("active_user_count")).alias("active"),
        newest_first(F.col("_sessions") > 0, floor_div("_total", F.greatest("_sessions", F.lit(1)))).alias("means"),
        newest_first(F.col("_signed"), F.col("new_user_count")).alias("new"),
    )

    def row(day: Column, rank: Column) -> Column:
        return F.struct(
            day["date"].alias("date"),
            F.coalesce(F.get("means", rank)["value"], F.lit(0)).alias("average_session_duration"),
            day["value"].alias("active_user_count"),
            F.coalesce(F.get("new", rank)["value"], F.lit(0)).alias("new_user_count"),
        )

    return _newest_first(lists.select(F.inline(F.transform("active", row))))


def approx_daily_stats(logs: DataFrame, lg_k: int = SKETCH_BITS) -> DataFrame:
    """:func:`daily_stats` with estimated user counts and the exact mean.

    Users are counted with one HyperLogLog sketch per day over all rows,
    so no per-user shuffle; only marker rows are shuffled, to build the
    sessions whose exact mean is needed.  The two per-day results hold one
    row per day and are joined on ``date``.
    """
    dated = with_event_date(logs).where(F.col("date").isNotNull())
    users = dated.groupBy("date").agg(
        estimated_distinct("user_id", lg_k).alias("active_user_count"),
        estimated_distinct(F.when(is_signup("event_name"), F.col("user_id")), lg_k).alias(
            "new_user_count"
        ),
    )
    t = F.col("event_time")
    sessions = (
        dated.where(is_marker("type"))
        .groupBy("date", "user_id", "session_id")
        .agg(
            F.min(F.when(F.col("type") == SESSION_START, t)).alias("_start"),
            F.max(F.when(F.col("type") == SESSION_END, t)).alias("_end"),
        )
        .groupBy("date")
        .agg(
            F.sum(F.coalesce(seconds_between("_start", "_end"), F.lit(0))).alias("_total"),
            F.count(F.lit(1)).alias("_sessions"),
        )
    )
    per_day = users.join(sessions, "date", "left").select(
        "date",
        F.coalesce("_total", F.lit(0)).alias("_total"),
        F.coalesce("_sessions", F.lit(0)).alias("_sessions"),
        "active_user_count",
        "new_user_count",
    )
    return _finish(per_day).select(*DAILY_STATS_COLUMNS)


def unusual_days(stats: DataFrame, times: int = 5) -> DataFrame:
    """``date, metric, value, expected``: what was unusual about which day of ``stats``.

    A day is compared with all days of its weekday.  ``expected`` is the median of
    the metric over these, and the usual difference is the median of their distances
    from it.  Neither moves much with a few odd days.  A day is unusual if it is off by
    more than ``times`` the usual difference.
    """
    metrics = [name for name in DAILY_STATS_COLUMNS if name != "date"]
    alike = Window.partitionBy("metric", F.dayofweek("date"))
    off = F.abs(F.col("value") - F.col("expected"))
    return (
        stats.unpivot("date", metrics, "metric", "value")
        .withColumn("expected", F.median("value").over(alike))
        .withColumn("usual", F.median(off).over(alike))
        .where(off > times * F.col("usual"))
        .drop("usual")
    )
