"""One small, mergeable summary per day, from which any period is answered without the log.

Distinct users of a week can't be added up from its days, and neither can medians.
Sketches can: each day keeps one of its users and one of its session lengths, of
bounded size however many rows the day had, and the sketches of any days merge.
"""

from pyspark.sql import DataFrame, functions as F

from loglens.operators.sessions import session_durations
from loglens.sources.tables import with_event_date

#: Logarithm of the hashes kept of a day's users: estimates are off by about 0.8 % of all users compared.
USER_SKETCH_BITS = 14
#: Size of the sketch of lengths: quantiles are off by about 0.4 % of the sessions.
LENGTH_SKETCH_SIZE = 800


def daily_users(logs: DataFrame) -> DataFrame:
    """``date, users``: a theta sketch of each day's distinct users; rows without time or user don't count."""
    rows = with_event_date(logs).where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("date").agg(F.theta_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"))


def daily_session_lengths(logs: DataFrame) -> DataFrame:
    """``date, sessions, lengths``: how many sessions have a length, and a quantile sketch of the lengths."""
    lengths = session_durations(logs).where(F.col("session_duration_seconds").isNotNull())
    return lengths.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.kll_sketch_agg_bigint("session_duration_seconds", LENGTH_SKETCH_SIZE).alias("lengths"),
    )


def user_overlap(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """How many distinct users each two periods have and share, estimated from ``daily_users``.

    ``periods`` has a row (period, date) for each day of each period; periods may
    overlap.  Returns ``first, second, first_users, second_users, shared_users,
    all_users`` for every pair of periods with a stored day, the lesser one first,
    also where they share nobody.
    """
    merged = (
        summaries.join(periods, "date")
        .groupBy("period")
        .agg(F.theta_union_agg("users", USER_SKETCH_BITS).alias("users"))
    )
    # One row per period, so pairs are as few as the answer has rows.
    first = merged.select(F.col("period").alias("first"), F.col("users").alias("_first"))
    second = merged.select(F.col("period").alias("second"), F.col("users").alias("_second"))
    return first.join(second, F.col("first") < F.col("second")).select(
        "first",
        "second",
        F.theta_sketch_estimate("_first").alias("first_users"),
        F.theta_sketch_estimate("_second").alias("second_users"),
        F.theta_sketch_estimate(F.theta_intersection("_first", "_second")).alias("shared_users"),
        F.theta_sketch_estimate(F.theta_union("_first", "_second", F.lit(USER_SKETCH_BITS))).alias("all_users"),
    )


def session_length_percentiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``period, sessions, median_seconds, p95_seconds`` from ``daily_session_lengths``.

    ``periods`` is as for :func:`user_overlap`.  The count is exact; the percentiles are
    lengths that occur, close to the exact rank.
    """
    merged = (
        summaries.join(periods, "date")
        .groupBy("period")
        .agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("lengths", LENGTH_SKETCH_SIZE).alias("lengths"))
    )
    return merged.select(
        "period",
        "sessions",
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5)).alias("median_seconds"),
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.95)).alias("p95_seconds"),
    )


def weeks(summaries: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks, named by their Monday, as periods of the days of ``summaries``."""
    return summaries.select(F.trunc("date", "week").alias("period"), "date")
