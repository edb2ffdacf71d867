"""User counts: total, daily active and daily new users.

Counts are exact distinct counts of non-null ``user_id`` compared exactly
(case, spaces and Unicode form matter).  A distinct count is written as two
grouped aggregations, first by (day, user) and then by day, so a busy day is
spread over many tasks and each stage has fixed-size partial aggregates
that combine map-side before the shuffle.  The ``approx_`` variants replace
the exact count with a HyperLogLog sketch per day: only one small sketch
per day and task crosses the network.
"""

from pyspark.sql import Column, DataFrame, functions as F

from loglens.functions.columns import is_signup
from loglens.schema import LOG_COLUMNS
from loglens.sources.tables import with_event_date

# Registers of the sketches, as a power of two.  2^14 give a standard error of
# about 0.8 %, so a 5 % error bound is six standard errors away.
SKETCH_BITS = 14


def estimated_distinct(users, lg_k: int = SKETCH_BITS) -> Column:
    """Estimated number of distinct non-null values; 0 if there are none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(users, lg_k)), F.lit(0))


def signup_events(logs: DataFrame) -> DataFrame:
    """Rows whose ``event_name`` is exactly ``sign_up``, of any type."""
    return logs.where(is_signup("event_name")).select(*LOG_COLUMNS)


def total_users(logs: DataFrame) -> DataFrame:
    """Distinct non-null users over all rows, null times included; 0 when empty."""
    users = logs.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.agg(F.count(F.lit(1)).alias("total_users"))


def _daily_distinct(logs: DataFrame, name: str) -> DataFrame:
    per_user = with_event_date(logs).where(F.col("date").isNotNull()).select("date", "user_id").distinct()
    return (
        per_user.groupBy("date")
        .agg(F.count("user_id").alias(name))
        .orderBy(F.col("date").desc())
    )


def daily_active_users(logs: DataFrame) -> DataFrame:
    """``date, distinct_users``: any row makes its user active that UTC day.

    Days whose rows all lack a user have 0; days without rows are absent.
    """
    return _daily_distinct(logs, "distinct_users")


def daily_new_users(logs: DataFrame) -> DataFrame:
    """``date, daily_new_users``: distinct users with a ``sign_up`` row that day.

    A user who signs up on two days is new on both.  Days without sign-up
    rows are absent.
    """
    return _daily_distinct(logs.where(is_signup("event_name")), "daily_new_users")


def approx_total_users(logs: DataFrame, lg_k: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct non-null users over all rows."""
    return logs.agg(estimated_distinct("user_id", lg_k).cast("long").alias("total_users"))


def _approx_daily(logs: DataFrame, name: str, lg_k: int) -> DataFrame:
    return (
        with_event_date(logs)
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(estimated_distinct("user_id", lg_k).cast("long").alias(name))
        .orderBy(F.col("date").desc())
    )


def approx_daily_active_users(logs: DataFrame, lg_k: int = SKETCH_BITS) -> DataFrame:
    """Estimated ``distinct_users`` per UTC day; the set of days is exact."""
    return _approx_daily(logs, "distinct_users", lg_k)


def approx_daily_new_users(logs: DataFrame, lg_k: int = SKETCH_BITS) -> DataFrame:
    """Estimated ``daily_new_users`` per UTC day with a sign-up row."""
    return _approx_daily(logs.where(is_signup("event_name")), "daily_new_users", lg_k)
