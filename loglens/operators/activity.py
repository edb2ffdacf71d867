"""How users come, stay and buy: first days, retention, rolling counts, funnel.

All rows with a time count, on the UTC day of their time; ids compare exactly.
Rows are first reduced to one per day and user (or session), so repeated rows
change nothing and a very active user is small before any join or window.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from loglens.functions.columns import is_signup
from loglens.sources.tables import with_event_date

#: Calendar days of a rolling window, by the name of its count.
WINDOWS = {"weekly_active_users": 7, "monthly_active_users": 30}


def user_first_seen(logs: DataFrame) -> DataFrame:
    """``user_id, first_seen_date, first_sign_up_date`` of every user.

    A date is null if no such row of the user has a time.
    """
    return (
        with_event_date(logs)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("date").alias("first_seen_date"),
            F.min(F.when(is_signup("event_name"), F.col("date"))).alias("first_sign_up_date"),
        )
    )


def user_streaks(logs: DataFrame) -> DataFrame:
    """``user_id, first_day, last_day, active_days``: runs of consecutive days with a row of the user.

    Days of a run are as far apart as their numbers in the order of the user's days,
    so their difference names the run.
    """
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    return (
        with_event_date(logs)
        .where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", "date")
        .distinct()
        .withColumn("run", F.date_sub("date", number))
        .groupBy("user_id", "run")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("active_days"))
        .drop("run")
    )


def signup_retention(logs: DataFrame) -> DataFrame:
    """``signup_date, days_after, new_users, active_users``.

    Of the users who signed up on a day, how many had a row ``days_after`` days
    later; only counts above zero are listed.  The join pairs the days of one user, so
    a user adds no more rows than days squared, however many log rows there are.
    """
    days = (
        with_event_date(logs)
        .where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(F.bool_or(F.coalesce(is_signup("event_name"), F.lit(False))).alias("signed"))
    )
    signups = days.where("signed").select("user_id", F.col("date").alias("signup_date"))
    after = F.date_diff("date", "signup_date").alias("days_after")
    counts = (
        signups.join(days.select("user_id", "date"), "user_id")
        .where("date >= signup_date")
        .groupBy("signup_date", after)
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    new = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("signup_date"))
    return counts.select("signup_date", "days_after", new.alias("new_users"), "active_users")


def rolling_active_users(logs: DataFrame) -> DataFrame:
    """``date, weekly_active_users, monthly_active_users`` of every day with a row.

    A user counts from an active day until the window has passed or the next
    active day begins.  So each active day adds one at its start and takes one off at
    its end, and a running sum over the days gives the counts: no day is
    multiplied by the length of the window.
    """
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    days = (
        with_event_date(logs)
        .where(F.col("date").isNotNull())
        .select("date", "user_id")
        .distinct()
        .withColumn("following", following)
    )
    known = F.col("user_id").isNotNull().cast("long")

    def change(date: Column, has_rows: bool, sign: int, names) -> Column:
        counts = [(F.lit(sign) * known if name in names else F.lit(0).cast("long")).alias(name) for name in WINDOWS]
        return F.struct(date.alias("date"), F.lit(has_rows).alias("has_rows"), *counts)

    ends = [
        change(F.least("following", F.date_add("date", length)), False, -1, [name]) for name, length in WINDOWS.items()
    ]
    changes = days.select(F.inline(F.array(change(F.col("date"), True, 1, WINDOWS), *ends)))
    per_day = changes.groupBy("date").agg(
        F.bool_or("has_rows").alias("has_rows"), *[F.sum(name).alias(name) for name in WINDOWS]
    )
    # One row per day, so this window is bounded by the number of days.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.select("date", "has_rows", *[F.sum(name).over(so_far).alias(name) for name in WINDOWS])
        .where("has_rows")
        .drop("has_rows")
    )


def purchase_funnel(logs: DataFrame) -> DataFrame:
    """``date, sessions, viewed, added_to_cart, purchased``: sessions that got so far.

    Only ``event`` rows count.  A session is a day, user and session id, where null is
    a value of its own.  Each step must come at the time of the step before or later.
    """
    key = ["date", "user_id", "session_id"]
    events = with_event_date(logs).where((F.col("type") == "event") & F.col("date").isNotNull())

    def at(name: str) -> Column:
        return F.when(F.col("event_name") == name, F.col("event_time"))

    sessions = events.groupBy(*key).agg(
        F.min(at("view")).alias("first_view"),
        F.max(at("add_to_cart")).alias("last_add"),
        F.max(at("purchase")).alias("last_purchase"),
    )
    steps = sessions.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("first_view").alias("viewed"),
        F.count_if(F.col("last_add") >= F.col("first_view")).alias("added_to_cart"),
    )
    # A purchase counts if any addition lies between the first view and the last purchase.
    buyers = sessions.where("first_view <= last_purchase").select(
        *[F.col(name).alias(f"_{name}") for name in key], "first_view", "last_purchase"
    )
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key])
    between = F.col("event_time").between(F.col("first_view"), F.col("last_purchase"))
    purchases = (
        events.where(F.col("event_name") == "add_to_cart")
        .join(buyers, same & between)
        .select(*key)
        .distinct()
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("purchased"))
    )
    return steps.join(purchases, "date", "left").withColumn("purchased", F.coalesce("purchased", F.lit(0).cast("long")))
