"""How likely each user is to come back soon, learned from how users came back before.

The last days before the cutoff are held against what was known at their start: on
how many days each user had been active until then, and who of them came back.  A
logistic regression learns this, and is then asked the same at the cutoff.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from loglens.plans.workspace import stored
from loglens.sources.tables import with_event_date


def _habits(first: dt.date, cutoff: dt.date) -> Column:
    """Shares of the days since ``first``, and of the last week, on which a user was active.

    An aggregate of rows (user_id, date).  Shares mean the same in a young log and in an old one.
    """

    def share(since: dt.date) -> Column:
        days = max((cutoff - since).days, 1)
        return F.count_if((F.col("date") >= F.lit(since)) & (F.col("date") < F.lit(cutoff))) / F.lit(float(days))

    return F.array(share(first), share(cutoff - dt.timedelta(days=7)))


def returning_users_forecast(logs: DataFrame, cutoff: dt.date, days: int = 14) -> DataFrame:
    """``user_id, return_probability``: the chance of a row in the ``days`` days from ``cutoff`` on.

    Lists every user with a row before ``cutoff`` (midnight UTC); later rows are never
    looked at.  Rows without a user or time are ignored, and ids compare exactly.  Two
    invented users, one who came back and one who didn't, join those that the
    model learns from, so that it gives one half where the log is too young to tell.
    """
    earlier = cutoff - dt.timedelta(days=days)
    known = with_event_date(logs).where(F.col("user_id").isNotNull() & (F.col("date") < F.lit(cutoff)))
    # One row per user and day, so a very active user is small from here on.
    active = stored(known.select("user_id", "date").distinct(), "active-days")
    # Wrong clocks put single rows long before the log began.
    first = active.agg(F.date_from_unix_date(F.percentile_approx(F.unix_date("date"), 0.01))).first()[0] or cutoff
    users = active.groupBy("user_id").agg(
        array_to_vector(_habits(first, cutoff)).alias("now"),
        array_to_vector(_habits(first, earlier)).alias("before"),
        F.bool_or(F.col("date") < F.lit(earlier)).alias("known_before"),
        F.bool_or(F.col("date") >= F.lit(earlier)).cast("double").alias("returned"),
    )
    invented = logs.sparkSession.range(2).select(
        array_to_vector(F.array(F.lit(0.0), F.lit(0.0))).alias("before"), F.col("id").cast("double").alias("returned")
    )
    lessons = users.where("known_before").select("before", "returned").unionByName(invented)
    model = LogisticRegression(featuresCol="before", labelCol="returned", regParam=0.001).fit(lessons)
    chances = model.setFeaturesCol("now").transform(users.select("user_id", "now"))
    return chances.select("user_id", vector_to_array("probability")[1].alias("return_probability"))
