"""The forecast of returning users, held against what they did."""

import datetime as dt

from pyspark.sql import functions as F

from loglens.operators.returning import returning_users_forecast
from loglens.plans.batch import log_records
from loglens.schema import LOG_SCHEMA

CUTOFF = dt.date(2025, 4, 14)


def ranking(scored):
    """The share of pairs of a returned user and another in which the first has the higher score."""
    ahead = [[a > b, a == b] for a, returned in scored for b, other in scored if returned and not other]
    return sum(more + equal / 2 for more, equal in ahead) / len(ahead)


def test_forecast_fits_what_users_did(spark, tables_dir):
    logs = log_records(spark, tables_dir)
    got = {r["user_id"]: r["return_probability"] for r in returning_users_forecast(logs, CUTOFF).collect()}
    days = logs.where("user_id IS NOT NULL AND event_time IS NOT NULL").groupBy("user_id").agg(
        F.count_distinct(F.when(F.to_date("event_time") < F.lit(CUTOFF), F.to_date("event_time"))).alias("before"),
        F.bool_or(F.to_date("event_time").between(F.lit(CUTOFF), F.lit(CUTOFF + dt.timedelta(days=13)))).alias("returned"),
    )
    users = {r["user_id"]: r for r in days.where("before > 0").collect()}
    assert got.keys() == users.keys() and len(users) >= 500
    share = sum(r["returned"] for r in users.values()) / len(users)
    assert abs(sum(got.values()) / len(got) - share) < 0.1
    by_model = ranking([(got[user], r["returned"]) for user, r in users.items()])
    by_days = ranking([(r["before"], r["returned"]) for r in users.values()])
    assert by_model > by_days - 0.05, (by_model, by_days)


def test_forecast_ignores_later_rows_and_takes_any_table(spark, odd_dir):
    logs = log_records(spark, odd_dir)
    earlier = logs.where(F.col("event_time") < F.lit(CUTOFF))

    def forecast(rows):
        return {r["user_id"]: round(r["return_probability"], 6) for r in returning_users_forecast(rows, CUTOFF).collect()}

    got = forecast(logs)
    assert got == forecast(earlier) and all(0 <= p <= 1 for p in got.values())
    assert forecast(logs.limit(0)) == {}
    first = dt.datetime(2025, 4, 13, tzinfo=dt.timezone.utc)
    young = spark.createDataFrame([("event", None, None, first, *[None] * 4, user) for user in ("a", "a", "A", None)], LOG_SCHEMA)
    assert forecast(young) == {"a": 0.5, "A": 0.5}
