"""Steps of the purchase funnel that must come in order, and gaps in rolling windows."""

import datetime as dt

from loglens.operators.activity import purchase_funnel, rolling_active_users
from loglens.schema import LOG_SCHEMA

DAY = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)


def log(spark, rows):
    """Made-up log rows from (session, event name, user, time)."""
    return spark.createDataFrame([("event", s, name, at, None, None, None, None, user) for s, name, user, at in rows], LOG_SCHEMA)


def test_funnel_steps_come_in_order(spark):
    sessions = {
        # An addition before the view and one after the purchase: nothing was bought from the cart.
        "around": ["add_to_cart", "view", "purchase", "add_to_cart"],
        # Of several additions, the middle one counts.
        "middle": ["add_to_cart", "view", "add_to_cart", "purchase", "add_to_cart"],
        "viewed": ["purchase", "add_to_cart", "view"],
        None: ["view", "add_to_cart", "purchase"],
    }
    rows = [(s, name, None, DAY + dt.timedelta(minutes=i)) for s, names in sessions.items() for i, name in enumerate(names)]
    assert [tuple(r) for r in purchase_funnel(log(spark, rows + rows)).collect()] == [(DAY.date(), 4, 4, 3, 2)]


def test_rolling_counts_forget_users_after_the_window(spark):
    at = {"a": [0, 7], "b": [0, 6], None: [29, 30, 36]}
    rows = [("s", "view", user, DAY + dt.timedelta(days=day)) for user, days in at.items() for day in days]
    got = {(r[0] - DAY.date()).days: tuple(r)[1:] for r in rolling_active_users(log(spark, rows)).collect()}
    assert got == {0: (2, 2), 6: (2, 2), 7: (2, 2), 29: (0, 2), 30: (0, 2), 36: (0, 1)}
    assert rolling_active_users(log(spark, [])).count() == 0
