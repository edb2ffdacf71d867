"""Estimated user counts stay within 5 % (or 1 below 20) of the exact ones,
on the same set of days, and do not move with repeats or row order."""

import pytest

from loglens.operators.daily import approx_daily_stats, daily_stats
from loglens.operators.users import (
    approx_daily_active_users,
    approx_daily_new_users,
    approx_total_users,
    daily_active_users,
    daily_new_users,
    total_users,
)
from loglens.plans.batch import log_records


def within(estimate: int, exact: int) -> bool:
    if exact == 0:
        return estimate == 0
    bound = 1 if exact < 20 else 0.05 * exact
    return abs(estimate - exact) <= bound


@pytest.fixture(scope="module", params=["sf", "odd"])
def logs(request, spark, tables_dir, odd_dir):
    return log_records(spark, tables_dir if request.param == "sf" else odd_dir)


def test_total(logs):
    assert within(approx_total_users(logs).collect()[0][0], total_users(logs).collect()[0][0])


def test_total_ignores_repeats_and_order(logs):
    twice = logs.unionByName(logs).orderBy("user_id")
    exact = total_users(logs).collect()[0][0]
    assert within(approx_total_users(twice).collect()[0][0], exact)


@pytest.mark.parametrize(
    "approx, exact, col",
    [
        (approx_daily_active_users, daily_active_users, "distinct_users"),
        (approx_daily_new_users, daily_new_users, "daily_new_users"),
    ],
)
def test_daily(logs, approx, exact, col):
    got = {r["date"]: r[col] for r in approx(logs).collect()}
    want = {r["date"]: r[col] for r in exact(logs).collect()}
    assert set(got) == set(want)
    assert all(within(got[d], want[d]) for d in want)


def test_daily_stats(logs):
    got = {r["date"]: r for r in approx_daily_stats(logs).collect()}
    want = {r["date"]: r for r in daily_stats(logs).collect()}
    assert set(got) == set(want)
    for d, w in want.items():
        g = got[d]
        assert g.average_session_duration == w.average_session_duration
        assert within(g.active_user_count, w.active_user_count)
        assert within(g.new_user_count, w.new_user_count)
