"""Hand-made edge-case log and its expected daily figures.

Rows cover: a complete session, a sign-up on a marker, repeated start and
end markers, a session across midnight, an end before its start, a second
sign-up on a later day, a day without markers, a null user, a wrongly
spelt sign-up and a day without sign-ups.
"""

import datetime as dt

import pytest

from loglens.operators.daily import daily_stats, daily_stats_joined, daily_stats_positional
from loglens.operators.report import analytics_report, report_json
from loglens.operators.sessions import (
    daily_avg_session_duration,
    daily_session_lists,
    session_durations,
)
from loglens.operators.users import daily_active_users, daily_new_users, total_users
from loglens.schema import LOG_SCHEMA

T = dt.datetime
# Made-up log rows for the test.
ROWS = [
    ("session_start", "s1", "open", T(2024, 3, 1, 10, 0, 0), "u1"),
    ("event", "s1", "sign_up", T(2024, 3, 1, 10, 1, 0), "u1"),
    ("session_end", "s1", "close", T(2024, 3, 1, 10, 5, 1), "u1"),
    ("session_start", "s2", "sign_up", T(2024, 3, 1, 11, 0, 0), "u2"),
    ("session_start", "s2", "sign_up", T(2024, 3, 1, 11, 0, 30), "u2"),
    ("session_end", "s2", "close", T(2024, 3, 1, 11, 1, 0), "u2"),
    ("session_end", "s2", "close", T(2024, 3, 1, 11, 1, 40), "u2"),
    ("session_start", "s3", "open", T(2024, 3, 1, 23, 55, 0), "u3"),
    ("session_end", "s3", "close", T(2024, 3, 2, 0, 5, 0), "u3"),
    ("session_start", "s4", "open", T(2024, 3, 2, 9, 0, 5), "u1"),
    ("session_end", "s4", "close", T(2024, 3, 2, 9, 0, 0), "u1"),
    ("event", "s5", "sign_up", T(2024, 3, 2, 12, 0, 0), "u1"),
    ("event", "s6", "click", T(2024, 3, 3, 8, 0, 0), "u4"),
    ("event", "s7", "sign_up", T(2024, 3, 3, 8, 30, 0), None),
    ("event", "s8", "SIGN_UP", T(2024, 3, 3, 9, 0, 0), "u5"),
    ("session_start", "s9", "open", T(2024, 3, 4, 7, 0, 0), "u2"),
    ("session_end", "s9", "close", T(2024, 3, 4, 7, 1, 0), "u2"),
]
D = dt.date
# (date, mean, active, new) per day, each day with its own metrics.
BY_DATE = [
    (D(2024, 3, 4), 60, 1, 0),
    (D(2024, 3, 3), 0, 2, 0),
    (D(2024, 3, 2), -3, 2, 1),
    (D(2024, 3, 1), 133, 3, 2),
]
# The same metrics paired by rank.
BY_RANK = [
    (D(2024, 3, 4), 60, 1, 0),
    (D(2024, 3, 3), -3, 2, 1),
    (D(2024, 3, 2), 133, 2, 2),
    (D(2024, 3, 1), 0, 3, 0),
]


def logs_of(spark, rows):
    full = [(t, s, e, ts, "main", "TR", "Marmara", "Istanbul", u) for (t, s, e, ts, u) in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


@pytest.fixture(scope="module")
def logs(spark):
    return logs_of(spark, ROWS)


def test_total_users(logs):
    assert logs.transform(total_users).collect()[0][0] == 5


def test_daily_active_and_new(logs):
    assert [tuple(r) for r in daily_active_users(logs).collect()] == [(d, a) for d, _, a, _ in BY_DATE]
    # 2024-03-03 has a sign-up row whose user is null: the day is present with 0.
    assert [tuple(r) for r in daily_new_users(logs).collect()] == [(D(2024, 3, 3), 0), (D(2024, 3, 2), 1), (D(2024, 3, 1), 2)]


def test_session_durations(logs):
    got = {(r.date, r.session_id): r.session_duration_seconds for r in session_durations(logs).collect()}
    assert got == {
        (D(2024, 3, 1), "s1"): 301,
        (D(2024, 3, 1), "s2"): 100,
        (D(2024, 3, 1), "s3"): None,
        (D(2024, 3, 2), "s3"): None,
        (D(2024, 3, 2), "s4"): -5,
        (D(2024, 3, 4), "s9"): 60,
    }


def test_daily_session_lists_keep_nulls(logs):
    lists = {r.date: sorted(map(str, (s.session_duration_seconds for s in r.user_sessions))) for r in daily_session_lists(logs).collect()}
    assert lists[D(2024, 3, 1)] == sorted(["301", "100", "None"])
    assert lists[D(2024, 3, 2)] == sorted(["None", "-5"])


def test_mean_counts_missing_markers_as_zero_and_floors(logs):
    got = [tuple(r) for r in daily_avg_session_duration(logs).collect()]
    assert got == [(D(2024, 3, 4), 60), (D(2024, 3, 2), -3), (D(2024, 3, 1), 133)]


@pytest.mark.parametrize("operator", [daily_stats, daily_stats_joined])
def test_daily_stats_by_date(logs, operator):
    assert [tuple(r) for r in operator(logs).collect()] == BY_DATE


def test_daily_stats_positional(logs):
    assert [tuple(r) for r in daily_stats_positional(logs).collect()] == BY_RANK


def test_repeated_and_shuffled_rows_change_nothing(spark):
    doubled = logs_of(spark, ROWS + ROWS[::-1])
    assert [tuple(r) for r in daily_stats(doubled).collect()] == BY_DATE


def test_null_time_counts_for_total_only(spark):
    logs = logs_of(spark, ROWS + [("event", "s10", "click", None, "u6")])
    assert total_users(logs).collect()[0][0] == 6
    assert [tuple(r) for r in daily_stats(logs).collect()] == BY_DATE


def test_empty_log_gives_empty_report(spark):
    empty = spark.createDataFrame([], LOG_SCHEMA)
    doc = report_json(analytics_report(empty)).collect()[0][0]
    assert doc == '{"total_users":0,"daily_stats":[]}'
    doc = report_json(analytics_report(empty, align="position")).collect()[0][0]
    assert doc == '{"total_users":0,"daily_stats":[]}'


def test_report_json_document(logs):
    doc = report_json(analytics_report(logs)).collect()[0][0]
    assert doc.startswith('{"total_users":5,"daily_stats":[{"date":"2024-03-04","average_session_duration":60,')
    assert doc.endswith('{"date":"2024-03-01","average_session_duration":133,"active_user_count":3,"new_user_count":2}]}')


def test_day_is_utc_whatever_the_session_zone(spark, logs):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [tuple(r) for r in daily_stats(logs).collect()] == BY_DATE
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fractional_seconds_truncate_toward_zero(spark):
    rows = [
        ("session_start", "a", "open", T(2024, 3, 1, 10, 0, 0), "u1"),
        ("session_end", "a", "close", T(2024, 3, 1, 10, 0, 1, 900000), "u1"),
        ("session_start", "b", "open", T(2024, 3, 1, 10, 0, 1, 900000), "u1"),
        ("session_end", "b", "close", T(2024, 3, 1, 10, 0, 0), "u1"),
    ]
    got = {r.session_id: r.session_duration_seconds for r in session_durations(logs_of(spark, rows)).collect()}
    assert got == {"a": 1, "b": -1}
