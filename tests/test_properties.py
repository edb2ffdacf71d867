"""Properties of the daily report on small random logs.

The report equals a plain-Python brute-force computation; repeating or
reordering rows changes nothing; new <= active <= total; the rank-paired
form equals the date-paired one when every day has sessions and sign-ups.
"""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings, strategies as st

from loglens.operators.daily import daily_stats, daily_stats_positional
from loglens.operators.users import total_users
from loglens.schema import LOG_SCHEMA

BASE = dt.datetime(2024, 3, 1)

row = st.tuples(
    st.sampled_from(["event", "session_start", "session_end", "Session_End", None]),
    st.sampled_from(["s1", "s2", "s3", None]),
    st.sampled_from(["click", "sign_up", "SIGN_UP", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=4 * 86400 - 1)),
    st.sampled_from(["u1", "u2", "U1", " u1", None]),
)


def to_logs(spark, rows):
    full = [
        (t, s, e, None if sec is None else BASE + dt.timedelta(seconds=sec), "p", "TR", "r", "c", u)
        for (t, s, e, sec, u) in rows
    ]
    return spark.createDataFrame(full, LOG_SCHEMA)


def brute_force(rows):
    days = defaultdict(lambda: {"users": set(), "new": set(), "sessions": defaultdict(lambda: [None, None])})
    for t, s, e, sec, u in rows:
        if sec is None:
            continue
        day = (BASE + dt.timedelta(seconds=sec)).date()
        d = days[day]
        if u is not None:
            d["users"].add(u)
            if e == "sign_up":
                d["new"].add(u)
        if t in ("session_start", "session_end"):
            bounds = d["sessions"][(u, s)]
            if t == "session_start":
                bounds[0] = sec if bounds[0] is None else min(bounds[0], sec)
            else:
                bounds[1] = sec if bounds[1] is None else max(bounds[1], sec)
    out = []
    for day in sorted(days, reverse=True):
        d = days[day]
        durations = [0 if a is None or b is None else b - a for a, b in d["sessions"].values()]
        mean = sum(durations) // len(durations) if durations else 0
        out.append((day, mean, len(d["users"]), len(d["new"])))
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, max_size=40))
def test_report_equals_brute_force_and_ignores_repeats(spark, rows):
    want = brute_force(rows)
    assert [tuple(r) for r in daily_stats(to_logs(spark, rows)).collect()] == want
    shuffled = rows[::-1] + rows[: len(rows) // 2]
    assert [tuple(r) for r in daily_stats(to_logs(spark, shuffled)).collect()] == want
    total = total_users(to_logs(spark, rows)).collect()[0][0]
    assert all(new <= active <= total for _, _, active, new in want)


@SETTINGS
@given(st.lists(row, max_size=30))
def test_rank_pairing_equals_date_pairing_when_no_day_lacks_a_metric(spark, rows):
    # Give every day a complete session and a sign-up.
    extra = []
    for sec in {r[3] for r in rows if r[3] is not None}:
        start = sec - sec % 86400
        extra += [
            ("session_start", "full", "sign_up", start, "u9"),
            ("session_end", "full", "click", start + 60, "u9"),
        ]
    logs = to_logs(spark, rows + extra)
    by_date = [tuple(r) for r in daily_stats(logs).collect()]
    by_rank = [tuple(r) for r in daily_stats_positional(logs).collect()]
    assert by_rank == by_date
