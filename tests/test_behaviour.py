"""Paths, places and stored summaries, against plain Python over all rows."""

import datetime as dt
import itertools
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.operators.paths import frequent_paths, step_importance
from loglens.operators.pauses import purchase_sources, sessions_by_inactivity
from loglens.operators.sessions import session_durations
from loglens.plans import batch
from loglens.schema import LOG_COLUMNS, LOG_SCHEMA
from loglens.sources.tables import with_event_date

T0 = dt.datetime(2025, 3, 10)


@pytest.fixture(params=["sf", "odd"])
def folder(request, tables_dir, odd_dir):
    return tables_dir if request.param == "sf" else odd_dir


def log_rows(spark, steps, kind="event"):
    """Log records from (user, session, seconds, event name, page)."""
    rows = [(kind, s, name, None if at is None else T0 + dt.timedelta(seconds=at), page, None, None, None, u) for u, s, at, name, page in steps]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def records(spark, folder):
    return with_event_date(batch.log_records(spark, folder)).collect()


def monday(date):
    return date - dt.timedelta(days=date.weekday())


def test_overlap_is_close_to_the_exact_counts(spark, folder):
    weeks = defaultdict(set)
    for r in records(spark, folder):
        if r["date"] and r["user_id"] is not None:
            weeks[monday(r["date"])].add(r["user_id"])
    rows = {(r["first_week"], r["second_week"]): r for r in batch.user_overlap_between_days_job(spark, folder).collect()}
    assert rows.keys() == set(itertools.combinations(sorted(weeks), 2))
    for (first, second), row in rows.items():
        one, two = weeks[first], weeks[second]
        for name, exact, scale in (("first_users", one, one), ("second_users", two, two), ("shared_users", one & two, one | two), ("all_users", one | two, one | two)):
            assert abs(row[name] - len(exact)) <= max(1, 0.05 * len(scale))


def test_percentiles_are_close_to_the_exact_ranks(spark, folder):
    weeks = defaultdict(list)
    for r in session_durations(batch.log_records(spark, folder)).collect():
        if r["session_duration_seconds"] is not None:
            weeks[monday(r["date"])].append(r["session_duration_seconds"])
    rows = {r["week"]: r for r in batch.session_length_percentiles_job(spark, folder).collect()}
    assert rows.keys() == weeks.keys()
    for week, lengths in weeks.items():
        row, n = rows[week], len(lengths)
        assert row["sessions"] == n
        for value, below, above in ((row["median_seconds"], 0.48, 0.48), (row["p95_seconds"], 0.93, 0.03)):
            assert value in lengths
            assert sum(x <= value for x in lengths) >= below * n and sum(x >= value for x in lengths) >= above * n


def sessions_of(spark, folder):
    """The distinct steps of each session, by time and name."""
    found = defaultdict(set)
    for r in records(spark, folder):
        if r["type"] == "event" and r["date"] and r["event_name"] is not None:
            found[r["date"], r["user_id"], r["session_id"]].add((r["event_time"], r["event_name"]))
    return [sorted(steps) for steps in found.values()]


def test_step_importance_equals_chains_without_the_step(spark, folder):
    moves = Counter()
    for steps in sessions_of(spark, folder):
        names = [name for _, name in steps]
        names = names[: names.index("purchase") + 1] if "purchase" in names else [*names, "<left>"]
        moves.update(zip(["<start>", *names], names))
    states = sorted({a for a, _ in moves})

    def chance(without=None):
        """Chance of a purchase, by repeated steps from the start."""
        share, bought = Counter({"<start>": 1.0}), 0.0
        for _ in range(3000):
            following = Counter()
            for (a, b), n in moves.items():
                if b != without and share[a]:
                    following[b] += share[a] * n / totals[a]
            bought += following["purchase"]
            share = Counter({s: following[s] for s in states})
            if sum(share.values()) < 1e-13:
                break
        return bought

    totals = Counter()
    for (a, _), n in moves.items():
        totals[a] += n
    every = chance()
    rows = {r["event_name"]: r["importance"] for r in batch.step_importance_job(spark, folder).collect()}
    assert rows.keys() == {b for _, b in moves} - {"purchase", "<left>"}
    for name, value in rows.items():
        assert np.isclose(value, 1 - chance(name) / every, atol=1e-6)


def test_no_purchase_no_importance(spark):
    assert step_importance(log_rows(spark, [("u", "s", 1, "view", None)])).count() == 0


def contains(moments, path):
    """Whether the names of ``path`` come at increasing times; ``moments`` are sets of names by time."""
    at = iter(moments)
    return all(any(name in names for names in at) for name in path)


def test_frequent_paths_are_those_of_a_full_search(spark, folder):
    sessions = []
    for steps in sessions_of(spark, folder):
        sessions.append([{name for _, name in group} for _, group in itertools.groupby(steps, key=lambda s: s[0])])
    names = {name for moments in sessions for step in moments for name in step}
    want, paths = {}, [(name,) for name in names]
    while paths:  # a path can only be frequent if it is without its last event
        counts = {path: sum(contains(moments, path) for moments in sessions) for path in paths}
        frequent = [path for path, n in counts.items() if 100 * n >= len(sessions)]
        want |= {path: counts[path] for path in frequent if len(path) > 1}
        single = {path[0] for path in frequent} if len(paths[0]) == 1 else single
        paths = [(*path, name) for path in frequent for name in single]
    got = batch.frequent_paths_job(spark, folder).collect()
    assert {tuple(r["path"]): r["sessions"] for r in got} == want
    assert len(got) == len(want)


def test_paths_of_long_sessions_and_of_none(spark):
    rows = [("u", None, i, "view", None) for i in range(15)] * 2
    assert sorted(len(r["path"]) for r in frequent_paths(log_rows(spark, rows)).collect()) == list(range(2, 16))
    assert frequent_paths(log_rows(spark, [])).count() == 0


def test_users_by_place_equal_counted_sets(spark, folder):
    def fold(name):
        if name is None:
            return None
        return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M").lower().strip(" ")

    users, new = defaultdict(set), defaultdict(set)
    for r in records(spark, folder):
        place = [fold(r[name]) for name in ("country", "region", "city")]
        for depth, level in enumerate(["all", "country", "region", "city"]):
            key = (level, *place[:depth], *[None] * (3 - depth))
            users[key] |= {r["user_id"]} - {None}
            new[key] |= {r["user_id"]} - {None} if r["event_name"] == "sign_up" else set()
    got = batch.users_by_place_job(spark, folder).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {key: (len(users[key]), len(new[key])) for key in users}
    assert len(got) == len(users)


def test_sessions_meet_across_hours_and_split_only_after_the_pause(spark):
    minutes = [0, 30, 60, 91, 119, 121, 600]
    rows = [("u", "any", 60 * m, "view", None) for m in minutes] + [("u", "other", 0, "view", None), ("u", "any", 0, "view", None), (None, "x", 5, "view", None)]
    got = sessions_by_inactivity(log_rows(spark, rows)).orderBy("session_start").collect()
    assert [((r["session_start"] - T0).seconds // 60, (r["session_end"] - T0).seconds // 60, r["events"]) for r in got] == [(0, 60, 4), (91, 121, 3), (600, 600, 1)]
    assert got[0].asDict().keys() == {"user_id", "session_start", "session_end", "events"}


def test_the_source_of_a_purchase_may_lie_in_an_earlier_hour(spark):
    rows = [
        ("u", None, 10, "view", "b"), ("u", None, 10, "view", "a"), ("u", None, 10, None, "0"), ("u", None, 90_000, "purchase", "p"),
        ("u", None, 90_000, "view", "q"), ("u", None, 90_001, "purchase", None), ("u", "s", 20, "purchase", None), ("u", "s", None, "view", None),
    ]
    got = purchase_sources(log_rows(spark, rows)).orderBy("session_id", "purchase_time").collect()
    assert [((r["purchase_time"] - T0).total_seconds(), r["source_event"], r["source_page"]) for r in got] == [
        (90_000, "view", "a"), (90_001, "purchase", "p"), (20, None, None)
    ]
    assert set(LOG_COLUMNS) & set(got[0].asDict()) == {"user_id", "session_id"}
