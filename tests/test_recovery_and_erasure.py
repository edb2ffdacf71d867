"""Mending quarantined messages, against a plain reading of their JSON, and erasing users."""

import datetime as dt
import json
import os
import re
from fractions import Fraction

from loglens.plans.erasure import erase_users
from loglens.plans.refresh import refresh_daily_stats
from loglens.plans.workspace import new_workspace
from loglens.schema import LOG_COLUMNS, LOG_SCHEMA, MAX_EVENT_SECONDS, MESSAGE_SCHEMA, REJECT_SCHEMA
from loglens.sources.messages import load_log_messages, read_messages, rejected_log_messages
from loglens.sources.recovery import mend_messages, recover_rejected_messages
from loglens.sources.tables import append_batch, scan_logs, write_log_table
from tests.compare import canonical

T0 = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)


class Number(str):
    """A JSON number as written."""


def mended_seconds(payload):
    """Seconds of a mended message, or None if it stays rejected."""
    try:
        value = json.loads(payload, parse_int=Number, parse_float=Number)
    except (TypeError, ValueError):
        return None
    if isinstance(value, list) and len(value) == 1:
        value = value[0]
    at = value.get("event_time") if isinstance(value, dict) else None
    if not isinstance(at, str) or not re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", at):
        return None
    seconds = Fraction(at) // 1
    if seconds > MAX_EVENT_SECONDS:
        seconds //= 1000
    return int(seconds) if 0 <= seconds <= MAX_EVENT_SECONDS else None


# Made-up payloads, some of them broken on purpose.
PAYLOADS = [
    '[{"event_time":5,"city":"a, [b]","page":4.20}]', ' [ {"event_time":"6"} ] ', '[[{"event_time":5}]]', '[{"event_time":5},{"event_time":6}]',
    '[{"event_time":5}] x]', '[{"event_time":5}] [{"event_time":6}]', '[{"event_time":5}', "[]", "[5]", None, "", "null",
    '{"event_time":"7"}', '{"event_time":" 7"}', '{"event_time":"07"}', '{"event_time":""}', '{"event_time":true}', '{"event_time":null}', "{}",
    '{"event_time":1699999999.99999999999999999999}', '{"event_time":"1.7e9","user_id":12}', '{"event_time":-0.5}', '{"event_time":-1}', '{"event_time":"-0"}',
    '{"event_time":1700000000999}', '{"event_time":"1700000000999.9"}', '{"event_time":253402300800}', '{"event_time":253402300799.5}',
    '{"event_time":253402300799999}', '{"event_time":253402300800000}', '{"event_time":99999999999999999999999999999}', '{"event_time":1e400}',
    '{"event_time":[5]}', '{"event_time":{"a":5}}', '{"event_time":"5","city":"x"', '{"event_time":"5"} {}',
]


def test_mended_times(spark):
    rows = spark.createDataFrame([(str(i), T0, payload, "some reason") for i, payload in enumerate(PAYLOADS)], REJECT_SCHEMA)
    got = {PAYLOADS[int(r["message_id"])]: r for r in mend_messages(rows).selectExpr("*", "unix_seconds(event_time) AS s").collect()}
    assert {p: r["s"] for p, r in got.items()} == {p: mended_seconds(p) for p in PAYLOADS}
    assert (got[PAYLOADS[0]]["city"], got[PAYLOADS[0]]["page"]) == ("a, [b]", "4.20")
    assert got['{"event_time":"1.7e9","user_id":12}']["user_id"] == "12"


def test_recovery_moves_rows_once(spark, odd_dir, tables_dir):
    for folder in (odd_dir, tables_dir):
        messages = read_messages(spark, os.path.join(folder, "log_messages.parquet"))
        tables = new_workspace(spark, "recovery")
        quarantine, log_table = f"{tables}/quarantine", f"{tables}/log_table"
        load_log_messages(messages, log_table, quarantine, load_id=0)
        rejects = f"{quarantine}/load_id=0"
        loaded = scan_logs(spark, log_table).count()
        rejected = rejected_log_messages(messages).collect()
        want = [r for r in rejected if mended_seconds(r["payload"]) is not None]

        # As after a run that failed before it changed the quarantine: the rows are in the log table already.
        append_batch(mend_messages(spark.read.parquet(rejects)).where("event_time IS NOT NULL"), log_table, 1)
        got = recover_rejected_messages(spark, rejects, log_table, load_id=1)
        assert got.columns == ["message_id", "publish_time", *LOG_COLUMNS, "date"]
        assert canonical(tuple(r) for r in got.selectExpr("message_id", "publish_time", "unix_seconds(event_time)").collect()) == canonical(
            (r["message_id"], r["publish_time"], mended_seconds(r["payload"])) for r in want
        )
        assert want and scan_logs(spark, log_table).count() == loaded + len(want)
        for number in (1, 2):
            assert recover_rejected_messages(spark, rejects, log_table, number).count() == 0
        assert scan_logs(spark, log_table).count() == loaded + len(want)
        rest = spark.read.schema(REJECT_SCHEMA).parquet(rejects).collect()
        assert canonical(map(tuple, rest)) == canonical(tuple(r) for r in rejected if mended_seconds(r["payload"]) is None)


def test_erasure_rewrites_only_days_of_the_users(spark):
    days = [("Ann ", 0), ("ann", 0), ("bob", 0), ("bob", 1), (None, 1), ("ANN", 2), (" ann", None), ("bob", 4), ("bob", 4)]
    rows = [("event", "s", "view", None if day is None else T0 + dt.timedelta(days=day), *[None] * 4, user) for user, day in days]
    log_table = new_workspace(spark, "erasure")
    write_log_table(spark.createDataFrame(rows, LOG_SCHEMA), log_table)

    def files(day):
        return sorted(os.listdir(f"{log_table}/date={T0.date() + dt.timedelta(days=day)}"))

    untouched = files(1), files(4)
    for _ in range(2):
        left = erase_users(spark, log_table, [" aNN"])
        assert canonical((r["user_id"], r["event_time"] and (r["date"] - T0.date()).days) for r in left.collect()) == canonical(
            d for d in days if (d[0] or "").strip().lower() != "ann"
        )
        assert (files(1), files(4)) == untouched
    assert erase_users(spark, log_table, []).count() == 5


def test_erased_users_stay_out_of_later_and_repeated_loads(spark):
    def load(number, *users):
        payload = '{"type":"event","event_time":1741608000,"user_id":"%s"}'  # made up for the test
        messages = spark.createDataFrame([(f"{number}-{user}", T0, payload % user) for user in users], MESSAGE_SCHEMA)
        return refresh_daily_stats(spark, messages, number, log_table, f"{work}/stats", f"{work}/quarantine").collect()

    work = new_workspace(spark, "erasure-of-loads")
    log_table = f"{work}/logs"
    assert load(0, "ann", "bob")[0]["active_user_count"] == 2
    assert load(1, "ann")[0]["active_user_count"] == 2
    for _ in range(2):
        left = erase_users(spark, log_table, ["Ann"])
        assert [r["user_id"] for r in left.collect()] == ["bob"]
    assert load(0, "ann", "bob")[0]["active_user_count"] == 1
    assert load(2, " ANN", "carl")[0]["active_user_count"] == 2
    assert sorted(r["user_id"] for r in scan_logs(spark, log_table, partitioned=True).collect()) == ["bob", "carl"]
    write_log_table(spark.createDataFrame([("event", None, None, T0, *[None] * 4, "ann")], LOG_SCHEMA), f"{work}/plain")
    assert erase_users(spark, f"{work}/plain", ["ann"]).count() == 0
