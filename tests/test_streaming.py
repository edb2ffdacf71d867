"""Streaming jobs fed in waves, with stops and restarts between them.

Each wave is a slice of a table, in table order, written as a new file to
a landing folder; every run processes what has landed (``availableNow``)
with one checkpoint throughout.  The final tables must equal the batch
results, and a restart without new input must change nothing.
"""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens.operators.daily import daily_stats
from loglens.operators.sessions import session_durations
from loglens.operators.users import daily_active_users, total_users
from loglens.plans.incremental import read_daily_table
from loglens.schema import DAILY_STATS_SCHEMA, LOG_SCHEMA, REJECT_SCHEMA
from loglens.sources.messages import decode_messages, accepted_records, rejected_messages
from loglens.sources.tables import scan_logs
from loglens.streaming.daily import (
    read_current,
    start_daily_distinct_users,
    start_daily_tables,
    start_distinct_users,
    start_live_daily_stats,
)
from loglens.streaming.ingest import start_ingest, start_quarantine
from loglens.streaming.jobs import stream_unfinished_sessions_job
from loglens.streaming.sources import read_log_stream, read_message_stream
from loglens.streaming.unfinished import start_session_watch, unfinished_sessions
from tests.compare import canonical, duckdb_rows

WAVES = 3


def land_waves(source_file: str, landing: str):
    """Yield after writing each successive slice of the table as a new file."""
    table = pq.read_table(source_file)
    step = -(-table.num_rows // WAVES)
    for i in range(WAVES):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"wave-{i:03d}.parquet"))
        yield i


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="loglens-stream-")


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_ingest_and_quarantine_equal_batch_load_after_restarts(spark, work, small_dir):
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for _ in land_waves(os.path.join(small_dir, "log_messages.parquet"), landing):
        run(start_ingest(read_message_stream(spark, landing), f"{work}/logs", f"{work}/ck_ingest"))
        run(start_quarantine(read_message_stream(spark, landing), f"{work}/quarantine", f"{work}/ck_q"))
    # A restart with nothing new adds nothing.
    run(start_ingest(read_message_stream(spark, landing), f"{work}/logs", f"{work}/ck_ingest"))
    run(start_quarantine(read_message_stream(spark, landing), f"{work}/quarantine", f"{work}/ck_q"))

    loaded = scan_logs(spark, f"{work}/logs", partitioned=True)
    rejected = spark.read.schema(REJECT_SCHEMA).parquet(f"{work}/quarantine")
    decoded = decode_messages(spark.read.parquet(os.path.join(small_dir, "log_messages.parquet")))
    assert canonical(loaded.collect()) == canonical(accepted_records(decoded).collect())
    assert canonical(rejected.collect()) == canonical(rejected_messages(decoded).collect())


def test_live_daily_stats_equals_batch(spark, work, small_dir):
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for _ in land_waves(os.path.join(small_dir, "log_messages.parquet"), landing):
        run(
            start_live_daily_stats(
                read_message_stream(spark, landing, max_files=1),
                f"{work}/logs",
                f"{work}/stats",
                f"{work}/quarantine",
                f"{work}/ck",
            )
        )
    got = read_daily_table(spark, f"{work}/stats", DAILY_STATS_SCHEMA)
    decoded = decode_messages(spark.read.parquet(os.path.join(small_dir, "log_messages.parquet")))
    want = daily_stats(accepted_records(decoded))
    assert canonical(got.collect()) == canonical(want.collect())
    quarantined = spark.read.schema(REJECT_SCHEMA).parquet(f"{work}/quarantine")
    assert quarantined.count() == rejected_messages(decoded).count()


def test_daily_tables_equal_batch_and_replay_is_idempotent(spark, work, small_dir):
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    derived = [(daily_stats, f"{work}/stats"), (session_durations, f"{work}/sessions")]
    for _ in land_waves(os.path.join(small_dir, "log_records.parquet"), landing):
        run(start_daily_tables(read_log_stream(spark, landing), f"{work}/logs", derived, f"{work}/ck"))
    logs = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(small_dir, "log_records.parquet"))
    got = read_daily_table(spark, f"{work}/stats", DAILY_STATS_SCHEMA)
    assert canonical(got.collect()) == canonical(daily_stats(logs).collect())
    sessions = spark.read.parquet(f"{work}/sessions").select("date", "user_id", "session_id", "session_duration_seconds")
    assert canonical(sessions.collect()) == canonical(session_durations(logs).collect())

    # Replaying a batch (as after a failure) overwrites its own output.
    from loglens.plans.incremental import upsert_batch

    upsert_batch(spark, logs, 0, f"{work}/logs", derived)
    upsert_batch(spark, logs, 0, f"{work}/logs", derived)
    got = read_daily_table(spark, f"{work}/stats", DAILY_STATS_SCHEMA)
    assert canonical(got.collect()) == canonical(daily_stats(logs).collect())


def test_stateful_distinct_counts_survive_restarts(spark, work, small_dir):
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for _ in land_waves(os.path.join(small_dir, "log_records.parquet"), landing):
        run(start_distinct_users(read_log_stream(spark, landing), f"{work}/total", f"{work}/ck_total"))
        run(start_daily_distinct_users(read_log_stream(spark, landing), f"{work}/daily", f"{work}/ck_daily"))
    run(start_distinct_users(read_log_stream(spark, landing), f"{work}/total", f"{work}/ck_total"))
    logs = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(small_dir, "log_records.parquet"))
    total, per_day = total_users(logs), daily_active_users(logs)
    assert read_current(spark, f"{work}/total", total.schema).collect() == total.collect()
    want = canonical(per_day.collect())
    assert canonical(read_current(spark, f"{work}/daily", per_day.schema).collect()) == want
    # The result before last makes room for the next, while the last can still be read.
    turns = {r["turn"]: r["written"] for r in spark.read.parquet(f"{work}/daily").groupBy("turn").agg(F.max("written").alias("written")).collect()}
    spark.createDataFrame([], "date date").write.mode("overwrite").parquet(f"{work}/daily/turn={min(turns, key=turns.get)}")
    assert len(turns) == 2 and canonical(read_current(spark, f"{work}/daily", per_day.schema).collect()) == want
    assert read_current(spark, f"{work}/none", per_day.schema).count() == 0


def test_unfinished_sessions_are_reported_when_due_and_withdrawn_when_they_end(spark, work):
    def at(hour):
        return dt.datetime(2025, 3, 10) + dt.timedelta(hours=hour)

    def unfinished(*markers, as_of=None):
        """Land markers (session, kind, hour), run the watch and list the sessions reported."""
        rows = [(f"session_{kind}", s, None, at(hour), *[None] * 4, None if s == "d" else "u") for s, kind, hour in markers]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        run(start_session_watch(read_log_stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/ck"))
        return {r["session_id"]: r["start_time"] for r in unfinished_sessions(spark, f"{work}/out", 4, as_of).collect()}

    first = [("a", "start", 1), ("b", "start", 2), ("b", "end", 6), ("c", "end", 3), ("d", "start", 5), ("d", "end", 10)]
    assert unfinished(*first) == {"a": at(1), "d": at(5)}
    assert unfinished(("e", "start", 8), as_of=at(8)) == {"a": at(1)}
    assert unfinished(("a", "end", 5), ("b", "start", 1)) == {"b": at(1), "d": at(5), "e": at(8)}
    assert unfinished(("a", "start", 1), ("c", "start", 9), ("e", "end", 13)) == {"b": at(1), "d": at(5), "e": at(8)}


def test_unfinished_sessions_equal_reference_sql(spark, small_dir):
    cols, want = duckdb_rows(small_dir, "stream_unfinished_sessions")
    got = stream_unfinished_sessions_job(spark, small_dir)
    assert got.columns == cols and want
    assert canonical(map(tuple, got.collect())) == canonical(want)
