"""Streaming jobs over a folder of tables.

Each function takes ``(spark, tables_dir)``, streams one table of the
folder (``log_messages.parquet`` or ``log_records.parquet``) until all
available input is processed (``availableNow``), writing its sinks and
checkpoints under a fresh workspace, and returns a batch read of the
result.  In production the same ``start_*`` functions run with a
processing-time trigger against a landing folder or topic.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from loglens.operators.daily import daily_stats
from loglens.operators.sessions import daily_avg_session_duration, session_durations
from loglens.plans.incremental import read_daily_table
from loglens.plans.workspace import new_workspace
from loglens.schema import DAILY_STATS_SCHEMA, REJECT_SCHEMA
from loglens.sources.tables import scan_logs, table_path
from loglens.streaming.daily import (
    read_current,
    start_daily_distinct_users,
    start_daily_tables,
    start_distinct_users,
    start_live_daily_stats,
    start_rejected_counts,
)
from loglens.streaming.ingest import start_ingest, start_quarantine
from loglens.streaming.sources import read_log_stream, read_message_stream, table_source
from loglens.streaming.unfinished import start_session_watch, unfinished_sessions


#: Input of a micro-batch, so that a long backlog is worked off in parts.
BATCH_BYTES = 100 << 30


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_stream(spark, table_source(spark, table_path(tables_dir, "log_messages")), max_bytes=BATCH_BYTES)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_stream(spark, table_source(spark, table_path(tables_dir, "log_records")), max_bytes=BATCH_BYTES)


def _run(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all messages into a date-partitioned log table, rejects to quarantine."""
    ws = new_workspace(spark, "ingest-logs")
    _run(
        start_ingest(_messages(spark, tables_dir), f"{ws}/log_table", f"{ws}/_ck/ingest"),
        start_quarantine(
            _messages(spark, tables_dir), f"{ws}/quarantine", f"{ws}/_ck/quarantine"
        ),
    )
    return scan_logs(spark, f"{ws}/log_table", partitioned=True)


def stream_rejected_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine undecodable messages of the stream into their own sink."""
    ws = new_workspace(spark, "stream-rejected-messages")
    _run(start_quarantine(_messages(spark, tables_dir), f"{ws}/quarantine", f"{ws}/_ck"))
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{ws}/quarantine")


def stream_rejected_messages_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine undecodable messages of the stream and keep their daily counts current."""
    ws = new_workspace(spark, "stream-rejected-by-day")
    _run(
        start_quarantine(_messages(spark, tables_dir), f"{ws}/quarantine", f"{ws}/_ck/quarantine"),
        start_rejected_counts(_messages(spark, tables_dir), f"{ws}/out", f"{ws}/_ck/counts"),
    )
    schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("reason", T.StringType()),
            T.StructField("rejected_messages", T.LongType()),
        ]
    )
    return read_current(spark, f"{ws}/out", schema).orderBy(F.col("date").desc())


def live_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep daily statistics current from the message stream."""
    ws = new_workspace(spark, "live-daily-stats")
    _run(
        start_live_daily_stats(
            _messages(spark, tables_dir),
            f"{ws}/log_table",
            f"{ws}/daily_stats",
            f"{ws}/quarantine",
            f"{ws}/_ck",
        )
    )
    return read_daily_table(spark, f"{ws}/daily_stats", DAILY_STATS_SCHEMA)


def _daily_tables(spark: SparkSession, tables_dir: str, job: str, operator, schema: T.StructType) -> DataFrame:
    ws = new_workspace(spark, job)
    _run(
        start_daily_tables(
            _records(spark, tables_dir), f"{ws}/log_table", [(operator, f"{ws}/out")], f"{ws}/_ck"
        )
    )
    return read_daily_table(spark, f"{ws}/out", schema)


def stream_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day report maintained from the log stream."""
    return _daily_tables(spark, tables_dir, "stream-daily-stats", daily_stats, DAILY_STATS_SCHEMA)


def stream_daily_avg_session_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored mean session length per day maintained from the log stream."""
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("avg_session", T.LongType())])
    return _daily_tables(spark, tables_dir, "stream-avg-session", daily_avg_session_duration, schema)


SESSION_DURATION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("session_duration_seconds", T.LongType()),
    ]
)


def stream_session_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session's length per day, maintained as markers stream in."""
    return _daily_tables(spark, tables_dir, "stream-session-durations", session_durations, SESSION_DURATION_SCHEMA)


def stream_total_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time distinct users kept current in streaming state."""
    ws = new_workspace(spark, "stream-total-users")
    _run(start_distinct_users(_records(spark, tables_dir), f"{ws}/out", f"{ws}/_ck"))
    schema = T.StructType([T.StructField("total_users", T.LongType())])
    # No batch ran if the stream had no rows.
    return read_current(spark, f"{ws}/out", schema).agg(F.coalesce(F.max("total_users"), F.lit(0).cast("long")).alias("total_users"))


def _daily_counts(spark: SparkSession, tables_dir: str, job: str, name: str, signups_only: bool) -> DataFrame:
    ws = new_workspace(spark, job)
    _run(
        start_daily_distinct_users(
            _records(spark, tables_dir), f"{ws}/out", f"{ws}/_ck", name, signups_only
        )
    )
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField(name, T.LongType())])
    return read_current(spark, f"{ws}/out", schema).orderBy(F.col("date").desc())


def stream_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users per day kept current in streaming state."""
    return _daily_counts(spark, tables_dir, "stream-daily-active", "distinct_users", False)


def stream_daily_new_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sign-up users per day kept current in streaming state."""
    return _daily_counts(spark, tables_dir, "stream-daily-new", "daily_new_users", True)


def stream_unfinished_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that started but didn't end within 4 hours, from the log stream."""
    ws = new_workspace(spark, "stream-unfinished-sessions")
    _run(start_session_watch(_records(spark, tables_dir), f"{ws}/out", f"{ws}/_ck"))
    return unfinished_sessions(spark, f"{ws}/out")
