"""Batch jobs over the log tables.

Each function takes the session and the folder holding the tables
(``log_records``, ``log_messages``, ``app_events`` as
``<name>.parquet``) and returns its result as a DataFrame.  Jobs whose
purpose is to write a table or file write it under a fresh workspace (see
:mod:`loglens.plans.workspace`) and return a read of what they wrote.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import activity, daily, paths, pauses, places, report, returning, sessions, summaries, users
from loglens.plans.accounts import linked_accounts
from loglens.plans.erasure import erase_users
from loglens.plans.workspace import new_workspace, stored
from loglens.schema import LOG_SCHEMA, MESSAGE_SCHEMA
from loglens.sources import messages as msg
from loglens.sources.cleaning import clean_log_table
from loglens.sources.recovery import recover_rejected_messages
from loglens.sources.tables import read_table, scan_logs, write_log_table


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log warehouse table, read with the fixed record schema."""
    return read_table(spark, tables_dir, "log_records", LOG_SCHEMA)


def app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs of clients that send no session markers."""
    return read_table(spark, tables_dir, "app_events", LOG_SCHEMA)


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic messages."""
    return read_table(spark, tables_dir, "log_messages", MESSAGE_SCHEMA)


# Users -------------------------------------------------------------------


def total_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users ever logged."""
    return users.total_users(log_records(spark, tables_dir))


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users per UTC day."""
    return users.daily_active_users(log_records(spark, tables_dir))


def daily_new_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sign-up users per UTC day."""
    return users.daily_new_users(log_records(spark, tables_dir))


def signup_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sign-up rows that define new users."""
    return users.signup_events(log_records(spark, tables_dir))


def approx_total_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users ever logged."""
    return users.approx_total_users(log_records(spark, tables_dir))


def approx_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active users per UTC day."""
    return users.approx_daily_active_users(log_records(spark, tables_dir))


def approx_daily_new_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sign-up users per UTC day."""
    return users.approx_daily_new_users(log_records(spark, tables_dir))


def user_first_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day of every user in the log, and first sign-up day."""
    return activity.user_first_seen(log_records(spark, tables_dir))


def signup_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each sign-up day are active again on each later day."""
    return activity.signup_retention(log_records(spark, tables_dir))


def rolling_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of the week and the month up to each day."""
    return activity.rolling_active_users(log_records(spark, tables_dir))


def user_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days on which a user was active."""
    return activity.user_streaks(log_records(spark, tables_dir))


def user_overlap_between_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that each two weeks have and share, from one stored sketch per day."""
    per_day = stored(summaries.daily_users(log_records(spark, tables_dir)), "daily-users")
    return summaries.user_overlap(per_day, summaries.weeks(per_day)).withColumnsRenamed(
        {"first": "first_week", "second": "second_week"}
    )


def linked_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids that share sessions, each with the least id of its group."""
    return linked_accounts(log_records(spark, tables_dir))


def users_by_place_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and new users per country, region and city, with totals."""
    return places.users_by_place(log_records(spark, tables_dir))


def returning_users_forecast_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 4, 14)) -> DataFrame:
    """How likely each user known at the cutoff is to come back within two weeks."""
    return returning.returning_users_forecast(log_records(spark, tables_dir), cutoff)


# Sessions ----------------------------------------------------------------


def session_markers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session start and end marker rows."""
    return sessions.session_markers(log_records(spark, tables_dir))


def session_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest start and latest end per session and UTC day."""
    return sessions.session_bounds(log_records(spark, tables_dir))


def session_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of every session per UTC day."""
    return sessions.session_durations(log_records(spark, tables_dir))


def daily_session_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's session durations as one list."""
    return sessions.daily_session_lists(log_records(spark, tables_dir))


def daily_avg_session_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored mean session length per UTC day."""
    return sessions.daily_avg_session_duration(log_records(spark, tables_dir))


def purchase_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per day that go from viewing to filling the cart to buying."""
    return activity.purchase_funnel(log_records(spark, tables_dir))


def session_length_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of session length per week, from one stored sketch per day."""
    per_day = stored(summaries.daily_session_lengths(log_records(spark, tables_dir)), "daily-session-lengths")
    return summaries.session_length_percentiles(per_day, summaries.weeks(per_day)).withColumnRenamed("period", "week")


def sessions_by_inactivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of clients that send no session id, from pauses of over 30 minutes."""
    return pauses.sessions_by_inactivity(app_events(spark, tables_dir))


def purchase_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users did last before each purchase."""
    return pauses.purchase_sources(log_records(spark, tables_dir))


def step_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of purchases that would be lost without each kind of event."""
    return paths.step_importance(log_records(spark, tables_dir))


def frequent_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of events that at least 1 % of the sessions have in common."""
    return paths.frequent_paths(log_records(spark, tables_dir))


def add_session_markers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker-less client logs with a start and end marker per session."""
    return sessions.add_session_markers(app_events(spark, tables_dir))


def app_events_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report for clients that send no markers."""
    return daily.daily_stats_without_markers(app_events(spark, tables_dir))


# Daily report ------------------------------------------------------------


def daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day report, each day with its own metrics."""
    return daily.daily_stats(log_records(spark, tables_dir))


def daily_stats_between_job(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 3, 10), last: dt.date = dt.date(2025, 4, 6)
) -> DataFrame:
    """Per-day report for a range of days of the log table, stored by day first."""
    log_table = new_workspace(spark, "daily-stats-between") + "/log_table"
    write_log_table(log_records(spark, tables_dir), log_table)
    return daily.daily_stats_between(scan_logs(spark, log_table, partitioned=True), first, last)


def daily_stats_positional_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day report with the three daily lists paired by rank."""
    return daily.daily_stats_positional(log_records(spark, tables_dir))


def unusual_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose statistics differ from what their weekday leads one to expect."""
    return daily.unusual_days(daily.daily_stats(log_records(spark, tables_dir)))


def approx_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day report with estimated user counts."""
    return daily.approx_daily_stats(log_records(spark, tables_dir))


def analytics_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested analytics report."""
    return report.analytics_report(log_records(spark, tables_dir))


def analytics_report_positional_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested report with the daily lists paired by rank."""
    return report.analytics_report(log_records(spark, tables_dir), align="position")


def _report_document(spark: SparkSession, tables_dir: str, align: str) -> DataFrame:
    nested = report.analytics_report(log_records(spark, tables_dir), align=align)
    out = new_workspace(spark, "report-json") + "/report"
    report.write_report_json(nested, out)
    return spark.read.text(out).withColumnRenamed("value", "report")


def report_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as one JSON document, written as one text file."""
    return _report_document(spark, tables_dir, "date")


def report_json_positional_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank-paired report as one JSON document, written as one text file."""
    return _report_document(spark, tables_dir, "position")


# Messages ----------------------------------------------------------------


def parse_log_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages as typed records with message id and publish time."""
    return msg.parse_log_messages(log_messages(spark, tables_dir))


def rejected_log_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be loaded, with the reason."""
    return msg.rejected_log_messages(log_messages(spark, tables_dir))


def rejected_messages_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries per day of publish time and reason."""
    return msg.rejected_messages_by_day(log_messages(spark, tables_dir))


def daily_arrival_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late the messages of each day arrive."""
    return msg.daily_arrival_delay(log_messages(spark, tables_dir))


def load_log_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all messages into a new date-partitioned log table and quarantine.

    Returns the loaded log table.
    """
    ws = new_workspace(spark, "load-log-messages")
    msg.load_log_messages(log_messages(spark, tables_dir), f"{ws}/log_table", f"{ws}/quarantine", load_id=0)
    return scan_logs(spark, f"{ws}/log_table", partitioned=True)


def recover_rejected_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all messages, then mend what went to quarantine; returns the recovered rows."""
    ws = new_workspace(spark, "recover-rejected-messages")
    msg.load_log_messages(log_messages(spark, tables_dir), f"{ws}/log_table", f"{ws}/quarantine", load_id=0)
    return recover_rejected_messages(spark, f"{ws}/quarantine/load_id=0", f"{ws}/log_table", load_id=1)


def erase_users_job(
    spark: SparkSession, tables_dir: str, user_ids: tuple[str, ...] = ("7d3f9a2e-41c8-4b6a-9e05-c2a18f64b3d0",)
) -> DataFrame:
    """Store the log table by day, then erase the given users, by default the demo account."""
    log_table = new_workspace(spark, "erase-users-log-table")
    write_log_table(log_records(spark, tables_dir), log_table)
    return erase_users(spark, log_table, list(user_ids))


def clean_log_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a clean log table and what can't be cleaned beside it; returns the clean table."""
    ws = new_workspace(spark, "clean-log-table")
    clean_log_table(log_records(spark, tables_dir), f"{ws}/log_table", f"{ws}/quarantine")
    return scan_logs(spark, f"{ws}/log_table", partitioned=True)


def encode_log_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialise the log table as JSON messages, written as text files."""
    out = new_workspace(spark, "encode-log-messages") + "/messages"
    msg.write_messages(msg.encode_log_messages(log_records(spark, tables_dir)), out)
    return spark.read.text(out).withColumnRenamed("value", "payload")


def log_messages_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: raw messages to the analytics report.

    The messages are loaded into a new log table and quarantine, and the report
    reads that table.
    """
    return report.analytics_report(load_log_messages_job(spark, tables_dir))
