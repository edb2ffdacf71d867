"""DuckDB reference SQL for the exact queries, used to test them.

Each ``.sql`` file beside an operator states in plain SQL what that
operator returns, over views named like the tables (``log_records``,
``log_messages``, ``app_events``).  A few references are built from
others by running a query over another query's result.
"""

from importlib import resources

_FILES = {
    "total_users": "operators/total_users.sql",
    "daily_active_users": "operators/daily_active_users.sql",
    "daily_new_users": "operators/daily_new_users.sql",
    "signup_events": "operators/signup_events.sql",
    "session_markers": "operators/session_markers.sql",
    "session_bounds": "operators/session_bounds.sql",
    "session_durations": "operators/session_durations.sql",
    "daily_avg_session_duration": "operators/daily_avg_session_duration.sql",
    "daily_stats": "operators/daily_stats.sql",
    "daily_stats_positional": "operators/daily_stats_positional.sql",
    "user_first_seen": "operators/user_first_seen.sql",
    "signup_retention": "operators/signup_retention.sql",
    "rolling_active_users": "operators/rolling_active_users.sql",
    "purchase_funnel": "operators/purchase_funnel.sql",
    "user_streaks": "operators/user_streaks.sql",
    "linked_accounts": "operators/linked_accounts.sql",
    "purchase_sources": "operators/purchase_sources.sql",
    "sessions_by_inactivity": "operators/sessions_by_inactivity.sql",
    "stream_unfinished_sessions": "streaming/unfinished_sessions.sql",
    "clean_log_table": "sources/clean_log_table.sql",
    "add_session_markers": "operators/app_events_with_markers.sql",
    "parse_log_messages": "sources/parsed_log_messages.sql",
    "rejected_log_messages": "sources/rejected_log_messages.sql",
    "rejected_messages_by_day": "sources/rejected_messages_by_day.sql",
    "load_log_messages": "sources/loaded_log_messages.sql",
    "encode_log_messages": "sources/encoded_log_messages.sql",
    "erase_users": "plans/logs_without_erased_users.sql",
}


def sql_file(name: str) -> str:
    """Text of the reference SQL file for query ``name``."""
    rel = _FILES[name]
    return resources.files("loglens").joinpath(rel).read_text(encoding="utf-8")


def over_source(sql: str, table: str, source_sql: str) -> str:
    """``sql`` with every read of ``table`` replaced by ``source_sql``."""
    return sql.replace(f"FROM {table}", f"FROM ({source_sql}) AS {table}")


def nested_report_sql(daily_sql: str, logs_sql: str | None = None) -> str:
    """The nested report: total users of ``logs_sql`` (or log_records) and the rows of ``daily_sql``."""
    total = "SELECT count(DISTINCT user_id) FROM log_records"
    if logs_sql is not None:
        total = over_source(total, "log_records", logs_sql)
    return (
        f"SELECT CAST(({total}) AS BIGINT) AS total_users, "
        "coalesce((SELECT list(struct_pack(date := date, "
        "average_session_duration := average_session_duration, "
        "active_user_count := active_user_count, new_user_count := new_user_count) "
        f"ORDER BY date DESC) FROM ({daily_sql}) AS d), []) AS daily_stats"
    )


def reference_sql(name: str) -> str:
    """Reference SQL of query ``name``."""
    if name in _FILES:
        return sql_file(name)
    if name == "daily_arrival_delay":
        delays = resources.files("loglens").joinpath("sources/daily_arrival_delay.sql").read_text(encoding="utf-8")
        return over_source(delays, "accepted_messages", sql_file("parse_log_messages"))
    if name == "daily_stats_between":
        return f"SELECT * FROM ({sql_file('daily_stats')}) AS d WHERE date BETWEEN DATE '2025-03-10' AND DATE '2025-04-06'"
    if name == "unusual_days":
        days = resources.files("loglens").joinpath("operators/unusual_days.sql").read_text(encoding="utf-8")
        return over_source(days, "daily_stats", sql_file("daily_stats"))
    if name == "app_events_daily_stats":
        return over_source(sql_file("daily_stats"), "log_records", sql_file("add_session_markers"))
    if name == "analytics_report":
        return nested_report_sql(sql_file("daily_stats"))
    if name == "analytics_report_positional":
        return nested_report_sql(sql_file("daily_stats_positional"))
    if name == "report_json":
        return f"SELECT CAST(to_json(r) AS VARCHAR) AS report FROM ({reference_sql('analytics_report')}) AS r"
    if name == "report_json_positional":
        return (
            "SELECT CAST(to_json(r) AS VARCHAR) AS report "
            f"FROM ({reference_sql('analytics_report_positional')}) AS r"
        )
    if name == "log_messages_report":
        logs = sql_file("load_log_messages")
        return nested_report_sql(over_source(sql_file("daily_stats"), "log_records", logs), logs)
    raise KeyError(name)


NAMES = sorted(
    list(_FILES)
    + [
        "app_events_daily_stats",
        "daily_arrival_delay",
        "daily_stats_between",
        "unusual_days",
        "analytics_report",
        "analytics_report_positional",
        "report_json",
        "report_json_positional",
        "log_messages_report",
    ]
)
