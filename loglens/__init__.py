"""loglens: application-log analytics on Spark.

Loads JSON log messages into a date-partitioned log table (batch or
Structured Streaming), quarantines messages that cannot be decoded, and
computes total users, daily active users, daily sign-ups and mean session
length as composable DataFrame operators that combine into one daily report.
"""

from loglens.schema import LOG_COLUMNS, LOG_SCHEMA, MESSAGE_SCHEMA

__all__ = ["LOG_COLUMNS", "LOG_SCHEMA", "MESSAGE_SCHEMA"]
