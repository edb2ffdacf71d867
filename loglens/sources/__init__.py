"""Reading and writing logs, raw messages and reports."""

from loglens.sources.messages import (
    decode_messages,
    encode_log_messages,
    load_log_messages,
    parse_log_messages,
    read_messages,
    rejected_log_messages,
    write_messages,
)
from loglens.sources.tables import read_table, scan_logs, with_event_date, write_log_table

__all__ = [
    "decode_messages",
    "encode_log_messages",
    "load_log_messages",
    "parse_log_messages",
    "read_messages",
    "read_table",
    "rejected_log_messages",
    "scan_logs",
    "with_event_date",
    "write_log_table",
    "write_messages",
]
