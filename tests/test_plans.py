"""Plan shape: one scan for the daily report, pruned columns, pushed
filters, partition pruning on the stored day and no Python in the plans."""

import datetime as dt
import os
import tempfile

from loglens.operators.daily import daily_stats, daily_stats_between, daily_stats_positional, daily_stats_without_markers
from loglens.operators.users import signup_events
from loglens.plans.batch import app_events, log_records
from loglens.sources.messages import parse_log_messages, read_messages
from loglens.sources.tables import scan_logs, write_log_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_stats_reads_the_log_once(spark, tables_dir):
    text = plan(daily_stats(log_records(spark, tables_dir)))
    assert text.count("FileScan parquet") == 1
    assert "Python" not in text and "ArrowEval" not in text
    # Only the five columns the report needs are read.
    assert "ReadSchema: struct<type:string,session_id:string,event_name:string,event_time:timestamp,user_id:string>" in text


def test_rank_paired_report_reads_the_log_once(spark, tables_dir):
    assert plan(daily_stats_positional(log_records(spark, tables_dir))).count("FileScan parquet") == 1


def test_added_markers_carry_only_what_the_report_needs(spark, tables_dir):
    text = plan(daily_stats_without_markers(app_events(spark, tables_dir)))
    assert "page" not in text and "city" not in text


def test_signup_filter_reaches_the_scan(spark, tables_dir):
    text = plan(signup_events(log_records(spark, tables_dir)))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,sign_up)]" in text


def test_decoding_parses_each_payload_once_in_the_jvm(spark, tables_dir):
    text = plan(parse_log_messages(read_messages(spark, os.path.join(tables_dir, "log_messages.parquet"))))
    # One parse for every payload, in its own projection; the other five calls
    # sit in CASE branches that only payloads reach whose parse failed or whose
    # text fields may hold a fraction.
    assert text.count("from_json(") == 6
    assert text.count(") AS _parsed") == 1
    assert " Filter " not in text
    assert "Python" not in text


def test_filter_on_stored_day_prunes_partitions(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="loglens-plan-")
    write_log_table(log_records(spark, tables_dir), f"{folder}/logs")
    logs = scan_logs(spark, f"{folder}/logs", partitioned=True).where("date = DATE'2025-03-10'")
    text = plan(logs)
    assert "PartitionFilters: [isnotnull(date" in text
    assert logs.count() > 0
    assert {r.date for r in logs.select("date").distinct().collect()} == {dt.date(2025, 3, 10)}


def test_report_of_a_range_reads_only_its_days(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="loglens-plan-")
    write_log_table(log_records(spark, tables_dir), f"{folder}/logs")
    logs = scan_logs(spark, f"{folder}/logs", partitioned=True)
    week = daily_stats_between(logs, dt.date(2025, 3, 10), dt.date(2025, 3, 16))
    filters = plan(week).split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2025-03-10" in filters and "<= 2025-03-16" in filters
    assert [r.date.day for r in week.collect()] == [16, 15, 14, 13, 12, 11, 10]
    assert daily_stats_between(logs, dt.date(2025, 3, 16), dt.date(2025, 3, 10)).count() == 0
