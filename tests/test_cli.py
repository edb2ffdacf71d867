"""The command-line runner lists jobs and runs one over a folder of tables."""

import os

from loglens.__main__ import available_jobs, main


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "daily_stats " in out and "ingest_logs " in out


def test_run_writes_output(spark, tables_dir, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_stats", os.path.join(os.path.dirname(tables_dir), "sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["date", "average_session_duration", "active_user_count", "new_user_count"]
    assert written.count() > 0
    assert set(available_jobs()) >= {"daily_stats", "report_json", "live_daily_stats"}
