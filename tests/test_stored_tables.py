"""Jobs on tables stored as one file or as a folder of files, and on tables that grow."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from loglens.operators.daily import daily_stats
from loglens.operators.sessions import session_durations
from loglens.plans import batch
from loglens.plans.incremental import upsert_batch
from loglens.plans.workspace import checkpoint_root
from loglens.streaming import jobs as streaming
from tests.compare import canonical, spark_rows

def rejected_by_day(spark, tables_dir):
    return batch.rejected_messages_by_day_job(spark, tables_dir).withColumnRenamed("rejected", "rejected_messages")


PAIRS = {
    streaming.ingest_logs_job: batch.load_log_messages_job,
    streaming.stream_rejected_messages_job: batch.rejected_log_messages_job,
    streaming.stream_rejected_messages_by_day_job: rejected_by_day,
    streaming.stream_total_users_job: batch.total_users_job,
    streaming.stream_daily_active_users_job: batch.daily_active_users_job,
    streaming.stream_daily_new_users_job: batch.daily_new_users_job,
    streaming.stream_session_durations_job: batch.session_durations_job,
    streaming.stream_daily_avg_session_duration_job: batch.daily_avg_session_duration_job,
    streaming.stream_daily_stats_job: batch.daily_stats_job,
}


def checkpoint_folder(spark):
    return checkpoint_root(spark).removeprefix("file:")


def copy_as_folder(source: str, target: str, files: int = 4) -> None:
    table = pq.read_table(source)
    os.makedirs(target)
    step = -(-table.num_rows // files)
    for i in range(files):
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"part-{i}.parquet"))


@pytest.fixture(scope="module")
def folders():
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = tempfile.mkdtemp(prefix="loglens-folders-")
    for name in ("log_records", "log_messages"):
        copy_as_folder(f"{small}/{name}.parquet", f"{target}/{name}.parquet")
    return {"file": small, "folder": target}


@pytest.mark.parametrize("stored", ["file", "folder"])
@pytest.mark.parametrize("stream", PAIRS, ids=lambda job: job.__name__)
def test_streams_read_the_whole_table(spark, folders, stream, stored):
    _, got = spark_rows(stream(spark, folders[stored]))
    _, want = spark_rows(PAIRS[stream](spark, folders[stored]))
    assert want and canonical(got) == canonical(want)


def test_live_daily_stats_equal_those_of_a_batch_load(spark, folders):
    _, got = spark_rows(streaming.live_daily_stats_job(spark, folders["folder"]))
    _, want = spark_rows(daily_stats(batch.load_log_messages_job(spark, folders["folder"])))
    assert want and canonical(got) == canonical(want)


def test_a_backlog_is_read_in_batches(spark, folders, monkeypatch):
    monkeypatch.setattr(streaming, "BATCH_BYTES", 1)
    before = set(os.listdir(checkpoint_folder(spark)))
    _, got = spark_rows(streaming.stream_daily_stats_job(spark, folders["folder"]))
    _, want = spark_rows(batch.daily_stats_job(spark, folders["folder"]))
    assert canonical(got) == canonical(want)
    (work,) = {f for f in os.listdir(checkpoint_folder(spark)) if f.startswith("stream-daily-stats")} - before
    loads = spark.read.parquet(f"{checkpoint_folder(spark)}/{work}/log_table").select("batch_id").distinct()
    assert loads.count() == 4


def test_a_load_reads_no_rows_of_earlier_loads(spark, folders):
    work = tempfile.mkdtemp(prefix="loglens-loads-")
    logs = batch.log_records(spark, folders["folder"])
    halves = [logs.where(F.abs(F.hash(*logs.columns)) % 2 == half) for half in (0, 1)]
    derived = [(daily_stats, f"{work}/stats"), (session_durations, f"{work}/sessions")]
    upsert_batch(spark, halves[0], 0, f"{work}/logs", derived)
    for folder, _, files in os.walk(f"{work}/logs"):
        if "/_sessions" not in folder and any(f.endswith(".parquet") for f in files):
            with open(f"{folder}/part-broken.parquet", "w") as f:
                f.write("broken for the test, so that any read of this folder fails")
    upsert_batch(spark, halves[1], 1, f"{work}/logs", derived)
    for operator, path in derived:
        want = operator(logs)
        assert canonical(spark.read.parquet(path).select(want.columns).collect()) == canonical(want.collect())
    with pytest.raises(Exception, match="part-broken"):
        spark.read.parquet(f"{work}/logs").collect()


def test_a_missing_table_fails(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streaming.stream_total_users_job(spark, tempfile.mkdtemp(prefix="loglens-none-"))


def test_a_second_run_sees_files_that_landed_since(spark, folders):
    target = tempfile.mkdtemp(prefix="loglens-growing-")
    copy_as_folder(f"{folders['file']}/log_messages.parquet", f"{target}/log_messages.parquet")
    before = batch.log_messages_report_job(spark, target).first()["total_users"]
    loaded = batch.load_log_messages_job(spark, target).count()
    # Made-up messages of users that the table does not have.
    new = pq.read_table(f"{folders['file']}/log_messages.parquet").slice(0, 5).to_pylist()
    for i, row in enumerate(new):
        row["payload"] = '{"event_time":1741000000,"user_id":"made-up-%d"}' % i
    schema = pq.read_schema(f"{folders['file']}/log_messages.parquet")
    pq.write_table(pa.Table.from_pylist(new, schema), f"{target}/log_messages.parquet/part-new.parquet")
    assert batch.log_messages_report_job(spark, target).first()["total_users"] == before + 5
    assert batch.load_log_messages_job(spark, target).count() == loaded + 5
