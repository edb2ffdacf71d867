"""JSON messages landing as text files, one per line, in three runs that
share one checkpoint: a first wave, a message nearly three days late, and
a restart with nothing new."""

import datetime as dt
import os
import tempfile

from loglens.operators.users import daily_active_users
from loglens.schema import LOG_TABLE_SCHEMA
from loglens.streaming.ingest import start_ingest
from loglens.streaming.sources import read_text_messages

# Made-up messages for the test.
WAVES = [
    ['{"type":"event","event_time":1709287200,"user_id":"u1"}', '{"type":"event","event_time":1709535600,"user_id":"u2"}'],
    ['{"type":"event","event_time":1709287300,"user_id":"u9"}'],
    [],
]
EXPECTED = [
    (2, {dt.date(2024, 3, 4): 1, dt.date(2024, 3, 1): 1}),
    (3, {dt.date(2024, 3, 4): 1, dt.date(2024, 3, 1): 2}),
    (3, {dt.date(2024, 3, 4): 1, dt.date(2024, 3, 1): 2}),
]


def test_late_message_revises_its_day_and_restart_adds_nothing(spark):
    work = tempfile.mkdtemp(prefix="loglens-waves-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for i, (lines, (rows, active)) in enumerate(zip(WAVES, EXPECTED)):
        if lines:
            with open(os.path.join(landing, f"wave-{i}.json"), "w", encoding="utf-8") as f:
                f.write("\n".join(lines) + "\n")
        query = start_ingest(read_text_messages(spark, landing), f"{work}/logs", f"{work}/ck")
        query.awaitTermination()
        logs = spark.read.schema(LOG_TABLE_SCHEMA).parquet(f"{work}/logs")
        assert logs.count() == rows
        assert {r.date: r.distinct_users for r in daily_active_users(logs).collect()} == active
