"""Sessions that started but did not end in time, kept current from the live log.

Streaming state holds each session's earliest start and earliest end.  Whenever one
of them changes, the session is written anew, so an end that arrives late withdraws
its session.  Whether the time to end has passed is decided when the report is read:
a session shows up at that very moment, also if no new row has arrived since.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.columns import is_marker
from loglens.schema import SESSION_END, SESSION_START

_SCHEMA = "user_id string, session_id string, start_time timestamp, end_time timestamp"


def start_session_watch(logs: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the bounds of all sessions of a stream of log records in ``out``.

    A session is the marker rows with a time that share user and session id, where
    null is a value of its own; days don't split it.  There is no watermark: an end
    counts however late it arrives, so state grows with the sessions (use the RocksDB
    state store provider for many).  A batch repeated after a failure replaces its own rows.
    """
    time = F.col("event_time")
    bounds = (
        logs.where(is_marker("type") & time.isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            F.min(F.when(F.col("type") == SESSION_START, time)).alias("start_time"),
            F.min(F.when(F.col("type") == SESSION_END, time)).alias("end_time"),
        )
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = bounds.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def unfinished_sessions(spark: SparkSession, out: str, hours: int = 4, as_of: dt.datetime | None = None) -> DataFrame:
    """``user_id, session_id, start_time`` of sessions without an end up to ``hours`` after their start.

    An end before the start counts as an end.  With ``as_of``, only sessions whose time was up
    by then are listed, else all.  ``out`` is what :func:`start_session_watch` keeps.
    """
    # Both only ever get earlier, so the least of all versions of a session is its last.
    latest = (
        spark.read.schema(_SCHEMA)
        .parquet(out)
        .groupBy("user_id", "session_id")
        .agg(F.min("start_time").alias("start_time"), F.min("end_time").alias("end_time"))
    )
    due = F.col("start_time") + F.expr(f"INTERVAL {int(hours)} HOURS")
    late = F.col("start_time").isNotNull() & (F.col("end_time").isNull() | (F.col("end_time") > due))
    if as_of is not None:
        late = late & (due <= F.lit(as_of))
    return latest.where(late).drop("end_time")
