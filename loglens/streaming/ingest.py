"""Continuous load of the message stream into the log table.

Two streaming queries share one source: accepted rows are appended to the
log table partitioned by UTC day and micro-batch, rejected messages with their
reason to a quarantine.  Each query has its own checkpoint.  A micro-batch that
is repeated after a failure replaces its own partitions of the log table, and the
quarantine has the file sink's commit log, so a stop and restart neither loses nor
repeats a delivery.  No watermark, no deduplication: late and repeated messages
are kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglens.sources.messages import accepted_records, decode_messages, rejected_messages
from loglens.sources.tables import append_batch


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_ingest(messages: DataFrame, log_table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending accepted messages to the log table, by day and micro-batch.

    Rows are gathered by day, so late ones don't leave a file for each task.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(accepted_records(decode_messages(batch)), log_table, batch_id)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_quarantine(
    messages: DataFrame, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start writing rejected messages, unchanged, with their reason."""
    rejected = rejected_messages(decode_messages(messages))
    writer = (
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", quarantine)
    )
    return _trigger(writer, trigger).start()
