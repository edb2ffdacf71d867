"""Batch refresh of a stored daily statistics table with new messages."""

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.daily import daily_stats
from loglens.plans.incremental import read_daily_table, upsert_batch
from loglens.plans.workspace import stored
from loglens.schema import DAILY_STATS_SCHEMA
from loglens.sources.messages import accepted_messages, decode_messages, rejected_messages


def refresh_daily_stats(
    spark: SparkSession,
    new_messages: DataFrame,
    load_id: int,
    log_table: str,
    stats_table: str,
    quarantine: str,
) -> DataFrame:
    """Merge newly arrived messages into the stored daily statistics.

    Accepted rows are appended to the log table as load ``load_id``,
    rejected ones written to ``quarantine/load_id=<id>``; every day that got
    a new row is recomputed from its stored sessions and overwritten in
    ``stats_table``, other days are left untouched.  Running the same load
    again gives the same tables.  Returns the stored table afterwards.
    """
    decoded = stored(decode_messages(new_messages), "decoded-messages")
    rejected_messages(decoded).write.mode("overwrite").parquet(f"{quarantine}/load_id={load_id}")
    upsert_batch(spark, accepted_messages(decoded), load_id, log_table, [(daily_stats, stats_table)])
    return read_daily_table(spark, stats_table, DAILY_STATS_SCHEMA)
