"""Daily tables kept current from a stream, late rows included.

``start_daily_tables`` runs each micro-batch through
:func:`loglens.plans.incremental.upsert_batch`: the batch is appended to a
log table partitioned by day and batch, and every derived table is
recomputed for the days the batch touched, from stored sessions.  The batch id is the load id,
so a micro-batch replayed after a failure overwrites its own output.

``start_live_daily_stats`` does the same for raw messages, sending
rejects to a quarantine first.

Distinct counts that need no per-day recompute use Spark's own state
instead: ``start_distinct_users`` and ``start_daily_distinct_users`` keep the
set of (day,) user keys in the checkpointed state store and write the
current counts after every batch; ``read_current`` reads them.  For very large key sets configure the
RocksDB state store provider.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.columns import is_signup, utc_date
from loglens.operators.daily import daily_stats
from loglens.plans.incremental import DerivedTable, upsert_batch
from loglens.plans.workspace import new_workspace
from loglens.schema import LOG_COLUMNS
from loglens.sources.messages import accepted_messages, decode_messages, rejected_messages
from loglens.sources.tables import with_event_date


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_daily_tables(
    logs: DataFrame,
    log_table: str,
    derived: list[DerivedTable],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``derived`` per-day tables current from a stream of log records."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, batch.select(*LOG_COLUMNS), batch_id, log_table, derived)

    writer = logs.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_live_daily_stats(
    messages: DataFrame,
    log_table: str,
    stats_table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode raw messages, quarantine rejects, append accepted rows to the
    log table and upsert the revised days of the daily statistics table."""

    decoded_path = new_workspace(messages.sparkSession, "decoded-messages")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Decoded once into files, which the next batch replaces.
        spark, decoded = batch.sparkSession, decode_messages(batch)
        decoded.write.mode("overwrite").parquet(decoded_path)
        decoded = spark.read.schema(decoded.schema).parquet(decoded_path)
        rejected_messages(decoded).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        accepted = accepted_messages(decoded).select(*LOG_COLUMNS)
        upsert_batch(spark, accepted, batch_id, log_table, [(daily_stats, stats_table)])

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _write_current(path: str):
    """Write each batch's whole result in the place of the one before last.

    The last result stays readable meanwhile.  Each is one small file, which shows up whole.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        result = batch.repartition(1).withColumn("written", F.current_timestamp())
        result.write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")

    return each_batch


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete result in ``path``, with the columns of ``schema``; empty before the first batch."""
    try:
        results = spark.read.schema(T.StructType([*schema, T.StructField("written", T.TimestampType())])).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = results.agg(F.max("written").alias("written"))  # one row
    return results.join(F.broadcast(newest), "written").select(*schema.names)


def _distinct(rows: DataFrame, *keys: str) -> DataFrame:
    """Distinct ``keys``, in two steps: first within 16 hashed parts of each key.

    A stream has no map-side step here, so all rows of a very active user would
    go to one task; this way only what is left of its parts does.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(16)).alias("_part")
    return rows.select(*keys, part).dropDuplicates([*keys, "_part"]).select(*keys).dropDuplicates(list(keys))


def start_distinct_users(logs: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """All-time distinct non-null users, written to ``out`` after every batch."""
    users = _distinct(logs.where(F.col("user_id").isNotNull()), "user_id")
    total = users.groupBy().agg(F.count(F.lit(1)).alias("total_users"))
    writer = (
        total.writeStream.outputMode("complete")
        .foreachBatch(_write_current(out))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def start_rejected_counts(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rejected deliveries per UTC day of publish time and reason, written to ``out`` after every batch.

    There is no watermark: a late delivery still counts for its day.  The state
    has one row per day and reason.
    """
    counts = (
        rejected_messages(decode_messages(messages))
        .groupBy(utc_date("publish_time").alias("date"), "reason")
        .agg(F.count(F.lit(1)).alias("rejected_messages"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_current(out))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def start_daily_distinct_users(
    logs: DataFrame,
    out: str,
    checkpoint: str,
    name: str = "distinct_users",
    signups_only: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Distinct users per UTC day (optionally sign-up rows only), written
    to ``out`` after every batch.  A day whose rows have no user counts 0."""
    rows = with_event_date(logs).where(F.col("date").isNotNull())
    if signups_only:
        rows = rows.where(is_signup("event_name"))
    pairs = _distinct(rows, "date", "user_id")
    counts = pairs.groupBy("date").agg(F.count("user_id").alias(name))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_current(out))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()
