"""Mending quarantined messages whose fault is only in their wrapping or time format."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.functions.columns import utc_date
from loglens.functions.json_codec import (
    MALFORMED_JSON,
    TEXT_FIELDS,
    parse_as_text,
    parse_numbers_as_text,
    parse_payload,
    rejection_reason,
    text_field,
)
from loglens.plans.workspace import new_workspace
from loglens.schema import LOG_COLUMNS, MAX_EVENT_SECONDS, REJECT_SCHEMA
from loglens.sources.messages import rows_where
from loglens.sources.tables import append_batch

# A JSON number of zero or more, with "-0" and the like.
_NOT_NEGATIVE = r"^(-(?=[0.]+([eE]|$)))?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def mend_messages(rejected: DataFrame) -> DataFrame:
    """``rejected`` (message_id, publish_time, payload, reason) with mended record fields and ``date``.

    An array that holds one object and nothing else counts as that object.  An
    ``event_time`` may be a number in quotes and may have a fraction, which is
    dropped; above the greatest number of seconds it is taken as milliseconds.
    ``event_time`` is null for messages that stay rejected.
    """
    trimmed = F.btrim("payload", F.lit(" \t\n\r"))
    inner = F.when(trimmed.startswith("[") & trimmed.endswith("]"), trimmed.substr(F.lit(2), F.length(trimmed) - 2))
    unwrapped = rejected.withColumn("_object", F.coalesce(inner, "payload")).withColumn("_typed", parse_payload("_object"))
    parsed = unwrapped.select(
        *REJECT_SCHEMA.names,
        (rejection_reason("_object", "_typed").eqNullSafe(F.lit(MALFORMED_JSON))).alias("_broken"),
        parse_as_text("_object").alias("_text"),
        parse_numbers_as_text("_object").alias("_numbers"),
    )
    written = F.col("_numbers")["event_time"]
    # Digits beyond the eighteenth of a fraction would round it up.
    number = F.regexp_replace(written, r"(\.[0-9]{18})[0-9]+", "$1").try_cast("decimal(38,18)")
    whole = F.floor(F.when(~F.col("_broken") & written.rlike(_NOT_NEGATIVE), number))
    seconds = F.when(whole > MAX_EVENT_SECONDS, F.floor(whole / 1000)).otherwise(whole)
    timed = parsed.withColumn("_seconds", F.when(seconds <= MAX_EVENT_SECONDS, seconds.try_cast("long")))
    fields = {name: text_field(F.col("_text"), F.col("_numbers"), name) for name in TEXT_FIELDS}
    fields["event_time"] = F.timestamp_seconds("_seconds")
    mended = timed.select(*REJECT_SCHEMA.names, *[fields[name].alias(name) for name in LOG_COLUMNS])
    return mended.withColumn("date", utc_date("event_time"))


def recover_rejected_messages(spark: SparkSession, quarantine: str, log_table: str, load_id: int) -> DataFrame:
    """Load what can be mended from ``quarantine`` into ``log_table``; the rest stays in quarantine.

    ``quarantine`` is the folder of one load's rejected messages.  The log table is partitioned
    by day and load, and what is recovered becomes its load ``load_id``.

    Returns the recovered rows: message_id, publish_time, the record and its
    date.  They are no longer in quarantine, so a second run adds nothing.  A run
    that fails between the two tables is repeated under the same number, which
    replaces the rows it loaded.  Both parts are stored under the folder that the
    session names for checkpoints before either table changes; from there the rest
    can be restored if a run fails while it rewrites the quarantine.
    """
    mended = mend_messages(spark.read.schema(REJECT_SCHEMA).parquet(quarantine))
    staged = new_workspace(spark, "recovered-messages")
    recovered = rows_where(mended, F.col("event_time").isNotNull()).select("message_id", "publish_time", *LOG_COLUMNS, "date")
    recovered.write.parquet(f"{staged}/recovered")
    rows_where(mended, F.col("event_time").isNull()).select(*REJECT_SCHEMA.names).write.parquet(f"{staged}/rest")

    recovered = spark.read.schema(recovered.schema).parquet(f"{staged}/recovered")
    append_batch(recovered, log_table, load_id)
    spark.read.schema(REJECT_SCHEMA).parquet(f"{staged}/rest").write.mode("overwrite").parquet(quarantine)
    return recovered
