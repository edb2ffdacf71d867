"""Raw topic messages: decode, reject, load and encode.

``log_messages`` rows are ``message_id, publish_time, payload``.  Decoding
is a projection (no shuffle); every row is either accepted or rejected with
exactly one reason, so loaded plus rejected always equals the input.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loglens.functions.columns import floor_div, utc_date
from loglens.functions.json_codec import encode_record, number_texts, parse_payload, record_fields, rejection_reason
from loglens.schema import LOG_COLUMNS, MESSAGE_SCHEMA
from loglens.sources.tables import append_batch, with_event_date

_PARSED, _NUMBERS = "_parsed", "_numbers"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw messages with the fixed message schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages plus their decoded record and rejection reason.

    Columns: message_id, publish_time, payload, the nine record fields
    (null when rejected) and ``reason`` (null when accepted).  Parsing,
    judging and projecting are three stacked projections, so each payload
    is parsed once and every field reads the parsed struct.
    """
    parsed = messages.select("message_id", "publish_time", "payload", parse_payload("payload").alias(_PARSED))
    judged = parsed.select(
        "*", rejection_reason("payload", _PARSED).alias("reason"), number_texts("payload", _PARSED).alias(_NUMBERS)
    )
    return judged.select(
        "message_id", "publish_time", "payload", *record_fields(_PARSED, _NUMBERS, "reason"), "reason"
    )


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` (over its columns) is true.

    A plain ``where`` on a decoded column is pushed below the projection
    that parses the payload, which then parses it again inside the
    predicate.  Selecting rows through a generator keeps the predicate on
    the computed columns, so every payload is parsed exactly once.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", keep.alias("_keep")).drop("_keep")


def accepted_messages(decoded: DataFrame) -> DataFrame:
    """Accepted rows of :func:`decode_messages`."""
    return rows_where(decoded, F.col("reason").isNull())


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Rejected rows of :func:`decode_messages` as quarantine rows."""
    return rows_where(decoded, F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "payload", "reason"
    )


def parse_log_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed records, beside their message id and publish time.

    Redelivered messages give repeated rows; nothing is deduplicated.
    """
    return accepted_messages(decode_messages(messages)).select("message_id", "publish_time", *LOG_COLUMNS)


def rejected_log_messages(messages: DataFrame) -> DataFrame:
    """Every message that cannot be loaded, unchanged, with the reason."""
    return rejected_messages(decode_messages(messages))


def rejected_messages_by_day(messages: DataFrame) -> DataFrame:
    """``date, reason, rejected``: rejected deliveries per UTC day of
    publish time and reason, newest day first.

    A small table to watch decode failures over time; counting is a
    grouped aggregate, so the rows themselves never leave the executors.
    """
    return (
        rejected_log_messages(messages)
        .groupBy(utc_date("publish_time").alias("date"), "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
        .orderBy(F.col("date").desc(), "reason")
    )


def daily_arrival_delay(messages: DataFrame) -> DataFrame:
    """``date, messages, late_messages, p99_delay_seconds, last_publish_time`` per event day.

    Shows when a day's statistics can be taken as final.  Redelivered messages
    count once.  Late messages were published on a later day; 99 % of a day's messages
    had at most the given delay, which is negative for fast client clocks.
    The percentile is exact: messages are counted by day and delay, and the
    counts added up.
    """
    delay = floor_div(F.unix_micros("publish_time") - F.unix_micros("event_time"), F.lit(1_000_000))
    counts = (
        parse_log_messages(messages)
        .select("message_id", "publish_time", "event_time")
        .distinct()
        .groupBy(utc_date("event_time").alias("date"), delay.alias("delay"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(utc_date("publish_time") > utc_date("event_time")).alias("late"),
            F.max("publish_time").alias("last"),
        )
    )
    day = Window.partitionBy("date")
    up_to = F.sum("messages").over(day.orderBy("delay"))
    enough = 100 * up_to >= 99 * F.sum("messages").over(day)
    return (
        counts.withColumn("enough", enough)
        .groupBy("date")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("late").alias("late_messages"),
            F.min(F.when(F.col("enough"), F.col("delay"))).alias("p99_delay_seconds"),
            F.max("last").alias("last_publish_time"),
        )
    )


def accepted_records(decoded: DataFrame) -> DataFrame:
    """Accepted rows of :func:`decode_messages` as log-table rows with ``date``."""
    return with_event_date(accepted_messages(decoded).select(*LOG_COLUMNS))


def load_log_messages(messages: DataFrame, log_table: str, quarantine: str, load_id: int) -> None:
    """Batch-load messages: accepted rows go to the log table, partitioned by
    day and load, rejected ones with their reason to ``quarantine/load_id=<id>``.

    Each load of a table has its own number.  A load that failed is run again under
    the same number, which replaces what it left, so nothing is loaded twice.

    Each output is a pass of its own over the input.  Keeping the decoded rows
    between the two would need room for the whole input on the executors and
    takes as long.
    """
    decoded = decode_messages(messages)
    append_batch(accepted_records(decoded), log_table, load_id)
    rejected_messages(decoded).write.mode("overwrite").parquet(f"{quarantine}/load_id={load_id}")


def encode_log_messages(logs: DataFrame) -> DataFrame:
    """Serialise each log record as one compact JSON message, ``payload``."""
    return logs.select(encode_record().alias("payload"))


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages as text files, one JSON message per line."""
    messages.select(F.col("payload").alias("value")).write.mode("append").text(path)
