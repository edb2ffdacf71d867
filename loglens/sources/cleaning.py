"""A clean log table from an unvalidated one: one spelling, no repeats, nothing lost unseen."""

from pyspark.sql import Column, DataFrame, functions as F

from loglens.schema import LOG_COLUMNS, SESSION_END, SESSION_START, SIGN_UP
from loglens.sources.messages import rows_where
from loglens.sources.tables import with_event_date, write_log_table

_TYPES = ["event", SESSION_START, SESSION_END]


def cleaned(name: str) -> Column:
    """Column ``name`` of a log record in its one spelling; empty text is null."""
    if name == "event_time":
        return F.col(name)
    text = F.trim(name)
    if name in ("user_id", "session_id", "type", "event_name"):
        text = F.lower(text)
    if name == "country":
        text = F.upper(text)
    if name in ("type", "event_name"):
        text = F.replace(text, F.lit("-"), F.lit("_"))
    if name == "event_name":
        text = F.when(text == "signup", F.lit(SIGN_UP)).otherwise(text)
    return F.nullif(text, F.lit(""))


def clean_log_table(logs: DataFrame, log_table: str, quarantine: str) -> None:
    """Write the clean rows of ``logs`` to ``log_table``, by day, and set the others aside.

    A row is set aside, as it was and with the reason, if after cleaning it has no
    ``event_time``, no ``user_id`` or an unknown ``type``.  Rows that cleaning makes
    equal become one.  Cleaning a clean table changes nothing.
    """
    clean = F.struct(*[cleaned(name).alias(name) for name in LOG_COLUMNS])
    reason = (
        F.when(F.col("clean.event_time").isNull(), F.lit("missing_event_time"))
        .when(F.col("clean.user_id").isNull(), F.lit("missing_user_id"))
        .when(~F.coalesce(F.col("clean.type").isin(_TYPES), F.lit(False)), F.lit("unknown_type"))
    )
    judged = logs.select(*LOG_COLUMNS, clean.alias("clean")).withColumn("reason", reason)
    write_log_table(with_event_date(rows_where(judged, F.col("reason").isNull()).select("clean.*").distinct()), log_table)
    rows_where(judged, F.col("reason").isNotNull()).drop("clean").write.mode("append").parquet(quarantine)
