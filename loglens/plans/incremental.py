"""Incremental maintenance of per-day tables from a growing log table.

Late rows always count, so a day's metrics can change whenever a row for
that day arrives, however late.  Each load (a stream micro-batch or a batch
refresh) therefore:

1. appends its rows to the log table, partitioned by ``date`` and then by
   ``batch_id``, overwriting only its own ``(date, batch_id)`` partitions,
   so running the same load twice (a replayed micro-batch after a failure)
   leaves the table as if it ran once;
2. stores its sessions beside them in the same way: one row per day, user and
   session with the earliest start, the latest end and whether there was a sign-up;
3. recomputes the derived tables only for the days the load touched, from the
   sessions of all loads of these days, and overwrites only those partitions.

Rows of earlier loads are never read again, and neither are days without new rows.
Results depend only on what was loaded, never on batch boundaries or restarts.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from loglens.functions.columns import is_signup
from loglens.plans.erasure import SESSIONS
from loglens.schema import SESSION_END, SESSION_START, SIGN_UP
from loglens.sources.erased import without_erased_users
from loglens.sources.tables import append_batch, overwrite_partitions, with_event_date

SESSION_SCHEMA = "user_id string, session_id string, start_time timestamp, end_time timestamp, signed_up boolean, date date, batch_id long"

# A derived per-day table: an operator over log rows whose result has a
# ``date`` column, and the folder it is stored in (partitioned by date).  The
# operator may depend on users, session markers and sign-ups, nothing else.
DerivedTable = tuple[Callable[[DataFrame], DataFrame], str]


def summarize_sessions(logs: DataFrame) -> DataFrame:
    """``date, user_id, session_id, start_time, end_time, signed_up`` of the rows that have a day.

    A session without markers has no times.  All of it is least, greatest or any,
    so the summaries of two loads, or of one load twice, merge into that of both.
    """
    time, kind = F.col("event_time"), F.col("type")
    return (
        with_event_date(logs)
        .where(F.col("date").isNotNull())
        .groupBy("date", "user_id", "session_id")
        .agg(
            F.min(F.when(kind == SESSION_START, time)).alias("start_time"),
            F.max(F.when(kind == SESSION_END, time)).alias("end_time"),
            F.bool_or(F.coalesce(is_signup("event_name"), F.lit(False))).alias("signed_up"),
        )
    )


def logs_of_sessions(sessions: DataFrame) -> DataFrame:
    """The fewest log rows with the users, session lengths and sign-ups of ``sessions``."""
    midnight = F.timestamp_seconds(F.unix_date("date").cast("long") * 86_400)

    def row(kind: str, time: Column, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("type"), name.alias("event_name"), time.alias("event_time"))

    none = F.lit(None).cast("string")
    rows = F.array(
        F.when(F.col("start_time").isNotNull(), row(SESSION_START, F.col("start_time"), none)),
        F.when(F.col("end_time").isNotNull(), row(SESSION_END, F.col("end_time"), none)),
        row("event", midnight, F.when(F.col("signed_up"), F.lit(SIGN_UP))),
    )
    return sessions.select("date", "user_id", "session_id", F.inline(F.array_compact(rows)))


def append_sessions(rows: DataFrame, log_table: str, batch_id: int) -> None:
    """Idempotently store the sessions of load ``batch_id`` beside the log table's rows."""
    sessions = summarize_sessions(without_erased_users(rows, log_table)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(sessions.hint("rebalance", "date"), f"{log_table}/{SESSIONS}", "date", "batch_id")


def read_sessions(spark: SparkSession, log_table: str, days: list) -> DataFrame:
    """The stored sessions of the given days; one that several loads touched has a row for each.

    Only the folders of these days are listed, however many others there are.
    """
    path = f"{log_table}/{SESSIONS}"
    return spark.read.schema(SESSION_SCHEMA).option("basePath", path).parquet(*[f"{path}/date={day}" for day in days])


def touched_days(rows: DataFrame) -> list:
    """The distinct UTC days of a load's rows.

    One value per calendar day present in the load, so the list is bounded
    by the span of days, not by the number of rows.
    """
    days = with_event_date(rows).where(F.col("date").isNotNull()).select("date").distinct()
    return [r["date"] for r in days.collect()]


def refresh_days(spark: SparkSession, log_table: str, days: list, derived: list[DerivedTable]) -> None:
    """Recompute each derived table for ``days`` and overwrite those partitions."""
    if not days:
        return
    logs = logs_of_sessions(read_sessions(spark, log_table, days))
    for operator, path in derived:
        result = operator(logs)
        cols = [c for c in result.columns if c != "date"]
        overwrite_partitions(result.select(*cols, "date"), path, "date")


def upsert_batch(
    spark: SparkSession,
    rows: DataFrame,
    batch_id: int,
    log_table: str,
    derived: list[DerivedTable],
) -> None:
    """Append one load and bring every derived table up to date for its days.

    ``rows`` is read three times, each time with fewer columns, so it should come from files.
    """
    append_batch(rows, log_table, batch_id)
    days = touched_days(without_erased_users(rows, log_table))
    if days:
        append_sessions(rows, log_table, batch_id)
        refresh_days(spark, log_table, days, derived)


def read_daily_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A derived table, newest day first; empty when nothing was written yet."""
    cols = [f.name for f in schema.fields]
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:  # the folder does not exist before the first load
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.select(*cols).orderBy(F.col("date").desc())
