"""What came before: sessions from pauses, and the last step before a purchase.

Both look at a row's predecessor among the rows of one user or session.  Sorting
all of these in one task would fail for a user with a third of all rows.  So rows are
first compared within one hour, and only the ends of the hours, two rows each at most,
meet in a second step.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from loglens.functions.columns import floor_div
from loglens.schema import LOG_COLUMNS

_HOUR, _MINUTE = 3_600_000_000, 60_000_000


def _hour(time: str) -> Column:
    return floor_div(F.unix_micros(time), F.lit(_HOUR))


def sessions_by_inactivity(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """``user_id, session_start, session_end, events``: sessions without session ids.

    A user's session ends where the next row comes more than ``pause_minutes``
    later.  Rows equal in all record columns count once; rows without user or time
    don't count.
    """
    pause = F.lit(pause_minutes * _MINUTE)

    def begins(window) -> Column:
        """Whether a stretch begins a session: after a pause, or with nothing before it."""
        before = F.lag("last").over(window)
        return F.coalesce(F.unix_micros("first") - F.unix_micros(before) > pause, F.lit(True)).cast("int")

    def merged(stretches: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first")
        return (
            stretches.withColumn("begins", begins(window))
            .withColumn("number", F.sum("begins").over(window))
            .groupBy(*keys, "number")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
        )

    times = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select(*LOG_COLUMNS)
        .distinct()
        .groupBy("user_id", F.col("event_time").alias("first"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("user_id", "first", F.col("first").alias("last"), "events", _hour("first").alias("hour"))
    )
    return merged(merged(times, "user_id", "hour"), "user_id").select(
        "user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "events"
    )


def purchase_sources(logs: DataFrame) -> DataFrame:
    """What each session did last before each purchase, and on which page.

    Returns ``user_id, session_id, purchase_time, source_time, source_event,
    source_page``, with one row per session and time of a purchase.  Only ``event`` rows
    with a time count.  A session is a user and session id, where null is a value of
    its own.  The source is the latest row before the purchase; among rows of one time,
    the least event name, then the least page (nulls last).  It is null if there is none.
    """
    key = ["user_id", "session_id"]
    least = F.min(F.struct(F.col("event_name").isNull(), "event_name", F.col("page").isNull(), "page"))
    steps = (
        logs.where((F.col("type") == "event") & F.col("event_time").isNotNull())
        .groupBy(*key, "event_time")
        .agg(least.alias("least"), F.bool_or(F.coalesce(F.col("event_name") == "purchase", F.lit(False))).alias("bought"))
        .select(*key, "event_time", "bought", F.struct("event_time", "least.event_name", "least.page").alias("step"), _hour("event_time").alias("hour"))
    )
    same_hour = Window.partitionBy(*key, "hour").orderBy("event_time")
    before, after = F.lag("step").over(same_hour), F.lead("event_time").over(same_hour)
    marked = (
        steps.withColumns({"before": before, "after": after})
        .withColumn("at_end", F.col("before").isNull() | F.col("after").isNull())
        .where("bought or at_end")
    )
    # The first row of an hour follows the last row of an earlier one.
    ends = Window.partitionBy(*key, F.when(~F.col("at_end"), F.col("hour"))).orderBy("event_time")
    source = F.coalesce("before", F.lag("step").over(ends))
    return (
        marked.withColumn("source", source)
        .where("bought")
        .select(
            *key,
            F.col("event_time").alias("purchase_time"),
            F.col("source.event_time").alias("source_time"),
            F.col("source.event_name").alias("source_event"),
            F.col("source.page").alias("source_page"),
        )
    )
