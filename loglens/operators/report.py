"""The analytics report: total users and the list of daily statistics."""

from pyspark.sql import DataFrame, functions as F

from loglens.operators.daily import daily_stats, daily_stats_positional
from loglens.operators.users import total_users
from loglens.schema import DAILY_STATS_COLUMNS


def nest_report(total: DataFrame, daily: DataFrame) -> DataFrame:
    """One row ``total_users, daily_stats`` from a one-row total and a
    one-row-per-day table.

    The daily list is built by a global aggregate over one row per day, so
    its size is bounded by the number of days, not by the log.  Elements
    are sorted newest first by sorting structs led by ``date``.  An empty
    input gives an empty list.
    """
    days = daily.select(F.struct(*DAILY_STATS_COLUMNS).alias("_day")).agg(
        F.sort_array(F.collect_list("_day"), asc=False).alias("daily_stats")
    )
    # Both sides are global aggregates, exactly one row each, so the join is
    # one broadcast row against one row.
    key = F.lit(0).alias("_one")
    joined = total.select(key, "total_users").join(F.broadcast(days.select(key, "daily_stats")), "_one")
    return joined.select(
        F.coalesce(F.col("total_users"), F.lit(0)).cast("long").alias("total_users"),
        F.coalesce(F.col("daily_stats"), F.array()).alias("daily_stats"),
    )


def analytics_report(logs: DataFrame, align: str = "date") -> DataFrame:
    """The nested report.  ``align="date"`` pairs each day with its own
    metrics; ``align="position"`` pairs the three daily lists by rank, the
    compatibility form of the report.

    Both parts are computed from the same DataFrame, whose file list is
    fixed when it is read, so they describe one state of the table.
    """
    if align == "date":
        daily = daily_stats(logs)
    elif align == "position":
        daily = daily_stats_positional(logs)
    else:
        raise ValueError(f"align must be 'date' or 'position', not {align!r}")
    return nest_report(total_users(logs), daily)


def report_json(report: DataFrame) -> DataFrame:
    """The report as one compact JSON document, column ``report``.

    Keys keep their order; dates are ISO text and counts JSON integers.
    """
    return report.select(F.to_json(F.struct("total_users", "daily_stats")).alias("report"))


def write_report_json(report: DataFrame, path: str) -> None:
    """Write the JSON document as one text file.

    The report is a single row, so one partition holds it whole.
    """
    report_json(report).coalesce(1).write.mode("overwrite").text(path)
