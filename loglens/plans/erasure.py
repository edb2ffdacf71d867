"""Erasing users from a stored log table, for good.

A table may be partitioned by day alone or by day and load, and may keep sessions
of its loads in a folder of its own.  The erased ids are noted in the table as
hashes, and every later load leaves their rows out, also when it repeats an old one.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.plans.workspace import new_workspace
from loglens.sources.erased import note_erased_users, user_key
from loglens.sources.tables import overwrite_partitions, scan_logs

#: Folder in a log table that holds the sessions of its loads.
SESSIONS = "_sessions"


def erase_users(spark: SparkSession, log_table: str, user_ids: list[str]) -> DataFrame:
    """Erase all rows of ``user_ids`` from ``log_table`` and return the table afterwards.

    Ids match without regard to letter case and outer spaces.  Only partitions with
    such rows are rewritten.  What remains of them is stored under the checkpoint
    folder first, since Spark can't replace files that it still reads.  After a
    failure, run it again: partitions that are done have nothing left to erase.
    Tables derived from the log hold counts only; they change when their days do.
    """
    if user_ids:
        note_erased_users(spark, log_table, user_ids)
        for path in (log_table, f"{log_table}/{SESSIONS}"):
            try:
                table = spark.read.parquet(path)
            except AnalysisException as err:  # no loads yet, or none that keep sessions
                if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise
                continue
            _erase(table, path, user_ids)
    return scan_logs(spark, log_table, partitioned=True)


def _erase(table: DataFrame, path: str, user_ids: list[str]) -> None:
    """Rewrite the partitions of ``table`` that hold rows of ``user_ids``."""
    spark = table.sparkSession
    partitions = [name for name in ("date", "batch_id") if name in table.columns]
    keys = [user_key(F.lit(user_id)) for user_id in user_ids]
    erased = F.coalesce(user_key(F.col("user_id")).isin(*keys), F.lit(False))
    # One row per partition that has rows to erase.
    counts = table.groupBy(*partitions).agg(F.count_if(erased).alias("erased"), F.count_if(~erased).alias("left")).where("erased > 0")
    touched = counts.collect()
    if any(row["left"] for row in touched):
        found = spark.createDataFrame([tuple(row)[: len(partitions)] for row in touched if row["left"]], table.select(*partitions).schema)
        same = [table[name].eqNullSafe(found[name]) for name in partitions]
        days = table["date"].isin([row["date"] for row in touched]) | table["date"].isNull()
        staged = new_workspace(spark, "erase-users")
        table.where(days & ~erased).join(F.broadcast(found), same, "left_semi").write.parquet(staged)
        rest = spark.read.schema(table.schema).parquet(staged)
        overwrite_partitions(rest.hint("rebalance", "date"), path, *partitions)
    empty = spark.createDataFrame([], table.drop(*partitions).schema)
    for row in touched:
        if not row["left"]:
            folders = [f"{name}={'__HIVE_DEFAULT_PARTITION__' if row[name] is None else row[name]}" for name in partitions]
            empty.write.mode("overwrite").parquet("/".join([path, *folders]))
