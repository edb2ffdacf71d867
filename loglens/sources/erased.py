"""Users who were erased from a log table, noted in it as hashes, so that no load brings them back."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loglens.plans.workspace import small_side

#: Folder of the erased ids in a log table.  Readers of the table skip names with an underscore.
ERASED = "_erased_users"


def user_key(user_id: Column) -> Column:
    """Hash of a user id without regard to letter case and outer spaces."""
    return F.sha2(F.lower(F.trim(user_id)), 256)


def note_erased_users(spark: SparkSession, log_table: str, user_ids: list[str]) -> None:
    """Keep the rows of ``user_ids`` out of every later load of ``log_table``."""
    ids = spark.createDataFrame([(user_id,) for user_id in user_ids], "user_id string")
    ids.select(user_key(F.col("user_id")).alias("user_key")).coalesce(1).write.mode("append").parquet(f"{log_table}/{ERASED}")


def without_erased_users(rows: DataFrame, log_table: str) -> DataFrame:
    """``rows`` without those of users who were erased from ``log_table``."""
    try:
        erased = rows.sparkSession.read.schema("user_key string").parquet(f"{log_table}/{ERASED}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    return rows.join(small_side(erased.distinct()), user_key(F.col("user_id")) == F.col("user_key"), "left_anti")
