"""Scans of the log table and other Parquet tables.

Every read names its schema, so nothing is inferred and a scan of a
partitioned table keeps ``date`` as a partition column that filters prune.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from loglens.functions.columns import utc_date
from loglens.schema import LOG_COLUMNS, LOG_SCHEMA, LOG_TABLE_SCHEMA
from loglens.sources.erased import without_erased_users


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def scan_logs(spark: SparkSession, path: str, partitioned: bool = False) -> DataFrame:
    """Read the whole log table at ``path``.

    An unpartitioned table has the nine record columns; a table written by
    :func:`write_log_table` also has the ``date`` partition column.  The file
    list is fixed when the DataFrame is created, so every metric computed
    from the returned DataFrame describes one state of the table.
    """
    schema = LOG_TABLE_SCHEMA if partitioned else LOG_SCHEMA
    df = spark.read.schema(schema).parquet(path)
    return df.select(*LOG_COLUMNS, *(["date"] if partitioned else []))


def with_event_date(logs: DataFrame) -> DataFrame:
    """Add ``date``, the UTC day of ``event_time`` (null when the time is null).

    A stored ``date`` partition column is left alone so that filters on it
    keep pruning partitions.
    """
    if "date" in logs.columns:
        return logs
    return logs.withColumn("date", utc_date("event_time"))


def write_log_table(logs: DataFrame, path: str, mode: str = "append") -> None:
    """Write records to the log table at ``path``, partitioned by UTC day.

    Rows are gathered by day before the write, so that a small day is one file
    and not one for each task; a large day is split among several tasks.
    Users who were erased from the table stay out.
    """
    dated = with_event_date(without_erased_users(logs, path)).select(*LOG_COLUMNS, "date")
    dated.hint("rebalance", "date").write.mode(mode).partitionBy("date").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_batch(rows: DataFrame, log_table: str, batch_id: int) -> None:
    """Idempotently add ``rows`` (log records) to the log table as load ``batch_id``.

    The table is partitioned by UTC day and load.  Running a load again replaces its rows.
    Users who were erased from the table stay out.
    """
    dated = with_event_date(without_erased_users(rows, log_table)).select(*LOG_COLUMNS, "date")
    loaded = dated.withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(loaded.hint("rebalance", "date"), log_table, "date", "batch_id")
