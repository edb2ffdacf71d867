"""Streaming sources of raw messages and log records.

Any folder of Parquet files with the message or record schema can feed a
stream; new files are picked up as they land.  A table stored as one file
or as a folder of files streams through :func:`table_source`.  A Kafka topic
gives the same ``value`` column after a cast, see
:func:`read_text_messages`.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.schema import LOG_SCHEMA, MESSAGE_SCHEMA


def table_source(spark: SparkSession, path: str) -> str:
    """``path`` of a Parquet table in a form that a stream reads.

    A stream takes a folder, or a pattern that matches files or folders, but
    not the plain path of a single file; a pattern that matches only this path
    covers both.  Fails if there is no such table, where a stream would wait.
    """
    spark.read.schema("_none int").parquet(path)
    return f"{path[:-1]}[{path[-1]}]"


def _reader(spark: SparkSession, schema, max_files: int | None, max_bytes: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader


def read_message_stream(
    spark: SparkSession, folder: str, max_files: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Stream of ``message_id, publish_time, payload`` rows.

    A backlog is read in batches of at most so many files, or about so many bytes;
    only one of the two can be given.
    """
    return _reader(spark, MESSAGE_SCHEMA, max_files, max_bytes).parquet(folder)


def read_log_stream(
    spark: SparkSession, folder: str, max_files: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Stream of log records with the fixed record schema, in batches as for messages."""
    return _reader(spark, LOG_SCHEMA, max_files, max_bytes).parquet(folder)


def read_text_messages(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream of JSON messages stored one per line in text files.

    Columns ``message_id`` (the file and a hash of the line, so equal lines
    of one file share an id, as copies of one message do), ``publish_time``
    (the file's modification time) and ``payload``.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.text(folder)
    return lines.select(
        F.concat_ws(":", F.col("_metadata.file_path"), F.hex(F.xxhash64("value"))).alias("message_id"),
        F.col("_metadata.file_modification_time").alias("publish_time"),
        F.col("value").alias("payload"),
    )
