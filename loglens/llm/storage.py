"""The table of documents, and the helpers for stored tables that its operators share."""

from pyspark.sql import DataFrame, SparkSession

from loglens.plans.workspace import BROADCAST_ROWS, small_side, stored

__all__ = ["BROADCAST_ROWS", "documents", "small_side", "stored"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
