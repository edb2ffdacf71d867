"""Exact duplicates: frequent texts are settled map-side, only the rest is shuffled.

A text that makes up a large share of a corpus would send all its rows to one
task if rows were grouped by text.  So the Misra-Gries summary behind
``freqItems`` first names every digest that may be frequent.  What these few
share is then counted exactly, sent to all tasks, and joined without moving a
row.  No digest left over is frequent enough to fill a task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Share of all rows from which a digest counts as frequent; at most 2 / SUPPORT candidates are named.
SUPPORT = 1e-3


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Which documents repeat another's text, up to white space.

    Takes ``docs`` (doc_id, text; other columns are ignored) and returns one row
    per row: doc_id, keep_id (the least doc_id among equal texts), group_size,
    kept (whether this row stays) and text_sha256 (of the normalised text).
    Null and empty texts are equal.  Exactly one row of a group stays, also if
    rows share a doc_id; a row without doc_id stays only if no other can.
    """
    digests = stored(
        docs.select(
            F.col("doc_id"), F.sha2(normalised(F.col("text")), 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")
        ),
        "digests",
    )
    candidates = digests.stat.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = stored(_winners(digests.join(F.broadcast(candidates.distinct()), "text_sha256", "left_semi")), "frequent")
    heavy = digests.join(F.broadcast(frequent), "text_sha256")
    light = digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
    return heavy.unionByName(light.join(_winners(light), "text_sha256")).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def _winners(digests: DataFrame) -> DataFrame:
    """The row that stays and the number of rows, for each digest."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    return digests.groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size"))
