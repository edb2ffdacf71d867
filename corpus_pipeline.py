"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir).  ``run`` writes what a
stage returns as Parquet under the shared checkpoint folder and reads it back
as the next stage's ``docs``, so a lost executor never repeats earlier stages.
All stages but the last return the columns of the table of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import jobs, line_dedup, mixing, near_dedup, packing, toxicity
from loglens.llm.storage import documents, small_side, stored
from loglens.llm.word_encoder import tokenizer_path


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that ten or more documents share only where they first occur."""
    return _without_lines(docs, min_docs=10)


def _without_lines(docs: DataFrame, **limits: int) -> DataFrame:
    cleaned = line_dedup.drop_repeated_lines(docs, keep_first=True, **limits)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, and every document without words.

    Lines of over 50 words that the others still share stay only where they first
    occur.  They go after the near-copies, which are recognised by such lines.
    """
    groups = near_dedup.near_duplicate_groups(docs, words=5, percent=80)
    dropped = stored(groups.where("not kept").select("doc_id").distinct(), "near-duplicates")
    distinct = stored(docs.join(small_side(dropped), "doc_id", "left_anti").select(*docs.columns), "distinct-documents")
    return _without_lines(distinct, min_docs=2, least_words=51)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give small sources more weight, in random order."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents as token pieces in sequences of 2,048."""
    return packing.pack_documents(docs, tokenizer_path(), jobs.PACK_END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the table of documents one after the other."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
