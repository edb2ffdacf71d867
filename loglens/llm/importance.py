"""Choosing documents that resemble a target: importance weights of hashed words.

Words are hashed into buckets, and each bucket's share of the target is compared
with its share of the corpus.  A document's weight is the sum over its words of
the logarithms of these ratios.  Adding noise with a Gumbel distribution to each
weight and taking the highest sums draws documents without repeats, with chances
that follow the weights.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .radix_sort import with_rank
from .storage import stored
from .word_encoder import slices

#: Buckets that words are hashed into.  Weights are whole numbers, in units of 1/1000 nat.
BUCKETS, UNITS = 10_000, 1000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
_APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word of all texts, and where each text starts (one more entry for the end).

    Words are runs of digits, letters and anything beyond ASCII; A-Z count as
    lower-case.  Where a text begins or ends otherwise, an empty word in bucket
    ``buckets`` stands for the gap.
    """
    texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), _APART, " ")
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    table = [zlib.crc32(word.encode()) % buckets if word else buckets for word in coded.dictionary.to_pylist()]
    return np.array(table, np.int64)[coded.indices.to_numpy()], words.offsets.to_numpy()


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all ``texts`` (text) fall into each bucket.

    Each task adds up its own texts, so what is shuffled is a few thousand sums a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets + 1, np.int64)
        for batch in (rows for whole in batches for rows in slices(whole, "text")):
            sums += np.bincount(word_buckets(batch["text"], buckets)[0], minlength=buckets + 1)
        found = np.flatnonzero(sums[:buckets])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a word of each bucket adds to a weight, in 1/UNITS nats, rounded down.

    One more word in every bucket keeps unseen ones from deciding alone.
    """
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [math.floor(UNITS * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Noise fixed by seed and id, with a Gumbel distribution, in 1/UNITS nats, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(F.lit(-float(UNITS)) * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = LEAST_WORDS, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` hundredths of ``docs`` (doc_id, text), preferring those that resemble ``target`` (text).

    Returns one row per row of ``docs``: doc_id, n_features (words), weight, score
    (weight and noise) and rank, which is null for documents that weren't drawn.  The
    share is taken of the documents with ``least_words`` or more, rounded down, and
    only these are drawn, highest score first, then least doc_id (null first).
    Null and empty texts have no words and weight 0.  Rows that share a doc_id are
    drawn one by one, with the same noise.  Other columns are ignored.
    """
    spark = docs.sparkSession
    gains = spark.sparkContext.broadcast(np.append(bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)), 0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in slices(whole, "text")):
            found, at = word_buckets(batch["text"], buckets)
            words = np.concatenate(([0], np.cumsum(found < buckets)))
            sums = np.concatenate(([0], np.cumsum(gains.value[found])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words[at])), pa.array(np.diff(sums[at]))], ["doc_id", "n_features", "weight"]
            )

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"))), "importance-scores")
    gains.unpersist()
    enough = F.col("n_features") >= least_words
    eligible = scored.where(enough)
    n_drawn = eligible.count() * percent // 100
    order = F.coalesce("doc_id", F.lit(-1 << 63)).alias("order")
    ranked = with_rank(eligible.select("*", order), [("score", True), ("order", False)]).drop("order")
    drawn = F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank")
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select("doc_id", "n_features", "weight", "score", drawn).unionByName(rest)
