"""Toxic documents, learnt from labels of whole documents and traced to sentences.

A document is toxic if any of its sentences is.  So each sentence gets a
probability from a linear model of its words and their beginnings, and the document's score is their
noisy-or: one minus the product of the chances that each sentence is clean.
Training on document labels (multiple-instance learning) thereby shifts the
blame to the sentences that toxic documents have and clean ones lack.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .word_encoder import slices

#: Labelled documents of either class that the model is fitted on, at most.
SAMPLE = 3000
#: Words and stems that the model weighs, at most, and how many standard errors
#: their share of toxic documents must be from their share of clean ones.
VOCABULARY, ERRORS = 4000, 4.5
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
#: Lengths of the beginnings that count for longer words, so that a stem covers its forms.
STEMS = range(4, 9)
#: Words whose weight a task keeps.
_KNOWN = 150_000


def features(word: str) -> list[str]:
    """The word itself, marked by a line end, and its beginnings."""
    return [word + "\n", *(word[:k] for k in STEMS if k < len(word))]


@dataclass
class ToxicityModel:
    """Weights of words and stems, and the bias, of a sentence's log-odds."""

    weights: dict[str, float]
    bias: float
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def _weighed(self, word: str) -> tuple[str, ...]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= _KNOWN:
                self.known.clear()
            found = self.known[word] = tuple(f for f in features(word) if f in self.weights)
        return found

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence with a word that the model weighs."""
        found = []
        for sentence in _SENTENCE.finditer(text or ""):
            weighed = {f for word in _WORD.findall(sentence[0].lower()) for f in self._weighed(word)}
            if weighed:
                found.append((*sentence.span(), _probability(self.bias + sum(self.weights[f] for f in sorted(weighed)))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or of the sentences; all others count as one sentence without known words."""
        return 1 - math.prod((1 - p for _, _, p in sentences), start=1 - _probability(self.bias))


def _probability(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic 0 or 1).

    Up to ``sample`` labelled documents of either class are used, chosen by a
    hash of their id; ``usable`` is a condition on ``labels`` that limits them.
    Rows without doc_id, text or label are not used.  If either class has none,
    the model weighs no words and gives every text the same score, near 0.
    """
    known = labels.where("doc_id is not null").where(F.lit(True) if usable is None else usable)
    chosen = [
        known.where(F.col("toxic") == toxic).select("doc_id", F.lit(toxic).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        for toxic in (0, 1)
    ]
    taught = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    sentences = F.filter(F.split(F.lower("text"), r"[.!?\n]+"), lambda s: s != "")
    stems = [lambda w, k=k: F.when(F.length(w) > k, F.left(w, F.lit(k))) for k in STEMS]
    parts = F.transform(
        sentences,
        lambda s: F.array_distinct(
            F.array_compact(
                F.flatten(
                    F.transform(
                        F.regexp_extract_all(s, F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1)),
                        lambda w: F.array(F.concat(w, F.lit("\n")), *[stem(w) for stem in stems]),
                    )
                )
            )
        ),
    )
    taught = stored(taught.select("toxic", parts.alias("sentences")), "toxicity-sample")

    sizes = {row["toxic"]: row["count"] for row in taught.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel({}, -10.0)
    counts = (
        taught.select("toxic", F.explode(F.array_distinct(F.flatten("sentences"))).alias("word"))
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("all"))
        .where("all >= 5")
    )
    share = F.col("all") / (clean + toxic)
    error = F.sqrt(share * (1.0001 - share) * (1 / clean + 1 / toxic))
    distance = F.abs(F.col("toxic") / toxic - (F.col("all") - F.col("toxic")) / clean) / error
    top = counts.withColumn("distance", distance).where(F.col("distance") >= ERRORS).orderBy(F.desc("distance"), "word").limit(VOCABULARY)
    vocabulary = [row["word"] for row in top.collect()]
    known_words = F.filter(F.transform("sentences", lambda s: F.filter(s, lambda w: w.isin(vocabulary))), lambda s: F.size(s) > 0)
    return _fit(taught.select("toxic", known_words.alias("sentences")).collect(), vocabulary)


def _fit(rows: list, vocabulary: list[str], steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Gradient descent (Adam) on the documents' log-loss."""
    place = {word: i for i, word in enumerate(vocabulary)}
    toxic = np.array([row["toxic"] for row in rows], float)
    # One sentence without known words stands for all such sentences of a document.
    bags = [[*row["sentences"], []] for row in rows]
    owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    flat = [sentence for bag in bags for sentence in bag]
    row_of = np.repeat(np.arange(len(flat)), [len(s) for s in flat])
    word_of = np.array([place[w] for s in flat for w in s], np.int64)
    weights = np.zeros(len(vocabulary) + 1)
    weights[-1] = -4.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for step in range(1, steps + 1):
        odds = weights[-1] + np.bincount(row_of, weights[word_of], len(flat))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        score = np.clip(1 - np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags))), 1e-9, 1)
        pull = (balance * (1 - toxic / score))[owner] * p / len(bags)
        slope = np.append(np.bincount(word_of, pull[row_of], len(vocabulary)), pull.sum()) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(vocabulary, weights[:-1].tolist())), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, score (0 to 1) and sentences: start, end and score of each
    sentence that is itself more likely toxic than not.  Null and empty texts
    get the score of a text without known words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in slices(whole, "text")):
            found = [model.sentences(text) for text in batch["text"].to_pylist()]
            worst = [[{"start": a, "end": b, "score": p} for a, b, p in s if p >= 0.5] for s in found]
            span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(model.score, found), pa.float64()), pa.array(worst, pa.list_(span))],
                ["doc_id", "score", "sentences"],
            )

    schema = "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``limit``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in slices(whole, "text")):
            scores = [model.score(model.sentences(text)) for text in batch["text"].to_pylist()]
            yield batch.filter(pa.array([s < limit for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
