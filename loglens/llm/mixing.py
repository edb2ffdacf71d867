"""Mixing the sources of a corpus to target weights by repeating documents at random."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import BROADCAST_ROWS, small_side, stored

#: Mean repetitions that one draw gives; higher rates are split into several draws.
MOST_PER_DRAW = 20.0


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    by: str = "source",
    smoothing: float = 0.5,
    size: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with every source repeated or thinned out to its target weight, in random order.

    ``weights`` gives the share of the result's characters that each source is
    to have; a source that it does not name is left out.  Without ``weights``,
    shares are the sources' own shares raised to the power ``smoothing``, which
    lifts small sources.  ``size`` is the length of the result in multiples of
    the input's.  A source may be repeated any number of times for it.

    Each document comes k times, where k follows a Poisson distribution whose
    mean is its source's repetition rate.  k is read off the inverted
    distribution at a number hashed from the document's id, text and ``seed``,
    so a repeated or resumed run gives the same corpus.  A rate above
    ``MOST_PER_DRAW`` is split into equal parts with a draw each; the sum of
    their counts follows the Poisson distribution of the whole rate.  Every copy
    then goes to a hashed place, independently of the others.

    Returns the columns of ``docs``.  Null sources form a source of their own
    (key None in ``weights``).  Null and empty texts count as one character.
    An empty table stays empty.
    """
    key = F.col(by).eqNullSafe
    length = F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1))
    sizes = docs.groupBy(F.col(by).alias("_mix_key")).agg(F.sum(length).cast("double").alias("chars"))
    if weights is None:
        wanted = F.pow("chars", F.lit(smoothing))
    else:
        pairs = [F.when(F.col("_mix_key").eqNullSafe(F.lit(name)), F.lit(float(share))) for name, share in weights.items()]
        wanted = F.coalesce(*pairs, F.lit(0.0))
    shares = stored(sizes.withColumn("wanted", wanted), "source-sizes")
    total, parts = shares.agg(F.sum("chars"), F.sum("wanted")).first()
    rate = F.col("wanted") / F.lit(parts or 1.0) * F.lit((total or 0.0) * size) / F.col("chars")
    draws = F.greatest(F.ceil(rate / MOST_PER_DRAW), F.lit(1))
    steps = _poisson_steps(rate / draws).alias("_mix_steps")
    rates = small_side(shares.select("_mix_key", draws.alias("_mix_draws"), steps), BROADCAST_ROWS // 100)

    columns = [F.col(f"`{name}`") for name in docs.columns]
    draw = (F.xxhash64(F.lit(seed), F.col("_mix_part"), F.col("doc_id"), F.col("text")).bitwiseAND(2**52 - 1) + 0.5) / float(2**52)
    parts_of_rate = F.explode(F.expr("sequence(1, _mix_draws)")).alias("_mix_part")
    copies = docs.join(rates, key(F.col("_mix_key"))).select(*columns, "_mix_steps", parts_of_rate).withColumn("_mix_draw", draw)
    copies = copies.withColumn("_mix_count", F.size(F.filter("_mix_steps", lambda step: step < F.col("_mix_draw"))))
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("_mix_draw"), F.col("_mix_copy"))
    return (
        copies.where("_mix_count > 0")
        .select(*columns, "_mix_draw", F.explode(F.expr("sequence(1, _mix_count)")).alias("_mix_copy"))
        .withColumn("_mix_place", place)
        .repartition("_mix_place")
        .sortWithinPartitions("_mix_place")
        .select(*columns)
    )


def _poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... as an array.

    The number of entries below a uniform draw is the inverted distribution.
    The array ends where the rest is too small to be drawn.
    """
    longest = math.ceil(MOST_PER_DRAW + 12 * math.sqrt(MOST_PER_DRAW) + 12)
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(longest)), start, add, lambda state: state["steps"])
