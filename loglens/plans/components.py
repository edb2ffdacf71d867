"""Connected components of a graph that is only known as a table of links."""

from pyspark.sql import DataFrame, functions as F

from loglens.plans.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as (node, component).

    ``links`` has columns ``a`` and ``b``, numbers or text; direction, repeats, loops and nulls
    do not matter.  Each round ties every node to its least neighbour, first
    looking at larger neighbours only, then at smaller ones, until every
    component is a star around its least node.  Rounds grow with the logarithm
    of the longest path; a node with very many links is reduced map-side in the
    aggregation and split by adaptive execution in the join.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while before != (state := _state(links)):
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _tie(both, F.col("b") > F.col("a"))
        links = stored(_tie(links, F.lit(True)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _tie(links: DataFrame, which) -> DataFrame:
    """Tie node ``a`` and those of its neighbours ``b`` that ``which`` names to the least of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = links.join(least, "a").where(which).select(F.col("b").alias("a"), "least")
    own = least.select("a", "least")
    return tied.union(own).where("a <> least").select("a", F.col("least").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
