"""Groups of near-copies: similarity sketches, banding and exact comparison.

Texts are compared as sets of word shingles by Jaccard similarity.  The work
falls into steps that each grow with the number of documents:

1. Every text gives its shingle set, a digest of the set and the keys of its
   sketch's bands.  Texts with equal sets are one *node* from here on, named by
   their least doc_id, however many copies there are.
2. Nodes that share a band key are candidates.  The least node of a bucket leads
   it, and all buckets with one leader form one *circle*; two nodes that share
   any bucket share a circle.
3. In each circle the full sets are compared, and links that join what was not
   yet joined are kept.  Members of a large circle are compared with its leader
   and a block of others; only those still apart are compared with all.
4. Connected components of those links are the groups.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loglens.plans.components import connected_components

from .shingles import band_keys, linked_sets, shingle_set, sketch_sets
from .storage import small_side, stored
from .word_encoder import slices

#: Sketch bins in a band, and the chance that two texts just at the limit share no band.
BAND_ROWS, MISS = 8, 1e-5
#: A circle is cut so that a block has about so many nodes and shingles at most.
BLOCK_NODES, BLOCK_SHINGLES = 512, 1 << 20


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-copies that each document belongs to.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` hundredths or more, compared on the full
    sets; a group is what links reach.  Takes ``docs`` (doc_id, text; other
    columns are ignored) and returns one row per row: doc_id, n_shingles,
    component_id (least doc_id of the group) and kept (whether that is the
    document itself).

    Words are runs of anything but ASCII white space, without regard to the
    case of A-Z.  A text with fewer words is one shingle.  Null texts and texts
    without words have no shingles and are linked with nothing.  Rows that
    share a doc_id are one document.  Rows without a doc_id can't be named:
    they stay, with a null component_id.
    """
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    signed = stored(_signatures(docs, words, bands), "signatures")
    nodes = stored(
        signed.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "nodes",
    )
    circles = stored(_circles(nodes), "circles")
    groups = connected_components(_links(docs, circles, words, percent))
    named = nodes.join(groups, "node", "left").where("copies > 1 or component is not null")
    names = stored(named.select("set_key", F.coalesce("component", "node").alias("component")), "names")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(small_side(names), "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _signatures(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Size, digest and band keys of every text's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                sets = [shingle_set(text, words) for text in rows["text"].to_pylist()]
                keys = band_keys(sketch_sets(sets, bands * BAND_ROWS), BAND_ROWS).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1)),
                    ],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def _circles(nodes: DataFrame) -> DataFrame:
    """Which nodes to compare: (leader, node, n_shingles), for each leader of a bucket of two or more."""
    buckets = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("size")).where("size > 1")
    return buckets.join(leaders, "band").select("leader", "node", "n_shingles").distinct()


def _links(docs: DataFrame, circles: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the members of each circle as far as their full sets do.

    A large circle is cut into blocks, and each member is compared with the leader and
    its own block.  As a rule that joins nearly all of them.  Only the strays, which
    are not in the leader's group by then, are compared with all members: a link that
    is still missing has a stray at one end.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    large = stored(circles.groupBy("leader").agg(blocks).where("blocks > 1"), "large-circles")
    members = circles.join(small_side(large), "leader", "left").select("leader", "node", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    own, nothing = F.pmod(F.xxhash64("node"), F.col("blocks")), F.lit(0).cast("long").alias("j")
    with_leader = large.select("leader", F.col("leader").alias("node"), _numbers("blocks").alias("i"), nothing)
    cells = members.where("blocks = 1 or node <> leader").select("leader", "node", own.alias("i"), nothing).union(with_leader)
    near = stored(_compared(docs, cells, words, percent), "near-links")
    if large.isEmpty():
        return near

    groups = stored(connected_components(near), "near-groups")
    placed = members.where("blocks > 1").join(small_side(groups), "node", "left")
    placed = stored(placed.select("leader", "node", "blocks", F.coalesce("component", "node").alias("group")), "large-members")
    main = placed.where("node = leader").select("leader", F.col("group").alias("main"))
    apart = placed.join(small_side(main), "leader").withColumn("stray", F.col("group") != F.col("main"))
    strays = apart.where("stray").groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("parts"))
    open_circles = stored(apart.join(small_side(stored(strays, "stray-counts")), "leader"), "open-circles")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    stray_cells = open_circles.where("stray").select("leader", "node", part.alias("i"), _numbers("blocks").alias("j"))
    others = open_circles.select("leader", "node", "stray", part.alias("part"), _numbers("parts").alias("i"), own.alias("j"))
    others = others.where("not stray or i <> part").drop("stray", "part")  # else a stray would be in a cell twice
    return near.union(_compared(docs, stray_cells.union(others), words, percent))


def _numbers(count: str) -> Column:
    """A row for each number from 0 to below ``count``."""
    return F.explode(F.expr(f"sequence(0L, {count} - 1)"))


def _compared(docs: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect the nodes of each cell (leader, i, j) as far as their full sets do."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                sets = [shingle_set(text, words).tobytes() for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["node"], pa.array(sets, pa.binary())], ["node", "shingles"])

    def compare(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()]
        tied = linked_sets(sets, percent)
        apart = tied != np.arange(len(nodes))
        return pa.table({"a": nodes[apart], "b": nodes[tied[apart]]})

    wanted = small_side(stored(cells.select("node").distinct(), "compared-nodes"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(wanted, "node", "left_semi")
    return (
        cells.join(texts.mapInArrow(shingles, "node long, shingles binary"), "node")
        .groupBy("leader", "i", "j")
        .applyInArrow(compare, "a long, b long")
    )
