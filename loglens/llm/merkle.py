"""A manifest that lets anyone check single documents of a dataset: Merkle trees of their digests.

Documents are the leaves of one binary tree per language, and the roots of
these trees are the leaves of a last one, whose root stands for the whole dataset.
A node is the SHA-256 of its children's digests, written as hexadecimal text; a
node without a neighbour at its level is hashed alone.  The digests beside a document's path are its
proof: with them anyone who knows the root can check the document.

Trees are cut into superblocks of a few thousand consecutive leaves.  Going up,
each superblock gives its root, and these roots are the leaves of the next, much
smaller, layer.  Going down, the leaves of a superblock meet the proof of its root,
and one task finishes them: inner nodes, whole proofs and the check.
"""

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import small_side, stored

#: Levels of a superblock, so that it has up to 4,096 leaves.
BLOCK_LEVELS = 12
#: Columns that make a document's digest.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_digest(**changed: Column) -> Column:
    """Digest of a document's FIELDS, each with its length in bytes before it, so that none can run into the next.

    Null is a hyphen.  ``changed`` gives other values for some of the fields.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    framed = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def merkle_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``leaves`` (doc_id, lang, leaf, received), and a check of the documents received.

    ``leaf`` is a document's digest as published (see ``document_digest``), ``received``
    the digest of the copy to check; other columns are ignored.  In a tree, leaves stand
    by doc_id (null first), then digest; trees stand by lang (null first, then bytewise).

    Returns one row per row: doc_id, lang, leaf, subroot (root of its tree), root, proof
    and folded_root.  The proof has an entry for each level, from the leaf up: the
    digest beside the path after ``<`` if it stands on the left or ``>`` if on the right,
    or nothing if the node stands alone.  ``folded_root`` is what ``received`` and the
    proof give; the copy is as published exactly if this is the root.  An empty table
    gives an empty manifest.
    """
    nodes = stored(_placed(leaves), "merkle-leaves")
    return _with_proofs(nodes, block_levels).select(
        F.col("doc_id").cast("long"), "lang", F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root"
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the number of their tree, their place in it and its size."""
    order = ["lang", "doc_id", "leaf", "received"]
    named = leaves.select("lang", F.col("doc_id").cast("long"), "leaf", "received")
    ordered = named.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("part", F.shiftright("row", 33)), "merkle-order")
    # One row for each part and each tree that it holds a piece of.
    pieces = ordered.groupBy("part", "lang").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("lang")
    pieces = pieces.select(
        F.col("part").alias("_part"),
        F.col("lang").alias("_lang"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
        (F.dense_rank().over(Window.orderBy("lang")) - 1).cast("long").alias("tree"),
    )
    same = (F.col("part") == F.col("_part")) & F.col("lang").eqNullSafe(F.col("_lang"))
    return ordered.join(small_side(stored(pieces, "merkle-pieces")), same).select(
        "tree",
        (F.col("row") + F.col("shift")).alias("place"),
        "size",
        F.col("leaf").alias("digest"),
        "received",
        F.col("doc_id").cast("string"),  # pandas would round large numbers beside nulls
        "lang",
    )


def _with_proofs(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, place, size, digest) with the proof up to the root of all trees, subroot and root."""
    largest, trees = nodes.agg(F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.max("tree") + 1, F.lit(0))).first()
    if largest > 1 or "received" in nodes.columns:
        return _finished(nodes, _with_proofs(stored(_block_roots(nodes, levels), "merkle-blocks"), levels), levels)
    if trees > 1:  # each tree is down to its root; these are the nodes of one last tree
        last = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("size"), "digest")
        proved = stored(_with_proofs(last, levels), "merkle-trees")
        return proved.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    nothing = F.array().cast("array<string>").alias("proof")
    return nodes.select("tree", "place", "digest", nothing, F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The root of each superblock, as a node of the next layer."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = _layers(block.sort_values("place")["digest"].tolist(), size, levels)[-1]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size >> levels)], "digest": top})

    block = F.shiftright("place", levels).alias("block")
    return nodes.select("tree", "place", "size", "digest").groupBy("tree", block).applyInPandas(
        reduce, "tree long, place long, size long, digest string"
    )


def _finished(nodes: DataFrame, roots: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with proof, subroot and root, from those of their superblocks' ``roots``.

    Digests received are folded with the proofs, where there are any.
    """
    check = "received" in nodes.columns

    def finish(block: pd.DataFrame, root: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        layers = _layers(block["digest"].tolist(), int(block["size"].iloc[0]), levels)
        beside = [_beside(layer) for layer in layers[:-1]]
        outer = list(root["proof"].iloc[0])
        proofs = [[side[i >> level] for level, side in enumerate(beside)] + outer for i in range(len(block))]
        block = block.assign(proof=proofs, subroot=root["subroot"].iloc[0], root=root["root"].iloc[0])
        if check:
            block["folded_root"] = [fold(digest, proof) for digest, proof in zip(block["received"], proofs)]
        return block[schema.names]

    added = ["subroot", "root", "folded_root"] if check else ["subroot", "root"]
    own = [field for field in nodes.schema if field.name not in ("size", "received")]
    schema = T.StructType([*own, T.StructField("proof", T.ArrayType(T.StringType())), *(T.StructField(n, T.StringType()) for n in added)])
    dealt = nodes.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")
    return dealt.cogroup(roots.select("tree", "place", "proof", "subroot", "root").groupBy("tree", "place")).applyInPandas(finish, schema)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _layers(digests: list[str], size: int, levels: int) -> list[list[str]]:
    """All layers of a superblock of a tree of ``size`` nodes, from its nodes to its root."""
    layers = [digests]
    for _ in range(min(levels, (size - 1).bit_length())):
        nodes = layers[-1]
        layers.append([_hash("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)])
    return layers


def _beside(layer: list[str]) -> list[str]:
    """The entry in a proof for each node of a layer: its neighbour, with the side where it stands."""
    return [("<" + layer[i - 1]) if i % 2 else (">" + layer[i + 1] if i + 1 < len(layer) else "") for i in range(len(layer))]


def fold(digest: str, proof: list[str]) -> str:
    """The root that follows from a document's digest and its proof."""
    for entry in proof:
        digest = _hash(entry[1:] + digest if entry[:1] == "<" else digest + entry[1:])
    return digest
