"""Token counts that follow edits without encoding a document again.

Each document keeps a segment tree over runs of pre-tokens: a leaf has the
characters and tokens of one run, an inner node the sums of its children, the
root those of the document.  An edit encodes the leaves that it touches, and
their neighbours where it joins words across a border, and updates the sums
on the way to the root.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .word_encoder import WordEncoder, encoder, slices

#: Characters after which a leaf ends, at the next space or line feed.
LEAF_CHARS = 256


class CountTree:
    """Characters and tokens of a document's runs, as two heaps of sums.

    Node 1 is the root, nodes 2k and 2k + 1 are the children of k, and the
    leaves fill the second half.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def of(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> "CountTree":
        leaves = 1 << max(0, len(leaf_chars) - 1).bit_length()
        heaps = [[0] * leaves + values + [0] * (leaves - len(values)) for values in (leaf_chars, leaf_tokens)]
        for heap in heaps:
            for node in range(leaves - 1, 0, -1):
                heap[node] = heap[2 * node] + heap[2 * node + 1]
        return cls(*heaps)

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where that leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2


def cut_runs(text: str, size: int = LEAF_CHARS) -> list[str]:
    """``text`` in runs of about ``size`` characters; each but the last ends with white space."""
    runs, start = [], 0
    while len(text) - start > size:
        ends = [end for end in (text.find(" ", start + size - 1), text.find("\n", start + size - 1)) if end >= 0]
        if not ends:
            break
        runs.append(text[start : min(ends) + 1])
        start = min(ends) + 1
    return [*runs, text[start:]]


def _word_encoder(vocabulary: str) -> WordEncoder:
    words = encoder(vocabulary)
    if not words.by_word:
        raise ValueError(f"{vocabulary} gives a word other tokens after a space, so runs can't be counted on their own")
    return words


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with n_tokens and count_tree, which replace columns of these names.

    A null text has no tokens.  The tokenizer must treat words independently;
    with any other the job fails, since its counts could not follow edits.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_encoder(vocabulary)
        for batch in batches:
            for rows in slices(batch, "text"):
                runs = [cut_runs(text or "") for text in rows["text"].to_pylist()]
                at = words.encode(pa.array([run for own in runs for run in own], pa.string()))[1]
                sizes, trees = np.diff(at).tolist(), []
                ends = np.cumsum([len(own) for own in runs]).tolist()
                for own, end in zip(runs, ends):
                    trees.append(CountTree.of([len(run) for run in own], sizes[end - len(own) : end]))
                yield _with_trees(rows, schema.names, {}, trees)

    schema = _schema(docs)
    return docs.mapInArrow(count, schema)


def apply_edits(counted: DataFrame, vocabulary: str) -> DataFrame:
    """Edit the texts of ``counted`` and bring their counts up to date.

    ``counted`` comes from ``count_tokens`` and has a column edits: an array of
    structs start (character in the text before any edit), removed (characters)
    and inserted (text).  Edits at one place apply in their order; of edits that
    overlap, the later one starts where the earlier one ends.  Places beyond the
    end mean the end.

    Returns the columns of ``counted`` but edits, with text, n_tokens and count_tree
    as they are now, and n_encoded: the characters that had to be encoded.
    A null text is edited as an empty one; without edits a row stays as it is.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_encoder(vocabulary)
        for batch in batches:
            for rows in slices(batch, "text"):
                texts, trees, changes = [], [], []
                for text, tree, edits in zip(*(rows[name].to_pylist() for name in ("text", "count_tree", "edits"))):
                    trees.append(CountTree(tree["chars"], tree["tokens"]))
                    text, runs = edit_text(text or "", trees[-1], edits) if edits else (text, [])
                    texts.append(text)
                    changes.append(runs)
                at = words.encode(pa.array([run for runs in changes for _, run in runs], pa.string()))[1]
                sizes = iter(np.diff(at).tolist())
                for tree, runs in zip(trees, changes):
                    for leaf, run in runs:
                        tree.put(leaf, len(run), next(sizes))
                encoded = [sum(len(run) for _, run in runs) for runs in changes]
                new = {"text": pa.array(texts, pa.string()), "n_encoded": pa.array(encoded, pa.int64())}
                yield _with_trees(rows, schema.names, new, trees)

    schema = T.StructType([*_schema(counted.drop("edits", "n_encoded")), T.StructField("n_encoded", T.LongType())])
    return counted.mapInArrow(edit, schema)


def edit_text(text: str, tree: CountTree, edits: list[dict]) -> tuple[str, list[tuple[int, str]]]:
    """The edited text, and the new content of each leaf that has to be encoded.

    Leaves end with white space.  An edit that reaches the end of its leaf may
    join the last word to the next leaf's first, so that leaf is taken as well;
    all other leaves keep their words.
    """
    pieces: list[str] = []
    changes: list[tuple[int, str]] = []
    region: list[int] = []
    own: list[str] = []
    done = close = 0

    def finish() -> None:
        """Add the rest of the open region and share its new text among its leaves."""
        nonlocal done
        own.append(text[done:close])
        done = close
        fresh = "".join(own)
        pieces.append(fresh)
        runs = cut_runs(fresh, max(LEAF_CHARS, -(-len(fresh) // max(1, len(region)))))
        changes.extend(zip(region, runs + [""] * (len(region) - len(runs))))
        region.clear()
        own.clear()

    for change in sorted(edits, key=lambda e: e["start"]):
        start = max(done, min(change["start"], len(text)))
        end = max(start, min(change["start"] + change["removed"], len(text)))
        if region and start >= close and close < len(text):
            finish()
        if not region:
            leaf, opens = tree.find(start)
            pieces.append(text[done:opens])
            region.append(leaf)
            done, close = opens, opens + tree.chars[leaf + tree.leaves]
        while end >= close and close < len(text):
            leaf, opens = tree.find(close)
            region.append(leaf)
            close = opens + tree.chars[leaf + tree.leaves]
        own += [text[done:start], change["inserted"] or ""]
        done = end
    finish()
    return "".join(pieces) + text[done:], changes


def _schema(docs: DataFrame) -> T.StructType:
    own = [f for f in docs.schema if f.name not in ("n_tokens", "count_tree")]
    sums = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("chars", "tokens")])
    return T.StructType([*own, T.StructField("n_tokens", T.LongType()), T.StructField("count_tree", sums)])


def _with_trees(rows: pa.RecordBatch, names: list[str], new: dict[str, pa.Array], trees: list[CountTree]) -> pa.RecordBatch:
    sums = [pa.array([getattr(tree, name) for tree in trees], pa.list_(pa.int64())) for name in ("chars", "tokens")]
    new = new | {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "count_tree": pa.StructArray.from_arrays(sums, ["chars", "tokens"]),
    }
    return pa.RecordBatch.from_arrays([new[name] if name in new else rows[name] for name in names], names)
