"""Packing tokenised documents into training sequences of fixed length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_encoder import encoder, give_back_memory, slices

#: Documents packed together on average.
GROUP_DOCS = 4096
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, pack long"


class FirstFit:
    """Open sequences in the leaves of a tournament tree by the room they have left.

    Every inner node holds the larger room of its two children, so the first
    sequence with enough room is found by walking down from the root.
    """

    def __init__(self, capacity: int):
        self.capacity, self.leaves = capacity, 1
        self.room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Number of the first sequence that can take ``length``, and the offset there."""
        if self.room[1] < length:
            self._grow()
        node = 1
        while node < self.leaves:
            node *= 2
            if self.room[node] < length:
                node += 1
        offset = self.capacity - self.room[node]
        sequence = node - self.leaves
        self.room[node] -= length
        while node > 1:
            node //= 2
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        return sequence, offset

    def _grow(self) -> None:
        """Double the leaves; the new half is empty sequences."""
        room, width = [0, self.capacity], 1
        while width <= self.leaves:
            room += self.room[width : 2 * width] + [self.capacity] * width
            width *= 2
        self.room, self.leaves = room, 2 * self.leaves


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048, group_docs: int = GROUP_DOCS, seed: int = 0
) -> DataFrame:
    """Cut all texts of ``docs`` (doc_id, text) into token pieces and place them in sequences of ``length``.

    A document is its ids and ``end_id``; a null text counts as empty.  It fills
    as many whole sequences as it can, and what remains is one piece.  Documents
    fall into random groups of about ``group_docs``.  In each group the pieces,
    longest first, go into the first sequence with room for them, so only the
    last sequences of a group keep noticeable padding.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, doc_tokens, sequence_id, offset (place in the sequence) and ids
    (little-endian unsigned 32-bit integers).  Other columns of ``docs`` are
    ignored; rows with equal or null doc_ids are documents of their own.

    A task holds the room of its open sequences and passes the pieces on, so
    neither long texts nor many pieces fill its memory.
    """
    groups = max(1, round(docs.count() / group_docs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        words = encoder(vocabulary)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, at = words.encode(rows["text"])
                ends = at[1:] + np.arange(1, len(at))
                ids = np.insert(ids, at[1:], np.uint32(end_id))
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                took = np.minimum(length, sizes[row] - start)
                offsets = pa.py_buffer(np.concatenate(([0], np.cumsum(took) * 4)).astype("<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array(row)),
                        pa.array(start),
                        pa.array(took),
                        pa.array(sizes[row]),
                        pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, offsets, pa.py_buffer(ids)]),
                        rows["pack"].take(pa.array(row)),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids", "pack"],
                )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        group, fit = None, FirstFit(length)
        for batch in batches:
            places = []
            for pack, size in zip(batch["pack"].to_pylist(), batch["length"].to_pylist()):
                if pack != group:
                    group, fit = pack, FirstFit(length)
                sequence, offset = fit.place(size)
                places.append((pack << 32 | sequence, offset))
            sequences, offsets = zip(*places) if places else ((), ())
            columns = [batch[name] for name in ("doc_id", "start", "length", "doc_tokens")]
            columns += [pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()), batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            )

    pack = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(groups)).alias("pack")
    return (
        docs.select(F.col("doc_id").cast("long"), "text", pack)
        .mapInArrow(cut, PIECES)
        .repartition("pack")
        .sortWithinPartitions("pack", F.desc("length"), "doc_id", "start")
        .mapInArrow(place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    )
