"""Corpora as files of compressed token ids, in document order.

The file format is a folder of Parquet files whose rows are blocks: each row
holds the coded ids of some whole consecutive documents (see ``id_coder``) and
says which documents these are.  Spark's own writer commits the files, so they
may lie in any store Spark writes to and a lost executor leaves no partial file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .id_coder import decode_block, encode_block
from .word_encoder import encoder, slices

#: Ids after which a block is closed, at the end of a document.
BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = "part int, part_start long, n_ids long, doc_ids array<long>, n_tokens array<long>, block binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Write every text of ``docs`` (doc_id, text) as token ids, each document closed by ``end_id``.

    Documents are written in ascending doc_id order (nulls first; rows with
    equal ids ordered by text).  A null text counts as empty and gives the end
    id alone.  An empty table gives an empty folder of blocks.  Other columns are
    ignored.

    Memory is bounded by the ids of one block or of the longest document,
    whichever is larger.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        part, written, size = TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        sizes: list[int] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            rows = [[part], [written], [len(ids)], [doc_ids], [sizes], [encode_block(ids)]]
            types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(rows, types)],
                ["part", "part_start", "n_ids", "doc_ids", "n_tokens", "block"],
            )

        for batch in batches:
            for rows in slices(batch, "text"):
                ids, at = words.encode(rows["text"])
                for doc_id, start, end in zip(rows["doc_id"].to_pylist(), at[:-1], at[1:]):
                    held.append(np.append(ids[start:end], np.uint32(end_id)))
                    doc_ids.append(doc_id)
                    sizes.append(int(end - start) + 1)
                    size += sizes[-1]
                    if size >= block_ids:
                        yield close()
                        written, size = written + size, 0
                        held, doc_ids, sizes = [], [], []
        if sizes:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by ``write_token_files``.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit integers).  A damaged block fails the read.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per part, that is per writing task: few enough for one window.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(F.broadcast(parts.select("part", before.alias("before"))), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, sizes = (batch[name][row].values for name in ("doc_ids", "n_tokens"))
                ids = decode_block(batch["block"][row].as_py())
                ends = np.cumsum(sizes.to_numpy())
                starts = ends - sizes.to_numpy()
                offsets = pa.array(np.concatenate(([0], ends * 4)), pa.int64()).buffers()[1]
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts + batch["first"][row].as_py()), sizes, data.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    first = (F.col("before") + F.col("part_start")).alias("first")
    return placed.select(first, "doc_ids", "n_tokens", "block").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
