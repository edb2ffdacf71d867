"""Lines that repeat across documents: two Bloom filters, then an exact count of suspects.

Most lines of a corpus occur once.  Moving them all to count them would shuffle
about as much as the corpus itself, so a first pass notes every line in two
Bloom filters: one of lines seen, one of lines seen again.  Only lines in the
second may repeat, and only their digests are shuffled and counted.  The filters
grow with the number of lines, up to what a task can hold; when a corpus overfills
them, more lines become suspects and the result stays the same.
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from .storage import stored

#: Least and most bits of a filter (8 and 128 MB), bits a line, and places of a line in it.
#: With 16 bits a line, one single line in 400 is taken for a suspect; with 6, one in 18.
FEWEST_BITS, MOST_BITS, LINE_BITS, PLACES = 1 << 26, 1 << 30, 16, 4
#: The filters travel in this many parts, merged side by side.
PARTS = 64
#: Repeated lines up to which every task gets them all.
BROADCAST_LINES = 100_000
WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: str) -> bytes:
    """What makes lines equal: the line without outer ASCII white space, A-Z lower-cased."""
    return line.strip(WHITE_SPACE).encode("utf-8", "surrogatepass").lower()


def line_keys(text: str | None, least_words: int = 0) -> list[bytes]:
    """The key of each line, left empty for lines of fewer than ``least_words`` words."""
    keys = [line_key(line) for line in (text or "").split("\n")]
    return [key if len(key.split()) >= least_words else b"" for key in keys] if least_words else keys


class SeenTwice:
    """A Bloom filter of the values added, and one of those added more than once."""

    def __init__(self, bits: int):
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    @staticmethod
    def _places(bits: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        at = (hashes[:, None] + step[:, None] * np.arange(PLACES, dtype=np.uint64)) % np.uint64(8 * len(bits))
        return (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    @staticmethod
    def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        byte, bit = SeenTwice._places(bits, hashes)
        return ((bits[byte] & bit) != 0).all(axis=1)

    @staticmethod
    def _put(bits: np.ndarray, hashes: np.ndarray) -> None:
        np.bitwise_or.at(bits, *SeenTwice._places(bits, hashes))

    def add(self, hashes: np.ndarray) -> None:
        values, counts = np.unique(hashes, return_counts=True)
        self._put(self.twice, values[(counts > 1) | self.has(self.once, values)])
        self._put(self.once, values)

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        """Add what another filter saw; a value that both saw once counts as seen again."""
        self.twice |= twice | (self.once & once)
        self.once |= once


def bits_for(lines: int) -> int:
    """Bits of a filter for a corpus of ``lines``: a power of two within the limits."""
    return max(FEWEST_BITS, min(MOST_BITS, 1 << (LINE_BITS * lines - 1).bit_length())) if lines else FEWEST_BITS


def _line_count() -> Column:
    return F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    keep_first: bool = False,
    least_words: int = 0,
    filter_bits: int | None = None,
    broadcast_lines: int = BROADCAST_LINES,
) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` (2 or more) documents share.

    Lines are what stands between line feeds; they are equal if their keys are
    (see ``line_key``).  Lines without any character but white space always
    stay, and so do lines of fewer than ``least_words`` words.  With ``keep_first``, the first occurrence of a repeated line stays too:
    in the document with the least doc_id (null last), the first such line.

    Returns the columns of ``docs`` with ``text`` rewritten, and n_lines (before)
    and n_dropped, in place of columns of these names if there are any.  A null
    text stays null and counts as one empty line.  Each row is a document; rows
    that share a doc_id are treated alike.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    bits = filter_bits or bits_for(texts.agg(F.sum(_line_count())).first()[0] or 0)
    suspects = docs.sparkSession.sparkContext.broadcast(_seen_twice(texts, bits, least_words))
    repeated = stored(_count(texts, suspects, min_docs, least_words), "repeated-lines")
    schema = T.StructType([f for f in docs.schema if f.name not in ("n_lines", "n_dropped")])
    result = T.StructType([*schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    columns = [F.col(f"`{name}`") for name in schema.names]

    if repeated.count() <= broadcast_lines:
        suspects.unpersist()
        rows = repeated.select("key", "first.doc_id", "first.line").collect()
        known = docs.sparkSession.sparkContext.broadcast({bytes(key): (doc_id, line) for key, doc_id, line in rows})

        def find_known(batch: pa.RecordBatch) -> Iterator[dict[bytes, int]]:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = {key: known.value.get(xxh3_128_digest(key)) for key in set(line_keys(text))}
                yield {key: at[1] if at[0] == doc_id else -1 for key, at in found.items() if at}

        return docs.select(*columns).mapInArrow(_rewriter(find_known, keep_first, result.names), result)

    first_here = F.when(F.col("first.doc_id").eqNullSafe(F.col("doc_id")), F.col("first.line")).otherwise(F.lit(-1))
    marked = (
        texts.mapInArrow(_suspects(suspects, least_words, each=True), _FOUND)
        .select("key", "doc_id")
        .join(repeated, "key")
        .groupBy(F.col("doc_id").alias("_marked_id"))
        .agg(F.collect_set(F.struct("key", first_here.alias("line"))).alias("_marked"))
    )

    def find_marked(batch: pa.RecordBatch) -> Iterator[dict[bytes, int]]:
        for text, marks in zip(batch["text"].to_pylist(), batch["_marked"].to_pylist()):
            lines = {mark["key"]: mark["line"] for mark in marks or []}
            found = {key: lines.get(xxh3_128_digest(key)) for key in set(line_keys(text))} if lines else {}
            yield {key: line for key, line in found.items() if line is not None}

    joined = docs.join(marked, docs["doc_id"].eqNullSafe(F.col("_marked_id")), "left").select(*columns, "_marked")
    return joined.mapInArrow(_rewriter(find_marked, keep_first, result.names), result)


def _rewriter(find: Callable, keep_first: bool, names: list[str]) -> Callable:
    """Drop the lines that ``find`` gives for each row, as key and number of the line to keep."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, repeated in zip(batch["text"].to_pylist(), find(batch)):
                lines = (text or "").split("\n")
                kept = lines
                if repeated:
                    keys = map(line_key, lines)
                    kept = [
                        line
                        for i, (line, key) in enumerate(zip(lines, keys))
                        if key not in repeated or (keep_first and repeated[key] == i)
                    ]
                texts.append("\n".join(kept) if repeated else text)
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch[n] for n in names], names)

    return rewrite


def _seen_twice(texts: DataFrame, bits: int, least_words: int) -> np.ndarray:
    """The merged filter of lines that more than one document may have."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, hashes = SeenTwice(bits), []
        for batch in batches:
            for text in batch["text"].to_pylist():
                hashes.extend(map(xxh3_64_intdigest, set(line_keys(text, least_words)) - {b""}))
                if len(hashes) > 100_000:
                    seen.add(np.array(hashes, np.uint64))
                    hashes.clear()
        seen.add(np.array(hashes, np.uint64))
        yield from _filter_parts(enumerate(zip(np.split(seen.once, PARTS), np.split(seen.twice, PARTS))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, SeenTwice] = {}
        for batch in batches:
            for part, once, twice in zip(*(batch[name].to_pylist() for name in ("part", "once", "twice"))):
                seen = merged.setdefault(part, SeenTwice(bits // PARTS))
                seen.merge(*(np.frombuffer(zlib.decompress(x), np.uint8) for x in (once, twice)))
        yield from _filter_parts((part, (seen.once, seen.twice)) for part, seen in merged.items())

    schema = "part int, once binary, twice binary"
    parts = texts.mapInArrow(note, schema).repartition("part").mapInArrow(merge, schema)
    twice = np.zeros((PARTS, bits // 8 // PARTS), np.uint8)
    for part, packed in parts.select("part", "twice").collect():
        twice[part] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return twice.reshape(-1)


def _filter_parts(parts) -> Iterator[pa.RecordBatch]:
    for part, filters in parts:
        once, twice = (pa.array([zlib.compress(bits.tobytes(), 1)], pa.binary()) for bits in filters)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), once, twice], ["part", "once", "twice"])


_FOUND = "key binary, n_docs long, doc_id long, line long"


def _suspects(suspects: Broadcast, least_words: int, each: bool = False) -> Callable:
    """Lines in the filter, counted per task, with their first occurrence there; or ``each`` document's."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes | tuple, list] = {}

        def rows() -> pa.RecordBatch:
            keys = [key[0] if each else key for key in found]
            columns = [pa.array(keys, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*found.values()))]
            return pa.RecordBatch.from_arrays(columns, ["key", "n_docs", "doc_id", "line"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                first: dict[bytes, int] = {}
                for i, key in enumerate(line_keys(text, least_words)):
                    first.setdefault(key, i)
                first.pop(b"", None)
                if not first:
                    continue
                hashes = np.fromiter(map(xxh3_64_intdigest, first), np.uint64, len(first))
                hit = SeenTwice.has(suspects.value, hashes)
                for key, line in compress(first.items(), hit.tolist()):
                    digest = xxh3_128_digest(key)
                    entry = found.setdefault((digest, doc_id) if each else digest, [0, doc_id, line])
                    entry[0] += 1
                    if doc_id is not None and (entry[1] is None or (doc_id, line) < (entry[1], entry[2])):
                        entry[1:] = doc_id, line
            if len(found) > 100_000:
                yield rows()
                found = {}
        if found:
            yield rows()

    return find


def _count(texts: DataFrame, suspects: Broadcast, min_docs: int, least_words: int) -> DataFrame:
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line"))
    found = texts.mapInArrow(_suspects(suspects, least_words), _FOUND)
    return found.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), first.alias("first")).where(F.col("n_docs") >= min_docs)
