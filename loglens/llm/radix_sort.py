"""Ranks of a large table by a radix sort whose every pass is a stable, distributed counting sort.

Rows lie in chunks of a few thousand.  A pass looks at one digit of the sort key,
least significant first.  It counts the rows of each chunk by digit; running
sums of these counts, by digit and then by chunk, say where the first such row
of each chunk belongs; and each chunk sends its rows there, in their present
order.  After the last digit, places are ranks.  No pass compares rows, and
no task holds more than a chunk.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored

#: Bits of a digit, and of a row's place in its chunk.
DIGIT_BITS, CHUNK_BITS = 11, 13


def with_rank(rows: DataFrame, keys: Sequence[tuple[str, bool]], digit_bits: int = DIGIT_BITS, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """``rows`` with rank: 1, 2, 3... by ``keys``, given as column and whether it descends.

    The most important key comes first.  Keys are columns of type long without
    nulls.  Rows with equal keys get different ranks in no certain order.  A
    column that is called rank already is replaced.  An empty table stays empty.
    """
    columns = [c for c in rows.columns if c != "rank"]
    row = F.monotonically_increasing_id()
    placed = stored(rows.select(F.struct(*columns).alias("_row"), row.alias("_place")), "radix-rows")
    ends = placed.agg(*[f(f"_row.{name}") for name, _ in keys for f in (F.min, F.max)]).first()
    if ends[0] is None:
        return rows.select(*columns, F.lit(0).cast("long").alias("rank"))
    digits = []
    for (name, descending), least, most in reversed(list(zip(keys, ends[::2], ends[1::2]))):
        bits = (most - least).bit_length()
        value = F.col(f"_row.{name}")
        if bits < 64:
            distance = F.lit(most) - value if descending else value - F.lit(least)
        else:  # a difference may not fit; with the sign turned, 64 unsigned bits sort like the numbers
            distance = value.bitwiseXOR(F.lit((1 << 63) - 1 if descending else -1 << 63))
        digits += [F.shiftrightunsigned(distance, shift).bitwiseAND((1 << digit_bits) - 1) for shift in range(0, bits, digit_bits)]
    # If all keys are equal, one pass still turns the first places into ranks.
    for digit in digits or [F.lit(0)]:
        placed = stored(_pass(placed, digit.cast("int"), chunk_bits), "radix-pass")
    return placed.select("_row.*", (F.col("_place") + 1).alias("rank"))


def _pass(placed: DataFrame, digit, chunk_bits: int) -> DataFrame:
    """``placed`` (_row, _place) stably sorted by ``digit``, with places from 0 without gaps."""
    dealt = placed.select("_row", "_place", F.shiftright("_place", chunk_bits).alias("_chunk"), digit.alias("_digit"))
    counts = dealt.groupBy("_digit", "_chunk").agg(F.count("*").alias("n"))
    counts = stored(counts, "radix-counts")
    totals = counts.groupBy("_digit").agg(F.sum("n").alias("n"))
    # One row per digit value, so this window is small however many rows there are.
    before = F.coalesce(F.sum("n").over(Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = F.sum("n").over(Window.partitionBy("_digit").orderBy("_chunk")) - F.col("n")
    offsets = counts.withColumn("earlier", earlier).join(
        F.broadcast(totals.select("_digit", before.alias("before"))), "_digit"
    ).select("_chunk", "_digit", (F.col("before") + F.col("earlier")).alias("first"))

    def move(rows: pa.Table, firsts: pa.Table) -> pa.Table:
        digits = rows["_digit"].to_numpy().astype(np.uint16)
        order = np.lexsort((rows["_place"].to_numpy(), digits))
        counted = np.bincount(digits, minlength=int(digits.max()) + 1)
        first = np.zeros(len(counted), np.int64)
        first[firsts["_digit"].to_numpy()] = firsts["first"].to_numpy()
        within = np.arange(len(order)) - np.repeat(np.cumsum(counted) - counted, counted)
        return pa.table({"_row": rows["_row"].take(pa.array(order)), "_place": first[digits[order]] + within})

    schema = T.StructType([placed.schema["_row"], T.StructField("_place", T.LongType())])
    return dealt.groupBy("_chunk").cogroup(offsets.groupBy("_chunk")).applyInArrow(move, schema)
