"""A bit table of fixed size that tells which 64-bit hashes may be in a column, as a constant Spark expression.

It has the same size for any input, so it can go to every executor.  A hash whose bit is set may still
be missing from the column; an exact join decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_bits(count: int) -> int:
    """Bits that leave most of a table for ``count`` hashes unset, within bounds that suit a constant."""
    return min(max(1 << 20, 1 << (16 * count).bit_length()), 1 << 23)


class BitTable:
    def __init__(self, hashes: DataFrame, column: str, bits: int = 1 << 20):
        self.bits = bits
        bit = F.pmod(F.col(column), F.lit(bits))
        words = (
            hashes.select(F.shiftright(bit, 6).alias("word"), F.pmod(bit, F.lit(64)).cast("int").alias("bit")).distinct()
            .groupBy("word")
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("marks"))
        )
        marks = dict(map(tuple, words.collect()))
        self.words = F.split(F.lit(",".join(str(marks.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>")

    def may_hold(self, value: Column) -> Column:
        bit = F.pmod(value, F.lit(self.bits))
        return F.getbit(self.words[F.shiftright(bit, 6).cast("int")], F.pmod(bit, F.lit(64)).cast("int")) == 1
