"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a small table, for prefiltering join input.

Each value sets a few bits in one 64-bit word. The filter uses just over a byte per value, so it can be broadcast
even when the values are far too large. It has a false positive rate of about 3% and no false negatives.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.skew import fits_broadcast
from keyflow.sources.scratch import materialize

BITS_SET_PER_VALUE = 4
WORDS_PER_BLOCK = 16
VALUES_PER_BLOCK = 128
BLOCK_BYTES = 192
# Above 1/LISTED_SHARE of the broadcast limit, a Bloom filter is faster to build than a broadcast table of the keys.
LISTED_SHARE = 8


def estimate_filter_bytes(value_count: int) -> int:
    """Estimate the memory in bytes needed to broadcast a filter holding ``value_count`` values."""
    return ceil(value_count / VALUES_PER_BLOCK) * BLOCK_BYTES


class MembershipFilter:
    """A Bloom filter of about ``count`` 64-bit ``hashes`` from ``rows``. Check ``estimate_filter_bytes`` first."""

    def __init__(self, rows: DataFrame, hashes: Column, count: int):
        self._count = max(ceil(count / VALUES_PER_BLOCK), 1)
        block, word, bits = self._place(hashes)
        positions_df = rows.select(
            block.alias("_block"), word.alias("word"), bits.alias("bits")
        )
        words = [
            F.expr(f"bit_or(if(word = {word_index}, bits, 0))")
            for word_index in range(WORDS_PER_BLOCK)
        ]
        self._blocks = materialize(
            positions_df.groupBy("_block").agg(F.array(*words).alias("_words"))
        )

    def flag(self, rows: DataFrame, hashes: Column, output_column: str) -> DataFrame:
        """Add ``output_column``, which is false only if the row's hash is definitely not in the filter."""
        block, word, bits = self._place(F.col(output_column))
        joined_df = rows.withColumn(output_column, hashes).join(
            F.broadcast(self._blocks), block == F.col("_block"), "left"
        )
        return joined_df.select(
            *rows.columns,
            F.get("_words", word)
            .bitwiseAND(bits)
            .eqNullSafe(bits)
            .alias(output_column),
        )

    def _place(self, hashes: Column) -> tuple[Column, Column, Column]:
        """Return the block index, word index and bitmask, each derived from a separate part of the hash."""

        def extract_index(shift: int, modulus: int) -> Column:
            return F.pmod(F.shiftrightunsigned(hashes, shift), F.lit(modulus)).cast(
                "int"
            )

        bits = [
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), extract_index(6 * n, 64)
            )
            for n in range(BITS_SET_PER_VALUE)
        ]
        return (
            extract_index(32, self._count),
            extract_index(6 * BITS_SET_PER_VALUE, WORDS_PER_BLOCK),
            reduce(lambda a, b: a.bitwiseOR(b), bits),
        )


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, count: int, size: int | None
) -> DataFrame:
    """Drop most rows of ``table`` that have no match in ``keys``, without shuffling the table.

    ``keys`` has at most ``count`` rows totaling ``size`` bytes, and its column types must match the table's.
    Rows with equal keys are kept or dropped together. If even a Bloom filter is too large, all rows are kept.
    """
    spark = table.sparkSession
    hashes = F.xxhash64(*keys.columns)
    if fits_broadcast(spark, (size or 0) * LISTED_SHARE):
        return table.join(F.broadcast(keys), keys.columns, "left_semi").select(
            *table.columns
        )
    if fits_broadcast(spark, BLOCK_BYTES) and not fits_broadcast(
        spark, estimate_filter_bytes(count)
    ):
        # Duplicates take no space in the filter, and an underestimate only raises the false positive rate.
        count = keys.agg(F.approx_count_distinct(hashes)).first()[0]
    if fits_broadcast(spark, estimate_filter_bytes(count)):
        return (
            MembershipFilter(keys, hashes, count)
            .flag(table, hashes, "_wanted")
            .filter("_wanted")
            .drop("_wanted")
        )
    return table
