"""Bloom filter cascades (Larisch et al., IEEE S&P 2017): exact membership tests over a known universe of keys.

The first filter stores the member keys. The second stores the first filter's false positives, the third stores the
members that match the second, and so on until no false positives remain. The filters are built and queried with
built-in Spark functions and embedded in the query plan, so lookups need no join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.sources.scratch import save, scratch_scope

# Each hash function halves the false positive rate. Using more than the usual one in later filters saves passes.
MIN_HASHES = 4
MAX_BYTES = 64 << 20
# Size of the bitmaps returned by Spark's bitmap_construct_agg.
CHUNK_BYTES = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``64 * size`` bits and ``hashes`` hash functions."""

    seed: int
    hashes: int
    size: int
    bits: bytes = b""

    def holding(self, keys_df: DataFrame) -> BloomFilter:
        """Return a copy populated from the ``key`` column. The bitmap is collected in chunks of ``CHUNK_BYTES``."""
        bit_index = F.explode(
            F.transform(
                self._functions(),
                lambda hash_index: self._bit(F.col("key"), hash_index),
            )
        )
        by_chunk = keys_df.select(bit_index.alias("bit")).groupBy(
            F.expr(f"bit div {8 * CHUNK_BYTES}")
        )
        bitmaps = dict(
            by_chunk.agg(
                F.bitmap_construct_agg(F.col("bit") % (8 * CHUNK_BYTES))
            ).collect()
        )
        chunks = (
            bitmaps.get(chunk_id, bytes(CHUNK_BYTES))
            for chunk_id in range(ceil(8 * self.size / CHUNK_BYTES))
        )
        return replace(self, bits=b"".join(chunks)[: 8 * self.size])

    def passes(self, key: Column) -> Column:
        bitmap = F.lit(self.bits)

        def is_bit_set(hash_index: Column) -> Column:
            bit_index = self._bit(key, hash_index)
            byte = F.substring(bitmap, F.shiftright(bit_index, 3).cast("int") + 1, 1)
            # ISO-8859-1 maps each byte to the code point with the same value.
            return F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), bit_index % 8) == 1

        return F.forall(self._functions(), is_bit_set)

    def _functions(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _bit(self, key: Column, hash_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_index, key), F.lit(64 * self.size)
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> BloomCascade:
        """Build a cascade over ``key`` in ``members_df`` that is exact for every non-null ``key`` in ``universe_df``.

        Uses about ``1.44 * log2(universe size / member count)`` bits per member. Raises ``ValueError`` if it would
        exceed ``max_bytes``. The universe is scanned twice, and only keys that match the first filter are shuffled.
        """
        levels: list[BloomFilter] = []
        with scratch_scope():
            included = save(
                members_df.select("key").dropna().distinct(), keys=F.count("*")
            )
            excluded_df = universe_df.select("key").dropna()
            while n_keys := included.measured["keys"]:
                n_hashes = (
                    MIN_HASHES
                    if levels
                    else max(ceil(log2(excluded_df.count() / n_keys + 1)), MIN_HASHES)
                )
                level = BloomFilter(
                    len(levels), n_hashes, ceil(n_keys * n_hashes / log(2) / 64)
                )
                if (
                    8 * sum(bloom_filter.size for bloom_filter in (*levels, level))
                    > max_bytes
                ):
                    raise ValueError(
                        f"The filters for these keys need more than max_bytes={max_bytes}"
                    )
                levels.append(level.holding(included.rows))
                false_positives_df = excluded_df.filter(
                    levels[-1].passes(F.col("key"))
                ).distinct()
                if len(levels) == 1:
                    false_positives_df = false_positives_df.exceptAll(included.rows)
                included, excluded_df = (
                    save(false_positives_df, keys=F.count("*")),
                    included.rows,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe. A match counts unless later levels mark it a false positive."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
