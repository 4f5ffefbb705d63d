"""Sets of 64-bit hashes and their Jaccard similarity, used by the line and shingle similarity joins."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    to_list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    stable_argsort,
)

Numbers = TypeVar("Numbers", np.ndarray, Column)


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum similarity, stored as the fraction ``shared / of`` to avoid rounding errors at the threshold."""

    shared: int
    of: int

    @classmethod
    def at_least(cls, threshold: float) -> JaccardThreshold:
        if not 0.001 <= threshold <= 1:
            raise ValueError(
                f"A Jaccard threshold lies between 0.001 and 1, not at {threshold}"
            )
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def allows(self, num_differences: Numbers, total_size: Numbers) -> Numbers:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        return num_differences * (self.of + self.shared) <= total_size * (
            self.of - self.shared
        )

    def most_differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size that ``allows`` accepts."""
        return total_size * (self.of - self.shared) // (self.of + self.shared)


@dataclass(frozen=True)
class HashSets:
    """A batch of hash sets in a flat array, where set ``s`` is ``values[offsets[s]:offsets[s + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> HashSets:
        """Build sets by deduplicating the hashes within each list."""
        salted = hashes + np.repeat(
            mix64(np.arange(len(offsets) - 1)), np.diff(offsets)
        )
        order = stable_argsort(salted)
        duplicate_indices = np.sort(order[~run_starts(salted[order])])
        return cls(
            np.delete(hashes, duplicate_indices),
            offsets - np.searchsorted(duplicate_indices, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def bitmaps(self, words: np.ndarray | int) -> pa.Array:
        """Build a bitmap of ``words`` integers (a power of two) for each set by toggling one bit per element.

        The Hamming distance of two bitmaps is a lower bound on the symmetric difference size (Sandes et al., 2020).
        """
        widths = np.broadcast_to(words, len(self.sizes))
        offsets = lengths_to_offsets(widths)
        bits = self.values.view(np.int64) & np.repeat(64 * widths - 1, self.sizes)
        bitmaps = np.zeros(offsets[-1], np.int64)
        np.bitwise_xor.at(
            bitmaps, np.repeat(offsets[:-1], self.sizes) + (bits >> 6), 1 << (bits & 63)
        )
        return to_list_array(bitmaps, offsets)

    def similar_to(self, others: HashSets, jaccard: JaccardThreshold) -> np.ndarray:
        """Return whether each set is similar to the set at the same index in ``others``."""
        pair_ids = np.concatenate(
            [parent_indices(self.offsets), parent_indices(others.offsets)]
        )
        salted = np.concatenate([self.values, others.values]) + mix64(pair_ids)
        order = stable_argsort(salted)
        intersection_size = np.bincount(
            pair_ids[order[~run_starts(salted[order])]], minlength=len(self.sizes)
        )
        total_size = self.sizes + others.sizes
        return (intersection_size > 0) & jaccard.allows(
            total_size - 2 * intersection_size, total_size
        )


def unordered_digests(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-independent digest of each list, as a 64-bit part and a 32-bit part."""
    return list_sums(hashes, offsets).view(np.int64), (
        list_sums(mix64(hashes), offsets) >> 32
    ).view(np.int64)


def folded(bitmaps: pa.Array, words: int) -> np.ndarray:
    """XOR-fold ``HashSets.bitmaps`` to ``words`` integers, one row per bitmap. Inputs must be at least that wide."""
    parts = bitmaps.flatten().to_numpy().reshape(-1, words)
    return np.bitwise_xor.reduceat(
        parts, lengths_to_offsets(bitmaps.value_lengths().to_numpy() // words)[:-1]
    )


def bitmap_distance(left: Column, right: Column, words: int) -> Column:
    """Return the Hamming distance of two ``HashSets.bitmaps``, a lower bound on the symmetric difference size."""
    return sum(
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in range(words)
    ).cast("bigint")
