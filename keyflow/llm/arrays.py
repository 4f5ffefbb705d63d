"""NumPy helpers for flattened ragged arrays. ``offsets`` holds each list's start index, then the total length."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-distributed unsigned values. Distinct inputs never collide."""
    hashes = values.view(np.uint64) + GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= MIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_by_cost(costs: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split the indices into contiguous chunks whose total cost exceeds ``limit`` by at most one item."""
    return np.split(
        np.arange(len(costs)),
        np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // limit)) + 1,
    )


def list_sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, modulo 2**64."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_starts_and_lengths(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the start index and length of its run of equal rows."""
    starts = np.flatnonzero(run_starts(*columns))
    lengths = np.diff(starts, append=len(columns[0]))
    return np.repeat(starts, lengths), np.repeat(lengths, lengths)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals into sorted, disjoint ones. Intervals that are only adjacent are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, several times faster than NumPy's for values that differ in their high bits.

    ``sort`` is vectorized and ``argsort`` is not, so the indices are packed into the low bits before sorting.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    approx_order = (packed & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, without copying the bytes."""
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32)[
        strings.offset :
    ][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one list."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from flattened values, or from the rows of a matrix if ``offsets`` is omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.ravel())


def to_struct_list_array(
    fields: Mapping[str, np.ndarray], offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow ``list<struct>`` array from flattened field values and offsets."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), -1)
