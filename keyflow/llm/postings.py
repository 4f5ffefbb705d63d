"""Compressed posting lists with block-max metadata.

A posting list holds the zero-based IDs of the documents in one shard that contain a term, with the term frequency
of each. Lists are split into blocks that can be decoded independently. A block stores two varints per document: the
ID delta and the term frequency. The block header exposes the document range and the maximum *impact* without
decoding. An impact is the contribution to a document's score per unit of term weight.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from keyflow.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

BLOCK_POSTINGS = 64
DOCUMENT_BITS = 16
MAX_DOCUMENTS = 1 << DOCUMENT_BITS
HEADER_DTYPE = np.dtype(
    [
        ("first", "<u2"),
        ("last", "<u2"),
        ("postings", "<u2"),
        ("bytes", "<u2"),
        ("greatest", "<u4"),
    ]
)

# Computes posting impacts from document IDs and term frequencies.
Impacts = Callable[[np.ndarray, np.ndarray], np.ndarray]


def compress(
    offsets: np.ndarray, doc_ids: np.ndarray, term_freqs: np.ndarray, impacts: Impacts
) -> dict[str, pa.Array]:
    """Encode the non-empty posting lists ``offsets[i]:offsets[i + 1]`` as ``headers`` and ``postings`` arrays."""
    block_counts = -(-np.diff(offsets) // BLOCK_POSTINGS)
    block_starts = (
        np.repeat(offsets[:-1], block_counts)
        + concat_ranges(0, block_counts) * BLOCK_POSTINGS
    )
    block_offsets = np.append(block_starts, len(doc_ids))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[block_starts] = doc_ids[block_starts]
    data, byte_offsets = _to_varints(
        np.column_stack([deltas, term_freqs]).astype(np.uint32).ravel()
    )

    headers = np.empty(len(block_starts), HEADER_DTYPE)
    headers["first"], headers["last"] = (
        doc_ids[block_starts],
        doc_ids[block_offsets[1:] - 1],
    )
    headers["postings"], headers["bytes"] = np.diff(block_offsets), np.diff(
        byte_offsets[2 * block_offsets]
    )
    headers["greatest"] = np.maximum.reduceat(
        impacts(doc_ids, term_freqs), block_starts
    )
    return {
        "headers": to_binary_array(
            headers.view(np.uint8),
            lengths_to_offsets(block_counts) * HEADER_DTYPE.itemsize,
        ),
        "postings": to_binary_array(data, byte_offsets[2 * offsets]),
    }


class PostingLists:
    """Reader for a subset of one shard's posting lists. Blocks are decoded lazily on first access.

    A *key* packs a list index and a document ID into one integer, so one binary search covers many lists.
    """

    def __init__(self, headers: pa.Array, postings: pa.Array, impacts: Impacts):
        header_bytes, header_offsets = get_binary_buffers(headers)
        self._headers = header_bytes.view(HEADER_DTYPE)
        self._data = get_binary_buffers(postings)[0]
        self._impacts = impacts
        base_keys = (
            parent_indices(header_offsets // HEADER_DTYPE.itemsize) << DOCUMENT_BITS
        )
        # Append a sentinel block that starts after every key to represent "no block".
        self._firsts = np.append(
            base_keys | self._headers["first"], len(headers) << DOCUMENT_BITS
        )
        self._lasts = base_keys | self._headers["last"]
        self._greatest = np.append(self._headers["greatest"], 0).astype(np.int64)
        self._places, self._bytes = lengths_to_offsets(
            self._headers["postings"]
        ), lengths_to_offsets(self._headers["bytes"])
        # Undecoded postings use their block's last key as a placeholder, which keeps the keys sorted.
        self._keys = np.repeat(self._lasts, self._headers["postings"])
        self._values = np.zeros(len(self._keys), np.int64)
        self.opened = np.zeros(len(self._headers), bool)
        self.greatest = np.maximum.reduceat(
            self._greatest, header_offsets[:-1] // HEADER_DTYPE.itemsize
        )

    def between(
        self, list_ids: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-list posting counts, document IDs and impacts for the document range ``start:end``."""
        start_keys = (list_ids << DOCUMENT_BITS) + start
        end_keys = (list_ids << DOCUMENT_BITS) + end
        first_block = self._lasts.searchsorted(start_keys)
        self._open(
            concat_ranges(
                first_block, self._firsts.searchsorted(end_keys) - first_block
            )
        )
        first_posting = self._keys.searchsorted(start_keys)
        counts = self._keys.searchsorted(end_keys) - first_posting
        indices = concat_ranges(first_posting, counts)
        return counts, self._keys[indices] & MAX_DOCUMENTS - 1, self._values[indices]

    def bounds(self, list_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the block-max impact per list and document without decoding, or 0 if no block spans the document."""
        keys = list_ids[:, None] << DOCUMENT_BITS | doc_ids
        block_ids = self._lasts.searchsorted(keys)
        return self._greatest[block_ids] * (self._firsts[block_ids] <= keys)

    def impacts(self, list_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the exact impact per list and document."""
        keys = list_ids[:, None] << DOCUMENT_BITS | doc_ids
        block_ids = self._lasts.searchsorted(keys)
        self._open(block_ids[self._firsts[block_ids] <= keys])
        indices = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        return self._values[indices] * (self._keys[indices] == keys)

    def _open(self, block_ids: np.ndarray) -> None:
        if self.opened[block_ids].all():
            return
        block_ids = np.unique(block_ids[~self.opened[block_ids]])
        counts = self._headers["postings"][block_ids]
        decoded = _from_varints(
            self._data[
                concat_ranges(self._bytes[block_ids], self._headers["bytes"][block_ids])
            ]
        )
        prefix_sums = lengths_to_offsets(decoded[0::2])
        doc_ids = prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_offsets(counts)[:-1]], counts
        )
        indices = concat_ranges(self._places[block_ids], counts)
        self._keys[indices] = self._keys[indices] & -MAX_DOCUMENTS | doc_ids
        self._values[indices] = self._impacts(doc_ids, decoded[1::2])
        self.opened[block_ids] = True


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode as LEB128 varints (7 bits per byte, lowest first, plus a continuation bit). Return bytes and offsets."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >> shift > 0
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _from_varints(data: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.flatnonzero(data <= 0x7F), prepend=-1)
    return np.add.reduceat(
        (data & 0x7F).astype(np.int64) << 7 * concat_ranges(0, sizes),
        lengths_to_offsets(sizes)[:-1],
    )
