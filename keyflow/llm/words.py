"""Vectorized word tokenization and hashing for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_binary_buffers,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
LOWER_CASE = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
LETTERS_AND_DIGITS = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in LOWER_CASE
)
# BYTE_MASKS[n] keeps the first n bytes (0 to 8) of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes | None = None) -> Words:
        """Apply the byte ``translation`` table, if any, and split on ASCII whitespace. Null texts have no words.

        Each text is terminated by a newline in ``data``.
        """
        raw, text_starts = get_binary_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
        )
        padded = b"".join((raw, b" " * 8))
        data = np.frombuffer(
            padded.translate(translation) if translation else padded, np.uint8
        )
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each span of ``data`` as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        sums = self.read(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) >> 3
        chunk_pos = concat_ranges(1, extra_chunks) << 3
        word_idx = np.repeat(long_idx, extra_chunks)
        # Mix each chunk before adding its position, or a byte difference could cancel out a position difference.
        chunk_hashes = (
            mix64(
                self.read(
                    self.starts[word_idx] + chunk_pos, lengths[word_idx] - chunk_pos
                )
            )
            + chunk_pos.view(np.uint64) * GOLDEN_GAMMA
        )
        sums[long_idx] += list_sums(
            mix64(chunk_hashes), lengths_to_offsets(extra_chunks)
        )
        return mix64(sums)

    def ngrams(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words, and their per-text offsets.

        With ``keep_short``, a text with at least one but fewer than ``width`` words yields one hash of all its words.
        """
        hashes = self.hashes()
        counts = np.diff(self.offsets)
        weights = mix64(np.arange(width)) | np.uint64(1)
        sums = np.zeros_like(hashes)
        for position, weight in enumerate(weights[: len(hashes)]):
            sums[: len(hashes) - position] += hashes[position:] * weight
        ngram_counts = np.maximum(counts - width + 1, 0)
        if keep_short:
            short_idx = np.flatnonzero((counts > 0) & (counts < width))
            weighted = (
                hashes[concat_ranges(self.offsets[short_idx], counts[short_idx])]
                * weights[concat_ranges(0, counts[short_idx])]
            )
            sums[self.offsets[short_idx]] = list_sums(
                weighted, lengths_to_offsets(counts[short_idx])
            )
            ngram_counts[short_idx] = 1
        return mix64(
            sums[concat_ranges(self.offsets[:-1], ngram_counts)]
        ), lengths_to_offsets(ngram_counts)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets into it."""
        spaced = self.data.copy()
        keep_mask = byte_mask(len(self.data), self.starts, self.ends + 1)
        spaced[self.ends] = 0x20
        return spaced[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)

    def spelled(self) -> pa.Array:
        """Return the bytes of each word, for exact comparisons that cannot tolerate hash collisions."""
        in_word = byte_mask(len(self.data), self.starts, self.ends)
        return to_binary_array(
            self.data[in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def cut_from(
        self, texts: pa.Array, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Remove the sorted, disjoint spans ``starts[i]:ends[i]`` (offsets into ``data``) from the source ``texts``."""
        if not len(starts):
            return texts
        raw, text_offsets = get_binary_buffers(texts.cast(pa.string()).fill_null(""))
        newline_counts = np.searchsorted(self.text_starts, starts, "right") - 1
        remaining = raw[
            ~byte_mask(len(raw), starts - newline_counts, ends - newline_counts)
        ]
        result = to_binary_array(
            remaining,
            text_offsets
            - lengths_to_offsets(ends - starts)[
                np.searchsorted(starts, self.text_starts)
            ],
        )
        return pc.if_else(texts.is_valid(), result.view(pa.string()), None)


def byte_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask over ``length`` bytes that is true inside the disjoint, non-empty spans ``starts[i]:ends[i]``."""
    toggles = np.zeros(length + 1, bool)
    toggles[starts] = True
    toggles[ends] ^= True
    return np.logical_xor.accumulate(toggles)[:length]
