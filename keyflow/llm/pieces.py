"""SentencePiece BPE encoding and decoding in vectorized merge rounds.

The distinct words of a block are concatenated into one array of symbols. Each round merges the best pair of every
word (leftmost on ties) and compacts the array; a word is finished once it has no mergeable pairs. The
``sentencepiece`` package is only used to read the model.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from keyflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from keyflow.llm.blocks import Columns, extend

SPACE_MARKER = "▁"
NO_MERGE = 2**30
# Merge rounds are quadratic in word length, so the rare longer word is merged with a heap.
MAX_VECTORIZED_LENGTH = 512
# Detects models that normalize text, collapse spaces, lack byte fallback or are not BPE.
PROBE_TEXT = "  Ｗide ﬁne\ttext,   unbelievably\n tokenizable 12345 \U00010348 "


def encode_pieces(
    documents: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full and add its piece ``ids``, without BOS or EOS ids.

    ``with_decoded`` also adds ``decoded``, the text decoded from these ids. A null or empty text has no ids. Each row,
    including duplicates, is encoded independently of other rows and columns. Empty input gives empty output. A task's
    memory scales with its longest text. Output columns overwrite input columns of the same name.
    """

    def encode(block: pa.RecordBatch) -> Columns:
        ids = model.encode(block["text"])
        return (
            {"ids": ids, "decoded": model.decode(ids)} if with_decoded else {"ids": ids}
        )

    return extend(
        documents,
        encode,
        "ids array<int>, decoded string" if with_decoded else "ids array<int>",
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null array decodes to an empty text. Control ids are skipped, and null or invalid ids decode to the unknown piece.
    """
    return extend(
        df, lambda block: {"decoded": model.decode(block["ids"])}, "decoded string"
    )


def load_model(path: str) -> PieceModel:
    """Load a local model file. Raise ``ValueError`` unless it is BPE with byte fallback and no normalization."""
    processor = SentencePieceProcessor(model_file=path)
    vocab_size = processor.get_piece_size()
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_ids = {
        piece
        for piece in range(vocab_size)
        if processor.is_control(piece) or processor.is_unknown(piece)
    }
    surfaces = {piece: processor.decode([piece]).encode() for piece in special_ids}
    surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
    normal_ids = [piece for piece in range(vocab_size) if piece not in surfaces]
    vocab = {
        processor.id_to_piece(piece).replace(SPACE_MARKER, " "): piece
        for piece in normal_ids
    }
    if any(" " in text.lstrip(" ") or not vocab.keys() >= set(text) for text in vocab):
        raise ValueError(
            f"{path} has pieces that span words or hold unknown characters"
        )

    merges = {
        vocab[text[:split]] * vocab_size + vocab[text[split:]]: piece
        for text, piece in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    }
    ranks = np.unique(
        [-processor.get_score(piece) for piece in merges.values()], return_inverse=True
    )[1]
    characters = {ord(text): piece for text, piece in vocab.items() if len(text) == 1}
    inner_surfaces = surfaces | {piece: text.encode() for text, piece in vocab.items()}
    leading_surfaces = surfaces | {
        piece: text.removeprefix(" ").encode() for text, piece in vocab.items()
    }
    model = PieceModel(
        size=vocab_size,
        unknown_id=processor.unk_id(),
        characters=pd.Index(list(characters)),
        character_ids=np.array([*characters.values(), -1]),
        byte_ids=np.array(byte_ids),
        neighbours=pd.Index(
            list(
                {
                    vocab[left] * vocab_size + vocab[right]
                    for text in vocab
                    for left, right in pairwise(text)
                }
            )
        ),
        pairs=pd.Index(list(merges)),
        pair_ranks=np.append(ranks, NO_MERGE),
        pair_ids=np.array(list(merges.values())),
        surfaces=pa.array(
            [
                table[piece]
                for table in (inner_surfaces, leading_surfaces)
                for piece in range(vocab_size)
            ]
        ),
    )
    if model.encode(pa.array([PROBE_TEXT])).to_pylist() != [
        processor.encode(PROBE_TEXT)
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that leaves text as it is"
        )
    return model


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary as lookup tables. Id pairs are encoded as ``left * size + right``; failed lookups return -1."""

    size: int
    unknown_id: int
    characters: pd.Index
    character_ids: np.ndarray
    byte_ids: np.ndarray
    # Character bigrams that occur in at least one piece.
    neighbours: pd.Index
    # Mergeable pairs, with the rank of each (lowest merges first) and the resulting piece id.
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    # The bytes of every piece inside a text, followed by the bytes of every piece at the start of a text.
    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        texts = pc.replace_substring(
            _decode_utf8(texts.fill_null("").cast(pa.binary())), SPACE_MARKER, " "
        )
        data, text_starts = get_binary_buffers(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_word_start = np.append(data == 0x20, True)
        is_word_start[1:-1] &= data[:-1] != 0x20
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_starts).dictionary_encode()
        pieces = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            pieces.values.to_numpy(),
            pieces.offsets.to_numpy()[np.searchsorted(word_starts, text_starts)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= self.size)] = self.unknown_id
        is_control = (pc.binary_length(self.surfaces).to_numpy() == 0)[ids]
        non_control = np.append(np.flatnonzero(~is_control), len(ids))
        leading_indices = non_control[np.searchsorted(non_control, offsets[:-1])]
        ids[leading_indices[leading_indices < offsets[1:]]] += self.size
        data, piece_starts = get_binary_buffers(self.surfaces.take(ids))
        # Split at control ids so that bytes on either side cannot combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control))
        data, segment_starts = get_binary_buffers(
            _decode_utf8(to_binary_array(data, piece_starts[boundaries]))
        )
        return to_binary_array(
            data, segment_starts[np.searchsorted(boundaries, offsets)]
        ).view(pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self.character_ids[self.characters.get_indexer(code_points)][
            np.cumsum(is_lead_byte) - 1
        ]
        # Out-of-vocabulary characters fall back to byte pieces, which never merge.
        is_symbol = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self.byte_ids[data], char_ids)[is_symbol]
        offsets = lengths_to_offsets(is_symbol)[offsets]

        # No merge can span a bigram that occurs in no piece. Splitting there segments scripts written without spaces.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(symbols[:-1] * self.size + symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        merged = self._merge_in_rounds(symbols, starts[is_short], lengths[is_short])
        if not is_short.all():
            merges = dict(
                zip(
                    self.pairs.tolist(),
                    zip(self.pair_ranks.tolist(), self.pair_ids.tolist()),
                )
            )
            for start, length in zip(starts[~is_short], lengths[~is_short]):
                merged[start : start + length] = self._merge_by_heap(
                    symbols[start : start + length].tolist(), merges
                )
        return to_list_array(
            merged[merged >= 0], lengths_to_offsets(merged >= 0)[offsets]
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to the given words. Return each piece id at its first symbol's position, -1 elsewhere."""
        merged = np.full(len(symbols), -1, np.int32)
        positions = concat_ranges(starts, lengths)
        active = symbols[positions]
        while len(active):
            offsets = lengths_to_offsets(lengths)
            pair_indices = np.append(
                self.pairs.get_indexer(active[:-1] * self.size + active[1:]), -1
            )
            pair_indices[offsets[1:] - 1] = -1
            best_pairs = np.minimum.reduceat(
                self.pair_ranks[pair_indices] << 32 | np.arange(len(active)),
                offsets[:-1],
            )
            can_merge = best_pairs >> 32 != NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            left = best_pairs[can_merge] & 0xFFFFFFFF
            merged[positions[~keep_mask]] = active[~keep_mask]
            active[left], keep_mask[left + 1] = self.pair_ids[pair_indices[left]], False
            active = active[keep_mask]
            positions = positions[keep_mask]
            lengths = lengths[can_merge] - 1
        return merged

    def _merge_by_heap(
        self, symbols: list[int], merges: dict[int, tuple[int, int]]
    ) -> list[int]:
        """Merge one word in the same order as ``_merge_in_rounds``, in O(n log n). ``merges`` maps pairs to (rank, id)."""
        end = len(symbols)
        vocab_size = self.size
        heap = []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        pending_merges: list[tuple[int, int] | None] = [None] * end

        def enqueue_merge(left: int) -> None:
            right = next_pos[left]
            pending_merges[left] = merge = (
                merges.get(symbols[left] * vocab_size + symbols[right])
                if right < end
                else None
            )
            if merge:
                heapq.heappush(heap, merge[0] << 32 | left)

        for position in range(end):
            enqueue_merge(position)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if (merge := pending_merges[left]) and merge[0] == rank:
                right = next_pos[left]
                symbols[left], symbols[right], pending_merges[right] = (
                    merge[1],
                    -1,
                    None,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_merge(left)
                if left:
                    enqueue_merge(prev_pos[left])
        return symbols


def _decode_utf8(values: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array(
            [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
        )
