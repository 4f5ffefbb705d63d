"""Candidate generation for an exact Jaccard join using prefix, length and positional filters (Xiao et al., WWW 2008).

Under a global token ordering, similar sets must share one of their first few tokens, their *prefixes*. Sorting rare
tokens first keeps the inverted lists short. A token's position in the prefix bounds the size of any matching set
that shares no earlier token, and a bitmap filter prunes most of the remaining pairs. A bitmap can detect only about
half as many differences as it has bits, so larger sets use wider bitmaps.

Each set is a row with ``size``, ``prefix`` and ``bitmap``, ordered chronologically by ``doc_id`` and ``line_no``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    split_by_cost,
    concat_ranges,
    run_starts,
    run_starts_and_lengths,
    stable_argsort,
)
from keyflow.llm.blocks import (
    BUCKET_ENTRIES,
    Columns,
    Entries,
    BucketedBatches,
    blocks,
    hash_to_bucket,
    shuffle_and_reduce,
)
from keyflow.llm.sets import HashSets, JaccardThreshold, folded

# Tokens hash to 2**22 counters regardless of vocabulary size. Token order affects only speed, not correctness.
SHEETS, SHEET_SIZE = 1024, 4096
COUNTER_MASK = SHEETS * SHEET_SIZE - 1
LEVELS_PER_DOUBLING = 1.5
TOP_LEVEL = 63
SEEN_ONCE = 1
# Bitmap widths in 64-bit words. Each set uses the narrowest with BITS_PER_DIFFERENCE bits per allowed difference.
BITMAP_WIDTHS = (4, 16, 64)
MIN_BITMAP_WIDTH = BITMAP_WIDTHS[0]
BITS_PER_DIFFERENCE = 3
# Tokens that occur in more sets than this are salted across multiple cells.
CELL_SETS = 250_000
PAIRS_AT_ONCE = 500_000
FIRST_WAVE = 64
LISTED, PROBING = 1, 2
ENTRY_FIELDS = ("cell", "role", "doc_id", "line_no", "size", "position")
CANDIDATE_SCHEMA = "doc_id bigint, line_no int, other_id bigint, other_line_no int, distance int, more boolean"


def hashes_to_tokens(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to 32 bits, which is enough for candidate generation."""
    return (hashes >> 32).view(np.int64)


def frequency_levels(
    df: DataFrame, get_tokens: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return a 4 MB lookup table of log-scaled token frequencies in ``df``, with one entry per hashed counter."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(SHEETS * SHEET_SIZE, np.uint32)
        for block in blocks(batches):
            np.add.at(counters, get_tokens(block) & COUNTER_MASK, np.uint32(1))
        nonzero = np.flatnonzero(counters != 0)
        offsets = np.searchsorted(nonzero, np.arange(SHEETS + 1) * SHEET_SIZE)
        indices = to_binary_array((nonzero % SHEET_SIZE).astype(np.uint16), offsets)
        counts = to_binary_array(counters[nonzero], offsets)
        yield pa.record_batch(
            {"sheet": np.arange(SHEETS), "places": indices, "counts": counts}
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(SHEET_SIZE, np.int64))
        for batch in batches:
            for shard, indices, counts in zip(*batch.to_pydict().values()):
                totals[shard][np.frombuffer(indices, np.uint16)] += np.frombuffer(
                    counts, np.uint32
                )
        for shard, total in totals.items():
            levels = np.minimum(
                LEVELS_PER_DOUBLING * np.log2(total + 1), TOP_LEVEL
            ).astype(np.uint8)
            yield pa.record_batch({"sheet": [shard], "levels": [levels.tobytes()]})

    partial_counts = df.mapInArrow(
        count_tokens, "sheet bigint, places binary, counts binary"
    ).repartition("sheet")
    table = np.zeros((SHEETS, SHEET_SIZE), np.uint8)
    for shard, levels in partial_counts.mapInArrow(
        merge_counts, "sheet bigint, levels binary"
    ).collect():
        table[shard] = np.frombuffer(levels, np.uint8)
    return table.ravel()


def describe_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    jaccard: JaccardThreshold,
) -> Columns:
    """Compute ``size``, ``prefix`` and ``bitmap`` of non-empty token lists; ``spread`` flags a salted prefix token."""
    sort_keys = (
        parent_indices(offsets) << 38
        | levels[tokens & COUNTER_MASK].astype(np.int64) << 32
        | tokens
    )
    sort_keys.sort()
    sort_keys = sort_keys[run_starts(sort_keys)]
    sets = HashSets(
        (sort_keys & 0xFFFFFFFF).view(np.uint64),
        np.searchsorted(sort_keys, np.arange(len(offsets)) << 38),
    )
    prefix_lengths = sets.sizes * (jaccard.of - jaccard.shared) // jaccard.of + 1
    max_match_size = sets.sizes * jaccard.of // jaccard.shared
    return {
        "size": sets.sizes,
        "prefix": to_list_array(
            sort_keys[concat_ranges(sets.offsets[:-1], prefix_lengths)].astype(
                np.int32
            ),
            lengths_to_offsets(prefix_lengths),
        ),
        "bitmap": sets.bitmaps(
            np.take(
                BITMAP_WIDTHS, np.searchsorted(_size_limits(jaccard), max_match_size)
            )
        ),
        "spread": _cell_counts(
            levels, sort_keys[sets.offsets[:-1] + prefix_lengths - 1]
        )
        > 1,
    }


def first_candidates(
    sets: DataFrame,
    num_prefix_tokens: int,
    levels: np.ndarray,
    jaccard: JaccardThreshold,
) -> DataFrame:
    """Find one earlier candidate set in the cell of each prefix token; ``more`` is true if there may be others."""
    search = partial(_search, jaccard=jaccard, words=MIN_BITMAP_WIDTH, stop_early=True)
    fields = (*ENTRY_FIELDS, *_bitmap_fields(MIN_BITMAP_WIDTH))
    return shuffle_and_reduce(
        sets,
        partial(_emit_to_single_cell, levels=levels),
        fields,
        num_prefix_tokens,
        search,
        CANDIDATE_SCHEMA,
    )


def find_all_candidates(
    probes: DataFrame, sets: DataFrame, levels: np.ndarray, jaccard: JaccardThreshold
) -> DataFrame:
    """Find all earlier sets that pass the filters for each probe. ``probes`` must not be empty.

    Each bitmap width is searched separately, against only the sets that pass the length filter for its probes.
    """
    size = F.col("size").cast("bigint")
    size_limits = _size_limits(jaccard)
    candidate_dfs = []
    for words, lower, upper in zip(
        BITMAP_WIDTHS, [0, *size_limits], [*size_limits, 2**31]
    ):
        probe_df = probes.filter(size.between(lower + 1, upper))
        if probe_df.isEmpty():
            continue
        length_filter = (size * jaccard.of >= (lower + 1) * jaccard.shared) & (
            size * jaccard.shared <= upper * jaccard.of
        )
        indexed_df = sets.filter(length_filter)
        combined_df = probe_df.selectExpr("*", f"{PROBING} AS role").unionByName(
            indexed_df.selectExpr("*", f"{LISTED} AS role")
        )
        probe_levels = frequency_levels(probe_df.select("prefix"), _prefix_tokens)
        emit = partial(_emit_to_grid, levels=levels, demand=probe_levels, words=words)
        search = partial(_search, jaccard=jaccard, words=words, stop_early=False)
        # Scale the entry count by bitmap width to keep memory per bucket constant.
        num_entries = (
            indexed_df.agg(F.sum(F.size("prefix"))).first()[0]
            * words
            // MIN_BITMAP_WIDTH
        )
        candidate_dfs.append(
            shuffle_and_reduce(
                combined_df,
                emit,
                (*ENTRY_FIELDS, *_bitmap_fields(words)),
                num_entries,
                search,
                CANDIDATE_SCHEMA,
            )
        )
    return reduce(DataFrame.union, candidate_dfs)


def _size_limits(jaccard: JaccardThreshold) -> list[int]:
    """Return the maximum set size supported by each of the ``BITMAP_WIDTHS`` except the last."""
    bits_per_element = (
        2
        * BITS_PER_DIFFERENCE
        * max(jaccard.of - jaccard.shared, 1)
        / (jaccard.of + jaccard.shared)
    )
    return [int(64 * words / bits_per_element) for words in BITMAP_WIDTHS[:-1]]


def _bitmap_fields(words: int) -> list[str]:
    return [f"bitmap_{word}" for word in range(words)]


def _cell_counts(levels: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    cells_by_level = np.ceil(
        (2 ** (np.arange(TOP_LEVEL + 1) / LEVELS_PER_DOUBLING) - 1) / CELL_SETS
    ).astype(np.int64)
    return cells_by_level[levels[tokens & COUNTER_MASK]]


def _prefix_tokens(block: pa.RecordBatch) -> np.ndarray:
    return block["prefix"].flatten().to_numpy().astype(np.int64)


def _build_prefix_entries(
    block: pa.RecordBatch, token_indices: np.ndarray, words: int
) -> tuple[Entries, np.ndarray]:
    """Return an entry for each selected prefix token, and a salt derived from its set's key."""
    offsets = lengths_to_offsets(block["prefix"].value_lengths().to_numpy())
    row_idx = parent_indices(offsets)[token_indices]
    columns = {
        name: block[name].to_numpy().astype(np.int64)
        for name in ("doc_id", "line_no", "size")
    }
    columns |= dict(zip(_bitmap_fields(words), folded(block["bitmap"], words).T))
    salt = (
        mix64(mix64(columns["doc_id"]).view(np.int64) + columns["line_no"]) >> 1
    ).view(np.int64)
    return {name: values[row_idx] for name, values in columns.items()} | {
        "position": token_indices - offsets[row_idx]
    }, salt[row_idx]


def _emit_to_single_cell(
    block: pa.RecordBatch, buckets: int, levels: np.ndarray
) -> BucketedBatches:
    tokens = _prefix_tokens(block)
    token_indices = np.flatnonzero(levels[tokens & COUNTER_MASK] > SEEN_ONCE)
    entries, salt = _build_prefix_entries(block, token_indices, MIN_BITMAP_WIDTH)
    cell = mix64(
        (salt % _cell_counts(levels, tokens[token_indices]) << 32)
        + tokens[token_indices]
    )
    yield hash_to_bucket(cell, buckets), entries | {
        "cell": cell >> 32,
        "role": np.full(len(cell), LISTED | PROBING),
    }


def _emit_to_grid(
    block: pa.RecordBatch,
    buckets: int,
    levels: np.ndarray,
    demand: np.ndarray,
    words: int,
) -> BucketedBatches:
    """Replicate entries over each token's grid of cells: probes across a row, indexed sets across a column."""
    tokens = _prefix_tokens(block)
    token_indices = np.flatnonzero(demand[tokens & COUNTER_MASK])
    tokens = tokens[token_indices]
    role = np.repeat(
        block["role"].to_numpy().astype(np.int64), block["prefix"].value_lengths()
    )[token_indices]
    is_probe = role == PROBING
    num_rows = _cell_counts(demand, tokens)
    num_columns = _cell_counts(levels, tokens)
    num_replicas = np.where(is_probe, num_columns, num_rows)
    for chunk in split_by_cost(
        num_replicas, BUCKET_ENTRIES * MIN_BITMAP_WIDTH // words
    ):
        idx = np.repeat(chunk, num_replicas[chunk])
        replica = concat_ranges(0, num_replicas[chunk])
        entries, salt = _build_prefix_entries(block, token_indices[idx], words)
        row = np.where(is_probe[idx], salt % num_rows[idx], replica)
        column = np.where(is_probe[idx], replica, salt % num_columns[idx])
        cell = mix64(
            mix64(row * num_columns[idx] + column).view(np.int64) + tokens[idx]
        )
        yield hash_to_bucket(cell, buckets), entries | {
            "cell": cell >> 32,
            "role": role[idx],
        }


def _search(
    entries: Entries, jaccard: JaccardThreshold, words: int, stop_early: bool
) -> Columns:
    """Scan each probe's candidates in growing batches. Early stopping makes near-duplicate groups almost linear."""
    index = _InvertedLists(entries, jaccard, words)
    batch_size = PAIRS_AT_ONCE * MIN_BITMAP_WIDTH // words
    probes = np.flatnonzero(index.entries["role"] & PROBING)
    start, end = index.partner_ranges(probes)
    results, scan_size = [], FIRST_WAVE
    while not results or len(probes):
        counts = np.clip(end - start, 0, scan_size)
        unfinished = start + counts < end
        for chunk in split_by_cost(counts, batch_size):
            probe_idx = np.repeat(chunk, counts[chunk])
            candidate = index.listed[concat_ranges(start[chunk], counts[chunk])]
            passed, distance = index.filter(probes[probe_idx], candidate)
            order = np.lexsort((distance, probe_idx[passed]))
            probe_idx = probe_idx[passed[order]]
            candidate = candidate[passed[order]]
            distance = distance[order]
            has_more = unfinished[probe_idx] | (
                run_starts_and_lengths(probe_idx)[1] > 1
            )
            selected = run_starts(probe_idx) if stop_early else slice(None)
            results.append(
                (
                    probes[probe_idx][selected],
                    candidate[selected],
                    distance[selected],
                    has_more[selected],
                )
            )
            if stop_early:
                unfinished[probe_idx] = False
        probes = probes[unfinished]
        start = (start + counts)[unfinished]
        end = end[unfinished]
        scan_size = min(4 * scan_size, batch_size)

    probe, candidate, distance, has_more = map(np.concatenate, zip(*results))
    doc_id = index.entries["doc_id"]
    line_no = index.entries["line_no"]
    probe_keys = {"doc_id": doc_id[probe], "line_no": line_no[probe]}
    return probe_keys | {
        "other_id": doc_id[candidate],
        "other_line_no": line_no[candidate],
        "distance": distance,
        "more": has_more,
    }


class _InvertedLists:
    """Inverted index over the entries of one bucket, sorted by cell and set size."""

    def __init__(self, entries: Entries, jaccard: JaccardThreshold, words: int):
        order = stable_argsort(
            (entries["cell"] << 32 | entries["size"]).view(np.uint64)
        )
        self.bitmaps = np.column_stack(
            [entries.pop(name) for name in _bitmap_fields(words)]
        ).view(np.uint64)[order]
        self.entries = {name: entries.pop(name)[order] for name in list(entries)}
        self.jaccard, self.size = jaccard, self.entries["size"]
        self.listed = np.flatnonzero(self.entries["role"] & LISTED)
        # Positional filter: earlier tokens are not shared, which bounds the overlap and thus the size of a match.
        max_overlap = self.size - self.entries["position"]
        self.largest_partner = (
            max_overlap * (jaccard.of + jaccard.shared) // jaccard.shared - self.size
        )
        self.most_differences = jaccard.most_differences(
            self.size + self.largest_partner
        )
        self.folded = np.bitwise_xor.reduce(self.bitmaps, axis=1)

    def partner_ranges(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``listed`` that is in each probe's cell and passes the length filter."""
        cells = self.entries["cell"] << 31
        keys = (cells | self.size)[self.listed]
        min_match_size = -(-self.size * self.jaccard.shared // self.jaccard.of)
        start = np.searchsorted(keys, (cells | min_match_size)[probes])
        return start, np.searchsorted(
            keys, (cells + self.largest_partner)[probes], "right"
        )

    def filter(
        self, probe: np.ndarray, candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and bitmap distances of possibly similar pairs whose candidate precedes the probe."""
        coarse_distance = np.bitwise_count(self.folded[probe] ^ self.folded[candidate])
        prefiltered = np.flatnonzero(coarse_distance <= self.most_differences[probe])
        probe = probe[prefiltered]
        candidate = candidate[prefiltered]
        doc_id = self.entries["doc_id"]
        line_no = self.entries["line_no"]
        same_document = doc_id[candidate] == doc_id[probe]
        is_earlier = np.where(
            same_document,
            line_no[candidate] < line_no[probe],
            doc_id[candidate] < doc_id[probe],
        )
        eligible = np.flatnonzero(
            is_earlier & (self.size[probe] <= self.largest_partner[candidate])
        )
        probe = probe[eligible]
        candidate = candidate[eligible]
        distance = np.bitwise_count(self.bitmaps[probe] ^ self.bitmaps[candidate]).sum(
            axis=1, dtype=np.int64
        )
        may_match = self.jaccard.allows(
            distance, self.size[probe] + self.size[candidate]
        )
        return prefiltered[eligible[may_match]], distance[may_match]
