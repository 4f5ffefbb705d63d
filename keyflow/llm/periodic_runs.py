"""Detecting and collapsing periodic runs of words, such as the repetition loops of text generators.

Neighbours in the suffix array are the edges of a graph, weighted by their longest common prefix (LCP). As in
Kruskal's algorithm, the edges merge classes of suffixes in order of descending LCP, and each class keeps its
positions in text order. If two positions become adjacent in a class at an LCP of at least their distance, the text
repeats there with that distance as its smallest period, up to one LCP beyond the second position. Every run is
detected exactly once, at its first word.

Runs never span documents, so the operator is a single scan without a shuffle.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    to_struct_list_array,
    merge_intervals,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from keyflow.llm.blocks import Columns, extend
from keyflow.llm.suffix_array import build_suffix_array
from keyflow.llm.words import Words

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"
POSITIONS_PER_CHUNK = 1024

# Positions in ascending order, chunked to bound the cost of an insertion.
Positions = list[list[int]]


def collapse_runs(
    documents: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse each periodic run of words in ``text`` to its first period.

    A run is a maximal span in which words one period apart are identical, with a length of at least ``min_length``
    words and ``min_repeats`` times its smallest period. A word is removed, along with the preceding whitespace, if it
    lies after the first period within any run. Adds ``n_words``, ``n_dropped`` and ``runs`` (0-based ``start``,
    ``length`` and ``period``, all in words), sorted by start and then period. Runs may overlap.

    A null or empty text has no words and is unchanged. Each row's result depends only on its text, so duplicate rows
    and nulls in other columns pass through. Empty input gives empty output. A task needs about 100 times its longest
    text in memory if that text is repetitive. Output columns overwrite input columns of the same name.
    """
    if min_repeats < 2:
        raise ValueError(
            f"A run repeats its period at least twice, not {min_repeats} times"
        )
    kernel = partial(_collapse, min_length=min_length, min_repeats=min_repeats)
    return extend(
        documents,
        kernel,
        f"text string, n_words bigint, n_dropped bigint, runs array<{RUN_TYPE}>",
    )


def most_repeated(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] <= best["length"] * run["period"], best
        ).otherwise(run)

    return F.aggregate(runs, F.lit(None).cast(RUN_TYPE), pick_more_repeated)


def _collapse(block: pa.RecordBatch, min_length: int, min_repeats: int) -> Columns:
    words = Words.of(block["text"])
    start, length, period = _find_runs(words, min_length, min_repeats)
    drop_starts, drop_ends = merge_intervals(start + period, start + length)
    run_offsets = np.searchsorted(start, words.offsets)
    cumulative_dropped = lengths_to_offsets(drop_ends - drop_starts)
    runs = {
        "start": start - words.offsets[parent_indices(run_offsets)],
        "length": length,
        "period": period,
    }
    return {
        "text": words.cut_from(
            block["text"], words.ends[drop_starts - 1], words.ends[drop_ends - 1]
        ),
        "n_words": np.diff(words.offsets),
        "n_dropped": np.diff(
            cumulative_dropped[np.searchsorted(drop_starts, words.offsets)]
        ),
        "runs": to_struct_list_array(runs, run_offsets),
    }


def _find_runs(words: Words, min_length: int, min_repeats: int) -> np.ndarray:
    """Return the start (word index in the block), length and period of every run, in that order."""
    # A run's LCP is its length minus its period, which gives this lower bound for qualifying runs.
    min_lcp = max(ceil(min_length * (min_repeats - 1) / min_repeats), min_repeats - 1)
    text_indices = _texts_with_repeats(words, min_lcp)
    if not len(text_indices):
        return np.zeros((3, 0), np.int64)
    tokens, word_indices = _tokens(words, text_indices)
    suffix_array, lcps = build_suffix_array(tokens)
    edges = np.flatnonzero(lcps >= min_lcp)
    edges = edges[np.argsort(-lcps[edges], kind="stable")]
    candidate_runs = _merge_classes(
        *map(
            memoryview,
            (tokens, suffix_array[edges], suffix_array[edges + 1], lcps[edges]),
        )
    )
    runs = np.fromiter(chain.from_iterable(candidate_runs), np.int64).reshape(-1, 3)
    start, length, period = runs[
        runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])
    ].T
    return np.stack([word_indices[start], length, period])[
        :, np.lexsort((period, start))
    ]


def _texts_with_repeats(words: Words, min_lcp: int) -> np.ndarray:
    """Return the indices of texts that may repeat an n-gram of ``min_lcp`` words. Other texts have no edges."""
    hashes, offsets = words.ngrams(min_lcp)
    index_mask = np.uint64((1 << len(offsets).bit_length()) - 1)
    tagged_hashes = np.sort(
        hashes & ~index_mask | parent_indices(offsets).view(np.uint64)
    )
    return np.unique(tagged_hashes[~run_starts(tagged_hashes)] & index_mask).view(
        np.int64
    )


def _tokens(words: Words, text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a token id and the index in the block for each word of the selected texts.

    Only identical words in the same text share an id. Each text ends with a unique sentinel token.
    """
    sizes = np.diff(words.offsets)[text_indices]
    word_indices = concat_ranges(words.offsets[text_indices], sizes)
    offsets = lengths_to_offsets(sizes)
    word_ids = words.spelled().take(word_indices).dictionary_encode().indices.to_numpy()
    tokens = np.insert(
        parent_indices(offsets) << 32 | word_ids + 1,
        offsets[1:],
        np.arange(len(text_indices)) << 32,
    )
    return tokens, np.insert(word_indices, offsets[1:], -1)


def _merge_classes(
    tokens: memoryview,
    src_suffixes: memoryview,
    dst_suffixes: memoryview,
    lcps: memoryview,
) -> Iterator[tuple[int, int, int]]:
    """Merge classes along the edges, given in descending LCP order, and yield each run's start, length and period.

    Uses union by size, so a position moves at most O(log n) times.
    """
    root = memoryview(np.arange(len(tokens)))
    size = memoryview(np.ones(len(tokens), np.int64))
    classes: dict[int, Positions] = {}
    for src, dst, lcp in zip(src_suffixes, dst_suffixes, lcps):
        large, small = root[src], root[dst]
        if size[large] < size[small]:
            large, small = small, large
        size[large] += size[small]
        members = classes.get(large) or classes.setdefault(large, [[large]])
        incoming = (
            [-inf, *chain.from_iterable(classes.pop(small)), inf]
            if size[small] > 1
            else (-inf, small, inf)
        )
        for i in range(1, len(incoming) - 1):
            position = incoming[i]
            root[position] = large
            prev_pos, next_pos = _insert(members, position)
            # Only neighbours from different classes are new. A run must be left-maximal: the previous word breaks it.
            if (
                prev_pos > incoming[i - 1]
                and position - prev_pos <= lcp
                and tokens[prev_pos - 1] != tokens[position - 1]
            ):
                yield prev_pos, position - prev_pos + lcp, position - prev_pos
            if (
                next_pos < incoming[i + 1]
                and next_pos - position <= lcp
                and tokens[position - 1] != tokens[next_pos - 1]
            ):
                yield position, next_pos - position + lcp, next_pos - position


def _insert(members: Positions, position: int) -> tuple[float, float]:
    """Insert ``position`` and return its predecessor and successor, or ``-inf`` and ``inf`` where there is none."""
    chunk_index = bisect(members, [position], 1) - 1
    chunk = members[chunk_index]
    insert_index = bisect(chunk, position)
    prev_pos = chunk[insert_index - 1] if insert_index else -inf
    if insert_index < len(chunk):
        next_pos = chunk[insert_index]
    else:
        next_pos = (
            members[chunk_index + 1][0] if chunk_index + 1 < len(members) else inf
        )
    chunk.insert(insert_index, position)
    if len(chunk) > POSITIONS_PER_CHUNK:
        members[chunk_index : chunk_index + 1] = (
            chunk[: len(chunk) // 2],
            chunk[len(chunk) // 2 :],
        )
    return prev_pos, next_pos
