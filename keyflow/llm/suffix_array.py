"""Suffix array construction for token sequences by prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

import numpy as np

from keyflow.llm.arrays import run_starts


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each pair of adjacent suffixes.

    The last token must be a unique sentinel. Round ``r`` ranks the suffixes by their first ``2**r`` tokens, and sorts
    only those that are still tied.
    """
    suffix_array = np.argsort(tokens, kind="stable")
    rank = np.empty(len(tokens), np.int32)
    tied = np.arange(len(tokens))
    keys = tokens[suffix_array]
    rank_history = []
    while True:
        is_group_start = run_starts(keys)
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied):
            break
        starts = suffix_array[tied]
        keys = (
            rank[starts].astype(np.int64) << 32
            | rank[starts + (1 << len(rank_history))]
        )
        rank_history.append(rank.copy())
        key_order = np.argsort(keys, kind="stable")
        suffix_array[tied], keys = starts[key_order], keys[key_order]

    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    while rank_history:
        rank = rank_history.pop()
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << len(rank_history)
        )
    return suffix_array, lcp
