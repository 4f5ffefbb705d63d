"""Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., 2011): exact top-k retrieval within one shard.

Documents are processed in windows of growing size, and the current top k set the score threshold for later ones.
Posting lists whose combined upper bounds are below the threshold are *non-essential*: only the other lists generate
candidates. A candidate is pruned as soon as its partial score plus the block maxima of the unscored lists falls below
the threshold, so most blocks of the long, non-essential lists are never decompressed.
"""

from __future__ import annotations

import numpy as np

from keyflow.llm.postings import PostingLists

FIRST_WINDOW, WINDOW_GROWTH = 256, 4
BOUNDS_BATCH_SIZE = 1 << 20


def top_k_documents(
    postings: PostingLists,
    list_ids: np.ndarray,
    weights: np.ndarray,
    num_docs: int,
    k: int,
    min_score: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` of ``num_docs`` documents that score at least ``min_score``.

    A score is the weighted sum of the impacts in the lists ``list_ids``. Ties go to the lowest document index.
    """
    order = np.argsort(weights * postings.greatest[list_ids], kind="stable")
    list_ids = list_ids[order]
    weights = weights[order]
    cumulative_bounds = np.cumsum(np.append(0, weights * postings.greatest[list_ids]))
    top_docs = scores = np.zeros(0, np.int64)
    threshold = max(min_score, 1)
    start = 0
    window_size = FIRST_WINDOW if min_score <= 1 else num_docs
    while start < num_docs and threshold <= cumulative_bounds[-1]:
        end = min(
            start + min(window_size, BOUNDS_BATCH_SIZE // len(list_ids) + 1), num_docs
        )
        first_essential = cumulative_bounds.searchsorted(threshold) - 1
        counts, doc_indices, impacts = postings.between(
            list_ids[first_essential:], start, end
        )
        partial_scores = np.zeros(end - start, np.int64)
        np.add.at(
            partial_scores,
            doc_indices - start,
            impacts * np.repeat(weights[first_essential:], counts),
        )
        candidates = np.flatnonzero(
            partial_scores + cumulative_bounds[first_essential] >= threshold
        )
        new_docs, new_scores = _score_non_essential(
            postings,
            list_ids[:first_essential],
            weights[:first_essential],
            candidates + start,
            partial_scores[candidates],
            threshold,
        )

        top_docs = np.append(top_docs, new_docs)
        scores = np.append(scores, new_scores)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        top_docs = top_docs[top_indices]
        scores = scores[top_indices]
        if len(top_docs) == k:
            threshold = scores[-1] + 1
        start = end
        window_size = window_size * WINDOW_GROWTH
    return top_docs, scores


def _score_non_essential(
    postings: PostingLists,
    list_ids: np.ndarray,
    weights: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score the non-essential lists and return the candidates that reach ``threshold``, with their total scores.

    Block maxima serve as upper bounds and are replaced by exact impacts, starting from the highest-bound list.
    """
    bounds = postings.bounds(list_ids, candidates)
    scores = scores + weights @ bounds
    num_unscored = len(list_ids)
    batch_size = 1
    while True:
        is_competitive = scores >= threshold
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
        bounds = bounds[:num_unscored, is_competitive]
        if not num_unscored or not len(candidates):
            return candidates, scores
        batch = slice(max(num_unscored - batch_size, 0), num_unscored)
        scores += weights[batch] @ (
            postings.impacts(list_ids[batch], candidates) - bounds[batch]
        )
        num_unscored = batch.start
        batch_size = 2 * batch_size
