"""Count each set's *private* elements: those that occur in no set of another group.

The symmetric difference of two sets from different groups includes the private elements of both. This separates
pages that share a template but have distinct content, in time linear in their length and without generating pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    mix64,
    parent_indices,
    run_starts,
    run_starts_and_lengths,
    stable_argsort,
)
from keyflow.llm.blocks import (
    Columns,
    Entries,
    BucketedBatches,
    hash_to_bucket,
    shuffle_and_reduce,
)
from keyflow.llm.sets import HashSets

MULTIPLE_LABELS = -1


def count_private(
    texts: DataFrame, sets_of: Callable[[pa.Array], HashSets], elements: int
) -> DataFrame:
    """Count the ``private`` elements of each ``node``, which occur under no other ``label``. Omit nodes with none.

    ``elements`` is the total size of all sets. Fingerprint collisions can cause undercounting, never overcounting.
    """
    sorted_df = texts.sortWithinPartitions("node")
    emit = partial(_emit_element_entries, sets_of=sets_of)
    partial_counts = shuffle_and_reduce(
        sorted_df,
        emit,
        ("fingerprint", "node", "label"),
        elements,
        _count,
        "node bigint, private bigint",
    )
    return partial_counts.groupBy("node").agg(F.sum("private").alias("private"))


def _emit_element_entries(
    block: pa.RecordBatch, buckets: int, sets_of: Callable[[pa.Array], HashSets]
) -> BucketedBatches:
    """Emit element entries, deduplicating those shared across groups in the block so templates cause no bucket skew."""
    sets = sets_of(block["text"])
    order = stable_argsort(sets.values)
    values = sets.values[order]
    row_idx = parent_indices(sets.offsets)[order]
    node, label = (block[name].to_numpy()[row_idx] for name in ("node", "label"))
    label = _mark_label_conflicts(values, label)
    emit_mask = (label != MULTIPLE_LABELS) | run_starts(values)
    entries = {
        "fingerprint": values[emit_mask] >> 32,
        "node": node[emit_mask],
        "label": label[emit_mask],
    }
    yield hash_to_bucket(values[emit_mask], buckets), entries


def _count(entries: Entries) -> Columns:
    order = stable_argsort(mix64(entries["fingerprint"]))
    is_private = (
        _mark_label_conflicts(entries["fingerprint"][order], entries["label"][order])
        != MULTIPLE_LABELS
    )
    return dict(
        zip(
            ("node", "private"),
            np.unique(entries["node"][order[is_private]], return_counts=True),
        )
    )


def _mark_label_conflicts(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return ``labels`` with ``MULTIPLE_LABELS`` for every run of equal ``values`` that has conflicting labels."""
    run_start = run_starts_and_lengths(values)[0]
    has_conflict = np.zeros(len(values), bool)
    has_conflict[run_start[labels != labels[run_start]]] = True
    return np.where(has_conflict[run_start], MULTIPLE_LABELS, labels)
