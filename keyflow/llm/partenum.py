"""PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006): similar sets in the same size band share a signature.

In each band the feature domain is hashed into *groups* of three *parts*. A set's signatures are its projections onto
each pair of parts in a group. Sets with a different signature differ in at least one element of that group, and sets
that share none of its three signatures differ in at least two. So a set that may differ from a match in k elements
only needs to look up, or *probe*, enough signatures to account for k + 1 differences.

A band has more groups than required. The surplus, a set's *slack*, lets it skip its most frequent signatures, such as
those of boilerplate. Empty projections, which most sets have, are never used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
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
from keyflow.llm.documents import DOC_KEY_COLUMNS
from keyflow.llm.sets import HashSets, JaccardThreshold, unordered_digests

# Band b holds the sizes up to 2**b.
MIN_BAND = 7
MIN_GROUPS = 32
GROUP_SURPLUS = 1.5
SIGNATURES_PER_ELEMENT = 1.2
# Per block and signature, at most twice this many sets are routed to the signature's unsalted bucket.
HOT_SIGNATURE_LIMIT = 8
HOT_FREQUENCY_SENTINEL = 2**31 - 1
# The *slot* encodes a signature's role in its set. From FIRST_GROUP on there are two slots per group of the set's
# own band: the even one if the group has two non-empty signatures, the odd one if it has three.
GUEST, CATCH_ALL, FIRST_GROUP = 0, 1, 2
DIGEST_COLUMNS = ("digest", "digest_rest")


def size_to_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(np.maximum(sizes - 1, 0))[1], MIN_BAND).astype(np.int64)


@dataclass(frozen=True)
class PartitionedSets:
    """A batch of sets, each partitioned for one band. ``parts`` has a row of three hashes per set and group."""

    parts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        sets: HashSets,
        set_indices: np.ndarray,
        bands: np.ndarray,
        jaccard: JaccardThreshold,
    ) -> PartitionedSets:
        required_groups = (jaccard.most_differences(2 << bands) + 1) / 2
        num_groups = np.maximum(
            np.ceil(GROUP_SURPLUS * required_groups).astype(np.int64), MIN_GROUPS
        )
        sizes = sets.sizes[set_indices]
        offsets = lengths_to_offsets(num_groups)
        values = sets.values[concat_ranges(sets.offsets[set_indices], sizes)]
        part_indices = (values >> 33).view(np.int64) * np.repeat(
            3 * num_groups, sizes
        ) >> 31
        parts = np.zeros(3 * offsets[-1], np.uint64)
        np.add.at(parts, part_indices + np.repeat(3 * offsets[:-1], sizes), values)
        return cls(parts.reshape(-1, 3), offsets)

    def group_weights(self) -> np.ndarray:
        """Return the number of differences that the non-empty signatures of each group can account for."""
        non_empty = (self.parts != 0).view(np.int8)
        return np.minimum(non_empty[:, 0] + non_empty[:, 1] + non_empty[:, 2], 2)

    def weights(self) -> np.ndarray:
        """Return the sum of the group weights for each set."""
        return np.diff(lengths_to_offsets(self.group_weights())[self.offsets])


def compute_slack(sets: HashSets, jaccard: JaccardThreshold) -> np.ndarray:
    """Return how many more differences each set can account for than required to match sets of at most its size."""
    partitioned = PartitionedSets.of(
        sets, np.arange(len(sets.sizes)), size_to_band(sets.sizes), jaccard
    )
    return partitioned.weights() - jaccard.most_differences(2 * sets.sizes) - 1


def compute_signatures(
    sets: HashSets, set_indices: np.ndarray, jaccard: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return signature, set index and slot arrays for each selected set's own band and those of its larger matches.

    Signatures outside a set's own band get the ``GUEST`` slot. Very rarely the elements of a set hash to so few
    parts that its slack is negative. It then probes its band's catch-all signature, which is emitted by every set
    that is skewed enough to match it.
    """
    own_bands = size_to_band(sets.sizes[set_indices])
    num_bands = (
        size_to_band(sets.sizes[set_indices] * jaccard.of // jaccard.shared)
        - own_bands
        + 1
    )
    expanded_indices = np.repeat(set_indices, num_bands)
    bands = concat_ranges(own_bands, num_bands)
    is_own_band = concat_ranges(0, num_bands) == 0
    partitioned = PartitionedSets.of(sets, expanded_indices, bands, jaccard)

    parts = partitioned.parts
    parents = parent_indices(partitioned.offsets)
    group = np.arange(len(parts)) - partitioned.offsets[parents]
    slot = np.where(
        is_own_band[parents],
        FIRST_GROUP + 2 * group + (partitioned.group_weights() == 2),
        GUEST,
    )
    projections = ((parts[:, 0] + parts[:, 1] + parts[:, 2])[:, None] - parts).ravel()
    non_empty = np.flatnonzero(projections)
    row, omitted_part = np.divmod(non_empty, 3)
    # The group is not hashed in because the elements of a projection already determine it.
    signatures = mix64(
        projections[non_empty]
        + (3 * bands[parents][row] + omitted_part).view(np.uint64)
    )

    max_skewed_weight = jaccard.most_differences(
        sets.sizes[expanded_indices] * max(3, 2 * jaccard.of / jaccard.shared) + 1
    )
    skewed = np.flatnonzero(partitioned.weights() <= max_skewed_weight)
    return (
        np.concatenate([signatures, mix64(bands[skewed])]),
        np.concatenate([expanded_indices[parents][row], expanded_indices[skewed]]),
        np.concatenate([slot[row], np.where(is_own_band[skewed], CATCH_ALL, GUEST)]),
    )


def find_shared_signatures(
    texts: DataFrame,
    sets_of: Callable[[pa.Array], HashSets],
    jaccard: JaccardThreshold,
    num_elements: int,
) -> DataFrame:
    """Find signatures shared by distinct sets. Return one row per signature and set, with sets identified by digest."""
    return shuffle_and_reduce(
        texts.sortWithinPartitions(*DOC_KEY_COLUMNS).select("text"),
        partial(_signature_entries, sets_of=sets_of, jaccard=jaccard),
        ("fingerprint", "home", "away", "slot", *DIGEST_COLUMNS),
        int(num_elements * SIGNATURES_PER_ELEMENT),
        _keep_shared,
        "digest bigint, digest_rest bigint, slot int, signature bigint, frequency int",
    )


def _signature_entries(
    block: pa.RecordBatch,
    buckets: int,
    sets_of: Callable[[pa.Array], HashSets],
    jaccard: JaccardThreshold,
) -> BucketedBatches:
    """Bucket a block's signatures. Hot ones are already known to be shared, so most of their entries can be salted."""
    sets = sets_of(block["text"])
    digest, digest_rest = unordered_digests(sets.values, sets.offsets)
    distinct_indices = np.unique(digest, return_index=True)[1]
    signatures, set_indices, slot = compute_signatures(
        sets, distinct_indices[sets.sizes[distinct_indices] > 0], jaccard
    )

    order = stable_argsort(signatures)
    is_salted = np.zeros(len(signatures), np.uint64)
    starts, run_lengths = run_starts_and_lengths(signatures[order])
    is_salted[
        order[
            (run_lengths >= 2 * HOT_SIGNATURE_LIMIT)
            & (np.arange(len(order)) - starts >= HOT_SIGNATURE_LIMIT)
        ]
    ] = 1
    base_bucket = hash_to_bucket(signatures, buckets)
    entries = {
        "fingerprint": signatures >> 32,
        "home": base_bucket,
        "away": is_salted,
        "slot": slot,
    }
    salt = int(digest_rest.sum()) % buckets
    yield (base_bucket + is_salted * salt) % buckets, entries | {
        "digest": digest[set_indices],
        "digest_rest": digest_rest[set_indices],
    }


def _keep_shared(entries: Entries) -> Columns:
    signature = entries["home"] << 32 | entries["fingerprint"]
    order = stable_argsort(mix64(signature))
    repeated = order[run_starts_and_lengths(signature[order])[1] > 1]
    # Deduplicate so that a set that appears in several blocks is counted once.
    dedup_key = mix64(
        mix64(signature[repeated])
        + (entries["digest"][repeated] + entries["slot"][repeated]).view(np.uint64)
    )
    order = stable_argsort(dedup_key)
    distinct = np.delete(repeated, order[~run_starts(dedup_key[order])])

    frequency = np.zeros(len(signature), np.int32)
    frequency[distinct] = run_starts_and_lengths(signature[distinct])[1]
    shared = np.flatnonzero(frequency > 1)
    return {name: entries[name][shared] for name in (*DIGEST_COLUMNS, "slot")} | {
        "signature": signature[shared],
        "frequency": np.where(
            entries["away"][shared], HOT_FREQUENCY_SENTINEL, frequency[shared]
        ),
    }


def choose_probes(shared_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Select the shared signatures each ``node`` must probe, skipping the most frequent ones as its slack allows.

    The rarest signature of a group accounts for one difference, and the other two together for a second.
    ``centrality`` measures how much of the set is shared with other sets.
    """
    own_band_df = shared_df.filter(F.col("slot") != GUEST).join(
        sets_df.select(*DIGEST_COLUMNS, "node", "size", "slack"), list(DIGEST_COLUMNS)
    )
    set_window = Window.partitionBy(*DIGEST_COLUMNS)
    group_window = Window.partitionBy(*DIGEST_COLUMNS, "slot").orderBy(
        F.desc("frequency"), "signature"
    )
    has_three_signatures = F.col("slot") % 2 == 1
    is_rarest = F.row_number().over(group_window) == F.when(
        has_three_signatures, 3
    ).otherwise(2)
    candidates_df = own_band_df.withColumns(
        {
            "rarest": is_rarest,
            "cost": F.when(is_rarest, F.col("frequency")).otherwise(
                F.first("frequency").over(group_window)
            ),
        }
    ).filter(
        F.when(F.col("slack") < 0, F.col("slot") == CATCH_ALL).otherwise(
            F.col("slot") >= FIRST_GROUP
        )
    )
    ranked_df = candidates_df.filter(
        F.col("rarest") | has_three_signatures
    ).withColumns(
        {
            "rank": F.dense_rank().over(
                set_window.orderBy(F.desc("cost"), "rarest", "slot")
            ),
            "centrality": F.count("*").over(set_window) / F.col("size"),
        }
    )
    return ranked_df.filter(F.col("rank") > F.col("slack")).select(
        "node", "signature", "centrality"
    )
