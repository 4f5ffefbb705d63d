"""Near-duplicate document detection using an exact Jaccard join on word shingles, then connected components.

Documents with the same shingle set form one *node*. Candidate pairs come from shared PartEnum signatures and are
generated in two rounds, to avoid enumerating all pairs in a large group of near-duplicates:

1. Compare each node with the most central nodes that probe its signatures. This connects most of each group.
2. Compare all remaining candidates that are in different components. No other pair can affect the result.

Pages built from the same template share signatures without being similar. When many unconnected nodes probe a
signature, those with too many private shingles are *mutually dissimilar*, so round 2 skips pairs among them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.blocks import Columns, map_blocks, materialize
from keyflow.llm.documents import DOC_KEY_COLUMNS, select_documents_by_key, select_texts
from keyflow.llm.partenum import (
    DIGEST_COLUMNS,
    choose_probes,
    find_shared_signatures,
    compute_slack,
)
from keyflow.llm.private_elements import count_private
from keyflow.llm.sets import (
    HashSets,
    JaccardThreshold,
    bitmap_distance,
    unordered_digests,
)
from keyflow.llm.words import LOWER_CASE, Words
from keyflow.operators.families import find_families
from keyflow.operators.skew import salted_join, skew_join
from keyflow.sources.scratch import tidy

BITMAP_WORDS = 16
PIVOTS_TRIED = 3
# Pairs within a component larger than this are never enumerated.
SMALL_COMPONENT_SIZE = 16
# Above this many small-component nodes probing a signature, pruning dissimilar nodes is cheaper than pairing them all.
SMALL_CROWD = 64
SINGLETON_PARTITION = 2**63 - 1
SUMMARY_SCHEMA = "doc_id bigint, text_key bigint, digest bigint, digest_rest bigint, size bigint, slack int, bitmap array<bigint>"


@tidy
def near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``component_size`` and ``set_id`` per row.

    A document's shingles are its distinct n-grams of ``width`` words, with A-Z lowercased; a shorter text is one
    shingle. Documents match if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, ``component_size`` is its row count, and ``set_id`` is the smallest
    ``doc_id`` with the same shingle set.

    Text that is null or has no words has no shingles and matches nothing. Duplicate rows match each other. Rows with
    a null ID are included but never supply the component ID. Other columns are not read, and empty input returns no
    rows. Each task needs memory of about 30 times the size of its longest text.
    """
    join = _SimilarityJoin(documents, threshold, width)
    labels = join.components().select(*DIGEST_COLUMNS, "label", "set_id")
    members = materialize(
        skew_join(
            join.summaries.filter("size > 0").drop("slack", "bitmap"),
            labels,
            DIGEST_COLUMNS,
        )
    ).rows
    components = members.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("rows")
    )
    clustered_docs = skew_join(members, materialize(components).rows, "label")
    columns = ("size AS n_shingles", "component_id", "rows AS component_size", "set_id")
    empty_docs = join.summaries.filter("size = 0").select(
        *DOC_KEY_COLUMNS, "size", "doc_id", F.lit(1), "doc_id"
    )
    return clustered_docs.selectExpr(*DOC_KEY_COLUMNS, *columns).union(empty_docs)


@tidy
def similar_sets(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return all similar pairs of distinct ``near_duplicate_groups`` sets, as ``set_id`` and a larger ``other_id``.

    Exact duplicates add no rows, but n mutually similar sets produce n * (n - 1) / 2 pairs. Use
    ``near_duplicate_groups`` to avoid this if only the groups are needed. A set with only null IDs sorts first.
    """
    join = _SimilarityJoin(documents, threshold, width)
    edges = join.links()
    set_ids = join.nodes.select("node", "set_id")
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, set_ids.toDF(endpoint, f"{endpoint}_id"), endpoint)
    sorted_ids = F.sort_array(F.array("src_id", "dst_id"))
    return edges.select(sorted_ids[0].alias("set_id"), sorted_ids[1].alias("other_id"))


@tidy
def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one row with the smallest document ID per ``near_duplicate_groups`` group, preserving all columns."""
    groups = near_duplicate_groups(documents, threshold, width)
    return select_documents_by_key(
        documents, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _shingle_sets(texts: pa.Array, width: int) -> HashSets:
    return HashSets.of(*Words.of(texts, LOWER_CASE).ngrams(width, keep_short=True))


def _summarize(
    block: pa.RecordBatch,
    sets_of: Callable[[pa.Array], HashSets],
    jaccard: JaccardThreshold,
) -> Columns:
    sets = sets_of(block["text"])
    return {
        **{name: block[name] for name in DOC_KEY_COLUMNS},
        **dict(zip(DIGEST_COLUMNS, unordered_digests(sets.values, sets.offsets))),
        "size": sets.sizes,
        "slack": compute_slack(sets, jaccard),
        "bitmap": sets.bitmaps(BITMAP_WORDS),
    }


def _with_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in columns or df.columns}
    )


class _SimilarityJoin:
    """Jaccard self-join state: per-row ``summaries``, ``nodes`` for the distinct sets, and their shared signatures."""

    def __init__(self, documents: DataFrame, threshold: float, width: int):
        if width < 1:
            raise ValueError(f"A shingle has at least one word, not {width}")
        self.texts = select_texts(documents)
        self.jaccard = JaccardThreshold.at_least(threshold)
        self.sets_of = partial(_shingle_sets, width=width)
        summarize = partial(_summarize, sets_of=self.sets_of, jaccard=self.jaccard)
        summaries = materialize(
            map_blocks(self.texts, summarize, SUMMARY_SCHEMA), shingles=F.sum("size")
        )
        self.summaries = summaries.rows
        num_shingles = summaries.measured["shingles"] or 0
        self.nodes = materialize(
            self.summaries.filter("size > 0")
            .groupBy(*DIGEST_COLUMNS)
            .agg(
                F.min(F.struct(*DOC_KEY_COLUMNS, "size", "slack", "bitmap")).alias(
                    "first"
                ),
                F.min("doc_id").alias("set_id"),
            )
            .select(
                F.monotonically_increasing_id().alias("node"),
                *DIGEST_COLUMNS,
                "set_id",
                "first.*",
            )
        ).rows
        self.shared = materialize(
            find_shared_signatures(self.texts, self.sets_of, self.jaccard, num_shingles)
        ).rows
        self.probes = materialize(choose_probes(self.shared, self.nodes)).rows

    def components(self) -> DataFrame:
        """Return every node with its connected component ``label``."""
        edges = self._verified(materialize(self._pivot_pairs(self.probes)).rows)
        labels = self._labels(edges)
        remaining = materialize(
            self._pairs_across(self.probes, self._shelve_loners(labels)),
            pairs=F.count("*"),
        )
        return (
            self._labels(edges.union(self._verified(remaining.rows)))
            if remaining.measured["pairs"]
            else labels
        )

    def links(self) -> DataFrame:
        """Return each edge of the similarity graph once, as ``src`` and ``dst``."""
        initial_labels = self.nodes.selectExpr(
            *DIGEST_COLUMNS, "node", "node AS label", "-1L AS shelf"
        )
        return self._verified(
            materialize(
                self._pairs_across(self.probes, self._shelve_loners(initial_labels))
            ).rows
        )

    def _pivot_pairs(self, probes: DataFrame) -> DataFrame:
        tie_break = F.hash("node") * 1e-15
        pivots = probes.groupBy("signature").agg(
            F.max_by("node", F.col("centrality") + tie_break).alias("other_node")
        )
        pairs = (
            skew_join(probes, pivots, "signature")
            .select("node", "other_node")
            .filter("node != other_node")
        )
        sketches = self.nodes.select("node", "size", "bitmap")
        pairs = materialize(pairs.distinct().join(sketches, "node")).rows
        candidates = skew_join(
            pairs, _with_other_prefix(sketches), "other_node"
        ).filter(self._may_link())
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(_distance(), "other_node")
        )
        return (
            candidates.select("node", "other_node", rank.alias("rank"))
            .filter(F.col("rank") <= PIVOTS_TRIED)
            .drop("rank")
        )

    def _shelve_loners(self, labels: DataFrame) -> DataFrame:
        """Assign one ``shelf`` partition to nodes whose private shingles exceed their share of allowed differences."""
        probes = self.probes.join(labels.filter("shelf < 0"), "node").select(
            "signature", "node", "label"
        )
        counts = probes.groupBy("signature").count()
        hot_signatures = materialize(
            counts.filter(F.col("count") > SMALL_CROWD), signatures=F.count("*")
        )
        if not hot_signatures.measured["signatures"]:
            return labels
        members = (
            skew_join(probes, hot_signatures.rows, "signature", "left_semi")
            .select("node", "label")
            .distinct()
        )
        hot_nodes = materialize(
            members.join(self.nodes.select("node", "size", *DOC_KEY_COLUMNS), "node"),
            shingles=F.sum("size"),
        )
        private_counts = count_private(
            self._texts_of(hot_nodes.rows, "label"),
            self.sets_of,
            hot_nodes.measured["shingles"],
        )
        dissimilar_nodes = private_counts.join(hot_nodes.rows, "node").filter(
            ~self.jaccard.allows(F.col("private"), F.col("size"))
        )
        reassigned = labels.join(
            dissimilar_nodes.select(
                "node", F.lit(SINGLETON_PARTITION).alias("moved_to")
            ),
            "node",
            "left",
        )
        return materialize(
            reassigned.withColumn("shelf", F.coalesce("moved_to", "shelf")).drop(
                "moved_to"
            )
        ).rows

    def _pairs_across(self, probes: DataFrame, labels: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs, skipping those within the same non-negative ``shelf``."""
        probed = skew_join(
            self.shared, probes.select("signature").distinct(), "signature", "left_semi"
        )
        postings = materialize(
            probed.join(labels, list(DIGEST_COLUMNS)).select(
                "signature", "node", "label", "shelf"
            )
        ).rows
        mixed_signatures = (
            postings.groupBy("signature")
            .agg((F.min("label") != F.max("label")).alias("mixed"))
            .filter("mixed")
        )
        sketches = self.nodes.select("node", "size", "bitmap")
        postings = materialize(
            skew_join(postings, mixed_signatures, "signature", "left_semi").join(
                sketches, "node"
            )
        ).rows

        partitions = postings.select(
            "signature", F.col("shelf").alias("other_shelf")
        ).distinct()
        probe_df = skew_join(
            postings.join(probes, ["node", "signature"], "left_semi"),
            partitions,
            "signature",
        )
        probe_df = probe_df.filter(
            (F.col("other_shelf") != F.col("shelf")) | (F.col("shelf") < 0)
        )
        indexed_df = _with_other_prefix(
            postings, "node", "label", "shelf", "size", "bitmap"
        )
        pairs = salted_join(indexed_df, probe_df, ["signature", "other_shelf"])
        cross_component_pairs = pairs.filter(
            "label != other_label AND (other_size, other_node) < (size, node)"
        )
        return (
            cross_component_pairs.filter(self._may_link())
            .select("node", "other_node")
            .distinct()
        )

    def _may_link(self) -> Column:
        size = F.col("size")
        other_size = F.col("other_size")
        return self.jaccard.allows(
            F.abs(size - other_size), size + other_size
        ) & self.jaccard.allows(_distance(), size + other_size)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose full shingle sets meet the threshold, as ``src`` and ``dst``."""
        sets_of, jaccard = self.sets_of, self.jaccard

        def verify_pairs(block: pa.RecordBatch) -> Columns:
            is_similar = sets_of(block["text"]).similar_to(
                sets_of(block["other_text"]), jaccard
            )
            return {
                "src": block["node"].filter(is_similar),
                "dst": block["other_node"].filter(is_similar),
            }

        endpoints = pairs.select(
            F.explode(F.array("node", "other_node")).alias("node")
        ).distinct()
        texts = self._texts_of(self.nodes.join(endpoints, "node"))
        text_pairs = skew_join(pairs, _with_other_prefix(texts), "other_node").join(
            texts, "node"
        )
        return materialize(
            map_blocks(text_pairs, verify_pairs, "src bigint, dst bigint")
        ).rows

    def _texts_of(self, nodes: DataFrame, *extra_columns: str) -> DataFrame:
        node_keys = nodes.select(
            "node", *extra_columns, F.struct(*DOC_KEY_COLUMNS).alias("document")
        )
        node_texts = self.texts.join(
            node_keys, F.struct(*DOC_KEY_COLUMNS) == F.col("document")
        )
        return materialize(
            node_texts.select("node", *extra_columns, "text").dropDuplicates(["node"])
        ).rows

    def _labels(self, edges: DataFrame) -> DataFrame:
        labelled_nodes = self.nodes.join(find_families(edges), "node", "left").select(
            *DIGEST_COLUMNS,
            "node",
            "set_id",
            F.coalesce("family_id", "node").alias("label"),
            F.when(F.col("family_size") > SMALL_COMPONENT_SIZE, F.col("family_id"))
            .otherwise(-1)
            .alias("shelf"),
        )
        return materialize(labelled_nodes).rows


def _distance() -> Column:
    return bitmap_distance(F.col("bitmap"), F.col("other_bitmap"), BITMAP_WORDS)
