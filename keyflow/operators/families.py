"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every key into its neighbour with the lowest hash and drops the edges within each merged
group. The graph shrinks geometrically regardless of its diameter, until the remaining edges can be
processed in a single union-find pass.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.skew import HotKeys, hot_keys, skew_join
from keyflow.sources.scratch import materialize, save, tidy

POINTER_JUMP_ROUNDS = 2
LAST_LINKS = 100_000


@tidy
def find_families(edges: DataFrame) -> DataFrame:
    """Return each key with the minimum key and the size of its family (weakly connected component).

    ``src`` and ``dst`` may be string or numeric columns.
    """
    labels_by_level: list[DataFrame] = []
    graph = save(edges.select("src", "dst").distinct(), links=F.count("*"))
    while graph.measured["links"] > LAST_LINKS:
        labels_by_level.append(
            _label_by_min_neighbour(graph.rows, seed=len(labels_by_level))
        )
        previous_graph = graph
        graph = save(
            _contract_edges(graph.rows, labels_by_level[-1]), links=F.count("*")
        )
        previous_graph.folder.remove()

    members = materialize(_label_by_union_find(graph.rows))
    while labels_by_level:
        members = materialize(_relabel(labels_by_level.pop(), "label", members))
    families = members.groupBy("label").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    return skew_join(members, families, "label").drop("label")


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, skewed_keys: HotKeys | None = None
) -> DataFrame:
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    relabelled = skew_join(df, lookup, column, "left", skewed_keys).withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.select(*df.columns)


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, label)``, labelling each node with a key reached by a few hops to the lowest-hash neighbour."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("key"))
        for name in ("src", "dst")
    ]
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(*endpoints).alias("lower"),
    )
    labels = materialize(
        candidates.groupBy("node").agg(F.min("lower")["key"].alias("label"))
    )
    for _ in range(POINTER_JUMP_ROUNDS):
        labels = materialize(_relabel(labels, "label", labels))
    return labels


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    contracted = _relabel(
        _relabel(edges, "src", labels), "dst", labels, hot_keys(edges, ["dst"])
    ).filter("src != dst")
    return contracted.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _label_by_union_find(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` using union-find on a single partition. Expects at most ``LAST_LINKS`` edges."""
    key_type = edges.schema["src"].dataType.simpleString()

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[Hashable, Hashable] = {}

        def find_root(node: Hashable) -> Hashable:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for src, dst in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
                parents[find_root(src)] = find_root(dst)
        if parents:
            columns = [list(parents), [find_root(node) for node in parents]]
            yield pa.record_batch(columns, batch.schema).rename_columns(
                ["node", "label"]
            )

    return edges.coalesce(1).mapInArrow(
        label_components, f"node {key_type}, label {key_type}"
    )
