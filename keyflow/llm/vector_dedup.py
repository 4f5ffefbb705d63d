"""Exact near-duplicate detection for embeddings by cosine similarity, using dual cover tree traversal.

Identical vectors are deduplicated into one *point*. The upper tree levels are DataFrames: an oversized node is
partitioned around a few sampled centres, and node pairs are expanded by joins and pruned when their covering radii
rule out a match. This leaves candidate pairs of size-bounded *cells*, and a cover tree is built for each cell.

A cell can contain many distant clusters, so trees are first compared by their summaries (the ``crown`` column): the
centres and covering radii at the level where the radius has been halved twice. Only *branches* (subtrees at that
level) within range of the other summary are shuffled to the task that traverses the pair. The task returns link
counts and a spanning forest instead of every link.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    parent_indices,
    split_by_cost,
)
from keyflow.llm.blocks import Columns, extend, map_blocks, materialize
from keyflow.llm.cover_tree import (
    MARGIN,
    PAIRS_AT_ONCE,
    CoverTree,
    DualTraversal,
    build_ancestors,
    chord_distance,
)
from keyflow.operators.families import find_families
from keyflow.operators.skew import shuffle_partitions, skew_join
from keyflow.sources.scratch import tidy

MAX_CHILDREN = 16
BRANCH_LEVEL = 2


@tidy
def vector_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    cell_size: int = 4096,
) -> DataFrame:
    """Find near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if their ``embedding`` cosine similarity, in double precision, is at least ``threshold`` and
    their ``within`` values are equal. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    minimum ``vec_id`` in the connected component, and ``kept`` is true if that is the row's own id. Each task holds
    at most two cells of vectors.

    A row has no links if ``within`` is null, or its vector is null, empty, zero or contains a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row with a null
    id is matched but never supplies the component id. Other columns are not read, and empty input gives empty output.
    """
    if not -1 <= threshold <= 1 or cell_size < 1:
        raise ValueError(
            "The threshold must be a cosine, and a cell must hold a vector"
        )
    group = F.col(within) if within else F.lit(0)
    root = F.when(
        group.isNotNull(),
        F.to_json(F.struct(group.alias("in"), F.size("embedding").alias("length"))),
    )
    inputs = vectors.select(
        "vec_id",
        root.alias("node"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.col("node").isNotNull() & F.col("vector").isNotNull()
    key = F.when(
        is_valid,
        F.array(*[F.xxhash64(F.lit(seed), "node", "vector") for seed in range(2)]),
    )
    rows = materialize(
        extend(inputs, _normalize, "vector array<double>").withColumn("key", key)
    ).rows

    distinct = (
        rows.filter(is_valid)
        .groupBy("key", "node", "vector")
        .agg(F.count("*").alias("weight"))
    )
    points = materialize(
        distinct.withColumn("point", F.monotonically_increasing_id())
    ).rows
    cells, pairs = _split_into_cells(points.drop("key"), threshold, cell_size)
    trees = materialize(_build_trees(cells, threshold)).rows
    matches = materialize(
        _traverse(_join_trees_to_pairs(trees, pairs, threshold), threshold)
    ).rows

    families = find_families(
        matches.filter("point != linked_to").selectExpr(
            "point AS src", "linked_to AS dst"
        )
    )
    point_stats = (
        points.select("key", "point", "weight")
        .join(
            matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .join(families.withColumnRenamed("node", "point"), "point", "left")
        .selectExpr(
            "key",
            "coalesce(links, 0) + weight - 1 AS n_links",
            "coalesce(family_id, point) AS family",
        )
    )
    members = materialize(
        skew_join(rows.filter(is_valid).select("vec_id", "key"), point_stats, "key")
    ).rows
    components = materialize(
        members.groupBy("family").agg(F.min("vec_id").alias("component_id"))
    ).rows
    linked = skew_join(members, components, "family")
    invalid_rows = rows.filter(F.col("key").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = linked.select(
        "vec_id", "n_links", F.col("component_id").cast("bigint")
    ).union(invalid_rows)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _normalize(block: pa.RecordBatch) -> Columns:
    """L2-normalize vectors, returning null where undefined. Scale first so the squares do not overflow or underflow."""
    offsets = lengths_to_offsets(
        pc.list_value_length(block["vector"]).fill_null(0).to_numpy()
    )
    values = block["vector"].flatten().fill_null(np.nan).to_numpy()
    row_idx = parent_indices(offsets)
    max_abs = np.zeros(len(block))
    with np.errstate(invalid="ignore", divide="ignore"):
        np.maximum.at(max_abs, row_idx, np.abs(values))
        scaled = values / max_abs[row_idx]
        normalized = (
            scaled / np.sqrt(np.bincount(row_idx, scaled**2, len(block)))[row_idx] + 0.0
        )
    return {
        "vector": pc.if_else(
            np.isfinite(max_abs) & (max_abs > 0),
            to_list_array(normalized, offsets),
            None,
        )
    }


def _split_into_cells(
    points: DataFrame, threshold: float, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with ``node`` set to their cell, and the candidate ``(left, right)`` cell pairs."""
    pairs = points.select(
        F.col("node").alias("left"), F.col("node").alias("right")
    ).distinct()
    while True:
        oversized = materialize(
            points.groupBy("node").count().filter(F.col("count") > cell_size),
            nodes=F.count("*"),
        )
        if not oversized.measured["nodes"]:
            return points, pairs
        assigned = materialize(
            _assign_to_children(points, oversized.rows, cell_size)
        ).rows
        radii = assigned.groupBy("parent", "node").agg(
            F.max("distance").alias("radius")
        )
        children = radii.join(
            assigned.filter("point = centre").select("node", "vector"), "node", "left"
        )
        pairs = materialize(_child_pairs(pairs, children, threshold)).rows
        unsplit = skew_join(points, oversized.rows, "node", "left_anti")
        points = materialize(unsplit.unionByName(assigned.select(*points.columns))).rows


def _assign_to_children(
    points: DataFrame, oversized: DataFrame, cell_size: int
) -> DataFrame:
    """Assign each point of an oversized node to the nearest sampled centre, spreading ties by hash."""
    sample_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.xxhash64("node", "point"), "point")
    )
    sampled = (
        points.withColumn("child", sample_rank)
        .filter(F.col("child") <= MAX_CHILDREN)
        .join(oversized, "node")
    )
    centres = sampled.filter(
        F.col("child") <= F.ceil(2 * F.col("count") / cell_size)
    ).groupBy("node")
    centres = centres.agg(
        F.collect_list(F.struct("child", "point", "vector")).alias("centres")
    )

    def score_centre(centre: Column) -> Column:
        distance = _distance(F.col("vector"), centre["vector"])
        tie_break = F.xxhash64("point", centre["point"])
        return F.struct(distance.alias("distance"), tie_break, centre.alias("centre"))

    nearest = F.array_min(F.transform("centres", score_centre)).alias("nearest")
    return (
        skew_join(points, materialize(centres).rows, "node")
        .select(F.col("node").alias("parent"), "point", "weight", "vector", nearest)
        .select("*", "nearest.distance", F.col("nearest.centre.point").alias("centre"))
        .withColumn("node", F.concat_ws("/", "parent", "nearest.centre.child"))
        .drop("nearest")
    )


def _child_pairs(pairs: DataFrame, children: DataFrame, threshold: float) -> DataFrame:
    """Expand split nodes into their children and prune distant pairs. Unsplit nodes keep their bounding ball."""
    expanded = pairs.withColumn("siblings", F.col("left") == F.col("right"))
    for side in ("left", "right"):
        ball = F.struct("vector", "radius").alias("ball")
        lookup = children.select(F.col("parent").alias(side), "node", ball)
        existing_ball = (
            F.col(f"{side}_ball") if f"{side}_ball" in pairs.columns else F.lit(None)
        )
        updates = {
            side: F.coalesce("node", side),
            f"{side}_ball": F.coalesce("ball", existing_ball),
        }
        expanded = (
            expanded.join(lookup, side, "left")
            .withColumns(updates)
            .drop("node", "ball")
        )
    dist = _distance(F.col("left_ball.vector"), F.col("right_ball.vector"))
    too_far = (
        dist - F.col("left_ball.radius") - F.col("right_ball.radius")
        > float(chord_distance(threshold)) + MARGIN
    )
    return expanded.filter(
        ~F.col("siblings") | (F.col("left") <= F.col("right"))
    ).filter(~too_far.eqNullSafe(True))


def _distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _build_trees(cells: DataFrame, threshold: float) -> DataFrame:
    def build_tree(cell: pa.Table) -> pa.Table:
        return cell.append_column(
            "ancestors",
            to_list_array(build_ancestors(to_matrix(cell["vector"]), threshold)),
        )

    schema = "node string, point bigint, weight bigint, vector array<double>, ancestors array<int>"
    return (
        cells.select("node", "point", "weight", "vector")
        .groupBy("node")
        .applyInArrow(build_tree, schema)
    )


def _join_trees_to_pairs(
    trees: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``trees`` rows each cell pair needs: all rows for a self-pair, otherwise only candidate branches."""
    intra_cell = trees.withColumns({"left": F.col("node"), "right": F.col("node")})
    cross_pairs = pairs.filter("left != right")
    if cross_pairs.isEmpty():
        return intra_cell
    summaries = materialize(
        trees.groupBy("node").applyInArrow(
            _summarize_branches, "node string, crown binary, width bigint"
        )
    ).rows
    summary_pairs = cross_pairs.select("left", "right")
    for side in ("left", "right"):
        # Repartition explicitly: the pairs are tiny until the summaries are joined, so Spark would use a single task.
        summary_pairs = summary_pairs.repartition(
            shuffle_partitions(trees.sparkSession), side
        )
        summary_pairs = summary_pairs.drop("width").join(
            summaries.toDF(side, f"{side}_crown", "width"), side
        )
    schema = "left string, right string, node string, branch int"
    candidates = materialize(
        map_blocks(
            summary_pairs,
            partial(_find_candidate_branches, threshold=threshold),
            schema,
        )
    ).rows
    branches = trees.withColumn("branch", F.col("ancestors")[BRANCH_LEVEL])
    return intra_cell.unionByName(
        branches.join(candidates, ["node", "branch"]).drop("branch")
    )


def _summarize_branches(cell: pa.Table) -> pa.Table:
    """Summarize a cell as one row with a serialized matrix of each branch's index, covering radius and centre."""
    cell = _sort_in_tree_order(cell)
    vectors = to_matrix(cell["vector"])
    centres = to_matrix(cell["ancestors"])[:, BRANCH_LEVEL]
    radii = np.zeros(len(cell))
    branches = np.unique(centres)
    np.maximum.at(radii, centres, np.linalg.norm(vectors - vectors[centres], axis=1))
    summary = np.column_stack([branches, radii[branches], vectors[branches]])
    return pa.table(
        {
            "node": cell["node"][:1],
            "crown": [summary.tobytes()],
            "width": [summary.shape[1]],
        }
    )


def _find_candidate_branches(block: pa.RecordBatch, threshold: float) -> Columns:
    """For each cell pair, return the branches on either side that cannot be pruned by their covering radii."""
    max_distance, candidates = chord_distance(threshold) + MARGIN, []
    for *summaries, width in zip(
        block["left_crown"], block["right_crown"], block["width"].to_pylist()
    ):
        lhs, rhs = (
            np.frombuffer(summary.as_py()).reshape(-1, width) for summary in summaries
        )
        lhs_mask = np.zeros(len(lhs), bool)
        rhs_mask = np.zeros(len(rhs), bool)
        for batch in split_by_cost(np.full(len(lhs), len(rhs)), PAIRS_AT_ONCE):
            in_range = (
                chord_distance(lhs[batch, 2:] @ rhs[:, 2:].T) - rhs[:, 1]
                <= lhs[batch, 1:2] + max_distance
            )
            lhs_mask[batch] = in_range.any(axis=1)
            rhs_mask |= in_range.any(axis=0)
        candidates += [lhs[lhs_mask, 0], rhs[rhs_mask, 0]]
    pair_idx, is_right = np.divmod(
        parent_indices(lengths_to_offsets([len(branches) for branches in candidates])),
        2,
    )
    left = block["left"].take(pair_idx)
    right = block["right"].take(pair_idx)
    branch = np.concatenate(candidates).astype(np.int32)
    return {
        "left": left,
        "right": right,
        "node": pc.if_else(is_right == 1, right, left),
        "branch": branch,
    }


def _sort_in_tree_order(cell: pa.Table) -> pa.Table:
    """Sort points by their index in the tree, which is the last element of ``ancestors``."""
    return cell.take(np.argsort(to_matrix(cell["ancestors"])[:, -1]))


def _tree_from_branches(branches: pa.Table) -> CoverTree:
    """Build a cover tree with a new root from complete branches of one cell, which must be in tree order."""
    ancestors = to_matrix(branches["ancestors"])
    reindexed = np.searchsorted(ancestors[:, -1], ancestors[:, BRANCH_LEVEL:])
    return CoverTree(
        to_matrix(branches["vector"]),
        branches["weight"].to_numpy(),
        np.insert(reindexed, 0, 0, axis=1),
    )


def _traverse(paired_trees: DataFrame, threshold: float) -> DataFrame:
    """For each cell pair and linked point, return the total weight of its neighbours and a spanning forest edge."""

    def traverse_pair(rows: pa.Table) -> pa.Table:
        cells = [
            _sort_in_tree_order(rows.filter(pc.equal(rows["node"], node)))
            for node in rows["node"].unique()
        ]
        trees = [_tree_from_branches(cell) for cell in cells]
        traversal = DualTraversal(trees[0], trees[-1], threshold)
        links = traversal.links - (
            cells[0]["weight"].to_numpy() if len(cells) == 1 else 0
        )
        point_ids = np.concatenate([cell["point"].to_numpy() for cell in cells])
        return pa.table(
            {
                "point": point_ids,
                "links": links,
                "linked_to": point_ids[traversal.labels],
            }
        ).filter(links > 0)

    return paired_trees.groupBy("left", "right").applyInArrow(
        traverse_pair, "point bigint, links bigint, linked_to bigint"
    )
