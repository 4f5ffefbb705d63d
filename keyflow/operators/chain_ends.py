"""Resolve the final key of each chain and detect cycles without storing paths.

As in ``chains``, each pass extends every walk with the walk starting at its tip (pointer jumping). Here a walk is a
fixed-width row: its ``tip``, its ``hops``, the ``lowest`` key visited and the hop at which that key was reached.
A chain of n keys produces O(n log n) rows.

If two consecutive segments have the same minimum key, the walk has completed a cycle. Once this holds for all open
walks, their tips are exactly the keys on cycles, because they have all taken the same number of hops.

Up to 64 *versions* of a graph are traversed together using a bitmask. One walk represents all versions in which it
follows the same edges, and splits only where they diverge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.chains import APPENDS_PER_BROADCAST, FINAL, run_extension_pass
from keyflow.operators.keys import KEY
from keyflow.operators.membership import prefilter_by_keys
from keyflow.operators.skew import skew_join, estimate_text_bytes
from keyflow.sources.scratch import (
    MaterializedResult,
    materialize,
    read_scratch_tables,
    save,
)

VERSIONS = "_versions"


def resolve_chain_ends(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the same final key, ``depth`` and ``status`` as ``resolve_chains`` for each key with an outgoing edge.

    ``attach_resolution`` fills in defaults for all other keys.

    ``edges`` may have a ``VERSIONS`` bitmask of the graph versions each row applies to, which is then included in the
    result. A key's rows must cover every version in use exactly once, with a null ``dst`` where it has no edge.
    """
    version_cols = [VERSIONS] if VERSIONS in edges.columns else []

    def summarize(passes: Sequence[MaterializedResult], status: str) -> DataFrame:
        status_col = F.when(F.col("hops") == 0, "no_rule").otherwise(status)
        finished = read_scratch_tables(passes).filter(~F.col("open"))
        finished = finished.select(
            *scope, "src", "tip", F.col("hops").cast("int"), status_col, *version_cols
        )
        return finished.toDF(*scope, KEY, FINAL, "depth", "status", *version_cols)

    passes = _run_walk_passes(_init_walks(edges, scope), scope)
    if not (open_count := passes[-1].measured["open"]):
        return summarize(passes, "resolved")

    # Keys on a cycle resolve to themselves after one loop. Chains leading into a cycle are re-traversed up to its entry.
    join_keys = [*scope, "src"]
    cyclic_walks = passes[-1].rows.filter("open")
    cycles = materialize(_keys_on_cycles(cyclic_walks, scope))
    closed_walks = cycles.select(
        *join_keys, *_walk_columns(F.lit(None), F.col("cycle_length")), VERSIONS
    )
    masks = _versions_per_key(cyclic_walks, join_keys, "_endless").join(
        _versions_per_key(cycles, join_keys, "_round"), join_keys, "left"
    )
    tail_versions = masks.selectExpr(
        *join_keys, "_endless & ~coalesce(_round, 0) AS _other"
    )
    initial_walks = prefilter_by_keys(
        passes[0].rows,
        cyclic_walks.select(*join_keys),
        open_count,
        passes[-1].measured["size"],
    )
    tail_walks = _intersect_versions(initial_walks.join(tail_versions, join_keys))
    return summarize(passes, "resolved").union(
        summarize(
            _run_walk_passes(tail_walks.unionByName(closed_walks), scope), "cycle"
        )
    )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each key on a cycle with the cycle's minimum key, its length, and the hop count from that minimum key."""
    cyclic_walks = _run_walk_passes(_init_walks(edges, ()), (), keep_ended=False)[
        -1
    ].rows.filter("open")
    return (
        _keys_on_cycles(cyclic_walks, ())
        .drop(VERSIONS)
        .withColumnRenamed("src", "node")
    )


def find_cycle_edges(edges: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Return the ``edges`` that lie on a cycle, with ``cycle_id`` as defined by ``find_cycles``.

    Pass ``partition_col`` only if no cycle spans multiple values of that column and each partition has been measured
    to fit in one task. All pointer jumping then runs locally after a single shuffle.
    """
    if partition_col is None:
        keys = find_cycles(edges).select(F.col("node").alias("src"), "cycle_id")
        cycles = save(keys, count=F.count("*"), size=F.sum(estimate_text_bytes("src")))
        return prefilter_by_keys(
            edges, cycles.rows.select("src"), **cycles.measured
        ).join(cycles.rows, "src")

    def find_local_cycles(rows: pa.Table) -> pa.Table:
        rows, sentinel = rows.sort_by("src"), len(rows)
        tip = np.append(
            pc.index_in(rows["dst"], rows["src"].combine_chunks()).fill_null(sentinel),
            sentinel,
        )
        min_idx = np.arange(len(tip))
        for _ in range(sentinel.bit_length()):
            tip, min_idx = tip[tip], np.minimum(min_idx, min_idx[tip])
        cycle_idx = np.unique(tip)[:-1]
        return rows.take(cycle_idx).append_column(
            "cycle_id", rows["src"].take(min_idx[cycle_idx])
        )

    return edges.groupBy(partition_col).applyInArrow(
        find_local_cycles, edges.withColumn("cycle_id", F.col("src")).schema
    )


def _keys_on_cycles(cyclic_walks: DataFrame, scope: Sequence[str]) -> DataFrame:
    lengths = cyclic_walks.filter("src = lowest").selectExpr(
        *scope, "lowest", "lowest_at AS length", f"{VERSIONS} AS _other"
    )
    tips = _versions_per_key(
        cyclic_walks.withColumn("src", F.col("tip")), [*scope, "src"], "_other"
    )
    with_lengths = _intersect_versions(
        skew_join(cyclic_walks, lengths, [*scope, "lowest"])
    )
    return _intersect_versions(with_lengths.join(tips, [*scope, "src"])).select(
        *scope,
        "src",
        F.col("lowest").alias("cycle_id"),
        F.col("length").cast("int").alias("cycle_length"),
        (F.col("length") - F.col("lowest_at")).cast("int").alias("place"),
        VERSIONS,
    )


def _versions_per_key(rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.bit_or(VERSIONS).alias(name))


def _intersect_versions(joined: DataFrame) -> DataFrame:
    """Intersect each row's version bitmask with ``_other`` and drop rows with no versions left."""
    return (
        joined.withColumn(VERSIONS, F.expr(f"{VERSIONS} & _other"))
        .filter(f"{VERSIONS} != 0")
        .drop("_other")
    )


def _init_walks(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    versions = F.col(VERSIONS) if VERSIONS in edges.columns else F.lit(1).cast("bigint")
    return edges.select(
        *scope,
        "src",
        *_walk_columns(F.col("dst"), F.isnotnull("dst")),
        versions.alias(VERSIONS),
    )


def _walk_columns(dst: Column, hops: Column) -> list[Column]:
    """Build the state columns of a walk to ``dst``. If ``dst`` is null, the walk ends at its source after ``hops``."""
    return [
        F.coalesce(dst, "src").alias("tip"),
        hops.cast("bigint").alias("hops"),
        dst.alias("lowest"),
        F.lit(1).cast("bigint").alias("lowest_at"),
        dst.isNotNull().alias("open"),
        F.lit(False).alias("circular"),
    ]


def _run_walk_passes(
    initial_walks: DataFrame, scope: Sequence[str], keep_ended: bool = True
) -> list[MaterializedResult]:
    """Extend walks until each is finished or known to be cyclic, and return the materialized passes.

    A finished walk appears in one pass with ``open`` set to false; walks still open in the last pass are cyclic.
    Cyclic walks only join to each other. If ``keep_ended`` is false, the others are dropped as soon as they finish.
    """
    next_walk, hops = F.col("ahead"), F.col("hops")
    has_lower_min = next_walk["lowest"] < F.col("lowest")
    has_same_min = next_walk["lowest"] == F.col("lowest")
    extended_cols = [
        F.coalesce(next_walk["tip"], "tip").alias("tip"),
        (hops + F.coalesce(F.when(F.col("open"), next_walk["hops"]), F.lit(0))).alias(
            "hops"
        ),
        F.least("lowest", next_walk["lowest"]).alias("lowest"),
        F.when(has_lower_min, hops + next_walk["lowest_at"])
        .otherwise(F.col("lowest_at"))
        .alias("lowest_at"),
        next_walk["open"].eqNullSafe(True).alias("open"),
        (F.col("circular") | next_walk["circular"] | has_same_min)
        .eqNullSafe(True)
        .alias("circular"),
        F.col(VERSIONS)
        .bitwiseAND(F.coalesce(next_walk[VERSIONS], F.lit(-1)))
        .alias(VERSIONS),
    ]
    passes = [_save_walks(initial_walks)]
    state = F.struct(*initial_walks.drop(*scope, "src").columns)
    has_versions = F.col(VERSIONS) != 0
    while passes[-1].measured["undecided"]:
        walks = passes[-1].rows.filter("open")
        current = (
            read_scratch_tables(passes).filter(~F.col("open")).unionByName(walks)
            if keep_ended
            else walks
        )
        next_walks = current.select(
            *scope, F.col("src").alias("tip"), state.alias("ahead")
        )
        walks, _ = run_extension_pass(
            walks,
            next_walks,
            extended_cols,
            passes,
            APPENDS_PER_BROADCAST,
            scope,
            has_versions,
        )
        passes = (
            [*passes, _save_walks(walks)]
            if keep_ended
            else [_save_walks(walks.filter("open"))]
        )
    return passes


def _save_walks(walks: DataFrame) -> MaterializedResult:
    row_bytes = estimate_text_bytes("src", "tip", "lowest")
    is_pending = F.col("open") & ~F.col("circular")
    # The join on tip can fan out to one walk per version.
    max_bytes = F.max(row_bytes) * F.bit_count(F.bit_or(VERSIONS))
    return save(
        walks,
        open=F.count_if("open"),
        undecided=F.count_if(is_pending),
        size=F.sum(row_bytes),
        largest=max_bytes,
    )
