"""Resolve chains by pointer jumping in a graph with at most one outgoing edge per key.

Each source has a *walk*: the path found so far and, while it can still be extended, its ``tip``. Each pass
appends the walk that starts at that tip, so path lengths multiply and the number of passes is logarithmic in
the longest chain. Finished walks are written once and not rewritten by later passes.

``scope`` lists the columns that identify independent graphs, such as one graph per month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from math import ceil, inf
from time import monotonic
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions import paths
from keyflow.functions.text import first_matching_label
from keyflow.operators.keys import KEY
from keyflow.operators.membership import prefilter_by_keys
from keyflow.operators.skew import (
    HotKeys,
    estimate_array_bytes,
    fits_broadcast,
    salted_join,
    skew_join,
)
from keyflow.sources.scratch import MaterializedResult, read_scratch_tables, save

FINAL = "final_depot_sku_flip"
MARKS = "marks"
APPENDS_PER_BROADCAST = 5

OnCycle = Literal["close", "before_repeat", "drop"]


def deadline_after(time_budget: timedelta | None) -> float:
    """Return the monotonic clock deadline ``time_budget`` from now, or infinity if there is no budget."""
    return inf if time_budget is None else monotonic() + time_budget.total_seconds()


def time_remaining(deadline: float) -> timedelta | None:
    """Return the time until ``deadline`` (negative once it has passed), or ``None`` if there is no deadline."""
    return None if deadline == inf else timedelta(seconds=deadline - monotonic())


def start_walks(
    edges: DataFrame, scope: Sequence[str] = (), mark: Column | None = None
) -> DataFrame:
    """Create a one-hop walk for each edge. If ``mark`` is given, its value for each hop is recorded in ``MARKS``."""
    mark_cols = [] if mark is None else [F.array(mark).alias(MARKS)]
    return edges.select(
        *scope,
        "src",
        F.array("src", "dst").alias("path"),
        F.col("dst").alias("tip"),
        *mark_cols,
    )


def extend_walks(
    walks: DataFrame,
    min_hops: int | None = None,
    time_budget: timedelta | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Extend ``walks`` until each is finished or has at least ``min_hops`` hops, or ``time_budget`` expires."""
    passes = [_save_walks(walks)]
    deadline = deadline_after(time_budget)
    hops_covered = 1
    while (
        passes[-1].measured["open"]
        and hops_covered < (min_hops or inf)
        and monotonic() < deadline
    ):
        appends = (
            min(APPENDS_PER_BROADCAST, ceil(min_hops / hops_covered) - 1)
            if min_hops
            else APPENDS_PER_BROADCAST
        )
        extended, num_joins = _extend_from_tips(passes, appends, scope)
        passes.append(_save_walks(extended))
        hops_covered *= num_joins + 1
    return _current_walks(passes)


def _save_walks(walks: DataFrame) -> MaterializedResult:
    path_bytes = estimate_array_bytes("path")
    return save(
        walks, open=F.count("tip"), size=F.sum(path_bytes), largest=F.max(path_bytes)
    )


def _current_walks(passes: Sequence[MaterializedResult]) -> DataFrame:
    *earlier, last = passes
    return (
        last.rows.unionByName(read_scratch_tables(earlier).filter(F.isnull("tip")))
        if earlier
        else last.rows
    )


def _extend_from_tips(
    passes: Sequence[MaterializedResult], appends: int, scope: Sequence[str]
) -> tuple[DataFrame, int]:
    walks = passes[-1].rows.filter(F.isnotnull("tip"))
    lookup_cols = [
        paths.drop_first_key("path").alias("_rest"),
        F.col("tip").alias("_tip"),
    ]
    extended_cols = [
        F.concat("path", F.coalesce("_rest", F.array())).alias("path"),
        F.col("_tip").alias("tip"),
    ]
    if has_marks := MARKS in walks.columns:
        lookup_cols.append(F.col(MARKS).alias("_marks"))
        extended_cols.append(
            F.concat(MARKS, F.coalesce("_marks", F.array())).alias(MARKS)
        )
    next_walks = _current_walks(passes).select(
        *scope, F.col("src").alias("tip"), *lookup_cols
    )
    walks, num_joins = run_extension_pass(
        walks, next_walks, extended_cols, passes, appends, scope
    )
    walks = walks.withColumn("path", paths.truncate_at_first_repeat(F.col("path")))
    if has_marks:
        walks = walks.withColumn(MARKS, F.slice(MARKS, 1, paths.hop_count("path")))
    return (
        walks.withColumn("tip", F.when(~paths.ends_in_cycle("path"), F.col("tip"))),
        num_joins,
    )


def run_extension_pass(
    walks: DataFrame,
    next_walks: DataFrame,
    extended_cols: Sequence[Column],
    passes: Sequence[MaterializedResult],
    appends: int,
    scope: Sequence[str],
    keep: Column | None = None,
) -> tuple[DataFrame, int]:
    """Run one pass: join the open ``walks`` to ``next_walks`` on ``tip`` and select ``extended_cols``.

    The join runs ``appends`` times if the metrics of earlier ``passes`` show it can be broadcast, otherwise once.
    Return the extended walks, filtered by ``keep`` if given, and the number of joins.
    """
    spark, key = walks.sparkSession, [*scope, "tip"]
    can_broadcast = fits_broadcast(
        spark, sum(result.measured["size"] for result in passes)
    )
    max_bytes = max(result.measured["largest"] for result in passes)
    open_count = passes[-1].measured["open"]
    if not can_broadcast and fits_broadcast(spark, open_count * max_bytes):
        # Safe for repeated joins: the tip of any appended open walk is already in this set of tips.
        next_walks = next_walks.join(F.broadcast(walks.select(*key)), key, "left_semi")
        can_broadcast = True
    elif not can_broadcast:
        # Fewer walks start at a tip with each pass, so filter out the rest before the shuffle.
        next_walks = prefilter_by_keys(
            next_walks, walks.select(*key), open_count, open_count * max_bytes
        )

    num_joins = appends if can_broadcast else 1
    for _ in range(num_joins):
        joined = (
            walks.join(F.broadcast(next_walks), key, "left")
            if can_broadcast
            else salted_join(walks, next_walks, key, "left")
        )
        walks = joined.select(*scope, "src", *extended_cols)
        if keep is not None:
            walks = walks.filter(keep)
    return walks, num_joins


def chains_from_walks(
    seeds: DataFrame,
    walks: DataFrame,
    max_depth: int | None = None,
    on_cycle: OnCycle = "close",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``path`` and ``status`` to each row of ``seeds``. ``walks`` must already be extended beyond ``max_depth``."""
    chains = seeds.join(
        walks.withColumnRenamed("src", KEY).hint("merge"), [*scope, KEY], "left"
    )
    chains = chains.withColumn("path", F.coalesce("path", F.array(KEY)))
    path_hops = paths.hop_count("path")
    is_cyclic = paths.ends_in_cycle("path")
    is_open = F.isnotnull("tip")
    hops = (
        path_hops - is_cyclic.cast("int") if on_cycle == "before_repeat" else path_hops
    )
    exceeds_depth = hops > F.lit(max_depth)
    # Exclude the last hop of an unfinished walk: it serves as proof that the chain continues.
    depth = (
        F.when(exceeds_depth, max_depth).when(is_open, path_hops - 1).otherwise(hops)
    )
    status = first_matching_label(
        max_depth=exceeds_depth,
        time_budget=is_open,
        cycle=is_cyclic,
        no_rule=path_hops == 0,
        resolved=F.lit(True),
    )
    chains = chains.select(
        *seeds.columns,
        F.slice("path", 1, depth + 1).alias("path"),
        status.alias("status"),
    )
    return chains.filter(F.col("status") != "cycle") if on_cycle == "drop" else chains


def hops_needed(max_depth: int | None) -> int | None:
    """Return the hops needed to tell whether a chain exceeds ``max_depth``. Cycle detection needs at least two."""
    return None if max_depth is None else max(max_depth + 1, 2)


def check_walk_options(max_depth: int | None, on_cycle: str) -> None:
    """Raise ``ValueError`` if ``max_depth`` is negative or ``on_cycle`` is unsupported."""
    if max_depth is not None and max_depth < 0:
        raise ValueError(f"max_depth must not be negative, but is {max_depth}")
    if on_cycle not in get_args(OnCycle):
        raise ValueError(
            f"on_cycle must be one of {get_args(OnCycle)}, not {on_cycle!r}"
        )


def trace_chains(
    seeds: DataFrame,
    edges: DataFrame,
    max_depth: int | None = None,
    on_cycle: OnCycle = "close",
    time_budget: timedelta | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Trace the chain from each of the distinct ``seeds`` and add its ``path`` and ``status``.

    The status is ``no_rule``, ``resolved``, ``cycle``, or, for a truncated chain, ``max_depth`` or
    ``time_budget``. Depending on ``on_cycle``, a cyclic chain ends at its repeated key (``close``), ends one hop
    earlier (``before_repeat``), or is omitted (``drop``).
    """
    check_walk_options(max_depth, on_cycle)
    walks = extend_walks(
        start_walks(edges, scope), hops_needed(max_depth), time_budget, scope
    )
    return chains_from_walks(seeds, walks, max_depth, on_cycle, scope)


def summarize_chains(chains: DataFrame) -> DataFrame:
    """Replace ``path`` with the final key, history, depth and a flag for whether the chain was fully traversed."""
    return chains.select(
        *[name for name in chains.columns if name not in ("path", "status")],
        paths.last_key("path").alias(FINAL),
        paths.format_path("path").alias("history"),
        paths.hop_count("path").alias("depth"),
        (~F.col("status").isin("max_depth", "time_budget")).alias("stopped"),
        "status",
    )


def resolve_chains(
    seeds: DataFrame,
    edges: DataFrame,
    max_depth: int | None = None,
    on_cycle: OnCycle = "close",
    time_budget: timedelta | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the *resolution* of ``seeds``: the output of ``trace_chains`` passed through ``summarize_chains``."""
    return summarize_chains(
        trace_chains(seeds, edges, max_depth, on_cycle, time_budget, scope)
    )


def filter_changed_keys(resolution: DataFrame) -> DataFrame:
    """Return the keys that resolve to a different key. Keys on a cycle resolve to themselves and are excluded."""
    return resolution.filter(F.col(KEY) != F.col(FINAL))


def attach_resolution(
    rows: DataFrame,
    resolution: DataFrame,
    key: str = KEY,
    unmatched: Literal["identity", "null"] = "identity",
    hot: HotKeys | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of ``resolution`` to ``rows`` using a skew-aware left join on ``key``.

    Keys missing from ``resolution`` get status ``no_rule`` and map to themselves or to null, depending on
    ``unmatched``. See ``skew_join`` for ``hot``.
    """
    if unmatched not in ("identity", "null"):
        raise ValueError(f"unmatched must be 'identity' or 'null', not {unmatched!r}")
    defaults = {"status": F.lit("no_rule")}
    if unmatched == "identity":
        defaults |= {
            FINAL: F.col(key),
            "history": F.col(key),
            "depth": F.lit(0),
            "stopped": F.lit(True),
        }
    return skew_join(
        rows, resolution.withColumnRenamed(KEY, key), [key, *scope], "left", hot
    ).withColumns(
        {
            name: F.coalesce(name, F.when(F.isnotnull(key), default))
            for name, default in defaults.items()
            if name in resolution.columns
        }
    )
