"""Resolution of each depot-SKU to its final replacement, given a price table and replacement rules."""

from __future__ import annotations

from datetime import timedelta
from math import inf
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions import months, paths
from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.functions.text import first_matching_label
from keyflow.operators.chain_ends import VERSIONS, resolve_chain_ends
from keyflow.operators.chains import (
    FINAL,
    OnCycle,
    attach_resolution,
    check_walk_options,
    deadline_after,
    hops_needed,
    resolve_chains,
    time_remaining,
    trace_chains,
)
from keyflow.operators.domain_edges import domain_edges
from keyflow.operators.edges import exact_edges, observed_edges
from keyflow.operators.keys import KEY, filter_key_pattern, build_keyed_rows
from keyflow.operators.relational import union_rows
from keyflow.operators.rules import RULE_DATE
from keyflow.operators.skew import NO_HOT_KEYS, skew_join
from keyflow.sources.scratch import materialize

WildcardMode = Literal["domain", "observed", "exact"]


def materialize_priced_pairs(prices: DataFrame) -> DataFrame:
    """Materialize the distinct ``(depot, sku)`` pairs so that resolution scans ``prices`` only once."""
    return materialize(prices.select("depot", "sku").distinct())


def build_effective_edges(
    pairs: DataFrame,
    rules: DataFrame,
    wildcards: WildcardMode,
    seeds: DataFrame | None = None,
    max_hops: int | None = None,
    layout: KeyLayout = DEFAULT_LAYOUT,
    deadline: float = inf,
) -> DataFrame:
    """Build the effective edges, including at least those within ``max_hops`` of ``seeds`` (default: all priced keys).

    A wildcard expands to every value of its segment (``domain``) or only to priced combinations
    (``observed``). In ``exact`` mode, rules with wildcards are ignored. See ``domain_edges`` for ``deadline``.
    """
    if wildcards == "domain":
        seeds = build_keyed_rows(pairs) if seeds is None else seeds
        return domain_edges(
            pairs, rules, seeds, max_hops, layout=layout, deadline=deadline
        )
    if wildcards == "observed":
        return observed_edges(pairs, rules, layout)
    if wildcards == "exact":
        return exact_edges(rules, layout)
    raise ValueError(
        f"wildcards must be one of {get_args(WildcardMode)}, not {wildcards!r}"
    )


def resolve_flips(
    prices: DataFrame,
    rules: DataFrame,
    wildcards: WildcardMode = "domain",
    max_depth: int | None = None,
    on_cycle: OnCycle = "close",
    time_budget: timedelta | None = None,
    start_pattern: str | None = None,
    layout: KeyLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return one row per priced key with its final replacement, history, depth and status.

    ``start_pattern`` filters the start keys only; their chains may still reach any key.
    See ``build_effective_edges`` for ``wildcards`` and ``trace_chains`` for the traversal options. Building the
    edges also counts against ``time_budget``.
    """
    check_walk_options(max_depth, on_cycle)
    pairs = materialize_priced_pairs(prices)
    seeds = build_keyed_rows(pairs).select(KEY)
    if start_pattern is not None:
        seeds = filter_key_pattern(seeds, KEY, start_pattern)
    deadline = deadline_after(time_budget)
    edges = build_effective_edges(
        pairs, rules, wildcards, seeds, hops_needed(max_depth), layout, deadline
    )
    # If building the edges timed out, the traversal has no time left, so it cannot mistake a missing edge for a chain end.
    return resolve_chains(
        seeds.distinct(), edges, max_depth, on_cycle, time_remaining(deadline)
    )


def final_keys(
    pairs: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Resolve keys like ``resolve_flips`` but without histories, covering at least the priced keys that have a rule.

    ``pairs`` is read more than once, so pass the result of ``materialize_priced_pairs`` or another materialized
    summary of the prices.
    """
    return resolve_chain_ends(
        build_effective_edges(pairs, rules, "domain", layout=layout)
    )


def resolve_by_month(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Resolve each key for every month it was priced in, using the rules in effect on the first day of that month.

    The months of a period are treated as versions of one graph, so a chain is traversed once for all months in which
    it is identical. Months are exploded into separate rows only in the final result.
    """
    period_col = "_period"
    month_offset = F.col("_place")
    by_period = prices.groupBy(
        "depot", "sku", months.period_index("price_date").alias(period_col)
    )
    priced_df = materialize(
        by_period.agg(F.bit_or(months.month_bit("price_date")).alias("_months"))
    )
    seeds = build_keyed_rows(priced_df.dropna(subset=[period_col]))
    month_mask = F.bit_or("_months").alias("_months")
    edges = domain_edges(priced_df, rules, seeds, period=period_col, layout=layout)
    active_months = materialize(seeds.groupBy(period_col).agg(month_mask))
    chain_ends = resolve_chain_ends(
        _assign_months_to_edges(
            skew_join(edges, active_months, period_col), period_col
        ),
        [period_col],
    )
    resolved_df = attach_resolution(
        seeds.groupBy(KEY, period_col).agg(month_mask),
        chain_ends,
        hot=NO_HOT_KEYS,
        scope=[period_col],
    )
    return (
        resolved_df.withColumn(
            "_months", F.col("_months").bitwiseAND(F.coalesce(VERSIONS, "_months"))
        )
        .withColumn(
            "_place",
            F.explode(F.sequence(F.lit(0), F.lit(months.MONTHS_PER_PERIOD - 1))),
        )
        .filter(F.getbit("_months", month_offset) == 1)
        .select(
            KEY,
            months.month_start_date(F.col(period_col), month_offset).alias(
                "month_start"
            ),
            FINAL,
            "depth",
            "status",
        )
    )


def _assign_months_to_edges(edges: DataFrame, period_col: str) -> DataFrame:
    """Explode each ``timeline`` into its targets, each with a bitmask of the ``_months`` in which it is effective.

    Months before the earliest rule get a null target.
    """
    no_rule = F.struct(F.lit(0).alias("since"), F.lit(None).cast("string").alias("dst"))
    entries = edges.select(
        "*", F.posexplode(F.array_append("timeline", no_rule)).alias("_place", "_entry")
    )
    superseded_mask = F.coalesce(
        months.month_mask_from(F.get("timeline", F.col("_place") - 1)["since"]),
        F.lit(0),
    )
    effective_mask = (
        months.month_mask_from(F.col("_entry.since"))
        .bitwiseAND(F.bitwise_not(superseded_mask))
        .bitwiseAND(F.col("_months"))
    )
    return entries.select(
        period_col, "src", "_entry.dst", effective_mask.alias(VERSIONS)
    ).filter(F.col(VERSIONS) != 0)


def compare_wildcard_modes(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the keys whose final replacement differs between wildcard modes. One traversal covers all three graphs."""
    modes = get_args(WildcardMode)
    pairs = materialize_priced_pairs(prices)
    graphs = [
        build_effective_edges(pairs, rules, mode, layout=layout).withColumn(
            "mode", F.lit(mode)
        )
        for mode in modes
    ]
    final_exprs = [
        F.coalesce(F.max(F.when(F.col("mode") == m, F.col(FINAL))), KEY).alias(
            f"final_{m}"
        )
        for m in modes
    ]
    chain_ends = resolve_chain_ends(union_rows(*graphs), ["mode"])
    comparison_df = (
        chain_ends.groupBy(KEY)
        .agg(*final_exprs)
        .join(build_keyed_rows(pairs), KEY, "left_semi")
    )
    return comparison_df.filter(
        F.least(*comparison_df.columns[1:]) != F.greatest(*comparison_df.columns[1:])
    )


def chain_lineage(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per hop of every chain, with the date and wildcard count of the rule that produced it."""
    pairs = materialize_priced_pairs(prices)
    edges = build_effective_edges(pairs, rules, "domain", layout=layout)
    chains = trace_chains(build_keyed_rows(pairs).select(KEY).distinct(), edges)
    hops = chains.select(
        KEY,
        F.posexplode(F.slice("path", 1, paths.hop_count("path"))).alias(
            "before", "src"
        ),
    )
    return skew_join(hops, edges, "src", "left").select(
        KEY, (F.col("before") + 1).alias("hop"), "src", "dst", RULE_DATE, "wildcards"
    )


def compare_mappings(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return ``new_df`` with ``previous_final`` and a ``merge_action`` of inserted, updated or unchanged."""
    previous_df = old_df.select(
        KEY, F.col(FINAL).alias("previous_final"), F.col("history").alias("_history")
    )
    action = first_matching_label(
        inserted=F.isnull("_history"),
        updated=F.col("history") != F.col("_history"),
        unchanged=F.lit(True),
    )
    return new_df.join(previous_df, KEY, "left").select(
        *new_df.columns, "previous_final", action.alias("merge_action")
    )
